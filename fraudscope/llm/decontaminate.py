"""Find benchmark passages in training documents with a positional inverted index.

Every benchmark text is cut into windows of ``size`` consecutive words (a shorter text is one
window). Corpus counts pick the rarest word of each window, and the index stores postings
(document, word, position, neighbouring words) of exactly those words, since no other list is
ever read. Because a posting keeps its neighbours, intersecting the rarest word's list with the
lists of the window's other words, each shifted by its offset, happens inside the posting and
moves no further data. Words are looked up in blocks of a fixed size, so what is sent to the
executors stays bounded for any benchmark.

Null texts have no words; an item or document without words matches nothing. Items with a null
id mark words but are not listed. Repeated documents each get their own row, repeated items
count once, and empty tables give empty or all-clean results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.text import broadcast_if_small, plain_words, text_key, write_once

#: Benchmark words looked up in one pass over the corpus.
BLOCK_WORDS = 200_000
#: A word of ``plain_words`` before lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows: window (its words) and the sorted item_ids that hold it."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def _in_blocks(words: DataFrame) -> list[DataFrame]:
    """A saved table with a ``word`` column as parts small enough to broadcast."""
    blocks = max(1, -(-words.count() // BLOCK_WORDS))
    part = F.pmod(F.xxhash64("word"), F.lit(blocks))
    return [F.broadcast(words)] if blocks == 1 else [F.broadcast(words.filter(part == k)) for k in range(blocks)]


def word_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """How often each of the distinct ``words`` occurs in all ``docs``. (The outer form of
    ``explode`` keeps Spark from splitting every text twice, once to filter empty ones.)"""
    placed = docs.select(F.explode_outer(plain_words(F.col("text"))).alias("word"))
    return reduce(DataFrame.unionAll, [
        placed.join(part, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        for part in _in_blocks(words)])


def probes(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest place of each window: word and a list of (window, offset, item_ids). A window
    with a word that the corpus lacks cannot occur exactly, but may nearly."""
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("offset", "word"))
    return (placed.join(counts, "word").groupBy("window", "item_ids")
            .agg(F.min(F.struct("n", "offset", "word")).alias("rarest"))
            .select("rarest.word", "rarest.offset", "window", "item_ids"))


def postings(docs: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """The index: each occurrence of one of ``words`` in ``docs`` (doc, text) with its position
    and up to ``size - 1`` words on either side."""
    placed = docs.select("doc", plain_words(F.col("text")).alias("_words")).select(
        "doc", "_words", F.posexplode_outer("_words").alias("at", "word"))
    around = F.slice("_words", F.greatest(F.col("at") - (size - 2), F.lit(1)), F.lit(2 * size - 1))
    return reduce(DataFrame.unionAll, [
        placed.join(part, "word").select("doc", "word", "at", around.alias("around"))
        for part in _in_blocks(words)])


def occurrences(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                near: float | None = None) -> DataFrame:
    """Where benchmark windows occur in ``docs`` (doc, text): doc, start, window, item_ids, exact.

    With ``near``, also the places where at least that share of a window's distinct words stands
    around its rarest word, in any order; ``exact`` is false there.
    """
    windows = write_once(item_windows(benchmark, size))
    vocabulary = write_once(windows.select(F.explode("window").alias("word")).distinct())
    chosen = write_once(probes(windows, word_counts(docs, vocabulary)))
    index = postings(docs, write_once(chosen.select("word").distinct()), size)
    begins = F.least("at", F.lit(size - 1)) - F.col("offset")
    exact = (begins >= 0) & (
        F.slice("around", F.greatest(begins, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    shared = F.size(F.array_intersect("around", "window")) >= (near or 0) * F.size(F.array_distinct("window"))
    return (index.join(broadcast_if_small(chosen), "word")
            .filter(exact if near is None else exact | shared)
            .select("doc", (F.col("at") - F.col("offset")).alias("start"), "window", "item_ids",
                    exact.alias("exact")))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: Column, size: int = 10) -> DataFrame:
    """One row per document with an exact match: doc (its ``key``), n_hit words inside matching
    windows, and the sorted distinct item_ids."""
    found = occurrences(docs.select(key.alias("doc"), "text"), benchmark, size)
    spans = F.transform(F.collect_set(F.struct("start", F.size("window").alias("n"))),
                        lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1))
    return found.groupBy("doc").agg(
        F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    found = broadcast_if_small(contaminated(docs, benchmark, text_key("text"), size).select("doc"))
    return docs.join(found, text_key("text") == found["doc"], "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    key = text_key("doc_id", "text")
    found = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key)
    counted = docs.select("doc_id", key.alias("doc"), F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(broadcast_if_small(found), "doc", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
