"""Positions in texts that their content selects, shared by the searches for repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.arrays import GOLDEN, chunks, mix, shingles
from fraudscope.llm.text import broadcast_if_small, spaced_words, text_key


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(node, words: a hash of each word) for every distinct text of ``docs``. Only texts that
    occur more than once are shuffled."""
    keyed = docs.select(text_key("text").alias("node"), "text")
    copied = broadcast_if_small(keyed.groupBy("node").count().filter("count > 1").select("node"))
    texts = keyed.join(copied, "node", "left_anti").unionAll(
        keyed.join(copied, "node", "left_semi").dropDuplicates(["node"]))
    return texts.select("node", F.transform(spaced_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each run of ``width`` (a power of two) values."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def minimisers(grams: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Indices of the grams that are the least of some run of ``width`` grams of their row, so
    any two texts that share such a run select the same place in it."""
    if not len(grams):
        return np.zeros(0, np.int64)
    top = np.iinfo(np.uint64).max
    place = np.arange(len(grams)) + (row + 1) * (width - 1)
    padded = np.full(place[-1] + width, top)
    padded[place] = grams
    least = _sliding(padded, width, np.minimum)
    return np.flatnonzero(_sliding(least, width, np.maximum)[place - width + 1] == grams)


def _long_hash(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position, built from runs of doubling length."""
    out, run, length, done = np.zeros(len(words), np.uint64), words, 1, 0
    while length <= size:
        if size & length:
            shifted = np.zeros(len(words), np.uint64)
            shifted[:max(0, len(words) - done)] = run[done:]
            out, done = mix(out * GOLDEN + shifted), done + length
        following = np.zeros(len(words), np.uint64)
        following[:-length or None] = run[length:]
        run, length = mix(run * GOLDEN + following), 2 * length
    return out


def seeds(texts: DataFrame, gram: int, width: int, key_words: int, around: int = 0) -> DataFrame:
    """(node, at, ordinal, key) for the selected positions of ``texts`` (node, words). ``key`` is a
    hash of the ``key_words`` words from there; positions with fewer words left are skipped.

    With ``around``, also ``after`` and ``before``: small hashes of the ``around`` words that start
    and that end with the seed, or of the text's last and first ones near its ends. Texts must
    then have that many words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, words, offsets in chunks(batch.column(1)):
                grams, row = shingles(words, offsets, gram)
                chosen = minimisers(grams, row, width)
                first = np.searchsorted(row, row[chosen])
                at, row = chosen - first, row[chosen]
                ordinal = np.arange(len(row)) - np.searchsorted(row, row)
                whole = at + key_words <= np.diff(offsets)[row]
                at, row, ordinal = at[whole], row[whole], ordinal[whole]
                columns = {"node": batch.column(0).take(pa.array(row + start)), "at": pa.array(at.astype(np.int32)),
                           "ordinal": pa.array(ordinal.astype(np.int32)),
                           "key": pa.array(_long_hash(words, key_words)[offsets[row] + at].view(np.int64))}
                if around:
                    context = (_long_hash(words, around) >> np.uint64(48)).astype(np.int32)
                    last = np.diff(offsets)[row] - around
                    columns["after"] = pa.array(context[offsets[row] + np.minimum(at, last)])
                    columns["before"] = pa.array(context[offsets[row] + np.clip(at + key_words - around, 0, last)])
                yield pa.RecordBatch.from_pydict(columns)
    return texts.select("node", "words").mapInArrow(
        run, "node binary, at int, ordinal int, key long" + (", after int, before int" if around else ""))


def repeated(found: DataFrame) -> DataFrame:
    """The seeds whose key occurs twice or more."""
    often = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return found.join(often, "key").drop("n")


def per_document(docs: DataFrame, spans: DataFrame, least: int) -> DataFrame:
    """Spans of texts as rows of documents: doc_id, spans, other_ids.

    ``spans`` has node, spans (of its words) and others (nodes that share them). A text of
    ``least`` words or more that several documents have is one span as a whole.
    """
    placed = docs.select("doc_id", text_key("text").alias("node"), F.size(spaced_words(F.col("text"))).alias("n_words"))
    owners = placed.groupBy("node").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("copies"))
    named = spans.select("node", F.explode("others").alias("other")).join(
        owners.select(F.col("node").alias("other"), "owner"), "other").groupBy("node").agg(
        F.sort_array(F.collect_set("owner")).alias("other_ids"))
    found = owners.join(spans.select("node", "spans").join(named, "node", "left"), "node", "left").filter(
        F.col("spans").isNotNull() | (F.col("copies") > 1))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end")))
    copied = (F.col("copies") > 1) & (F.col("n_words") >= least)
    others = F.coalesce("other_ids", F.array().cast("array<long>"))
    return placed.join(found, "node").filter(F.col("spans").isNotNull() | copied).select(
        "doc_id", "n_words", F.when(copied, whole).otherwise(F.col("spans")).alias("spans"),
        F.when(copied, F.array_union(F.array("owner"), others)).otherwise(others).alias("other_ids"))


def merged(spans, apart: int = 0):
    """An array of struct(start, end) with those that meet joined, in order."""
    item = "array<struct<start:int,end:int>>"
    def add(done, s):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(last["end"] + apart >= s["start"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.sort_array(spans), F.array().cast(item), add)
