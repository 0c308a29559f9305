"""Find passages that repeat across documents with a sparse suffix array.

Suffixes are kept only at minimiser positions, which content selects, so two texts that share a
passage keep the same suffixes of it. Suffixes are ordered by a hash of their first ``FIRST``
words, then by the words that follow and those that precede; each is compared with the nearest
ones of other texts in that order, and matches are extended right and left word by word. Suffixes whose
first words occur once are left out before sorting.

Every passage of ``MIN_WORDS`` words or more is found; shorter ones are reported from ``FIRST``
words on. All suffixes stand in one order, cut into ranges of similar size wherever a range is full;
the suffixes at the ends of the ranges are compared afterwards, so no two neighbours are missed.
A passage that only one text repeats is not reported.
Exact copies count as one text and are repeated as a whole. Null and short texts have no passages;
repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.seeds import distinct_texts, merged, per_document, repeated, seeds
from fraudscope.llm.text import write_once

MIN_WORDS = 50
GRAM, WIDTH = 8, 16
FIRST = MIN_WORDS - (WIDTH - 1)
#: The order of suffixes. No two are equal in it, so any number of them can be cut into ranges.
ORDER = ["key", "right", "left", "node", "at"]


def _agreement(words: pa.ListArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words of the rows ``a`` and ``b`` are equal."""
    offsets = words.offsets.to_numpy()
    table = np.full((len(words), WIDTH + 1), -1, np.int32)
    table[np.arange(WIDTH + 1) < np.diff(offsets)[:, None]] = words.values.to_numpy()[offsets[0]:offsets[-1]]
    return np.argmin((table[a] == table[b]) & (table[a] >= 0), axis=1).astype(np.int32)


def suffixes(texts: DataFrame) -> DataFrame:
    """Suffixes whose first words repeat: key, node, at, right and left (nearest first)."""
    kept = repeated(seeds(texts, GRAM, WIDTH, FIRST))
    by_text = kept.groupBy("node").agg(F.collect_list(F.struct("at", "key")).alias("places"))
    small = F.transform("words", lambda w: F.pmod(w, F.lit(2 ** 31 - 1)).cast("int"))
    return texts.select("node", small.alias("words")).join(by_text, "node").select(
        "node", "words", F.explode("places").alias("p")).select(
        "p.key", "node", "p.at", F.slice("words", F.col("p.at") + FIRST + 1, F.lit(WIDTH)).alias("right"),
        F.reverse(F.slice("words", F.greatest(F.col("p.at") - WIDTH + 1, F.lit(1)), F.least("p.at", F.lit(WIDTH)))).alias("left"))


def neighbours(ordered: DataFrame) -> DataFrame:
    """(node, span, other, edge): the words that each suffix shares with the one of another text before
    it in its partition, and the last suffix of each text with the one after it. The suffixes at the
    ends of a partition are also returned, as ``edge``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.list_(pa.field("element", pa.int32()))
        edge_type = pa.struct([("key", pa.int64()), ("right", words), ("left", words), ("at", pa.int32())])

        def rows(node, start, end, other, edge) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([node, start, end, other, edge], ["node", "start", "end", "other", "edge"])

        def end_row(row: pa.RecordBatch) -> pa.RecordBatch:
            none = pa.nulls(1, pa.int32())
            edge = pa.StructArray.from_arrays([row[c] for c in ("key", "right", "left", "at")], fields=list(edge_type))
            return rows(row["node"], none, none, pa.nulls(1, pa.binary()), edge)

        kept = None  # the last suffix, after the last one of another text if there is any
        for batch in batches:
            if not len(batch):
                continue
            if kept is None:
                yield end_row(batch.slice(0, 1))
            old = len(kept) if kept else 0
            joined = pa.Table.from_batches([kept, batch] if kept else [batch]).combine_chunks().to_batches()[0]
            key, at, node = joined["key"].to_numpy(), joined["at"].to_numpy(), joined["node"]
            text = node.dictionary_encode().indices.to_numpy()
            place = np.arange(len(joined))
            # Where the run of suffixes of one text that each suffix stands in begins.
            begin = np.maximum.accumulate(np.where(np.diff(text, prepend=-1) != 0, place, 0))
            x = place[old:][begin[old:] > 0]
            y = begin[x] - 1
            x, y = x[key[x] == key[y]], y[key[x] == key[y]]
            left, right = _agreement(joined["left"], x, y), _agreement(joined["right"], x, y)
            beside = begin[x] == x
            for a, b, chosen in ((x, y, slice(None)), (y, x, beside)):
                a, b, l, r = a[chosen], b[chosen], left[chosen], right[chosen]
                yield rows(node.take(pa.array(a)), pa.array(at[a] - l), pa.array(at[a] + np.int32(FIRST) + r),
                           node.take(pa.array(b)), pa.nulls(len(a), edge_type))
            end = len(joined) - 1
            kept = joined.take(pa.array([begin[end] - 1, end] if begin[end] else [end]))
        for i in range(len(kept) if kept else 0):
            yield end_row(kept.slice(i, 1))

    return ordered.select(*ORDER).mapInArrow(
        run, "node binary, start int, end int, other binary, "
             "edge struct<key:long,right:array<int>,left:array<int>,at:int>").select(
        "node", F.when(F.col("other").isNotNull(), F.struct("start", "end")).alias("span"), "other", "edge")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(node, spans, others) for the texts (node, words) that share a passage with another."""
    spans, others = F.collect_set("span").alias("spans"), F.collect_set("other").alias("others")
    inside = write_once(neighbours(suffixes(texts).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))
                        .groupBy("node").agg(spans, others, F.collect_list("edge").alias("edges")))
    # Three suffixes of each range at most, so their number depends on the partitions, not on the texts.
    edges = inside.select("node", F.explode("edges").alias("edge")).select("node", "edge.*")
    across = neighbours(edges.coalesce(1).sortWithinPartitions(*ORDER)).filter("other is not null").groupBy("node").agg(
        spans.alias("more_spans"), others.alias("more_others"))
    both = lambda name: F.concat(name, F.coalesce(f"more_{name}", F.slice(name, 1, 0)))
    return inside.join(F.broadcast(across), "node", "left").filter(F.size(both("others")) > 0).select(
        "node", merged(both("spans")).alias("spans"), both("others").alias("others"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with passages that repeat: spans of words, and documents that share them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return per_document(docs, write_once(repeated_spans(distinct_texts(docs))), MIN_WORDS)
