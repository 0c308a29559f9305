"""Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Signatures come from DartMinHash: every element throws a Poisson number of darts, fixed by its
hash, into the region (its weight) x (rank); darts below a rank limit that suits the document's
total weight are dealt over ``K`` coordinates, and the earliest dart of each coordinate is the
signature. Equal coordinates have the probability of the weighted Jaccard similarity, at a cost
of O(elements + K log K) instead of O(elements x K).

Documents that agree in a band of ``ROWS`` coordinates are candidates (16 bands find 99.98% of
pairs at similarity 0.8), and every link is checked on the shingles themselves. Exact copies are
collapsed first. A band bucket is not expanded into all its pairs: members are compared with its
most central text and a few others. Members that are then still in different groups are compared
only if they share enough of what sets them apart from the central text, which loses no link.

Null text counts as empty; a text of one to four words is one shingle; texts without words are
only grouped with equal texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.arrays import GOLDEN, chunks, mix, shingles, unit
from fraudscope.llm.components import components
from fraudscope.llm.text import broadcast_if_small, spaced_words, text_key, write_once

SHINGLE = 5
SIMILARITY = 0.8
#: Signature coordinates, and coordinates that form one band.
K, ROWS = 64, 4
#: Texts of a bucket, besides its center, that all its members are compared with.
LEADERS = 3
FIRST_RANK = 2.0 ** -10


def _segments(first: float, top: float) -> list[tuple[float, float]]:
    """[0, first), then doubling segments up to ``top``."""
    out = [(0.0, first)]
    while out[-1][1] < top:
        out.append((out[-1][1], 2 * out[-1][1]))
    return out


def _poisson(mean: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson number."""
    n = np.arange(1, int(mean + 12 * np.sqrt(mean) + 25))
    return np.minimum(np.exp(-mean + np.concatenate([[0], np.cumsum(np.log(mean / n))])).cumsum(), 1.0)


def throw_darts(element: np.ndarray, weight: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, ...]:
    """All darts of each element inside its weight and below its rank limit: the element's
    index, the dart's rank, and the dart's hash."""
    found = []
    for r, (low, high) in enumerate(_segments(FIRST_RANK, limit.max())):
        for w, (light, heavy) in enumerate(_segments(1.0, weight.max())):
            at = np.flatnonzero((limit > low) & (weight > light))
            seed = mix(element[at] ^ mix(np.array([1000 * r + w + 1], np.uint64) * GOLDEN))
            n = np.searchsorted(_poisson((high - low) * (heavy - light)), unit(seed), "right")
            thrown = np.flatnonzero(n)
            n = n[thrown]
            turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, dart = np.repeat(at[thrown], n), mix(np.repeat(seed[thrown], n) + (turn + 1).astype(np.uint64) * GOLDEN)
            rank = low + (high - low) * unit(dart)
            inside = (rank < limit[at]) & (light + (heavy - light) * unit(mix(dart + GOLDEN)) < weight[at])
            found.append((at[inside], rank[inside], dart[inside]))
    return tuple(np.concatenate(x) for x in zip(*found))


def signatures(element: np.ndarray, weight: np.ndarray, row: np.ndarray, rows: int, k: int = K) -> np.ndarray:
    """The ``rows x k`` dart hashes of weighted sets; ``row`` says whose each element is, and
    every row has an element."""
    total = np.bincount(row, weight, rows)
    out, limit = np.zeros((rows, k), np.uint64), k * (np.log(k) + 2) / total
    open_rows = np.ones(rows, bool)
    while open_rows.any():
        mine = open_rows[row]
        at, rank, dart = throw_darts(element[mine], weight[mine], limit[row[mine]])
        slot = row[mine][at] * k + (mix(dart ^ GOLDEN) % np.uint64(k)).astype(np.int64)
        order = np.lexsort((dart, rank, slot))
        slot, first = np.unique(slot[order], return_index=True)
        out.reshape(-1)[slot] = dart[order][first]
        open_rows &= np.bincount(slot // k, minlength=rows) < k
        limit *= 4
    return out


def band_keys(texts: DataFrame, weigh_counts: bool = False) -> DataFrame:
    """(node, band) rows for texts (node, words: hashes of the words), one per band. Elements
    weigh 1, or as often as they occur with ``weigh_counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words, offsets in chunks(batch.column(1)):
                shingle, row = shingles(words, offsets, SHINGLE)
                order = np.lexsort((shingle, row))
                shingle, row = shingle[order], row[order]
                first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (shingle[1:] != shingle[:-1])])
                times = np.diff(np.r_[first, len(row)]).astype(float)
                signed = signatures(shingle[first], times if weigh_counts else np.ones(len(first)), row[first], end - start)
                bands = np.zeros((end - start, K // ROWS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + GOLDEN + signed[:, r::ROWS])
                bands = mix(bands + np.arange(K // ROWS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(start, end), K // ROWS))),
                    pa.array(bands.reshape(-1).view(np.int64))], ["node", "band"])
    return texts.filter(F.size("words") > 0).select("node", "words").mapInArrow(run, "node binary, band long")


def shingle_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, set): the distinct shingles of the texts named in ``nodes``."""
    words = F.col("words")
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                       lambda w, i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
    asked = broadcast_if_small(nodes.select("node").distinct())
    return broadcast_if_small(texts.join(asked, "node", "left_semi").dropDuplicates(["node"]).select(
        "node", F.array_distinct(runs).alias("set")))


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose shingle sets are similar enough."""
    side = lambda name: sets.withColumnsRenamed({"node": name, "set": f"set_{name}"})
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("b"), "b").join(side("a"), "a").filter(
        shared >= SIMILARITY * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def unresolved_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``members`` (center, node, group) of one center that are in different
    groups and may still be similar.

    Sets x and y are similar if they differ in at most ``(|x| + |y|) / 9`` elements. With ``Dx``
    for the elements in which x differs from the center, they differ in ``|Dx| + |Dy|`` less twice
    what Dx and Dy share. So two similar sets either are both similar to the center, and thus in one
    group, or Dx and Dy share at least ``need`` elements. Then the first element they share, rarest
    first, has ``need - 1`` more behind it in both, which bounds its place. Changes that only
    one text has come first, so texts that merely stem from the same original do not meet.
    """
    apart = members.groupBy("center").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x <> y")
    center = sets.withColumnsRenamed({"node": "center", "set": "center_set"})
    differing = F.concat(F.array_except("set", "center_set"), F.array_except("center_set", "set"))
    changes = write_once(members.join(apart.select("center"), "center", "left_semi").join(sets, "node").join(
        center, "center").select("center", "node", "group", F.size("set").alias("size"),
                                 F.size("center_set").alias("center_size"), differing.alias("changes")))
    changes = changes.withColumn("d", F.size("changes")).withColumn("change", F.explode("changes")).drop("changes")
    often = changes.groupBy("center", "change").agg(F.count(F.lit(1)).alias("times"))
    ranked = changes.join(often, ["center", "change"]).withColumn("place", F.row_number().over(
        Window.partitionBy("center", "node").orderBy("times", "change"))).filter("times > 1")
    # Of two sets, y differs no more from the center than x; the bounds hold for every partner.
    ranked = write_once(ranked.filter("place <= size / 4 + 1"))
    y = ranked.filter("""place <= size / 8 + 1 and
        (9 * d > size + center_size or place <= (d + (size - center_size) / 9) / 2 + 1)""")
    need = F.expr("ceil((9 * (x.d + y.d) - x.size - y.size) / 18)")
    return y.alias("y").join(ranked.alias("x"), F.expr("""x.center = y.center and x.change = y.change
        and x.group <> y.group and (y.d < x.d or y.d = x.d and y.node < x.node)""")
        & (F.col("y.place") <= F.col("y.d") - need + 1) & (F.col("x.place") <= F.col("x.d") - need + 1)).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def linked_texts(texts: DataFrame) -> DataFrame:
    """(node, component) of the texts (node, words) that have a near copy. Copies may repeat."""
    bands = write_once(band_keys(texts).distinct())
    shared = bands.join(bands.groupBy("band").count().filter("count > 1"), "band")
    shared = write_once(shared.join(shared.groupBy("node").agg(F.sum("count").alias("met")), "node").select("band", "node", "met"))
    # The center of a bucket meets the most texts in all its buckets.
    leaders = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(LEADERS)]
    led = write_once(shared.join(shared.groupBy("band").agg(
        F.max(F.struct("met", "node"))["node"].alias("center"), F.array(*leaders).alias("leaders")), "band").select(
        "node", "center", "leaders").distinct())
    sets = shingle_sets(texts, led)
    pairs = led.select("node", F.explode(F.array_append("leaders", F.col("center"))).alias("other")).filter("node <> other")
    links = write_once(similar_pairs(pairs.select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), sets))
    members = led.filter("node <> center").select("node", "center").distinct().join(components(links), "node", "left").select(
        "center", "node", F.coalesce("component", "node").alias("group"))
    return components(links.unionAll(similar_pairs(unresolved_pairs(write_once(members), sets), sets)))


def classes(docs: DataFrame) -> DataFrame:
    """``docs`` (with text) plus ``_node``, a key of the text, and ``_class``, equal for near copies."""
    keyed = docs.withColumn("_node", text_key("text"))
    texts = keyed.select(F.col("_node").alias("node"), F.transform(
        spaced_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    linked = write_once(linked_texts(texts)).select(F.col("node").alias("_node"), F.col("component").alias("_linked"))
    return keyed.join(linked, "_node", "left").withColumn("_class", F.coalesce("_linked", "_node")).drop("_linked")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: that of its lowest doc_id, a null one last."""
    grouped = classes(docs).withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_node", "_id"))
    chosen = grouped.groupBy("_class").agg(first.alias("first")).select("_class", "first._node", "first._id")
    return grouped.join(chosen, ["_class", "_node", "_id"], "left_semi").dropDuplicates(["_node"]).select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the lowest doc_id of its group of near copies, and whether it has one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    placed = write_once(classes(docs).select("doc_id", "_class"))
    groups = placed.groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(groups, "_class").select("doc_id", "class_id", "class_size")
