"""Quality rules whose thresholds follow each language and source.

Fixed rules reject texts that are too short or repeat themselves. The other rules compare a
text with texts like it: mergeable quantile sketches of each measure are built per (language,
source), sketches of small groups are merged up to their language and then to the corpus, and a
text goes if a measure lies far outside the usual range of its group. The range is taken from
the better half of a group (median and lower tail), so junk can fill almost half of a source
without moving its threshold.

Null text counts as empty and is rejected; a null language or source is a group of its own.
Repeated rows get the same verdict. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.text import broadcast_if_small, spaced_words, write_once

#: Measures judged against their group, with the least spread that counts as usual variation.
ADAPTIVE = {"symbols_per_word": 0.02, "exclamations_per_word": 0.05,
            "dup_line_share": 0.05, "repeat_share": 0.03}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more.

    Windows are sorted with their positions, so equal ones are neighbours; the repeated
    positions, in order, then cover min(3, gap to the next) words each.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = F.transform(F.array(placed), lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"]) | (x["h"] == F.get(p, k - 1)["h"])),
            lambda x: x["i"])))[0]
        return F.transform(F.array(starts), lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))[0]

    return F.transform(F.array(windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))[0]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_m``: the counts in ``MEASURES``, the ratios in
    ``ADAPTIVE`` and ``base_failed``. A row number, ``_row``, keeps Spark from moving later
    filters below the measures, where it would compute them once for each mention."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.withColumn("_words", spaced_words(F.col(text))).withColumn("_lines", lines).withColumn(
        "_m", F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            repeated_window_words(F.col("_words")).cast("long").alias("n_repeat_words"),
            F.regexp_count(body, F.lit("!")).alias("exclamations"),
            F.size("_lines").alias("lines")))
    m = F.col("_m")
    per = lambda part, whole: m[part] / F.greatest(m[whole], F.lit(1))
    return counted.drop("_words", "_lines").withColumn("_m", F.struct(
        *[m[name].alias(name) for name in MEASURES],
        per("n_symbols", "n_words").alias("symbols_per_word"),
        per("exclamations", "n_words").alias("exclamations_per_word"),
        per("n_dup_lines", "lines").alias("dup_line_share"),
        per("n_repeat_words", "n_words").alias("repeat_share"),
        ((m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])).alias("base_failed"))).withColumn(
            "_row", F.monotonically_increasing_id())


def thresholds(measured: DataFrame, width: float = 6.0, min_group: int = 200) -> DataFrame:
    """One row per (lang, source) with the highest accepted value of each adaptive measure.

    Sketches cover the texts that pass the fixed rules. A group of fewer than ``min_group`` such
    texts takes the merged sketch of its language, or of the corpus if that is small too.
    """
    usable = F.when(~F.col("_m.base_failed"), F.lit(1))
    sketches = measured.groupBy("lang", "source").agg(
        F.count(usable).alias("n"),
        *[F.kll_sketch_agg_double(F.when(usable == 1, F.col(f"_m.{name}"))).alias(name)
          for name in ADAPTIVE])
    merged = lambda keys, tag: sketches.groupBy(*keys).agg(
        F.sum("n").alias(f"{tag}_n"),
        *[F.kll_merge_agg_double(name).alias(f"{tag}_{name}") for name in ADAPTIVE])
    by_lang = merged(["lang"], "lang").withColumnRenamed("lang", "of_lang")
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(merged([], "all"))

    def limit(name: str, spread: float) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(name)).when(
            F.col("lang_n") >= min_group, F.col(f"lang_{name}")).otherwise(F.col(f"all_{name}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        return F.when(F.col("all_n") > 0, at(0.5) + width * F.greatest(at(0.5) - at(0.05), F.lit(spread)))

    return joined.select("lang", "source", *[limit(k, v).alias(k) for k, v in ADAPTIVE.items()])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` plus boolean ``_kept``, given the ``thresholds`` of its groups."""
    limits = broadcast_if_small(limits.select(
        F.struct("lang", "source").alias("_group"), F.struct(*ADAPTIVE).alias("_limits")))
    within = F.col("_row") >= 0
    for name in ADAPTIVE:
        within &= F.coalesce(F.col(f"_m.{name}") <= F.col(f"_limits.{name}"), F.lit(True))
    return (measured.join(limits, F.struct("lang", "source").eqNullSafe(F.col("_group")), "left")
            .withColumn("_kept", ~F.col("_m.base_failed") & within).drop("_group", "_limits"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with text, lang and source) that pass every rule, with their own
    columns. Texts are measured twice, which costs less than saving them with their measures."""
    limits = thresholds(measure(docs.select("text", "lang", "source")))
    return judge(measure(docs), limits).filter("_kept").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    measured = write_once(measure(docs).drop("text"))
    return judge(measured, thresholds(measured)).select(
        "doc_id", *[F.col(f"_m.{c}").alias(c) for c in MEASURES],
        F.col("_m.base_failed").alias("base_failed"), F.col("_kept").alias("kept"))
