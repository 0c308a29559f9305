"""Label versions over plain Parquet folders with a single writer.

Layout of a versioned table at ``path``::

    path/version=0/part-*.parquet    one full snapshot per version
    path/version=1/...
    path/_history/part-*.parquet     one row per saved version: version, saved_at, operation

A version's data is written first and its history row appended only afterwards, so a failed
write is never listed and ``read_snapshot`` never sees a half-written version. Saved versions
are never rewritten. Reading ``path`` as a whole yields a ``version`` partition column, so
per-version reports are one scan and one aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import count_if, ratio, round_half_up
from fraudscope.operators.joins import merge_labels

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("saved_at", T.TimestampType(), False),
    T.StructField("operation", T.StringType(), False),
])


class UnknownVersionError(LookupError):
    """A version that was never saved was requested."""


def _history_path(path: str) -> str:
    return f"{path}/_history"


def _saved_versions(spark: SparkSession, path: str) -> list[int]:
    try:
        rows = spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(path)).select("version").collect()
    except Exception as exc:  # no history yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(r["version"] for r in rows)


def save_snapshot(df: DataFrame, path: str, operation: str) -> int:
    """Save ``df`` as the next version (0 for a new table) and return that version."""
    spark = df.sparkSession
    versions = _saved_versions(spark, path)
    version = versions[-1] + 1 if versions else 0
    df.write.mode("errorifexists").parquet(f"{path}/version={version}")
    row = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc), operation)],
                                HISTORY_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_history_path(path))
    return version


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read one saved version (the latest by default); an unknown version is an error."""
    versions = _saved_versions(spark, path)
    if not versions:
        raise UnknownVersionError(f"no saved versions under {path}")
    version = versions[-1] if version is None else version
    if version not in versions:
        raise UnknownVersionError(f"version {version} was never saved (saved: {versions})")
    return spark.read.parquet(f"{path}/version={version}")


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """``version``, ``saved_at``, ``operation`` of every saved version."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(path)).orderBy("version")


def read_all_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every listed version in one scan, with an int ``version`` column."""
    listed = snapshot_history(spark, path).select("version")
    data = spark.read.option("basePath", path).parquet(f"{path}/version=*")
    return data.withColumn("version", F.col("version").cast("int")).join(
        F.broadcast(listed), "version", "left_semi")


def apply_label_rounds(base: DataFrame, path: str,
                       rounds: Sequence[tuple[str, DataFrame]],
                       key: str = "transaction_id", label: str = "is_fraud") -> list[int]:
    """Save ``base`` as version 0, then each round's updates merged into the previous version.

    Each round reads the previous version back from storage, so lineage stays one merge deep
    however many rounds there are. Returns the saved versions.
    """
    spark = base.sparkSession
    saved = [save_snapshot(base, path, "WRITE")]
    for _, updates in rounds:
        previous = read_snapshot(spark, path, saved[-1])
        merged = merge_labels(previous, updates, key, (label,))
        saved.append(save_snapshot(merged, path, "MERGE"))
    return saved


def label_maturity(versions: DataFrame, history: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per version of ``history``: rows, rows labelled true and ``100 * true / rows`` to two
    decimals (half away from zero), all 0 for a version without rows. The denominator is all
    rows, not eventual fraud."""
    agg = versions.groupBy("version").agg(F.count(F.lit(1)).alias("row_count"),
                                          count_if(F.col(label)).alias("fraud_count"))
    agg = history.select("version").join(agg, "version", "left").fillna(0, ["row_count", "fraud_count"])
    return agg.withColumn("pct_fraud_known",
                          round_half_up(100 * ratio(F.col("fraud_count"), F.col("row_count")), 2))


def compare_versions(old: DataFrame, new: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Label counts of two versions side by side; absent labels count 0. The join is
    null-safe so the null label lines up with itself."""
    a = old.groupBy(label).agg(F.count(F.lit(1)).alias("rows_old"))
    b = new.groupBy(F.col(label).alias("_l")).agg(F.count(F.lit(1)).alias("rows_new"))
    j = a.join(b, a[label].eqNullSafe(b["_l"]), "full")
    return j.select(F.coalesce(F.col(label), F.col("_l")).alias(label),
                    F.coalesce("rows_old", F.lit(0)).alias("rows_old"),
                    F.coalesce("rows_new", F.lit(0)).alias("rows_new"))


def cutoff_counts(df: DataFrame, cutoff: str | dt.date, prefix: str, date_col: str = "txn_date",
                  label: str = "is_fraud") -> DataFrame:
    """Rows dated on or before ``cutoff`` and how many of them are labelled true."""
    end = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(str(cutoff))
    return df.filter(F.col(date_col) <= F.lit(end)).agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"), count_if(F.col(label)).alias(f"{prefix}_fraud"))


def label_transitions(versions: DataFrame, key: str = "transaction_id", label: str = "is_fraud"
                      ) -> DataFrame:
    """Rows whose label changed between consecutive versions, counted per (from, to, old,
    new). One shuffle by key gathers each row's labels across versions (the label is wrapped
    in a struct so that a null label is kept apart from a missing row); a null label is a
    value of its own, so setting or clearing it counts."""
    listed = sorted(r[0] for r in versions.select("version").distinct().collect())
    per_key = versions.groupBy(key).agg(*[
        F.max(F.when(F.col("version") == v, F.struct(F.col(label).alias("v")))).alias(f"_v{v}")
        for v in listed])
    steps = F.array(*[F.struct(F.lit(a).alias("from_version"), F.lit(b).alias("to_version"),
                               F.col(f"_v{a}.v").alias("old_label"), F.col(f"_v{b}.v").alias("new_label"),
                               (F.col(f"_v{a}").isNotNull() & F.col(f"_v{b}").isNotNull()).alias("_both"))
                      for a, b in zip(listed, listed[1:])])
    moves = per_key.select(F.inline(steps)).filter(
        F.col("_both") & ~F.col("old_label").eqNullSafe(F.col("new_label")))
    return moves.groupBy("from_version", "to_version", "old_label", "new_label").agg(
        F.count(F.lit(1)).alias("rows"))
