"""Equi-joins: rates onto rows, feature-set merges, training sets, enrichment and labels.

Joins are left to the planner: adaptive execution measures the smaller side at runtime,
broadcasts it when it is below the threshold and otherwise splits skewed partitions of a
sort-merge join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_fraud_rate(df: DataFrame, rates: DataFrame, on: str = "mcc") -> DataFrame:
    """Put the per-key rate on each row (left join)."""
    return df.join(rates, on, "left")


def merge_feature_sets(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """N-way full outer join on one key column; gaps stay null. Duplicate feature names are
    rejected rather than silently repeated."""
    seen: set[str] = set()
    for frame in frames:
        dup = (set(frame.columns) - {key}) & seen
        if dup:
            raise ValueError(f"feature columns appear in more than one set: {sorted(dup)}")
        seen |= set(frame.columns) - {key}
    return reduce(lambda a, b: a.join(b, key, "outer"), frames)


def training_set(spine: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str], str]],
                 exclude_keys: bool = True) -> DataFrame:
    """Look up ``(table, features, key)`` triples for every spine row with left joins.

    Row count equals the spine's as long as each lookup table is unique on its key (feature
    tables are, see ``feature_tables.publish_features``). The lookup keys are dropped.
    """
    out = spine
    keys = []
    for table, features, key in lookups:
        out = out.join(table.select(key, *features), key, "left")
        keys.append(key)
    return out.drop(*keys) if exclude_keys else out


def enrich(df: DataFrame, dim: DataFrame, on: str, columns: Mapping[str, str],
           defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Add ``dim`` attributes (``{source: output}``) with a left join on ``on``.

    ``defaults`` fill unmatched rows (e.g. ``'Unknown'`` for an unlisted code). ``dim`` must be
    unique on ``on`` so that no row is repeated.
    """
    picked = dim.select(F.col(on).alias("_k"), *[F.col(s).alias(o) for s, o in columns.items()])
    out = df.join(picked, df[on] == picked["_k"], "left").drop("_k")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def label_from_ids(df: DataFrame, confirmed: DataFrame, key: str = "transaction_id",
                   label: str = "is_fraud") -> DataFrame:
    """The label is true exactly when the row's key is in ``confirmed`` (never null).

    A left join to the distinct confirmed keys replaces collecting an id list on the driver and
    inlining it as an ``IN`` literal.
    """
    hits = confirmed.select(key).distinct().withColumn("_hit", F.lit(True))
    return (df.join(hits, key, "left")
            .withColumn(label, F.col("_hit").isNotNull()).drop("_hit"))


class DuplicateKeyError(ValueError):
    """An update set holds one key with two different values."""


def check_unique(df: DataFrame, key: Sequence[str] | str) -> None:
    """Fail when a key occurs twice (after exact repeats were removed by the caller).

    Runs one aggregate and fetches at most one offending key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate key {[dup[0][k] for k in keys]}")


def merge_labels(target: DataFrame, updates: DataFrame, key: str = "transaction_id",
                 cols: Sequence[str] = ("is_fraud",), validate: bool = True) -> DataFrame:
    """``MERGE ... WHEN MATCHED THEN UPDATE``: matched rows take the update's values, nulls
    included; unmatched target rows are kept; updates without a target row are ignored.

    Exact repeated updates count once; one key with two different updates is an error, also if
    they only differ in columns that are not merged.
    """
    source = updates.dropDuplicates()
    if validate:
        check_unique(source, key)
    renamed = source.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn(
        "_matched", F.lit(True))
    merged = target.join(renamed, key, "left")
    return merged.withColumns({c: F.when(F.col("_matched"), F.col(f"_new_{c}"))
                               .otherwise(F.col(c)) for c in cols}).select(*target.columns)
