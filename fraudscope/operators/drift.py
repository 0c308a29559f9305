"""How far a feature's values have moved between two months.

Values are counted first, so everything after that works on distinct values. For numbers, the
distance is the largest gap between the two shares of values at or below any value; running counts
over ranges of values find it without sorting a feature in one task. For text, it is half the
summed difference of the values' shares. Both lie between 0 and 1 and depend on shares alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.windows import running_totals

#: Ranges of about equal size that a feature's values are dealt over.
RANGES = 200


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")), "month")


def _counts(df: DataFrame, features: Sequence[str], kind: str, month: str) -> DataFrame:
    """(feature, value, by_month: rows of each month that has some) for every distinct value."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features])
    return df.select(month, F.inline(values)).groupBy("feature", "value", month).agg(F.count(F.lit(1)).alias("n")).groupBy(
        "feature", "value").agg(F.map_from_entries(F.collect_list(F.struct(month, "n"))).alias("by_month"))


def _compared(counts: DataFrame, months: list) -> DataFrame:
    """(feature, month, value, now, first): each value's rows in a month and in the first one,
    where either has some."""
    n = lambda m: F.coalesce(F.try_element_at("by_month", F.lit(m)), F.lit(0)).cast("long")
    rows = F.array(*[F.struct(F.lit(m).alias("month"), n(m).alias("now"), n(months[0]).alias("first")) for m in months])
    return counts.select("feature", "value", F.inline(rows)).filter("now > 0 OR first > 0")


def monthly_drift(df: DataFrame, numbers: Sequence[str], texts: Sequence[str], month: str = "month") -> DataFrame:
    """One row per feature and month: ``payment_count``, ``null_share`` and ``drift`` from the earliest month,
    null where either month has no value. ``df`` has a non-null ``month``; NaN is the greatest number."""
    months = sorted(r[0] for r in df.select(month).distinct().collect())  # calendar months: a short list
    if not months:
        return df.sparkSession.createDataFrame([], "feature string, month date, payment_count long, null_share double, drift double")
    parts = []
    for features, kind in ((numbers, "double"), (texts, "string")):
        both = _compared(_counts(df, features, kind, month), months)
        value = F.col("value")
        totals = both.groupBy("feature", "month").agg(
            F.sum("now").alias("payment_count"), F.coalesce(F.sum(F.when(value.isNull(), F.col("now"))), F.lit(0)).alias("nulls"),
            F.sum(F.when(value.isNotNull(), F.col("now"))).alias("all_now"),
            F.sum(F.when(value.isNotNull(), F.col("first"))).alias("all_first"))
        known = both.filter(value.isNotNull())
        if kind == "double":
            known = _running(known)
        gap = F.abs(F.try_divide("now", "all_now") - F.try_divide("first", "all_first"))
        distance = F.max(gap) if kind == "double" else F.sum(gap) / 2
        moved = known.join(F.broadcast(totals), ["feature", "month"]).groupBy("feature", "month").agg(distance.alias("drift"))
        parts.append(totals.join(moved, ["feature", "month"], "left"))
    return parts[0].unionByName(parts[1]).filter("payment_count > 0").select(
        "feature", "month", "payment_count", (F.col("nulls") / F.col("payment_count")).alias("null_share"), "drift")


def _running(values: DataFrame) -> DataFrame:
    """``now`` and ``first`` as counts of all values up to and including each."""
    at = [k / RANGES for k in range(1, RANGES)]
    cuts = values.groupBy("feature").agg(F.percentile_approx("value", at, 1000).alias("cuts"))
    placed = values.join(F.broadcast(cuts), "feature").withColumn(
        "_b", F.size(F.filter("cuts", lambda c: c < F.col("value"))).cast("long"))
    return running_totals(placed.select("feature", "month", F.struct("feature", "month").alias("_k"), "_b", "value", "now", "first"),
                          ("now", "first"), at="value").drop("_k")
