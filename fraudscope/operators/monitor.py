"""Monitoring of scored payments: histograms, headline counts and threshold sweeps.

Every per-threshold report is a single conditional aggregate (one pass over the data, one
tiny shuffle) whose columns are turned into rows with ``inline``; nothing loops over
thresholds on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import count_if, money_sum, nan_to_null, ratio

THRESHOLDS: Sequence[int] = (900, 850, 800, 750, 700)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram from the column's minimum to its maximum; every bin is returned.

    Bin ``i`` holds ``lo + i*w <= x < lo + (i+1)*w`` and the maximum falls in the last bin.
    A zero range is widened by 0.5 each way. Nulls and NaN are skipped. Plan: one global
    min/max aggregate (one row, broadcast), one aggregate per bin, and a join to the ``bins``
    bin ids so that empty bins are kept.
    """
    x = nan_to_null(col)
    values = df.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    stats = values.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0"))
        .alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))
        .alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    lo, w = F.col("_lo"), F.col("_w")
    guess = F.floor((F.col("_x") - lo) / w)
    # floor() of a quotient can land one bin off at an exact edge; correct against the edges.
    fixed = (F.when(F.col("_x") < lo + guess * w, guess - 1)
             .when(F.col("_x") >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    counts = (values.crossJoin(F.broadcast(stats))
              .select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int")
                      .alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("rows")))
    ids = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (ids.crossJoin(F.broadcast(stats)).join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * w).alias("lower"),
                    (lo + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def fixed_bin(x, width: float, bins: int, clamp_top: bool = False):
    """Bin id for fixed-width bins over ``[0, width * bins)``.

    Values below 0 go to bin -1 and values at or above the top to ``bins``; with
    ``clamp_top`` the top edge itself belongs to the last bin (a closed range).
    """
    top = width * bins
    raw = F.floor(x / F.lit(float(width))).cast("int")
    b = F.when(x < 0, F.lit(-1)).when(x >= top, F.lit(bins)).otherwise(raw)
    if clamp_top:
        b = F.when(x == top, F.lit(bins - 1)).otherwise(b)
    return b


def fixed_histogram(df: DataFrame, col: str, width: float = 50.0, bins: int = 20) -> DataFrame:
    """Counts in fixed bins of ``width`` over ``[0, width * bins)`` plus two open-ended bins
    (-1 below, ``bins`` at or above the top), whose open edge is null. Only non-empty bins.

    Bounds are fixed, so the same expression runs unchanged on a stream.
    """
    x = nan_to_null(col)
    b = fixed_bin(x, width, bins)
    counted = (df.filter(x.isNotNull()).groupBy(b.alias("bin"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return with_fixed_edges(counted, width, bins)


def with_fixed_edges(counted: DataFrame, width: float, bins: int) -> DataFrame:
    b = F.col("bin")
    return counted.select(
        "bin",
        F.when(b >= 0, b * F.lit(float(width))).alias("lower"),
        F.when(b < bins, (b + 1) * F.lit(float(width))).alias("upper"),
        "rows")


def kpi_columns(score: str = "score", label: str = "is_fraud", amount: str = "amount",
                missed_below: float = 500):
    """Aggregate expressions of the headline counts (shared by batch and stream)."""
    s = nan_to_null(score)
    fraud = F.col(label) == 1
    return [F.count(F.lit(1)).alias("total_rows"),
            count_if(fraud).alias("fraud_rows"),
            count_if(s.isNotNull()).alias("scored_rows"),
            count_if(fraud & (s < F.lit(missed_below))).alias("missed_fraud"),
            money_sum(F.col(amount), fraud).alias("fraud_amount")]


def monitor_kpis(df: DataFrame, missed_below: float = 500, score: str = "score",
                 label: str = "is_fraud", amount: str = "amount") -> DataFrame:
    """Total, fraud, genuine (total minus fraud: null labels count as genuine), scored and
    missed-fraud counts, plus the fraud value. Missed is ``score < missed_below``, strictly;
    unscored fraud is not missed."""
    return df.agg(*kpi_columns(score, label, amount, missed_below)).select(
        "total_rows", "fraud_rows", (F.col("total_rows") - F.col("fraud_rows")).alias("genuine_rows"),
        "scored_rows", "missed_fraud", "fraud_amount")


def sweep_columns(thresholds: Sequence[float] = THRESHOLDS, score: str = "score",
                  label: str = "is_fraud", amount: str = "amount"):
    """Per-threshold conditional aggregates: flagged, fraud caught and value caught."""
    s = nan_to_null(score)
    fraud = F.col(label) == 1
    cols = [count_if(fraud).alias("_fraud"), money_sum(F.col(amount), fraud).alias("_fraud_value")]
    for i, t in enumerate(thresholds):
        hit = s > F.lit(t)
        cols += [count_if(hit).alias(f"_flag{i}"), count_if(hit & fraud).alias(f"_caught{i}"),
                 money_sum(F.col(amount), hit & fraud).alias(f"_value{i}")]
    return cols


def sweep_rows(agg: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
               keep: Sequence[str] = ()) -> DataFrame:
    """Turn the one-row output of ``sweep_columns`` into one row per threshold."""
    rows = F.array(*[F.struct(
        F.lit(int(t)).alias("threshold"), F.col(f"_flag{i}").alias("flagged"),
        F.col(f"_caught{i}").alias("fraud_caught"), F.col(f"_value{i}").alias("value_caught"),
        ratio(F.col(f"_caught{i}"), F.col("_fraud")).alias("fraud_detection_rate"),
        ratio(F.col(f"_value{i}"), F.col("_fraud_value")).alias("fraud_value_detection_rate"),
    ) for i, t in enumerate(thresholds)])
    return agg.select(*keep, F.inline(rows))


def threshold_sweep(df: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                    score: str = "score", label: str = "is_fraud", amount: str = "amount"
                    ) -> DataFrame:
    """Per threshold: rows flagged (``score > t``), fraud caught, value caught, and the share
    of all fraud rows and of all fraud value caught. Unscored fraud stays in the
    denominators; a zero denominator gives 0."""
    agg = df.agg(*sweep_columns(thresholds, score, label, amount))
    return sweep_rows(agg, thresholds)


def most_recent(df: DataFrame, n: int, ts: str, key: str = "transaction_id") -> DataFrame:
    """The ``n`` newest rows, ties broken by id descending (a top-k, not a full sort)."""
    return df.orderBy(F.col(ts).desc_nulls_last(), F.col(key).desc()).limit(n)


def detection_columns(threshold: float = 800, score: str = "score", label: str = "is_fraud",
                      amount: str = "amount"):
    s = nan_to_null(score)
    fraud = F.col(label) == 1
    hit = fraud & (s > F.lit(threshold))
    return [F.count(F.lit(1)).alias("total_rows"), count_if(fraud).alias("fraud_total"),
            count_if(hit).alias("fraud_detected"),
            money_sum(F.col(amount), hit).alias("fraud_value_detected"),
            money_sum(F.col(amount), fraud).alias("_fraud_value")]


def detection_rates(agg: DataFrame) -> DataFrame:
    return agg.select(
        "total_rows", "fraud_total", "fraud_detected", "fraud_value_detected",
        ratio(F.col("fraud_detected"), F.col("fraud_total")).alias("detection_rate"),
        ratio(F.col("fraud_value_detected"), F.col("_fraud_value")).alias("value_detection_rate"))


def recent_detection(df: DataFrame, n: int = 1000, threshold: float = 800,
                     ts: str = "scored_at", key: str = "transaction_id", **cols) -> DataFrame:
    """Detection counts and rates over only the ``n`` newest rows."""
    recent = most_recent(df, n, ts, key)
    return detection_rates(recent.agg(*detection_columns(threshold, **cols)))


def threshold_impact(df: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                     score: str = "score", label: str = "is_fraud") -> DataFrame:
    """Alert workload and confusion counts per threshold, over rows with a label.

    ``fn`` includes unscored fraud; precision = tp / alerts and recall = tp / (tp + fn), 0 on
    a zero denominator.
    """
    s = nan_to_null(score)
    labelled = df.filter(F.col(label).isNotNull())
    fraud = F.col(label) == 1
    cols = [count_if(fraud).alias("_pos"), count_if(~fraud).alias("_neg")]
    for i, t in enumerate(thresholds):
        hit = s > F.lit(t)
        cols += [count_if(hit & fraud).alias(f"_tp{i}"), count_if(hit & ~fraud).alias(f"_fp{i}")]
    agg = labelled.agg(*cols)
    rows = F.array(*[F.struct(
        F.lit(int(t)).alias("threshold"),
        (F.col(f"_tp{i}") + F.col(f"_fp{i}")).alias("alerts"),
        F.col(f"_tp{i}").alias("tp"), F.col(f"_fp{i}").alias("fp"),
        (F.col("_pos") - F.col(f"_tp{i}")).alias("fn"),
        (F.col("_neg") - F.col(f"_fp{i}")).alias("tn"),
        ratio(F.col(f"_tp{i}"), F.col(f"_tp{i}") + F.col(f"_fp{i}")).alias("precision"),
        ratio(F.col(f"_tp{i}"), F.col("_pos")).alias("recall"),
    ) for i, t in enumerate(thresholds)])
    return agg.select(F.inline(rows))


def score_distribution_by(df: DataFrame, segment: str = "channel", ts: str = "scored_at",
                          score: str = "score", width: float = 50.0, bins: int = 20,
                          period: str = "day") -> DataFrame:
    """Score histogram per segment and UTC period (``day`` or ``week``, weeks starting on
    Monday) in fixed bins over ``[0, width * bins]``; the column is named after the period.

    The top score belongs to the last bin. ``share`` is the bin's rows over the scored rows of
    its segment and period: a window over the already aggregated (segment, period, bin) table.
    """
    s = nan_to_null(score)
    b = fixed_bin(s, width, bins, clamp_top=True)
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))
    when = day if period == "day" else F.date_sub(day, F.weekday(day))
    counted = (df.filter(s.isNotNull())
               .groupBy(F.col(segment), when.alias(period), b.alias("bin"))
               .agg(F.count(F.lit(1)).alias("rows")))
    per_period = Window.partitionBy(segment, period)
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(per_period))
