"""What was known about a key at a moment: aggregates over rows and decisions that arrive late.

A payment counts from the moment it became known, not from when it happened, and counts as
fraud according to the latest decision made before the moment in question. Both clocks become
points on one time line per key: a payment adds its count and amount when it becomes known, a decision
adds the change that it makes to the number of frauds. Running totals over the points
(``windows.running_totals``) then answer every row at once, however busy its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.windows import _SUM_TYPE, MICROS_PER_DAY, running_totals, time_block


def decisions_per_row(updates: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per payment: its fraud decisions in order of time (ties by round), as ``decisions``,
    and the one of the last round, as ``final``. A null decision is kept in ``final`` and is not
    fraud in ``decisions``. A payment has one decision a round at most, so the lists are short."""
    return updates.groupBy(key).agg(
        F.sort_array(F.collect_set(F.struct(
            F.unix_micros("confirmed_at").alias("at"), "round_day", F.coalesce(F.col("is_fraud").cast("int"), F.lit(0)).alias("fraud")
        ))).alias("decisions"),
        F.max(F.struct("round_day", F.col("is_fraud").cast("int").alias("label"))).alias("final"))


def with_history(df: DataFrame, key: str = "card_number", id_col: str = "transaction_id", days: int = 30,
                 block_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Rows with a ``label``, plus what was known about their key strictly before their time ``ts``.

    ``df`` is unique on ``id_col`` and has non-null ``key``, ``ts`` and ``amount``; ``known_at``, when the row became
    known; ``landed_fraud``, 0 or 1, what it was held to be at first; and ``decisions`` (see
    ``decisions_per_row``, or null). Adds ``prior_count``, ``prior_avg_amount``, ``prior_max_amount``,
    ``prior_avg_amount_{days}d`` (rows known for that long at most) and ``prior_fraud_count``. Counts are 0
    and the rest is null without history.
    """
    t, known = F.unix_micros("ts"), F.unix_micros("known_at")
    amount = F.col("amount").cast(_SUM_TYPE)
    row = F.struct(*[F.col(c) for c in df.columns if c != "decisions"])
    none = F.lit(0).cast("long")

    def point(at: Column, ask: int | None, count=none, total=F.lit(0).cast(_SUM_TYPE), peak=F.lit(None).cast("double"), fraud=none):
        carried = row if ask == 0 else F.when(F.lit(False), row)
        return F.struct(at.alias("_us"), F.lit(ask).cast("int").alias("_ask"), carried.alias("_row"), count.alias("_n"),
                        total.alias("_s"), peak.alias("_max"), fraud.cast("long").alias("_f"))

    landed = F.array(point(known, None, F.lit(1).cast("long"), amount, F.col("amount").cast("double"), F.col("landed_fraud")))
    # A decision counts once its payment is known, and changes what the one before it said.
    said = lambda i: F.when(i == 0, F.col("landed_fraud")).otherwise(F.get("decisions", i - 1)["fraud"])
    decided = F.transform(F.coalesce("decisions", F.array()), lambda d, i: point(F.greatest(d["at"], known), None, fraud=d["fraud"] - said(i)))
    asked = F.when(F.col("label").isNotNull(), F.array(point(t - 1, 0), point(t - 1 - days * MICROS_PER_DAY, 1))).otherwise(F.array())
    points = df.select(F.col(id_col).alias("_id"), F.col(key).alias("_k"), F.inline(F.concat(
        landed, F.filter(decided, lambda d: d["_f"] != 0), asked)))
    running = running_totals(points.withColumn("_b", time_block(block_micros)), ("_n", "_s", "_f"), ("_max",)).filter("_ask IS NOT NULL")
    now = lambda c: F.max(F.when(F.col("_ask") == 0, F.col(c)))
    recent = lambda c: now(c) - F.max(F.when(F.col("_ask") == 1, F.col(c)))
    mean = lambda total, count: F.try_divide(total.cast("double"), count.cast("double"))
    return running.groupBy("_id").agg(
        F.first("_row", ignorenulls=True).alias("_row"), now("_n").alias("prior_count"), mean(now("_s"), now("_n")).alias("prior_avg_amount"),
        now("_max").alias("prior_max_amount"), mean(recent("_s"), recent("_n")).alias(f"prior_avg_amount_{days}d"),
        now("_f").alias("prior_fraud_count")).select(
        "_row.*", "prior_count", "prior_avg_amount", "prior_max_amount", f"prior_avg_amount_{days}d", "prior_fraud_count")
