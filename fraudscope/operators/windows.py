"""Per-key time-ordered operators: trailing averages, newest rows, last N and baselines.

Where only one row per key is wanted (``latest_per_key``) a ``max(struct(...))`` aggregate is
used instead of a window: it combines map-side, so a very busy card never lands whole on one
task. Top-N per key uses ``row_number() <= n``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


#: Exact decimal type for running sums of money (no cancellation error in differences).
_SUM_TYPE = "decimal(38,10)"


def time_block(micros: int = MICROS_PER_DAY) -> Column:
    """The number of the time block that a point at ``_us`` (microseconds) lies in."""
    return F.floor(F.col("_us") / F.lit(micros)).cast("long")


def running_totals(points: DataFrame, sums: Sequence[str], peaks: Sequence[str] = (),
                   at: str = "_us") -> DataFrame:
    """``points`` with every measure replaced by its total (``sums``) or maximum (``peaks``) over all
    points of the same key ``_k`` up to and including the point's place ``at`` (a time or a value).

    No task holds a whole key: ``_b`` deals a key's points over blocks that ascend with ``at``; per key, the
    running totals over the blocks (one row per block, a short series even for the busiest key)
    give what each block starts from, and a RANGE frame adds the points inside it.
    """
    measures = [(c, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b) for c in sums]
    measures += [(c, F.max, lambda a, b: F.greatest(a, b)) for c in peaks]
    buckets = points.groupBy("_k", "_b").agg(*[total(c).alias(c) for c, total, _ in measures])
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("_k", "_b", *[total(c).over(earlier).alias(f"_start{c}") for c, total, _ in measures])
    inside = (Window.partitionBy("_k", "_b").orderBy(at)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    kept = [c for c in points.columns if c not in (*sums, *peaks, "_b")]
    return points.join(starts, ["_k", "_b"]).select(*kept, *[
        add(F.col(f"_start{c}"), total(c).over(inside)).alias(c) for c, total, add in measures])


def trailing_totals(df: DataFrame, spans: Mapping[str, int], key: str = "card_number",
                    ts: str = "ts", value: str = "amount", id_col: str = "transaction_id",
                    block_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``df`` plus, per span, rows, non-null values and their sum over ``[t - span, t]`` of the key.

    ``spans`` maps a label to a length in microseconds. Both ends are included to the
    microsecond and rows with the same time are inside each other's frames. ``df`` must be
    unique on ``id_col`` with non-null ``key`` and ``ts``. Adds ``_rows_{label}``, ``_vals_{label}`` and
    ``_sum_{label}`` (an exact decimal).

    Every row becomes a point that carries it, and a weightless point per span just before its
    window; the difference of their running totals is the window's. The rows are neither joined
    back nor sorted by key.
    """
    us, amount = F.unix_micros(F.col(ts)), F.col(value).cast(_SUM_TYPE)
    row = F.struct(*[F.col(c) for c in df.columns])
    nothing = {"_s": F.lit(0).cast(_SUM_TYPE), "_c": F.lit(0).cast("long"), "_r": F.lit(0).cast("long")}
    weight = {"_s": F.coalesce(amount, nothing["_s"]), "_c": F.when(amount.isNotNull(), 1).otherwise(0).cast("long"),
              "_r": F.lit(1).cast("long")}

    def point(p: int, at, carried, measures: dict):
        return F.struct(F.lit(p).alias("_p"), at.alias("_us"), carried.alias("_row"),
                        *[c.alias(name) for name, c in measures.items()])

    points = df.select(F.col(id_col).alias("_id"), F.col(key).alias("_k"), F.inline(F.array(
        point(0, us, row, weight),
        *[point(i, us - F.lit(span + 1), F.when(F.lit(False), row), nothing) for i, span in enumerate(spans.values(), 1)])))
    running = running_totals(points.withColumn("_b", time_block(block_micros)), list(nothing))
    at = lambda p, c: F.max(F.when(F.col("_p") == p, F.col(c)))
    per_row = running.groupBy("_id").agg(F.first("_row", ignorenulls=True).alias("_row"), *[
        (at(0, c) - at(i, c)).alias(f"{name}{label}") for i, label in enumerate(spans, 1)
        for c, name in (("_r", "_rows_"), ("_c", "_vals_"), ("_s", "_sum_"))])
    return per_row.select("_row.*", *[c for c in per_row.columns if c not in ("_id", "_row")])


def rolling_avg(df: DataFrame, key: str = "card_number", ts: str = "ts", value: str = "amount",
                days: Sequence[int] = (7, 30, 60), name: str = "avg_{value}_{n}d",
                id_col: str = "transaction_id", block_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Trailing mean of ``value`` over ``[t - N days, t]`` on every row, per key.

    Both ends are included to the microsecond and rows with the same time are inside each
    other's frames; null values are ignored and a frame without values gives null. Built on
    ``trailing_totals`` (exact decimal sums), so a key with a large share of all rows is split
    across (key, day) buckets instead of being sorted in one task.
    """
    totals = trailing_totals(df, {str(n): n * MICROS_PER_DAY for n in days}, key, ts, value, id_col, block_micros)
    return totals.select(*df.columns, *[
        F.try_divide(F.col(f"_sum_{n}").cast("double"), F.col(f"_vals_{n}").cast("double")).alias(name.format(value=value, n=n))
        for n in days])


def velocity(df: DataFrame, spans: Mapping[str, int], key: str = "card_number", ts: str = "ts",
             value: str = "amount", id_col: str = "transaction_id",
             block_micros: int = 3_600_000_000) -> DataFrame:
    """Per row: payments (``tx_count_{label}``) and summed amount (``amount_{label}``, null
    without amounts) of the same key over each trailing span, the row itself included. Built on
    ``trailing_totals``, like ``rolling_avg``.
    """
    cols = []
    for lab in spans:
        cols += [F.col(f"_rows_{lab}").alias(f"tx_count_{lab}"),
                 F.when(F.col(f"_vals_{lab}") > 0, F.col(f"_sum_{lab}").cast("double"))
                 .alias(f"amount_{lab}")]
    return trailing_totals(df, spans, key, ts, value, id_col, block_micros).select(*df.columns, *cols)


def latest_per_key(df: DataFrame, key: str = "card_number", ts: str = "ts",
                   id_col: str = "transaction_id", cols: Sequence[str] = ()) -> DataFrame:
    """The newest row per key: greatest time, ties to the greatest id (text order)."""
    carried = [c for c in cols if c not in (key, ts, id_col)]
    newest = F.max(F.struct(F.col(ts).alias(ts), F.col(id_col).alias(id_col),
                            *[F.col(c).alias(c) for c in carried])).alias("_row")
    return df.groupBy(key).agg(newest).select(key, *[F.col(f"_row.{c}").alias(c)
                                                     for c in (id_col, ts, *carried)])


def recency_window(key: str, ts: str = "ts", id_col: str = "transaction_id"):
    return Window.partitionBy(key).orderBy(F.col(ts).desc(), F.col(id_col).desc())


def last_n_per_key(df: DataFrame, key: str = "customer_id", n: int = 10, ts: str = "ts",
                   id_col: str = "transaction_id", rank_col: str = "recency_rank") -> DataFrame:
    """Each key's ``n`` most recent rows (time descending, then id descending), ranked from 1."""
    ranked = df.withColumn(rank_col, F.row_number().over(recency_window(key, ts, id_col)))
    return ranked.filter(F.col(rank_col) <= n)


def compare_to_recent(df: DataFrame, key: str = "customer_id",
                      features: Sequence[str] = ("amount", "attempts"), n: int = 20,
                      ts: str = "ts", id_col: str = "transaction_id") -> DataFrame:
    """Each row's features beside their mean over the key's ``n`` most recent rows.

    The baseline is key-wide (it may include the row itself and later rows). Output is long:
    one row per (row, feature) with ``value`` and ``recent_mean``. Plan: top-n per key with a
    partial group limit, a per-key average, and one join back to the rows.
    """
    recent = last_n_per_key(df, key, n, ts, id_col, "_rank")
    baseline = recent.groupBy(key).agg(*[F.avg(F.col(f).cast("double")).alias(f"_mean_{f}")
                                         for f in features])
    joined = df.join(baseline, key, "left")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               F.col(f).cast("double").alias("value"),
                               F.col(f"_mean_{f}").alias("recent_mean")) for f in features])
    return joined.select(id_col, key, F.inline(pairs))


def most_recent_ranked(df: DataFrame, n: int, ts: str = "ts", id_col: str = "transaction_id",
                       position: str = "position") -> DataFrame:
    """The ``n`` newest rows with their position (1 = newest); ties broken by id descending.

    A global top-k (``TakeOrderedAndProject``); the position window runs over those ``n`` rows
    only.
    """
    top = df.orderBy(F.col(ts).desc(), F.col(id_col).desc()).limit(n)
    return top.withColumn(position, F.row_number().over(
        Window.orderBy(F.col(ts).desc(), F.col(id_col).desc())))
