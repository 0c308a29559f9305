"""Streaming monitors of the live feeds.

* Running counts and histograms use the batch aggregate expressions in complete mode. No
  watermark is set: late rows count like any other, so state holds one row per group
  (labels, channels and fixed bins: a bounded number of groups).
* ``monitor_stream`` removes redelivered transaction ids with streaming de-duplication before
  the running threshold sweep; that state holds one entry per id, spread across the state
  store's partitions.
* ``monitor_recent`` keeps the newest ``n`` rows in a small table written per batch id, so a
  replayed batch rewrites exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators import monitor as M
from fraudscope.operators.prepare import clean_score
from fraudscope.streaming.sources import complete_to_table, trigger_writer, write_batch


def running_label_counts(sdf: DataFrame, segment: str | None = None, label: str = "is_fraud"
                         ) -> DataFrame:
    keys = [segment, label] if segment else [label]
    return sdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def running_fixed_histogram(sdf: DataFrame, col: str = "amount", width: float = 50.0,
                            bins: int = 20) -> DataFrame:
    x = F.col(col)
    return (sdf.filter(x.isNotNull() & ~F.isnan(x)).groupBy(M.fixed_bin(x, width, bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows")))


def running_sweep(sdf: DataFrame, thresholds: Sequence[int] = M.THRESHOLDS,
                  key: str = "transaction_id") -> DataFrame:
    """One-row running state: headline counts plus per-threshold sweep columns."""
    deduped = sdf.dropDuplicates([key])
    return deduped.agg(*M.kpi_columns(), *M.sweep_columns(thresholds))


def sweep_report(state: DataFrame, thresholds: Sequence[int] = M.THRESHOLDS) -> DataFrame:
    """Per-threshold rows carrying the overall counts, from the one-row running state."""
    rows = M.sweep_rows(state, thresholds, keep=("total_rows", "fraud_rows", "scored_rows",
                                                 "missed_fraud"))
    return rows.select("threshold", "total_rows", "fraud_rows", "scored_rows", "missed_fraud",
                       "flagged", "fraud_caught", "fraud_detection_rate",
                       "fraud_value_detection_rate")


def monitor_stream(sdf: DataFrame, out: str, checkpoint: str,
                   thresholds: Sequence[int] = M.THRESHOLDS, **trigger):
    """Keep the counts and threshold sweep over everything received so far in ``out``."""
    return complete_to_table(running_sweep(sdf, thresholds), out, checkpoint,
                             shape=lambda b: sweep_report(b, thresholds), **trigger)


def monitor_recent(sdf: DataFrame, state: str, out: str, checkpoint: str, n: int = 1000,
                   small_n: int = 200, threshold: float = 800, ts: str = "scored_at",
                   key: str = "transaction_id", bins: int = 20, **trigger):
    """Keep detection metrics and score histograms over the newest ``n`` rows current.

    For batch ``b``: newest rows = top ``n`` of (rows saved by the latest earlier batch, plus
    this batch's rows), ids counted once; saved to ``state/batch=b``, and the reports to
    ``out/<report>/batch=b`` (read with ``read_latest``). Re-running batch ``b`` reads the same
    earlier state and rewrites only its own folders.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = clean_score(batch)
        try:
            saved = spark.read.parquet(state)
            earlier = saved.filter(F.col("batch") < batch_id)
            last = earlier.agg(F.max("batch")).first()[0]
            prior = earlier.filter(F.col("batch") == last).drop("batch") if last is not None else None
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            prior = None
        pool = rows if prior is None else prior.unionByName(rows)
        newest = M.most_recent(pool.dropDuplicates([key]), n, ts, key)
        write_batch(newest, state, batch_id)
        kept = spark.read.parquet(f"{state}/batch={batch_id}")
        write_batch(M.detection_rates(kept.agg(*M.detection_columns(threshold))),
                    f"{out}/detection", batch_id)
        write_batch(M.histogram(kept, "score", bins), f"{out}/histogram_{n}", batch_id)
        write_batch(M.histogram(M.most_recent(kept, small_n, ts, key), "score", bins),
                    f"{out}/histogram_{small_n}", batch_id)

    writer = sdf.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return trigger_writer(writer, **trigger).start()


def alert_stream(sdf: DataFrame, path: str, checkpoint: str, threshold: float = 800,
                 key: str = "transaction_id", **trigger):
    """Append one alert per transaction id above ``threshold`` to ``path``.

    Streaming de-duplication keeps the ids already alerted in the checkpointed state, so a
    redelivered payment never alerts twice, across batches and restarts. No watermark: a
    redelivery may come at any time.
    """
    from fraudscope.operators.alerts import alerts
    from fraudscope.streaming.sources import append_stream
    return append_stream(alerts(sdf, threshold).dropDuplicates([key]), path, checkpoint, **trigger)
