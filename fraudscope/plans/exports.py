"""Ingest and export jobs: typing the raw feed, JSON Lines alerts and the CSV threshold report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudscope.operators import alerts as AL
from fraudscope.operators import monitor as M
from fraudscope.plans.common import table, unique_scored
from fraudscope.plans.monitoring import THRESHOLD_SWEEP_SQL as M_SWEEP_SQL
from fraudscope.session import run_dir
from fraudscope.sources import feed as FD
from fraudscope.sources import files as IO
from fraudscope.sources.appended_csv import read_appended
from fraudscope.sources.named_tables import publish_table
from fraudscope.sources.schemas import PAYMENTS

ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("score", T.DoubleType()), T.StructField("amount", T.DoubleType()),
    T.StructField("channel", T.StringType())])


def ingest_feed_records(spark: SparkSession, data_dir: str, out: str | None = None
                        ) -> DataFrame:
    """Type the landed feed (read with its all-text schema), quarantine unusable records with
    file, line and reason, and write the clean typed table; returns the table as written.

    Deterministic: rerunning on the same records rewrites the same table.
    """
    out = out or run_dir(spark, "feed")
    raw = table(spark, data_dir, "feed_records")
    parsed = FD.parse_feed(raw)
    IO.write_table(FD.quarantined(parsed), f"{out}/quarantine")
    IO.write_table(FD.clean_records(parsed), f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


INGEST_FEED_RECORDS_SQL = r"""WITH b AS (SELECT DISTINCT ON (source_file, line_no) * FROM feed_records
  WHERE transaction_id IS DISTINCT FROM 'transaction_id'),
t AS (SELECT source_file, line_no, transaction_id,
  CASE WHEN regexp_matches(trim(timestamp), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
       THEN try_cast(regexp_replace(trim(timestamp), 'Z$', '') AS TIMESTAMP) END AS ts,
  try_cast(trim(merchant_id) AS BIGINT) AS merchant_id,
  CASE WHEN regexp_matches(trim(amount), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN trim(amount)::DOUBLE END AS amount,
  lower(trim(channel)) AS channel, currency,
  CASE WHEN lower(trim(fraud)) IN ('1', 'true') THEN 1 WHEN lower(trim(fraud)) IN ('0', 'false') THEN 0 END AS is_fraud,
  CASE WHEN length(trim(mcc)) < 4 THEN lpad(trim(mcc), 4, '0') ELSE trim(mcc) END AS mcc,
  nullif(regexp_replace(card_number, '[^0-9]', '', 'g'), '') AS card_number
  FROM b),
c AS (SELECT * FROM t WHERE transaction_id IS NOT NULL AND ts IS NOT NULL AND amount > 0
      AND is_fraud IS NOT NULL)
SELECT transaction_id, ts, merchant_id, amount, channel, currency, is_fraud, mcc, card_number
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, line_no DESC) AS rn
      FROM c) WHERE rn = 1"""


def load_payments_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load payments that were appended to CSV files below ``path`` into a typed table, every row as
    often as it was landed; returns the table as written."""
    out = out or f"{run_dir(spark, 'payments')}/payments"
    IO.write_table(read_appended(spark, path, PAYMENTS), out)
    return spark.read.schema(PAYMENTS).parquet(out)


def export_alerts_jsonl(spark: SparkSession, data_dir: str, threshold: float = 800,
                        out: str | None = None) -> DataFrame:
    """Write the alerts as JSON Lines files and read them back under the declared schema."""
    out = out or f"{run_dir(spark, 'exports')}/alerts_jsonl"
    IO.write_jsonl(AL.alerts(unique_scored(spark, data_dir, AL.ALERT_COLUMNS), threshold), out)
    return IO.read_jsonl(spark, out, ALERT_SCHEMA)


EXPORT_ALERTS_JSONL_SQL = """SELECT transaction_id, scored_at, score, amount, channel
FROM (SELECT DISTINCT * FROM scored_feed) WHERE score > 800 AND NOT isnan(score)"""


def export_threshold_report_csv(spark: SparkSession, data_dir: str, name: str = "threshold_report",
                                root: str | None = None) -> DataFrame:
    """Publish the threshold sweep as the CSV report ``name``: one file with one header line. A rerun
    replaces the report. Returns the report as read back by its name."""
    sweep = M.threshold_sweep(unique_scored(spark, data_dir, ("transaction_id", "score", "is_fraud", "amount")))
    return publish_table(sweep, name, root, "csv")


EXPORT_THRESHOLD_REPORT_CSV_SQL = M_SWEEP_SQL
