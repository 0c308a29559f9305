"""Label-maturity jobs: day-0 labels saved as version 0 and the 30, 60 and 90-day review
rounds merged in as versions 1 to 3, then read back by version. Reports take the ``path`` of saved
versions; without one they build them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import joins as J
from fraudscope.operators import labels as L
from fraudscope.operators.point_in_time import decisions_per_row
from fraudscope.plans.common import table, unique_payments
from fraudscope.session import run_dir

ROUNDS = (30, 60, 90)


def day0_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments with their boolean label as landed (key, date and label only: each
    version is a full copy, so only what versions need is kept)."""
    return unique_payments(spark, data_dir, ["transaction_id", "txn_date", "is_fraud"]).select(
        "transaction_id", "txn_date", F.col("is_fraud").cast("boolean").alias("is_fraud"))


def round_updates(spark: SparkSession, data_dir: str, day: int) -> DataFrame:
    """The decisions of one review round, exact repeats counted once."""
    return (table(spark, data_dir, "label_updates").filter(F.col("round_day") == day)
            .dropDuplicates())


def build_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Save versions 0 to 3 under ``path`` (a fresh run folder by default); returns it."""
    path = path or f"{run_dir(spark, 'labels')}/payment_labels"
    rounds = [(f"day {d}", round_updates(spark, data_dir, d)) for d in ROUNDS]
    L.apply_label_rounds(day0_labels(spark, data_dir), path, rounds)
    return path


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(transaction_id, is_fraud: 0, 1 or null) of every payment after the last review round: the decision
    of the payment's last round, or the landed label without one."""
    decided = decisions_per_row(table(spark, data_dir, "label_updates")).select("transaction_id", "final")
    return unique_payments(spark, data_dir, ("transaction_id", "is_fraud")).join(decided, "transaction_id", "left").select(
        "transaction_id", F.when(F.col("final").isNotNull(), F.col("final.label")).otherwise(F.col("is_fraud")).alias("is_fraud"))


def label_maturity_rounds(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per saved version: operation, rows, rows known to be fraud and their percentage."""
    path = path or build_versions(spark, data_dir)
    report = L.label_maturity(L.read_all_versions(spark, path), L.snapshot_history(spark, path))
    ops = L.snapshot_history(spark, path).select("version", "operation")
    return report.join(ops, "version").select(
        "version", "operation", "row_count", "fraud_count", "pct_fraud_known").orderBy("version")


def _versions_sql() -> str:
    parts = ["v0 AS (SELECT DISTINCT transaction_id, txn_date, is_fraud::BOOLEAN AS is_fraud "
             "FROM payments)"]
    for i, d in enumerate(ROUNDS, start=1):
        parts.append(
            f"u{i} AS (SELECT DISTINCT transaction_id, is_fraud FROM label_updates WHERE round_day = {d})")
        parts.append(
            f"v{i} AS (SELECT v.transaction_id, v.txn_date, CASE WHEN u.transaction_id IS NOT NULL "
            f"THEN u.is_fraud ELSE v.is_fraud END AS is_fraud FROM v{i - 1} v "
            f"LEFT JOIN u{i} u USING (transaction_id))")
    allv = " UNION ALL ".join(f"SELECT {i} AS version, * FROM v{i}" for i in range(len(ROUNDS) + 1))
    parts.append(f"allv AS ({allv})")
    return "WITH " + ",\n".join(parts)


VERSIONS_SQL = _versions_sql()

LABEL_MATURITY_ROUNDS_SQL = f"""{VERSIONS_SQL}
SELECT version::INTEGER AS version, CASE WHEN version = 0 THEN 'WRITE' ELSE 'MERGE' END AS operation,
  count(*) AS row_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
  round(100.0 * count(*) FILTER (WHERE is_fraud) / count(*), 2)::DOUBLE AS pct_fraud_known
FROM allv GROUP BY version ORDER BY version"""


def label_snapshot_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The history of the four saved versions: version, save time, operation."""
    path = path or build_versions(spark, data_dir)
    return L.snapshot_history(spark, path).select("version", "saved_at", "operation")


def read_label_snapshot(spark: SparkSession, data_dir: str, version: int = 2,
                        path: str | None = None) -> DataFrame:
    """The labels as they were at ``version`` (2: after the 30 and 60-day reviews)."""
    path = path or build_versions(spark, data_dir)
    return L.read_snapshot(spark, path, version).select("transaction_id", "is_fraud")


READ_LABEL_SNAPSHOT_SQL = f"{VERSIONS_SQL} SELECT transaction_id, is_fraud FROM v2"


def label_maturity_curve(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Percentage of payments known to be fraud at each version."""
    path = path or build_versions(spark, data_dir)
    return L.label_maturity(L.read_all_versions(spark, path), L.snapshot_history(spark, path)).select(
        "version", "pct_fraud_known").orderBy("version")


LABEL_MATURITY_CURVE_SQL = f"""{VERSIONS_SQL}
SELECT version::INTEGER AS version,
  round(100.0 * count(*) FILTER (WHERE is_fraud) / count(*), 2)::DOUBLE AS pct_fraud_known
FROM allv GROUP BY version ORDER BY version"""


def compare_label_versions(spark: SparkSession, data_dir: str, old: int = 0, new: int = 3,
                           path: str | None = None) -> DataFrame:
    """Label counts of day-0 and post-90-day labels side by side."""
    path = path or build_versions(spark, data_dir)
    return L.compare_versions(L.read_snapshot(spark, path, old), L.read_snapshot(spark, path, new))


COMPARE_LABEL_VERSIONS_SQL = f"""{VERSIONS_SQL},
a AS (SELECT is_fraud, count(*) AS n FROM v0 GROUP BY 1),
b AS (SELECT is_fraud, count(*) AS n FROM v3 GROUP BY 1)
SELECT coalesce(a.is_fraud, b.is_fraud) AS is_fraud, coalesce(a.n, 0) AS rows_old,
       coalesce(b.n, 0) AS rows_new
FROM a FULL JOIN b ON a.is_fraud IS NOT DISTINCT FROM b.is_fraud"""


def cutoff_vs_snapshot(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-31",
                       version: int = 1, path: str | None = None) -> DataFrame:
    """Label leakage: today's labels (version 3) cut at a date against the labels truly known
    in the earlier snapshot."""
    path = path or build_versions(spark, data_dir)
    current = L.cutoff_counts(L.read_snapshot(spark, path), cutoff, "current")
    snap = L.cutoff_counts(L.read_snapshot(spark, path, version), cutoff, "snapshot")
    return current.crossJoin(snap)


CUTOFF_VS_SNAPSHOT_SQL = f"""{VERSIONS_SQL}
SELECT (SELECT count(*) FROM v3 WHERE txn_date <= DATE '2025-03-31') AS current_rows,
  (SELECT count(*) FILTER (WHERE is_fraud) FROM v3 WHERE txn_date <= DATE '2025-03-31') AS current_fraud,
  (SELECT count(*) FROM v1 WHERE txn_date <= DATE '2025-03-31') AS snapshot_rows,
  (SELECT count(*) FILTER (WHERE is_fraud) FROM v1 WHERE txn_date <= DATE '2025-03-31') AS snapshot_fraud"""


def label_from_confirmed_ids(spark: SparkSession, data_dir: str, day: int = 30) -> DataFrame:
    """Label true exactly for payments confirmed as fraud in the 30-day review."""
    confirmed = table(spark, data_dir, "label_updates").filter(
        (F.col("round_day") == day) & (F.col("is_fraud") == F.lit(True)))
    ids = table(spark, data_dir, "payments").select("transaction_id").distinct()
    return J.label_from_ids(ids, confirmed)


LABEL_FROM_CONFIRMED_IDS_SQL = """SELECT p.transaction_id, c.transaction_id IS NOT NULL AS is_fraud
FROM (SELECT DISTINCT transaction_id FROM payments) p
LEFT JOIN (SELECT DISTINCT transaction_id FROM label_updates WHERE round_day = 30 AND is_fraud) c
USING (transaction_id)"""


def merge_label_updates(spark: SparkSession, data_dir: str, day: int = 60,
                        path: str | None = None) -> DataFrame:
    """Merge the 60-day decisions into the day-0 labels and save the result as a new version
    of the label table (duplicate source keys are rejected before anything is written)."""
    path = path or f"{run_dir(spark, 'labels')}/merged_labels"
    target = day0_labels(spark, data_dir)
    L.save_snapshot(target, path, "WRITE")
    merged = J.merge_labels(L.read_snapshot(spark, path, 0), round_updates(spark, data_dir, day))
    version = L.save_snapshot(merged, path, "MERGE")
    return L.read_snapshot(spark, path, version).select("transaction_id", "is_fraud")


MERGE_LABEL_UPDATES_SQL = """WITH t AS (SELECT DISTINCT transaction_id, is_fraud::BOOLEAN AS is_fraud FROM payments),
u AS (SELECT DISTINCT transaction_id, is_fraud FROM label_updates WHERE round_day = 60)
SELECT t.transaction_id, CASE WHEN u.transaction_id IS NOT NULL THEN u.is_fraud ELSE t.is_fraud END AS is_fraud
FROM t LEFT JOIN u USING (transaction_id)"""


def label_reversals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How each review round moved the labels: per consecutive pair of saved versions and
    (old, new) label, the payments whose label changed, including rounds that reverse an
    earlier decision or leave it undetermined."""
    path = path or build_versions(spark, data_dir)
    return L.label_transitions(L.read_all_versions(spark, path))


LABEL_REVERSALS_SQL = f"""{VERSIONS_SQL},
pairs AS (SELECT a.version AS from_version, b.version AS to_version, a.is_fraud AS old_label,
                 b.is_fraud AS new_label
          FROM allv a JOIN allv b ON a.transaction_id = b.transaction_id AND b.version = a.version + 1)
SELECT from_version::INTEGER AS from_version, to_version::INTEGER AS to_version, old_label, new_label,
       count(*) AS rows
FROM pairs WHERE old_label IS DISTINCT FROM new_label GROUP BY ALL"""
