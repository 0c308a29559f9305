"""Data-quality report over the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.quality import check_rows
from fraudscope.plans.common import table

#: Columns each landed table should always fill, and the key whose repeats are replays.
EXPECTATIONS = {
    "payments": (("transaction_id", "customer_id", "channel", "entry_mode", "currency",
                  "auth_code", "attempts", "ingested_at"), ("transaction_id",)),
    "scored_feed": (("transaction_id", "scored_at", "channel", "model_version"), ("transaction_id",)),
    "label_updates": (("transaction_id", "round_day", "confirmed_at", "source"),
                      ("transaction_id", "round_day")),
    "analyst_tags": (("tag_id", "transaction_id", "analyst_id", "tagged_at"), ("tag_id",)),
    "feed_records": (("amount", "currency", "line_no", "source_file"), ("source_file", "line_no")),
    "cardholders": (("customer_id", "first_name", "customer_since", "num_products", "segment"),
                    ("customer_id",)),
    "cards": (("card_number", "customer_id", "card_type", "card_expiry", "issued_on", "status"),
              ("card_number",)),
    "merchants": (("merchant_id", "merchant_name", "country", "onboarded_on"), ("merchant_id",)),
    "mcc_codes": (("mcc", "merchant_category"), ("mcc",)),
}


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed table and check, how many rows fail: nulls where a value is always
    expected, replayed keys, and for payments non-positive amounts and merchant category codes
    missing from the code table."""
    parts = []
    for name, (required, keys) in EXPECTATIONS.items():
        df = table(spark, data_dir, name)
        extra = []
        if name == "payments":
            codes = table(spark, data_dir, "mcc_codes").select(
                F.col("mcc").alias("_code"), F.lit(True).alias("_known")).distinct()
            df = df.join(codes, F.col("mcc") == F.col("_code"), "left")
            extra = [("non_positive", "amount", F.col("amount") <= 0),
                     ("unknown_code", "mcc", F.col("mcc").isNotNull() & F.col("_known").isNull())]
        parts.append(check_rows(df, name, required, keys, extra))
    return reduce(DataFrame.unionByName, parts)


def _report_sql() -> str:
    parts = []
    for name, (required, keys) in EXPECTATIONS.items():
        for c in required:
            parts.append(f"SELECT '{name}' AS \"table\", 'null' AS \"check\", '{c}' AS \"column\", "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM {name}")
        parts.append(f"SELECT '{name}', 'replayed', '{','.join(keys)}', count(*) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name})) FROM {name}")
    parts.append("SELECT 'payments', 'non_positive', 'amount', count(*) FILTER (WHERE amount <= 0) FROM payments")
    parts.append("SELECT 'payments', 'unknown_code', 'mcc', count(*) FROM payments "
                 "WHERE mcc IS NOT NULL AND mcc NOT IN (SELECT mcc FROM mcc_codes)")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = _report_sql()
