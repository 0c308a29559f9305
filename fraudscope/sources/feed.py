"""Typing of the raw merchant feed (every field landed as text).

``parse_feed`` turns landed records into typed columns plus a rejection reason; clean records
(id present, time, positive amount and fraud flag all parsed) become the typed transaction
table and the rest go to quarantine with their file, line and reason. Everything is a
projection plus one aggregate per transaction id, so it scales with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import strip
from fraudscope.sources.schemas import FEED_RECORDS

ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
CLEAN_COLUMNS = ("transaction_id", "ts", "merchant_id", "amount", "channel", "currency",
                 "is_fraud", "mcc", "card_number")


def read_landed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Landed CSV or JSON Lines files read with the all-text feed schema (no inference).

    CSV files carry a header line; file and line columns are absent in the files themselves
    and are added from the file name when missing.
    """
    text_schema = FEED_RECORDS
    if fmt == "csv":
        df = spark.read.schema(text_schema).option("header", True).csv(path)
    else:
        df = spark.read.schema(text_schema).json(path)
    return df.withColumn("source_file", F.coalesce(F.col("source_file"), F.col("_metadata.file_path")))


def parse_time(col: Column) -> Column:
    """ISO-8601 with 'T' or a space, optional fraction, 'Z' or no zone (both UTC).

    The zone is made explicit before parsing, so the result does not depend on the session
    time zone; malformed text (or an impossible date) gives null.
    """
    text = strip(col)
    utc = F.concat(F.regexp_replace(F.regexp_replace(text, "Z$", ""), " ", "T"), F.lit("Z"))
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(utc))


def parse_feed(raw: DataFrame) -> DataFrame:
    """Typed columns and a ``reason`` (null for clean records) for every landed record.

    Repeated header lines (id equal to the literal column name) are dropped and records
    landed twice (same file and line) count once.
    """
    body = raw.filter(F.col("transaction_id").isNull()
                      | (F.col("transaction_id") != F.lit("transaction_id")))
    body = body.distinct()  # a file landed twice repeats (file, line) with identical fields
    amount_text = strip(F.col("amount"))
    fraud_text = F.lower(strip(F.col("fraud")))
    mcc_text = strip(F.col("mcc"))
    digits = F.regexp_replace(F.col("card_number"), r"[^0-9]", "")
    raw_text = F.struct(*[F.col(c) for c in ("timestamp", "merchant_id", "amount", "channel",
                                             "currency", "fraud", "mcc", "card_number")])
    typed = body.select(
        "source_file", "line_no", "transaction_id", raw_text.alias("raw"),
        parse_time(F.col("timestamp")).alias("ts"),
        F.expr("try_cast(trim(merchant_id) AS BIGINT)").alias("merchant_id"),
        F.when(amount_text.rlike(DECIMAL), amount_text.cast("double")).alias("amount"),
        F.lower(strip(F.col("channel"))).alias("channel"),
        F.col("currency"),
        F.when(fraud_text.isin("1", "true"), F.lit(1))
        .when(fraud_text.isin("0", "false"), F.lit(0)).alias("is_fraud"),
        F.when(F.length(mcc_text) < 4, F.lpad(mcc_text, 4, "0")).otherwise(mcc_text).alias("mcc"),
        F.when(F.length(digits) > 0, digits).alias("card_number"))
    reason = (F.when(F.col("transaction_id").isNull(), "missing transaction_id")
              .when(F.col("ts").isNull(), "unparseable timestamp")
              .when(F.col("amount").isNull(), "unparseable amount")
              .when(F.col("amount") <= 0, "non-positive amount")
              .when(F.col("is_fraud").isNull(), "unparseable fraud flag"))
    return typed.withColumn("reason", reason)


def clean_records(parsed: DataFrame) -> DataFrame:
    """One typed row per clean transaction id; among differing clean rows of one id, the one
    from the greatest (source_file, line_no) wins (a map-side ``max(struct)``)."""
    clean = parsed.filter(F.col("reason").isNull())
    latest = F.max(F.struct("source_file", "line_no",
                            *[c for c in CLEAN_COLUMNS if c != "transaction_id"])).alias("_r")
    return clean.groupBy("transaction_id").agg(latest).select(
        "transaction_id", *[F.col(f"_r.{c}").alias(c) for c in CLEAN_COLUMNS[1:]])


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected records with their file, line, reason and the original text fields."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "transaction_id", "raw.*")
