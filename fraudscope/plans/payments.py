"""Jobs over single payments: counts, rates, filters, keys, enrichment and rule scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import strip
from fraudscope.operators import aggregates as A
from fraudscope.operators import joins as J
from fraudscope.operators import prepare as P
from fraudscope.operators import rules as R
from fraudscope.plans.common import complete_payments, table, unique_payments

PAYMENT_COLUMNS = [
    "transaction_id", "ts", "txn_date", "ingested_at", "customer_id", "card_number",
    "card_type", "entry_mode", "channel", "amount", "currency", "mcc", "merchant_id",
    "merchant_name", "city", "txn_lat", "txn_lon", "device_type", "ip_address", "auth_code",
    "attempts", "is_fraud",
]

# A DuckDB macro-free expression of u(salt): first 8 hex digits of md5(salt:id) over 2^32.
_U = "(('0x' || substr(md5('{salt}:' || transaction_id), 1, 8))::BIGINT / 4294967296.0)"
DEDUP_PAYMENTS = "p AS (SELECT DISTINCT * FROM payments)"


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label (0, 1, null) over de-duplicated payments."""
    return A.label_counts(unique_payments(spark, data_dir, ["transaction_id", "is_fraud"]))


LABEL_COUNTS_SQL = f"WITH {DEDUP_PAYMENTS} SELECT is_fraud, count(*) AS rows FROM p GROUP BY 1"


def label_counts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (channel, label), sorted by channel then label with nulls first."""
    return A.label_counts_by(unique_payments(spark, data_dir, ["transaction_id", "channel", "is_fraud"]), "channel")


LABEL_COUNTS_BY_CHANNEL_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT channel, is_fraud, count(*) AS rows FROM p GROUP BY 1, 2
ORDER BY channel ASC NULLS FIRST, is_fraud ASC NULLS FIRST"""


def mcc_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category code (exact text), null codes as their own row."""
    return A.fraud_rate_by(unique_payments(spark, data_dir, ["transaction_id", "mcc", "is_fraud"]), "mcc")


MCC_FRAUD_RATE_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT mcc, count(*) AS total_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_ratio
FROM p GROUP BY mcc"""


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and fraud value per merchant; the marketplace merchant's 10% of rows
    collapse map-side like any other key."""
    return A.fraud_rate_by(unique_payments(spark, data_dir, ["transaction_id", "merchant_id", "is_fraud", "amount"]),
                           "merchant_id", amount="amount")


MERCHANT_FRAUD_RATE_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT merchant_id, count(*) AS total_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_ratio,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount
FROM p GROUP BY merchant_id"""


def attach_mcc_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete payment with its MCC's fraud rate (rates computed on complete rows)."""
    kept = complete_payments(spark, data_dir, ["transaction_id", "mcc", "is_fraud"])
    rates = A.fraud_rate_by(kept, "mcc", rate_name="fraud_ratio_per_mcc").select(
        "mcc", "fraud_ratio_per_mcc")
    return J.attach_fraud_rate(kept.select("transaction_id", "mcc", "is_fraud"), rates, "mcc").select(
        "transaction_id", "mcc", "is_fraud", "fraud_ratio_per_mcc")


COMPLETE_PAYMENTS = ("k AS (SELECT DISTINCT * FROM payments WHERE card_number IS NOT NULL "
                     "AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL)")
ATTACH_MCC_FRAUD_RATE_SQL = f"""WITH {COMPLETE_PAYMENTS},
r AS (SELECT mcc, (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_ratio_per_mcc
      FROM k GROUP BY mcc)
SELECT k.transaction_id, k.mcc, k.is_fraud, r.fraud_ratio_per_mcc FROM k LEFT JOIN r USING (mcc)"""


def drop_incomplete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with card, amount, time and MCC all present; repeats kept as they are."""
    return P.drop_incomplete(table(spark, data_dir, "payments"), keep_nan=True).select(*PAYMENT_COLUMNS)


DROP_INCOMPLETE_PAYMENTS_SQL = f"""SELECT {', '.join(PAYMENT_COLUMNS)} FROM payments
WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL"""


def lookback_payments(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30",
                      days: int = 30) -> DataFrame:
    """Payments dated in ``[as_of - days, as_of]``; the date bounds reach the scan."""
    return P.lookback(table(spark, data_dir, "payments"), as_of, days).select(
        "transaction_id", "txn_date", "customer_id", "amount", "merchant_id")


LOOKBACK_PAYMENTS_SQL = """SELECT transaction_id, txn_date, customer_id, amount, merchant_id
FROM payments WHERE txn_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'"""


def bad_payment_records(spark: SparkSession, data_dir: str, report: Observation | None = None) -> DataFrame:
    """Rows with a non-positive amount, no card type or no merchant.

    Their number is counted in the same pass: once the result was used, ``report`` holds it as
    ``bad_rows``, and query listeners find it under ``bad_payment_records``.
    """
    bad = P.bad_records(table(spark, data_dir, "payments")).select(
        "transaction_id", "amount", "card_type", "merchant_id")
    return bad.observe(report or "bad_payment_records", F.count(F.lit(1)).alias("bad_rows"))


BAD_PAYMENT_RECORDS_SQL = """SELECT transaction_id, amount, card_type, merchant_id FROM payments
WHERE coalesce(amount <= 0, false) OR card_type IS NULL OR merchant_id IS NULL"""


def high_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row with ``high_amount`` = 1 when the amount exceeds 500."""
    return P.high_amount(table(spark, data_dir, "payments")).select(
        "transaction_id", "amount", "high_amount")


HIGH_AMOUNT_FLAG_SQL = """SELECT transaction_id, amount,
CASE WHEN amount > 500 THEN 1 ELSE 0 END AS high_amount FROM payments"""


def sample_payments_by_key(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                           seed: str = "1") -> DataFrame:
    """A repeatable sample by key; the key filter runs before the de-duplication shuffle."""
    sampled = P.sample_by_key(table(spark, data_dir, "payments"), fraction, seed)
    return sampled.select("transaction_id", "amount", "is_fraud").distinct()


SAMPLE_PAYMENTS_BY_KEY_SQL = f"""SELECT DISTINCT transaction_id, amount, is_fraud FROM payments
WHERE {_U.format(salt='1')} < 0.05"""


def payment_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A content-derived key per distinct payment (SHA-256 of its id)."""
    ids = table(spark, data_dir, "payments").select("transaction_id").distinct()
    return P.with_row_key(ids, ["transaction_id"])


def lookup_transaction(spark: SparkSession, data_dir: str,
                       transaction_id: str | None = None) -> DataFrame:
    """One payment by id (copies give one row). Without an id, the first id in text order is
    looked up, so the job always has something to find."""
    pays = table(spark, data_dir, "payments")
    if transaction_id is None:
        transaction_id = pays.agg(F.min("transaction_id")).first()[0]
    return P.get_transaction(pays, transaction_id).dropDuplicates(["transaction_id"]).select(
        *PAYMENT_COLUMNS)


LOOKUP_TRANSACTION_SQL = f"""SELECT DISTINCT {', '.join(PAYMENT_COLUMNS)} FROM payments
WHERE transaction_id = (SELECT min(transaction_id) FROM payments)"""


def enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, cardholder and card attributes per distinct payment.

    All three joins are left to the planner, which broadcasts a table it measures as small.
    """
    pays = unique_payments(spark, data_dir,
                           ["transaction_id", "customer_id", "card_number", "mcc", "amount"])
    codes = table(spark, data_dir, "mcc_codes").select(
        "mcc", strip("merchant_category").alias("merchant_category"))
    out = J.enrich(pays, codes, "mcc", {"merchant_category": "merchant_category"},
                   defaults={"merchant_category": "Unknown"})
    out = J.enrich(out, table(spark, data_dir, "cardholders"), "customer_id",
                   {"age": "age", "segment": "segment"})
    out = J.enrich(out, table(spark, data_dir, "cards"), "card_number",
                   {"status": "card_status", "card_expiry": "card_expiry"})
    return out.select("transaction_id", "customer_id", "card_number", "mcc", "amount",
                      "merchant_category", "age", "segment", "card_status", "card_expiry")


ENRICH_PAYMENTS_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT p.transaction_id, p.customer_id, p.card_number, p.mcc, p.amount,
       coalesce(trim(m.merchant_category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'Unknown') AS merchant_category,
       h.age, h.segment, c.status AS card_status, c.card_expiry
FROM p LEFT JOIN mcc_codes m ON p.mcc = m.mcc
LEFT JOIN cardholders h ON p.customer_id = h.customer_id
LEFT JOIN cards c ON p.card_number = c.card_number"""


def rule_risk_score_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic rule score on the raw feed, one row per (source_file, line_no)."""
    feed = table(spark, data_dir, "feed_records").filter(
        F.col("transaction_id").isNull() | (F.col("transaction_id") != "transaction_id"))
    feed = feed.distinct().select(
        "source_file", "line_no", "transaction_id",
        F.expr("try_cast(trim(merchant_id) AS BIGINT)").alias("merchant_id"),
        F.expr("try_cast(trim(amount) AS DOUBLE)").alias("amount"),
        F.lower(F.trim(F.col("channel"))).alias("channel"))
    return feed.select("source_file", "line_no", "transaction_id",
                       R.risk_score(0.04, R.basic_feed_rules()).alias("risk_score"))


RULE_RISK_SCORE_BASIC_SQL = """WITH f AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, transaction_id,
         try_cast(trim(merchant_id) AS BIGINT) AS merchant_id,
         try_cast(trim(amount) AS DOUBLE) AS amount, lower(trim(channel)) AS channel
  FROM feed_records WHERE transaction_id IS DISTINCT FROM 'transaction_id')
SELECT source_file, line_no, transaction_id,
  least(0.99, 0.04 + CASE WHEN merchant_id IN (101, 202, 303) THEN 0.05 ELSE 0 END
                   + CASE WHEN amount > 800 THEN 0.02 ELSE 0 END
                   + CASE WHEN channel = 'online' THEN 0.01 ELSE 0 END) AS risk_score
FROM f"""


def rule_risk_score_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rule score; the merchant's risk tier comes from a left join to merchants."""
    pays = unique_payments(spark, data_dir, ["transaction_id", "merchant_id", "amount",
                                             "card_type", "attempts"])
    tiers = table(spark, data_dir, "merchants").select("merchant_id", "risk_tier")
    joined = pays.join(tiers, "merchant_id", "left")
    rules = R.card_rules(F.col("risk_tier") == "high")
    return joined.select("transaction_id", R.risk_score(0.03, rules).alias("risk_score"))


RULE_RISK_SCORE_CARD_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT p.transaction_id,
  least(0.99, 0.03 + CASE WHEN m.risk_tier = 'high' THEN 0.04 ELSE 0 END
                   + CASE WHEN p.amount > 1000 THEN 0.02 ELSE 0 END
                   + CASE WHEN p.card_type = 'debit' THEN 0.03 ELSE 0 END
                   + CASE WHEN p.attempts > 3 THEN 0.03 ELSE 0 END) AS risk_score
FROM p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id"""


def rule_flag_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when any rule holds: manual entry, amount over 300, unusual category, or a 20%
    chance in the watched city."""
    pays = unique_payments(spark, data_dir, ["transaction_id", "entry_mode", "amount", "mcc",
                                             "city"])
    return pays.select("transaction_id", R.flag_any(R.any_rules()).alias("is_flagged"))


RULE_FLAG_ANY_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT transaction_id, CASE WHEN coalesce(entry_mode = 'manual', false)
  OR coalesce(amount > 300, false)
  OR coalesce(mcc IS NOT NULL AND mcc NOT IN ('5411', '5812'), false)
  OR coalesce(city = 'Ostfenmouth' AND {_U.format(salt='flag_any')} < 0.2, false)
  THEN 1 ELSE 0 END AS is_flagged FROM p"""


def rule_flag_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 only when every rule holds: risky category, 100 < amount < 500, age 20-30, and a
    card-type-dependent chance. Age comes from the cardholder."""
    pays = unique_payments(spark, data_dir, ["transaction_id", "customer_id", "mcc", "amount",
                                             "card_type"])
    ages = table(spark, data_dir, "cardholders").select("customer_id", "age")
    joined = pays.join(ages, "customer_id", "left")
    return joined.select("transaction_id", R.flag_all(R.all_rules()).alias("is_flagged"))


RULE_FLAG_ALL_SQL = f"""WITH {DEDUP_PAYMENTS}
SELECT p.transaction_id, CASE WHEN coalesce(p.mcc IN ('5732', '5812', '5094')
  AND p.amount > 100 AND p.amount < 500 AND h.age BETWEEN 20 AND 30
  AND ((p.card_type = 'credit' AND {_U.format(salt='flag_all')} < 0.02)
    OR (p.card_type = 'debit' AND {_U.format(salt='flag_all')} < 0.01)), false)
  THEN 1 ELSE 0 END AS is_flagged
FROM p LEFT JOIN cardholders h ON p.customer_id = h.customer_id"""


def relabel_by_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the label: amount over 900, or a repeatable 3% chance."""
    pays = unique_payments(spark, data_dir, ["transaction_id", "amount"])
    return R.relabel(pays, R.amount_or_chance())


RELABEL_BY_AMOUNT_RULE_SQL = f"""SELECT DISTINCT transaction_id, amount,
CASE WHEN coalesce(amount > 900, false) OR {_U.format(salt='relabel')} < 0.03 THEN 1 ELSE 0 END
  AS is_fraud FROM payments"""


def approx_distinct_merchants_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment count and a HyperLogLog++ estimate of distinct merchants per customer."""
    return A.approx_distinct_per(
        unique_payments(spark, data_dir, ["transaction_id", "customer_id", "merchant_id"]),
        "customer_id", "merchant_id")


def approx_card_amount_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and a sketch-based 95th percentile of amount per card."""
    pays = unique_payments(spark, data_dir, ["transaction_id", "card_number", "amount"]).filter(
        F.col("card_number").isNotNull() & F.col("amount").isNotNull())
    return A.approx_quantile_per(pays, "card_number", "amount", 0.95)


def uniform_sql(salt: str) -> str:
    """The DuckDB form of ``functions.uniform`` over ``transaction_id``."""
    return _U.format(salt=salt)

