"""Audit jobs: drift of the model's inputs, compromised merchants, fairness of alerts and analysts' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import audits as AU
from fraudscope.operators import drift as DR
from fraudscope.plans.common import table, unique_payments, unique_scored
from fraudscope.plans.labels import VERSIONS_SQL, latest_labels
from fraudscope.plans.models import with_hour

NUMBERS, TEXTS = ("amount", "attempts", "hour"), ("entry_mode", "channel", "mcc", "card_type")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input and month: payments, share of nulls, and how far the values have moved from the
    first month's. A drift near 0 means that the model still sees what it was trained on."""
    pays = with_hour(unique_payments(spark, data_dir, ("transaction_id", "ts", "amount", "attempts", *TEXTS)).filter("ts IS NOT NULL"))
    return DR.monthly_drift(pays.withColumn("month", DR.month_of(F.col("ts"))), NUMBERS, TEXTS)


def _drift_sql() -> str:
    numbers = " UNION ALL ".join(f"SELECT '{c}' AS feature, month, {c}::DOUBLE AS x, NULL AS s FROM p" for c in NUMBERS)
    texts = " UNION ALL ".join(f"SELECT '{c}', month, NULL, {c} FROM p" for c in TEXTS)
    return f"""WITH p AS (SELECT DISTINCT transaction_id, date_trunc('month', ts)::DATE AS month, hour(ts) AS hour, amount, attempts,
    entry_mode, channel, mcc, card_type FROM payments WHERE ts IS NOT NULL),
v AS ({numbers} UNION ALL {texts}),
m AS (SELECT feature, month, count(*) AS payment_count, count(x) + count(s) AS n FROM v GROUP BY ALL),
f AS (SELECT min(month) AS first FROM p),
u AS (SELECT DISTINCT feature, x, s FROM v WHERE x IS NOT NULL OR s IS NOT NULL),
c AS (SELECT feature, month, x, s, count(*) AS k FROM v GROUP BY ALL),
g AS (SELECT u.feature, u.x, u.s, m.month, coalesce(k, 0) / nullif(n, 0) AS share FROM u JOIN m ON m.feature = u.feature
  LEFT JOIN c ON c.feature = u.feature AND c.month = m.month AND c.x IS NOT DISTINCT FROM u.x AND c.s IS NOT DISTINCT FROM u.s),
r AS (SELECT *, sum(share) OVER (PARTITION BY feature, month ORDER BY x) AS upto FROM g),
d AS (SELECT a.feature, a.month, CASE WHEN a.feature IN {NUMBERS} THEN max(abs(a.upto - b.upto)) ELSE sum(abs(a.share - b.share)) / 2 END AS drift
  FROM r a JOIN r b ON a.feature = b.feature AND a.x IS NOT DISTINCT FROM b.x AND a.s IS NOT DISTINCT FROM b.s
  WHERE b.month = (SELECT first FROM f) GROUP BY a.feature, a.month)
SELECT feature, month, payment_count, (payment_count - n) / payment_count AS null_share, drift
FROM m LEFT JOIN d USING (feature, month)"""


FEATURE_DRIFT_REPORT_SQL = _drift_sql()


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cards were compromised: merchants at which more cards than usual paid before their first fraud."""
    pays = unique_payments(spark, data_dir, ("transaction_id", "card_number", "ts", "merchant_id", "is_fraud")).filter(
        "card_number IS NOT NULL AND ts IS NOT NULL")
    names = table(spark, data_dir, "merchants").select("merchant_id", "merchant_name")
    return AU.purchase_points(pays).join(names, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "cards", "compromised_cards", "exposed_from", "exposed_to", "lift")


COMMON_PURCHASE_POINTS_SQL = """WITH p AS (SELECT DISTINCT transaction_id, card_number, ts, merchant_id, is_fraud FROM payments
  WHERE card_number IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT card_number, min(ts) FILTER (WHERE is_fraud = 1) AS first FROM p GROUP BY 1),
m AS (SELECT merchant_id, count(DISTINCT card_number) AS cards, count(DISTINCT card_number) FILTER (WHERE ts < first) AS compromised_cards,
    min(ts) FILTER (WHERE ts < first) AS exposed_from, max(ts) FILTER (WHERE ts < first) AS exposed_to
  FROM p JOIN c USING (card_number) WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT merchant_id, merchant_name, cards, compromised_cards, exposed_from, exposed_to,
  (compromised_cards / cards) / nullif((SELECT count(first) / count(*) FROM c), 0) AS lift
FROM m LEFT JOIN merchants USING (merchant_id)"""


def alert_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alerts, false alerts and detection fall on customers' age bands, segments and cities."""
    scored = unique_scored(spark, data_dir, ("transaction_id", "score", "is_fraud")).filter("is_fraud IS NOT NULL")
    payers = unique_payments(spark, data_dir, ("transaction_id", "customer_id"))
    people = table(spark, data_dir, "cardholders").select("customer_id", "age", "segment", "city")
    rows = scored.join(payers, "transaction_id", "left").join(people, "customer_id", "left")
    return AU.alert_rates(rows, {"age_band": AU.ten_year_band(F.col("age")), "segment": F.col("segment"), "city": F.col("city")})


ALERT_FAIRNESS_AUDIT_SQL = """WITH s AS (SELECT DISTINCT transaction_id, score, is_fraud FROM scored_feed WHERE is_fraud IS NOT NULL),
p AS (SELECT DISTINCT transaction_id, customer_id FROM payments),
r AS (SELECT is_fraud, coalesce(score > 800 AND NOT isnan(score), false) AS alert, segment, city,
    (age // 10 * 10) || '-' || (age // 10 * 10 + 9) AS age_band
  FROM s LEFT JOIN p USING (transaction_id) LEFT JOIN cardholders USING (customer_id)),
g AS (SELECT 'age_band' AS attribute, coalesce(age_band, 'unknown') AS customer_group, alert, is_fraud FROM r
  UNION ALL SELECT 'segment', coalesce(segment, 'unknown'), alert, is_fraud FROM r
  UNION ALL SELECT 'city', coalesce(city, 'unknown'), alert, is_fraud FROM r)
SELECT attribute, customer_group, count(*) AS scored, count(*) FILTER (WHERE alert) AS alerts, avg(alert::INTEGER) AS alert_rate,
  avg(alert::INTEGER) FILTER (WHERE is_fraud = 0) AS false_positive_rate, avg(alert::INTEGER) FILTER (WHERE is_fraud = 1) AS detection_rate
FROM g GROUP BY ALL"""


def analyst_verdict_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analyst's verdicts on alerts against the labels that the review rounds gave later."""
    return AU.verdict_review(table(spark, data_dir, "analyst_tags"), latest_labels(spark, data_dir))


ANALYST_VERDICT_REVIEW_SQL = f"""{VERSIONS_SQL},
t AS (SELECT analyst_id, transaction_id, arg_max(lower(trim(regexp_replace(tag, '\\s+', ' ', 'g'))), (tagged_at, tag_id)) AS tag
  FROM analyst_tags WHERE tag IS NOT NULL GROUP BY ALL),
c AS (SELECT analyst_id, count(*) AS verdicts, count(*) FILTER (WHERE tag = 'needs escalation') AS escalated,
    count(*) FILTER (WHERE tag = 'true positive' AND is_fraud) AS confirmed, count(*) FILTER (WHERE tag = 'true positive' AND NOT is_fraud) AS refuted,
    count(*) FILTER (WHERE tag = 'irrelevant' AND is_fraud) AS missed_fraud, count(*) FILTER (WHERE tag = 'irrelevant' AND NOT is_fraud) AS dismissed
  FROM t LEFT JOIN v3 USING (transaction_id) GROUP BY ALL)
SELECT *, (confirmed + dismissed) / nullif(confirmed + refuted + missed_fraud + dismissed, 0) AS accuracy FROM c"""
