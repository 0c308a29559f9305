"""Monitoring and evaluation jobs over the production scorer's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import alerts as AL
from fraudscope.operators import evaluate as E
from fraudscope.operators import labels as L
from fraudscope.operators import monitor as M
from fraudscope.operators import prepare as P
from fraudscope.plans.common import table, unique_payments, unique_scored
from fraudscope.session import run_dir

DEDUP = "s AS (SELECT DISTINCT * FROM scored_feed)"
OUTCOME = ("transaction_id", "score", "is_fraud", "amount")
CLEAN = ("c AS (SELECT transaction_id, scored_at, amount, is_fraud, channel, "
         "CASE WHEN isnan(score) THEN NULL ELSE score END AS score, "
         "CASE WHEN isnan(challenger_score) THEN NULL ELSE challenger_score END AS challenger_score "
         "FROM (SELECT DISTINCT * FROM scored_feed))")


def _hist_sql(values: str, bins: int) -> str:
    """Equal-width histogram with every bin present, edges corrected exactly as the job does."""
    return f"""WITH v AS ({values}),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / {bins}.0 AS w FROM st),
g AS (SELECT x, floor((x - lo) / w) AS g, lo, w FROM v, w),
b AS (SELECT least(greatest(CASE WHEN x < lo + g * w THEN g - 1
                                 WHEN x >= lo + (g + 1) * w THEN g + 1 ELSE g END, 0), {bins - 1})::INTEGER AS bin
      FROM g),
cnt AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT i.bin::INTEGER AS bin, lo + i.bin * w AS lower, lo + (i.bin + 1) * w AS upper,
       coalesce(cnt.rows, 0)::BIGINT AS rows
FROM range({bins}) AS i(bin) CROSS JOIN w LEFT JOIN cnt ON cnt.bin = i.bin"""


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """20 equal-width bins of payment amounts from the minimum to the maximum."""
    return M.histogram(unique_payments(spark, data_dir, ["transaction_id", "amount"]), "amount", bins)


AMOUNT_HISTOGRAM_SQL = _hist_sql(
    "SELECT amount AS x FROM (SELECT DISTINCT transaction_id, amount FROM payments) "
    "WHERE amount IS NOT NULL AND NOT isnan(amount)", 20)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50 equal-width bins of production scores from the lowest to the highest."""
    return M.histogram(unique_scored(spark, data_dir, ["transaction_id", "score"]), "score", bins)


SCORE_HISTOGRAM_SQL = _hist_sql(f"WITH {CLEAN} SELECT score AS x FROM c WHERE score IS NOT NULL", 50)


def monitor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, fraud, genuine, scored and missed-fraud counts and the fraud value."""
    return M.monitor_kpis(unique_scored(spark, data_dir, OUTCOME))


MONITOR_KPIS_SQL = f"""WITH {CLEAN}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
  count(*) - count(*) FILTER (WHERE is_fraud = 1) AS genuine_rows,
  count(score) AS scored_rows, count(*) FILTER (WHERE is_fraud = 1 AND score < 500) AS missed_fraud,
  coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount FROM c"""


def _sweep_sql(thresholds=M.THRESHOLDS) -> str:
    parts = [f"""SELECT {t} AS threshold, count(*) FILTER (WHERE score > {t}) AS flagged,
  count(*) FILTER (WHERE score > {t} AND is_fraud = 1) AS fraud_caught,
  coalesce(sum(amount) FILTER (WHERE score > {t} AND is_fraud = 1), 0)::DOUBLE AS value_caught,
  coalesce((count(*) FILTER (WHERE score > {t} AND is_fraud = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 0) AS fraud_detection_rate,
  coalesce(coalesce(sum(amount) FILTER (WHERE score > {t} AND is_fraud = 1), 0)
           / nullif(coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0), 0), 0)
    AS fraud_value_detection_rate FROM c""" for t in thresholds]
    return f"WITH {CLEAN} " + "\nUNION ALL\n".join(parts)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows and fraud caught by count and value at thresholds 900 to 700."""
    return M.threshold_sweep(unique_scored(spark, data_dir, OUTCOME))


THRESHOLD_SWEEP_SQL = _sweep_sql()


def recent_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection at threshold 800 over the 1,000 most recently scored payments."""
    return M.recent_detection(unique_scored(spark, data_dir, [*OUTCOME, "scored_at"]), 1000, 800)


RECENT_DETECTION_SQL = f"""WITH {CLEAN},
r AS (SELECT * FROM c ORDER BY scored_at DESC, transaction_id DESC LIMIT 1000)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_total,
  count(*) FILTER (WHERE is_fraud = 1 AND score > 800) AS fraud_detected,
  coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND score > 800), 0)::DOUBLE AS fraud_value_detected,
  coalesce((count(*) FILTER (WHERE is_fraud = 1 AND score > 800))::DOUBLE
           / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 0) AS detection_rate,
  coalesce(coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND score > 800), 0)
           / nullif(coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0), 0), 0) AS value_detection_rate
FROM r"""


def flagged_transactions(spark: SparkSession, data_dir: str, threshold: float = 800
                         ) -> DataFrame:
    """Scored rows above 800, repeats kept as they arrive."""
    return P.flagged(table(spark, data_dir, "scored_feed"), threshold).select(
        "transaction_id", "scored_at", "score", "amount", "is_fraud")


FLAGGED_TRANSACTIONS_SQL = """SELECT transaction_id, scored_at, score, amount, is_fraud
FROM scored_feed WHERE score > 800 AND NOT isnan(score)"""


def missed_fraud(spark: SparkSession, data_dir: str, below: float = 500) -> DataFrame:
    """Fraud the production score put below 500."""
    return P.missed(table(spark, data_dir, "scored_feed"), below).select(
        "transaction_id", "scored_at", "score", "amount")


MISSED_FRAUD_SQL = """SELECT transaction_id, scored_at, score, amount FROM scored_feed
WHERE is_fraud = 1 AND score < 500 AND NOT isnan(score)"""


def classification_metrics(spark: SparkSession, data_dir: str, cutoff: float = 500
                           ) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of ``score > 500``."""
    return E.classification_metrics(unique_scored(spark, data_dir, OUTCOME), cutoff)


CLASSIFICATION_METRICS_SQL = f"""WITH {CLEAN},
m AS (SELECT count(*) FILTER (WHERE score > 500 AND is_fraud = 1) AS tp,
             count(*) FILTER (WHERE score > 500 AND is_fraud <> 1) AS fp,
             count(*) FILTER (WHERE score <= 500 AND is_fraud <> 1) AS tn,
             count(*) FILTER (WHERE score <= 500 AND is_fraud = 1) AS fn
      FROM c WHERE score IS NOT NULL AND is_fraud IS NOT NULL)
SELECT tp, fp, tn, fn, coalesce((tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0), 0) AS accuracy,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM m"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the production score (ties count one half)."""
    return E.roc_auc(unique_scored(spark, data_dir, OUTCOME))


def _auc_sql(score: str) -> str:
    return f"""WITH {CLEAN},
u AS (SELECT {score} AS x, is_fraud AS y FROM c WHERE {score} IS NOT NULL AND is_fraud IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rk FROM u),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg,
             sum(rk) FILTER (WHERE y = 1) AS rs FROM r)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos::DOUBLE * neg) END AS auc,
       pos::BIGINT AS positives, neg::BIGINT AS negatives FROM t"""


ROC_AUC_SQL = _auc_sql("score")


def evaluate_at_decline(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """Decline the riskiest 5% by score and measure fraud caught by count and value."""
    labelled = unique_scored(spark, data_dir, OUTCOME).filter(F.col("is_fraud").isNotNull())
    return E.evaluate_at_decline(labelled, rate)


def _decline_sql(score: str, with_counts: bool = True) -> str:
    cols = ("count(*) FILTER (WHERE d) AS declined, count(*) FILTER (WHERE d AND is_fraud = 1) "
            "AS fraud_declined, coalesce(sum(amount) FILTER (WHERE d AND is_fraud = 1), 0)::DOUBLE "
            "AS value_declined, ") if with_counts else ""
    return f"""WITH {CLEAN}, l AS (SELECT * FROM c WHERE is_fraud IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY {score} DESC NULLS LAST, transaction_id ASC)
        <= floor(0.05 * (SELECT count(*) FROM l)) AS d FROM l)
SELECT {cols}
  coalesce((count(*) FILTER (WHERE d AND is_fraud = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 0) AS fraud_detection_rate,
  coalesce(coalesce(sum(amount) FILTER (WHERE d AND is_fraud = 1), 0)
           / nullif(coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0), 0), 0)
    AS fraud_value_detection_rate FROM o"""


EVALUATE_AT_DECLINE_SQL = _decline_sql("score")


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, confusion counts, precision and recall at thresholds 900 to 700."""
    return M.threshold_impact(unique_scored(spark, data_dir, OUTCOME))


THRESHOLD_IMPACT_SQL = f"WITH {CLEAN}, l AS (SELECT * FROM c WHERE is_fraud IS NOT NULL) " + "\nUNION ALL\n".join(
    f"""SELECT {t} AS threshold, count(*) FILTER (WHERE score > {t}) AS alerts,
  count(*) FILTER (WHERE score > {t} AND is_fraud = 1) AS tp,
  count(*) FILTER (WHERE score > {t} AND is_fraud <> 1) AS fp,
  count(*) FILTER (WHERE is_fraud = 1 AND NOT coalesce(score > {t}, false)) AS fn,
  count(*) FILTER (WHERE is_fraud <> 1 AND NOT coalesce(score > {t}, false)) AS tn,
  coalesce((count(*) FILTER (WHERE score > {t} AND is_fraud = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE score > {t}), 0), 0) AS precision,
  coalesce((count(*) FILTER (WHERE score > {t} AND is_fraud = 1))::DOUBLE
           / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 0) AS recall FROM l"""
    for t in M.THRESHOLDS)


def score_distribution_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed 50-point score bins per channel and UTC day, with each bin's share of the day."""
    return M.score_distribution_by(
        unique_scored(spark, data_dir, ["transaction_id", "channel", "scored_at", "score"]),
        "channel", "scored_at")


SCORE_DISTRIBUTION_BY_SEGMENT_SQL = f"""WITH {CLEAN},
b AS (SELECT channel, CAST(timezone('UTC', scored_at) AS DATE) AS day,
        (CASE WHEN score = 1000 THEN 19 ELSE floor(score / 50) END)::INTEGER AS bin
      FROM c WHERE score IS NOT NULL),
g AS (SELECT channel, day, bin, count(*) AS rows FROM b GROUP BY ALL)
SELECT channel, day, bin, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY channel, day) AS share
FROM g"""


def compare_champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and fraud caught at a 5% decline rate for the production and challenger scores."""
    labelled = unique_scored(spark, data_dir, [*OUTCOME, "challenger_score"]).filter(
        F.col("is_fraud").isNotNull())
    return E.compare_models(labelled, {"champion": "score", "challenger": "challenger_score"})


COMPARE_CHAMPION_CHALLENGER_SQL = (
    f"SELECT 'champion' AS model, a.auc, d.* FROM ({_auc_sql('score')}) a, "
    f"({_decline_sql('score', False)}) d UNION ALL "
    f"SELECT 'challenger', a.auc, d.* FROM ({_auc_sql('challenger_score')}) a, "
    f"({_decline_sql('challenger_score', False)}) d")


def recalibrate_threshold(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """The lowest cutoff flagging at most 5% of genuine scored payments."""
    return E.recalibrate_threshold(unique_scored(spark, data_dir, OUTCOME), rate)


RECALIBRATE_THRESHOLD_SQL = f"""WITH {CLEAN}, g AS (SELECT score FROM c WHERE is_fraud = 0 AND score IS NOT NULL),
n AS (SELECT count(*) AS g FROM g),
v AS (SELECT DISTINCT score AS v FROM g),
a AS (SELECT v, (SELECT count(*) FROM g WHERE g.score > v.v) AS above FROM v),
best AS (SELECT min(v) AS cutoff FROM a, n WHERE above <= 0.05 * n.g)
SELECT best.cutoff, CASE WHEN n.g > 0 THEN n.g END::BIGINT AS genuine_rows,
  (SELECT above FROM a WHERE a.v = best.cutoff)::BIGINT AS genuine_flagged,
  (SELECT above FROM a WHERE a.v = best.cutoff)::DOUBLE / nullif(n.g, 0) AS genuine_decline_rate
FROM best, n"""


def emit_alerts(spark: SparkSession, data_dir: str, threshold: float = 800,
                out: str | None = None) -> DataFrame:
    """One alert per scored transaction above 800, written to an alert table and read back."""
    out = out or f"{run_dir(spark, 'alerts')}/alerts"
    AL.alerts(unique_scored(spark, data_dir, AL.ALERT_COLUMNS), threshold).write.parquet(out)
    return spark.read.parquet(out)


EMIT_ALERTS_SQL = f"""WITH {CLEAN}
SELECT transaction_id, scored_at, score, amount, channel FROM c WHERE score > 800"""


def alert_feedback_merge(spark: SparkSession, data_dir: str, path: str | None = None
                         ) -> DataFrame:
    """Save the labels as scored, fold the analysts' latest verdicts into them, and save the
    result as the next version; the tag table itself is only read."""
    path = path or f"{run_dir(spark, 'feedback')}/labels"
    scored = unique_scored(spark, data_dir, ["transaction_id", "is_fraud"])
    first = L.save_snapshot(scored.select("transaction_id", "is_fraud", F.lit(None).cast("string").alias("analyst_tag"),
                                          F.col("is_fraud").cast("int").alias("label")), path, "WRITE")
    merged = AL.apply_feedback(L.read_snapshot(spark, path, first), table(spark, data_dir, "analyst_tags"))
    version = L.save_snapshot(merged, path, "FEEDBACK")
    return L.read_snapshot(spark, path, version)


ALERT_FEEDBACK_MERGE_SQL = """WITH s AS (SELECT DISTINCT transaction_id, is_fraud FROM scored_feed),
t AS (SELECT transaction_id, lower(trim(regexp_replace(tag, '\\s+', ' ', 'g'))) AS tag, tagged_at, tag_id
      FROM analyst_tags WHERE tag IS NOT NULL),
v AS (SELECT transaction_id, tag FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY tagged_at DESC, tag_id DESC) AS rn FROM t) WHERE rn = 1)
SELECT s.transaction_id, s.is_fraud, v.tag AS analyst_tag,
  (CASE WHEN v.tag = 'true positive' THEN 1 WHEN v.tag = 'irrelevant' THEN 0 ELSE s.is_fraud END)::INTEGER AS label
FROM s LEFT JOIN v USING (transaction_id)"""
