"""Operators on an eight-row table made up for these tests: ties, window edges, nulls, a
leading-zero code and an unscored fraud."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from fraudscope.operators import evaluate as E
from fraudscope.operators import monitor as M
from fraudscope.operators import prepare as P
from fraudscope.operators import windows as W

ROWS = [
    ("1", "A", "m1", "5411", "2024-01-01 00:00:00", 100.0, 0, 100.0),
    ("2", "A", "m1", "5411", "2024-01-08 00:00:00", 200.0, 1, 900.0),
    ("3", "A", "m2", "5732", "2024-01-08 00:00:00", 600.0, 1, 950.0),
    ("4", "A", "m2", "5732", "2024-01-15 00:00:01", 500.0, 0, 800.0),
    ("5", "B", "m1", "5411", "2023-12-01 12:00:00", 50.0, 1, 499.0),
    ("6", "B", "m3", "0742", "2023-12-16 12:00:00", 150.0, 1, None),
    ("7", "C", None, "0742", "2023-09-01 00:00:00", 0.0, 0, 500.0),
    ("8", "C", "m3", "0742", "2023-09-02 00:00:00", 40.0, 0, 900.0),
]
SCHEMA = ("transaction_id string, customer_id string, merchant_id string, mcc string, ts string, "
          "amount double, is_fraud int, score double")


@pytest.fixture(scope="module")
def eight(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("ts", F.to_timestamp("ts")).withColumn("txn_date", F.to_date("ts")) \
        .withColumn("card_type", F.lit("debit"))


def by_id(df, col):
    return {r["transaction_id"]: r[col] for r in df.collect()}


def test_rolling_seven_days_edges_and_ties(eight):
    out = by_id(W.rolling_avg(eight, "customer_id", days=(7,)), "avg_amount_7d")
    assert [out[str(i)] for i in range(1, 9)] == [100, 300, 300, 500, 50, 150, 0, 20]


@pytest.mark.parametrize("threshold,flagged,rate,value_rate", [(900, 1, 0.25, 0.6), (800, 3, 0.5, 0.8)])
def test_threshold_sweep_strict_and_unscored_in_denominator(eight, threshold, flagged, rate, value_rate):
    row = M.threshold_sweep(eight, [threshold]).first()
    assert row.flagged == flagged
    assert row.fraud_detection_rate == pytest.approx(rate)
    assert row.fraud_value_detection_rate == pytest.approx(value_rate)


def test_histogram_maximum_in_last_bin(eight):
    rows = M.histogram(eight, "amount", 3).orderBy("bin").collect()
    assert [r.rows for r in rows] == [5, 1, 2]
    assert rows[0].lower == 0 and rows[-1].upper == 600


def test_histogram_single_value_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "amount double")
    rows = M.histogram(df, "amount", 2).orderBy("bin").collect()
    assert (rows[0].lower, rows[-1].upper, [r.rows for r in rows]) == (4.5, 5.5, [0, 2])


def test_auc_ties_count_half(eight):
    assert E.roc_auc(eight).first().auc == pytest.approx(0.708333, abs=1e-6)


def test_decline_breaks_ties_by_id(eight):
    rows = E.evaluate_at_decline(eight, 0.25).first()
    assert (rows.declined, rows.fraud_declined) == (2, 2)
    assert rows.fraud_detection_rate == pytest.approx(0.5)
    assert rows.fraud_value_detection_rate == pytest.approx(0.8)


def test_kpis_unscored_fraud_not_missed(eight):
    r = M.monitor_kpis(eight).first()
    assert (r.total_rows, r.fraud_rows, r.genuine_rows, r.scored_rows, r.missed_fraud) == (8, 4, 4, 7, 1)


def test_bad_records_once_and_null_amount_not_bad(eight, spark):
    extra = spark.createDataFrame([("9", None, "debit", "m9")], "transaction_id string, amount double, card_type string, merchant_id string")
    rows = P.bad_records(eight.select("transaction_id", "amount", "card_type", "merchant_id").unionByName(extra))
    assert [r.transaction_id for r in rows.collect()] == ["7"]


def test_high_amount_is_strict(eight):
    flagged = [r.transaction_id for r in P.high_amount(eight).filter("high_amount = 1").collect()]
    assert flagged == ["3"]


def test_lookback_both_ends(eight):
    kept = {r.transaction_id for r in P.lookback(eight, dt.date(2024, 1, 15), 7).collect()}
    assert kept == {"2", "3", "4"}


def test_latest_and_last_n_break_ties_by_id(eight):
    latest = W.latest_per_key(eight, "customer_id", cols=("amount",))
    assert by_id(latest, "customer_id") == {"4": "A", "6": "B", "8": "C"}
    last = W.last_n_per_key(eight, "customer_id", 2).filter("customer_id = 'A'")
    assert sorted((r.recency_rank, r.transaction_id) for r in last.collect()) == [(1, "4"), (2, "3")]


def test_recalibrate_threshold(spark):
    df = spark.createDataFrame([(str(i), 0, float(s)) for i, s in enumerate([1, 2, 3, 4, 5, 5, 6, 7, 8, 9])]
                               + [("x", 1, 99.0), ("n", 0, float("nan"))],
                               "transaction_id string, is_fraud int, score double")
    r = E.recalibrate_threshold(df, 0.2).first()
    # 10 genuine scores: at most 2 may lie strictly above the cutoff -> cutoff 7 (8 and 9 above).
    assert (r.cutoff, r.genuine_rows, r.genuine_flagged) == (7.0, 10, 2)


def test_recalibrate_threshold_without_genuine_rows(spark):
    df = spark.createDataFrame([("x", 1, 99.0)], "transaction_id string, is_fraud int, score double")
    r = E.recalibrate_threshold(df).first()
    assert (r.cutoff, r.genuine_rows, r.genuine_flagged, r.genuine_decline_rate) == (None, None, None, None)


@pytest.mark.parametrize("block_hours", [1, 24, 24 * 30])
def test_rolling_prefix_sums_equal_single_window(eight, spark, block_hours):
    """The block prefix-sum form equals one RANGE window per key, at any block size."""
    extra = spark.createDataFrame([("9", "A", "m1", "5411", "2024-01-15 00:00:01", None, 0, 1.0)], SCHEMA) \
        .withColumn("ts", F.to_timestamp("ts")).withColumn("txn_date", F.to_date("ts")) \
        .withColumn("card_type", F.lit("debit"))
    rows = eight.unionByName(extra)
    a = W.rolling_avg(rows, "customer_id", days=(7, 30), block_micros=block_hours * 3_600_000_000)
    order = Window.partitionBy("customer_id").orderBy(F.unix_micros("ts"))
    b = rows.withColumns({f"avg_amount_{n}d": F.avg("amount").over(order.rangeBetween(-n * W.MICROS_PER_DAY, 0))
                          for n in (7, 30)})
    got, want = by_id(a, "avg_amount_7d"), by_id(b, "avg_amount_7d")
    assert got == pytest.approx(want)
    assert by_id(a, "avg_amount_30d") == pytest.approx(by_id(b, "avg_amount_30d"))


def test_rule_presets(spark):
    from fraudscope.operators import rules as R
    # Made-up feed rows.
    df = spark.createDataFrame([(101, 900.0, "online", "US", "vip"), (5, 10.0, "instore", "GB", None)],
                               "merchant_id int, amount double, channel string, country string, customer_segment string")
    seg = [r[0] for r in df.select(R.risk_score(0.04, R.segment_feed_rules())).collect()]
    eco = [r[0] for r in df.select(R.risk_score(0.05, R.ecommerce_feed_rules())).collect()]
    assert seg == pytest.approx([0.15, 0.04]) and eco == pytest.approx([0.11, 0.05])


def test_score_distribution_by_week(spark):
    df = spark.createDataFrame([("a", "online", "2025-01-06 10:00:00", 1000.0),
                                ("b", "online", "2025-01-12 10:00:00", 10.0),
                                ("c", "online", "2025-01-13 10:00:00", float("nan"))],
                               "transaction_id string, channel string, scored_at string, score double") \
        .withColumn("scored_at", F.to_timestamp("scored_at"))
    rows = M.score_distribution_by(df, period="week").orderBy("bin").collect()
    assert [(str(r.week), r.bin, r.rows, r.share) for r in rows] == [
        ("2025-01-06", 0, 1, 0.5), ("2025-01-06", 19, 1, 0.5)]


def test_velocity_equals_windows(eight, spark):
    got = W.velocity(eight, {"8d": 8 * W.MICROS_PER_DAY}, "customer_id")
    frame = Window.partitionBy("customer_id").orderBy(F.unix_micros("ts")).rangeBetween(-8 * W.MICROS_PER_DAY, 0)
    want = eight.withColumns({"tx_count_8d": F.count(F.lit(1)).over(frame), "amount_8d": F.sum("amount").over(frame)})
    for name in ("tx_count_8d", "amount_8d"):
        assert by_id(got, name) == pytest.approx(by_id(want, name))


def test_trailing_mean_of_one_very_busy_card(spark):
    """Half a million payments of one card: time must not grow with the square of the rows."""
    busy = spark.range(500_000).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit("c").alias("card_number"),
        F.timestamp_seconds(F.col("id") * 20).alias("ts"), F.lit(2.0).alias("amount"))
    assert W.rolling_avg(busy, days=(7,)).filter("avg_amount_7d = 2.0").count() == 500_000


def test_day_of_scores_and_exported_times_are_utc(spark, tmp_path):
    from fraudscope.operators.monitor import score_distribution_by
    from fraudscope.sources.files import write_jsonl
    df = spark.createDataFrame([("a", 10.0)], "channel string, score double").withColumn(
        "scored_at", F.timestamp_seconds(F.lit(1735693200)))  # 2025-01-01 01:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = [str(r.day) for r in score_distribution_by(df).collect()]
        write_jsonl(df, f"{tmp_path}/out")
        text = spark.read.text(f"{tmp_path}/out").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == ["2025-01-01"] and "2025-01-01T01:00:00.000000Z" in text
