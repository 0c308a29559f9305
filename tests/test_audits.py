"""Audits, drift and point-in-time features on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import audits as AU
from fraudscope.operators import drift as DR
from fraudscope.operators import point_in_time as PT
from fraudscope.sources import named_tables as NT
from fraudscope.sources.schemas import MCC_CODES


def at(day, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_history_holds_only_what_was_known(spark):
    """Payments count once known, strictly before; a decision counts from the moment it was made."""
    pays = [("a", at(0), at(5), 10.0, 0), ("b", at(1), at(1), 20.0, 1), ("c", at(6), at(6), 1.0, 0), ("d", at(6), at(6), 7.0, 0),
            ("e", at(40), at(41), 3.0, 0)]
    said = [("a", 30, at(3), True), ("a", 60, at(39, 23), False), ("b", 30, at(40), False), ("b", 60, at(50), True), ("c", 30, at(8), None)]

    def history(pays, said):
        rows = spark.createDataFrame(pays, "transaction_id string, ts timestamp, known_at timestamp, amount double, landed_fraud int")
        decided = PT.decisions_per_row(spark.createDataFrame(
            said, "transaction_id string, round_day int, confirmed_at timestamp, is_fraud boolean"))
        out = PT.with_history(rows.withColumn("card_number", F.lit("x")).withColumn("label", F.lit(0)).join(
            decided.drop("final"), "transaction_id", "left"), block_micros=7 * 3_600_000_000)
        return {r.transaction_id: tuple(r)[-5:] for r in out.collect()}

    got = history(pays, said)
    assert got == {"a": (0, None, None, None, 0), "b": (0, None, None, None, 0), "c": (2, 15.0, 20.0, 15.0, 2),
                   "d": (2, 15.0, 20.0, 15.0, 2), "e": (4, 9.5, 20.0, None, 1)}
    later = history([*pays, ("f", at(2), at(6), 99.0, 1)], [*said, ("d", 30, at(40), True)])
    assert {k: v for k, v in later.items() if k in "abcd"} == {k: v for k, v in got.items() if k in "abcd"}


def test_drift_depends_on_shares_alone(spark):
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    rows = [(jan, float(v), "a") for v in range(10)] + [(feb, float(v + 4), "b") for v in range(10)] + [(mar, None, None), (jan, None, "a")]
    df = spark.createDataFrame(rows, "month date, x double, s string")
    report = lambda d: {(r.feature, r.month): (r.null_share, r.drift) for r in DR.monthly_drift(d, ["x"], ["s"]).collect()}
    got = report(df)
    assert got[("x", feb)] == (0, pytest.approx(0.4)) and got[("s", feb)] == (0, 1.0) and got[("x", mar)] == (1, None)
    assert got[("x", jan)] == (pytest.approx(1 / 11), 0) and got[("s", jan)] == (0, 0)
    assert report(df.unionAll(df.filter(F.col("month") == feb))) == got
    assert DR.monthly_drift(df.limit(0), ["x"], ["s"]).count() == 0


def test_every_row_counts_once_under_each_attribute(spark):
    rows = spark.createDataFrame([(900.0, 1, 25, "unknown"), (float("nan"), 0, None, None), (None, 1, 30, "x"), (801.0, 0, 29, "x")],
                                 "score double, is_fraud int, age int, city string")
    got = {(r.attribute, r.customer_group): tuple(r)[2:] for r in AU.alert_rates(
        rows, {"age_band": AU.ten_year_band(F.col("age")), "city": F.col("city")}).collect()}
    assert got == {("age_band", "20-29"): (2, 2, 1.0, 1.0, 1.0), ("age_band", "30-39"): (1, 0, 0.0, None, 0.0),
                   ("age_band", "unknown"): (1, 0, 0.0, 0.0, None), ("city", "x"): (2, 1, 0.5, 1.0, 0.0),
                   ("city", "unknown"): (2, 1, 0.5, 0.0, 1.0)}


def test_a_card_counts_once_per_merchant(spark):
    rows = [("c1", at(1), 1, 0), ("c1", at(2), 1, 0), ("c1", at(3), None, 1), ("c1", at(4), 2, 0), ("c2", at(1), 1, 0), ("c3", at(1), 2, 1)]
    got = {r.merchant_id: tuple(r)[1:] for r in AU.purchase_points(spark.createDataFrame(
        rows, "card_number string, ts timestamp, merchant_id long, is_fraud int")).collect()}
    assert got == {1: (2, 1, at(1), at(2), pytest.approx(0.75)), 2: (2, 0, None, None, 0.0)}


def test_named_tables_are_replaced_and_found_by_other_sessions(spark, scratch):
    with pytest.raises(NT.UnknownTableError):
        NT.open_table(spark, "codes", scratch)
    assert NT.create_table(spark, "codes", MCC_CODES, scratch).count() == 0
    NT.publish_table(spark.createDataFrame([("0742", " a ")], MCC_CODES), "codes", scratch)
    assert [tuple(r) for r in spark.newSession().table("codes").collect()] == [("0742", " a ")]
    spark.sql("DROP TABLE codes")  # as in a session without the catalog of the first
    assert NT.open_table(spark.newSession(), "codes", scratch).schema == MCC_CODES
    with pytest.raises(NT.UnknownTableError):
        NT.open_table(spark, "other", scratch)
