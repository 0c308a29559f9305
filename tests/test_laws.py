"""Laws the jobs must keep where no single expected table states the result."""

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from fraudscope.operators import joins as J
from fraudscope.operators import labels as L
from fraudscope.operators import prepare as P
from fraudscope.plans import exports as PE
from fraudscope.plans import labels as PL
from fraudscope.plans import models as PM
from fraudscope.plans import monitoring as PMON
from fraudscope.plans import payments as PP
from fraudscope.plans.common import unique_payments
from fraudscope.sources.tables import read_table
from tests.oracle import compare, duck


def test_versions_are_immutable_and_listed_in_order(spark, sf0001, tmp_path):
    path = PL.build_versions(spark, sf0001, str(tmp_path / "labels"))
    v0_before = L.read_snapshot(spark, path, 0).collect()
    history = L.snapshot_history(spark, path).collect()
    assert [(h.version, h.operation) for h in history] == [(0, "WRITE"), (1, "MERGE"), (2, "MERGE"), (3, "MERGE")]
    assert all(a.saved_at <= b.saved_at for a, b in zip(history, history[1:]))
    J_updates = PL.round_updates(spark, sf0001, 30)
    L.save_snapshot(J.merge_labels(L.read_snapshot(spark, path), J_updates), path, "MERGE")
    assert sorted(L.read_snapshot(spark, path, 0).collect()) == sorted(v0_before)
    with pytest.raises(L.UnknownVersionError):
        L.read_snapshot(spark, path, 99)


def test_merge_keeps_row_count_and_rejects_conflicting_updates(spark, sf0001):
    target = PL.day0_labels(spark, sf0001)
    merged = J.merge_labels(target, PL.round_updates(spark, sf0001, 60))
    assert merged.count() == target.count()
    # Made-up conflicting decisions for one payment.
    bad = spark.createDataFrame([("t1", True), ("t1", False)], "transaction_id string, is_fraud boolean")
    with pytest.raises(J.DuplicateKeyError):
        J.merge_labels(target, bad)


def test_split_is_disjoint_complete_and_exact_per_class(spark, sf001):
    split = PM.stratified_split(spark, sf001)
    counts = {(r.is_fraud, r.split): r["count"] for r in split.groupBy("is_fraud", "split").count().collect()}
    for y in (0, 1):
        n = counts[(y, "test")] + counts[(y, "train")]
        assert counts[(y, "test")] == math.ceil(n * 3 / 10)
    assert split.select("transaction_id").distinct().count() == split.count()


def test_split_ignores_partitioning(spark, sf0001):
    rows = unique_payments(spark, sf0001).filter("is_fraud IS NOT NULL").select("transaction_id", "is_fraud")
    from fraudscope.operators import evaluate as E
    a = E.stratified_split(rows.repartition(7), "is_fraud", "transaction_id", 0.3, "42")
    b = E.stratified_split(rows.repartition(2), "is_fraud", "transaction_id", 0.3, "42")
    assert compare(a.toPandas(), b.toPandas()) is None


def test_sample_is_nested(spark, sf001):
    pays = read_table(spark, sf001, "payments")
    small = {r[0] for r in P.sample_by_key(pays, 0.05, "1").select("transaction_id").collect()}
    large = {r[0] for r in P.sample_by_key(pays.repartition(5), 0.2, "1").select("transaction_id").collect()}
    assert small and small <= large


def test_row_key_stable_and_distinct(spark, sf0001):
    a = PP.payment_row_key(spark, sf0001)
    b = P.with_row_key(read_table(spark, sf0001, "payments").repartition(11).select("transaction_id").distinct())
    assert compare(a.toPandas(), b.toPandas()) is None
    assert a.select("row_key").distinct().count() == a.count()
    assert a.filter(F.col("row_key").isNull()).count() == 0


def test_approx_distinct_within_bound(spark, sf001):
    got = PP.approx_distinct_merchants_per_customer(spark, sf001).toPandas()
    exact = duck(sf001).sql("""SELECT customer_id, count(*) AS n, count(DISTINCT merchant_id) AS m
        FROM (SELECT DISTINCT * FROM payments) GROUP BY 1""").df()
    m = got.merge(exact, on="customer_id")
    assert len(m) == len(exact)
    assert (m.payments == m.n).all()
    assert ((m.approx_merchants - m.m).abs() <= np.maximum(1, 0.05 * m.m)).all()


def test_approx_p95_within_rank_bound(spark, sf001):
    got = PP.approx_card_amount_p95(spark, sf001).toPandas()
    rows = duck(sf001).sql("""SELECT card_number, amount FROM (SELECT DISTINCT * FROM payments)
        WHERE card_number IS NOT NULL AND amount IS NOT NULL""").df()
    for card, grp in rows.groupby("card_number"):
        amounts = np.sort(grp.amount.to_numpy())
        n = len(amounts)
        r = got[got.card_number == card].iloc[0]
        assert r.n == n
        target = math.ceil(0.95 * n)
        positions = np.flatnonzero(amounts == r.approx_p95) + 1
        assert positions.size and np.min(np.abs(positions - target)) <= max(0.01 * n, 0) + 0.5


def test_csv_report_rerun_replaces_it(spark, sf0001, scratch):
    import glob
    from fraudscope.sources.named_tables import open_table
    for _ in range(2):
        back = PE.export_threshold_report_csv(spark, sf0001, "sweep_report", scratch)
    assert back.count() == 5 and open_table(spark.newSession(), "sweep_report", scratch).count() == 5
    for path in glob.glob(f"{scratch}/sweep_report/*/*.csv"):
        lines = open(path).read().splitlines()
        assert len(lines) == 6 and sum(line.startswith("threshold,") for line in lines) == 1


def test_jsonl_alerts_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "alerts")
    back = PE.export_alerts_jsonl(spark, sf0001, out=out)
    import glob
    import json
    first = json.loads(open(sorted(glob.glob(f"{out}/*.json"))[0]).readline())
    assert set(first) <= {"transaction_id", "scored_at", "score", "amount", "channel"}
    assert first["scored_at"].endswith("Z")
    from fraudscope.plans.monitoring import emit_alerts
    assert compare(back.toPandas(), emit_alerts(spark, sf0001, out=str(tmp_path / "a2")).toPandas()) is None


def test_ingest_is_repeatable_and_quarantines_with_reasons(spark, sf0001, tmp_path):
    a = PE.ingest_feed_records(spark, sf0001, str(tmp_path / "a"))
    b = PE.ingest_feed_records(spark, sf0001, str(tmp_path / "b"))
    assert compare(a.toPandas(), b.toPandas()) is None
    q = spark.read.parquet(str(tmp_path / "a" / "quarantine"))
    assert q.filter(F.col("reason").isNull() | F.col("source_file").isNull() | F.col("line_no").isNull()).count() == 0
    assert q.filter(F.col("transaction_id") == "transaction_id").count() == 0


def test_boosted_trees_beat_the_quality_bar_at_sf01(spark, data_root):
    """At sf0.1 the test rows hold enough fraud for the planted signal to show."""
    scored = PM.train_gbt_model(spark, f"{data_root}/sf0.1")
    from fraudscope.operators import evaluate as E
    auc = E.roc_auc(scored, "is_fraud", "fraud_probability").first().auc
    assert auc >= 0.65
    p = scored.agg(F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0
    assert scored.filter((F.col("fraud_probability") > 0.5) != (F.col("predicted") == 1)).count() == 0


def test_versions_without_rows_are_reported_as_zero(spark, tmp_path):
    path = str(tmp_path / "labels")
    rows = spark.createDataFrame([("a", True), ("b", None)], "transaction_id string, is_fraud boolean")
    L.save_snapshot(rows.limit(0), path, "WRITE")
    L.save_snapshot(rows, path, "MERGE")
    report = L.label_maturity(L.read_all_versions(spark, path), L.snapshot_history(spark, path))
    assert sorted(map(tuple, report.collect())) == [(0, 0, 0, 0.0), (1, 2, 1, 50.0)]


def test_updates_that_differ_in_any_column_conflict(spark):
    target = spark.createDataFrame([("a", False)], "transaction_id string, is_fraud boolean")
    updates = spark.createDataFrame([("a", True, 1), ("a", True, 1)], "transaction_id string, is_fraud boolean, reviewer int")
    assert J.merge_labels(target, updates).collect() == [("a", True)]
    with pytest.raises(J.DuplicateKeyError):
        J.merge_labels(target, updates.unionByName(updates.withColumn("reviewer", F.lit(2))))


def test_feedback_keeps_the_labels_it_updates(spark, sf0001, tmp_path):
    path = str(tmp_path / "labels")
    updated = PMON.alert_feedback_merge(spark, sf0001, path)
    before = L.read_snapshot(spark, path, 0)
    assert before.count() == updated.count() and before.filter("not label <=> is_fraud").count() == 0
    assert [h.operation for h in L.snapshot_history(spark, path).collect()] == ["WRITE", "FEEDBACK"]


def test_bad_records_are_counted_in_the_same_pass(spark, sf0001):
    report = Observation()
    assert len(PP.bad_payment_records(spark, sf0001, report).collect()) == report.get["bad_rows"] > 0
