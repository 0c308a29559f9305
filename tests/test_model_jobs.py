"""Model-backed jobs at the smallest scale: laws on tuning, ranking, importances, Shapley
values and the case view."""

import pytest
from pyspark.sql import functions as F
from fraudscope.plans import models as PM


def test_auc_tuning_laws_and_leaderboard(spark, sf0001):
    trials = PM.tune_gbt_by_auc(spark, sf0001).orderBy("trial").collect()
    assert [t.trial for t in trials] == list(range(1, 26))
    for t in trials:
        assert 0.01 <= t.learning_rate <= 0.2 and t.num_leaves in (15, 31, 63, 127)
        assert t.max_depth in (3, 5, 7, 10) and 1 <= t.min_child_weight <= 10
        assert 0.6 <= t.subsample <= 1 and 0.6 <= t.colsample_bytree <= 1
    board = PM.tuning_leaderboard(spark, sf0001).orderBy("rank").collect()
    assert len(board) == 10
    keys = [(-(b.val_auc if b.val_auc is not None else -1), b.trial) for b in board]
    assert keys == sorted(keys)
    best = max(trials, key=lambda t: (t.val_auc if t.val_auc is not None else -1, -t.trial))
    assert board[0].trial == best.trial


def test_value_tuning_laws(spark, sf0001):
    trials = PM.tune_gbt_by_fraud_value(spark, sf0001).collect()
    assert len(trials) == 10
    for t in trials:
        assert t.num_leaves in (15, 31, 63) and t.max_depth in (4, 6, 8, 10)
        assert 0 <= t.val_fraud_value_detection_rate <= 1 and 0 <= t.val_fraud_detection_rate <= 1


def test_importances_name_all_model_inputs(spark, sf0001):
    rows = PM.top_feature_importances(spark, sf0001).orderBy("rank").collect()
    assert {r.feature for r in rows} == {"amount", "attempts", "entry_mode", "channel", "mcc", "card_type", "hour",
                                         "avg_amount_7d", "avg_amount_30d"}
    values = [r.importance for r in rows]
    assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1.0)


def test_score_with_model_is_stable(spark, sf0001):
    a = PM.score_with_model(spark, sf0001).toPandas().sort_values("transaction_id").reset_index(drop=True)
    b = PM.score_with_model(spark, sf0001).toPandas().sort_values("transaction_id").reset_index(drop=True)
    assert a.equals(b)
    assert ((a.fraud_probability > 0.5) == (a.predicted == 1)).all()


def test_training_tasks_are_bounded(spark):
    """However many rows train, the histograms that tasks send on don't multiply."""
    rows = spark.range(1000).select(F.col("id").cast("string").alias("transaction_id"))
    tasks = [PM.arranged(rows, count).rdd.getNumPartitions() for count in (1000, 250_000, 60_000_000)]
    assert tasks == [1, 3, PM.MOST_TASKS]


def test_prepared_rows_are_dealt_once(spark, sf0001):
    """Every pass over the training rows reads them as they were saved, without a shuffle."""
    for rows in PM.prepared(spark, sf0001):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "InMemoryTableScan" in plan and "Exchange" not in plan.split("InMemoryTableScan")[0]
