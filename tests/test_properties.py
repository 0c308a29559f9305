"""Evaluation operators against brute-force pandas on random small tables (with ties, null
and NaN scores, null labels and null amounts)."""

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fraudscope.operators import evaluate as E
from fraudscope.operators import monitor as M

ROW = st.tuples(st.one_of(st.none(), st.just(float("nan")), st.integers(0, 20).map(float)),
                st.one_of(st.none(), st.integers(0, 1)),
                st.one_of(st.none(), st.integers(0, 500).map(float)))
TABLES = st.lists(ROW, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(f"t{i:03d}", s, y, a) for i, (s, y, a) in enumerate(rows)]
    return spark.createDataFrame(data, "transaction_id string, score double, is_fraud int, amount double")


def clean(rows):
    out = pd.DataFrame(rows, columns=["score", "is_fraud", "amount"])
    out["transaction_id"] = [f"t{i:03d}" for i in range(len(rows))]
    out["score"] = out["score"].astype(float)
    out["amount"] = out["amount"].astype(float)
    return out


@SETTINGS
@given(rows=TABLES)
def test_auc_equals_pairwise_count(spark, rows):
    pdf = clean(rows).dropna(subset=["score", "is_fraud"])
    pos = pdf[pdf.is_fraud == 1].score.tolist()
    neg = pdf[pdf.is_fraud != 1].score.tolist()
    got = E.roc_auc(frame(spark, rows)).first()
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    if pos and neg:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))
    else:
        assert got.auc is None


@SETTINGS
@given(rows=TABLES, rate=st.sampled_from([0.05, 0.25, 0.5]))
def test_decline_equals_sorted_prefix(spark, rows, rate):
    pdf = clean(rows)
    pdf["key"] = pdf.score.fillna(-math.inf)
    ordered = pdf.sort_values(["key", "transaction_id"], ascending=[False, True])
    k = math.floor(len(pdf) * rate)
    top = ordered.head(k)
    fraud = pdf[pdf.is_fraud == 1]
    caught = top[top.is_fraud == 1]
    got = E.evaluate_at_decline(frame(spark, rows), rate).first()
    assert (got.declined, got.fraud_declined) == (k, len(caught))
    want_rate = len(caught) / len(fraud) if len(fraud) else 0.0
    value_all = fraud.amount.fillna(0).sum()
    want_value = caught.amount.fillna(0).sum() / value_all if value_all else 0.0
    assert got.fraud_detection_rate == pytest.approx(want_rate)
    assert got.fraud_value_detection_rate == pytest.approx(want_value)


@SETTINGS
@given(rows=TABLES)
def test_recalibration_equals_scan_of_cutoffs(spark, rows):
    pdf = clean(rows)
    genuine = pdf[(pdf.is_fraud == 0) & pdf.score.notna()].score
    got = E.recalibrate_threshold(frame(spark, rows), 0.2).first()
    if genuine.empty:
        assert got.cutoff is None and got.genuine_rows is None
        return
    fits = [v for v in sorted(set(genuine)) if (genuine > v).sum() <= 0.2 * len(genuine)]
    assert got.cutoff == min(fits)
    assert got.genuine_flagged == (genuine > min(fits)).sum()


@SETTINGS
@given(rows=TABLES)
def test_sweep_rates_never_fall_as_threshold_falls(spark, rows):
    sweep = M.threshold_sweep(frame(spark, rows), [15, 10, 5, 0]).collect()
    for hi, lo in zip(sweep, sweep[1:]):
        assert lo.flagged >= hi.flagged
        assert lo.fraud_detection_rate >= hi.fraud_detection_rate
        assert lo.fraud_value_detection_rate >= hi.fraud_value_detection_rate - 1e-12
    impact = M.threshold_impact(frame(spark, rows), [15, 10, 5, 0]).collect()
    for hi, lo in zip(impact, impact[1:]):
        assert lo.alerts >= hi.alerts and lo.recall >= hi.recall


@SETTINGS
@given(rows=TABLES, bins=st.integers(1, 7))
def test_histogram_counts_every_value_once(spark, rows, bins):
    pdf = clean(rows)
    values = pdf.score.dropna()
    hist = M.histogram(frame(spark, rows), "score", bins).orderBy("bin").collect()
    assert len(hist) == bins
    assert sum(r.rows for r in hist) == len(values)
    if len(values):
        assert hist[0].lower == pytest.approx(values.min() - (0.5 if values.min() == values.max() else 0))


@SETTINGS
@given(rows=TABLES, rate=st.sampled_from([0.1, 0.5]))
def test_decline_with_small_samples(spark, monkeypatch, rows, rate):
    """Narrowing over several turns gives the same cut as sorting everything."""
    from fraudscope.operators import evaluate
    direct = E.evaluate_at_decline(frame(spark, rows), rate).first()
    monkeypatch.setattr(evaluate, "SAMPLE_ROWS", 5)
    bracketed = E.evaluate_at_decline(frame(spark, rows), rate).first()
    assert direct == bracketed
