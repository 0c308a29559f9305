"""Model and score evaluation: exact ranks at scale, ROC AUC, decline-rate metrics, splits.

Exact ranks are the hard part: a window without ``partitionBy`` (or one partitioned by a
binary label) funnels every row through one task. Two tools avoid that, at every size alike:

* ``kth_row`` finds the row at a given rank (the last declined payment, a class's last test
  row) by narrowing the rows between two sampled ones; the cut is then a predicate, so the rows
  are never shuffled.
* ``score_ranges`` cuts the scores into ranges of about equal size, so that ranks within a range
  are found by many tasks and only the totals of the ranges are added up in one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import cmp_to_key

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import count_if, money_sum, nan_to_null, ratio, uniform
from fraudscope.session import ensure_checkpoint_dir


#: One sort key: (column, ascending, nulls_last).
OrderKey = tuple[str, bool, bool]

#: Rows drawn (on average) to bracket a target rank.
SAMPLE_ROWS = 20_000
#: Ranges of scores that are ranked on their own.
RANGES = 200


def _key_before(name: str, asc: bool, nulls_last: bool, v) -> tuple[Column, Column]:
    """(column strictly before v, column equal to v) for one sort key, nulls handled."""
    c = F.col(name)
    if v is None:
        return (c.isNotNull() if nulls_last else F.lit(False)), c.isNull()
    cmp = (c < F.lit(v)) if asc else (c > F.lit(v))
    before = (c.isNull() & F.lit(not nulls_last)) | (c.isNotNull() & F.coalesce(cmp, F.lit(False)))
    return before, c.isNotNull() & (c == F.lit(v))


def before_row(spec: Sequence[OrderKey], row) -> Column:
    """Rows strictly before ``row`` in the total order ``spec`` (lexicographic)."""
    tail = F.lit(False)
    for name, asc, nulls_last in reversed(spec):
        lt, eq = _key_before(name, asc, nulls_last, row[name])
        tail = lt | (eq & tail)
    return tail


def equal_row(spec: Sequence[OrderKey], row) -> Column:
    out = F.lit(True)
    for name, asc, nulls_last in spec:
        out = out & _key_before(name, asc, nulls_last, row[name])[1]
    return out


def at_or_before_row(spec: Sequence[OrderKey], row) -> Column:
    return before_row(spec, row) | equal_row(spec, row)


def _python_key(spec: Sequence[OrderKey]):
    def compare(a, b):
        for name, asc, nulls_last in spec:
            x, y = a[name], b[name]
            if x == y:
                continue
            if x is None or y is None:
                return (1 if x is None else -1) * (1 if nulls_last else -1)
            return (-1 if x < y else 1) * (1 if asc else -1)
        return 0
    return cmp_to_key(compare)


def kth_row(df: DataFrame, spec: Sequence[OrderKey], k: int, n: int | None = None,
            seed: int = 17):
    """The ``k``-th row (1-based) of ``df`` in the total order ``spec``, without ranking all rows.

    Each turn draws about ``SAMPLE_ROWS`` rows, picks two that should enclose the target, and
    counts the rows before, at and between them in one aggregate. The next turn looks only at
    the part that holds the target, usually a twentieth of the rows, until a sample is all of it.
    Each turn reads ``df`` again, so save it first if it is costly to make.
    """
    rows = df.select(*[name for name, _, _ in spec])
    if n is None:
        n = rows.count()
    if not 1 <= k <= n:
        raise ValueError(f"rank {k} outside 1..{n}")
    while True:
        drawn = rows if n <= SAMPLE_ROWS else rows.sample(False, SAMPLE_ROWS / n, seed)
        sample = sorted(drawn.collect(), key=_python_key(spec))
        if n <= SAMPLE_ROWS:
            return sample[k - 1]
        seed += 1
        if not sample:
            continue
        size, p = len(sample), k / n
        margin = 6 * math.sqrt(max(size * p * (1 - p), 1.0)) + 2
        low = sample[min(max(math.floor(p * size - margin), 0), size - 1)]
        high = sample[min(max(math.ceil(p * size + margin), 0), size - 1)]
        parts = [(before_row(spec, low), None), (equal_row(spec, low), low),
                 (~at_or_before_row(spec, low) & before_row(spec, high), None),
                 (equal_row(spec, high) & ~equal_row(spec, low), high), (~at_or_before_row(spec, high), None)]
        counts = rows.agg(*[count_if(part).alias(f"n{i}") for i, (part, _) in enumerate(parts)]).first()
        for (part, row), n in zip(parts, counts):
            if k <= n:
                break
            k -= n
        if row is not None:
            return row
        rows = rows.filter(part)


def score_ranges(scores: DataFrame, score: str, out: str = "_range") -> DataFrame:
    """``scores`` plus the number of the range its ``score`` (not null) lies in, ascending."""
    at = [i / RANGES for i in range(1, RANGES)]
    value = F.col(score).cast("double")
    cuts = scores.agg(F.percentile_approx(value, at)).first()[0] or []
    cuts = {c for c in cuts if math.isfinite(c)} or {0.0}
    splits = [-math.inf, *sorted(cuts), math.inf]
    return Bucketizer(splits=splits, inputCol="_value", outputCol=out).transform(
        scores.withColumn("_value", value)).drop("_value")


def roc_auc(df: DataFrame, label: str = "is_fraud", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve (rank-sum; a tie counts one half), no binning.

    Rows with a null (or NaN) score or label are dropped. One row: ``auc`` (null when a class
    is empty), ``positives`` and ``negatives``. Each positive row beats the negatives of lower
    ranges, which are totals, and those below it in its own range.
    """
    used = df.select(nan_to_null(score).alias("_s"), F.col(label).alias("_y")).filter(
        F.col("_s").isNotNull() & F.col("_y").isNotNull())
    per_score = score_ranges(used, "_s").groupBy("_range", "_s").agg(
        count_if(F.col("_y") == 1).alias("_pos"), count_if(F.col("_y") != 1).alias("_neg"))
    below = F.sum("_neg").over(Window.partitionBy("_range").orderBy("_s")) - F.col("_neg") / 2
    per_range = per_score.withColumn("_won", F.col("_pos") * below).groupBy("_range").agg(
        *[F.sum(c).alias(c) for c in ("_won", "_pos", "_neg")])
    lower = F.sum("_neg").over(Window.orderBy("_range")) - F.col("_neg")  # over at most RANGES rows
    agg = per_range.withColumn("_won", F.col("_won") + F.col("_pos").cast("double") * lower).agg(
        F.sum("_won").alias("_u"), F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    return agg.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"))


def classification_metrics(df: DataFrame, cutoff: float = 500, label: str = "is_fraud",
                           score: str = "score") -> DataFrame:
    """Confusion counts, accuracy, precision and recall of ``score > cutoff`` over rows with a
    score and a label; a zero denominator gives 0."""
    s = nan_to_null(score)
    used = df.filter(s.isNotNull() & F.col(label).isNotNull())
    pred, fraud = s > F.lit(cutoff), F.col(label) == 1
    agg = used.agg(count_if(pred & fraud).alias("tp"), count_if(pred & ~fraud).alias("fp"),
                   count_if(~pred & ~fraud).alias("tn"), count_if(~pred & fraud).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select("tp", "fp", "tn", "fn",
                      ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                      ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"))


def evaluate_at_decline(df: DataFrame, decline_rate: float = 0.05, score: str = "score",
                        label: str = "is_fraud", amount: str = "amount",
                        key: str = "transaction_id") -> DataFrame:
    """Decline the first ``floor(n * rate)`` rows by score (descending, nulls last, ties by id
    ascending) and measure the share of fraud rows and fraud value declined.

    ``n`` counts every row given, unscored ones included; a zero denominator gives 0. The last
    declined row is found with ``kth_row`` in the four columns needed, which are saved once;
    "declined" is then a predicate (at or before that row), so the report is one more aggregate.
    """
    return _at_decline(_saved(df.select(*dict.fromkeys([score, label, amount, key]))), decline_rate, score, label, amount, key)


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _at_decline(df: DataFrame, decline_rate: float, score: str, label: str, amount: str, key: str) -> DataFrame:
    rows = df.select(nan_to_null(score).alias("_s"), F.col(label).alias("_y"),
                     F.col(amount).alias("_a"), F.col(key).alias("_k"))
    spec = [("_s", False, True), ("_k", True, True)]
    n = rows.count()
    k = math.floor(Decimal(str(decline_rate)) * n)
    if k == 0:
        declined = F.lit(False)
    else:
        declined = at_or_before_row(spec, kth_row(rows, spec, k, n))
    fraud = F.col("_y") == 1
    agg = rows.agg(count_if(declined).alias("declined"),
                   count_if(declined & fraud).alias("fraud_declined"),
                   money_sum(F.col("_a"), declined & fraud).alias("value_declined"),
                   count_if(fraud).alias("_fraud"), money_sum(F.col("_a"), fraud).alias("_value"))
    return agg.select("declined", "fraud_declined", "value_declined",
                      ratio(F.col("fraud_declined"), F.col("_fraud")).alias("fraud_detection_rate"),
                      ratio(F.col("value_declined"), F.col("_value"))
                      .alias("fraud_value_detection_rate"))


def compare_models(df: DataFrame, scores: dict[str, str], decline_rate: float = 0.05,
                   label: str = "is_fraud", amount: str = "amount",
                   key: str = "transaction_id") -> DataFrame:
    """AUC and fraud caught at a decline rate for several score columns on the same rows, which
    are read once and saved with the columns needed."""
    df = _saved(df.select(*{key: 0, label: 0, amount: 0, **dict.fromkeys(scores.values())}))
    parts = []
    for model, col in scores.items():
        auc = roc_auc(df, label, col).select("auc")
        dec = _at_decline(df, decline_rate, col, label, amount, key).select(
            "fraud_detection_rate", "fraud_value_detection_rate")
        parts.append(auc.crossJoin(dec).select(F.lit(model).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recalibrate_threshold(df: DataFrame, genuine_decline_rate: float = 0.05,
                          score: str = "score", label: str = "is_fraud") -> DataFrame:
    """The smallest genuine score ``v`` such that at most ``rate * g`` genuine rows score above
    it, with that count and its share. Null outputs when there are no genuine scored rows."""
    s = nan_to_null(score)
    genuine = _saved(df.filter((F.col(label) == 0) & s.isNotNull()).select(s.alias("_s")))
    g = genuine.count()
    # The first row that may not be flagged, from the highest score down, sets the cutoff.
    k = min(math.floor(genuine_decline_rate * g) + 1, g)
    cutoff = F.lit(kth_row(genuine, [("_s", False, True)], k, g)["_s"] if g else None).cast("double")
    rows, above = F.lit(g or None).cast("bigint"), F.when(F.lit(g > 0), count_if(F.col("_s") > cutoff))
    return genuine.agg(above.alias("genuine_flagged")).select(
        cutoff.alias("cutoff"), rows.alias("genuine_rows"), "genuine_flagged",
        F.try_divide(F.col("genuine_flagged").cast("double"), rows.cast("double")).alias("genuine_decline_rate"))


def stratified_split(df: DataFrame, label: str = "is_fraud", key: str = "transaction_id",
                     test_size: float = 0.3, seed: str = "42", out: str = "split",
                     names: tuple[str, str] = ("test", "train"), max_classes: int = 100
                     ) -> DataFrame:
    """Exact per-class hold-out: within each label class of ``n`` rows, the first
    ``ceil(test_size * n)`` by ``(u(seed, key), key)`` are ``names[0]``, the rest ``names[1]``.

    Depends only on the keys, so it ignores partitioning (``sampleBy`` would be approximate).
    Each class's last test row is found with ``kth_row`` among labels and keys, which are saved
    once; the split itself is then a projection with one predicate per class, with no join and no
    shuffle of the rows.
    """
    keyed = df.withColumn("_u", uniform(seed, F.col(key)))
    drawn = _saved(keyed.select(label, key, "_u"))
    classes = drawn.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).limit(max_classes + 1).collect()
    if len(classes) > max_classes:
        raise ValueError(f"more than {max_classes} label classes")
    spec = [("_u", True, True), (key, True, True)]
    is_test = F.lit(False)
    for c in classes:
        # Decimal arithmetic: ceil(0.3 * 10) must be 3, not the 4 that doubles give.
        k = math.ceil(Decimal(str(test_size)) * c["_n"])
        if k == 0:
            continue
        members = drawn.filter(F.col(label).eqNullSafe(F.lit(c[label])))
        last = kth_row(members, spec, k, c["_n"])
        is_test = is_test | (F.col(label).eqNullSafe(F.lit(c[label])) & at_or_before_row(spec, last))
    return keyed.withColumn(out, F.when(is_test, names[0]).otherwise(names[1])).drop("_u")
