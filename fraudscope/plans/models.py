"""Model jobs: stratified hold-out, boosted-tree and forest training, tuning and scoring.

Rows are de-duplicated payments with a time, amount and card; features are the payment's own
fields, its UTC hour and the card's trailing 7 and 30-day mean amounts (nothing derived from
labels). Test rows come from ``stratified_split``; validation rows are a stratified 20% of the
remaining training rows (seed ``'7'``), so tuning never sees test rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import count_if, ratio
from fraudscope.operators import evaluate as E
from fraudscope.operators import models as MD
from fraudscope.operators import windows as W
from fraudscope.operators.drift import month_of
from fraudscope.plans.common import unique_payments
from fraudscope.session import run_dir
from fraudscope.sources.tables import table_path

log = logging.getLogger(__name__)
SPEC = MD.FeatureSpec()
MODEL_COLUMNS = ("transaction_id", "card_number", "ts", "amount", "attempts", "entry_mode",
                 "channel", "mcc", "card_type", "is_fraud")


def with_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    """UTC hour of day from epoch seconds, independent of the session time zone."""
    return df.withColumn("hour", F.floor((F.unix_seconds(F.col(ts)) % 86400) / 3600).cast("int"))


def scoring_rows(spark: SparkSession, data_dir: str, chosen: DataFrame | None = None) -> DataFrame:
    """Distinct payments with time, amount and card, with the model's features. With ``chosen``
    (transaction_id, card_number) only those, from the history of their cards alone."""
    pays = unique_payments(spark, data_dir, MODEL_COLUMNS).filter(
        F.col("card_number").isNotNull() & F.col("ts").isNotNull())
    if chosen is not None:
        pays = pays.join(chosen.select("card_number"), "card_number", "left_semi")
    rolled = W.rolling_avg(pays, "card_number", "ts", "amount", (7, 30))
    if chosen is not None:
        rolled = rolled.join(chosen.select("transaction_id"), "transaction_id", "left_semi")
    return with_hour(rolled.filter(F.col("amount").isNotNull()))


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``test`` (30% of each label class) or ``train`` for every labelled distinct payment."""
    labelled = unique_payments(spark, data_dir, ["transaction_id", "is_fraud", "amount"]).filter(
        F.col("is_fraud").isNotNull())
    return E.stratified_split(labelled, "is_fraud", "transaction_id", 0.3, "42")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable stratified hold-out of labelled payments: 30% of each class to test."""
    return labelled_split(spark, data_dir)


STRATIFIED_SPLIT_SQL = """WITH p AS (SELECT DISTINCT transaction_id, is_fraud, amount FROM payments
  WHERE is_fraud IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY
        ('0x' || substr(md5('42:' || transaction_id), 1, 8))::BIGINT / 4294967296.0, transaction_id) AS rk,
      count(*) OVER (PARTITION BY is_fraud) AS n FROM p)
SELECT transaction_id, is_fraud, amount,
  CASE WHEN rk <= ceil(n * 3 / 10) THEN 'test' ELSE 'train' END AS split FROM r"""


#: Training rows a task holds, until there are ``MOST_TASKS`` of them; then each holds more.
ROWS_PER_TASK, MOST_TASKS = 100_000, 24


def arranged(rows: DataFrame, count: int | None = None) -> DataFrame:
    """The rows dealt and ordered by their ids and number alone. Seeded training draws rows by place, so
    a model would otherwise change with the plan that made its rows, or with rows it never sees.

    For every level of every tree each task sends on a histogram per node, whose size doesn't depend on
    its rows, so more tasks than a cluster runs at a time would only add to that traffic."""
    tasks = min(1 + (rows.count() if count is None else count) // ROWS_PER_TASK, MOST_TASKS)
    return rows.repartition(tasks, "transaction_id").sortWithinPartitions("transaction_id")


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(fit, valid, test)`` model rows."""
    rows = scoring_rows(spark, data_dir).filter(F.col("is_fraud").isNotNull())
    split = labelled_split(spark, data_dir).select("transaction_id", "split")
    joined = rows.join(split, "transaction_id").persist()
    # Persisted as arranged: every indexer, trial and fit reads the same rows without dealing them again.
    rows = arranged(joined).persist()
    rows.count()
    joined.unpersist()
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    inner = E.stratified_split(train, "is_fraud", "transaction_id", 0.2, "7", "part",
                               ("valid", "fit"))
    fit = inner.filter(F.col("part") == "fit").drop("part")
    valid = inner.filter(F.col("part") == "valid").drop("part")
    return fit, valid, test


_MODELS: dict[tuple[str, str, str], str] = {}


def _session_key(spark: SparkSession, data_dir: str, kind: str) -> tuple[str, str, str]:
    """Names a model by the files of its payments, so that new data is never scored by an old one."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, "payments")).select("path", "length", "modificationTime")
    state = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return (spark.sparkContext.applicationId, f"{data_dir} {state}", kind)


def _auc(scored: DataFrame, score: str = "fraud_probability") -> float | None:
    return E.roc_auc(scored, "is_fraud", score).first()["auc"]


def _decline(scored: DataFrame, score: str = "fraud_probability") -> dict:
    row = E.evaluate_at_decline(scored, 0.05, score).first()
    return row.asDict()


def train_gbt(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str, DataFrame]:
    """Fit the boosted-tree model (rate 0.05, depth 6, at most 100 rounds, stopping after 10
    rounds without validation gain), save it, and return ``(reloaded model, path, test rows)``."""
    fit_rows, valid, test = prepared(spark, data_dir)
    bins = MD.max_bins(fit_rows.unionByName(valid), SPEC)
    model, rounds = MD.fit_gbt_with_patience(fit_rows, valid, SPEC, bins, patience=10,
                                             learning_rate=0.05, max_depth=6)
    log.info("boosted trees keep %d rounds", rounds)
    path = f"{run_dir(spark, 'models')}/gbt"
    model.write().save(path)
    _MODELS[_session_key(spark, data_dir, "gbt")] = path
    return PipelineModel.load(path), path, test


def gbt_model(spark: SparkSession, data_dir: str, path: str | None = None) -> PipelineModel:
    """The boosted-tree model saved at ``path``, also by an earlier session. Without one, the
    model trained in this session (trained once), which is then saved at ``path`` if given."""
    if path:
        try:
            return PipelineModel.load(path)
        except Exception as exc:  # nothing saved yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        gbt_model(spark, data_dir).write().save(path)
        return PipelineModel.load(path)
    path = _MODELS.get(_session_key(spark, data_dir, "gbt"))
    if path is None:
        _, path, _ = train_gbt(spark, data_dir)
    return PipelineModel.load(path)


def train_gbt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the boosted-tree model and score the held-out test payments.

    Test AUC and fraud caught at a 5% decline rate are logged and saved beside the model.
    """
    model, path, test = train_gbt(spark, data_dir)
    scored = MD.score(test, model, keep=("transaction_id", "is_fraud", "amount")).cache()
    report = {"auc": _auc(scored), **_decline(scored)}
    spark.createDataFrame([report]).write.json(f"{path}_test_report")
    log.info("boosted trees, test rows: %s", report)
    return scored.select("transaction_id", "is_fraud", "fraud_probability", "predicted")


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest (50 trees, depth 5, seed 42) on all training rows, save and
    reload it, and score the test payments; accuracy, precision and recall are saved."""
    fit_rows, valid, test = prepared(spark, data_dir)
    train = fit_rows.unionByName(valid)
    model = MD.fit(train, SPEC, MD.forest(MD.max_bins(train, SPEC)))
    path = f"{run_dir(spark, 'models')}/forest"
    model.write().save(path)
    model = PipelineModel.load(path)
    scored = MD.score(test, model, keep=("transaction_id", "is_fraud")).cache()
    metrics = E.classification_metrics(scored.withColumn("_s", F.col("predicted").cast("double")),
                                       0.5, "is_fraud", "_s").first().asDict()
    spark.createDataFrame([metrics]).write.json(f"{path}_test_report")
    log.info("random forest, test rows: %s", metrics)
    return scored


TRIAL_SCHEMA_AUC = T.StructType([
    T.StructField("trial", T.IntegerType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("num_leaves", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_child_weight", T.DoubleType()), T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()), T.StructField("val_auc", T.DoubleType())])

TRIAL_SCHEMA_VALUE = T.StructType([
    T.StructField("trial", T.IntegerType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("num_leaves", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("val_fraud_value_detection_rate", T.DoubleType()),
    T.StructField("val_fraud_detection_rate", T.DoubleType()),
    T.StructField("val_auc", T.DoubleType())])


def _best(results: list, metric: str) -> int:
    """Index of the best trial: highest metric, ties to the earliest trial."""
    scores = [(-(r[1][metric] if r[1][metric] is not None else float("-inf")), i)
              for i, r in enumerate(results)]
    return min(scores)[1]


def tune_by_auc(spark: SparkSession, data_dir: str, trials: int = 25, seed: int = 42):
    """25 seeded trials, later ones near the best so far, for the best validation AUC; returns (trials, best model path).

    Runs once per session and data folder; later calls reuse the saved trial table.
    """
    key = _session_key(spark, data_dir, f"auc-trials-{trials}-{seed}")
    if key in _MODELS:
        path = _MODELS[key]
        return spark.read.parquet(f"{path}_trials"), path
    fit_rows, valid, _ = prepared(spark, data_dir)
    bins = MD.max_bins(fit_rows.unionByName(valid), SPEC)
    results = MD.run_trials(fit_rows, valid, SPEC, MD.AUC_SPACE, trials, lambda s: {"val_auc": _auc(s)}, "val_auc", bins, seed)
    rows = [(i + 1, float(p["learning_rate"]), int(p["num_leaves"]), int(p["max_depth"]),
             float(p["min_child_weight"]), float(p["subsample"]), float(p["colsample_bytree"]),
             m["val_auc"]) for i, (p, m, _) in enumerate(results)]
    best = _best(results, "val_auc")
    path = f"{run_dir(spark, 'models')}/gbt_best_auc"
    results[best][2].write().save(path)
    table = spark.createDataFrame(rows, TRIAL_SCHEMA_AUC)
    out = f"{path}_trials"
    table.write.parquet(out)
    _MODELS[key] = path
    return spark.read.parquet(out), path


def tune_gbt_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial's parameter values and validation AUC; the best model is saved."""
    trials, _ = tune_by_auc(spark, data_dir)
    return trials


def tune_gbt_by_fraud_value(spark: SparkSession, data_dir: str, trials: int = 10,
                            seed: int = 7) -> DataFrame:
    """10 trials for the most fraud value caught at a 5% decline rate on validation rows; the
    winner is refit on all training rows with the rounds it used, saved, and reported on the
    test rows only."""
    fit_rows, valid, test = prepared(spark, data_dir)
    bins = MD.max_bins(fit_rows.unionByName(valid), SPEC)

    def metrics(scored: DataFrame) -> dict:
        d = _decline(scored)
        return {"val_fraud_value_detection_rate": d["fraud_value_detection_rate"],
                "val_fraud_detection_rate": d["fraud_detection_rate"], "val_auc": _auc(scored)}

    goal = "val_fraud_value_detection_rate"
    results = MD.run_trials(fit_rows, valid, SPEC, MD.VALUE_SPACE, trials, metrics, goal, bins, seed)
    best = _best(results, goal)
    params, _, model = results[best]
    rounds = model.stages[-1].getNumTrees
    final = MD.fit(fit_rows.unionByName(valid), SPEC,
                   MD.gbt_for(params, SPEC, bins, max_iter=rounds, validation_col=None))
    path = f"{run_dir(spark, 'models')}/gbt_best_value"
    final.write().save(path)
    scored = MD.score(test, PipelineModel.load(path), keep=("transaction_id", "is_fraud", "amount"))
    report = {"test_auc": _auc(scored), **_decline(scored)}
    spark.createDataFrame([report]).write.json(f"{path}_test_report")
    log.info("fraud-value tuning winner %s, test rows: %s", params, report)
    rows = [(i + 1, float(p["learning_rate"]), int(p["num_leaves"]), int(p["max_depth"]),
             m["val_fraud_value_detection_rate"], m["val_fraud_detection_rate"], m["val_auc"])
            for i, (p, m, _) in enumerate(results)]
    return spark.createDataFrame(rows, TRIAL_SCHEMA_VALUE)


def tuning_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The AUC tuning trials ranked best first (the earlier trial wins a tie), top ten."""
    trials, _ = tune_by_auc(spark, data_dir)
    order = [F.col("val_auc").desc_nulls_last(), F.col("trial").asc()]
    top = trials.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", *trials.columns)


REFRESH_SCHEMA = ("month date, earlier_rows long, month_rows long, month_fraud long, auc double, cutoff double, "
                  "genuine_decline_rate double, fraud_detection_rate double")


def month_model(spark: SparkSession, root: str, month: dt.date) -> tuple[PipelineModel, float]:
    """The model that ``monthly_model_refresh`` saved for ``month`` below ``root``, and its cutoff."""
    cutoff = spark.read.parquet(f"{root}/cutoffs/{month}").first()[0]
    return PipelineModel.load(f"{root}/models/{month}"), cutoff


def _refresh(rows: DataFrame, root: str, month: dt.date, earlier_rows: int) -> dict:
    """Fit on the rows before ``month``, save the model and its cutoff, and measure both on the month."""
    spark, earlier = rows.sparkSession, arranged(rows.filter(F.col("month") < month), earlier_rows)
    split = E.stratified_split(earlier, "is_fraud", "transaction_id", 0.2, "7", "part", ("valid", "fit")).persist()
    fit_rows, valid = (split.filter(F.col("part") == part).drop("part") for part in ("fit", "valid"))
    model, rounds = MD.fit_gbt_with_patience(fit_rows, valid, SPEC, MD.max_bins(split, SPEC), patience=10, learning_rate=0.05, max_depth=6)
    model.write().save(f"{root}/models/{month}")
    scored = MD.score(valid, model, keep=("is_fraud",))
    cutoff = E.recalibrate_threshold(scored, 0.05, "fraud_probability").first()["cutoff"]
    spark.createDataFrame([(cutoff,)], "cutoff double").coalesce(1).write.parquet(f"{root}/cutoffs/{month}")
    split.unpersist()
    log.info("model of %s: %d rounds, cutoff %s", month, rounds, cutoff)
    now = MD.score(rows.filter(F.col("month") == month), model, keep=("is_fraud",)).persist()
    above = F.col("fraud_probability") > F.lit(cutoff)
    share = lambda label: ratio(count_if(above & (F.col("is_fraud") == label)), count_if(F.col("is_fraud") == label))
    rates = now.agg(share(0).alias("genuine_decline_rate"), share(1).alias("fraud_detection_rate")).first().asDict()
    auc = _auc(now)
    now.unpersist()
    return {"auc": auc, "cutoff": cutoff, **rates}


def monthly_model_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Walk through the months: train the boosted trees on everything before a month, choose the cutoff that
    would have declined 5% of genuine payments, and see how both do in that month.

    Models and cutoffs are saved per month below ``root`` (a fresh run folder by default), where
    ``month_model`` finds them in any later session. Months are refreshed side by side.
    """
    root = root or run_dir(spark, "monthly_models")
    scoring_rows(spark, data_dir).filter(F.col("is_fraud").isNotNull()).withColumn("month", month_of(F.col("ts"))).write.partitionBy(
        "month").parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    counts = [r.asDict() for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("month_rows"), count_if(F.col("is_fraud") == 1).alias(
        "month_fraud")).orderBy("month").collect()]
    for before, month in zip(counts, counts[1:]):
        month["earlier_rows"] = before.get("earlier_rows", 0) + before["month_rows"]
        month["earlier_fraud"] = before.get("earlier_fraud", 0) + before["month_fraud"]

    def refreshed(month: dict) -> dict:
        both = 0 < month["earlier_fraud"] < month["earlier_rows"]
        return month | (_refresh(rows, root, month["month"], month["earlier_rows"]) if both else {})

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(refreshed, counts[1:]))
    names = [c.split()[0] for c in REFRESH_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(name) for name in names) for r in results], REFRESH_SCHEMA)


def score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct payment with time, amount and card using the saved model."""
    model = gbt_model(spark, data_dir)
    return MD.score(scoring_rows(spark, data_dir), model)


def top_feature_importances(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The most important inputs of the boosted-tree model by name (at most fifteen)."""
    pairs = MD.feature_importances(gbt_model(spark, data_dir), SPEC, n)
    return spark.createDataFrame([(i + 1, name, value) for i, (name, value) in enumerate(pairs)],
                                 "rank int, feature string, importance double")
