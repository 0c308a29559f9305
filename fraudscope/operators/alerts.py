"""Alerts on scored payments and the analyst feedback loop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null

ALERT_COLUMNS = ("transaction_id", "scored_at", "score", "amount", "channel")


def alerts(df: DataFrame, threshold: float = 800, score: str = "score") -> DataFrame:
    """One alert per scored row with ``score > threshold`` (strict; null and NaN never alert).
    Stateless, so the same function runs on a stream."""
    s = nan_to_null(score)
    return df.filter(s.isNotNull() & (s > F.lit(threshold))).select(*ALERT_COLUMNS)


def normalize_tag(col: str = "tag"):
    """Trim, lower-case and collapse inner white space (tabs included) to single spaces."""
    return F.lower(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))


def latest_verdicts(tags: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Each transaction's latest normalised tag: greatest ``tagged_at``, ties to the greatest
    ``tag_id``; null tags are ignored. A ``max(struct)`` aggregate, combined map-side."""
    t = tags.withColumn("_tag", normalize_tag()).filter(F.col("_tag").isNotNull())
    latest = F.max(F.struct("tagged_at", "tag_id", "_tag")).alias("_v")
    return t.groupBy(key).agg(latest).select(key, F.col("_v._tag").alias("analyst_tag"))


def apply_feedback(scored: DataFrame, tags: DataFrame, key: str = "transaction_id",
                   label: str = "is_fraud") -> DataFrame:
    """Fold the latest verdict into the label: 'true positive' gives 1, 'irrelevant' 0, and
    anything else (or no tag) keeps the original label. Tags of unknown ids are ignored."""
    verdicts = latest_verdicts(tags, key)
    tag = F.col("analyst_tag")
    return (scored.select(key, label).join(verdicts, key, "left")
            .withColumn("label", F.when(tag == "true positive", F.lit(1))
                        .when(tag == "irrelevant", F.lit(0)).otherwise(F.col(label)).cast("int"))
            .select(key, label, "analyst_tag", "label"))
