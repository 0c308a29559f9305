"""Audits of alerts, analysts and compromised cards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import count_if, nan_to_null
from fraudscope.operators.alerts import normalize_tag


def ten_year_band(age: Column) -> Column:
    """The ten-year band of an age as text, such as '20-29'."""
    low = (F.floor(age / 10) * 10).cast("int")
    return F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))


def purchase_points(payments: DataFrame) -> DataFrame:
    """Merchants by how many cards paid there before their first fraud.

    ``payments`` (card_number, ts, merchant_id, is_fraud; no null card or time) is joined to each card's first
    fraud, and counted per merchant and card before it is counted per merchant: a card counts once,
    and the cards of even the largest merchant are counted by many tasks.
    """
    cards = payments.groupBy("card_number").agg(F.min(F.when(F.col("is_fraud") == 1, F.col("ts"))).alias("first_fraud"))
    share = cards.agg((count_if(F.col("first_fraud").isNotNull()) / F.count(F.lit(1))).alias("share"))
    exposed = F.when(F.col("ts") < F.col("first_fraud"), F.col("ts"))
    visits = payments.filter("merchant_id IS NOT NULL").join(cards, "card_number").groupBy("merchant_id", "card_number").agg(
        F.min(exposed).alias("exposed_from"), F.max(exposed).alias("exposed_to"))
    merchants = visits.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), count_if(F.col("exposed_from").isNotNull()).alias("compromised_cards"),
        F.min("exposed_from").alias("exposed_from"), F.max("exposed_to").alias("exposed_to"))
    return merchants.crossJoin(F.broadcast(share)).withColumn(  # one row
        "lift", F.try_divide(F.col("compromised_cards") / F.col("cards"), F.col("share"))).drop("share")


def alert_rates(scored: DataFrame, groups: Mapping[str, Column], threshold: float = 800) -> DataFrame:
    """How alerts (score above ``threshold``) fall on the groups of several attributes, in one pass.

    One row per attribute and group; a missing group is 'unknown', so every row counts once under
    each attribute. Rates are null where there are no rows to take a share of.
    """
    rows = scored.select(F.coalesce(nan_to_null("score") > threshold, F.lit(False)).alias("alert"), (F.col("is_fraud") == 1).alias("fraud"),
                         *[F.coalesce(value, F.lit("unknown")).alias(name) for name, value in groups.items()])
    alert, fraud = F.col("alert"), F.col("fraud")
    counted = rows.groupingSets([[F.col(name)] for name in groups], *[F.col(name) for name in groups]).agg(
        F.count(F.lit(1)).alias("scored"), count_if(alert).alias("alerts"), count_if(fraud).alias("frauds"),
        count_if(alert & fraud).alias("caught"))
    attribute = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in groups])
    share = lambda part, whole: F.try_divide(part.cast("double"), whole.cast("double"))
    scored_, alerts, frauds, caught = (F.col(c) for c in ("scored", "alerts", "frauds", "caught"))
    return counted.select(
        attribute.alias("attribute"), F.coalesce(*groups).alias("customer_group"), "scored", "alerts",
        share(alerts, scored_).alias("alert_rate"), share(alerts - caught, scored_ - frauds).alias("false_positive_rate"),
        share(caught, frauds).alias("detection_rate"))


def verdict_review(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Each analyst's latest verdict on every payment they tagged, held against the payment's label.

    ``labels`` (transaction_id, is_fraud: 0, 1 or null) has one row per payment; without a label the
    outcome is open and counts neither for nor against the analyst.
    """
    own = tags.withColumn("tag", normalize_tag()).filter("tag IS NOT NULL").groupBy("analyst_id", "transaction_id").agg(
        F.max(F.struct("tagged_at", "tag_id", "tag"))["tag"].alias("tag"))
    judged = own.join(labels, "transaction_id", "left")
    said = lambda tag, fraud: count_if((F.col("tag") == tag) & (F.col("is_fraud") == fraud))
    counted = judged.groupBy("analyst_id").agg(
        F.count(F.lit(1)).alias("verdicts"), count_if(F.col("tag") == "needs escalation").alias("escalated"),
        said("true positive", 1).alias("confirmed"), said("true positive", 0).alias("refuted"),
        said("irrelevant", 1).alias("missed_fraud"), said("irrelevant", 0).alias("dismissed"))
    right = F.col("confirmed") + F.col("dismissed")
    return counted.withColumn("accuracy", F.try_divide(right, right + F.col("refuted") + F.col("missed_fraud")))
