"""Judge page captures by the block lists that were in force when they were fetched.

List entries are dated: a domain is put on a list, taken off, perhaps put on again. They become
validity intervals per (domain, list), and an as-of join finds for each capture the interval
that holds its fetch time, for the host and every parent domain.

A later entry of the same domain and list ends the one before; of entries at the same time, a
removal wins. Entries without domain, list or time, and captures without a readable host or
without a time, match nothing; such captures stay in the result, unblocked. Repeated captures
each get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.text import broadcast_if_small


def host_of(url: Column) -> Column:
    """The lower-cased host of an address, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """(domain, list, since, until) from entries (domain, list, at, listed); ``until`` is null
    while an entry is in force."""
    changes = entries.filter("domain is not null and list is not null and at is not null").groupBy(
        F.lower("domain").alias("domain"), "list", "at").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    until = F.lead("at").over(Window.partitionBy("domain", "list").orderBy("at"))
    return changes.withColumn("until", until).filter("listed").select("domain", "list", F.col("at").alias("since"), "until")


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, others) plus host, blocked, and the sorted lists that block it,
    in place of columns of these names."""
    captures = captures.drop("host", "blocked", "lists")
    labels = F.split("host", r"\.")
    domains = F.when(F.col("host").isNull(), F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    seen = captures.withColumn("host", host_of(F.col("url"))).withColumn("_domains", domains)
    asked = seen.select("host", "fetched_at", F.explode("_domains").alias("domain")).distinct()
    rules = broadcast_if_small(validity(entries))
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = asked.join(rules, "domain").filter(active).groupBy("host", "fetched_at").agg(
        F.sort_array(F.collect_set("list")).alias("lists"))
    return seen.drop("_domains").join(broadcast_if_small(found), ["host", "fetched_at"], "left").withColumn(
        "lists", F.coalesce("lists", F.array().cast("array<string>"))).withColumn("blocked", F.size("lists") > 0)
