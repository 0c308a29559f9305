"""From landed documents to a training corpus: one operator per stage.

Each stage is ``(spark, docs, data_dir) -> DataFrame`` and works on what the stage before kept.
All but the last return the columns of ``documents``; the last adds ``rate``, how often to read a
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.llm import decontaminate, mixing, near_duplicates, pseudonyms, quality_rules
from fraudscope.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the rate that brings the domains to their target weights."""
    return mixing.mix_sources(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("benchmark passages", decontaminated),
          ("personal data", private), ("mixing", mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is saved and reread by the next."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
