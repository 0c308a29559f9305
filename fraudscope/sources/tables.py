"""Readers for the landed tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part files). Known
tables are read with their declared schema so that types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the current state of a stored table, with its declared schema when known."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_feed")
