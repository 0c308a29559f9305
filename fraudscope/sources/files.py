"""File sources and sinks: Parquet tables, CSV reports and JSON Lines exchanges.

Readers always take a declared schema (no inference job, and codes such as MCC ``0742`` stay
text). Writers produce folders of part files, one per task, so writing scales with the data;
small reports may be coalesced to a single part. Writers refuse to replace an existing folder
unless the caller asks for ``overwrite``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: ISO-8601 with microseconds and an explicit offset ('Z' for UTC).
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table (or ``append``; ``overwrite`` only when the caller owns the
    path); optional partition columns (e.g. a date) let later filters prune whole folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_table(spark: SparkSession, name: str, path: str | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Expose a stored table (or an empty one of ``schema``) as a temporary view ``name``."""
    if path is not None:
        df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    else:
        df = spark.createDataFrame([], schema)
    df.createOrReplaceTempView(name)
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line, typed by the declared schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("timestampFormat", ISO_TIMESTAMP).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False
              ) -> None:
    """CSV with exactly one header line per part file and none among the data rows.

    Never appends to an existing report (which would add a second header); with
    ``mode="overwrite"`` a caller replaces a report it owns.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("timestampFormat", ISO_TIMESTAMP)
     .csv(path))


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line, keys equal to column names, timestamps as ISO-8601 UTC text."""
    (df.write.mode(mode).option("timestampFormat", ISO_TIMESTAMP).option("timeZone", "UTC")
     .json(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines typed by the declared schema."""
    return spark.read.schema(schema).option("timestampFormat", ISO_TIMESTAMP).json(path)
