"""Table access shared by the jobs.

Replayed rows of a landed table are exact copies of each other, so de-duplication is a
``distinct()`` over just the columns a job needs: projecting first keeps the shuffle narrow,
the grouping is a hash aggregate that collapses copies map-side, and filters written after it
(which only reference grouped columns) are pushed below it into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators.prepare import REQUIRED_FOR_FEATURES, drop_incomplete
from fraudscope.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _distinct(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    return (df.select(*columns) if columns else df).distinct()


def unique_payments(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
                    ) -> DataFrame:
    """Payments with replayed rows (same transaction id) counted once; ``columns`` must include
    ``transaction_id``."""
    return _distinct(table(spark, data_dir, "payments"), columns)


def unique_scored(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
                  ) -> DataFrame:
    """The scored feed with redeliveries (same transaction id) counted once."""
    return _distinct(table(spark, data_dir, "scored_feed"), columns)


def complete_payments(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
                      ) -> DataFrame:
    """De-duplicated payments with a card, amount, time and MCC: the feature input."""
    keep = list(columns) if columns else None
    return _distinct(drop_incomplete(table(spark, data_dir, "payments"), REQUIRED_FOR_FEATURES), keep)
