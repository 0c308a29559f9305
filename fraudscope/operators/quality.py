"""Data-quality checks on landed tables: one aggregate pass per table.

Each check yields ``(table, check, column, failing_rows)``; the report is long so that new
checks add rows, not columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import count_if


def check_rows(df: DataFrame, table: str, required: Sequence[str], keys: Sequence[str] = (),
               extra: Sequence[tuple[str, str, Column]] = ()) -> DataFrame:
    """Rows failing each check of one table, from a single aggregate.

    * ``null``: rows where a column that should always be filled is null;
    * ``replayed``: rows beyond the first for each key (copies of an earlier row);
    * ``extra``: ``(check, column, condition)`` triples counted where the condition is true.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)]
    aggs += [count_if(cond).alias(f"_extra_{i}") for i, (_, _, cond) in enumerate(extra)]
    if keys:
        aggs.append(F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("_keys"))
    one = df.agg(*aggs)
    checks = [F.struct(F.lit("null").alias("check"), F.lit(c).alias("column"),
                       F.col(f"_null_{i}").alias("failing_rows")) for i, c in enumerate(required)]
    checks += [F.struct(F.lit(name).alias("check"), F.lit(col).alias("column"),
                        F.col(f"_extra_{i}").alias("failing_rows"))
               for i, (name, col, _) in enumerate(extra)]
    if keys:
        checks.append(F.struct(F.lit("replayed").alias("check"), F.lit(",".join(keys)).alias("column"),
                               (F.col("_rows") - F.col("_keys")).alias("failing_rows")))
    return one.select(F.lit(table).alias("table"), F.inline(F.array(*checks)))
