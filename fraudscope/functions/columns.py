"""Column-level helpers. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(salt: str, key: Column | str) -> Column:
    """A repeatable draw in [0, 1) for each key.

    The first 8 hex digits of ``md5(salt + ':' + key)`` read as an unsigned integer, over
    2^32. Unlike ``rand(seed)`` it depends only on the key, never on partitioning or file order,
    so samples and splits are reproducible and larger fractions contain smaller ones.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def strip(col: Column | str) -> Column:
    """Text without white space at either end; ``F.trim`` removes spaces only."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\r\x0b\x0c"))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; in Spark ``NaN > x`` is true, which would flag unscored rows."""
    col = F.col(col) if isinstance(col, str) else col
    return F.nanvl(col, F.lit(None).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null (ANSI-safe)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (a null condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_if(cond: Column) -> Column:
    """Rows where the condition is true, as a bigint (0 over no rows)."""
    return F.count(F.when(cond, F.lit(1)))


def money_sum(value: Column, cond: Column | None = None) -> Column:
    """Sum of a money column over the rows meeting ``cond``, nulls ignored, 0 when none."""
    if cond is not None:
        value = F.when(cond, value)
    return F.coalesce(F.sum(value), F.lit(0.0))


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero (``F.round``); ``F.bround`` would round half to even."""
    return F.round(col, digits)
