"""Row-level preparation: de-duplication, completeness, look-back, filters and keys.

All functions are narrow projections or filters (no shuffle), except ``distinct_by_key``,
which shuffles once on the key with map-side de-duplication first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import flag, nan_to_null, uniform

REQUIRED_FOR_FEATURES = ("card_number", "amount", "ts", "mcc")


def distinct_by_key(df: DataFrame, key: str | Iterable[str] = "transaction_id") -> DataFrame:
    """Keep one row per key. Rows sharing a key are exact replays, so any copy will do.

    Planned as a hash aggregate on the key with a partial (map-side) step, so replays collapse
    before the shuffle; the key is a high-cardinality id and does not skew.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def normalize(df: DataFrame, column_map: Mapping[str, str] | None = None,
              timestamp_cols: Iterable[str] = (), date_cols: Iterable[str] = (),
              label: str | None = None) -> DataFrame:
    """Rename columns to the canonical names, parse text times and dates, make the label 0/1.

    Text timestamps use ``try_to_timestamp`` so a malformed value becomes null instead of
    failing the job; a boolean or text label becomes an int 0/1.
    """
    if column_map:
        df = df.withColumnsRenamed(dict(column_map))
    casts = {}
    for name in timestamp_cols:
        if dict(df.dtypes)[name] == "string":
            casts[name] = F.try_to_timestamp(F.col(name))
    for name in date_cols:
        casts[name] = F.to_date(F.col(name))
    if label:
        kind = dict(df.dtypes)[label]
        col = F.col(label)
        if kind == "string":
            low = F.lower(F.trim(col))
            casts[label] = (F.when(low.isin("1", "true"), 1)
                            .when(low.isin("0", "false"), 0).otherwise(None).cast("int"))
        else:
            casts[label] = col.cast("int")
    return df.withColumns(casts) if casts else df


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = REQUIRED_FOR_FEATURES,
                    keep_nan: bool = False) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (in any column when it is None), and with a NaN
    unless ``keep_nan`` is set.

    Plain null conditions reach the Parquet scan, which ``dropna`` conditions do not.
    """
    kinds = dict(df.dtypes)
    for name in df.columns if subset is None else subset:
        df = df.filter(F.col(name).isNotNull())
        if kinds[name] in ("double", "float") and not keep_nan:
            df = df.filter(~F.isnan(name))
    return df


def lookback(df: DataFrame, as_of: str | dt.date, days: int, date_col: str = "txn_date"
             ) -> DataFrame:
    """Rows dated in ``[as_of - days, as_of]``, both ends included; null and later dates drop.

    The bounds are literals, so the filter reaches the Parquet scan as a pushed predicate.
    """
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days)
    d = F.col(date_col)
    return df.filter((d >= F.lit(start)) & (d <= F.lit(end)))


def clean_score(df: DataFrame, score: str = "score") -> DataFrame:
    """Replace NaN scores by null so that they never compare as flagged."""
    return df.withColumn(score, nan_to_null(score))


def fraud_only(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    return df.filter(F.col(label) == 1)


def flagged(df: DataFrame, threshold: float = 800, score: str = "score") -> DataFrame:
    """Rows with ``score > threshold``, strictly; null and NaN scores are never flagged."""
    s = nan_to_null(score)
    return df.filter(s.isNotNull() & (s > F.lit(threshold)))


def missed(df: DataFrame, below: float = 500, score: str = "score", label: str = "is_fraud"
           ) -> DataFrame:
    """Fraud scored strictly below ``below``; unscored fraud is not counted as missed."""
    s = nan_to_null(score)
    return df.filter((F.col(label) == 1) & s.isNotNull() & (s < F.lit(below)))


def scored(df: DataFrame, score: str = "score") -> DataFrame:
    return df.filter(nan_to_null(score).isNotNull())


def bad_records(df: DataFrame, amount: str = "amount", card_type: str = "card_type",
                merchant: str = "merchant_id") -> DataFrame:
    """Rows with ``amount <= 0``, a null card type or a null merchant (each row at most once).

    A null amount alone is not bad: ``null <= 0`` is null, and ``coalesce`` makes it false.
    """
    bad = (F.coalesce(F.col(amount) <= 0, F.lit(False))
           | F.col(card_type).isNull() | F.col(merchant).isNull())
    return df.filter(bad)


def high_amount(df: DataFrame, over: float = 500, amount: str = "amount",
                out: str = "high_amount") -> DataFrame:
    """Adds 1 when ``amount > over`` (strictly), else 0; a null amount gives 0."""
    return df.withColumn(out, flag(F.col(amount) > F.lit(over)))


def sample_by_key(df: DataFrame, fraction: float, seed: str = "1",
                  key: str = "transaction_id") -> DataFrame:
    """Bernoulli sample by key: keeps rows with ``u(seed, key) < fraction``.

    Depends only on the key, so it is repeatable under any partitioning, and with one seed a
    larger fraction always contains a smaller one.
    """
    return df.filter(uniform(seed, F.col(key)) < F.lit(fraction))


def row_key(cols: Iterable[str]) -> Column:
    """A stable text key from identifying columns: SHA-256 of their JSON form."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def with_row_key(df: DataFrame, from_cols: Iterable[str] = ("transaction_id",),
                 out: str = "row_key") -> DataFrame:
    """Adds a key that depends only on the row's content, never on partitioning
    (``monotonically_increasing_id`` would change with the layout)."""
    return df.withColumn(out, row_key(from_cols))


def get_transaction(df: DataFrame, transaction_id: str, key: str = "transaction_id"
                    ) -> DataFrame:
    """Point lookup by id; an equality filter on a stored column is pushed to the scan."""
    return df.filter(F.col(key) == F.lit(transaction_id))


def select_features(df: DataFrame, label: str = "is_fraud",
                    exclude: Iterable[str] = ("transaction_id", "amount")) -> list[str]:
    """Every column except the label and the excluded ones (keys, money kept for evaluation)."""
    drop = set(exclude) | {label}
    return [c for c in df.columns if c not in drop]
