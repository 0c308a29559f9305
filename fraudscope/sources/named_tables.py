"""Named tables: published under a name, replaced as a whole, and found again by later sessions.

Below ``root``, every publication of a table is a folder of its own and a line in ``_published``, written
last, so a failed run never shows. The session's catalog points the name at the newest one. With a
shared catalog, other sessions see the name at once; without one, ``open_table`` gives it to them.
Earlier publications stay as they are, so running readers aren't disturbed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.session import checkpoint_root
from fraudscope.sources.files import ISO_TIMESTAMP


LINE = "name string, location string, format string, schema string, published_at timestamp"
#: How CSV reports are written and read.
OPTIONS = {"header": "true", "timestampFormat": ISO_TIMESTAMP}


class UnknownTableError(LookupError):
    """No table of that name was ever published."""


def default_root(spark: SparkSession) -> str:
    """Where tables are published unless a job says otherwise: the same folder in every run."""
    return f"{checkpoint_root(spark)}/fraudscope/tables"


def _point(spark: SparkSession, name: str, found: Row) -> DataFrame:
    # Tables over a location are dropped without their files.
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    options = OPTIONS if found["format"] == "csv" else {}
    spark.catalog.createTable(name, path=found["location"], source=found["format"],
                              schema=T.StructType.fromJson(json.loads(found["schema"])), **options)
    return spark.table(name)


def publish_table(df: DataFrame, name: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as the table ``name``, in place of the one before, and read it by that name.

    With ``fmt="csv"`` the table is a report: one file with one header line, also for other tools.
    """
    spark = df.sparkSession
    root = root or default_root(spark)
    location = f"{root}/{name}/{uuid.uuid4().hex[:12]}"
    if fmt == "csv":
        df.coalesce(1).write.options(**OPTIONS).csv(location)
    else:
        df.write.format(fmt).save(location)
    line = Row(name=name, location=location, format=fmt, schema=df.schema.json(), published_at=dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([line], LINE).coalesce(1).write.mode("append").parquet(f"{root}/_published")
    return _point(spark, name, line)


def create_table(spark: SparkSession, name: str, schema: T.StructType, root: str | None = None) -> DataFrame:
    """An empty table of the given columns, in place of any of that name."""
    return publish_table(spark.createDataFrame([], schema), name, root)


def open_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest publication of ``name``, also if another session made it."""
    root = root or default_root(spark)
    try:
        found = spark.read.schema(LINE).parquet(f"{root}/_published").filter(F.col("name") == name).orderBy(
            F.desc("published_at")).first()
    except Exception as exc:  # nothing was ever published there
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        found = None
    if found is None:
        raise UnknownTableError(f"no table {name} under {root}")
    return _point(spark, name, found)
