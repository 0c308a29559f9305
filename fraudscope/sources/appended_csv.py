"""CSV files that grew by repeated appends: header lines stand among the data, and quoted text may
hold line breaks, so a line is not always a record.

Files are read in blocks by many tasks. Within a file, a line starts a record if an even number of
quotes comes before it; the quotes of earlier blocks are added up first. Only records of several
lines are put together again. The dialect is that of RFC 4180: quotes are doubled, and an empty
field is null while ``""`` is an empty text. Lines end with a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.sources.files import ISO_TIMESTAMP

#: Null and empty fields differ; white space and line ends stay. The null marker never stands in a file.
_DIALECT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": ISO_TIMESTAMP, "dateFormat": "yyyy-MM-dd", "lineSep": "\n", "multiLine": "true"}
_READ = {**_DIALECT, "nullValue": "\x00null\x00", "emptyValue": "", "mode": "FAILFAST"}


def header(schema: T.StructType) -> str:
    """The header line of a table."""
    return ",".join(schema.names)


def csv_record(schema: T.StructType) -> Column:
    """The columns of a row as one CSV record, which ``read_appended`` reads back unchanged."""
    def field(column: T.StructField) -> Column:
        value = F.col(column.name)
        if isinstance(column.dataType, T.StringType):
            return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        if isinstance(column.dataType, T.TimestampType):
            return F.date_format(value, ISO_TIMESTAMP)
        return value.cast("string")
    return F.concat_ws(",", *[F.coalesce(field(c), F.lit("")) for c in schema])


def records(lines: DataFrame) -> DataFrame:
    """``record`` for every record of ``lines`` (file, block, at, line): ``block`` is where the part of the file
    begins that the line was read with, and ``at`` rises from line to line within it."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    marked = lines.withColumn("odd", quotes % 2)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = marked.groupBy("file", "block").agg(F.sum("odd").alias("odd")).select(
        "file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Quotes up to and including the line; even before it where it starts a record.
    placed = marked.join(starts, ["file", "block"]).withColumn("quotes", F.col("before") + F.sum("odd").over(inside))
    whole = (F.col("odd") == 0) & (F.col("quotes") % 2 == 0)
    # A record of several lines opens with an odd count, which its other lines share but for the last.
    opened = F.col("quotes") - F.when((F.col("odd") == 1) & (F.col("quotes") % 2 == 0), 1).otherwise(0)
    joined = placed.filter(~whole).groupBy("file", opened.alias("opened")).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("block", "at", "line"))), lambda s: s["line"]), "\n").alias("record"))
    return placed.filter(whole).select(F.col("line").alias("record")).unionAll(joined.select("record"))


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the CSV files below ``path``, typed by ``schema``. Header lines are dropped wherever a record could
    start, not inside quoted text; a record that doesn't fit the schema is an error."""
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    rows = records(text).filter(F.col("record") != header(schema))
    columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
    return rows.select(F.from_csv("record", columns, _READ).alias("row")).select("row.*")
