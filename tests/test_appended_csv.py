"""CSV files that grew by appends, read back exactly. All rows are made up."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.sources import appended_csv as A

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("at", T.TimestampType()),
                       T.StructField("day", T.DateType()), T.StructField("amount", T.DoubleType()), T.StructField("code", T.StringType())])
TEXTS = ["", None, " a ", 'say "no"', "a,b", "back\\slash\\", "two\nlines", "\r\n", "\r", '"', '\n"\n', "id,name,at,day,amount,code",
         "x\nid,name,at,day,amount,code\ny", "Ünï 漢字 😀", "\\\"", "null", "\t", "'", "#c"]


@pytest.fixture(scope="module")
def rows(spark):
    moments = [dt.datetime(2025, 3, 30, 1, 59, 59, 999_999), dt.datetime(1969, 1, 1), None]
    data = [(n, a, moments[n % 3], moments[n % 3] and moments[n % 3].date(), [0.1 + 0.2, 1e-300, None, -0.5][n % 4], b)
            for n, (a, b) in enumerate(itertools.product(TEXTS, TEXTS))]
    return spark.createDataFrame(data + data[:3], SCHEMA)


@pytest.mark.parametrize("batch", [1, 7, 1000])
def test_rows_survive_batches_and_small_blocks(spark, rows, scratch, batch):
    os.makedirs(f"{scratch}/in")
    lines = [r[0] for r in rows.select(A.csv_record(SCHEMA)).collect()]
    for name in ("one", "two"):
        with open(f"{scratch}/in/{name}.csv", "w", newline="") as file:
            for start in range(0, len(lines), batch):
                file.write("\n".join([A.header(SCHEMA), *lines[start:start + batch]]) + "\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")  # quoted text then runs across blocks
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = A.read_appended(spark, f"{scratch}/in", SCHEMA)
        assert got.schema == SCHEMA
        assert got.exceptAll(rows.unionAll(rows)).count() == 0 and got.count() == 2 * rows.count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_empty_and_unfit_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as file:
        file.write("n\nn\n1\n")
    one = T.StructType([T.StructField("n", T.LongType())])
    assert [tuple(r) for r in A.read_appended(spark, f"{scratch}/in", one).collect()] == [(1,)]
    with open(f"{scratch}/in/b.csv", "w") as file:
        file.write("n\nmany\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        A.read_appended(spark, f"{scratch}/in", one).collect()
    assert A.records(spark.createDataFrame([], "file string, block long, at long, line string")).count() == 0
