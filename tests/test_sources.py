"""Landed files read with declared schemas and typed; feeds made up for these tests."""

import json

from pyspark.sql import functions as F

from fraudscope.operators import prepare as P
from fraudscope.sources import feed as FD
from fraudscope.sources import files as IO
from fraudscope.sources.schemas import PAYMENTS

HEADER = "transaction_id,timestamp,merchant_id,amount,channel,currency,fraud,mcc,card_number"
LINES = [
    "a1,2025-01-28T08:12:10Z,101,115.57, Online,GBP,True,742,0807 7267 6019 2070",
    "a2,2025-05-14 18:28:39,138,n/a,instore,EUR,0,5411,0581180367972843",
    "a3,not-a-time,168,16.36,instore,GBP,0,5944,0450057120253233",
    "a4,2025-05-20T23:36:59.786853,194,-3.00,online,GBP,false,8062,0249960030537275",
    HEADER,
    "a5,2025-03-29T04:35:07Z,296,30.07,instore,GBP,maybe,4511,0738314094332777",
]


def write_csv_files(folder):
    folder.mkdir()
    for name in ("batch-000.csv", "batch-001.csv"):
        (folder / name).write_text("\n".join([HEADER, *LINES]) + "\n")
    return str(folder)


def test_landed_csv_is_typed_and_quarantined(spark, tmp_path):
    path = write_csv_files(tmp_path / "landing")
    raw = FD.read_landed(spark, path, "csv")
    # The line number is not in the files; number rows per file for the test.
    from pyspark.sql import Window
    raw = raw.withColumn("line_no", F.row_number().over(
        Window.partitionBy("source_file").orderBy(F.monotonically_increasing_id())).cast("int"))
    parsed = FD.parse_feed(raw)
    clean = {r.transaction_id: r for r in FD.clean_records(parsed).collect()}
    assert set(clean) == {"a1"}
    a1 = clean["a1"]
    assert (a1.mcc, a1.card_number, a1.channel, a1.is_fraud, a1.amount) == (
        "0742", "0807726760192070", "online", 1, 115.57)
    assert str(a1.ts) == "2025-01-28 08:12:10"
    reasons = {r.transaction_id: r.reason for r in FD.quarantined(parsed).collect()}
    assert reasons == {"a2": "unparseable amount", "a3": "unparseable timestamp",
                       "a4": "non-positive amount", "a5": "unparseable fraud flag"}


def test_jsonl_round_trip_keeps_text_codes(spark, tmp_path):
    rows = [{"transaction_id": "x1", "mcc": "0742", "card_number": "0000000000000001",
             "amount": 1.5, "ts": "2025-01-01T00:00:00.000000Z"}]
    path = tmp_path / "in"
    path.mkdir()
    (path / "part-0.json").write_text("\n".join(json.dumps(r) for r in rows))
    df = IO.read_jsonl(spark, str(path), PAYMENTS)
    r = df.first()
    assert (r.mcc, r.card_number, r.amount, str(r.ts)) == ("0742", "0000000000000001", 1.5,
                                                           "2025-01-01 00:00:00")


def test_normalize_maps_names_times_and_labels(spark):
    # Made-up rows in the column names of an older feed.
    df = spark.createDataFrame([("t1", "2025-01-01 10:00:00", " True ", "0742"),
                                ("t2", "garbage", "0", "5411"), ("t3", None, None, None)],
                               "id string, timestamp string, fraud string, merchant_category_code string")
    out = P.normalize(df, {"id": "transaction_id", "timestamp": "ts", "fraud": "is_fraud",
                           "merchant_category_code": "mcc"}, timestamp_cols=["ts"], label="is_fraud")
    got = {r.transaction_id: (r.ts is not None, r.is_fraud, r.mcc) for r in out.collect()}
    assert got == {"t1": (True, 1, "0742"), "t2": (False, 0, "5411"), "t3": (False, None, None)}


def test_register_table_exposes_a_view(spark, tmp_path):
    IO.write_table(spark.createDataFrame([("a", 1)], "k string, v int"), str(tmp_path / "t"))
    IO.register_table(spark, "landed_t", str(tmp_path / "t"))
    assert spark.sql("SELECT sum(v) FROM landed_t").first()[0] == 1
    IO.register_table(spark, "empty_t", schema=PAYMENTS)
    assert spark.sql("SELECT count(*) FROM empty_t").first()[0] == 0
