"""Columns with the names that operators use themselves, and which copy is kept. All texts are made up."""

import datetime as dt

from fraudscope.llm import near_duplicates, url_lists


def test_the_lowest_id_of_a_group_is_kept(spark):
    text = lambda n: " ".join(f"t{n}w{k}" for k in range(60))
    rows = [(i, text(i % 20), str(i)) for i in range(199, -1, -1)] + [(None, text(1), "none"), (None, text(99), "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(7)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.component) for r in kept.collect()} == {(i, str(i)) for i in range(20)} | {(None, "alone")}


def test_captures_may_have_columns_of_the_result(spark):
    day = dt.datetime(2025, 1, 5)
    captures = spark.createDataFrame([("http://a.example/x", day, "old", "old", 7)], "url string, fetched_at timestamp, lists string, host string, n int")
    entries = spark.createDataFrame([("a.example", "spam", dt.datetime(2025, 1, 1), True)], "domain string, list string, at timestamp, listed boolean")
    row = url_lists.judge(captures, entries).first()
    assert (row.host, row.lists, row.blocked, row.n) == ("a.example", ["spam"], True, 7)
