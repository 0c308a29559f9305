"""Corpus operators on small made-up texts, with odd rows, against plain restatements."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.llm import (decontaminate, language_score, mixing, near_duplicates, pseudonyms,
                            quality_rules, recurrent_model, repeated_passages, token_counts, url_lists)
from fraudscope.llm.seeds import distinct_texts
from fraudscope.llm.text import text_key

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n):
    """Made-up words that repeat no passage."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


PASSAGE = prose(99, 70)
TEXTS = [
    (1, prose(1, 300)), (2, prose(1, 300)), (3, prose(1, 299) + " changed"), (4, prose(4, 80) + " " + PASSAGE),
    (5, PASSAGE + " " + prose(5, 90)), (6, None), (7, ""), (8, "one"), (None, prose(8, 60)), (10, prose(10, 60)),
    (10, prose(10, 60)), (11, prose(11, 20_000)), (12, "É ÀB\tab c\n\nab c\n"), (13, "a b c " * 40),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i == 4 else "en", "s1", None) for i, t in TEXTS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    items = [(1, " ".join(PASSAGE.split()[5:30])), (2, "ONE"), (2, "ONE"), (3, None), (None, "w1 w2")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 0, 0), (5, 1, 1), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", SCHEMA), ("benchmark", "item_id long, text string"),
                         ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_contamination(spark, folder):
    got = {r.doc_id: r for r in decontaminate.benchmark_contamination(spark, folder).collect()}
    assert got[4].n_hit == got[5].n_hit == 25 and got[8].n_hit == 1 and got[8].n_items == 1
    assert got[4].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert not got[1].contaminated and got[6].n_words == 0
    near = decontaminate.occurrences(
        spark.createDataFrame([(1, "a b c e d f")], "doc int, text string"),
        spark.createDataFrame([(1, "a b c d e f")], "item_id int, text string"), near=0.9).collect()
    assert [r.exact for r in near] == [False]


def test_near_duplicates(spark, folder):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark, folder).collect()}
    assert got[1] == got[2] == got[3] == 1 and got[4] == 4 and got[5] == 5
    kept = near_duplicates.keep_one(spark.read.parquet(f"{folder}/documents.parquet"))
    assert kept.count() == 11 and kept.filter("doc_id = 10").count() == 1


def test_near_duplicates_in_a_crowd_match_brute_force(spark):
    """Texts that stem from one original, about half of them too far apart to be near copies."""
    draw, original = np.random.default_rng(3), prose(50, 150).split()
    texts = []
    for n in range(300):
        text = list(original)
        for at in draw.integers(0, 150, draw.integers(1, 8)):
            text[at] = f"x{draw.integers(0, 40)}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    group = list(range(300))
    for a in range(300):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    lowest = dict(got.groupBy("_class").agg(F.min("doc_id")).collect())
    assert [lowest[r._class] for r in got.orderBy("doc_id").collect()] == group
    assert 20 < len(set(group)) < 280


def test_signatures_estimate_weighted_similarity():
    a = np.arange(1, 501, dtype=np.uint64)
    signed = near_duplicates.signatures(np.r_[a, a], np.r_[np.ones(500), np.full(500, 3.0)], np.repeat([0, 1], 500), 2, 2048)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.04


def test_passages_that_repeat_very_often_are_linked(spark):
    """Runs that one text repeats 1,100 times and another has once, and one that 1,500 texts share."""
    runs = [prose(200 + k, 50) for k in range(6)]
    texts = [(k, " ".join([run] * 1100)) for k, run in enumerate(runs)]
    texts += [(10 + k, f"{prose(300 + k, 30)} {run}") for k, run in enumerate(runs)]
    texts += [(100 + k, f"{PASSAGE} {prose(1000 + k, 20)}") for k in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    node = {bytes(r.node): r.doc_id for r in docs.select("doc_id", text_key("text").alias("node")).collect()}
    got = {node[bytes(r.node)]: r for r in repeated_passages.repeated_spans(distinct_texts(docs)).collect()}
    assert all([tuple(s) for s in got[10 + k].spans] == [(30, 80)] for k in range(6))
    links, reached, todo = {i: [node[bytes(o)] for o in r.others] for i, r in got.items()}, {100}, [100]
    while todo:
        new = set(links[todo.pop()]) - reached
        reached |= new
        todo += new
    assert reached == set(range(100, 1600))


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    rows = [("mail a.b@x.org and 4111 1111 1111 1111, 10.0.0.255 on 2024-02-29",), ("a.b@x.org",), ("300.1.1.1 2024-02-30 4111111111111112",), (None,)]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "text string"), "k").collect()]
    assert re.fullmatch(r"mail [a-z]\.[a-z]@x\.org and \d{4} \d{4} \d{4} \d{4}, [\d.]+ on \d{4}-\d\d-\d\d", got[0])
    assert got[0].split()[1] == got[1] and "4111 1111" not in got[0] and got[2:] == [rows[2][0], None]
    secrets = [f'{word} = "hunter2hunter2"' for word in ("token", "TOKEN", "Password", "API_KEY")]  # made up
    hidden = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame([(s,) for s in secrets], "text string"), "k").collect()]
    assert all("hunter2" not in h and h.startswith(s[:s.index('"') + 1]) for h, s in zip(hidden, secrets))
    numbers = spark.range(1000).select(pseudonyms.permute_text(F.lit("k"), F.format_string("%03d", "id"), "t").alias("p"))
    assert numbers.distinct().count() == 1000


def test_scores_match_counts(spark, folder):
    got = language_score.document_scores(spark, folder).collect()
    tokens = [(i, [*(t or "").encode().lower().split(), b"\n"]) for i, t in TEXTS]
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
    c = Counter(w for i, t in tokens if not held(i) for w in t)
    n, v = sum(c.values()), len(c)
    base = Counter({(i, len(t)): round(sum(math.log10((c[w] + 1) / (n + v + 1)) for w in t), 6) for i, t in tokens})
    assert {(r.doc_id, r.n_tokens): round(r.base_score, 6) for r in got} == dict(base)
    assert all(r.train_tokens == n and r.held_out == held(r.doc_id) and r.score < 0 for r in got)


def test_model_learns_from_every_document(spark):
    words = language_score.Vocabulary([("a", 3), ("b", 2), ("\n", 1)], 6, 3, {1: (3, 1), 2: (2, 1), 10: (1, 1)})
    first = recurrent_model.start(words.counts, language_score.HEAD)
    for key in range(6):
        texts = spark.createDataFrame([(key, "a b a b a")], "key long, text string")
        assert not np.array_equal(language_score.fit(texts, words), first), key


def test_model_probabilities_sum_to_one():
    p = recurrent_model.unpack(recurrent_model.start(np.ones(96), 64), 64)
    every = recurrent_model.log_probabilities(p, np.zeros((96, 16), np.float32), np.arange(96))
    assert abs(np.exp(every).sum() - 1) < 1e-4


def test_token_trie_matches_plain_segmentation():
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -9.0}
    trie = token_counts.TokenTrie(pieces)

    def plain(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            best.append(max((best[k][0] + pieces[text[k:end]], best[k][1] - 1) for k in range(end) if text[k:end] in pieces))
        return -best[-1][1]
    for word in ("a", "ab", "abab", "bab", "ba"):
        assert trie.count_tokens([word.encode()]) == plain("▁" + word)


def test_quality_counts(spark, folder):
    got = {r.doc_id: r for r in quality_rules.document_quality(spark, folder).collect()}
    for i, text in TEXTS:
        runs = [tuple(words(text)[k:k + 3]) for k in range(len(words(text)) - 2)]
        times = Counter(runs)
        inside = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(words(text)), len(inside), sum(map(len, words(text))))
    assert got[13].base_failed and got[6].base_failed and got[1].kept


def test_lists_apply_at_fetch_time(spark):
    entries = spark.sql("""select * from values ('x.org', 'spam', timestamp'2024-01-10', true),
        ('x.org', 'spam', timestamp'2024-02-10', false), (null, 'spam', timestamp'2024-01-01', true) as t(domain, list, at, listed)""")
    captures = spark.sql("""select * from values (1, 'https://u@A.x.org:80/p', timestamp'2024-01-10'), (2, '//x.org.', timestamp'2024-02-10'),
        (3, 'nonsense', timestamp'2024-01-20'), (4, null, null), (5, 'http://yx.org', timestamp'2024-01-20') as t(id, url, fetched_at)""")
    assert {r.id: r.blocked for r in url_lists.judge(captures, entries).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_mixing_rates_meet_targets(spark):
    rows = [([100.0, 0.9, 0.1, 0.0],)] * 50 + [([50.0, 0.2, 0.8, 0.0],)] * 50 + [([80.0, 0.0, 0.0, 1.0],)] * 10
    judged = spark.createDataFrame(rows, "_mix array<double>")
    steps = mixing.solve(judged, {"good": 1.0, "poor": 0.5, "toxic": 0.0})
    rated = judged.withColumn("r", mixing.rate_after(steps))
    total = rated.agg(*[F.sum(F.col("r") * F.col("_mix")[0] * F.col("_mix")[d + 1]) for d in range(3)]).first()
    assert abs(total[1] / total[0] - 0.5 * 2500 / 5000) < 0.05 and total[2] < 10 and rated.filter("r < 0").count() == 0


def test_passages_that_only_one_text_repeats_are_not_reported(spark):
    own, shared = prose(40, 60), prose(41, 60)
    texts = [(1, " ".join([own] * 5)), (2, f"{own} {prose(42, 30)}"), (3, " ".join([prose(43, 60)] * 5)),
             (4, f"{shared} {prose(44, 70)} {shared}"), (5, f"{prose(45, 20)} {shared}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    node = {bytes(r.node): r.doc_id for r in docs.select("doc_id", text_key("text").alias("node")).collect()}
    got = {node[bytes(r.node)]: r for r in repeated_passages.repeated_spans(distinct_texts(docs)).collect()}
    assert {i: {node[bytes(o)] for o in r.others} for i, r in got.items()} == {1: {2}, 2: {1}, 4: {5}, 5: {4}}
    assert [tuple(s) for s in got[4].spans] == [(0, 60), (130, 190)] and [tuple(s) for s in got[5].spans] == [(20, 80)]
