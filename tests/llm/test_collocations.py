"""Phrases against plain counting, and automata against dictionaries. All texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraudscope.llm import collocations, count_automata

WORDS = "the of new york city stock market Á ß price Index a".split()


def expected(texts, min_count, top):
    counts, rows = defaultdict(Counter), []
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        found = []
        for phrase, a in phrases.items():
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and 2 * b >= a for p, b in phrases.items()):
                continue
            score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        n = sum(c for p, c in count.items() if len(p) == 1)
        rows += [(lang, rank, p.decode(), -a, l, r, n, -score)
                 for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    """Small chunks, windows and parts make every merge happen."""
    monkeypatch.setattr(collocations, "PART_CHARS", 1500)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 300)
    monkeypatch.setattr(collocations, "WINDOW", 64)
    draw = np.random.default_rng(5)
    marks = np.array([" ", " ", " ", "\t ", ". ", "\n", ", "])
    texts = [(str(draw.choice(["en", "fr"])), "".join(w + m for w, m in zip(draw.choice(WORDS, 40), draw.choice(marks, 40))))
             for _ in range(200)]
    texts += [("en", None), ("en", ""), (None, "new york " * 30), ("en", "long " * 3000), ("de", "once")] + texts[:9]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, a int").repartition(3)
    for top in (7, 2000):
        got = collocations.collocations(docs, min_count=4, top=top).collect()
        assert sorted(map(tuple, got)) == expected(texts, 4, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_automata_keep_and_look_up_counts(monkeypatch):
    draw, keys = np.random.default_rng(1), np.r_[np.uint64(0), np.arange(100, 130, dtype=np.uint64)]
    runs = draw.integers(1, 31, (3, 4000))
    runs[2, ::3] = 0
    runs[1:, ::7] = 0
    sorted_runs, counts = count_automata.summed(runs, np.ones(4000, np.int64))
    want = Counter(map(tuple, runs.T.tolist()))
    assert dict(zip(map(tuple, sorted_runs.T.tolist()), counts.tolist())) == want
    monkeypatch.setattr(count_automata, "RANGE_RUNS", 300)
    halves = [count_automata.dump(count_automata.build(keys, *count_automata.summed(
        half, np.ones(2000, np.int64)))) for half in (runs[:, :2000], runs[:, 2000:])]
    words, both, summed = count_automata.union(halves)
    assert (words[both] == keys[sorted_runs]).all() and (summed == counts).all()
    automaton = count_automata.build(words, both, summed)
    assert len(automaton.size3) < len({tuple(r) for r in sorted_runs[:2].T.tolist()})
    asked = np.stack([draw.choice(keys, 3000), draw.choice(keys, 3000), draw.choice(np.r_[keys, np.uint64(7)], 3000)])
    code = {int(k): i for i, k in enumerate(keys)}
    assert count_automata.compose(asked, automaton).tolist() == [
        want.get(tuple(code.get(k, -1) for k in r), 0) for r in asked.T.tolist()]


@pytest.mark.parametrize("text", ["", "a. b", "É x\ty\nz! "])
def test_words_of_pieces(text):
    import pyarrow as pa
    got = [(w.decode(), int(p)) for words, piece in collocations.split_words(pa.array([text]))
           for w, p in zip(words.to_pylist(), piece)]
    assert got == [(w, n) for n, piece in enumerate(re.split("[.,;:!?\n-\r]", text)) for w in piece.split()]
