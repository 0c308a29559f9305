"""Scores of corpora in which most words are commoner than texts. All texts are made up."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fraudscope.llm import language_score, recurrent_model


def test_scores_where_the_end_of_a_text_is_rare(spark, scratch):
    text = " ".join(f"w{n}" for n in range(1500))
    texts = [(n, " ".join([text] * 3)) for n in range(6)] + [(99, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = language_score.document_scores(spark, scratch).collect()
    tokens = {r.doc_id: ((dict(texts)[r.doc_id] or "").split() + ["\n"]) for r in rows}
    counts = Counter(t for r in rows if not r.held_out for t in tokens[r.doc_id])
    total = sum(counts.values())
    assert len(rows) == 7 and counts["\n"] < counts["w0"]
    for r in rows:
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total) and math.isfinite(r.score) and r.score < 0
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[r.doc_id]))


def test_a_long_text_costs_no_padding_of_short_ones():
    p = recurrent_model.unpack(recurrent_model.start(np.ones(96), 64), 64)
    texts = [np.arange(n, dtype=np.int32) % 90 for n in [40_000, *[5] * 500]]
    tracemalloc.start()
    together = recurrent_model.score(p, texts, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert together[1:] == pytest.approx(recurrent_model.score(p, texts[1:2], 0)[0])


def test_gradient_is_the_slope_of_the_loss():
    flat, (x, y) = recurrent_model.start(np.ones(96), 64), np.random.default_rng(1).integers(0, 96, (2, 12, 8))
    h, slope = np.zeros((8, recurrent_model.WIDTH), np.float32), np.zeros_like(flat)
    recurrent_model.gradient(recurrent_model.unpack(flat, 64), slope, x, y, h, 0)

    def loss(flat):
        p = recurrent_model.unpack(flat, 64)
        states = recurrent_model.states(p, x, h, 0).reshape(-1, recurrent_model.WIDTH)
        return -recurrent_model.log_probabilities(p, states, y.reshape(-1)).sum(dtype=float)

    # Every kind of parameter by itself, along its own part of the gradient.
    for name, part in recurrent_model.unpack(slope, 64).items():
        step = np.zeros_like(flat)
        recurrent_model.unpack(step, 64)[name][:] = part * 0.02 / np.linalg.norm(part)
        assert (loss(flat + step) - loss(flat - step)) / 0.04 == pytest.approx(np.linalg.norm(part), rel=0.05), name


def test_tokens_are_the_words_between_white_space():
    words = language_score.Vocabulary([("a", 5), ("b", 3), ("\n", 6)], 20, 5, {})
    row, place, _, rare = words.read(pa.array([" a  B zz ", None, "  ", "a\x0bb\x1cc é"]))
    assert row.tolist() == [0, 0, 0, 0, 1, 2, 3, 3, 3, 3]
    assert place.tolist() == [1, 2, -1, 0, 0, 0, 1, -1, -1, 0]
    assert rare.to_pylist() == [["zz"], [], [], ["b\x1cc", "é"]]
