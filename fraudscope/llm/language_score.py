"""Score whole documents by a recurrent language model learnt from the corpus.

Token counts cover all training documents. The recurrent model (see ``recurrent_model``) learns
in rounds that together read every training document once: each partition trains a copy on its
own documents of the round, and the mean of the copies, weighted by their tokens, starts the next
round, so neither texts nor models gather in one place. Only the most frequent ``TABLE`` words travel to the executors; the counts of all other
words reach their documents by a join.

Texts are lower-cased (A-Z) and split at ASCII white space; every text closes with one end token.
Null counts as empty, which leaves the end token. Repeated rows get equal scores. Documents with a
null id belong to the training part. An empty training part leaves the frequencies at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm import recurrent_model as rnn
from fraudscope.llm.text import write_once

#: Tokens with their own output, words whose counts are sent to every executor.
HEAD, TABLE = 1024, 150_000
#: Training rounds; each reads its own part of the training documents.
ROUNDS = 4
END = b"\n"
#: Text that a worker reads at a time: enough texts to find some of like length, which are scored side by side.
PART_BYTES = 8_000_000


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``PART_BYTES`` of text, which bounds a worker's memory."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64) // PART_BYTES
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1), len(size)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts``, one after the other, and the text of each."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    some = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word
    return words.filter(some), row[some.to_numpy(zero_copy_only=False)]


def token_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all words of ``texts`` and of the end token, counted within each part before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = pc.value_counts(split_words(part.column("text"))[0])
            yield pa.RecordBatch.from_pydict({"word": found.field("values"), "n": found.field("counts")})
            yield pa.RecordBatch.from_pydict({"word": pa.array([END.decode()]), "n": pa.array([len(part)], pa.int64())})

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The most frequent words with their counts, numbered for the model. The end token comes first
    whatever its count, so the model always has it under the same number, 0."""

    def __init__(self, top: list[tuple[str, int]], n_tokens: int, n_words: int, forms: dict[int, tuple[int, int]]):
        top = sorted(top, key=lambda t: (t[0].encode() != END, -t[1], t[0]))
        words = [w.encode() for w, _ in top]
        self.words = pa.array([w for w, _ in top], pa.string())
        self.tokens, self.total = n_tokens, n_tokens + n_words + 1
        self.log_count = np.log10(np.array([n for _, n in top] + [0], float) + 1)
        number = np.array([i if i < HEAD else HEAD + self.form(w) for i, w in enumerate(words)] + [0], np.int32)
        self.number = number
        counts = np.zeros(HEAD + rnn.FORMS)
        counts[:min(HEAD, len(top))] = [n for _, n in top[:HEAD]]
        rest = [(forms.get(f, (0, 0))) for f in range(rnn.FORMS)]
        for i, (w, n) in enumerate(top[:HEAD]):
            tokens, distinct = rest[self.form(words[i])]
            rest[self.form(words[i])] = (tokens - n, distinct - 1)
        counts[HEAD:] = [n for n, _ in rest]
        self.counts = counts
        self.log_form = np.log10([n + v + 1 for n, v in rest])
        self.end = 0

    @staticmethod
    def form(word: bytes) -> int:
        return word[-1] % rnn.FORMS

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        """For the tokens of all ``texts``, one after the other: their text, their place in the table (-1: not
        there) and their number. Also the words of each text that are not in the table."""
        words, row = split_words(texts)
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        number, missing = self.number[place], place < 0
        rare = words.filter(pa.array(missing))
        if len(rare):
            ends = np.frombuffer(rare.buffers()[1], np.int32)[1:len(rare) + 1]
            number[missing] = HEAD + np.frombuffer(rare.buffers()[2], np.uint8)[ends - 1].astype(np.int32) % rnn.FORMS
        every = np.arange(len(texts))
        lists = pa.ListArray.from_arrays(np.searchsorted(row[missing], np.arange(len(texts) + 1)).astype(np.int32), rare)
        close = np.searchsorted(row, every, "right")
        end, its_number = (0, self.end) if len(self.words) else (-1, HEAD + self.form(END))
        return np.insert(row, close, every), np.insert(place, close, end), np.insert(number, close, its_number), lists


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The table part of the saved ``counts``, and totals over all of them."""
    last = F.conv(F.right(F.hex("word"), F.lit(2)), 16, 10).cast("int") % rnn.FORMS
    forms = {r.form: (r.tokens, r.words) for r in counts.groupBy(last.alias("form")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).collect()}
    # Words of equal count enter the table together, so the cut needs only how many words have each count.
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).select("n", upto.alias("upto")).filter(
        F.col("upto") <= TABLE).agg(F.min("n")).first()[0]
    top = counts.filter((F.col("n") >= F.lit(least)) | (F.col("word") == END.decode())).collect()
    return Vocabulary([(r.word, r.n) for r in top], sum(t for t, _ in forms.values()), sum(w for _, w in forms.values()), forms)


def fit(texts: DataFrame, words: Vocabulary) -> np.ndarray:
    """Model parameters learnt from ``texts`` (key, text) by averaged rounds."""
    flat = rnn.start(words.counts, HEAD)
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], flat: np.ndarray = flat) -> Iterator[pa.RecordBatch]:
            vocab, model, seen = shared.value, flat, 0
            for batch in batches:
                stream = np.concatenate([np.zeros(0, np.int32), *(vocab.read(part.column("text"))[2] for part in parts([batch]))])
                model, seen = rnn.train(model, HEAD, stream, vocab.end), seen + len(stream)
            if seen:
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(model), dtype=np.int32), "w": model.astype(float) * seen,
                                                  "n": np.full(len(model), float(seen))})

        shared = texts.sparkSession.sparkContext.broadcast(words)
        mine = F.pmod(F.xxhash64("key", F.lit("learn")), F.lit(ROUNDS)) == turn
        mean = texts.filter(mine).select("text").mapInArrow(
            learn, "at int, w double, n double").groupBy("at").agg((F.sum("w") / F.sum("n")).alias("w")).collect()
        if mean:
            flat = np.array([r.w for r in sorted(mean)], np.float32)
    return flat


def score_texts(texts: DataFrame, words: Vocabulary, flat: np.ndarray) -> DataFrame:
    """``texts`` (id, held_out, text) scored, but for the counts of the words listed in ``rare``."""
    shared = texts.sparkSession.sparkContext.broadcast((words, flat))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, flat = shared.value
        model = rnn.unpack(flat, HEAD)
        for part in parts(batches):
            row, place, number, rare = vocab.read(part.column("text"))
            per_text = lambda chosen, values=None: np.bincount(row[chosen], values, len(part))
            n_tokens, known, tail = per_text(slice(None)), vocab.log_count[place], number >= HEAD
            logs = rnn.score(model, np.split(number, np.cumsum(n_tokens)[:-1]), vocab.end) / np.log(10)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": n_tokens,
                "n_known": per_text(place >= 0), "base_score": per_text(slice(None), known) - n_tokens * np.log10(vocab.total),
                "score": logs + per_text(tail, known[tail] - vocab.log_form[number[tail] - HEAD]), "rare": rare})

    return texts.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by word frequencies alone and by the recurrent model."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", (number % 7 == 2).alias("held_out"))
    learnt = docs.filter("not held_out")
    counts = write_once(token_counts(learnt))
    words = vocabulary(counts)
    flat = fit(learnt.select(F.col("doc_id").alias("key"), "text"), words)
    scored = write_once(score_texts(docs, words, flat)).withColumn("row", F.monotonically_increasing_id())
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counts, "word").groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more("found")).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more("logs")).alias("base_score"), (F.col("score") + more("logs")).alias("score"))
