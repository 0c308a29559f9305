"""Find the phrases of two and three words that a language uses more than their parts suggest.

Every task counts the runs of up to three words of its texts and stores them, sorted, in count
automata, one for each part of the keys of a run's first two words. The automata of a part are
united by summing the counts of equal runs; runs below ``min_count`` then go. The parts of a phrase,
what stands before and after a cut, are looked up by composing them with the automata that hold
them. A phrase scores as its lowest cut does: how often it occurs, against how often both sides do.

Runs end at punctuation and line breaks. Null and empty texts have no words; a null language is
``und``; repeated rows count as often as they occur. A stretch without punctuation is held whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm import count_automata as automata
from fraudscope.llm.arrays import mix
from fraudscope.llm.count_automata import END
from fraudscope.llm.text import write_once

MIN_COUNT, TOP, SCALE = 10, 2000, 1_000_000
#: A shorter phrase goes if a longer one around it has at least this percentage of its count.
COVERED = 50
#: Words counted at a time, bytes and rows split at a time, which bound a task's memory (about 400 MB),
#: and characters of text for each part.
CHUNK_WORDS, WINDOW, ROWS, PART_CHARS = 1_000_000, 1 << 21, 500, 20_000_000

#: What each byte is: part of a word (0), a space (1), or the end of a piece (2).
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _windows(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in stretches of about ``WINDOW`` bytes that end where pieces do."""
    start = 0
    while start < len(data):
        size, end = WINDOW, len(data)
        while start + size < len(data):
            ends = np.flatnonzero(KIND[data[start:start + size]] == 2)
            if len(ends):
                end = start + int(ends[-1]) + 1
                break
            size *= 2
        yield data[start:end]
        start = end


def split_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Lower-cased words of ``texts`` in order, and the number of the piece that each is in."""
    joined = b"\n".join(texts.fill_null("").cast(pa.binary()).to_pylist())
    for data in _windows(np.frombuffer(joined, np.uint8)):
        kind = KIND[data]
        inside = np.r_[False, kind == 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        offsets = np.r_[0, np.cumsum(end - start)].astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(start), [
            None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside[1:-1]]])])
        yield words, np.searchsorted(np.flatnonzero(kind == 2), start)


def part_of(runs: np.ndarray, parts: int) -> np.ndarray:
    """The part of each run (three rows of keys), given by its first two words."""
    return (mix(runs[0] + mix(runs[1])) % np.uint64(parts)).astype(np.int64)


def _counted(words: pa.Array, piece: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, pa.Array]]:
    """For each part its automaton, and the spelling of the single words in it."""
    coded = words.dictionary_encode()
    spelled = coded.dictionary
    keys = np.fromiter((xxhash.xxh3_64_intdigest(w) or 1 for w in spelled.to_pylist()), np.uint64, len(spelled))
    order = np.argsort(keys)
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.arange(1, len(keys) + 1)
    keys, code = np.r_[np.uint64(END), keys[order]], rank[coded.indices.to_numpy()]
    two, three = piece[1:] == piece[:-1], piece[2:] == piece[:-2]
    runs = np.zeros((3, len(code) + two.sum() + three.sum()), np.int32)
    runs[0] = np.concatenate([code, code[:-1][two], code[:-2][three]])
    runs[1, len(code):] = np.concatenate([code[1:][two], code[1:-1][three]])
    runs[2, len(code) + two.sum():] = code[2:][three]
    runs, counts = automata.summed(runs, np.ones(runs.shape[1], np.int64))
    part = part_of(keys[runs], parts)
    by_part = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for number, at in enumerate(np.split(by_part, ends[:-1])):
        if len(at):
            held = runs[:, at]
            single = held[0, held[1] == END]
            yield number, automata.dump(automata.build(keys, held, counts[at])), spelled.take(pa.array(order[single - 1]))


def shard_counts(docs: DataFrame, parts: int) -> DataFrame:
    """(lang, part, automaton, spelled) of the runs in each task's texts."""
    def flush(held: dict) -> Iterator[pa.RecordBatch]:
        for lang, chunks in held.items():
            # Pieces of different chunks get different numbers.
            apart = np.cumsum([0] + [int(p[-1]) + 1 if len(p) else 1 for _, p in chunks])
            piece = np.concatenate([p + shift for (_, p), shift in zip(chunks, apart)])
            words = pa.concat_arrays([w for w, _ in chunks])
            for part, automaton, spelled in _counted(words, piece, parts) if len(words) else ():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]), pa.array([part]), pa.array([automaton], pa.binary()),
                    pa.ListArray.from_arrays([0, len(spelled)], spelled.view(pa.string()))],
                    ["lang", "part", "automaton", "spelled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                mine = pa.array(np.flatnonzero(langs.indices.to_numpy() == code))
                for words, piece in split_words(batch.column(1).take(mine)):
                    held[lang].append((words, piece))
                    size += len(words)
                    if size >= CHUNK_WORDS:
                        yield from flush(held)
                        held, size = defaultdict(list), 0
        yield from flush(held)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "lang string, part long, automaton binary, spelled array<string>")


def united(shards: DataFrame, min_count: int) -> DataFrame:
    """One automaton per language and part with the runs that occur ``min_count`` times or more,
    the keys and spelling of its single words, and ``n_words``, how many words were counted."""
    def run(table: pa.Table) -> pa.Table:
        blocks = table["automaton"].to_pylist()
        singles = [automata.singles(b) for b in blocks]
        total = sum(int(n.sum()) for _, n in singles)
        keys, at = np.unique(np.concatenate([k for k, _ in singles]), return_index=True)
        words, runs, counts = automata.union(blocks, min_count)
        often = np.isin(keys, words[runs[0, words[runs[1]] == END]])
        spelled = pa.chunked_array([c.flatten() for c in table["spelled"].chunks]).take(pa.array(at[often]))
        automaton = automata.dump(automata.build(words, runs, counts)) if len(counts) else None
        return pa.table({
            "lang": table["lang"][:1], "part": table["part"][:1], "automaton": pa.array([automaton], pa.binary()),
            "keys": pa.array([keys[often].view(np.int64)], pa.list_(pa.int64())),
            "spelled": pa.ListArray.from_arrays([0, len(spelled)], spelled.combine_chunks()), "n_words": [total]})

    return shards.groupBy("lang", "part").applyInArrow(
        run, "lang string, part long, automaton binary, keys array<long>, spelled array<string>, n_words long")


def _runs(counts: DataFrame) -> DataFrame:
    """(lang, w1, w2, w3, a) of every run in ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = automata.load(data)
                keys = held.words[automata.listed(held)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * keys.shape[1], pa.string()), *map(pa.array, keys),
                                                  pa.array(held.counts)], ["lang", "w1", "w2", "w3", "a"])
    return counts.filter("automaton IS NOT NULL").select("lang", "automaton").mapInArrow(
        run, "lang string, w1 long, w2 long, w3 long, a long")


def _looked_up(asked: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """``asked`` (lang, p1, p2) with the count ``n`` of each run, by composition with the automata."""
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in (1, 2)]).view(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part_of(keys, parts))], ["lang", "p1", "p2", "part"])

    def run(wanted: pa.Table, held: pa.Table) -> pa.Table:
        keys = np.stack([wanted["p1"].to_numpy(), wanted["p2"].to_numpy(), np.zeros(len(wanted), np.int64)])
        data = held["automaton"].to_pylist()
        found = automata.compose(keys.view(np.uint64), automata.load(data[0])) if len(wanted) else np.zeros(0, np.int64)
        return pa.table({"lang": wanted["lang"], "p1": wanted["p1"], "p2": wanted["p2"], "n": found})

    keyed = asked.select("lang", "p1", "p2").mapInArrow(routed, "lang string, p1 long, p2 long, part long")
    return keyed.groupBy("lang", "part").cogroup(counts.select("lang", "part", "automaton").groupBy("lang", "part")
                                                 ).applyInArrow(run, "lang string, p1 long, p2 long, n long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count), l and r (the counts of
    the two sides of its weakest cut), n (all words of the language) and score."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + characters // PART_CHARS
    counts = write_once(united(shard_counts(docs, parts), min_count))
    phrases = _runs(counts).filter(F.col("w2") != END)
    run, none = ["lang", "w1", "w2", "w3"], F.lit(END).cast("long")

    def cut(k: int, *sides: Column) -> Column:
        return F.struct(F.lit(k).alias("k"), *(s.alias(n) for s, n in zip(sides, ("l1", "l2", "r1", "r2"))))

    w1, w2, w3 = F.col("w1"), F.col("w2"), F.col("w3")
    cuts = phrases.select(*run, "a", F.inline(F.when(w3 == END, F.array(cut(1, w1, none, w2, none))).otherwise(
        F.array(cut(1, w1, none, w2, w3), cut(2, w1, w2, w3, none)))))
    asked = cuts.select("lang", F.inline(F.array(*(
        F.struct(F.col(f"{s}1").alias("p1"), F.col(f"{s}2").alias("p2")) for s in "lr")))).distinct()
    known = write_once(_looked_up(asked, counts, parts))
    side = lambda s: known.select("lang", F.col("p1").alias(f"{s}1"), F.col("p2").alias(f"{s}2"), F.col("n").alias(s))
    score = F.expr(f"({SCALE} * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) DIV "
                   "(CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    weakest = cuts.join(side("l"), ["lang", "l1", "l2"]).join(side("r"), ["lang", "r1", "r2"]).groupBy(*run, "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c"))
    # The pairs inside longer phrases, with the highest count of those.
    longer = phrases.filter(w3 != END).select("lang", F.inline(F.array(
        F.struct("w1", "w2"), F.struct(w2.alias("w1"), w3.alias("w2")))), "a").groupBy("lang", "w1", "w2").agg(
        F.max("a").alias("around")).withColumn("w3", none)
    kept = weakest.join(longer, run, "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a"))).select(*run, "a", "c.*")
    best = [F.desc("score"), F.desc("a")]
    first = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("place") <= top)
    vocabulary = counts.select("lang", F.inline(F.arrays_zip("keys", "spelled"))).withColumnRenamed("keys", "word")
    spelled = first.select("*", F.posexplode(F.array("w1", "w2", "w3")).alias("at", "word")).join(
        vocabulary, ["lang", "word"]).groupBy(*run, "a", "l", "r", "score").agg(F.concat_ws(" ", F.transform(
            F.sort_array(F.collect_list(F.struct("at", "spelled"))), lambda s: s["spelled"])).alias("phrase"))
    total = counts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")
                              ).filter(F.col("rank") <= top).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
