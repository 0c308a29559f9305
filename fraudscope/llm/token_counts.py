"""Count the tokens of every document under a unigram tokenizer, sharing work between words.

Words are inserted in a trie, character by character. Each node holds the best score of the text
that leads to it and the number of pieces of that segmentation, computed once from the nodes up
to a piece's length above it; words with a common prefix share those nodes, and the node that
ends a word holds its token count. A Python worker keeps one trie for all its documents and starts
a new one when it is full, which changes memory, never results.

Words lie between ASCII white space and carry a leading word mark. Characters without a piece
cost one token per byte. Null and empty texts have no tokens; equal rows get equal counts.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: Trie nodes, or stored words, of one worker.
MAX_NODES = 2_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log scores of the pieces of a SentencePiece vocabulary. Files with merge ranks instead of
    probabilities get those that Zipf's law gives their ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranks = min(model.get_score(i) for i in usual) < -1000
    total = math.log(sum(1 / (k + 1) for k in range(len(usual))))
    return {model.id_to_piece(i): -math.log(k + 1) - total if ranks else model.get_score(i)
            for k, i in enumerate(usual)}


@functools.lru_cache(maxsize=1)
def worker_trie(pieces: Broadcast) -> TokenTrie:
    """The trie that this worker's tasks share."""
    return TokenTrie(pieces.value)


class TokenTrie:
    """Best segmentations of all prefixes seen so far."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces))
        self.missing = min(pieces.values()) - 10
        self.clear()

    def clear(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.score, self.count = [0.0], [0]
        self.tokens: dict[bytes, int] = {}

    def add(self, word: str) -> int:
        """The number of tokens of ``word``, whose new prefixes get their nodes."""
        path = [0]
        for end, letter in enumerate(word, 1):
            node = self.next.get((path[-1], letter))
            if node is None:
                size = len(letter.encode("utf-8", "surrogatepass"))
                best = (self.score[path[-1]] + size * self.missing, -self.count[path[-1]] - size)
                for start in range(max(0, end - self.longest), end):
                    gain = self.pieces.get(word[start:end])
                    if gain is not None:
                        best = max(best, (self.score[path[start]] + gain, -self.count[path[start]] - 1))
                node = self.next[path[-1], letter] = len(self.score)
                self.score.append(best[0])
                self.count.append(-best[1])
            path.append(node)
        return self.count[path[-1]]

    def count_tokens(self, words: list[bytes]) -> int:
        for word in set(words).difference(self.tokens):
            self.tokens[word] = self.add(MARK + word.decode("utf-8", "replace"))
        total = sum(map(self.tokens.__getitem__, words))
        if len(self.score) > MAX_NODES or len(self.tokens) > MAX_NODES:
            self.clear()
        return total


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = worker_trie(shared)
        for batch in batches:
            sizes = []
            for text in batch["text"]:
                words = (text or b"").split()
                sizes.append((len(words), trie.count_tokens(words)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in sizes], "n_tokens": [t for _, t in sizes]})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document. ``vocabulary`` is a SentencePiece file; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), piece_scores(path))
