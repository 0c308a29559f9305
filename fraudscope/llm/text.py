"""Words, keys and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.session import ensure_checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Separators of words: ASCII white space.
SPACE = r"[ \t-\r]+"
#: Separators of words once text is lower-cased: every ASCII character but digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Largest table sent whole to every executor, in bytes of its JSON form.
BROADCAST_BYTES = 32 * 1024 ** 2


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays. Texts of one byte per character are all
    ASCII, where the much faster ``lower`` does the same."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def text_key(*columns: str) -> Column:
    """A 16-byte key of the given columns; null and empty values differ."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def write_once(df: DataFrame) -> DataFrame:
    """The rows saved in the shared checkpoint folder, so that later reads, also after the loss
    of an executor, neither recompute them nor see them change."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` saved, and marked for broadcast if its measured size is at most ``max_bytes``;
    otherwise joins with it shuffle."""
    saved = write_once(df)
    width = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    return F.broadcast(saved) if (saved.agg(width).first()[0] or 0) <= max_bytes else saved
