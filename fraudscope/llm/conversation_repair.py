"""Repair the turns of conversations at the least cost, so that roles alternate as they should.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. A shift-reduce parser reads the turns and, before and after each, also tries edits: it
keeps, deletes or reroles the turn, or inserts an empty one. Stacks that share their top, and so
everything that can follow, become one, which keeps the cheapest edits (and, of those, the first
in alphabetical order of K, D, R and I). Turns that all stacks treat alike are settled and leave
memory; what stays is a hash of each turn of the conversation at hand, to find duplicates.

Turns are read by ``turn``, nulls first, then by role and text. A null role or text counts as one space.
Repeated rows are duplicates. A null conv_id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What the edits cost; keeping or reroling a turn that breaks off costs ``CUT_OFF`` more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: The parser's moves: the top of a stack and the initial of the next role give the next top. An
#: assistant turn completes a pair, which is reduced to "turns" with all pairs before it.
SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("turns", "u"): "user",
         ("user", "a"): "turns"}
COMPLETE = ("start", "turns")
#: From any top, all that can follow another costs at most this much more.
APART = INSERT + DELETE
ROLES = {"u": "user", "a": "assistant"}
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]")

#: What the steps of a repair hold.
STEP = T.StructType([T.StructField(name, T.LongType() if name in ("turn", "cost") else T.StringType())
                     for name in ("edit", "fault", "turn", "old_role", "role", "text", "cost")])


class Stack(NamedTuple):
    """The cheapest edits that lead to a top: ``steps`` are those not settled yet."""
    cost: int
    audit: str
    steps: tuple


def _offer(tops: dict[str, Stack], top: str | None, before: Stack, step: tuple) -> bool:
    """Add a stack under its top, unless the one there is at least as good."""
    if top is None:
        return False
    stack = Stack(before.cost + step[-1], before.audit + step[0], (*before.steps, step))
    if top in tops and tops[top][:2] <= stack[:2]:
        return False
    tops[top] = stack
    return True


def _with_inserts(tops: dict[str, Stack]) -> dict[str, Stack]:
    """All tops that inserted turns lead to, without those too dear to win."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        for initial, role in ROLES.items():
            following = SHIFT.get((top, initial))
            if _offer(tops, following, tops[top], ("I", None, None, None, role, "", INSERT)):
                waiting.append(following)
    most = min(s.cost for s in tops.values()) + APART
    return {top: s for top, s in tops.items() if s.cost <= most}


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` gathers the turns before it."""
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = key in seen
    seen.add(key)
    last = next((c for c in reversed(text) if NOT_SPACE.match(c)), None)
    return "blank" if last is None else "duplicate" if repeated else "truncated" if last not in ".!?" else None


def edits(turns: Iterator[tuple[int | None, str, str]]) -> Iterator[tuple]:
    """The steps (``STEP``) that repair the turns (turn, role, text) of a conversation."""
    seen: set[bytes] = set()
    tops = _with_inserts({"start": Stack(0, "", ())})
    for turn, role, text in turns:
        fault, after = fault_of(role, text, seen), {}
        extra = CUT_OFF if fault == "truncated" else 0
        for top, stack in tops.items():
            _offer(after, top, stack, ("D", fault, turn, role, None, None, DELETE))
            if fault not in ("blank", "duplicate"):
                _offer(after, SHIFT.get((top, role[:1])), stack, ("K", fault, turn, role, role, text, extra))
                for initial, new in ROLES.items():
                    _offer(after, SHIFT.get((top, initial)), stack, ("R", fault, turn, role, new, text, REROLE + extra))
        tops = _with_inserts(after)
        stacks = list(tops.values())
        settled = 0
        while all(len(s.steps) > settled and s.steps[settled] is stacks[0].steps[settled] for s in stacks):
            yield stacks[0].steps[settled]
            settled += 1
        if settled:
            tops = {top: Stack(s.cost, s.audit[settled:], s.steps[settled:]) for top, s in tops.items()}
    yield from min(tops[top] for top in COMPLETE if top in tops).steps


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _conversations(batches: Iterator[pa.RecordBatch]):
    """(conv_id, its rows) for rows that come conversation by conversation."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > 1 << 24:
            yield _table(held, schema)
            held, size = [], 0
    if held:
        yield _table(held, schema)


def repair(turns: DataFrame) -> DataFrame:
    """The edits of every conversation of ``turns`` (conv_id, turn, role, text), in order: ``edit`` (K keep,
    R rerole, D delete, I insert), the turn's first ``fault``, its number and role before, role and text
    after, and the cost. The repaired conversation is what isn't deleted."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((conv_id, *step) for conv_id, rows in _conversations(batches)
                             for step in edits(row[1:] for row in rows)), to_arrow_schema(schema))

    schema = T.StructType([turns.schema["conv_id"], *STEP])
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def _summary(steps: Iterator[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256 of a conversation."""
    audit, text, faults = [], hashlib.sha256(), {"blank": 0, "duplicate": 0, "truncated": 0}
    cost = illegal = numbers = 0
    first = last = before = separator = None
    for _, edit, fault, turn, old_role, role, words, price in steps:
        audit.append(edit)
        cost += price
        if fault:
            faults[fault] += 1
        if role is not None:
            text.update(f"{separator or ''}{role}:{words}".encode())
            separator = "\n"
        if old_role is not None:
            illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
            before = old_role
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: missing turn numbers (``gaps``), turns by their first
    fault, adjacent roles that may not follow each other (``illegal``), and the cheapest repair: its cost, its
    edits' initials and the hash of the repaired ``role:text`` lines. Without turns all is zero or empty."""
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((conv_id, *_summary(steps)) for conv_id, steps in _conversations(batches)), to_arrow_schema(schema))

    # The edits of a conversation follow one another, so they are summed up where they were made.
    done = repair(turns).mapInArrow(run, schema).withColumnRenamed("conv_id", "found")
    return conversations.select("conv_id").distinct().join(done, F.col("conv_id").eqNullSafe(F.col("found")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
