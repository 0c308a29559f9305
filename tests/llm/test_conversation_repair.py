"""Repairs against a search over all edits. All conversations are made up."""

import hashlib
import heapq
import random
import re

from fraudscope.llm import conversation_repair as repair

TEXTS = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "ü."]


def cheapest(turns):
    """(cost, audit, lines) of the first best repair, found by trying edits in order of cost and audit."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append(repair.fault_of(role, text, seen))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(5, "I", 0, name, "") for name in ("user", "assistant")]
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                (_, role, text), extra = turns[at], 5 * (faults[at] == "truncated")
                steps += [(extra, "K", 1, role, text), *((1 + extra, "R", 1, name, text) for name in ("user", "assistant"))]
        for price, edit, used, role, text in steps:
            if role and re.fullmatch("(s?(ua)*u?)?", roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + edit, at + used, roles + role[0], (*lines, f"{role}:{text}")))


def test_repairs_are_the_cheapest():
    draw = random.Random(2)
    for length in list(range(9)) * 60:
        turns = [(n, draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(TEXTS)) for n in range(length)]
        steps = list(repair.edits(iter(turns)))
        kept = tuple(f"{s[4]}:{s[5]}" for s in steps if s[4] is not None)
        assert (sum(s[-1] for s in steps), "".join(s[0] for s in steps), kept) == cheapest(turns), turns


def test_settled_edits_leave_memory():
    turns = ((n, "assistant" if n % 2 and n % 7 else "user", f"{n}.") for n in range(3000))
    waiting = []
    for count, step in enumerate(repair.edits((waiting.append(1), t)[1] for t in turns)):
        assert len(waiting) - count < 40
    assert len(waiting) == 3000


def test_report_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hello.", "x"), (1, 3, "assistant", "Hi.", "x"), (1, 3, "assistant", "Hi.", "x"), (2, None, None, None, "x"),
            (None, 1, "user", "So.", "x"), (3, 5, "system", "Be kind.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, 0, 1, 0, 1, 2, "KKD", sha("user:Hello.\nassistant:Hi.")), 2: (0, 1, 0, 0, 0, 2, "D", sha("")),
                   3: (0, 0, 0, 0, 0, 2, "D", sha("")), 4: (0, 0, 0, 0, 0, 0, "", sha("")), None: (0, 0, 0, 0, 0, 2, "D", sha(""))}
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0
    assert repair.repair(turns).filter("edit = 'D' AND fault = 'duplicate'").count() == 1
