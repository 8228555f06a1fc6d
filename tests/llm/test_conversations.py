"""Conversation repair against a search of all edits; all chat turns are made up for these tests."""

import hashlib
import random
import re

from postpulse.llm.conversations import (BLANK, DUPLICATE, TRUNCATED, Repair, described, repair_report, repaired)


def cheapest(rows):
    """(cost, letters) of the best of all edits that give a sound conversation."""
    best = (4 * len(rows), "D" * len(rows))

    def go(at, roles, cost, letters, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, letters))
        else:
            role, fault = rows[at]
            go(at + 1, roles, cost + 4, letters + "D", 0)
            if fault not in (BLANK, DUPLICATE):
                extra = 3 * (fault == TRUNCATED)
                go(at + 1, roles + (role[:1] or "?"), cost + extra, letters + "K", 0)
                for other in "ua":
                    go(at + 1, roles + other, cost + extra + 3, letters + "R", 0)
        if inserted < 2:
            for other in "ua":
                go(at, roles + other, cost + 3, letters + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return best


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(150):
        rows = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice([None, None, BLANK, DUPLICATE, TRUNCATED]))
                for _ in range(rng.randint(0, 4))]
        repair = Repair()
        edits = [e for row in rows for e in repair.read((*row, None, "text"))] + repair.end()
        assert (sum(described(0, e)[5] for e in edits), "".join(e.kind for e in edits)) == cheapest(rows), rows


def test_few_edits_stay_open_in_a_long_conversation():
    rng, repair, most, done = random.Random(2), Repair(), 0, 0
    for _ in range(20_000):
        row = rng.choice(["user", "assistant", "system"]), rng.choice([None, BLANK, DUPLICATE, TRUNCATED])
        done += len(repair.read((*row, None, "text")))
        most = max(most, *(len(edit.open_edits()) for _, edit in repair.ways.values()))
    assert most < 100 and done > 19_900


def test_report(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Hello! "),
            (1, 4, "user", "And then"), (1, 4, "user", "And then"), (1, 9, "assistant", " \n"), (1, None, "user", None),
            (2, 5, None, "Who?"), (None, 1, "user", "Yes?"), (None, 2, "assistant", "No.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r["conv_id"]: r[1:] for r in repair_report(repaired(frame)).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    # Turn 4's text is kept and answered or deleted; deleting costs less.
    assert found[1] == (5, 2, 2, 1, 3, 20, "DKKKDDDD", sha("system:Be kind.", "user:Hi.", "assistant:Hello! "))
    assert found[2] == (0, 0, 0, 0, 0, 4, "D", sha(""))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Yes?", "assistant:No."))
    assert repair_report(repaired(frame.limit(0))).collect() == []
