"""Repairing the structure of conversations at the least cost.

A sound conversation is a system message, if any, and then messages of user and
assistant in turn, the assistant's last. Rows can be kept, given another role
or deleted, and empty messages inserted. The cheapest edits are found by a
Viterbi search that reads a conversation row by row. For each role that the
conversation may end in so far, one way of repair survives. The ways form a
tree. As soon as all survivors share their first edits, these are settled and
leave memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
USER, ASSISTANT = "user", "assistant"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BATCH_ROWS = 1_000

EDIT_COLUMNS = "old_role string, fault string, edit string, cost int, role string, text string"
REPORT_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired_sha256 string")

#: How a repaired conversation goes on: from the initial of its last role to the initials that may follow.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL = ("su", "ua", "au")


class Edit:
    """One edit in the tree of repairs; ``uses`` counts the edits after it, and itself if it is the last of a survivor."""

    __slots__ = ("before", "kind", "role", "row", "uses")

    def __init__(self, before: Edit | None, kind: str = "", role: str | None = None, row: tuple | None = None):
        self.before, self.kind, self.role, self.row, self.uses = before, kind, role, row, 1
        if before:
            before.uses += 1

    def release(self) -> None:
        """One use less; edits that nothing leads to any more leave the tree."""
        edit = self
        edit.uses -= 1
        while not edit.uses and edit.before:
            edit = edit.before
            edit.uses -= 1

    def open_edits(self) -> list[Edit]:
        """The edits up to this one that aren't settled, in order."""
        edits, edit = [], self
        while edit.before:
            edits.append(edit)
            edit = edit.before
        return edits[::-1]

    def letters(self) -> str:
        return "".join(edit.kind for edit in self.open_edits())


class Repair:
    """Reads the rows of one conversation, (role, fault, ...) each, and gives its edits as they are settled."""

    def __init__(self):
        self.settled = Edit(None)
        self.ways: dict[str, tuple[int, Edit]] = {"": (0, self.settled)}  # by the initial of the last role
        self.insert(self.ways)

    def offer(self, ways: dict, initial: str, cost: int, edit: Edit) -> None:
        """Let the edit survive if it is cheaper than the way there is, or as cheap and first in the alphabet."""
        if initial in ways:
            least, other = ways[initial]
            if cost > least or (cost == least and edit.letters() >= other.letters()):
                return edit.release()
            other.release()
        ways[initial] = cost, edit

    def insert(self, ways: dict) -> None:
        """Go on from each way by inserted messages; more than two in a row never pay."""
        for role, froms in ((USER, ("", "s", "a")), (ASSISTANT, ("u",))):
            for cost, before in [ways[initial] for initial in froms if initial in ways]:
                self.offer(ways, role[0], cost + COSTS[INSERT], Edit(before, INSERT, role))

    def read(self, row: tuple) -> list[Edit]:
        """Take the next row; returns the edits that are settled by now."""
        role, fault, ways = row[0], row[1], {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for initial, (cost, before) in self.ways.items():
            self.offer(ways, initial, cost + COSTS[DELETE], Edit(before, DELETE, None, row))
            if fault in (BLANK, DUPLICATE):
                continue
            if role and role[0] in FOLLOWING[initial]:
                self.offer(ways, role[0], cost + extra, Edit(before, KEEP, role, row))
            for other in (USER, ASSISTANT):
                if other[0] in FOLLOWING[initial]:
                    self.offer(ways, other[0], cost + COSTS[REROLE] + extra, Edit(before, REROLE, other, row))
        self.insert(ways)
        self.forget(ways)
        for _, edit in self.ways.values():
            edit.release()
        self.ways = ways
        return self.settle()

    def forget(self, ways: dict) -> None:
        """Leave ways that can't win: whatever may follow a system message or nothing may also follow an assistant's.

        A later system message is the exception: it can be kept only after nothing, and would have to be deleted.
        """
        if "a" in ways:
            for initial, lead in (("s", 0), ("", COSTS[DELETE])):
                if initial in ways and ways[initial][0] > ways["a"][0] + lead:
                    ways.pop(initial)[1].release()

    def settle(self) -> list[Edit]:
        """The edits that all survivors share."""
        if self.settled.uses > 1:
            return []
        done = []
        for edit in next(iter(self.ways.values()))[1].open_edits():
            if self.settled.uses > 1:
                break
            edit.before = None
            self.settled = edit
            done.append(edit)
        return done

    def end(self) -> list[Edit]:
        """The rest of the edits, once the conversation has ended."""
        complete = [self.ways[initial] for initial in ("", "a") if initial in self.ways]
        return min(complete, key=lambda way: (way[0], way[1].letters()))[1].open_edits()


def with_faults(rows: DataFrame) -> DataFrame:
    """Rows (key, turn, role, text) with the first ``fault`` of each, but for repeats within a turn.

    What was said in an earlier turn is found by grouping digests, so no task has
    to remember a conversation, and a row repeated very often is counted before
    it is shuffled.
    """
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    # Blank rows match nothing; their turn keeps them from meeting in one task.
    said = F.concat_ws(":", F.isnull("key").cast("string"), F.col("key").cast("string"), F.when(blank, F.col("turn")),
                       F.length("role"), "role", "text")
    rows = rows.withColumn("digest", F.sha2(said, 256)).withColumn("place", F.struct(F.isnotnull("turn").alias("given"), "turn"))
    repeated = (rows.filter(~blank).groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .filter("first != last").select("digest", "first"))
    fault = (F.when(blank, BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(F.col("text").rlike(f"[^{WHITE}.!?][{WHITE}]*\\z"), TRUNCATED))
    return rows.join(repeated, "digest", "left").select("key", "turn", "role", "text", fault.alias("fault"))


def repaired(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """One row per edit: (key, turn, old_role, fault, edit, cost, role, text).

    A conversation's edits lie in one partition, in order; its rows are taken by
    turn, nulls first, then by role and text. Rows with null keys are one
    conversation. Null roles and texts count as one space. Faults are ``blank``
    (nothing but white space), ``duplicate`` (role and text occurred before) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end); a row's first one counts.
    Edits are K (keep), R (new role), D (delete, required for the first two faults)
    and I (insert an empty message, without turn and fault). Of edits that cost
    the same, those whose letters come first are taken. Deleted rows have null role
    and text. Other columns are not returned.

    Each conversation is one sequence, read by one task that holds only rows whose
    edits are open.
    """
    spaced = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = conversations.select(F.col(key).alias("key"), F.col(turn).alias("turn"), spaced(role).alias("role"), spaced(text).alias("text"))
    in_order = with_faults(rows).repartition("key").sortWithinPartitions(
        F.col("key").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text")
    kind = lambda c: rows.schema[c].dataType.simpleString()
    return in_order.mapInArrow(edits_in_batches, f"key {kind('key')}, turn {kind('turn')}, {EDIT_COLUMNS}").withColumnRenamed("key", key)


def edits_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of rows (key, turn, role, text, fault) that come conversation by conversation."""
    kinds = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            kinds[:] = [batch.schema.field(c).type for c in ("key", "turn")]
            yield from zip(*(batch[c].to_pylist() for c in ("key", "turn", "role", "text", "fault")))

    edits = edits_of(rows())
    while some := list(islice(edits, BATCH_ROWS)):
        types = [*kinds, *[pa.string()] * 3, pa.int32(), *[pa.string()] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), types)],
                                         ["key", "turn", "old_role", "fault", "edit", "cost", "role", "text"])


def edits_of(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(key, turn, old_role, fault, edit, cost, role, text) of sorted rows (key, turn, role, text, fault)."""
    for key, conversation in groupby(rows, itemgetter(0)):
        repair, before = Repair(), None
        for _, turn, role, text, fault in conversation:
            if fault != BLANK and (turn, role, text) == before:
                fault = DUPLICATE  # a repeat within a turn lies beside the row that it repeats
            before = turn, role, text
            yield from (described(key, edit) for edit in repair.read((role, fault, turn, text)))
        yield from (described(key, edit) for edit in repair.end())


def described(key: object, edit: Edit) -> tuple:
    old_role, fault, turn, text = edit.row or (None, None, None, "")
    kept = edit.kind != DELETE
    cost = COSTS[edit.kind] + (TRUNCATED_COST if kept and fault == TRUNCATED else 0)
    return key, turn, old_role, fault, edit.kind, cost, edit.role, text if kept else None


def repair_report(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repaired``: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts turns missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other. ``repaired_sha256`` is the
    digest of the lines ``role:text``. The edits are read as a stream, in the order
    that ``repaired`` gives them, so they must not be shuffled in between.
    """
    kind = edits.schema[key].dataType.simpleString()
    return edits.mapInArrow(reports, f"`{key}` {kind}, {REPORT_COLUMNS}")


def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            names[:] = batch.schema.names[0], batch.schema.field(0).type
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found = (report(key, edits) for key, edits in groupby(rows(), itemgetter(0)))
    while some := list(islice(found, BATCH_ROWS)):
        name, kind = names
        keys, *counts, audits, digests = zip(*some)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, kind), *(pa.array(c, pa.int64()) for c in counts), pa.array(audits), pa.array(digests)],
            [name, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])


def report(key: object, edits: Iterable[tuple]) -> tuple:
    faults, illegal, total, letters = Counter(), 0, 0, bytearray()
    first = last = before = None
    turns, digest, line_end = 0, hashlib.sha256(), b""
    for _, turn, old_role, fault, edit, cost, role, text in edits:
        total += cost
        letters += edit.encode()
        if edit != INSERT:
            faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in LEGAL
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        if edit != DELETE:
            digest.update(line_end + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            line_end = b"\n"
    gaps = last - first + 1 - turns if turns else 0
    return (key, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, total, letters.decode(), digest.hexdigest())
