"""Packing documents into training sequences of fixed length, by minimum bin slack.

Which lengths go together depends only on how many pieces of each length there
are. That histogram has one entry per token count, whatever the size of the
corpus, so the packing is planned on it and then applied to all pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import written
from postpulse.llm.tokens import KEPT_WORDS_PACKING, KEPT_WORDS_SPARING, encoder
from postpulse.llm.worker_memory import forget

CAPACITY = 1024
SHARES = 64  # into which the pieces of one length are dealt to be numbered


def token_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, spare_memory: bool = False) -> DataFrame:
    """(key, piece, start, length, ids): each document's ids, cut only if longer than ``capacity``.

    ``ids`` holds packed unsigned 32-bit integers and ends in the end id.
    Pieces of a cut document are full but for the first. A null text is empty
    and so gives one piece with the end id alone. Workers keep the words they have met
    for their next task. To ``spare_memory``, they keep fewer while a task runs, and
    neither words nor tokenizer after it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_to_ids = encoder(tokenizer, KEPT_WORDS_SPARING if spare_memory else KEPT_WORDS_PACKING)
        for batch in words_to_ids.small_batches(batches, keep_words=not spare_memory):
            rows, pieces, starts, ids = [], [], [], []
            for row, words in enumerate(batch.column(1)):
                packed = words_to_ids.encode(words.as_py())
                total = len(packed) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    ids.append(packed[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], [key, "piece", "start", "ids"])
        if spare_memory:
            del words_to_ids
            forget()

    kind = documents.schema[key].dataType.simpleString()
    cut_up = documents.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, ids binary")
    return cut_up.select(key, "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from ``counts`` whose sum is the largest possible one up to ``room``.

    Bit s of ``sums`` tells whether some of the lengths add up to s.
    """
    sums, steps, every = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & every
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room & 1:
            break
    left, taken = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken.append(length)
            left -= length
    return taken


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[pd.DataFrame, int]:
    """Runs of pieces of one length that go to consecutive sequences, and the number of sequences.

    Each sequence begins with the longest piece left and takes the fullest
    combination beside it. The combination is repeated while its lengths last.
    """
    left, used, runs, sequence = dict(counts), Counter(), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        lengths = Counter([longest, *fullest({n: c for n, c in rest.items() if c}, capacity - longest)])
        times = min(left[n] // c for n, c in lengths.items())
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            for _ in range(copies):
                runs.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "offset"], dtype="int64"), sequence


def pack(pieces: DataFrame, keys: list[str], name: str = "packing", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a column ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    ``keys`` order the pieces of one length; rows equal in all of them must be
    equal in full to be placed alike in every run. No piece is cut or dropped,
    and a sequence has no gaps. An empty table gives an empty one.
    """
    share = F.pmod(F.xxhash64(*keys), F.lit(SHARES)).cast("int")
    pieces = written(pieces.withColumn("share", share), name)
    tally = pieces.groupBy("length", "share").count().toPandas()
    counts = np.zeros((capacity + 1, SHARES), np.int64)
    counts[tally["length"], tally["share"]] = tally["count"]
    before = counts.cumsum(axis=1) - counts
    runs, _ = plan({n: int(c) for n, c in enumerate(counts.sum(axis=1)) if c}, capacity)
    runs = runs.sort_values(["length", "first"])
    starts = (runs["length"].to_numpy() << 48) + runs["first"].to_numpy()
    first, sequence, offset = (runs[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, share: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy() - 1 + before[length, share]
        run = np.searchsorted(starts, (length.to_numpy() << 48) + number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + number - first[run], "offset": offset[run]})

    number = F.row_number().over(Window.partitionBy("length", "share").orderBy(*keys))
    return (pieces.withColumn("place", place("length", "share", number))
            .select(*(c for c in pieces.columns if c != "share"), "place.sequence_id", "place.offset"))
