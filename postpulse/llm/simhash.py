"""Near-duplicate documents by SimHash fingerprints, found with a Golay code.

The binary Golay code is perfect: each 23-bit word lies within three bits of
exactly one of 4,096 codewords. A fingerprint is cut into three segments. If
two fingerprints differ in at most four bits, two of their segments differ in
at most two bits together, so a word lies within one bit of both, and its pair
of codewords is a key that both fingerprints have. Fingerprints that share a
key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postpulse.llm.buckets import cells, close_pairs, forest, whole_cells
from postpulse.llm.components import connected_components
from postpulse.llm.tables import written
from postpulse.llm.worker_memory import forget, give_back, kept_alone

SEED = 42
MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the Golay code, as a polynomial


def fingerprint(text: str | None, width: int = 4) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[min(width, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = np.unpackbits(hashes[at:at + 65_536].view(np.uint8), bitorder="little")
        bits += block.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, text: str = "text", width: int = 4) -> DataFrame:
    """``documents`` with the 64-bit fingerprint of each text in column ``simhash``."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")
        give_back()

    return documents.withColumn("simhash", simhash(text))


def remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit words divided by the generator: 11 bits that are 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, np.int32(GENERATOR << (bit - 11)), np.int32(0))
    return words


@kept_alone
def nearest_codewords() -> np.ndarray:
    """The number (its 12 leading bits) of the codeword nearest to each 23-bit word."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int32)
    error_of = np.zeros(2048, np.int32)
    error_of[remainder(errors)] = errors
    nearest = np.empty(1 << 23, np.int16)
    for at in range(0, len(nearest), 1 << 16):
        words = np.arange(at, at + (1 << 16), dtype=np.int32)
        nearest[words] = (words ^ error_of[remainder(words)]) >> 11
    return nearest


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and keys: a few keys for each fingerprint and pair of segments."""
    code = nearest_codewords()
    prints = prints.astype(np.uint64)
    around = []
    for first, width in SEGMENTS:
        word = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        flips = np.r_[0, 1 << np.arange(width)]
        around.append(code[word[:, None] ^ flips].astype(np.int64))
    rows, keys = [], []
    for number, (one, two) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        a, b = around[one], around[two]
        found = np.sort(np.hstack([a << 12 | b[:, :1], a[:, :1] << 12 | b]) | number << 24, axis=1)
        new = np.hstack([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]])
        rows.append(np.nonzero(new)[0])
        keys.append(found[new])
    return np.concatenate(rows), np.concatenate(keys)


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 1_000):
            block = prints[at:at + 1_000]
            rows, keys = golay_keys(block)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(block[rows])], ["bucket", "member"])
    forget()


def links_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same fingerprints as all pairs within ``MOST_BITS`` bits do."""
    for table, cell in whole_cells(batches):
        prints = table["member"].to_numpy()
        near = lambda a, b: np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= MOST_BITS
        a, b = forest(close_pairs(table, cell, near), prints)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    give_back()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4) -> DataFrame:
    """(key, simhash, component_id) of each row; component_id is the smallest key reachable by links.

    Rows link if their fingerprints differ in at most four bits. Equal
    fingerprints are one node, so copies cost nothing beyond the first. Null
    texts count as empty; texts without words have fingerprint 0. Repeated
    rows stay repeated. Null keys are passed over when the smallest is sought.
    Other columns are not returned.
    """
    rows = written(fingerprints(documents.select(key, text), text, width).select(key, "simhash"), "simhash")
    placed = with_roots(rows.groupBy("simhash").agg(F.min(key).alias("least")))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = written(placed.join(least, "root").select("simhash", "component_id"), "simhash-components")
    return rows.join(named, "simhash").select(key, "simhash", "component_id")


def with_roots(prints: DataFrame) -> DataFrame:
    """Rows of different fingerprints in ``simhash`` with ``root``, which those of a component share."""
    distinct = written(prints, "simhash-distinct")
    keyed = distinct.select("simhash").mapInArrow(with_keys, "bucket long, member long")
    links = cells(keyed, "simhash-buckets").mapInArrow(links_in_cells, "a long, b long")
    roots = connected_components(links, "simhash-links").withColumnRenamed("node", "simhash")
    return distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4) -> DataFrame:
    """One row of each component: that with the smallest key, null keys last.

    Rows are told apart by a hash of all their columns, as keys may be null or
    repeated. Of rows that are equal in all columns, one is kept.
    """
    row_hash = F.xxhash64(*documents.columns, *(F.isnull(c) for c in documents.columns))
    hashed = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), row_hash.alias("row_hash"))
    place = F.struct(F.isnull("key").alias("unnamed"), "key", "row_hash").alias("place")
    rows = written(fingerprints(hashed, "text", width).select(place, "simhash"), "simhash")
    counted = rows.groupBy("simhash", "place").agg(F.count("*").alias("equal_rows"))
    placed = with_roots(counted.groupBy("simhash").agg(F.min(F.struct("place", "equal_rows")).alias("least")))
    kept = written(placed.groupBy("root").agg(F.min("least").alias("least"))
                   .select("least.place.row_hash", "least.equal_rows"), "simhash-kept")
    repeated = written(kept.filter("equal_rows > 1"), "simhash-kept-repeated")  # mostly empty, so that its join costs nothing
    equal = Window.partitionBy("row_hash", "key").orderBy("row_hash")
    firsts = (hashed.join(repeated, "row_hash", "left_semi").withColumn("equal_row", F.row_number().over(equal))
              .filter("equal_row = 1"))
    # Nearly all rows are kept, so the list of them is never small beside the table: the same join serves every size.
    single = hashed.hint("merge").join(kept.filter("equal_rows = 1"), "row_hash", "left_semi")
    return single.select("row.*").unionAll(firsts.select("row.*"))
