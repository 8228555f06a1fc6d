"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by the reference points nearest to it, in order.
Vectors that lie close together share most of them. Every three of a vector's
nearest points name an inverted list, so vectors that share at least three
points meet in a list, where their cosine is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.buckets import cells, close_pairs, forest, whole_cells
from postpulse.llm.components import connected_components
from postpulse.llm.tables import written

PIVOTS = 256
NEAREST = 6
SHARED = 3
SAMPLE = 4096  # vectors among which reference points are chosen


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows of one matrix; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), width), column.type.value_type.to_pandas_dtype())
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def reference_points(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points of the sample, each farthest from those before it; random directions if there are too few."""
    rng = np.random.default_rng(0)
    spare = rng.normal(size=(count, sample.shape[1]))
    chosen: list[np.ndarray] = []
    nearest = np.full(len(sample), -1.0)
    while len(chosen) < min(count, len(sample)):
        chosen.append(sample[int(nearest.argmin())])
        nearest = np.maximum(nearest, sample @ chosen[-1])
    return np.vstack([*chosen, unit_rows(spare)])[:count]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or all zeros, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = 0.98) -> DataFrame:
    """(key, n_links, component_id, kept) for each row of ``vectors``.

    Rows link if their integer labels are equal and their cosine is at least
    ``cosine``. ``component_id`` is the smallest key reachable by links. Rows
    whose label, key or vector is null, and vectors that are all zeros or hold
    null or non-finite components, link with nothing. Vectors shorter than the
    longest count as ending in zeros. Equal vectors are compared once. The
    index misses few links near the threshold and reports none below it.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).cast("long").alias("label"))
    linkable = usable("vector") & F.col("label").isNotNull() & F.col("key").isNotNull()
    distinct = written(rows.filter(linkable).groupBy("label", "vector")
                       .agg(F.min("key").alias("member"), F.count("*").alias("copies")), "vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"]
    points = reference_points(unit_rows(matrix(sample, width)) if len(sample) else np.zeros((0, width)))
    lists = np.array(list(combinations(range(NEAREST), SHARED)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-(unit_rows(matrix(batch["vector"], width)) @ points.T), axis=1)[:, :NEAREST]
            nearest = np.sort(order, axis=1).astype(np.int64)
            three = nearest[:, lists]
            bucket = batch["label"].to_numpy()[:, None] << 24 | three[..., 0] << 16 | three[..., 1] << 8 | three[..., 2]
            packed = (nearest << np.arange(0, 8 * NEAREST, 8)).sum(axis=1)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), len(lists)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.ravel()), *(batch[c].take(rows) for c in ("member", "copies", "vector")),
                 pa.array(packed).take(rows)], ["bucket", "member", "copies", "vector", "nearest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (a, b, links): a is linked with b if b is given, else ``links`` counts links of a."""
        for table, cell in whole_cells(batches):
            units, member, copies = unit_rows(matrix(table["vector"], width)), table["member"].to_numpy(), table["copies"].to_numpy()
            nearest = table["nearest"].to_numpy()[:, None] >> np.arange(0, 8 * NEAREST, 8) & 255
            bucket = table["bucket"].to_numpy() & 0xFFFFFF
            links = np.zeros(len(cell), np.int64)

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                close = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
                at = np.nonzero(close)[0]
                both = (nearest[a[at]][:, :, None] == nearest[b[at]][:, None, :]).any(axis=2)
                first = both & (both.cumsum(axis=1) <= SHARED)  # a pair counts in the list of its first shared points
                shared = nearest[a[at]][first].reshape(-1, SHARED)
                close[at] = (shared << np.array([16, 8, 0])).sum(axis=1) == bucket[a[at]]
                np.add.at(links, a[close], copies[b[close]])
                np.add.at(links, b[close], copies[a[close]])
                return close

            a, b = forest(close_pairs(table, cell, near), member)
            some = np.nonzero(links)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[a, member[some]]), pa.concat_arrays([pa.array(b, pa.int64()), pa.nulls(len(some), pa.int64())]),
                 pa.array(np.r_[np.zeros(len(a), np.int64), links[some]])], ["a", "b", "links"])

    kind = distinct.schema["vector"].dataType.simpleString()
    described = distinct.select("label", "vector", F.col("member").cast("long"), "copies").mapInArrow(
        describe, f"bucket long, member long, copies long, vector {kind}, nearest long")
    found = written(cells(described, "vector-lists").mapInArrow(compare, "a long, b long, links long"), "vector-links")
    roots = connected_components(found.filter("b is not null").select("a", "b"), "vector-components")
    counts = found.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
    named = written(distinct.join(counts, "member", "left")
                    .join(roots.withColumnRenamed("node", "member"), "member", "left")
                    .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("root", "member").alias("root")), "vector-classes")
    placed = (rows.withColumn("of", F.when(linkable, F.struct("label", "vector")))
              .join(named.select(F.struct("label", "vector").alias("of"), "n_links", "root"), "of", "left"))
    component = F.coalesce("root", "key")
    return placed.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
