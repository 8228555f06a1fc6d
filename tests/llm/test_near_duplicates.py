"""Near and exact duplicates against direct comparison of all rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_pipeline import drop_near_copies
from postpulse.llm import simhash, vectors
from postpulse.llm.buckets import cells, close_pairs, whole_cells
from postpulse.llm.components import connected_components
from postpulse.llm.exact import exact_groups, single_spaced


def classes(keys, linked):
    """The smallest key reachable from each key, for a function that tells whether two positions link."""
    root = dict(enumerate(range(len(keys))))
    changed = True
    while changed:
        changed = False
        for i in range(len(keys)):
            for j in range(i):
                if root[i] != root[j] and linked(i, j):
                    low, high = sorted((root[i], root[j]))
                    root = {k: low if r == high else r for k, r in root.items()}
                    changed = True
    return [min(keys[j] for j in root if root[j] == root[i]) for i in range(len(keys))]


def direct_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_golay_keys_are_shared_within_four_bits():
    rng = np.random.default_rng(3)
    prints = rng.integers(-2**63, 2**63 - 1, 3000)
    other = prints.copy()
    for _ in range(4):
        other ^= np.int64(1) << rng.integers(0, 64, len(prints))
    keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(p)))) for p in (prints, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(prints)))


def test_each_codeword_is_nearest_to_as_many_words():
    assert (np.bincount(simhash.nearest_codewords()) == 2048).all()


def test_simhash_groups_equal_direct_comparison(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(500)]
    base = [list(rng.choice(vocabulary, 300)) for _ in range(6)]
    texts = [None, "", " \t", "One", "one", "Ünï cödé Wörds HERE", "long " * 60_000]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(4):
            edited = list(words)
            edited[rng.integers(300)] = "edited"
            texts.append("\n".join(edited))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect()}
    prints = [direct_fingerprint(t) for t in texts]
    assert [got[i]["simhash"] & (2**64 - 1) for i in range(len(texts))] == prints
    expected = classes(list(range(len(texts))), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert [got[i]["component_id"] for i in range(len(texts))] == expected
    assert len(set(expected)) < len(set(prints))


def test_simhash_keeps_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(rows).collect()) == [(0, 3), (3, 3), (3, 3)]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_one_row_of_each_near_copy_group_stays_whatever_its_id(spark):
    text = lambda n: " ".join(hashlib.sha256(f"{n} {i}".encode()).hexdigest()[:6] for i in range(400))
    near = lambda n: f"{text(n)} end"
    assert (simhash.fingerprint(text(1)) ^ simhash.fingerprint(near(1))).bit_count() <= simhash.MOST_BITS
    rows = [(None, text(0), "clean"), (None, text(1), "all null"), (None, near(1), "all null"), (7, text(2), "null and 7"),
            (None, near(2), "null and 7"), (5, text(3), "repeated id"), (5, near(3), "repeated id"), (5, text(4), "other text of 5"),
            (9, text(5), "equal rows"), (9, text(5), "equal rows"), (None, None, "no text"), (3, "", "no text")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [(r["source"], r["doc_id"]) for r in drop_near_copies(spark, documents, "").collect()]
    assert sorted(kept, key=str) == sorted([("clean", None), ("all null", None), ("null and 7", 7), ("repeated id", 5),
                                            ("other text of 5", 5), ("equal rows", 9), ("no text", 3)], key=str)


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = spark.createDataFrame([*path, *star, (7, 7), (8, 9), (9, 8), (160, 90)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links, "test").collect()}
    assert got == {**{i: 90 for i in [90, *range(100, 161)]}, **{i: 5 for i in [5, *range(200, 260)]}, 8: 8, 9: 8}


def test_large_buckets_are_cut_and_every_pair_meets_once(spark):
    members = spark.range(50).select((F.col("id") % 2).alias("bucket"), F.col("id").alias("member"))

    def pairs(batches):
        import pyarrow as pa
        for table, cell in whole_cells(batches):
            ids = table["member"].to_numpy()
            for a, b in close_pairs(table, cell, lambda a, b: np.ones(len(a), bool)):
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    found = cells(members, "test", block=4).mapInArrow(pairs, "a long, b long").collect()
    assert sorted(tuple(sorted(p)) for p in found) == [(a, b) for a in range(50) for b in range(a + 2, 50, 2)]


def made_up_vectors():
    rng = np.random.default_rng(8)
    rows = []
    for group in range(12):
        center = rng.normal(size=16)
        for _ in range(6):
            rows.append(([float(x) for x in center + rng.normal(size=16) * 0.08], group % 3))
    rows += [(rows[0][0], 0), (rows[0][0], 0), (rows[0][0], None), ([0.0] * 16, 0), (None, 0), ([], 0),
             ([1.0] * 15 + [float("nan")], 0), ([1.0] * 15 + [float("inf")], 0), ([1.0] * 15 + [None], 0)]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


def test_vector_links_equal_direct_comparison(spark):
    rows = made_up_vectors()

    def linked(i, j):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        if x is None or x != y or not a or not b or None in a or None in b or not np.isfinite([a, b]).all():
            return False
        norm = np.linalg.norm(a) * np.linalg.norm(b)
        return norm > 0 and np.dot(a, b) / norm >= 0.98

    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("member", F.lit("x"))
    got = {r["vec_id"]: r for r in vectors.near_duplicates(frame).collect()}
    links = [sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]
    assert sum(links) > 50
    assert [got[i]["n_links"] for i in range(len(rows))] == links
    assert [got[i]["component_id"] for i in range(len(rows))] == classes(list(range(len(rows))), linked)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_vector_tables_without_usable_rows(spark):
    frame = spark.createDataFrame([(1, None, 1), (None, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert {(r["vec_id"], r["n_links"], r["kept"]) for r in vectors.near_duplicates(frame).collect()} == {(1, 0, True), (None, 0, True)}
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


@pytest.fixture
def copies(spark):
    long = "x" * 70_000
    texts = ["a  b", "a b", "a\tb ", None, "", " ", long, long + "y", long, long[:-1] + "z", "é", "e", "a b", "A b"]
    return texts, spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, least string")


def test_exact_groups_equal_direct_grouping(copies):
    texts, rows = copies
    text = single_spaced("text")
    got = exact_groups(rows.select("doc_id", "least", text.alias("text"), F.sha2(text, 256).alias("digest")), "doc_id", "text")
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    expected = [(i, normal.index(t), normal.count(t), normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
                for i, t in enumerate(normal)]
    assert sorted(got.select("doc_id", "keep_id", "group_size", "kept", "digest").collect()) == expected


def test_exact_groups_keep_one_of_repeated_rows(spark):
    rows = spark.createDataFrame([(2, "a"), (2, "a"), (5, "a"), (2, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    got = exact_groups(rows, "doc_id", "text").collect()
    assert len(got) == 6 and sum(r["kept"] for r in got) == 3
    assert exact_groups(rows.limit(0), "doc_id", "text").count() == 0
