"""Lexical search and sharding against direct calculations on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np

from postpulse.llm import search as S
from postpulse.llm.shards import balanced_shards

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]


def plain_search(documents, queries, best):
    """Scores of all documents for each query, by the definition."""
    held = [(key, Counter(plain_terms(text))) for key, text in documents if plain_terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(word for _, c in held for word in c)
    rows = []
    for item, text in queries:
        found = []
        for key, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in plain_terms(text) if w in c)
            if score:
                found.append((-score, key is None, key or 0))
        rows += [(item, rank, None if null else key, -score) for rank, (score, null, key) in enumerate(sorted(found)[:best], 1)]
    return rows


def test_terms_are_runs_of_letters_digits_and_non_ascii():
    for text in ("Ärger Über_x9, É\x7f-1", "", None, "  a b", "A.B\tC{d}~|`e"):
        assert [w.decode() for w in S.terms(text)] == plain_terms(text)


def test_search_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_QUERIES", 3)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(vocabulary[min(59, int(rng.expovariate(0.1)))] for _ in range(n))
    documents = [(i, text(rng.randint(1, 40))) for i in range(300)]
    documents += [(300 + i, documents[7][1]) for i in range(30)]  # ties
    documents += [(None, documents[7][1]), (400, None), (401, ""), (402, "..."), (403, "W1 w1 É " * 2_000), (403, "é w2")]
    queries = [(0, text(12)), (1, documents[7][1]), (2, "w1 w1 w1 w50"), (3, None), (4, "unheard"), (5, "É w3"), (5, "w4")]
    frame = spark.createDataFrame([(k, "x", t) for k, t in documents], "doc_id long, score string, text string").repartition(3)
    found = S.search(S.index_documents(frame), spark.createDataFrame(queries, "item_id int, text string"), best=7)
    by_place = lambda rows: sorted(rows, key=lambda r: (r[0], r[1], -r[3]))
    assert by_place(map(tuple, found.collect())) == by_place(plain_search(documents, queries, 7))


def test_search_in_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a word")], "item_id int, text string")
    assert S.search(S.index_documents(documents), queries).collect() == []
    some = S.index_documents(spark.createDataFrame([(1, "a word")], "doc_id long, text string"))
    assert S.search(some, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_skipping_loses_no_document():
    rng = np.random.default_rng(3)
    for size in (1, 500, 5_000):
        lists, sums = [], np.zeros(size, np.int64)
        for share in (0.001, 0.01, 0.05, 0.3, 0.9):
            documents = np.flatnonzero(rng.random(size) < share)
            scores, times = rng.integers(1, 50, len(documents)), int(rng.integers(1, 3))
            sums[documents] += scores * times
            lists.append((S.scored_list(documents, scores, size), times))
        found, scores = S.best_documents(lists, size, 20, 1)
        want = np.argsort(-sums, kind="stable")[:20]
        want = want[sums[want] > 0]
        assert sorted(found.tolist()) == sorted(want.tolist()) and (sums[found] == scores).all()


def test_shards_are_contiguous_and_nearly_equal(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(1, 100), "a") for i in range(2_000)] + [(7, 50, "a")] * 1_000 + [(None, 5, "b"), (3, None, "c"), (3, 900, None)]
    frame = spark.createDataFrame(rows, "id long, size int, slot string").repartition(5)
    found = balanced_shards(frame, 10, "size", ["id", "size"]).collect()
    assert sorted((r["id"] is not None, r["id"] or 0, r["size"] or 0) for r in found) == sorted((i is not None, i or 0, n or 0) for i, n, _ in rows)
    line = sorted(found, key=lambda r: (r["shard"], r["slot"]))
    places = [(r["id"] is not None, r["id"] or 0, r["size"] or 0) for r in line]
    assert places == sorted(places)
    target = sum(r["size"] or 0 for r in found) / 10
    for shard in range(10):
        inside = [r for r in line if r["shard"] == shard]
        assert [r["slot"] for r in inside] == list(range(len(inside)))
        assert abs(sum(r["size"] or 0 for r in inside) - target) <= 900


def test_shards_of_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, 0)], "id long, size long")
    assert [tuple(r) for r in balanced_shards(one, 4, "size", ["id"]).collect()] == [(1, 0, 0, 0)]
    assert balanced_shards(one.limit(0), 4, "size", ["id"]).collect() == []
