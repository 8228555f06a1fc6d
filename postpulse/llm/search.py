"""Ranked lexical search of a set of queries over all documents.

Documents are indexed in segments: for each word, the documents that hold it
and how often. A query is answered segment by segment. Its rare words are
evaluated a word at a time: their scores are summed per document. These sums
then take part like the list of one more word, with its own upper bound, when
the frequent words are evaluated document by document. Ranges and lists that
can't lift a document among the best are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import written
from postpulse.llm.worker_memory import give_back

#: ASCII letters in lower case, digits and all bytes of other characters; everything else parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

SEGMENT_POSTINGS = 2_000_000
SEGMENT_DOCUMENTS = 1 << 16
RANGE = 1024  # documents that are skipped or scored together
SHORT = 16  # a list is short if it holds less than one in so many documents
BLOCK_QUERIES = 1_000
BEST = 20

INDEX = "keys array<{key}>, lengths binary, words binary, ends binary, documents binary, uses binary"


def terms(text: str | None) -> list[bytes]:
    """The words of a text in order, in UTF-8, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Segment:
    """Collects the documents of one part of the index."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.keys, self.lengths, self.words, self.uses = [], [], [], []
        self.postings = 0

    def add(self, key: object, words: list[bytes]) -> None:
        number = self.numbers
        counted = Counter(words)
        self.words.append(np.fromiter((number.setdefault(w, len(number)) for w in counted), np.int32, len(counted)))
        self.uses.append(np.fromiter(counted.values(), np.int32, len(counted)))
        self.keys.append(key)
        self.lengths.append(len(words))
        self.postings += len(counted)

    def is_full(self) -> bool:
        return self.postings >= SEGMENT_POSTINGS or len(self.keys) >= SEGMENT_DOCUMENTS

    def batch(self, key_type: pa.DataType) -> pa.RecordBatch:
        """The segment as one row, its documents in the order of their keys, nulls last."""
        order = sorted(range(len(self.keys)), key=lambda i: (self.keys[i] is None, self.keys[i] if self.keys[i] is not None else 0))
        words, uses = (np.concatenate([column[i] for i in order]) for column in (self.words, self.uses))
        documents = np.repeat(np.arange(len(order), dtype=np.uint16), [len(self.words[i]) for i in order])
        by_word = np.argsort(words, kind="stable")
        ends = np.cumsum(np.bincount(words, minlength=len(self.numbers)), dtype=np.int32)
        binary = [np.array([self.lengths[i] for i in order], np.int64).tobytes(), b" ".join(self.numbers), ends.tobytes(),
                  documents[by_word].tobytes(), uses[by_word].tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([[self.keys[i] for i in order]], pa.list_(key_type)), *(pa.array([b], pa.binary()) for b in binary)],
            ["keys", "lengths", "words", "ends", "documents", "uses"])


def index_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all documents that hold a word, written once; one row per segment."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, key_type = Segment(), None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for row_key, row_text in zip(*batch.columns):
                if words := terms(row_text.as_py()):
                    segment.add(row_key.as_py(), words)
                if segment.is_full():
                    yield segment.batch(key_type)
                    segment = Segment()
        if segment.keys:
            yield segment.batch(key_type)
        del segment
        give_back()

    kind = documents.schema[key].dataType.simpleString()
    return written(documents.select(key, text).mapInArrow(index, INDEX.format(key=kind)), "search-index")


class Queries(NamedTuple):
    """A block of queries: all their words, the weight of each, and per query which words it has how often."""

    words: list[bytes]
    weights: list[int]
    uses: list[tuple[np.ndarray, np.ndarray]]


def numbers(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers packed in the only row of a column."""
    return np.frombuffer(column[0].as_buffer(), kind)


def places(words: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """(word, first, end): where the segment's postings of those of ``words`` lie that it has."""
    wanted = {word: number for number, word in enumerate(words)}
    ends = numbers(batch["ends"], np.int32)
    for at, word in enumerate(batch["words"][0].as_py().split()):
        if word in wanted:
            yield wanted[word], int(ends[at - 1]) if at else 0, int(ends[at])


def document_counts(index: DataFrame, words: list[bytes]) -> dict[int, int]:
    """In how many documents each of ``words`` occurs, by its place in the list."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batches:
            for batch in (segments.slice(i, 1) for i in range(segments.num_rows)):
                found = [(word, end - first) for word, first, end in places(words, batch)]
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["word", "documents"])

    counted = index.select("words", "ends").mapInArrow(count, "word long, documents long")
    return {r["word"]: r["documents"] for r in counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


class List(NamedTuple):
    """Ascending documents with their scores, where each range of documents begins, and the highest score in each range."""

    documents: np.ndarray
    scores: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray


def scored_list(documents: np.ndarray, scores: np.ndarray, size: int) -> List:
    edges = np.searchsorted(documents, np.arange(0, size + RANGE, RANGE))
    bounds = np.zeros(len(edges) - 1, np.int64)
    filled = np.flatnonzero(edges[1:] > edges[:-1])
    if len(filled):
        bounds[filled] = np.maximum.reduceat(scores, edges[filled])
    return List(documents, scores, edges, bounds)


def best_documents(lists: list[tuple[List, int]], size: int, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents (of ``size``) by summed scores of at least ``least``, and these scores.

    Each list counts as often as its number says. Equal scores go to the earlier document.
    """
    short = [(each, times) for each, times in lists if len(each.documents) * SHORT < size]
    long = [(each.documents, each.scores * times, each.edges, each.bounds * times)
            for each, times in lists if len(each.documents) * SHORT >= size]
    if short:
        sums = np.zeros(size, np.int64)
        for each, times in short:
            sums[each.documents] += each.scores * times
        found = np.flatnonzero(sums)
        long.append(tuple(scored_list(found, sums[found], size)))
    if not long:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.array([each[3] for each in long])
    top, top_scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in range(bounds.shape[1]):
        if bounds[:, part].sum() < least:
            continue
        order = np.argsort(-bounds[:, part])
        open_ = bounds[order, part].sum()  # what the lists not yet read can add at most
        sums = np.zeros(RANGE, np.int64)
        for number in order:
            if sums.max() + open_ < least:
                break
            documents, scores, edges, _ = long[number]
            some = slice(edges[part], edges[part + 1])
            sums[documents[some] - part * RANGE] += scores[some]
            open_ -= bounds[number, part]
        else:
            good = np.flatnonzero(sums >= least)
            top, top_scores = np.r_[top, good + part * RANGE], np.r_[top_scores, sums[good]]
            if len(top) > best:
                first = np.sort(np.argsort(-top_scores, kind="stable")[:best])
                top, top_scores = top[first], top_scores[first]
            if len(top) == best:
                least = max(least, int(top_scores.min()))
    return top, top_scores


def search_segment(batch: pa.RecordBatch, queries: Queries, documents: int, words: int, best: int,
                   least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, documents, scores) of the best in one segment; raises ``least``, below which no score can be among the best."""
    lengths = numbers(batch["lengths"], np.int64)
    size = len(lengths)
    flattened = 12 * (75 + 25 * lengths * documents // words)  # long documents need more uses of a word
    holding, uses = numbers(batch["documents"], np.uint16), numbers(batch["uses"], np.int32)
    lists = {}
    for word, first, end in places(queries.words, batch):
        if queries.weights[word]:
            where, often = holding[first:end].astype(np.int64), uses[first:end].astype(np.int64)
            lists[word] = scored_list(where, queries.weights[word] * (1_000_000_000 * often // (1000 * often + flattened[where])), size)
    for query, (of, times) in enumerate(queries.uses):
        present = [(lists[word], n) for word, n in zip(of.tolist(), times.tolist()) if word in lists]
        found, scores = best_documents(present, size, best, int(least[query]))
        if len(found) == best:
            least[query] = max(least[query], scores.min())
        yield query, found, scores


def query_block(index: DataFrame, texts: list[str | None], documents: int) -> Queries:
    """The words of the queries, weighted by how few documents hold them."""
    counted = [Counter(terms(text)) for text in texts]
    words = sorted(set().union(*counted))
    number = {word: i for i, word in enumerate(words)}
    found = document_counts(index, words)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(words))]
    return Queries(words, weights, [(np.array([number[w] for w in c], np.int64), np.array([*c.values()], np.int64)) for c in counted])


def search(index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", document: str = "doc_id",
           best: int = BEST) -> DataFrame:
    """(key, rank, document, score): the ``best`` documents of the index for each row of ``queries``.

    A document scores for each word of the query, repeats included, by the word's
    rarity and by how often it holds the word for its length. Only scores above 0
    count. Equal scores go to the smaller document key, null keys last. Rows of
    ``queries`` with the same key are answered apart; rows without words find
    nothing. Of ``index_documents``, each segment is read once for every
    ``BLOCK_QUERIES`` queries, which the driver sends to all tasks.
    """
    spark = index.sparkSession
    kinds = queries.schema[key].dataType.simpleString(), index.schema["keys"].dataType.elementType.simpleString()
    lengths = index.mapInArrow(count_lengths, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    documents, words = (n or 0 for n in lengths)
    rows, answers = queries.select(key, text).toLocalIterator(), []
    while block := list(islice(rows, BLOCK_QUERIES)):
        answers.append(answered(index, block, documents, words, best, *kinds))
    if not answers:
        return spark.createDataFrame([], f"`{key}` {kinds[0]}, rank int, `{document}` {kinds[1]}, score long")
    return reduce(DataFrame.unionAll, answers).toDF(key, "rank", document, "score")


def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.frombuffer(row.as_buffer(), np.int64) for row in batch["lengths"]]
        yield pa.RecordBatch.from_arrays([pa.array([len(n) for n in lengths], pa.int64()),
                                          pa.array([int(n.sum()) for n in lengths], pa.int64())], ["documents", "words"])


def answered(index: DataFrame, block: list[Row], documents: int, words: int, best: int, key_kind: str, document_kind: str) -> DataFrame:
    """(key, rank, document, score) of one block of queries."""
    queries = query_block(index, [row[1] for row in block], documents)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(queries.uses), np.int64)
        for segments in batches:
            for batch in (segments.slice(i, 1) for i in range(segments.num_rows)):
                found = list(search_segment(batch, queries, documents, words, best, least))
                of, scores = np.repeat([f[0] for f in found], [len(f[1]) for f in found]), np.concatenate([f[2] for f in found])
                keys = batch["keys"].flatten().take(pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(of, pa.int32()), keys, pa.array(scores, pa.int64())], ["query", "document", "score"])

    found = index.mapInArrow(answer, f"query int, document {document_kind}, score long")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.col("document").asc_nulls_last())
    top = found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best)
    keys = index.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query int, key {key_kind}")
    return top.join(F.broadcast(keys), "query").select("key", "rank", "document", "score")
