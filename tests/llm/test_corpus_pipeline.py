"""The stages of the corpus pipeline on small tables with nulls, repeated rows and columns named like the stages' own."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ["kept", "keep_id", "group_size", "row_hash", "word_count", "size", "copies", "row", "key", "document"]
SENTENCE = "one small text that both of these rows have in common but for a word or a space "


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, SENTENCE * 3, "a"), (2, SENTENCE.replace(" ", "\t ") * 3, "a"), (3, SENTENCE * 3 + "more", "b"), (None, None, "b"),
            (5, "", None), (6, "quite another matter is told in this text", None), (6, "quite another matter is told in this text", None)]
    return spark.createDataFrame([(*r, *range(len(CLASHING))) for r in rows],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} long" for c in CLASHING))


def kept(frame):
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in frame.collect())


def test_copies_go_and_all_columns_stay(spark, docs):
    found = corpus_pipeline.drop_copies(spark, docs, "")
    assert found.columns == docs.columns and kept(found) == [(True, 1), (True, 3), (True, 5), (True, 6)]
    assert all([r[c] for c in CLASHING] == [*range(len(CLASHING))] for r in found.collect())


def test_near_copies_go_and_all_columns_stay(spark, docs):
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns and (True, 2) not in kept(found)
    assert all([r[c] for c in CLASHING] == [*range(len(CLASHING))] for r in found.collect())


def test_mix_repeats_whole_rows(spark, docs):
    found = corpus_pipeline.mix_sources(spark, docs, "")
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}


def test_stages_take_empty_tables(spark, docs):
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, docs.limit(0), "").collect() == []
