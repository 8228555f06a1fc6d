"""Token ids, token files and packed sequences: exact round trips on small texts."""

import os
import struct

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import tokens
from postpulse.llm.packing import fullest, pack, plan, token_pieces
from postpulse.llm.token_files import FrameReader, opened, read_token_files, write_token_files
from postpulse.llm.tokens import END_ID, KEPT_BETWEEN_TASKS, Encoder, default_tokenizer, encoder

ODD = ["", None, " ", "a  b", " a", "a \n b", "a\n\n b c \n", "it's we'll 12 3a b4 ¡hola!", "日本 語 🙂 🙂", "a\x1c b", "end ",
       "<|endoftext|> x", "a <|endoftext|>  b<|endoftext|><|endoftext|>\n", "<|endoftext|", "Crème brûlée, déjà vu.", "　 wide", "word " * 3000]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def unpacked(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_ids_by_word_equal_ids_of_whole_texts(whole):
    encode = encoder(default_tokenizer()).encode
    for text in ODD:
        assert unpacked(encode(text)) == whole(text), text


def test_words_are_kept_for_the_next_task_if_asked():
    words = Encoder(default_tokenizer(), kept_words=KEPT_BETWEEN_TASKS * 2)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in range(KEPT_BETWEEN_TASKS + 9))]})
    for keep_words, most in ((True, KEPT_BETWEEN_TASKS + 9), (False, KEPT_BETWEEN_TASKS)):
        for part in words.small_batches([batch], keep_words=keep_words):
            words.encode(part.column(0)[0].as_py())
        assert len(words.words) == most


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab é.'s1\n\t   ñ-🙂"), max_size=30))
def test_ids_of_any_text(text):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
    assert unpacked(encoder(default_tokenizer()).encode(text)) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(alphabet=st.sampled_from("abé.'s1 \n\t\x1c\x85\xa0\u2003\u3000×÷я”日\u0301🙂"), max_size=20), max_size=6),
       st.sampled_from([1, 20, tokens.BYTES_AT_ONCE]))
def test_ids_of_texts_encoded_together(texts, bytes_at_once):
    words, texts = encoder(default_tokenizer()), ["left out", *texts, *ODD]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "BYTES_AT_ONCE", bytes_at_once)
        assert list(words.encode_all(pa.array(texts).slice(1))) == [words.encode(text) for text in texts[1:]]


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    words, encoded = Encoder(default_tokenizer()), []
    encode_word = words.words.encoded
    monkeypatch.setattr(words.words, "encoded", lambda word: encoded.append(word) or encode_word(word))
    texts = pa.array(["so été, été. été", "so été! été"])
    assert list(words.encode_all(texts)) == [Encoder(default_tokenizer()).encode(text) for text in texts.to_pylist()]
    assert sorted(encoded) == sorted(["so", " été", ",", ".", "!"])


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=8), st.integers(0, 60))
def test_fullest_combination_equals_trying_all(counts, room):
    sums = {0}
    for length, copies in counts.items():
        sums = {s + k * length for s in sums for k in range(copies + 1)}
    taken = fullest(counts, room)
    assert sum(taken) == max(s for s in sums if s <= room)
    assert all(taken.count(n) <= counts[n] for n in taken)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), min_size=1, max_size=20))
def test_plan_places_every_piece_once_without_gaps(counts):
    runs, sequences = plan(counts, 64)
    used = dict.fromkeys(range(sequences), 0)
    for length, group in runs.groupby("length"):
        starts = [*group.sort_values("first")["first"], counts[length]]
        times = [b - a for a, b in zip(starts, starts[1:])]
        assert sum(times) == counts[length]
        for (_, run), n in zip(group.sort_values("first").iterrows(), times):
            for k in range(n):
                used[run["sequence"] + k] += length
    assert all(0 < n <= 64 for n in used.values())
    assert sequences <= -(-sum(n * c for n, c in counts.items()) // 32) + 1


def test_documents_are_packed_whole_and_without_gaps(spark, whole):
    texts = [*ODD, *("word " * n for n in range(0, 900, 45)), "a", "a"]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    placed = pack(token_pieces(documents, default_tokenizer()), ["doc_id", "piece"]).collect()
    joined = {i: [] for i in range(len(texts))}
    for row in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(joined[row["doc_id"]]) and row["length"] <= 1024
        assert row["piece"] == 0 or row["length"] == 1024
        joined[row["doc_id"]] += unpacked(row["ids"])
    assert joined == {i: whole(t) for i, t in enumerate(texts)}
    ends = {}
    for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(ends.values()) // 1024) + 1
    assert pack(token_pieces(documents.limit(0), default_tokenizer()), ["doc_id", "piece"]).count() == 0


def test_token_files_round_trip_and_single_frames(spark, whole, tmp_path):
    rows = [(len(ODD) - i, t, "x") for i, t in enumerate(ODD)] + [(3, "again", "x"), (None, "no key", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, file string")
    index = write_token_files(documents, str(tmp_path), default_tokenizer())
    got = read_token_files(index, str(tmp_path)).orderBy("start").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [(r["doc_id"], unpacked(r["ids"])) for r in got] == [(key, whole(text)) for key, text, _ in expected]
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    some = read_token_files(index.filter(F.col("doc_id") == 5), str(tmp_path)).first()
    assert unpacked(some["ids"]) == whole(ODD[len(ODD) - 5])
    assert write_token_files(documents.limit(0), str(tmp_path / "none"), default_tokenizer()).count() == 0


def test_token_files_are_plain_zstandard_and_damage_is_found(spark, whole, tmp_path):
    documents = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    name = write_token_files(documents.coalesce(1), str(tmp_path), default_tokenizer()).first()["file"]
    path = os.path.join(tmp_path, name)
    with open(path, "rb") as file:
        packed = file.read()
    with zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True) as reader:
        ids = unpacked(reader.read())
    assert ids[:len(whole("one two"))] == whole("one two")
    store, folder = opened(str(tmp_path))
    frames = FrameReader(store.open_input_file(f"{folder}/{name}"))
    at = int(frames.starts[0]) + int(frames.entries["packed"][0]) - 2
    with open(tmp_path / "damaged.zst", "wb") as file:
        file.write(packed[:at] + bytes([packed[at] ^ 1]) + packed[at + 1:])
    with pytest.raises((ValueError, zstandard.ZstdError)):
        FrameReader(store.open_input_file(f"{folder}/damaged.zst")).read(0)
