"""Token ids in seekable zstandard files: one frame per document, then a table of all frames.

A file is a row of independent frames followed by a seek table in a frame that
ordinary decoders skip, so any zstandard tool can read the whole file, and a
reader that knows the table decompresses only the documents asked for. An entry
of the table holds a frame's compressed size, its size and a checksum.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from xxhash import xxh64_intdigest

from postpulse.llm.tables import written
from postpulse.llm.tokens import BATCH_ROWS, KEPT_WORDS_FILES, encoder

INDEX_ROWS = 10_000  # written to the index at once
SKIPPED_FRAME = 0x184D2A5E
SEEK_TABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def checksum(ids: bytes) -> int:
    return xxh64_intdigest(ids) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to an open file; ``close`` adds the seek table."""

    def __init__(self, out, level: int = 1):
        self.out = out
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.entries: list[tuple[int, int, int]] = []

    def add(self, ids: bytes) -> int:
        """Write one document's ids; returns its frame's number."""
        frame = self.compress(ids)
        self.out.write(frame)
        self.entries.append((len(frame), len(ids), checksum(ids)))
        return len(self.entries) - 1

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPED_FRAME, len(table) + len(footer)) + table + footer)
        self.out.close()


class FrameReader:
    """Reads single frames of an open, seekable file."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEK_TABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file")
        self.entries = np.frombuffer(file.read_at(count * ENTRY.itemsize, end - 9 - count * ENTRY.itemsize), ENTRY)
        self.starts = np.r_[0, self.entries["packed"].cumsum(dtype=np.int64)]
        self.decompress = zstandard.ZstdDecompressor().decompress

    def read(self, frame: int) -> bytes:
        _, size, expected = self.entries[frame]
        ids = self.decompress(self.file.read_at(int(self.starts[frame + 1] - self.starts[frame]), int(self.starts[frame])))
        if len(ids) != size or checksum(ids) != expected:
            raise ValueError(f"frame {frame} is damaged")
        return ids


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or as a URI of any store that Arrow knows."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode all texts into files in ``folder`` in key order; returns the index of what was written.

    The index has one row per document: key, ``file``, ``frame``, ``start`` (ids
    of all documents before it) and ``n_tokens`` (with the end id). Null texts
    are empty, null keys come first and repeated keys stay, ordered by text. A
    task that runs again writes a file of its own, and only files of tasks that
    succeeded are in the index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, writer, start = f"tokens-{part:06d}-{uuid4().hex}.zst", None, 0
        words_to_ids = encoder(tokenizer, KEPT_WORDS_FILES)
        for batch in words_to_ids.small_batches(batches, keep_words=True, rows=INDEX_ROWS):
            if writer is None:
                store, path = opened(folder)
                store.create_dir(path, recursive=True)
                writer = FrameWriter(
                    store.open_output_stream(f"{path}/{name}", compression=None))
            rows = []
            for ids in words_to_ids.encode_all(batch.column(1)):
                rows.append((writer.add(ids), start, len(ids) // 4))
                start += len(ids) // 4
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(rows), pa.int32()), pa.array([name] * len(rows), pa.string()),
                 *(pa.array(column) for column in numbers.T)], [key, "part", "file", "frame", "start", "n_tokens"])
        if writer is not None:
            writer.close()

    kind = documents.schema[key].dataType.simpleString()
    ordered = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    index = written(ordered.mapInArrow(write, f"`{key}` {kind}, part int, file string, frame long, start long, n_tokens long"),
                    "token-index")
    before, files = 0, []
    for part, count in sorted(map(tuple, index.groupBy("part").agg(F.sum("n_tokens")).collect())):  # a row per file
        files.append((part, before))
        before += count
    starts = documents.sparkSession.createDataFrame(files, "part int, before long")
    return (index.join(F.broadcast(starts), "part")
            .select(key, "file", "frame", (F.col("start") + F.col("before")).alias("start"), "n_tokens"))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``index`` (any rows of it) with ``ids``, read from the files and checked against their checksums."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        store, path = opened(folder)
        for batch in batches:
            for part in (batch.slice(at, BATCH_ROWS) for at in range(0, batch.num_rows, BATCH_ROWS)):
                ids = []
                for file, frame in zip(part["file"].to_pylist(), part["frame"].to_pylist()):
                    if file != name:
                        name, reader = file, FrameReader(store.open_input_file(f"{path}/{file}"))
                    ids.append(reader.read(frame))
                yield part.append_column("ids", pa.array(ids, pa.binary()))

    return index.mapInArrow(read, StructType([*index.schema, StructField("ids", BinaryType())]))
