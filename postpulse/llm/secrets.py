"""Secrets in texts: known forms, and random strings that a tokenizer can't compress."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from postpulse.llm.worker_memory import kept_alone

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # runs are maximal, so shorter ones can be passed over at once
KINDS = ("assign", "access", "hex", "random")

SHORTEST_RANDOM = 20
STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST_RANDOM},}}")
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
IDENTIFIER = re.compile(r"[-_/+=]*(?:(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]+)[-_/+=]+)*(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]+)[-_/+=]*")
LETTERS = re.compile(r"[A-Za-z]+")
#: What stands between the marks of a string; a UUID is one part.
PART = re.compile(rf"(?<![A-Za-z0-9]){UUID.pattern}(?![A-Za-z0-9])|[a-z0-9]+", re.IGNORECASE | re.ASCII)
MOST_CHARS_PER_TOKEN = 2.0


def default_ranks() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@kept_alone
def vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def is_identifier(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is made of numbers and words; random letters have few characters per token in any case.

    Where letters are no more than half of the string, they are too few to tell.
    """
    if not IDENTIFIER.fullmatch(string):
        return False
    parts = LETTERS.findall(string.lower())
    letters = sum(map(len, parts))
    return 2 * letters <= len(string) or letters > MOST_CHARS_PER_TOKEN * sum(len(encoding.encode_ordinary(p)) for p in parts)


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string has few characters per token and is no digest, UUID or identifier made of words and numbers."""
    if DIGEST.fullmatch(string) or UUID.fullmatch(string) or is_identifier(string, encoding):
        return False
    return len(string) <= MOST_CHARS_PER_TOKEN * len(encoding.encode_ordinary(string))


def random_parts(string: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where the random strings of ``string`` lie: all of it, or what is left between words, numbers, digests and UUIDs.

    A key after a path or a name would otherwise be hidden by their words.
    """
    if is_random(string, encoding):
        return [(0, len(string))]
    runs, after_name = [], True
    for part in PART.finditer(string):
        named = bool(DIGEST.fullmatch(part[0]) or UUID.fullmatch(part[0])) or is_identifier(part[0], encoding)
        if not named:
            runs.append((part.start() if after_name else runs.pop()[0], part.end()))
        after_name = named
    return [(a, b) for a, b in runs if b - a >= SHORTEST_RANDOM and is_random(string[a:b], encoding)]


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``KINDS``.

    Random strings are reported only where no known form covers part of them.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("random", m.start() + a, m.start() + b) for m in STRING.finditer(text)
              if all(m.end() <= start or end <= m.start() for _, start, end in found) for a, b in random_parts(m[0], encoding)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for each row, spans being an array of (kind, start, end); null texts have none."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "", encoding)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], [key, "spans"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
