"""Token ids of whole texts, as packed little-endian unsigned 32-bit integers.

Encoding a text word by word gives the same ids as encoding it whole, because
the byte-level pre-tokenizer never joins a word to anything but one space before
it. Words repeat, so their ids are kept in a bounded table per Python worker,
which makes encoding several times faster. Texts encoded together are first
reduced to their different words, so each is looked up once.
"""

from __future__ import annotations

import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postpulse.llm.worker_memory import give_back, kept_alone

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_WORDS = 200_000
KEPT_WORDS_PACKING = KEPT_WORDS_FILES = 300_000
KEPT_WORDS_SPARING = 50_000  # takes a third more time and 50 MB less
KEPT_BETWEEN_TASKS = 50_000
BATCH_ROWS = 500
BYTES_AT_ONCE = 1 << 23  # of texts encoded together; longer ones are encoded alone

LONGEST_KEPT = 100

#: All characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space without the one character next to a word.
WORD = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
#: Latin letters, then perhaps marks: at most two pieces for the pre-tokenizer.
LATIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")

OTHER, LETTER, MARK, SPACE = range(4)
#: What each byte of UTF-8 is if it is a character of its own; ``OTHER`` if it isn't. Digits count as marks.
KINDS = np.array([SPACE if chr(b) in "\t\n\v\f\r " else LETTER if chr(b).isalpha() else MARK for b in range(128)]
                 + [OTHER] * 128, np.uint8)
#: The last two bytes of all white space beyond ASCII, and of some other characters.
WIDE_SPACE_ENDS = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], np.uint16)


def word_edges(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether it surely begins a new piece for the pre-tokenizer.

    Those are white space after anything else, and marks after a Latin letter.
    """
    kinds = KINDS[data]
    accented = (data[:-1] >= 0xC3) & (data[:-1] <= 0xC9) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # not the signs × and ÷
    kinds[1:][accented] = LETTER
    before, after = kinds[:-1], kinds[1:]
    edges = np.zeros(len(data), bool)
    edges[1:] = (before == LETTER) & (after >= MARK) | (before == MARK) & (after == SPACE)
    wide = np.flatnonzero((before == OTHER) & (after == SPACE)) + 1
    ends = data[wide - 2].astype(np.uint16) << 8 | data[wide - 1]
    edges[wide] = ~np.isin(ends, WIDE_SPACE_ENDS)
    return edges


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Packed ids by word, found on first use.

    When full, the table starts anew and takes words back from the old one as they recur.
    """

    def __init__(self, tokenizer: Tokenizer, most: int):
        self.most = most
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ids = tokenizer.model.tokenize
        self.packed = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size())]
        self.alphabet = "".join(shown for _, shown in sorted(byte_alphabet().items()))
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word) or self.encoded(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encoded(self, word: str) -> bytes:
        if latin := LATIN_WORD.fullmatch(word):
            letters, marks = latin.groups()
            tokens = self.ids(charmap_decode(letters.encode(), "strict", self.alphabet)[0])
            if marks:
                tokens += self.ids(marks)
        else:
            tokens = [token for piece, _ in self.pieces(word) for token in self.ids(piece)]
        return b"".join([self.packed[token.id] for token in tokens])

    def shrink(self) -> None:
        """Keep the words met first, which are mostly common ones."""
        first = dict(islice(self.items(), KEPT_BETWEEN_TASKS))
        self.clear()
        self.update(first)
        self.before = {}


class Encoder:
    """Encodes texts with a byte-level BPE file; strings that the file adds as tokens get their own ids."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(tokenizer, kept_words)
        added = tokenizer.get_added_tokens_decoder()
        if any(token.lstrip or token.rstrip or token.single_word for token in added.values()):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = {token.content: struct.pack("<I", i) for i, token in added.items()}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, text: str | None) -> bytes:
        """The text's ids and the end id, four bytes each; null counts as empty."""
        parts = self.around_added.split(text or "")
        ids = [b"".join(map(self.words.__getitem__, WORD.findall(part))) for part in parts[::2]]
        ids[1:] = [self.added[token] + following for token, following in zip(parts[1::2], ids[1:])]
        return b"".join(ids) + struct.pack("<I", END_ID)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for each of ``texts``, in less time."""
        texts = texts.cast(pa.large_string()).fill_null("")
        with_added = np.zeros(len(texts), bool)
        for token in self.added:
            with_added |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(edges, edges[at] + BYTES_AT_ONCE, side="right")) - 1)
            for row, ids in enumerate(self.encode_together(data, edges[at:end + 1]), at):
                yield self.encode(texts[row].as_py()) if with_added[row] else ids
            at = end

    def encode_together(self, data: pa.Buffer, edges: np.ndarray) -> Iterator[bytes]:
        """Ids of the texts that lie between ``edges`` in ``data``; right for those without added tokens."""
        size = int(edges[-1] - edges[0])
        if not size:
            yield from [struct.pack("<I", END_ID)] * (len(edges) - 1)
            return
        data = data.slice(int(edges[0]), size)
        begins = np.append(word_edges(np.frombuffer(data, np.uint8)), True)
        begins[edges - edges[0]] = True
        begins = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), data).dictionary_encode()
        packed = pa.array(map(self.words.__getitem__, words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        _, ends, ids = packed.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(begins, edges - edges[0])].tolist()
        for a, b in zip(ends, ends[1:]):
            yield ids[a:b].to_pybytes() + struct.pack("<I", END_ID)

    def small_batches(self, batches: Iterable[pa.RecordBatch], keep_words: bool = False,
                      rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
        """The rows of ``batches`` in batches whose ids take little memory; unless told to keep them, frees most words at the end."""
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)
        if not keep_words:
            self.words.shrink()
        give_back()


@kept_alone
def encoder(path: str, kept_words: int = KEPT_WORDS) -> Encoder:
    """One encoder per worker and file, shared by all its tasks."""
    return Encoder(path, kept_words)
