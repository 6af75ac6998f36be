"""Byte-level BPE with the SentencePiece library, from a vocabulary of ranks.

A SentencePiece model is written straight from the vocabulary: every byte of a token stands as
one character, a token's score is its negated rank, and the normaliser changes nothing.  Its
merges are then those of the ranks.  Texts are split into pre-tokens in flat arrays, each
different pre-token of a batch is encoded once, and ids are decoded by looking up their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame

from carepulse.llm.text import binaries, chunks, flat, gathered

# Kinds of characters that the split tells apart.
OTHER, LETTER, NUMBER, SPACE = range(4)
# Endings that leave the word before them, as in "it's".
ENDINGS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Byte b stands as the character FIRST_CHARACTER + b, two bytes long in UTF-8.
FIRST_CHARACTER = 0x100
SEPARATOR = ord("\n")  # in no piece, so nothing merges over it
STRETCH = 2000  # bytes encoded at a time, more for a longer pre-token
UNKNOWN = 0  # the id of the separator; token ids follow from 1


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer: text or message, whole number, or 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)

    def varint(x: int) -> bytes:
        out = bytearray()
        while x > 127:
            out.append(x & 127 | 128)
            x >>= 7
        return bytes(out + bytes([x]))

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value % 2**64)


def _characters(data: np.ndarray) -> np.ndarray:
    """UTF-8 of the characters that stand for these bytes."""
    code = data.astype(np.uint16) + FIRST_CHARACTER
    out = np.empty((len(data), 2), np.uint8)
    out[:, 0], out[:, 1] = 0xC0 | code >> 6, 0x80 | code & 63
    return out.reshape(-1)


def serialised_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model of tokens in the order of their ranks."""
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)]
    for rank, token in enumerate(tokens):
        pieces.append(_field(1, _characters(np.frombuffer(token, np.uint8)).tobytes()) + _field(2, -float(rank)) + _field(3, 1))
    trainer = _field(3, 2) + _field(4, len(pieces)) + b"".join(_field(i, -1) for i in (41, 42, 43))
    normaliser = _field(1, b"identity") + b"".join(_field(i, 0) for i in (3, 4, 5))
    return b"".join(_field(1, x) for x in pieces) + _field(2, trainer) + _field(3, normaliser)


def _kinds() -> np.ndarray:
    """The kind of every character.  They are asked of tiktoken, since other libraries know later
    versions of Unicode with more letters."""
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kind = np.zeros(0x110000, np.uint8)
    for which, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        found = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}).encode_ordinary(text)
        kind[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = which
    return kind


class ByteModel:
    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[x] for x in tokens] != list(range(len(tokens))) or not {bytes([i]) for i in range(256)} <= set(tokens):
            raise ValueError("the vocabulary must hold all single bytes and ranks without gaps")
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(tokens))
        self.length = np.array([len(x) for x in tokens])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.kind = _kinds()
        # A pre-token that is a token stays whole, even if merges would not lead to it.
        self.whole: dict[bytes, int] = {}
        many = self._merged(self.bytes, np.append(self.start, len(self.bytes)))[1]
        self.whole = {tokens[i]: i for i in np.flatnonzero(many != 1)}

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin: endings such as 's, then runs of letters, numbers, other
        characters or white space, each of the first three with one space before it."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self.kind[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        text_start = np.zeros(len(data) + 1, bool)
        text_start[offsets] = True
        first = text_start[lead]
        last = np.append(first[1:], True)
        begins = first.copy()
        begins[1:] |= kind[1:] != kind[:-1]
        # The last white space before other characters stands alone, or with them if it is a space.
        ends_space = (kind == SPACE) & ~last
        ends_space[:-1] &= kind[1:] != SPACE
        at = np.flatnonzero(ends_space)
        begins[at] = True
        joined = at[data[lead[at]] == 32] + 1
        begins[joined] = False
        quote = np.flatnonzero((data[lead] == 39) & begins & ~last)
        near = np.full((len(quote), 3), 0, np.uint8)
        near[:, 0] = 39
        for i in (1, 2):
            inside = quote + i < len(lead)
            same = quote[inside] + i
            near[inside, i] = data[lead[same]]
            near[inside, i] *= ~first[same]
        near[near[:, 1] == 0, 2] = 0
        for ending in ENDINGS:
            hit = quote[(near[:, : len(ending)] == np.frombuffer(ending, np.uint8)).all(1)]
            begins[hit + 1] = False
            after = hit + len(ending)
            after = after[after < len(lead)]
            begins[after] |= kind[after] == LETTER
        return lead[begins]

    def _merged(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pre-tokens, one after another, and how many each has."""
        n = len(offsets) - 1
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        marks = 2 * offsets[1:] + np.arange(n)
        text = np.empty(2 * len(data) + n, np.uint8)
        inside = np.ones(len(text), bool)
        inside[marks] = False
        text[marks] = SEPARATOR
        text[inside] = _characters(data)
        # Short stretches keep the library's queue of merges small.
        cuts = marks[np.unique(np.searchsorted(marks, np.arange(STRETCH, len(text), STRETCH)))[:-1]] + 1
        parts = [x.tobytes() for x in np.split(text, cuts)]
        ids = np.fromiter(chain.from_iterable(self.model.encode(parts, num_threads=1)), np.int64)
        ends = np.flatnonzero(ids == UNKNOWN)
        return ids[ids != UNKNOWN] - 1, np.diff(np.append(-1, ends)) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and their offsets."""
        data, offsets = flat(texts)
        start = self.split(data, offsets)
        different = binaries(data, np.append(start, len(data))).dictionary_encode()
        which = different.indices.to_numpy()
        own, at = flat(different.dictionary)
        ids, many = self._merged(own, at)
        begin = np.cumsum(many) - many
        if self.whole:
            known = [(i, self.whole[x]) for i, x in enumerate(different.dictionary.to_pylist()) if x in self.whole]
            for i, token in known:
                ids[begin[i]], many[i] = token, 1
        out, each = gathered(ids, begin[which], many[which])
        return out.astype(np.uint32), each[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and the offsets of the texts."""
        data, at = gathered(self.bytes, self.start[ids], self.length[ids])
        return data, at[offsets]


@lru_cache(maxsize=2)
def loaded(vocabulary: bytes) -> ByteModel:
    return ByteModel(vocabulary)


def list_batch(doc_id: pa.Array, ids: np.ndarray, at: np.ndarray, text: np.ndarray, text_at: np.ndarray) -> pa.RecordBatch:
    """The result as it is: lists of ids and decoded bytes."""
    return pa.record_batch({"doc_id": doc_id, "ids": pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)), "decoded": binaries(text, text_at)})


def encode_documents(documents: DataFrame, vocabulary: str, result: Callable[..., pa.RecordBatch] = list_batch, schema: str = "doc_id long, ids array<int>, decoded binary") -> DataFrame:
    """Every document's ids and the bytes that they decode to, which are those of its text.

    ``vocabulary`` is the path of a .tiktoken file, read where this is called.  Only doc_id and
    text are used.  Texts that look like special tokens are ordinary text.  NULL and empty texts
    have no ids, long texts are encoded whole, repeated rows stay, and an empty table gives no
    rows.  ``result`` may make other columns, for which ``schema`` stands.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(ranks)
        for batch in batches:
            for part in chunks(batch):
                ids, at = model.encode(part["text"])
                yield result(part["doc_id"], ids, at, *model.decode(ids, at))

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)
