"""Encoding and decoding with SentencePiece BPE models, many words at once.

The different words of a batch lie in one flat array of symbols.  In every round each word
finds its best-ranked pair of neighbours, all words merge theirs at the same time, and the
array is compacted; words without a pair that the model knows leave it.

A word here is a run of spaces with the other characters up to the next space or line break:
no piece reaches over such a border, which is checked when the model is loaded.  Models must
be BPE with byte fallback, the identity normaliser and a dummy prefix.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from carepulse.llm.text import CHUNK_BYTES, Words, chunks, flat, gathered, hashes

NONE = np.int32(2**31 - 1)
# Longer words are merged one pair at a time, since rounds over them would serve few others.
LONG_WORD = 100


class PieceModel:
    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        n = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte = np.zeros(256, np.int32)
        own: list[bytes] = []
        known: dict[bytes, int] = {}
        for i in range(n):
            text = b""
            if model.is_byte(i):
                text = bytes([int(model.id_to_piece(i)[3:5], 16)])
                self.byte[text[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = model.id_to_piece(i).replace("▁", " ").encode()
                known[text] = i
                if b" " in text.lstrip(b" ") or b"\n" in text:
                    raise ValueError("the model has pieces that reach over white space")
            own.append(text)
        self.length = np.array([len(x) for x in own])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(own), np.uint8)
        self.char = np.full(0x110000, -1, np.int32)
        scores = np.array([model.get_score(i) for i in range(n)])
        values, rank = np.unique(-scores, return_inverse=True)
        self.rank = np.append(rank.astype(np.int32), NONE)
        self.size = n
        # All occurrences of a pair may merge in one round unless that can make a better pair.
        together = np.bincount(rank[list(known.values())], minlength=len(values)) == 1
        pairs = []
        for text, i in known.items():
            if len(text.decode()) == 1:
                self.char[ord(text.decode())] = i
            for cut in range(1, len(text)):
                a, b = known.get(text[:cut]), known.get(text[cut:])
                if a is not None and b is not None:
                    pairs.append((a * n + b, i))
                    for part in (a, b):
                        if rank[i] <= rank[part]:
                            together[rank[part]] = False
        self.together = np.append(together, False)
        self.pairs = dict(pairs)
        self.bits = 21
        self.slots = np.full(2**self.bits, -1, np.int64)
        self.merged = np.full(2**self.bits, -1, np.int32)
        key, value = (np.array(x) for x in zip(*pairs, strict=True))
        at = self._slot(key)
        while len(key):
            free = self.slots[at] < 0
            self.slots[at[free]] = key[free]
            placed = self.slots[at] == key
            self.merged[at[placed]] = value[placed]
            key, value, at = key[~placed], value[~placed], (at[~placed] + 1) % len(self.slots)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make, or -1."""
        out = np.full(len(a), -1, np.int32)
        left = np.flatnonzero((a >= 0) & (b >= 0))
        key = a[left].astype(np.int64) * self.size + b[left]
        at = self._slot(key)
        while len(left):
            there = self.slots[at]
            hit = there == key
            out[left[hit]] = self.merged[at[hit]]
            go = ~hit & (there >= 0)
            left, key, at = left[go], key[go], (at[go] + 1) % len(self.slots)
        return out

    def _merge_one_by_one(self, symbols: list[int]) -> list[int]:
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < n and (a := symbols[i]) >= 0 and (b := symbols[after[i]]) >= 0:
                piece = self.pairs.get(a * self.size + b)
                if piece is not None:
                    heapq.heappush(queue, (int(self.rank[piece]), i, a, b))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = self.pairs[a * self.size + b], -2
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [x for x in symbols if x != -2]

    def merge(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words given as symbols (-1: a character without a piece), in order."""
        size = np.bincount(word)
        done = []
        for w in np.flatnonzero(size > LONG_WORD):
            a, b = np.searchsorted(word, [w, w + 1])
            merged = np.array(self._merge_one_by_one(symbol[a:b].tolist()), np.int32)
            done.append((merged, np.full(len(merged), w)))
        short = size[word] <= LONG_WORD
        symbol, word = symbol[short], word[short]
        new = np.flatnonzero(np.diff(word) == 0)
        piece = np.full(len(symbol), -1, np.int32)
        piece[new] = self.pair(symbol[new], symbol[new + 1])
        while len(symbol):
            rank = self.rank[piece]
            start = np.flatnonzero(np.append(True, np.diff(word) != 0))
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(word))))
            active = best != NONE
            if not active.all():
                done.append((symbol[~active], word[~active]))
                symbol, word, piece, rank, best = (x[active] for x in (symbol, word, piece, rank, best))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # Of neighbouring hits, as in a run of one letter, every other one merges.
            run = np.append(True, np.diff(hit) != 1)
            first = np.flatnonzero(run)
            even = (np.arange(len(hit)) - first[np.cumsum(run) - 1]) % 2 == 0
            leftmost = np.append(True, np.diff(word[hit]) != 0)
            hit = hit[leftmost | even & self.together[best[hit]]]
            symbol[hit] = piece[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[hit] = True
            symbol, word, piece, changed = symbol[keep], word[keep], piece[keep], changed[keep]
            changed[:-1] |= changed[1:].copy()
            at = np.flatnonzero(changed)
            piece[at] = -1
            at = at[at < len(word) - 1]
            at = at[word[at] == word[at + 1]]
            piece[at] = self.pair(symbol[at], symbol[at + 1])
        if not done:
            return symbol, word
        symbol, word = (np.concatenate([x[i] for x in done]) for i in (0, 1))
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, begin and end ids included, and their offsets."""
        data, offsets = flat(texts)
        if b"\xe2\x96\x81" in data.tobytes():  # the model's own sign for a space
            data, offsets = flat(pa.array([None if x is None else x.replace("▁", " ") for x in texts.to_pylist()], pa.string()))
        length = np.diff(offsets)
        full = (length > 0).astype(np.int64)
        to = np.append(0, np.cumsum(length + full))
        text = np.full(to[-1], 32, np.uint8)  # a space goes before every text that isn't empty
        text[np.repeat(to[:-1] + full - offsets[:-1], length) + np.arange(len(data))] = data
        previous = np.append(np.uint8(10), text[:-1])
        border = ((text == 32) & (previous != 32)) | (text == 10) | (previous == 10)
        border[to[:-1][full > 0]] = True
        start = np.flatnonzero(border)
        end = np.append(start[1:], len(text))[: len(start)]
        w = Words(text, start, end, np.searchsorted(to, start, "right") - 1)
        _, first, which = np.unique(hashes(w), return_index=True, return_inverse=True)
        word_bytes, at = gathered(text, start[first], (end - start)[first])
        ids, many = self._encode_words(word_bytes, at)
        begin = np.cumsum(many) - many
        counts = many[which]
        per_text = np.bincount(w.doc, counts, len(length)).astype(np.int64)
        out_at = np.append(0, np.cumsum(per_text + 2))
        out = np.empty(out_at[-1], np.uint32)
        out[out_at[:-1]], out[out_at[1:] - 1] = self.begin, self.end
        inner = np.ones(len(out), bool)
        inner[out_at[:-1]] = inner[out_at[1:] - 1] = False
        out[inner] = gathered(ids, begin[which], counts)[0]
        return out, out_at

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(np.append(lead, len(data)))
        code = data[lead].astype(np.int64)
        for n, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
            of = np.flatnonzero(size == n)
            value = code[of] & mask
            for i in range(1, n):
                value = (value << 6) | (data[lead[of] + i] & 0x3F)
            code[of] = value
        word = np.searchsorted(offsets, lead, "right") - 1
        symbol = self.char[code]
        unknown = lead[symbol < 0], size[symbol < 0]
        pieces, word = self.merge(symbol, word)
        # A character without a piece becomes its bytes.
        missing = np.flatnonzero(pieces < 0)
        times = np.ones(len(pieces), np.int64)
        times[missing] = unknown[1]
        out = np.repeat(pieces, times)
        out[out < 0] = self.byte[gathered(data, *unknown)[0]]
        return out, np.bincount(np.repeat(word, times), minlength=len(offsets) - 1)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat UTF-8 bytes and offsets of the texts that begin-to-end id sequences stand for."""
        length = self.length[ids]
        data, at = gathered(self.bytes, self.start[ids], length)
        at = at[offsets]
        drop = at[:-1][np.diff(at) > 0]
        drop = drop[data[drop] == 32]  # the dummy prefix
        keep = np.ones(len(data), bool)
        keep[drop] = False
        return data[keep], at - np.append(0, np.cumsum(~keep))[at]


@lru_cache(maxsize=2)
def loaded(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def list_batch(doc_id: pa.Array, ids: np.ndarray, at: np.ndarray, text: np.ndarray, text_at: np.ndarray) -> pa.RecordBatch:
    """The result as it is: lists of ids and decoded texts."""
    decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(text_at) - 1, [None, pa.py_buffer(text_at.astype(np.int64)), pa.py_buffer(text)])
    return pa.record_batch({"doc_id": doc_id, "ids": pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)), "decoded": decoded.cast(pa.large_string()).cast(pa.string())})


def encode_documents(documents: DataFrame, model: str, result: Callable[..., pa.RecordBatch] = list_batch, schema: str = "doc_id long, ids array<int>, decoded string") -> DataFrame:
    """Every document's ids, with begin and end ids, and the text that they decode to.

    ``model`` is the path of a .model file, read where this is called.  Only doc_id and text are
    used.  A NULL text is encoded as an empty one: begin and end id.  Repeated rows stay, and an
    empty table gives no rows.  ``result`` may make other columns, for which ``schema`` stands,
    from a batch's flat ids and decoded bytes.
    """
    with open(model, "rb") as file:
        proto = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(proto)
        for batch in batches:
            for part in chunks(batch, size=2 * CHUNK_BYTES):
                ids, at = pieces.encode(part["text"])
                yield result(part["doc_id"], ids, at, *pieces.decode(ids, at))

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)
