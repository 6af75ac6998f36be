"""Packing documents into training sequences of equal length and similar cost.

A sequence costs what its documents cost: attention grows with the square of a document's
length, everything else with the length.  Whole sequences are cut from long documents first.
What remains goes, longest first, to the cheapest sequence that still has room for it.  A rest
that fits nowhere fills the sequence with most room and goes on in the next, so that fewer
tokens than one sequence holds are padding in a group of sequences.

Groups are packed where their texts are tokenized.  They are large enough to be balanced and
small enough for memory, and nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carepulse.llm.text import chunks

SEQUENCE = 2048
# Length at which a document's attention costs as much as the rest of its computation.
BALANCED_LENGTH = 1024
# Tokens that are packed together.
GROUP_TOKENS = 4_000_000
END_OF_DOCUMENT = 1

# The split of texts that byte-level BPE vocabularies in the tokenizers format are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(definition: bytes) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a tokenizers JSON file, with its added tokens."""
    loaded = json.loads(definition)
    if loaded["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or loaded["normalizer"]:
        raise ValueError("only byte-level tokenizers without normaliser are supported")
    # The format writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {x["content"]: x["id"] for x in loaded["added_tokens"]}
    if any(x[rule] for x in loaded["added_tokens"] for rule in ("lstrip", "rstrip", "single_word")):
        raise ValueError("only added tokens without white space rules are supported")
    ranks = {bytes(byte[c] for c in token): i for token, i in loaded["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pack(lengths: np.ndarray, size: int = SEQUENCE, balanced: int = BALANCED_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of these lengths."""
    pieces = []
    whole = lengths // size
    sequence = 0
    for doc in np.flatnonzero(whole).tolist():
        for i in range(int(whole[doc])):
            pieces.append((doc, i * size, size, sequence, 0))
            sequence += 1
    rest = lengths % size
    n = -(-int(rest.sum()) // size)
    room, cost = np.full(n, size), np.zeros(n)
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(whole[doc]) * size
        while left:
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            length = left
            if fits[at] == np.inf:
                at = int(room.argmax())
                length = int(room[at])
            pieces.append((doc, start, length, sequence + at, size - int(room[at])))
            room[at] -= length
            cost[at] += length * (1 + length / balanced)
            start, left = start + length, left - length
    return pieces


def ids_column(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Each piece's ids."""
    return pa.array([ids[a : a + n] for a, n in zip(start, length, strict=True)], pa.list_(pa.int32()))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE, content: Callable[..., pa.Array] = ids_column, content_type: str = "ids array<int>") -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and its ids.

    ``tokenizer`` is the path of a tokenizers JSON file, read where this is called.  Every
    document ends with id 1, so a NULL or empty text is a piece of one token.  Strings of added tokens,
    such as an end-of-text mark, get their own ids, as in that library.  Only doc_id and text are used; repeated rows are packed like any others,
    and an empty table gives no rows.  ``content`` may make another column from the ids.
    """
    with open(tokenizer, "rb") as file:
        definition = file.read()
    name = content_type.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(definition).encode_to_numpy
        sequence = TaskContext.get().partitionId() << 40
        docs, ids, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(x) for x in ids])
            doc, start, length, own, offset = np.array(pack(lengths, size)).T
            begin = np.cumsum(lengths) - lengths
            out = {"doc_id": pa.array([docs[i] for i in doc], pa.int64()), "start": start, "length": length, "doc_tokens": lengths[doc], "sequence_id": own + sequence, "offset": offset}
            sequence += int(own.max()) + 1
            return pa.record_batch(out | {name: content(np.concatenate(ids), begin[doc] + start, length)})

        for batch in batches:
            for part in chunks(batch):
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    docs.append(doc)
                    ids.append(np.append(encode(text or "", allowed_special="all"), np.uint32(END_OF_DOCUMENT)))
                    waiting += len(ids[-1])
                    if waiting >= GROUP_TOKENS:
                        yield packed()
                        docs, ids, waiting = [], [], 0
        if docs:
            yield packed()

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, f"doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, {content_type}")
