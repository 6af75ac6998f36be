"""Near-duplicate documents by fingerprints that differ in a few bits.

A document's 64-bit fingerprint takes each bit from the majority of its shingles' hashes.  Two
fingerprints within a distance of 2 h bits meet in the middle: some value lies within h bits of
both.  So every fingerprint emits all values within h bits of itself, equal values meet in a
shuffle, and the fingerprints that met are verified.  An odd distance spends one bit on a mask:
the bits are cut into blocks, and fingerprints also meet where only the bits outside one block
are compared, which hides at least one of the differing bits.

Equal fingerprints are one row before anything is emitted.  Fingerprints that meet on a value
aren't paired with each other: sorted by their masked block, those that are equal there lie
within the distance by construction, so each is linked to the one before it, and others are
looked up by the few blocks that the distance still allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.text import LOWER, chunks, flat, gathered, words
from carepulse.operators.components import connected_components
from carepulse.sources.tables import stored

BITS = 64
# Blocks that an odd distance masks one by one: more blocks mean more values, but rarer chance meetings.
BLOCKS = 3


def _fingerprints(shingle: int):
    def hashed(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        w = words(LOWER[data], offsets)
        n = len(offsets) - 1
        per_text = np.bincount(w.doc, minlength=n)
        # Words joined by single spaces, so that each shingle is one slice.
        spaced, at = gathered(np.append(w.data, np.uint8(32)), w.start, w.end - w.start + 1) if len(w.start) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        spaced[at[1:] - 1] = 32
        raw, digest = spaced.tobytes(), xxhash.xxh64_intdigest
        last = np.repeat(np.cumsum(per_text), per_text)
        word = np.arange(len(w.start))
        full = (word + shingle <= last) | (word == last - np.repeat(per_text, per_text))
        first = word[full]
        to = np.minimum(first + shingle, last[full])
        h = np.fromiter((digest(raw[a:b], 42) for a, b in zip(at[first].tolist(), (at[to] - 1).tolist(), strict=True)), np.uint64, len(first))
        out = np.zeros(n, np.uint64)
        count = np.bincount(w.doc[first], minlength=n)
        some = np.flatnonzero(count)
        starts = np.cumsum(count)[some] - count[some]
        for bit in range(BITS) if len(some) else ():
            on = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(1), starts, dtype=np.int64)
            out[some] |= (2 * on > count[some]).astype(np.uint64) << np.uint64(bit)
        return out.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=1_000_000):
                yield pa.record_batch({"doc_id": part["doc_id"], "fingerprint": hashed(*flat(part["text"]))})

    return run


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed 64-bit number.

    Texts are lower-cased (A-Z).  A text with fewer words than a shingle is one shingle; a NULL
    text or one without words has fingerprint zero.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long")


def _blocks(distance: int) -> list[tuple[int, int]]:
    """Start and width of the bits that each kind of meeting ignores; an even distance ignores none."""
    if not 0 <= distance <= 3:
        raise ValueError("the distance must lie between 0 and 3")
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    return list(zip(edges, (b - a for a, b in pairwise(edges)), strict=False)) if distance % 2 else [(0, 0)]


def _rotated(x: np.ndarray, right: int) -> np.ndarray:
    right %= BITS
    return (x >> np.uint64(right)) | (x << np.uint64(BITS - right)) if right else x


def _variants(distance: int):
    """Rows (value, turned): the fingerprint turned so that the ignored block is on top, and all
    values within half the distance of the other bits, with the block's number on top."""
    flips = distance // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, (start, width) in enumerate(_blocks(distance)):
                turned, keep = _rotated(f, start + width), BITS - width
                low = turned & np.uint64(2**keep - 1) | np.uint64(number << 62)
                changes = np.array([0] + [1 << i for i in range(keep)] * flips, np.uint64)
                for some in range(0, len(f), 2000):
                    value = low[some : some + 2000, None] ^ changes
                    yield pa.record_batch({"value": value.ravel().view(np.int64), "turned": np.repeat(turned[some : some + 2000], len(changes)).view(np.int64)})

    return run


def _links(value: np.ndarray, turned: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints among rows sorted by value and turned fingerprint."""
    run = np.zeros(len(value), np.int64)
    run[1:] = np.cumsum(np.diff(value) != 0)
    some = np.bincount(run)[run] > 1
    run, value, turned = run[some], value[some].view(np.uint64), turned[some].view(np.uint64)
    for number, (start, width) in enumerate(_blocks(distance)):
        own = np.flatnonzero(value >> np.uint64(62) == number) if width else np.arange(len(run))
        r, f, v = run[own], turned[own], value[own]
        keep = np.uint64(BITS - width)
        top = f >> keep if width else np.zeros(len(f), np.uint64)
        key = (r.astype(np.uint64) << np.uint64(22)) | top
        same = np.flatnonzero(np.diff(key) == 0)
        found = [(f[same], f[same + 1])]
        if width:
            first = np.append(True, np.diff(key) != 0)[: len(key)]
            found += _apart(key[first], f[first], width, 1)
            exact = ((f ^ v) << np.uint64(width)) == 0
            found += _apart(key[exact], f[exact], width, 3)
        for a, b in found:
            close = np.bitwise_count(a ^ b) <= distance
            yield _rotated(a[close], BITS - start - width), _rotated(b[close], BITS - start - width)


def _apart(key: np.ndarray, f: np.ndarray, width: int, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs that met on one value and whose ignored blocks differ in so many bits."""
    run = key >> np.uint64(22)
    many = np.isin(run, run[1:][np.diff(run) == 0])
    order = np.argsort(key[many])
    key, f = key[many][order], f[many][order]
    found = []
    for change in (np.uint64(sum(1 << i for i in x)) for x in combinations(range(width), bits)) if len(key) else ():
        at = np.minimum(np.searchsorted(key, key ^ change), len(key) - 1)
        hit = np.flatnonzero((key[at] == key ^ change) & (at > np.arange(len(key))))
        if len(hit):
            found.append((f[hit], f[at[hit]]))
    return found


def _meet(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, turned = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                value, turned = (np.append(x, batch[c].to_numpy()) for x, c in ((value, "value"), (turned, "turned")))
            # Rows of the last value wait for the next batch.
            whole = len(value) if batch is None else int(np.searchsorted(value, value[-1])) if len(value) else 0
            for a, b in _links(value[:whole], turned[:whole], distance) if whole else ():
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
            value, turned = value[whole:], turned[whole:]

    return run


def fingerprint_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join all of the table's different fingerprints within ``distance`` bits
    of each other, directly or through others within the distance."""
    met = distinct.select("fingerprint").mapInArrow(_variants(distance), "value long, turned long")
    return met.repartition("value").sortWithinPartitions("value", "turned").mapInArrow(_meet(distance), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of each document.

    Documents are linked if their fingerprints differ in at most ``distance`` (up to 3) bits; the
    group's id is the smallest doc_id reachable.  Texts are lower-cased (A-Z); a NULL text or one
    without words has fingerprint zero and is linked like any other.  Repeated rows stay, an empty
    table gives no rows, and columns other than doc_id and text are ignored.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("id", "fingerprint")
    groups = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = stored(groups, "fingerprint-groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
