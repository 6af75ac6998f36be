"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a period: words that many places apart are equal, the stretch
holds at least two periods, and no neighbouring word continues it.  Two places where the same
words follow, but other words go before and come after, are a maximal pair.  If they are no
further apart than the words they share, the pair spans a run, and nothing needs extending.

The places are found in the suffix array of a batch of texts, through the tree of its intervals
with a common prefix.  From the leaves up, each interval holds its places in text order with the
word to their left.  Joining two intervals looks up the smaller one's places among the larger
one's: of the places in reach only the nearest can be one (smallest) period away.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carepulse.llm.text import Words, binaries, chunks, flat, gathered, words

# Shortest run, in words.
MIN_WORDS = 12


def _groups(first: np.ndarray, *following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of rows by their columns, and where in it new values begin."""
    order = np.argsort(first, kind="stable") if not following else np.lexsort((*following[::-1], first))
    new = np.ones(len(order), bool)
    new[1:] = False
    for column in (first, *following):
        new[1:] |= np.diff(column[order]) != 0
    return order, new


def repeated_suffixes(word: np.ndarray, end: np.ndarray, shared: int) -> np.ndarray:
    """Places whose next ``shared`` words (four or more) occur twice in their text, so that those
    with the longer common beginnings stand together.

    ``word`` tells texts apart as well as words, and ``end`` is where each place's text ends.
    Places are compared by twice as many words in each round, and those alone drop out.
    """
    rank = np.empty(len(word), np.int64)
    order, new = _groups(word)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    place = order[~(new & np.append(new[1:], True))]
    known = 1
    deep = np.zeros(len(word), bool)
    candidates = np.zeros(0, np.int64)
    while len(place):
        if known == 4:
            candidates = place[place + shared <= end[place]]
            order, new = _groups(rank[candidates], rank[candidates + shared - 4])
            deep[candidates[order[~(new & np.append(new[1:], True))]]] = True
        following = place + known
        then = np.full(len(place), -1)
        inside = following < end[place]
        then[inside] = rank[following[inside]]
        before = rank[place]
        order, new = _groups(before * (len(word) + 1) + then + 1)
        place, before = place[order], before[order]
        at = np.arange(len(place))
        group = np.maximum.accumulate(np.where(np.append(True, np.diff(before) != 0), at, 0))
        rank[place] = before + np.maximum.accumulate(np.where(new, at, 0)) - group
        place = place[~(new & np.append(new[1:], True))]
        known *= 2
    found = np.flatnonzero(deep)
    return found[np.argsort(rank[found])]


def common_words(place: np.ndarray, word: list[int], shared: int) -> list[int]:
    """How many words each place has in common with the one before it, 0 if under ``shared``."""
    before = dict(zip(place[1:].tolist(), place[:-1].tolist(), strict=True))
    common, n, last = {}, 0, -2
    for i in np.sort(place).tolist():
        # What the place before shares, less its first word, is shared here as well.
        n = n - 1 if i == last + 1 and n > shared else 0
        last = i
        j = before.get(i)
        if j is None:
            n = 0
            continue
        while word[i + n] == word[j + n]:
            n += 1
        common[i] = n if n >= shared else 0
    return [common.get(i, 0) for i in place.tolist()]


def maximal_pairs(place: list[int], common: list[int], word: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs; ``place`` and ``common`` describe the suffix array."""
    runs: list[tuple[int, int, int]] = []

    def join(depth: int, a: list[int], b: list[int]) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        before = -1
        for y, after in zip(b, [*b[1:], len(word)], strict=True):
            at = bisect(a, y)
            pairs = []
            if at and a[at - 1] > before:
                pairs.append((a[at - 1], y))
            if at < len(a) and a[at] < after:
                pairs.append((y, a[at]))
            before = y
            for x, z in pairs:
                if z - x <= depth and z - x + depth >= min_words and word[x - 1] != word[z - 1]:
                    runs.append((x, z - x + depth, z - x))
        for y in b:
            insort(a, y)
        return a

    open_intervals: list[tuple[int, list[int]]] = []
    held: list[int] = []
    for i, depth in zip([*place, -1], [*common, 0], strict=True):
        while open_intervals and open_intervals[-1][0] >= max(depth, 1):
            own, members = open_intervals.pop()
            held = join(own, members, held)
            if own == depth:
                break
        if depth:
            open_intervals.append((depth, held))
        held = [i]
    return runs


class Runs:
    """The runs of all texts of a batch, by text, start and period, and each text without repeats."""

    def __init__(self, texts: pa.Array, min_words: int = MIN_WORDS):
        data, offsets = flat(texts)
        w = words(data, offsets)
        self.words = w
        self.first_word = np.searchsorted(w.doc, np.arange(len(offsets)))
        self.start, self.length, self.period = np.array(self._find(w, min_words), np.int64).reshape(-1, 3).T
        order = np.lexsort((self.period, self.start))
        self.start, self.length, self.period = self.start[order], self.length[order], self.period[order]
        self.at = np.searchsorted(self.start, self.first_word)

    def _find(self, w: Words, min_words: int) -> list[tuple[int, int, int]]:
        if not len(w.start):
            return []
        different = binaries(*gathered(w.data, w.start, w.end - w.start)).dictionary_encode()
        word = different.indices.to_numpy().astype(np.int64) + w.doc * len(different.dictionary)
        shared = max(4, -(-min_words // 2))  # a run's two places share at least half of it
        place = repeated_suffixes(word, self.first_word[w.doc + 1], shared)
        if not len(place):
            return []
        own = [*word.tolist(), -1]
        return maximal_pairs(place.tolist(), common_words(place, own, shared), own, min_words)

    def collapsed(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts' words, joined by spaces, without those that a run
        repeats after its first period."""
        w = self.words
        change = np.zeros(len(w.start) + 1, np.int64)
        np.add.at(change, self.start + self.period, 1)
        np.add.at(change, self.start + self.length, -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        joined = np.append(np.diff(w.doc[kept]) == 0, np.zeros(min(len(kept), 1), bool))
        data, at = gathered(w.data, w.start[kept], w.end[kept] - w.start[kept] + joined)
        data[at[1:][joined] - 1] = 32
        return data, at[np.searchsorted(w.doc[kept], np.arange(len(self.first_word)))]


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length and period in words, by start and
    then period) and collapsed, the text's words without what its runs repeat.

    Only doc_id and text are used.  NULL and empty texts have no words and no runs, long texts are
    searched whole, repeated rows stay, and an empty table gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = Runs(part["text"], min_words)
                start = found.start - np.repeat(found.first_word[:-1], np.diff(found.at))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, found.length, found.period)], ["start", "length", "period"])
                data, at = found.collapsed()
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "n_words": np.diff(found.first_word),
                    "runs": pa.ListArray.from_arrays(found.at.astype(np.int32), runs),
                    "collapsed": text.cast(pa.large_string()).cast(pa.string()),
                })

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, schema)
