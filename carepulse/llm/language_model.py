"""Scoring documents with prediction by partial matching.

The model is a trie of byte contexts: how often each byte followed the up to five bytes before it,
over the running text of all documents that are learned from.  A byte that its longest known
context has not seen is reached by escapes to shorter contexts, whose counts leave out every byte
that the longer ones could have given (symbol exclusion).  Every different byte of a context gives
half of one observation to the escape.  A document's score adds up the code lengths of all its bytes.

Nothing of the trie is dropped.  A byte's code length depends on it and the five bytes before it
alone, so each different stretch of six bytes is coded once.  These stretches are dealt to tasks by
the middle of their contexts, which keeps all longer contexts of a byte together; contexts of two
bytes and less are few and known to every task.  Documents find the most frequent stretches in a
broadcast table of bounded size and meet all others in a join, and words likewise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.text import LOWER, chunks, combined, flat, hashes, words
from carepulse.sources.tables import stored

# Bytes of the longest context, 6 at most.
ORDER = 5
# Bytes of the contexts that every task knows: 65,536 of two bytes at most.
SHORT = 2
# Different stretches that one task codes at a time.
GROUP = 500_000
# Words and stretches that are broadcast; all others are joined.
FREQUENT = 1_000_000
# Counts that a task gathers before it hands them on, and bytes of text worked on at a time.
PENDING, PART_BYTES = 1_500_000, 1_000_000

# Stand for white space and for the end of a text; neither occurs within words.
WORD_END, TEXT_END = 32, 10
END_WORD = -1


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def keyed(texts: pa.Array, order: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Keys and text numbers of all words, and of all bytes with the ``order`` bytes before them.

    Words are in lower case (A-Z), stand one white space apart and are followed by the text's end.
    Their keys are negative hashes.  A byte's key has the byte last, and text ends before a text's
    beginning.
    """
    data, offsets = flat(texts)
    w = words(LOWER[data], offsets)
    n, length = len(texts), w.end - w.start
    tokens = np.append(hashes(w) | np.int64(-(2**63)), np.full(n, END_WORD)), np.append(w.doc, np.arange(n))
    before = np.append(0, np.cumsum(length + 1))
    first = np.searchsorted(w.doc, np.arange(n + 1))
    size = np.maximum(np.diff(before[first]), 1)
    begin = np.append(0, np.cumsum(size + order))
    running = np.full(begin[-1], WORD_END, np.uint8)
    to = before[:-1] - before[first[w.doc]] + begin[w.doc] + order
    passed = np.cumsum(length) - length
    at = np.arange(length.sum())
    running[np.repeat(to - passed, length) + at] = w.data[np.repeat(w.start - passed, length) + at]
    running[begin[1:] - 1] = TEXT_END
    coded = np.ones(len(running), bool)
    for i in range(order):
        running[begin[:-1] + i] = TEXT_END
        coded[begin[:-1] + i] = False
    key = running.astype(np.int64)
    for i in range(1, order + 1):
        key[i:] |= running[:-i].astype(np.int64) << 8 * i
    return tokens, (key[coded], np.repeat(np.arange(n), size))


def _count(order: int):
    """(key, c): how often words and stretches occur in training texts; 0 for those only in others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for batch in batches:
            for part in chunks(batch, size=PART_BYTES):
                out = part["held_out"].to_numpy(zero_copy_only=False)
                for key, doc in keyed(part["text"], order):
                    for which, weight in ((~out, 1), (out, 0)):
                        own, times = np.unique(key[which[doc]], return_counts=True)
                        keys.append(own)
                        counts.append(times * weight)
                if sum(map(len, keys)) > PENDING:
                    key, c = combined(keys, counts)
                    if len(key) > PENDING // 2:
                        yield from pa.table({"key": key, "c": c}).to_batches(100_000)
                        keys, counts = [], []
                    else:
                        keys, counts = [key], [c]
        if keys:
            yield from pa.table(dict(zip(("key", "c"), combined(keys, counts), strict=True))).to_batches(100_000)

    return count


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


class Level:
    """Contexts of one length: what their bytes and escapes are worth, given the next shorter level."""

    def __init__(self, key: np.ndarray, count: np.ndarray, length: int, below: Level | None):
        self.key, self.count = key, count
        self.context, first = np.unique(key >> 8, return_index=True)
        self.seen = np.diff(np.append(first, len(key)))
        self.total = np.add.reduceat(count, first) if len(first) else np.zeros(0, np.int64)
        # What the shorter context has left once the bytes seen here are excluded.
        self.rest, self.new = np.zeros_like(self.total), np.zeros_like(self.seen)
        if below and len(first):
            shorter = _find(below.context, self.context & ((1 << 8 * (length - 1)) - 1))[0]
            excluded = below.count[_find(below.key, key & ((1 << 8 * length) - 1))[0]]
            self.rest = below.total[shorter] - np.add.reduceat(excluded, first)
            self.new = below.seen[shorter] - self.seen


def code_lengths(wanted: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of the last byte of each key after the bytes before it."""
    score = np.zeros(len(wanted))
    left = np.arange(len(wanted))
    total, new = np.full(len(wanted), -1), np.zeros(len(wanted), np.int64)  # -1: nothing is excluded yet
    for length in range(len(levels) - 1, -1, -1):
        level = levels[length]
        key = wanted[left] & ((1 << 8 * (length + 1)) - 1)
        context, known = _find(level.context, key >> 8)
        node, found = _find(level.key, key)
        own = left[known]
        fresh = total[own] < 0
        total[own] = np.where(fresh, level.total[context[known]], total[own])
        new[own] = np.where(fresh, level.seen[context[known]], new[own])
        score[left[found]] += np.log10((level.count[node[found]] - 0.5) / total[left[found]])
        escaped = left[known & ~found]
        # A context without another byte is left for nothing.
        some = escaped[new[escaped] > 0]
        score[some] += np.log10(new[some] / 2 / total[some])
        total[escaped], new[escaped] = level.rest[context[known & ~found]], level.new[context[known & ~found]]
        left = left[~found]
    score[left] -= math.log10(max(256 - len(levels[0].key), 1))
    return score


def _levels(key: np.ndarray, count: np.ndarray, lengths: range, levels: list[Level]) -> list[Level]:
    """``levels`` and those of the given context lengths, from counts of longer stretches."""
    for length in lengths:
        own = combined([key & ((1 << 8 * (length + 1)) - 1)], [count]) if len(key) else (key, count)
        levels = [*levels, Level(*own, length, levels[-1] if levels else None)]
    return levels


def _code(order: int, short: Broadcast):
    def code(group: pa.Table) -> pa.Table:
        key, c = group["key"].to_numpy(), group["c"].to_numpy()
        levels = _levels(*short.value, range(min(SHORT, order) + 1), [])
        levels = _levels(key[c > 0], c[c > 0], range(SHORT + 1, order + 1), levels)
        return pa.table({"key": key, "c": c, "code": code_lengths(key, levels)})

    return code


def _sum_documents(order: int, frequent: Broadcast):
    """Sums over a text's frequent words and stretches, and one row for each of its others."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, count, code = frequent.value
        log, seen = np.log10(count + 1.0), count > 0
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, size=PART_BYTES):
                n = part.num_rows
                rows = np.arange(row, row + n)
                row += n
                others, sums = [], []
                for key, doc in keyed(part["text"], order):
                    different, which = np.unique(key, return_inverse=True)
                    at, found = _find(known_keys, different)
                    at, found = at[which], found[which]
                    sums.append((np.bincount(doc, minlength=n), at[found], doc[found]))
                    rare = np.flatnonzero(~found)
                    rare = rare[np.lexsort((which[rare], doc[rare]))]
                    new = np.flatnonzero(np.append(True, (np.diff(which[rare]) != 0) | (np.diff(doc[rare]) != 0))[: len(rare)])
                    others.append((key[rare[new]], doc[rare[new]], np.diff(np.append(new, len(rare)))))
                (tokens, word, word_doc), (_, stretch, stretch_doc) = sums
                yield pa.record_batch({
                    "row": rows, "doc_id": part["doc_id"], "held_out": part["held_out"], "key": pa.nulls(n, pa.int64()), "n": tokens,
                    "n_known": np.bincount(word_doc, seen[word], n).astype(np.int64),
                    "log": np.bincount(word_doc, log[word], n).astype(float),
                    "code": np.bincount(stretch_doc, code[stretch], n).astype(float),
                })
                key, doc, times = (np.concatenate(x) for x in zip(*others, strict=True))
                if len(key):
                    none = pa.nulls(len(key), pa.float64())
                    yield pa.record_batch({"row": rows[doc], "doc_id": none.cast(pa.int64()), "held_out": none.cast(pa.bool_()), "key": key, "n": times, "n_known": none.cast(pa.int64()), "log": none, "code": none})

    return add


def _most_frequent(scored: DataFrame, most: int) -> DataFrame:
    """Rows from that size class of counts on which keeps them within ``most``."""
    size = F.floor(F.log2(F.col("c") + 1) * 8).cast("int")
    least, rows = 0, 0
    for x in sorted(scored.groupBy(size.alias("size")).count().collect(), key=lambda x: -x["size"]):
        rows += x["count"]
        if rows > most:
            least = x["size"] + 1
            break
    return scored.where(size >= least)


def score_documents(documents: DataFrame, order: int = ORDER, frequent: int = FREQUENT) -> DataFrame:
    """Code length of every text under a model of the texts that are not held out.

    ``documents`` needs doc_id (any integer type), text and the boolean held_out; other columns are
    ignored.  A NULL or empty text is one text end.  Rows that repeat an id are scored one by one,
    long texts are read whole, and an empty table gives no rows.  Without any training text every
    byte is equally likely.  Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (the same words under add-one word frequencies) and score, both log10.
    """
    context = documents.sparkSession.sparkContext
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    counts = docs.select("text", "held_out").mapInArrow(_count(order), "key long, c long")
    # Counts are summed in Python before the shuffle; another sum there would only take memory.
    counts = stored(counts.repartition("key").groupBy("key").agg(F.sum("c").alias("c")), "text-counts")
    total, distinct = counts.where("key < 0 and c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).collect()[0]
    stretches = counts.where("key >= 0")
    short = stretches.where("c > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("key")).agg(F.sum("c").alias("c")).toArrow()
    short = context.broadcast((short["key"].to_numpy(), short["c"].to_numpy()))
    groups = max(1, math.ceil(stretches.count() / GROUP))
    middle = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    coded = stretches.groupBy(F.pmod(F.xxhash64(middle), F.lit(groups)).alias("part")).applyInArrow(_code(order, short), "key long, c long, code double")
    scored = stored(counts.where("key < 0").select("key", "c", F.lit(0.0).alias("code")).unionByName(coded), "code-lengths")
    hot = _most_frequent(scored, frequent).toArrow().sort_by("key")
    hot = context.broadcast(tuple(hot[x].to_numpy() for x in ("key", "c", "code")))
    schema = "row long, doc_id long, held_out boolean, key long, n long, n_known long, log double, code double"
    sums = stored(docs.mapInArrow(_sum_documents(order, hot), schema), "document-sums")
    rare = sums.where("key is not null").select("row", "key", "n").join(scored, "key")
    is_word = F.col("key") < 0
    rare = rare.select(
        "row",
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("boolean").alias("held_out"),
        F.lit(0).cast("long").alias("n"),
        F.when(is_word & (F.col("c") > 0), F.col("n")).otherwise(0).alias("n_known"),
        F.when(is_word, F.col("n") * F.log10(F.col("c") + 1.0)).otherwise(0.0).alias("log"),
        (F.col("n") * F.col("code")).alias("code"),
    )
    rows = sums.where("key is null").drop("key").unionByName(rare).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), *(F.sum(x).alias(x) for x in ("n", "n_known", "log", "code")))
    floor = float(np.log10(total + distinct + 1))
    return rows.select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), "n_known", F.lit(total).cast("long").alias("train_tokens"), (F.col("log") - F.col("n") * floor).alias("base_score"), F.col("code").alias("score")
    )
