"""Phrases whose words stand together more often than apart.

Phrases are counted in suffix trees cut off at the longest phrase.  The trees are partitioned
vertically: one pass over the texts counts beginnings of one and two words, and the second deals
each place in a text to the group of trees that its beginning belongs to.  Groups are sized by those
counts to fit in memory; a beginning too frequent for that is dealt by its longer ones.  Every
group builds its trees by itself.  A place is a leaf as deep as its words can belong to a frequent
phrase, so how often a phrase occurs is the total of the leaves below it.

Rare words and pairs are recognised by a bitmap over their hashes.  Its size has a bound, and a
hash that two pairs share only makes a tree deeper than needed, never a count wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.bitmap import Bitmap
from carepulse.llm.text import LOWER, Words, binaries, chunks, combined, flat, gathered, hashes, mixed, words
from carepulse.sources.tables import stored

LONGEST = 4
MIN_COUNT = 30
# A phrase goes when this share of its occurrences, in percent, is inside one longer phrase.
PART_OF_LONGER = 80
TOP = 2000
SCORE_UNITS = 2_000_000
NO_LANGUAGE = "und"

# Places in a text that one group of trees may hold, and how many a beginning may have before it is
# dealt by its longer ones.
GROUP_PLACES = 500_000
HEAVY = GROUP_PLACES // 8
# Counts that a task gathers before it hands on the smaller ones, in batches small enough for Spark's side.
PENDING = 500_000
PENDING_LEAVES = 400_000
BATCH = 50_000
# Bytes of text worked on at a time.
PART_BYTES = 500_000

PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(10, 14)]] = True


def _extended(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    with np.errstate(over="ignore"):
        return mixed(before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64))


class Places:
    """Words of a batch, how many more follow each in its piece, and hashes of what begins there."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = flat(part["text"])
        ends = PIECE_END[data]
        self.words = w = words(np.where(ends, 10, LOWER[data]).astype(np.uint8), offsets)
        piece = np.cumsum(ends)[w.start] if len(w.start) else np.zeros(0, np.int64)
        joined = np.append((np.diff(piece) == 0) & (np.diff(w.doc) == 0), np.zeros(min(1, len(piece)), bool))
        self.follow = np.zeros(len(piece), np.int64)
        for _ in range(LONGEST - 1):
            self.follow[:-1] = np.where(joined[:-1], np.minimum(self.follow[1:] + 1, LONGEST - 1), 0)
        self.languages = pc.fill_null(part["lang"], NO_LANGUAGE).dictionary_encode()
        names, at = flat(self.languages.dictionary)
        self.language = self.languages.indices.to_numpy()[w.doc]
        none = hashes(Words(names, at[:-1], at[1:], at[:-1]))[self.language]
        own = hashes(w)
        self.begin = [none]
        for i in range(LONGEST):
            following = np.zeros_like(own)
            following[: len(own) - i] = own[i:]
            self.begin.append(_extended(self.begin[-1], following))


def largest(count: np.ndarray, most: int) -> np.ndarray:
    """Marks up to ``most`` of the largest counts: what occurred often is likely to come again."""
    return count > np.partition(count, -most)[-most] if len(count) > most else np.ones(len(count), bool)


def count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, count) of phrases of one and two words."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def handed_on(key: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield from pa.table({"beginning": key, "n": count}).to_batches(BATCH)

    for batch in batches:
        for part in chunks(batch, size=PART_BYTES):
            p = Places(part)
            key, count = np.unique(np.concatenate([p.begin[1], p.begin[2][p.follow > 0]]), return_counts=True)
            keys.append(key)
            counts.append(count)
            if sum(map(len, keys)) > PENDING:
                key, count = combined(keys, counts)
                kept = largest(count, PENDING // 2)
                keys, counts = [key[kept]], [count[kept]]
                yield from handed_on(key[~kept], count[~kept])
    if keys:
        yield from handed_on(*combined(keys, counts))


class Partitioning:
    """Which beginnings are frequent, which are too frequent for one group, and how many groups."""

    def __init__(self, frequent: DataFrame):
        rows, places = frequent.agg(F.count("*"), F.sum("n")).first()
        self.groups = -(-(places or 1) // GROUP_PLACES)
        self.frequent = Bitmap(frequent.select("beginning"), rows)
        # There are at most places / HEAVY of these, one for many thousand words of text.
        self.heavy = np.sort(np.array([r[0] for r in frequent.where(F.col("n") > HEAVY).select("beginning").collect()], np.int64))

    def leaves(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """The different leaves of a batch: group, language, phrase, number, and the depth from which
        all leaves below a phrase are in this group."""
        p = Places(part)
        pair = self.frequent.holds(p.begin[2]) & (p.follow > 0)
        depth = self.frequent.holds(p.begin[1]).astype(np.int64)
        for i in range(1, LONGEST):
            further = np.zeros(len(pair), bool)
            further[: len(pair) - i + 1] = pair[i - 1 :]
            depth += (depth == i) & further
        _, first, count = np.unique(np.choose(depth, p.begin), return_index=True, return_counts=True)
        depth = depth[first]
        begin = [x[first] for x in p.begin]
        whole_from = np.where(np.isin(begin[1], self.heavy), 2, 1)
        whole_from[(depth > 1) & np.isin(begin[2], self.heavy)] = LONGEST
        group = np.choose(np.minimum(depth, whole_from), begin).view(np.uint64) % np.uint64(self.groups)
        at = np.append(0, np.cumsum(depth))
        word = np.repeat(first - at[:-1], depth) + np.arange(at[-1])
        joined = np.ones(len(word), np.int64)
        joined[at[1:][depth > 0] - 1] = 0
        data, offsets = gathered(p.words.data, p.words.start[word], (p.words.end - p.words.start)[word] + joined)
        data[offsets[1:][joined > 0] - 1] = 32
        return pa.record_batch({
            "part": group.astype(np.int64),
            "lang": p.languages.dictionary.take(pa.array(p.language[first])),
            "phrase": binaries(data, offsets[at]).cast(pa.string()),
            "n": count,
            "whole_from": whole_from,
        })


def _summed(leaves: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(leaves)
    summed = table.group_by([c for c in table.column_names if c != "n"], use_threads=False).aggregate([("n", "sum")])
    return summed.rename_columns([c.removesuffix("_sum") for c in summed.column_names]).select(table.column_names)


def added_up(leaves: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same leaves with their numbers summed over several batches."""
    pending: list[pa.Table] = []
    for batch in chain(leaves, [None]):
        if batch is not None:
            pending.append(pa.Table.from_batches([batch]))
        if pending and (batch is None or sum(x.num_rows for x in pending) > PENDING_LEAVES):
            summed = _summed(pending)
            kept = largest(summed["n"].to_numpy(), PENDING_LEAVES // 2) & (batch is not None)
            pending = [summed.filter(pa.array(kept))]
            yield from summed.filter(pa.array(~kept)).to_batches(BATCH)


def build_trees(leaves: pa.Table, min_count: int) -> pa.Table:
    """Totals of the leaves below every phrase of one group of trees, its language's root included.

    Phrases under ``min_count`` are left out if all their leaves are here."""
    leaves = leaves.combine_chunks()
    data, offsets = flat(leaves["phrase"].combine_chunks())
    w = words(data, offsets)
    which = np.arange(len(w.doc)) - np.searchsorted(w.doc, w.doc)
    word = np.full((LONGEST + 1, len(leaves)), -1)
    word[0] = leaves["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    word[which + 1, w.doc] = binaries(*gathered(data, w.start, w.end - w.start)).dictionary_encode().indices.to_numpy()
    end = np.tile(offsets[:-1], (LONGEST + 1, 1))
    end[which + 1, w.doc] = w.end
    order = np.lexsort(word[::-1])
    word, end = word[:, order], end[:, order]
    count, whole_from, start = leaves["n"].to_numpy()[order], leaves["whole_from"].to_numpy()[order], offsets[:-1][order]
    new = np.zeros(len(order), bool)
    new[0] = True
    found = []
    for depth in range(LONGEST + 1):
        new[1:] |= np.diff(word[depth]) != 0
        node = np.flatnonzero(new)
        total = np.add.reduceat(count, node)
        kept = (word[depth, node] >= 0) & ((total >= min_count) | (whole_from[node] > depth))
        node, total = node[kept], total[kept]
        phrase = binaries(*gathered(data, start[node], end[depth, node] - start[node])).cast(pa.string())
        found.append(pa.table({"lang": leaves["lang"].take(pa.array(order[node])), "phrase": phrase, "n": total}))
    return pa.concat_tables(found)


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to four words that occur ``min_count`` times or more;
    the empty phrase stands for the number of words of a language."""
    documents = documents.selectExpr("cast(lang as string) lang", "text")
    beginnings = documents.mapInArrow(count_beginnings, "beginning long, n long")
    # Counts are summed in Python before the shuffle; another sum there would only take memory.
    frequent = stored(beginnings.repartition("beginning").groupBy("beginning").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "beginnings")
    partitioning = documents.sparkSession.sparkContext.broadcast(Partitioning(frequent))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in chunks(batch, size=PART_BYTES))
        yield from added_up(map(partitioning.value.leaves, parts))

    leaves = documents.mapInArrow(deal, "part long, lang string, phrase string, n long, whole_from long")
    nodes = leaves.groupBy("part").applyInArrow(lambda group: build_trees(group, min_count), "lang string, phrase string, n long")
    counts = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases")


def _joined(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, part_of_longer: int = PART_OF_LONGER, top: int = TOP) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase occurs ``a`` times and is as good as its worst cut, into parts that occur ``l`` and
    ``r`` times: twice a over l and r, in millionths.  ``n`` is the number of words of the language.
    Phrases mostly found inside a longer one are left out.  Ties go by ``a``, then by the phrase.

    Only lang and text are used.  Words are separated by spaces and tabs, and no phrase reaches over
    punctuation or a line's end.  NULL texts are empty, a NULL lang counts as ``und``, repeated rows
    count each time, long texts are read whole, and an empty table gives no rows.
    """
    counts = phrase_counts(documents, min_count)
    known = counts.where("phrase != ''").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")
    phrases = known.where("size(words) > 1")
    longer = phrases.where("size(words) > 2").selectExpr("lang", f"explode(array({_joined('1', 'size(words) - 1')}, {_joined('2', 'size(words)')})) phrase", "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {part_of_longer} * a")
    cuts = free.selectExpr("lang", "phrase", "a", "words", "explode(sequence(1, size(words) - 1)) k")
    cuts = cuts.selectExpr("lang", "phrase", "a", "k", f"{_joined('1', 'k')} first", f"{_joined('k + 1', 'size(words)')} rest")
    cuts = cuts.join(counts.selectExpr("lang", "phrase first", "n l"), ["lang", "first"]).join(counts.selectExpr("lang", "phrase rest", "n r"), ["lang", "rest"])
    score = f"cast(cast({SCORE_UNITS} * cast(a as decimal(28,0)) as decimal(38,0)) div (cast(l as decimal(20,0)) + r) as long)"
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.expr(f"min(struct({score} score, k, l, r))").alias("cut")).select("lang", "phrase", "a", "cut.*")
    # First the best of shares of a language, so that no task sorts all its phrases.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    worst = worst.withColumn("share", F.expr("pmod(xxhash64(phrase), 64)"))
    for keys in (["lang", "share"], ["lang"]):
        worst = worst.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return worst.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
