"""Passages that documents share, word for word or with small changes.

Every text is thinned to seeds: of the hashes of its runs of ``SEED_WORDS`` words, those that are
the smallest of some ``WINDOW`` neighbours.  Each seed is matched with its first occurrence in the
corpus only, so a passage in very many documents gives one match for each of them.  The lines of a
passage may each occur first in another document; therefore longer runs of words that begin at a
shared seed are matched in the same way, and lead to a document that has more of the passage.  A document's
matches with one other document are chained: matches in the same order in both texts support each
other, less a cost for the gap between them, and a Fenwick tree over the other text's positions
finds the best predecessor.  Chains are then aligned word by word, which finds where passages
really begin and end and how much of them is equal; a chain over a long run of different words
gives a passage on either side of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain as joined

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.bitmap import Bitmap
from carepulse.llm.text import LOWER, binaries, chunks, flat, hashes, mixed, words
from carepulse.operators.joins import bounded_broadcast
from carepulse.sources.tables import stored

SEED_WORDS, WINDOW = 6, 20
# Runs of 6, 12, 24 and 48 words are matched; a run's key ends in how often its length was doubled.
DOUBLINGS = 3
# A gap of this many words costs as much as one matched word gives.
GAP_WORDS = 10
MIN_WORDS, MIN_EQUAL = 50, 0.8
# Words beyond a chain's ends in which the passage may go on; changed words can leave that many without a seed.
MARGIN = 60
# Documents whose passages are broadcast rather than shuffled with the texts.
MAX_BROADCAST = 100_000

# Bytes of text worked on at a time; a longer text is taken whole.
PART_BYTES = 1_500_000

CHAIN = ["doc_id", "other_doc_id", "start", "end", "other_start", "other_end", "turns", "shifts"]
PASSAGE = "doc_id long, first_word int, n_words int, other_doc_id long, other_first_word int, equal double"


def _extremes(values: np.ndarray, n: int, choose: np.ufunc) -> np.ndarray:
    """The least (``np.minimum``) or greatest of every ``n`` neighbours."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def _seeds(batches: Iterator[pa.RecordBatch], shared: Bitmap | None = None) -> Iterator[pa.RecordBatch]:
    """Each text's different seeds at their first places, or all places of those of ``shared`` and
    the longer runs that begin there; ``leads`` marks the first place of each."""
    for batch in batches:
        for part in chunks(batch, size=PART_BYTES):
            data, offsets = flat(part["text"])
            w = words(LOWER[data], offsets)
            h = hashes(w).view(np.uint64)
            first = np.searchsorted(w.doc, np.arange(part.num_rows))
            n = len(h) - SEED_WORDS + 1
            if n < 1:
                continue
            run = np.zeros(n, np.uint64)
            with np.errstate(over="ignore"):
                for i in range(SEED_WORDS):
                    run = run * np.uint64(0x9E3779B97F4A7C15) + h[i : i + n]
            run = mixed(run)
            whole = w.doc[:n] == w.doc[SEED_WORDS - 1 :]
            # Borders between texts count as largest values, so that windows end there.
            seed = np.where(whole, run, np.int64(2**63 - 1))
            padded = np.concatenate([np.full(WINDOW - 1, 2**63 - 1), seed, np.full(WINDOW - 1, 2**63 - 1)])
            least = _extremes(padded, WINDOW, np.minimum)
            chosen = np.flatnonzero(whole & (_extremes(least, WINDOW, np.maximum) == seed))
            keys = _numbered(run[chosen], w.doc[chosen], chosen) & ~3
            if shared:
                known = shared.holds(keys)
                chosen, keys = chosen[known], keys[known]
            for doubled in range(DOUBLINGS + 1 if shared else 1):
                length = SEED_WORDS << doubled
                if doubled:
                    half = run.view(np.uint64)
                    with np.errstate(over="ignore"):
                        run = mixed(half[: -length // 2] * np.uint64(0x9E3779B97F4A7C15) + half[length // 2 :])
                    chosen = chosen[chosen + length <= len(h)]
                    chosen = chosen[w.doc[chosen] == w.doc[chosen + length - 1]]
                if not len(chosen):
                    break
                doc = w.doc[chosen]
                if doubled:
                    keys = _numbered(run[chosen], doc, chosen) & ~3 | doubled
                order = np.lexsort((keys, doc))
                leads = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(doc[order]) != 0))
                if not shared:
                    order, leads = order[leads], leads[leads]
                keys, doc, at = keys[order], doc[order], chosen[order]
                yield pa.record_batch({"seed": keys, "doc_id": part["doc_id"].take(pa.array(doc)), "at": (at - first[doc]).astype(np.int32), "leads": leads})


def _numbered(keys: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys that tell the times apart that a phrase is said over and over.

    The second time matches other texts' second time.  Each copy of anything longer matches by itself.
    """
    order = np.lexsort((at, keys, doc))
    new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(doc[order]) != 0) | (np.diff(at[order]) >= MIN_WORDS))
    time = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    with np.errstate(over="ignore"):
        keys[order] += time * 0x9E3779B97F4A7C1
    return keys


def _first(seeds: DataFrame) -> DataFrame:
    """The first occurrence of each seed that several documents have."""
    first = seeds.groupBy("seed").agg(F.min("doc_id").alias("other_doc_id"), F.min_by("at", "doc_id").alias("other_at"), F.max("doc_id").alias("last"))
    return stored(first.where("other_doc_id != last").drop("last"), "first-seeds")


def best_chains(at: list[int], other: list[int], length: list[int] | None = None) -> list[list[int]]:
    """Disjoint chains of matches, best first, as indices; matches are sorted by ``at``.

    A match gives a point for each of its words (SEED_WORDS without ``length``) at most, fewer
    where it overlaps the one before, and every GAP_WORDS words between the beginnings of two
    matches, in either text, take one away.
    """
    n = len(at)
    length = length or [SEED_WORDS] * n
    rank = {x: i + 1 for i, x in enumerate(sorted(set(other)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, parent = [0.0] * n, [-1] * n
    i = 0
    while i < n:
        same = i
        while same < n and at[same] == at[i]:  # matches at one place can't follow each other
            place, best = rank[other[same]] - 1, (0.0, -1)
            toll = (at[same] + other[same]) / GAP_WORDS
            while place > 0:
                value, j = tree[place]
                if value - toll > best[0]:
                    best = (value - toll, j)
                place &= place - 1
            j = best[1]
            gain = length[same] if j < 0 else min(length[same], at[same] - at[j] + max(0, length[same] - length[j]))
            score[same], parent[same] = best[0] + gain, best[1]
            same += 1
        for j in range(i, same):
            place, value = rank[other[j]], score[j] + (at[j] + other[j]) / GAP_WORDS
            while place <= len(rank):
                if value > tree[place][0]:
                    tree[place] = (value, j)
                place += place & -place
        i = same
    used, chains = [False] * n, []
    for end in sorted(range(n), key=lambda j: (-score[j], j)):
        own = []
        while end >= 0 and not used[end]:
            used[end] = True
            own.append(end)
            end = parent[end]
        if own:
            chains.append(own[::-1])
    return chains


def _single_chains(at: np.ndarray, other: np.ndarray, length: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Which groups of matches surely are one chain for ``best_chains``, as most copies are.

    Where all matches lie at one distance, each follows the one before.  They are one chain if no gap
    costs all of the score, and the score is highest at the end.
    """
    first, last = border[:-1], border[1:] - 1
    shift = other - at
    even = np.minimum.reduceat(shift, first) == np.maximum.reduceat(shift, first)
    gain = length.copy()
    gain[1:] = np.minimum(length[1:], np.diff(at) + np.maximum(0, np.diff(length)))
    gain[first] = length[first]
    toll, total = at + other, np.cumsum(gain * GAP_WORDS)
    score = total - toll + np.repeat((toll - total + gain * GAP_WORDS)[first], border[1:] - first)
    before = score - gain * GAP_WORDS  # what is left of the score when a match is reached
    before[first] = 1
    highest = score[last]
    score[last] = -(2**62)
    return even & (np.minimum.reduceat(before, first) > 0) & (np.maximum.reduceat(score, first) < highest)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of rows sorted by document."""
    names = ("doc_id", "other_doc_id", "at", "other_at", "n_words")
    left = [np.zeros(0, np.int64)] * 5
    for batch in joined(batches, [None]):
        if batch is not None:
            left = [np.append(x, batch[c].to_numpy()) for x, c in zip(left, names, strict=True)]
        if not len(left[0]):
            continue
        done = len(left[0]) if batch is None else int(np.searchsorted(left[0], left[0][-1]))
        if not done:
            continue
        order = np.lexsort([x[:done] for x in left[::-1]])
        whole, left = [x[:done][order] for x in left], [x[done:] for x in left]
        # Of the runs that begin at the same two places, the longest comes last.
        last = np.append(np.any([np.diff(x) != 0 for x in whole[:4]], 0), True)
        doc, ref, at, other, length = (x[last] for x in whole)
        # Copies of a passage lie at distances that are at least MIN_WORDS apart, and are chained by themselves.
        order = np.lexsort((other - at, ref, doc))
        apart = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(ref[order]) != 0) | (np.diff((other - at)[order]) >= MIN_WORDS))
        order = order[np.lexsort((other[order], at[order], np.cumsum(apart)))]
        doc, ref, at, other, length = (x[order] for x in (doc, ref, at, other, length))
        border = np.append(np.flatnonzero(apart), len(doc))
        single = _single_chains(at, other, length, border)
        rows = []
        if single.any():
            a = border[:-1][single]
            ends = (np.maximum.reduceat(x + length, border[:-1])[single] for x in (at, other))
            turns, shifts = (pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32), x.astype(np.int32)) for x in (at[a], other[a] - at[a]))
            end, other_end = (x.astype(np.int32) for x in ends)
            yield pa.record_batch([doc[a], ref[a], at[a].astype(np.int32), end, other[a].astype(np.int32), other_end, turns, shifts], CHAIN)
        for a, b in zip(border[:-1][~single].tolist(), border[1:][~single].tolist(), strict=True):
            x, y, n = at[a:b].tolist(), other[a:b].tolist(), length[a:b].tolist()
            for own in best_chains(x, y, n):
                shift = [y[i] - x[i] for i in own]
                turn = [i for i in range(len(own)) if not i or shift[i] != shift[i - 1]]
                rows.append((int(doc[a]), int(ref[a]), x[own[0]], max(x[i] + n[i] for i in own), y[own[0]], max(y[i] + n[i] for i in own), [x[own[i]] for i in turn], [shift[i] for i in turn]))
        if rows:
            columns = list(zip(*rows, strict=True))
            types = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], CHAIN)


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the 16-bit hashes of its words, which are a fraction of its size to shuffle."""
    for batch in batches:
        for part in chunks(batch, size=PART_BYTES):
            data, offsets = flat(part["text"])
            w = words(LOWER[data], offsets)
            h = hashes(w).astype(np.int16)
            first = np.searchsorted(w.doc, np.arange(part.num_rows + 1))
            yield pa.record_batch({"doc_id": part["doc_id"], "words": binaries(h.view(np.uint8), 2 * first)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the wanted stretches; rows are sorted so that each text leads its stretches."""
    current, h = None, np.zeros(0, np.int16)
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())

    def packed(wanted: list[tuple]) -> pa.RecordBatch:
        columns = zip(*wanted, strict=True) if wanted else [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "end", "words"])

    for batch in batches:
        wanted, size = [], 0
        ids, starts, ends = (batch[c].to_pylist() for c in ("doc_id", "start", "end"))
        for i, (doc, start, end) in enumerate(zip(ids, starts, ends, strict=True)):
            if start is None:
                if doc != current or not len(h):
                    current, h = doc, np.frombuffer(batch["words"][i].as_py(), np.int16)
            elif doc == current:
                own = h[max(0, start - MARGIN) : end + MARGIN].tobytes()
                wanted.append((doc, start, end, own))
                size += len(own)
                if size > 4_000_000:
                    yield packed(wanted)
                    wanted, size = [], 0
        yield packed(wanted)


def align(own: np.ndarray, other: np.ndarray, turns: np.ndarray, shifts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words around a chain are equal, and the place of each in the other text.

    ``own`` and ``other`` hold the words' hashes, and positions count from their beginnings.  Between
    two matches whose distance changes, words may be equal at either distance.
    """
    at = np.arange(len(own))
    if len(shifts) == 1:
        shift, equal = int(shifts[0]), np.zeros(len(own), bool)
        a, b = max(0, -shift), min(len(own), len(other) - shift)
        if a < b:
            equal[a:b] = own[a:b] == other[a + shift : b + shift]
        return equal, at + shift
    before = np.maximum(np.searchsorted(turns, at, "right") - 1, 0)
    equal, place = np.zeros(len(own), bool), at + shifts[before]
    for shift in (shifts[np.minimum(before + 1, len(shifts) - 1)], shifts[before]):
        to = at + shift
        inside = np.flatnonzero((to >= 0) & (to < len(other)))
        same = inside[own[inside] == other[to[inside]]]
        equal[same], place[same] = True, to[same]
    return equal, place


def _between_gaps(equal: np.ndarray) -> list[tuple[int, int]]:
    """Stretches without a long run of unequal words.

    An equal word gives a point and an unequal one takes two; a stretch ends where the score is
    highest before it falls by what more than GAP_WORDS unequal words take.
    """
    border = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8))).tolist()
    found, score, low, high = [], 0, 0, 0
    start = end = last = border[0] if border else 0
    for a, b in zip(border[::2], border[1::2], strict=True):
        score -= 2 * (a - last)
        if high - score > 2 * GAP_WORDS or score <= low:
            found.append((start, end))
            start, low, high = a, score, score
        score, last = score + b - a, b
        if score > high:
            high, end = score, b
    return [x for x in [*found, (start, end)] if x[0] < x[1]]


def _longest(equal: np.ndarray, min_equal: float) -> tuple[int, int]:
    """The longest stretch between two equal words with a share of at least ``min_equal``."""
    at = np.flatnonzero(equal)
    if not len(at):
        return 0, 0
    count = np.arange(len(at))
    most = np.maximum.accumulate((count + 1 - min_equal * (at + 1))[::-1])[::-1]
    last = np.searchsorted(-most, -(count - min_equal * at) + 1e-9, "right") - 1
    best = int((at[last] - at).argmax())
    return int(at[best]), int(at[last[best]]) + 1


def equal_stretches(equal: np.ndarray, min_words: int, min_equal: float) -> list[tuple[int, int]]:
    """Disjoint stretches of at least ``min_words`` words, ``min_equal`` of them equal.

    Stretches that are long enough end at long runs of unequal words; only what is left between
    them is joined across such runs.
    """
    found = [(a, b) for a, b in _between_gaps(equal) if b - a >= min_words and equal[a:b].mean() >= min_equal]
    rest = list(zip([0, *(b for _, b in found)], [*(a for a, _ in found), len(equal)], strict=True))
    while rest:
        a, b = rest.pop()
        if b - a >= min_words:
            first, last = _longest(equal[a:b], min_equal)
            if last - first >= min_words:
                found.append((a + first, a + last))
                rest += [(a, a + first), (a + last, b)]
    return sorted(found)


def _align(min_words: int, min_equal: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in (x for i in range(0, batch.num_rows, 100) for x in batch.slice(i, 100).to_pylist()):
                own, other = (np.frombuffer(r[c], np.int16) for c in ("words", "other_words"))
                skip, other_skip = max(0, r["start"] - MARGIN), max(0, r["other_start"] - MARGIN)
                equal, place = align(own, other, np.array(r["turns"]) - skip, np.array(r["shifts"]) + skip - other_skip)
                if np.count_nonzero(equal) < min_words * min_equal - 1e-6:
                    continue
                for a, b in equal_stretches(equal, min_words, min_equal):
                    found.append((r["doc_id"], a + skip, b - a, r["other_doc_id"], int(place[a]) + other_skip, float(equal[a:b].mean())))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64()]
            columns = zip(*found, strict=True) if found else [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [x.split()[0] for x in PASSAGE.split(", ")])

    return run


def shared_passages(documents: DataFrame, min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL) -> DataFrame:
    """(doc_id, first_word, n_words, other_doc_id, other_first_word, equal): every stretch of a
    document that a document with a smaller id has as well.

    Words are runs without white space, counted from 0 and compared in lower case (A-Z).  Passages
    have at least ``min_words`` words, ``min_equal`` of them equal.  Each copy of a passage within
    a document is found, but a document shares nothing with itself.  A passage that lies within
    another one of its document is not listed again.  NULL, empty and short texts and rows without
    id have none; rows that repeat an id count as the same document.  Other columns are ignored.
    """
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null and text is not null")
    seed = "seed long, doc_id long, at int, leads boolean"
    first = _first(docs.mapInArrow(_seeds, seed))
    shared = docs.sparkSession.sparkContext.broadcast(Bitmap(first.select("seed"), first.count()))
    runs = stored(docs.mapInArrow(lambda batches: _seeds(batches, shared.value), seed), "runs")
    first = first.unionByName(_first(runs.where("leads and seed & 3 != 0")))
    matches = runs.join(first, "seed").where("doc_id != other_doc_id")
    matches = matches.selectExpr("doc_id", "other_doc_id", "at", "other_at", f"shiftleft({SEED_WORDS}, cast(seed & 3 as int)) n_words")
    matches = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    chains = "doc_id long, other_doc_id long, start int, end int, other_start int, other_end int, turns array<int>, shifts array<int>"
    chains = stored(matches.mapInArrow(_chain, chains).where(F.expr(f"end - start + {2 * MARGIN} >= {min_words}")), "chains")
    # A stretch that many documents share is cut out once.
    wanted = chains.select("doc_id", "start", "end").unionByName(chains.selectExpr("other_doc_id doc_id", "other_start start", "other_end end")).distinct()
    wanted = stored(wanted, "stretches")
    texts = docs.mapInArrow(_word_hashes, "doc_id long, words binary").selectExpr("*", "cast(null as int) start", "cast(null as int) end")
    rows = texts.unionByName(wanted.selectExpr("doc_id", "cast(null as binary) words", "start", "end")).repartition("doc_id").sortWithinPartitions("doc_id", F.asc_nulls_first("start"), "end")
    cut = stored(rows.mapInArrow(_cut, "doc_id long, start int, end int, words binary"), "stretch-words")
    other = cut.selectExpr("doc_id other_doc_id", "start other_start", "end other_end", "words other_words")
    pairs = chains.join(cut, ["doc_id", "start", "end"]).join(other, ["other_doc_id", "other_start", "other_end"])
    found = pairs.mapInArrow(_align(min_words, min_equal), PASSAGE)
    before = Window.partitionBy("doc_id").orderBy("first_word", F.desc("n_words"), "other_doc_id", "other_first_word").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("reached", F.max(F.expr("first_word + n_words")).over(before))
    return found.where("reached is null or first_word + n_words > reached").drop("reached")


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents``, with all columns and rows, less the words of their passages.

    White space around what stays is kept as it is.  Documents that share an id but not their text
    are left whole.
    """
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, new = batch["text"], []
            cut_short = pc.and_(pc.is_valid(batch["_spans"]), pc.is_valid(text))
            for i in np.flatnonzero(cut_short.to_numpy(zero_copy_only=False)).tolist():
                data, offsets = flat(text.slice(i, 1))
                w = words(data, offsets)
                keep = np.ones(len(data), bool)
                for span in batch["_spans"][i].as_py():
                    keep[w.start[span["first_word"]] : w.end[span["first_word"] + span["n_words"] - 1]] = False
                new.append(data[keep].tobytes().decode())
            if new:
                text = pc.replace_with_mask(text, cut_short, pa.array(new, text.type))
            yield pa.record_batch([text if name == "text" else batch[name] for name in names], names)

    ids = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text")).groupBy("doc_id").agg(F.min("text").alias("a"), F.max("text").alias("b"))
    passages = passages.join(ids.where("a != b"), "doc_id", "left_anti")
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))
    spans = bounded_broadcast(stored(spans, "passages-by-document"), MAX_BROADCAST)
    return documents.join(spans, "doc_id", "left").mapInArrow(cut, documents.schema)
