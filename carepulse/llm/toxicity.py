"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words.  A word's inputs are how much more often toxic
than other training texts have it (word input) and the same for its most telling run of four
characters (character input), so that altered spellings count too.  Two gated recurrent layers
read the window from both ends, attention weighs their states, and a text is as toxic as its most
toxic window.  All windows are scored; equal ones, like the many without any telling word, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.text import LOWER, Words, chunks, flat, hashes, mixed

# Labelled texts that the network is fitted to.
SAMPLE = 8_000
WINDOW, STEP = 32, 16
STATE = 8
BITS = 22
GRAM = 4
# Doubtful evidence counts as none.
LEAST_EVIDENCE = 0.8

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_APART = np.array([not (chr(x).isalnum() or x >= 128) for x in range(256)])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label may not be learned from, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash bucket of each word; word and hash bucket of each run of characters."""
    text = LOWER[data]
    inside = ~_APART[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    w = Words(text, start, end, np.searchsorted(offsets, start, "right") - 1)
    bucket = hashes(w) & (2**BITS - 1)
    four = np.zeros(len(text), np.int64)
    for i in range(GRAM):
        four[: len(text) - i] = (four[: len(text) - i] << 8) | text[i:]
    length = np.maximum(end - start - GRAM + 1, 0)
    word = np.repeat(np.arange(len(start)), length)
    at = np.repeat(start - np.append(0, np.cumsum(length))[:-1], length) + np.arange(length.sum())
    return w.doc, bucket, word, mixed(four[at].view(np.uint64)) & (2**BITS - 1)


def _evidence(yes: np.ndarray, no: np.ndarray, toxic: int, others: int) -> np.ndarray:
    """By bucket: log of how much more often toxic texts have it, where there is little doubt."""
    p, q = (yes + 0.5) / (toxic + 1), (no + 0.5) / (others + 1)
    value = np.log(p / q) - 2.5 * np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    return np.where((yes > 1) & (value >= LEAST_EVIDENCE), np.minimum(value, 5), 0).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights by name.  Gates lie side by side: update, reset, candidate."""

    def __init__(self, seed: int = 0, inputs: int = 2, state: int = STATE):
        rng = np.random.default_rng(seed)
        self.state = state
        self.w: dict[str, np.ndarray] = {"attend": np.zeros(2 * state), "out": rng.normal(0, 0.3, 2 * state), "bias": np.zeros(1)}
        for side in ("left", "right"):
            self.w |= {f"{side}_in": rng.normal(0, 0.5, (inputs, 3 * state)), f"{side}_own": rng.normal(0, 0.3, (state, 3 * state)), f"{side}_bias": np.zeros(3 * state)}

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logits of windows given as (window, word, input), and what the gradient needs."""
        n, steps, _ = x.shape
        s = self.state
        kept: dict = {"x": x}
        sides = []
        for side in ("left", "right"):
            order = range(steps) if side == "left" else range(steps - 1, -1, -1)
            given = x @ self.w[f"{side}_in"] + self.w[f"{side}_bias"]
            h, states, trace = np.zeros((n, s)), np.zeros((n, steps, s)), []
            for t in order:
                own = h @ self.w[f"{side}_own"]
                gates = _sigmoid(given[:, t, : 2 * s] + own[:, : 2 * s])
                z, r = gates[:, :s], gates[:, s:]
                new = np.tanh(given[:, t, 2 * s :] + r * own[:, 2 * s :])
                trace.append((t, h, own[:, 2 * s :], z, r, new))
                h = (1 - z) * new + z * h
                states[:, t] = h
            kept[side] = trace
            sides.append(states)
        states = np.concatenate(sides, 2)
        weight = np.exp(states @ self.w["attend"])
        weight /= weight.sum(1, keepdims=True)
        pooled = np.einsum("nt,nts->ns", weight, states)
        return pooled @ self.w["out"] + self.w["bias"], kept | {"states": states, "weight": weight, "pooled": pooled}

    def gradient(self, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of a loss with this derivative by the logits."""
        s, x, states, weight = self.state, kept["x"], kept["states"], kept["weight"]
        out = {"out": error @ kept["pooled"], "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.w["out"]
        by_weight = np.einsum("ns,nts->nt", pooled, states)
        attend = weight * (by_weight - (weight * by_weight).sum(1, keepdims=True))
        out["attend"] = np.einsum("nt,nts->s", attend, states)
        by_state = weight[:, :, None] * pooled[:, None] + attend[:, :, None] * self.w["attend"]
        for i, side in enumerate(("left", "right")):
            own_in, own, bias = (np.zeros_like(self.w[f"{side}_{k}"]) for k in ("in", "own", "bias"))
            carry = np.zeros((len(x), s))
            for t, before, held, z, r, new in reversed(kept[side]):
                carry = carry + by_state[:, t, i * s : (i + 1) * s]
                d_new = carry * (1 - z) * (1 - new**2)
                d_z = carry * (before - new) * z * (1 - z)
                d_r = d_new * held * r * (1 - r)
                given = np.concatenate([d_z, d_r, d_new], 1)
                inner = np.concatenate([d_z, d_r, d_new * r], 1)
                own_in += x[:, t].T @ given
                bias += given.sum(0)
                own += before.T @ inner
                carry = carry * z + inner @ self.w[f"{side}_own"].T
            out |= {f"{side}_in": own_in, f"{side}_own": own, f"{side}_bias": bias}
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 1) -> None:
        """Adam on the cross entropy."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for i in range(1, rounds + 1):
            some = rng.integers(0, len(x), batch)
            logit, kept = self.forward(x[some])
            for k, g in self.gradient(kept, (_sigmoid(logit) - y[some]) / batch).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.w[k] = self.w[k] - rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.999**i)) + 1e-8)


class ToxicityModel:
    def __init__(self, by_word: np.ndarray, by_characters: np.ndarray, network: Network):
        self.by_word, self.by_characters, self.network = by_word, by_characters, network

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of each window and its text.  Windows overlap by half; the last may be filled up
        with empty inputs, and a text without words has one of those alone."""
        doc, bucket, word, four = _features(data, offsets)
        n = np.bincount(doc, minlength=len(offsets) - 1)
        x = np.zeros((len(doc) + 1, 2), np.float32)
        x[:-1, 0] = self.by_word[bucket]
        value = self.by_characters[four]
        telling = np.flatnonzero(value)
        np.maximum.at(x[:, 1], word[telling], value[telling])
        many = np.maximum(1, -(-(n - WINDOW) // STEP) + 1)
        own = np.repeat(np.arange(len(n)), many)
        first = np.cumsum(n) - n
        start = (np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)) * STEP
        at = start[:, None] + np.arange(WINDOW)
        return x[np.where(at < n[own][:, None], at + first[own][:, None], len(doc))], own

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic, from 0 to 1."""
        x, own = self.windows(*flat(texts))
        out = np.full(len(texts), -np.inf)
        some = x.any((1, 2))
        nothing = self.network.forward(np.zeros((1, WINDOW, 2)))[0][0]
        np.maximum.at(out, own[~some], nothing)
        different, which = np.unique(x[some].reshape(-1, 2 * WINDOW), axis=0, return_inverse=True)
        if len(different):
            logits = np.concatenate([self.network.forward(different[i : i + 2000].reshape(-1, WINDOW, 2))[0] for i in range(0, len(different), 2000)])
            np.maximum.at(out, own[some], logits[which.ravel()])
        return _sigmoid(out)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Half of the texts tell which words matter, the others teach the network to read them.

    A toxic text's label holds for its most telling window, any other text's for all its windows.
    """
    half = np.arange(len(texts)) % 2 == 0
    parts, first = [], 0
    for part in chunks(pa.record_batch({"text": texts}), size=1_000_000):
        parts.append((slice(first, first + part.num_rows), part["text"]))
        first += part.num_rows
    # Texts with each word and each run of characters: toxic ones and others.
    seen = np.zeros((2, 2, 2**BITS), np.int32)
    for rows, part in parts:
        doc, bucket, word, four = _features(*flat(part))
        for kind, (d, b) in enumerate(((doc, bucket), (doc[word], four))):
            own = half[rows][d]
            pair = np.unique(d[own] * 2**BITS + b[own])
            bad = toxic[rows][pair >> BITS]
            np.add.at(seen[kind, 0], pair[bad] & (2**BITS - 1), 1)
            np.add.at(seen[kind, 1], pair[~bad] & (2**BITS - 1), 1)
    network = Network()
    sizes = int((toxic & half).sum()), int((~toxic & half).sum())
    model = ToxicityModel(*(_evidence(*counts, *sizes) for counts in seen), network)
    best = []
    for rows, part in parts:
        x, own = model.windows(*flat(part))
        order = np.lexsort((-x.sum((1, 2)), own))
        best.append(x[order[np.append(True, np.diff(own[order]) != 0)]])
    if best:
        x, other = np.concatenate(best), ~half
        some = other if (toxic & other).any() and (~toxic & other).any() else np.ones(len(x), bool)
        network.fit(x[some].astype(float), toxic[some].astype(float))
    return model


def score_documents(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``documents`` (doc_id, text).

    ``labels`` (doc_id, toxic 0 or 1) says what may be learned from; of more than ``sample`` labelled
    texts, those with the smallest hashes of their ids are used.  A NULL or empty text scores like
    one without telling words.  Without labels of both kinds the score says nothing but stays
    between 0 and 1.  Repeated rows stay, an empty table gives no rows, and other columns are
    ignored.
    """
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    known = labels.where("toxic is not null and doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "toxic")
    known = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    learned = docs.join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(2 * sample).toArrow()
    model = fit(learned["text"].combine_chunks() if learned.num_rows else pa.array([], pa.string()), learned["toxic"].to_numpy().astype(bool))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=2_000_000):
                found = model.score(part["text"])
                yield pa.record_batch({"doc_id": part["doc_id"], "score": found, "predicted": (found >= 0.5).astype(np.int32)})

    return docs.mapInArrow(score, "doc_id long, score double, predicted int")
