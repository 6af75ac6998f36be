"""Language model, fingerprints, quality, packing and pieces against plain Python."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from carepulse.llm import host_quality, language_model, packing, pieces, simhash
from tests.llm.corpus import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_base_score_and_counts_match_a_plain_count(spark):
    docs = documents(spark).withColumn("held_out", language_model.held_out(F.col("doc_id")))
    rows = docs.select("doc_id", "text").collect()
    tokens = {r.doc_id: [*WORD.findall(lowered(r.text)), None] for r in rows}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(t for i, own in tokens.items() if not out[i] for t in own)
    n = sum(count.values())
    found = language_model.score_documents(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(own), sum(count[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (n + len(count) + 1)) for t in own))
        assert -math.inf < r.score < 0


def running(text: str | None) -> bytes:
    """The words one space apart, then the text's end, after as many ends as a context is long."""
    return b"\n" * language_model.ORDER + " ".join(WORD.findall(lowered(text))).encode() + b"\n"


def plain_chance(counts: dict[bytes, Counter], context: bytes, byte: int) -> float:
    """Probability of a byte, going from the longest context to the shortest."""
    p, excluded = 1.0, set()
    for i in range(len(context) + 1):
        seen = {b: c for b, c in counts.get(context[i:], Counter()).items() if b not in excluded}
        if not seen:
            continue
        if byte in seen:
            return p * (seen[byte] - 0.5) / sum(seen.values())
        p *= len(seen) / 2 / sum(seen.values())
        excluded |= set(seen)
    return p / (256 - len(excluded))


def test_scores_equal_plain_prediction_by_partial_matching(spark):
    docs = documents(spark).withColumn("held_out", language_model.held_out(F.col("doc_id")))
    rows = docs.select("doc_id", "text", "held_out").collect()
    counts: dict[bytes, Counter] = defaultdict(Counter)
    order = language_model.ORDER
    for r in rows:
        data = running(r.text)
        for i in range(order, len(data) if not r.held_out else 0):
            for n in range(order + 1):
                counts[data[i - n : i]][data[i]] += 1
    for context in (b"", b"a", b"ae", b"zzzzz"):
        assert sum(plain_chance(counts, context, b) for b in range(256)) == pytest.approx(1)
    found = {r.doc_id: r.score for r in language_model.score_documents(docs, frequent=300).collect()}
    for r in rows:
        data = running(r.text)
        assert found[r.doc_id] == pytest.approx(sum(math.log10(plain_chance(counts, data[i - order : i], data[i])) for i in range(order, len(data))))


def test_word_order_matters_and_repeated_ids_are_scored_apart(spark):
    rows = [(i, "the cat sat on the mat and the dog ran to the hat", "x") for i in range(50)]
    rows += [(100, "the dog ran to the hat", "x"), (100, "hat the to ran dog the", "x")]
    docs = documents(spark, rows).withColumn("held_out", F.col("doc_id") >= 100)
    found = language_model.score_documents(docs).where("held_out").orderBy("score").collect()
    assert len(found) == 2 and found[0].score < found[1].score - 2 and found[0].base_score == pytest.approx(found[1].base_score)


def test_training_text_is_more_likely_than_noise(spark):
    rows = [(i, "the cat sat on the mat and the dog ran to the hat", "x") for i in range(50)]
    rows += [(100, "the hat sat on the cat", "x"), (101, "xq zzv kjw qqp wwx vvk", "x")]
    docs = documents(spark, rows).withColumn("held_out", F.col("doc_id") >= 100)
    score = {r.doc_id: r.score for r in language_model.score_documents(docs).collect()}
    assert score[100] > score[101] + 20


def test_language_model_without_training_text_or_rows(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, None, "x")]).withColumn("held_out", F.lit(True))
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in language_model.score_documents(docs).collect())
    assert language_model.score_documents(docs.limit(0)).count() == 0


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(values: list[int], distance: int) -> dict[int, int]:
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in parent:
        for b in parent:
            if a < b and (a ^ b).bit_count() <= distance:
                parent[root(b)] = root(a)
    return {v: root(v) for v in parent}


def test_fingerprints_and_groups_match_all_pairs(spark):
    rows = documents(spark).select("doc_id", "text").collect()
    own = {r.doc_id: fingerprint(r.text) for r in rows}
    group = components(list(own.values()), 3)
    first = defaultdict(lambda: math.inf)
    for i, f in own.items():
        first[group[f]] = min(first[group[f]], i)
    found = simhash.near_duplicates(documents(spark)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (f, first[group[f]]) for i, f in own.items()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_all_close_fingerprints(spark, distance):
    rng = np.random.default_rng(distance)
    values = {int(x) for x in rng.integers(0, 2**63, 30)}
    for x in list(values):  # chains with steps of one to four bits, some within one block of bits
        for step in range(12):
            block = int(rng.integers(0, 50))
            for bit in rng.choice(range(block, block + 8) if step % 2 else range(63), rng.integers(1, 5), replace=False):
                x ^= 1 << int(bit)
            values.add(x)
    frame = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame, distance).distinct().collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    expected = components(sorted(values), distance)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[root(a)] = root(b)
    assert len({root(v) for v in values}) == len(set(expected.values()))


def test_quality_measures_match_plain_counts(spark):
    rows = documents(spark).select("doc_id", "text", "source").collect()
    found = {r.doc_id: r for r in host_quality.judge_documents(documents(spark)).collect()}
    assert len(found) == len(rows)
    for r in rows:
        text, got = r.text or "", found[r.doc_id]
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got.n_words, got.word_chars, got.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (got.n_dup_lines, got.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert got.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_phrases_with_almost_equal_hashes_are_still_counted(spark):
    """Words made up so that another phrase's hash lies between those of two equal phrases."""
    rows = [(i, " ".join(f"w{j % 97}" if j % 5 else f"v{j * i % 53}" for j in range(4000)), "x") for i in range(30)]
    for r in host_quality.judge_documents(documents(spark, rows)).collect():
        words = rows[r.doc_id][1].split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        assert r.n_repeat_words == len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_a_bad_host_loses_its_documents_and_small_hosts_are_not_judged_by_chance(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "bad" if i % 10 else good, "spam") for i in range(100)] + [(i, good, "fine") for i in range(100, 200)]
    rows += [(i, good, f"host{i % 20}") for i in range(200, 300)] + [(300, "short", "new"), (301, good, "new"), (302, good, None)]
    kept = {r.doc_id for r in host_quality.judge_documents(documents(spark, rows)).where("kept").collect()}
    assert kept == {*range(100, 300), 301, 302}


def test_pieces_of_documents_are_whole_and_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = [(i, x, "x") for i, x in enumerate([*texts(), "a <|endoftext|> b", "<|endoftext|><|endoftext|>  ", "  <|endoftext", "a <|endoftext|>"])]
    docs = documents(spark, rows)
    own, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs, path, size=256).collect():
        own[r.doc_id][r.start] = r.ids
        assert len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert sum((own[r.doc_id][k] for k in sorted(own[r.doc_id])), []) == [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
    padding = 0
    for filled in sequences.values():
        at = 0
        for offset, length in sorted(filled):
            assert offset == at
            at += length
        assert at <= 256
        padding += 256 - at
    assert padding < 256 * docs.rdd.getNumPartitions()


def test_packing_balances_cost():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 1500, 3000)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in packing.pack(lengths):
        cost[sequence] += length * (1 + length / packing.BALANCED_LENGTH)
    plain, total = defaultdict(float), 0
    for n in lengths:  # documents in the given order, cut where a sequence is full
        while n:
            part = min(n, 2048 - total % 2048)
            plain[total // 2048] += part * (1 + part / packing.BALANCED_LENGTH)
            total, n = total + part, n - part
    assert np.std(list(cost.values())) < np.std(list(plain.values()))


def test_encoding_equals_the_library_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    found = pieces.encode_documents(docs, path).collect()
    assert len(found) == len(text)
    for r in found:
        ids = library.encode(text[r.doc_id], add_bos=True, add_eos=True)
        assert r.ids == ids and r.decoded == library.decode(ids)
