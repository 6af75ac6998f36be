"""Byte-level encoding, periodic runs and collocations against plain versions of each."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken

from carepulse.llm import byte_bpe, packing, periodic_runs, phrases
from tests.llm.corpus import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def ranks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return path, tiktoken.Encoding("plain", pat_str=packing.SPLIT, mergeable_ranks=found, special_tokens={})


def test_byte_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    path, library = ranks
    docs = documents(spark)
    docs = docs.union(docs.limit(3))
    found = byte_bpe.encode_documents(docs, path).collect()
    assert len(found) == docs.count()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in found:
        assert r.ids == library.encode_ordinary(text[r.doc_id])
        assert bytes(r.decoded).decode() == text[r.doc_id]
    assert byte_bpe.encode_documents(docs.limit(0), path).collect() == []


def test_pre_tokens_of_odd_characters_equal_the_library(ranks):
    path, library = ranks
    with open(path, "rb") as file:
        model = byte_bpe.ByteModel(file.read())
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "\r", "a", "B", "é", "中", "1", "½", "　", "!", "😀", "'s", "\x00", "\x85", "\x1c", "՘", "<|endoftext|>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    made += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x10000, 0x12000)])) for _ in range(20)) for _ in range(2000)]
    made += [None, "x" * 50_000, " " * 5000 + "a"]
    ids, at = model.encode(pa.array(made, pa.string()))
    for i, text in enumerate(made):
        assert ids[at[i] : at[i + 1]].tolist() == library.encode_ordinary(text or "")


def test_a_token_that_merges_do_not_reach_stays_whole():
    tokens = [bytes([i]) for i in range(256)] + [b"bc", b"abc"]  # a+bc gives abc, but abcd has no such way
    vocabulary = b"\n".join(base64.b64encode(x) + b" %d" % i for i, x in enumerate([*tokens, b"wxyz"]))
    model = byte_bpe.ByteModel(vocabulary)
    ids, at = model.encode(pa.array(["wxyz abc", "wxyzw"]))
    assert ids[at[0] : at[1]].tolist() == [258, 32, 257]
    assert ids[at[1] :].tolist() == list(b"wxyzw")


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            at = start
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period - start), period)
            start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(5)

    def periodic() -> str:
        letters, words = "abcdefghijklmnop"[: rng.choice([1, 2, 3, 5, 16])], []
        while len(words) < rng.randint(1, 80):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 3, 6])
        return rng.choice([" ", "  ", "\n"]).join(words)

    made = [periodic() for _ in range(800)] + texts() + ["a " * 30_000]
    docs = documents(spark, [(i, x, None) for i, x in enumerate(made)])
    docs = docs.union(docs.limit(2))
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == len(made) + 2
    for r in found:
        words = WORD.findall(made[r.doc_id] or "")
        expected = plain_runs(words, 12) if len(words) < 5000 else [(0, 30_000, 1)] if words[0] == "a" else []
        assert r.n_words == len(words)
        assert sorted(tuple(x) for x in r.runs) == expected
        assert [(x.start, x.period) for x in r.runs] == sorted((x.start, x.period) for x in r.runs)
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(x for i, x in enumerate(words) if i not in repeated)
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []


def plain_collocations(rows, least: int, share: int, top: int) -> list[tuple]:
    total, count = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 4, len(words)) + 1):
                    count[lang][tuple(words[i:j])] += 1
    out = []
    for lang, n in count.items():
        frequent = {x: a for x, a in n.items() if len(x) > 1 and a >= least}
        inside = {x[i:j] for x, a in frequent.items() for i in range(len(x)) for j in range(i + 2, len(x) + 1) if j - i < len(x) and 100 * a >= share * n[x[i:j]]}
        best = []
        for x, a in frequent.items():
            if x not in inside:
                score, k = min((2_000_000 * a // (n[x[:k]] + n[x[k:]]), k) for k in range(1, len(x)))
                best.append((-score, -a, " ".join(x).encode(), n[x[:k]], n[x[k:]]))
        for rank, (score, a, x, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, x.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_what_a_task_counts_often_is_handed_on_once(monkeypatch):
    monkeypatch.setattr(phrases, "PENDING", 40)
    monkeypatch.setattr(phrases, "PENDING_LEAVES", 40)
    texts = [pa.record_batch({"lang": ["en"] * 3, "text": ["the end", f"w{i} x{i} y{i}", None]}) for i in range(100)]
    beginnings = [r for batch in phrases.count_beginnings(iter(texts)) for r in batch.to_pylist()]
    assert sum(r["n"] for r in beginnings) == 800 and sorted(r["n"] for r in beginnings) == [1] * 500 + [100] * 3
    leaves = [pa.record_batch({"part": [0, 0], "lang": ["en", None], "phrase": ["the end", f"w{i}"], "n": [2, 1], "whole_from": [1, 1]}) for i in range(100)]
    summed = [r for batch in phrases.added_up(iter(leaves)) for r in batch.to_pylist()]
    assert [r["n"] for r in summed if r["phrase"] == "the end"] == [200]
    assert sorted(r["phrase"] for r in summed if r["lang"] is None) == sorted(f"w{i}" for i in range(100))
    assert list(phrases.added_up(iter([]))) == list(phrases.count_beginnings(iter([]))) == []


@pytest.mark.parametrize("heavy, places", [(250_000, 2_000_000), (40, 300)])
def test_collocations_equal_plain_counts(spark, monkeypatch, heavy, places):
    monkeypatch.setattr(phrases, "HEAVY", heavy)
    monkeypatch.setattr(phrases, "GROUP_PLACES", places)
    rng = random.Random(2)
    words = ["a", "b", "The", "é", "中", "x\x00y", "x\x01", "#", "it's", "Ab", "c", "d", "e"]
    breaks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n"]
    rows = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("zz", "one two"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "k", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for least, share, top in ((5, 80, 2000), (10, 60, 7)):
        found = phrases.collocations(docs, least, share, top).collect()
        assert sorted(tuple(r) for r in found) == plain_collocations(rows, least, share, top)
    assert phrases.collocations(docs.limit(0)).collect() == []
