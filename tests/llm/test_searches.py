"""Near-duplicate vectors, shared passages, personal data, toxicity and URL lists."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from carepulse.llm import embedding_dedup, passages, personal_data, toxicity, url_filter
from tests.llm.corpus import documents


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TASK_VECTORS", 300)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1000, 16))
    x[500:700] = x[rng.integers(0, 40, 200)] + rng.normal(0, 0.12, (200, 16))
    x[700:720] = x[3]
    rows = [(i, [float(v) for v in x[i]]) for i in range(1000)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [], [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    u = x.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    close = u @ u.T >= 0.95
    np.fill_diagonal(close, False)
    assert len(found) == len(rows)
    right = sum(found[i].n_links == close[i].sum() for i in range(1000))
    assert right >= 990 and sum(found[i].n_links for i in range(1000)) <= close.sum()
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in found)
    assert [(found[i].n_links, found[i].component_id) for i in range(1000, 1006)] == [(0, i) for i in range(1000, 1006)]
    assert [(found[i].n_links, found[i].component_id) for i in (1006, 1007)] == [(1, 1006), (1, 1006)]


def test_dense_groups_have_all_their_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 70)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 16))
    # Two close groups of near copies with others around them, and one far away; some rows are equal.
    x[1] = x[0] + 0.25 * x[1]
    for start, centre, spread in ((100, 0, 0.05), (400, 1, 0.07), (600, 2, 0.12)):
        x[start : start + 200] = x[centre] + rng.normal(0, spread, (200, 16))
    x[850:870] = x[150]
    rows = [(i, [float(v) for v in x[i]]) for i in range(900)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = u @ u.T >= 0.95
    component = np.arange(900)
    while (component != (least := np.where(close, component, 900).min(1))).any():
        component = least
    np.fill_diagonal(close, False)
    assert [found[i].n_links for i in range(900)] == close.sum(1).tolist()
    assert [found[i].component_id for i in range(900)] == component.tolist()


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, class long, copies long, centre int")
    assert embedding_dedup.near_duplicates(none).count() == 0


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]


def test_passages_are_found_with_their_borders(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    changed = passage.copy()
    changed[30] = "other"
    del changed[45]
    rows = [(i, " ".join(prose(rng, 100)), "x") for i in range(30)]
    rows += [(100 + i, " ".join(prose(rng, 20 + i) + passage + prose(rng, 30)), "x") for i in range(5)]
    rows += [(200, " ".join(prose(rng, 9) + changed + prose(rng, 9)).upper(), "x"), (201, None, "x"), (202, "", "x"), (203, "a b", "x")]
    rows += [(204, " ".join(["same"] * 200), "x"), (205, " ".join(["same"] * 150), "x")]
    docs = documents(spark, rows)
    found = passages.shared_passages(docs)
    own = {r.doc_id: r for r in found.collect()}
    assert set(own) == {101, 102, 103, 104, 200, 205}
    assert all((own[100 + i].first_word, own[100 + i].n_words, own[100 + i].other_doc_id, own[100 + i].equal) == (20 + i, 60, 100, 1) for i in range(1, 5))
    assert own[200].first_word == 9 and own[200].n_words == 59 and own[200].equal > 0.9
    text = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert len(text) == len(rows) and text[201] is None and text[100] == rows[30][1]
    assert passage[10] not in text[103] and len(text[103].split()) == 53


def test_passages_end_at_long_runs_of_different_words(spark):
    rng = random.Random(2)
    head, foot, long = prose(rng, 100), prose(rng, 100), prose(rng, 900)
    rows = [(i, " ".join(head + prose(rng, 100) + foot), "x") for i in range(2)]
    rows += [(2 + i, " ".join(long[:450] + prose(rng, 60) + long[450:]), "x") for i in range(2)]
    found = passages.shared_passages(documents(spark, rows)).collect()
    places = sorted((r.doc_id, r.first_word, r.n_words, r.other_doc_id, r.other_first_word, r.equal) for r in found)
    assert places == [(1, 0, 100, 0, 0, 1), (1, 200, 100, 0, 200, 1), (3, 0, 450, 2, 0, 1), (3, 510, 450, 2, 510, 1)]


def test_every_copy_of_a_passage_is_found(spark):
    rng = random.Random(3)
    passage = prose(rng, 80)
    rows = [(0, " ".join(prose(rng, 30) + passage), "x"), (1, " ".join(passage + prose(rng, 70) + passage + passage), "x")]
    found = passages.shared_passages(documents(spark, rows)).collect()
    assert sorted((r.first_word, r.n_words, r.other_first_word) for r in found) == [(0, 80, 30), (150, 80, 30), (230, 80, 30)]


def test_a_passage_of_frequent_lines_is_found_where_it_is_whole(spark):
    rng = random.Random(4)
    lines = [prose(rng, 40) for _ in range(5)]
    passage = [word for line in lines for word in line]
    rows = [(i, " ".join(prose(rng, 60) + line + prose(rng, 60)), "x") for i, line in enumerate(lines)]
    rows += [(10 + i, " ".join(prose(rng, 70 + i) + passage + prose(rng, 70)), "x") for i in range(2)]
    found = passages.shared_passages(documents(spark, rows)).collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.other_doc_id, r.other_first_word) for r in found] == [(11, 71, 200, 10, 70)]


def test_short_stretches_count_together():
    equal = np.repeat([True, False, True, False, True], [44, 12, 44, 300, 49])
    assert passages.equal_stretches(equal, 50, 0.8) == [(0, 100)]


def test_passages_with_changed_words_are_found(spark):
    """Nine tenths of the words of passages in which a tenth or three twentieths were changed."""
    r = random.Random(5)

    def text(n):
        return [f"w{min(4999, int(r.paretovariate(0.6)))}" for _ in range(n)]

    rows, size = [], {}
    for changed in (0.1, 0.15):
        for n in [100, 300] * 15:
            passage = text(n)
            other = [f"x{r.random()}" if r.random() < changed else w for w in passage]
            size[len(rows) + 1] = n
            rows += [(len(rows) + i, " ".join(text(80) + x + text(80)), None) for i, x in enumerate((passage, other))]
    found = {doc: set() for doc in size}
    for p in passages.shared_passages(documents(spark, rows)).collect():
        assert p.other_doc_id == p.doc_id - 1
        found[p.doc_id] |= set(range(p.first_word, p.first_word + p.n_words))
    inside = sum(len(words & set(range(80, 80 + size[doc]))) for doc, words in found.items())
    assert inside >= 0.9 * sum(size.values())
    assert sum(map(len, found.values())) <= 1.02 * inside


def test_a_chain_prefers_order_over_stray_matches():
    at, other = [0, 5, 10, 15, 20], [100, 105, 3, 115, 120]
    assert passages.best_chains(at, other)[0] == [0, 1, 3, 4]


# The addresses and numbers are made up for the test.
PERSONAL = [
    "mail a.b+c@x-y.example.org, or d@e now",
    "1.2.3.4 and 256.1.1.1 and 1.2.3.4.5 then 001.255.0.9",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112, 4111-1111-1111-1111",
    "+1 (555) 010-0199 or +12 or +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "\u0001 é😀 a@b.c \u0001 x@y.z_a@b.cd",
    "a" * 50_000,
    "1 " * 20_000,
    "",
    None,
]


def test_matches_at_one_distance_are_chained_at_once():
    rng = np.random.default_rng(4)
    groups = []
    for n in (1, 2, 3, 5, 9) * 40:
        at = np.cumsum(rng.integers(1, 90, n))
        groups.append((at, at + rng.integers(0, 300) + (rng.integers(0, 2, n) if rng.random() < 0.2 else 0), 6 << rng.integers(0, 4, n)))
    at, other, length = (np.concatenate(x) for x in zip(*groups, strict=True))
    single = passages._single_chains(at, other, length, np.cumsum([0, *(len(x[0]) for x in groups)]))
    for found, group in zip(single, groups, strict=True):
        even = len(set(group[1] - group[0])) == 1
        assert found == (even and passages.best_chains(*(x.tolist() for x in group)) == [list(range(len(group[0])))])
    assert 40 < single.sum() < 200


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(x: str) -> str:
        return re.sub("[^0-9]", "", x)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m[0]))


def test_strict_formats_match_plain_patterns_and_are_redacted(spark):
    docs = documents(spark, [(i, x, "x") for i, x in enumerate(PERSONAL)])
    found = personal_data.find_personal_data(docs)
    for r in found.collect():
        expected = strict_spans(r.text or "") if len(r.text or "") < 1000 else []
        assert [tuple(x) for x in r.base_spans] == expected
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[0] == "mail <EMAIL>, or d@e now" and clean[8] is None and clean[5] == PERSONAL[5]


def test_trees_find_data_outside_the_strict_formats_and_leave_other_numbers(spark):
    # Invented numbers, in sentences made up for the test.
    rng = random.Random(5)

    def number(n: int) -> str:
        return str(rng.randrange(10 ** (n - 1), 10**n))

    rows, loose = [], {}
    for i in range(400):
        phone, ip = f"({number(3)}) {number(3)}-{number(4)}", [str(rng.randrange(10, 250)) for _ in range(4)]
        rows.append((i, f"reach us on +1 {phone} or at {'.'.join(ip)} on 2023-10-{i % 19 + 10} {i % 9 + 10}:15, order {number(11)}", "x"))
        if i % 10 == 0:
            text = f"reach us on {phone} or at {'[.]'.join(ip)} on 2023-11-{i % 19 + 10} 17:30, order {number(11)}"
            loose[1000 + i] = [phone, "[.]".join(ip)]
            rows.append((1000 + i, text, "x"))
    found = personal_data.find_personal_data(documents(spark, rows)).collect()
    for r in found:
        more = [r.text[x.start : x.end] for x in r.spans if x not in r.base_spans]
        assert more == loose.get(r.doc_id, [])
        assert len(r.base_spans) == (0 if r.doc_id in loose else 2)


def test_a_rare_kind_is_learned_among_very_many_candidates(spark):
    often = spark.range(60_000).selectExpr("id row", "0 start", "2 kind", "id % 2 = 0 known")
    seldom = spark.range(40).selectExpr("id + 60000 row", "0 start", "3 kind", "id % 4 > 0 known")
    candidates = often.union(seldom).selectExpr("*", "known real", *(f"cast({'kind' if c == 'f_kind' else 'int(known)' if c == 'f_dots' else 7} as double) {c}" for c in personal_data.FEATURE_COLUMNS))
    _, least = personal_data._fit(candidates)
    assert sorted(least) == [2, 3]


def test_long_tokens_of_digits_take_linear_time(spark):
    docs = documents(spark, [(1, "7" * 200_000 + "@x", "x"), (1, "7" * 200_000 + "@x", "x")])
    started = time.monotonic()
    assert [r.spans for r in personal_data.find_personal_data(docs).collect()] == [[], []]
    assert time.monotonic() - started < 60


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network(state=3)
    network.w["attend"] = rng.normal(size=6)
    x, y = rng.normal(size=(4, 5, 2)), np.array([0.0, 1, 1, 0])

    def loss() -> float:
        p = toxicity._sigmoid(network.forward(x)[0])
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum())

    logit, kept = network.forward(x)
    gradient = network.gradient(kept, toxicity._sigmoid(logit) - y)
    for name, weights in network.w.items():
        for at in [tuple(rng.integers(0, n) for n in weights.shape) for _ in range(4)]:
            before = weights[at]
            weights[at] = before + 1e-5
            up = loss()
            weights[at] = before - 1e-5
            assert gradient[name][at] == pytest.approx((up - loss()) / 2e-5, abs=1e-5)
            weights[at] = before


def test_toxicity_on_texts_kept_aside(spark):
    rng = random.Random(2)
    words, bad = prose(rng, 300), ["vileword", "nastyword", "awfulword"]  # made up
    rows, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randint(1, 150))]
        toxic = i % 6 == 0
        for _ in range(3 if toxic else 0):
            text.insert(rng.randint(0, len(text)), rng.choice(bad) + rng.choice(["", ".", "!!"]))
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame(labels[:600], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(documents(spark, [*rows, (900, None, "x"), (901, "", "x")]), known).collect()}
    assert sum(found[i].predicted == toxic for i, toxic in labels[600:]) >= 290
    assert found[900].score == found[901].score < 0.5
    assert toxicity.ToxicityModel(np.zeros(2**22), np.zeros(2**22), toxicity.Network()).score(pa.array(["a", None])).shape == (2,)


def test_url_list_is_exact_with_any_number_of_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "CASCADES_PER_PASS", 2)
    keys = spark.range(20_000).selectExpr("concat('k', id) key", "id % 7 = 0 listed")
    table = spark.range(20_000).selectExpr("concat('k', id) key", "id").union(spark.sql("select null, -7L"))
    for size in (10_000_000, 1000):
        found = url_filter.with_membership(table, "key", keys, keys_per_cascade=size)
        assert found.count() == 20_001 and found.where("listed != (id >= 0 and id % 7 = 0)").count() == 0
    assert url_filter.with_membership(table, "key", keys.limit(0)).where("listed").count() == 0


def test_rules_for_hosts_and_paths(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x/"), url_filter.Rule("block", "com", "/de/")]
    urls = ["http://A.org/x/1?q", "http://b.a.ORG/x", "https://org/", "http://aa.org/x/", "http://b.com/de/#t", "http://com.net/de/", "none", None, "http://c.org"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.org", "/x/1", "a.org/x/", "block"), ("b.a.org", "/x", "org/", "allow"), ("org", "/", "org/", "allow"), ("aa.org", "/x/", "org/", "allow"),
        ("b.com", "/de/", "com/de/", "block"), ("com.net", "/de/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("c.org", "", None, "allow"),
    ]


def test_pipeline_stages_keep_columns_and_empty_tables(spark):
    for docs in (documents(spark), documents(spark).limit(0)):
        rows = docs
        for _, stage in corpus_pipeline.STAGES:
            rows = corpus_pipeline.stored(stage(spark, rows, ""), "stage")
            assert rows.columns == docs.columns or stage is corpus_pipeline.STAGES[-1][1]
        assert rows.count() > 0 or docs.isEmpty()


def test_urls_whose_first_hash_is_equal_are_told_apart(spark):
    """A listed and an unlisted key made up so that their 64-bit hashes agree with one seed."""
    keys = spark.createDataFrame([("example.org/page/43474", True), ("nK0c_aJo", False)], "key string, listed boolean")
    found = url_filter.with_membership(keys.select("key"), "key", keys).collect()
    assert {r.key: r.listed for r in found} == {"example.org/page/43474": True, "nK0c_aJo": False}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 4.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [0.1, 9.0, 0.0]), (5, [3.0]), (6, [5.0]), (7, [-1.0]), (8, []), (9, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(frame).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (0, 8), 9: (0, 9)}
    assert embedding_dedup.near_duplicates(frame.limit(0)).collect() == []


def test_documents_that_share_an_id_but_no_text_stay_whole(spark):
    rng = random.Random(8)
    passage = prose(rng, 80)
    rows = [(0, " ".join(passage), "x"), (1, " ".join(prose(rng, 200) + passage), "x"), (1, "short", "x"), (2, " ".join(prose(rng, 9) + passage), "x"), (2, None, "x")]
    docs = documents(spark, rows)
    found = passages.without_passages(docs, passages.shared_passages(docs)).collect()
    assert sorted((r.doc_id, r.text) for r in found if r.doc_id == 1) == sorted((i, x) for i, x, _ in rows if i == 1)
    assert len(next(r.text for r in found if r.doc_id == 2 and r.text).split()) == 9
