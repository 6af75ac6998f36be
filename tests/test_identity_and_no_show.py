"""Patient clusters against a brute-force union-find, and the no-show model's held-out
quality and output rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carepulse.operators import identity
from carepulse.operators.components import connected_components
from carepulse.plans import jobs
from tests.conftest import data_root


def brute_force_clusters(rows):
    """Union-find over (patient_id, email, phone) rows, the definition written out."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_contact = defaultdict(set)
    for pid, email, phone in rows:
        if pid is None:
            continue
        parent.setdefault(pid, pid)
        if email:
            by_contact["e", email].add(pid)
        if phone:
            by_contact["p", phone].add(pid)
    for ids in by_contact.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(list)
    for pid in parent:
        members[find(pid)].append(pid)
    out = set()
    for ids in members.values():
        if len(ids) >= 2:
            for pid in ids:
                out.add((pid, min(ids), len(ids)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, folder):
    source = str(data_root() / folder)
    staged = jobs.stg_patients(spark, source)
    expected = brute_force_clusters([tuple(r) for r in staged.select("patient_id", "email", "phone").collect()])
    got = {tuple(r) for r in jobs.patient_identity_clusters(spark, source).collect()}
    assert got == expected
    assert len(got) > 0


def test_long_chain_and_shared_contact(spark):
    # Made-up patients: a chain of 40 records linked alternately by email and by phone,
    # a hub phone shared by 300 records, and records with empty or missing contacts.
    rows = []
    for i in range(40):
        rows.append((f"P{i:03d}", f"mail{i // 2}@x.test" if i % 2 == 0 else f"mail{(i - 1) // 2}@x.test", f"+1 {i // 2}" if i % 2 else f"+1 {(i - 1) // 2}"))
    rows += [(f"H{i:03d}", None, "+9 000") for i in range(300)]
    rows += [("Z1", "", ""), ("Z2", None, None), ("Z1", "", None), (None, "orphan@x.test", None)]
    df = spark.createDataFrame(rows, "patient_id string, email string, phone string")
    got = {tuple(r) for r in identity.patient_identity_clusters(df).collect()}
    assert got == brute_force_clusters(rows)
    assert ("P039", "P000", 40) in got and ("H299", "H000", 300) in got


def test_no_show_scores_the_right_rows_with_useful_quality(spark):
    source = str(data_root() / "sf0.01")
    result = jobs.no_show_model(spark, source).cache()
    staged = jobs.stg_appointments(spark, source)
    digits = F.regexp_replace("appointment_id", "[^0-9]", "")
    labelled = staged.where(F.col("status").isin("completed", "no_show") & (F.col("scheduled_date") < F.lit("2024-10-01").cast("date")))
    held_out = labelled.where((digits != "") & (digits.cast("decimal(38,0)") % 5 == 0))
    open_rows = staged.where((F.col("status") == "scheduled") & (F.col("scheduled_date") >= F.lit("2024-10-01").cast("date")))
    assert result.where("holdout").count() == held_out.count()
    assert result.where("not holdout").count() == open_rows.count()
    assert result.where("not holdout and label is not null").count() == 0
    assert result.where("no_show_probability < 0 or no_show_probability > 1 or no_show_probability is null").count() == 0
    scored = result.where("holdout").select(F.col("label").cast("double").alias("label"), "no_show_probability")
    auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.60


def test_duplicates_report_matches_brute_force(spark):
    source = str(data_root() / "odd")
    patients = jobs.stg_patients(spark, source)
    members = defaultdict(set)
    for pid, cluster_id, size in brute_force_clusters([tuple(r) for r in patients.select("patient_id", "email", "phone").collect()]):
        members[cluster_id].add(pid)
    registered = defaultdict(list)
    for r in patients.select("patient_id", "registration_date").collect():
        if r.registration_date is not None:
            registered[r.patient_id].append(r.registration_date)
    visits = defaultdict(int)
    for r in jobs.stg_appointments(spark, source).select("patient_id").collect():
        if r.patient_id is not None:
            visits[r.patient_id] += 1
    expected = set()
    for cluster_id, ids in members.items():
        dates = [d for pid in ids for d in registered[pid]]
        expected.add(
            (cluster_id, len(ids), min(dates) if dates else None, sum(visits[p] for p in ids), sum(1 for p in ids if visits[p]))
        )
    got = {tuple(r) for r in jobs.patient_duplicates_report(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("shuffled", [False, True])
def test_chain_of_a_thousand_records_in_any_order(spark, shuffled):
    ids = [1, *range(1000, 1, -1)]
    if shuffled:
        random.Random(5).shuffle(ids)
    links = [(f"P{a:04d}", f"P{b:04d}") for a, b in zip(ids, ids[1:])]
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {tuple(r) for r in found} == {(f"P{i:04d}", "P0001") for i in range(1, 1001)}
