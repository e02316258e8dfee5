"""Extracts as universities really send them: columns left out, no open agent rows, an empty ledger."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from admitledger.operators.conform import MissingColumnsError
from admitledger.operators.graph import connected_components
from admitledger.plans import extract_jobs as ej
from admitledger.plans import report_jobs as rj

EXTRACTS = ("applications", "agent_links", "fee_lines")


@pytest.fixture(scope="module")
def small_extracts():
    return data_dir("sf0.001")


def altered(spark, base, folder, **changes) -> str:
    for name in EXTRACTS:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        changes.get(name, lambda x: x)(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("changes", [
    {"agent_links": lambda df: df.where("banner_id IS NOT NULL")},
    {"agent_links": lambda df: df.where("false")},
    {"fee_lines": lambda df: df.where("enrolment_status != 'EN'")},
    {"applications": lambda df: df.where("false")},
], ids=["no null agent row", "no agent rows", "no enrolled lines", "no applications"])
def test_report_counts(spark, small_extracts, tmp_path, changes):
    folder = altered(spark, small_extracts, tmp_path, **changes)
    apps, agents, fees = (spark.read.parquet(f"{folder}/{n}.parquet") for n in EXTRACTS)
    counts = {r["stage"]: r["rows"] for r in rj.stage_counts_job(spark, folder).collect()}
    enrolled = fees.where("enrolment_status = 'EN'")
    assert counts == {
        "applications_loaded": apps.count(), "agents_loaded": agents.count(), "fees_loaded": fees.count(),
        "agents_deduplicated": agents.select("banner_id").distinct().count(), "fees_enrolled": enrolled.count(),
        "fee_students": enrolled.where("student_id IS NOT NULL").select("student_id").distinct().count(),
        "report_rows": apps.count()}
    assert rj.enrolment_report_job(spark, folder).count() == apps.count()
    assert {r["total"] for r in rj.column_completeness_job(spark, folder).collect()} == {apps.count()}


def test_absent_columns(spark, small_extracts, tmp_path):
    folder = altered(spark, small_extracts, tmp_path, agent_links=lambda df: df.drop("banner_id", "post_app_agent"),
                     applications=lambda df: df.drop("resd_desc", "oncampus", "registration_code"))
    with pytest.raises(MissingColumnsError, match="banner_id, post_app_agent"):
        ej.select_required_job(spark, folder)
    assert not {"resd_desc", "oncampus", "registration_code"} & set(ej.select_available_job(spark, folder).columns)
    fallback = ej.column_fallback_job(spark, folder)
    assert fallback.where(F.col("RESIDENCY_DESCRIPTION").isNotNull()).count() > 0
    with pytest.raises(MissingColumnsError, match="registration_code"):
        rj.net_fee_report_job(spark, folder)


def test_components_of_a_long_chain_and_of_random_edges(spark):
    chain = [1, *range(200, 1, -1)]
    random.seed(5)
    edges = [*zip(chain, chain[1:]), *((1000 + random.randrange(90), 1000 + random.randrange(90)) for _ in range(50)), (None, 3)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges[:-1]:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    assert found == {x: root(x) for x in parent}
