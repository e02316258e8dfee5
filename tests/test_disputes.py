"""Agents at decision, report changes, agency names, intake figures and holding receipts."""

from __future__ import annotations

import itertools
import random

import pytest
from conftest import assert_same_rows, duck, spark_rows
from pyspark.sql import functions as F

from admitledger.plans import agency_names, dispute_jobs, dispute_sql, intake_jobs, settlement_jobs, settlement_sql
from admitledger.sources.extracts import read_extracts, read_table

JOBS = {
    "agent at decision": (dispute_jobs.agent_at_decision_job, dispute_sql.AGENT_AT_DECISION_SQL),
    "report changes": (dispute_jobs.report_changes_job, dispute_sql.REPORT_CHANGES_SQL),
    "agency names": (agency_names.agency_name_variants_job, agency_names.AGENCY_NAME_VARIANTS_SQL),
    "intake totals": (intake_jobs.intake_totals_job, intake_jobs.INTAKE_TOTALS_SQL),
    "holding receipts": (settlement_jobs.holding_receipt_matches_job, settlement_sql.HOLDING_RECEIPT_MATCHES_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_statement(spark, sf001, odd_dir, name):
    job, sql = JOBS[name]
    assert job(spark, sf001).count() > 0
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_latest_before_with_one_busy_key(spark):
    """Most rows on one key, spread over parts, against a search of the whole history; rows are made up."""
    random.seed(1)
    history = [(random.choice([7, 7, 7, 7, 1, 2]), t) for t in random.sample(range(5000), 900)] + [(None, 3), (7, None)]
    asks = [(i, random.choice([7, 7, 7, 1, 3, None]), random.choice([None, *range(-5, 5000, 7)])) for i in range(900)]
    past = spark.createDataFrame(history, "k int, t int").withColumn("fields", F.struct(F.col("t").alias("since")))
    rows = spark.createDataFrame(asks + asks[:50], "part int, k int, t int")
    found = dispute_jobs.latest_before(rows, past, "k", "t").collect()
    assert len(found) == 950
    for r in found:
        earlier = [t for k, t in history if None not in (k, t, r.t) and k == r.k and t <= r.t]
        assert (r.fields and r.fields.since) == (max(earlier) if earlier else None), r


def test_changes_turn_the_earlier_report_into_the_current_one(spark, sf001):
    extracts = read_extracts(spark, sf001)
    changes = dispute_jobs.report_changes(*extracts)
    added = {(r[0], r[1]) for r in changes.where("added").select("source_file", "source_row").collect()}
    apps = {(r[0], r[1]) for r in extracts[0].where(F.col("application_date") >= F.lit(dispute_jobs.CLOSE)).select(
        "source_file", "source_row").collect()}
    assert added == apps and changes.where("NOT added").count() > 0


def test_similar_names_are_all_found(spark):
    """All short words over three letters, and longer ones with edits, against a comparison of all pairs."""
    random.seed(2)
    words = {"".join(w) for n in range(1, 5) for w in itertools.product("ab ", repeat=n)}
    for _ in range(40):
        word = "".join(random.choices("abcé日", k=random.randint(5, 30)))
        words.add(word)
        for _ in range(3):
            letters = list(word)
            for _ in range(random.randint(1, 3)):
                at = random.randrange(len(letters))
                letters[at:at + random.randint(0, 1)] = random.choice(["", "x", "yz"[:1]])
            words.add("".join(letters) or "q")
    names = spark.createDataFrame([(w,) for w in words], "name string")
    near = names.alias("a").join(names.alias("b"), F.expr("a.name < b.name AND levenshtein(a.name, b.name) <= 2")).selectExpr(
        "a.name AS name_a", "b.name AS name_b", "levenshtein(a.name, b.name) AS edits")
    assert spark_rows(agency_names.similar_names(names)) == spark_rows(near)


def test_applicants_of_any_period(spark, odd_dir, tmp_path):
    apps = read_table(spark, odd_dir, "applications")
    table = str(tmp_path / "months")
    late = F.col("application_date") >= "2024-01-01"
    intake_jobs.add_applicant_months(apps.where(~late), table)
    intake_jobs.add_applicant_months(apps.where(late), table)
    intake_jobs.add_applicant_months(apps.where(late), table)  # adding the same rows again changes nothing
    found = {(r[0], r[1]): r[2] for r in intake_jobs.applicants_by_period(spark.read.parquet(table)).collect()}
    exact = duck(odd_dir).execute("""
        WITH months AS (SELECT DISTINCT date_trunc('month', application_date)::DATE AS m FROM applications WHERE application_date IS NOT NULL)
        SELECT a.m, b.m, (SELECT count(DISTINCT id) FROM applications WHERE date_trunc('month', application_date) BETWEEN a.m AND b.m)
        FROM months a JOIN months b ON a.m <= b.m""").fetchall()
    assert len(found) == len(exact)
    assert all(abs(found[a, b] - n) <= 0.05 * n for a, b, n in exact)
