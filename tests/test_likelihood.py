"""Enrolment likelihood: scores every open application and holds up on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from admitledger.plans import likelihood_jobs as lk
from admitledger.sources.extracts import read_extracts


def test_scores_open_applications(spark, sf001):
    apps, agents, _ = read_extracts(spark, sf001)
    scored = lk.enrolment_likelihood(apps, agents)
    code = F.upper(F.trim("registration_code"))
    open_rows = apps.where(code.isNull() | ~code.isin("EN", "WD")).count()
    assert scored.count() == open_rows
    assert scored.where("enrol_probability < 0 OR enrol_probability > 1 "
                        "OR enrol_probability IS NULL").count() == 0


def test_learns_a_planted_signal(spark, sf001):
    """Outcomes made up for the test: campus applicants enrol nine times in ten, others one time in ten."""
    apps, agents, _ = read_extracts(spark, sf001)
    dice = F.pmod(F.xxhash64("source_file", "source_row"), F.lit(10))
    campus = F.pmod(F.xxhash64("source_row"), F.lit(2)) == 0
    apps = apps.withColumn("oncampus", F.when(campus, "Y").otherwise("N")).withColumn(
        "registration_code", F.when(campus == (dice > 0), "EN").otherwise("WD"))
    rows = lk.application_features(apps, agents)
    held = F.pmod(F.xxhash64("source_row", "source_file"), F.lit(5)) == 0
    model = lk.fit_likelihood(rows.where(~held))
    scored = lk.score(model, rows.where(held)).select("registration_code", "enrol_probability").collect()

    def loss(chance):
        return -sum(math.log(chance(r) if r[0] == "EN" else 1 - chance(r)) for r in scored) / len(scored)

    rate = sum(r[0] == "EN" for r in scored) / len(scored)
    assert loss(lambda r: r[1]) < 0.75 * loss(lambda r: rate)
