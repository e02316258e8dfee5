"""Arrears, commission accruals and recovered agent codes against reference statements."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root, duck

from admitledger.plans import settlement_jobs as sj
from admitledger.plans import settlement_sql as ss

JOBS = {
    "arrears": (sj.fee_arrears_job, ss.FEE_ARREARS_SQL),
    "accruals": (sj.commission_accruals_job, ss.COMMISSION_ACCRUALS_SQL),
    "recovery": (sj.agent_code_recovery_job, ss.AGENT_CODE_RECOVERY_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_statement(spark, sf001, name):
    job, sql = JOBS[name]
    found = job(spark, sf001)
    assert found.count() > 0
    assert_same_rows(found, duck(sf001), sql)


def test_arrears_add_up_with_odd_rows(spark):
    """A student's unpaid amounts add up to the balance; students in credit owe nothing."""
    folder = os.path.join(data_root(), "odd")
    owed = {r[0]: r[1] for r in sj.fee_arrears_job(spark, folder).groupBy("student_id").agg({"unpaid": "sum"}).collect()}
    balances = duck(folder).execute(
        "SELECT student_id, sum(original_transaction_value) b FROM (SELECT DISTINCT * FROM fee_lines) "
        "WHERE student_id IS NOT NULL GROUP BY 1 HAVING b > 0").fetchall()
    assert owed == dict(balances)
