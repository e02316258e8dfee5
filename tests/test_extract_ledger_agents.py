"""Extract, ledger and agent jobs against independent DuckDB statements."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root, duck

from admitledger.plans import agent_jobs as aj
from admitledger.plans import agent_sql as asq
from admitledger.plans import extract_jobs as ej
from admitledger.plans import extract_sql as es
from admitledger.plans import ledger_jobs as lj
from admitledger.plans import ledger_sql as ls
from admitledger.plans import report_sql as rs

CASES = [
    ("select_available", ej.select_available_job, es.SELECT_AVAILABLE_SQL),
    ("select_required", ej.select_required_job, es.SELECT_REQUIRED_SQL),
    ("coerce_string", ej.coerce_string_job, es.COERCE_STRING_SQL),
    ("rename_keep_target", ej.rename_keep_target_job, es.RENAME_KEEP_TARGET_SQL),
    ("rename_coalesce", ej.rename_coalesce_job, es.RENAME_COALESCE_SQL),
    ("column_fallback", ej.column_fallback_job, es.COLUMN_FALLBACK_SQL),
    ("arrange_columns", ej.arrange_columns_job, es.ARRANGE_COLUMNS_SQL),
    ("narrow_types", ej.narrow_types_job, es.NARROW_TYPES_SQL),
    ("academic_year", ej.academic_year_job, es.ACADEMIC_YEAR_SQL),
    ("academic_year_short", ej.academic_year_short_job, es.ACADEMIC_YEAR_SHORT_SQL),
    ("programme_flags", ej.programme_flags_job, es.PROGRAMME_FLAGS_SQL),
    ("pathway_label", ej.pathway_label_job, es.PATHWAY_LABEL_SQL),
    ("recode_level", ej.recode_level_job, es.RECODE_LEVEL_SQL),
    ("is_blank", ej.is_blank_job, es.IS_BLANK_SQL),
    ("fill_placeholder", ej.fill_placeholder_job, es.FILL_PLACEHOLDER_SQL),
    ("filter_cohort", ej.filter_cohort_job, es.FILTER_COHORT_SQL),
    ("intake_funnel", ej.intake_funnel_job, es.INTAKE_FUNNEL_SQL),
    ("filter_enrolled_fees", lj.filter_enrolled_fees_job, ls.FILTER_ENROLLED_FEES_SQL),
    ("filter_deduction_lines", lj.filter_deduction_lines_job, ls.FILTER_DEDUCTION_LINES_SQL),
    ("fee_tuition", lj.fee_tuition_job, rs.FEE_TUITION_SQL),
    ("fee_scholarship", lj.fee_scholarship_job, rs.FEE_SCHOLARSHIP_SQL),
    ("fee_presessional", lj.fee_presessional_job, rs.FEE_PRESESSIONAL_SQL),
    ("commissionable_floored", lj.commissionable_floored_job, rs.COMMISSIONABLE_FLOORED_SQL),
    ("commissionable_signed", lj.commissionable_signed_job, rs.COMMISSIONABLE_SIGNED_SQL),
    ("fee_metrics", lj.fee_metrics_job, rs.FEE_METRICS_SQL),
    ("fee_net_amount", lj.fee_net_amount_job, rs.FEE_NET_AMOUNT_SQL),
    ("duplicate_fee_lines", lj.duplicate_fee_lines_job, ls.DUPLICATE_FEE_LINES_SQL),
    ("orphan_fee_students", lj.orphan_fee_students_job, ls.ORPHAN_FEE_STUDENTS_SQL),
    ("late_ledger_lines", lj.late_ledger_lines_job, ls.LATE_LEDGER_LINES_SQL),
    ("submission_inputs_check", lj.submission_inputs_check_job, ls.SUBMISSION_INPUTS_CHECK_SQL),
    ("agent_conflicts", aj.agent_conflicts_job, asq.AGENT_CONFLICTS_SQL),
    ("banner_crm_agent_mismatch", aj.banner_crm_agent_mismatch_job,
     asq.BANNER_CRM_AGENT_MISMATCH_SQL),
    ("agent_code_aliases", aj.agent_code_aliases_job, asq.AGENT_CODE_ALIASES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, name, job, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_distinct_students_within_five_percent(spark, sf001):
    est = {r["academic_year"]: r["students_estimate"]
           for r in ej.distinct_students_approx_job(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CASE WHEN application_date IS NULL THEN NULL ELSE "
        "printf('%d-%02d', year(application_date) - CASE WHEN month(application_date) < 8 "
        "THEN 1 ELSE 0 END, (year(application_date) - CASE WHEN month(application_date) < 8 "
        "THEN 1 ELSE 0 END + 1) % 100) END, count(DISTINCT id) FROM applications GROUP BY 1"
    ).fetchall())
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n, (year, est[year], n)


def test_tuition_quantiles_rank_within_one_percent(spark, sf001):
    import math
    rows = lj.tuition_quantiles_approx_job(spark, sf001).collect()
    values = sorted(v for (v,) in duck(sf001).execute(
        "WITH " + rs.FEE_METRICS_CTE + " SELECT Tuition_Fees FROM metrics "
        "WHERE Tuition_Fees IS NOT NULL").fetchall())
    n = len(values)
    assert len(rows) == 5
    for r in rows:
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["tuition"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_select_required_names_all_missing(spark, sf001):
    from admitledger.operators.conform import MissingColumnsError, select_required
    df = spark.read.parquet(f"{sf001}/agent_links.parquet").drop("post_app_agent", "banner_id")
    with pytest.raises(MissingColumnsError) as err:
        select_required(df, ej.REQUIRED_AGENT_COLUMNS)
    assert "banner_id" in str(err.value) and "post_app_agent" in str(err.value)
