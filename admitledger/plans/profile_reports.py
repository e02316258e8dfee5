"""Two further report profiles: one enrolled cohort, and one row per application and fee line.

* Cohort: applications registered 'EN' in one 'YYYY-YY' year (August start),
  with agent provenance ('Banner' or 'Dynamics'), signed commissionable
  amounts and the level code recoded in place.  Missing required columns stop
  the job before it runs.  Student numbers read null as 0 in all three
  extracts, so such applications meet the agent row and ledger student 0.
* Lines: every application with its deduplicated CRM agent and each of its
  student's enrolled ledger lines; both systems' agent code and name are kept
  side by side.  Null student numbers read as 0 for the agent join (one row
  per key), but never match ledger lines: pairing every null-number
  application with every null-number line would emit all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.functions.programmes import (
    agent_source,
    pathway_label,
    pre_sessional_flag,
    recode_level,
    resolve_agent_code,
    resolve_agent_name,
    summer_school_flag,
)
from admitledger.functions.calendar import academic_year
from admitledger.operators.conform import require_columns
from admitledger.operators.fees import fee_metrics_signed
from admitledger.operators.relational import (
    dedupe_agents,
    dedupe_first,
    fill_money_zero,
    filter_cohort,
    filter_enrolled_fees,
    join_agents,
    join_fee_lines,
    join_fee_metrics,
    with_split,
    zero_as_null,
)
from admitledger.rules import AGENT_FIELDS, MONEY_COLUMNS
from admitledger.sources.extracts import read_extracts

COHORT_APPLICATION_COLUMNS = (
    "agency_code", "agency_name", "id", "application_date", "entry_term", "domicile_desc",
    "residence_description", "levl_code", "faculty_name", "program", "program_description",
    "oncampus", "latest_decision", "apdc_desc2", "registration_code",
)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def build_enrolment_report_cohort(apps: DataFrame, agents: DataFrame, fees: DataFrame,
                                  cohort: str = "2023-24") -> DataFrame:
    require_columns(apps, COHORT_APPLICATION_COLUMNS, "applications")
    require_columns(agents, ("banner_id", *AGENT_FIELDS), "agent_links")
    chosen = apps.select("source_file", "source_row", *COHORT_APPLICATION_COLUMNS)
    chosen = filter_cohort(chosen, cohort).withColumn("id", zero_as_null("id"))
    derived = chosen.withColumns({
        "Application_Year": academic_year("application_date"),
        "PresessionalCourse": pre_sessional_flag("program"),
        "Summer_School": summer_school_flag("program"),
        "Pathway": pathway_label("oncampus"),
    })
    first = dedupe_agents(agents.withColumn("banner_id", zero_as_null("banner_id")))
    joined = join_agents(with_split(derived, "id"), first)
    metrics = fee_metrics_signed(fees.withColumn("student_id", _zero("student_id"))).withColumn(
        "student_id", zero_as_null("student_id"))
    joined = fill_money_zero(join_fee_metrics(joined, metrics, match_null_keys=True), MONEY_COLUMNS)
    crm = "agent_code_agency_assisting_application"
    return joined.select(
        "source_file", "source_row",
        resolve_agent_code("agency_code", crm).alias("Agent_Code"),
        agent_source("agency_code", crm).alias("Agent_Source"),
        resolve_agent_name("agency_name", "agency_assisting_application").alias("Agent_Name"),
        _zero("id").alias("Student_ID"), "application_date", "entry_term", "domicile_desc",
        "residence_description", recode_level("levl_code").alias("levl_code"), "faculty_name",
        "program", "program_description", "oncampus", "latest_decision", "apdc_desc2",
        "registration_code", "Application_Year", "PresessionalCourse", "Summer_School",
        "Pathway", "agent_code_post_app", "post_app_agent", *MONEY_COLUMNS)


#: Columns of the line report and the extract columns they come from; absent ones are left out.
LINE_APPLICATION_COLUMNS = {
    "Agent_Code_banner": "agency_code", "Agent_Name_banner": "agency_name", "Program_Code": "program",
    "Program_Description": "program_description", "Faculty": "faculty_name", "Level_Code": "levl_code",
    "Application_Date": "application_date",
}
LINE_AGENT_COLUMNS = {
    "Agent_Code_crm": "agent_code_agency_assisting_application", "Agent_Name_crm": "agency_assisting_application",
}
LINE_FEE_COLUMNS = {
    "line_row": "source_row", "Transaction_Type": "transaction_type", "Sponsor_Code": "sponsor_code",
    "Enrolment_Status": "enrolment_status", "Original_Transaction_Value": "original_transaction_value",
}


def _present(df: DataFrame, columns: dict[str, str]) -> list[Column]:
    return [F.col(source).alias(name) for name, source in columns.items() if source in df.columns]


def build_enrolment_report_lines(apps: DataFrame, agents: DataFrame, fees: DataFrame) -> DataFrame:
    """Applications beside their CRM agent and each enrolled ledger line; columns that an extract lacks are left out.

    Without ``enrolment_status`` every ledger line counts as enrolled.
    """
    order = [c for c in ("source_file", "source_row") if c in apps.columns]
    a = apps.select(*order, zero_as_null("id"), F.col("id").alias("_id"), *_present(apps, LINE_APPLICATION_COLUMNS))
    fields = [c for c in AGENT_FIELDS if c in agents.columns]
    first = dedupe_first(agents.withColumn("banner_id", zero_as_null("banner_id")), "banner_id", fields)
    with_agent = join_agents(a, first, fields)
    named = with_agent.select(*order, _zero("id").alias("Student_ID"), "_id", *_present(a, {c: c for c in LINE_APPLICATION_COLUMNS}),
                              *_present(first, LINE_AGENT_COLUMNS))
    enrolled = filter_enrolled_fees(fees) if "enrolment_status" in fees.columns else fees
    lines = enrolled.select(F.col("student_id").alias("_sid"), *_present(fees, LINE_FEE_COLUMNS))
    return join_fee_lines(named, lines, "_id", "_sid").drop("_id", "_sid")


def enrolment_report_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_enrolment_report_cohort(*read_extracts(spark, data_dir))


def enrolment_report_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_enrolment_report_lines(*read_extracts(spark, data_dir))


COHORT_SQL = """
WITH agents_first AS (
    SELECT * FROM (
        SELECT coalesce(banner_id, 0) AS bid, agent_code_agency_assisting_application AS crm_code,
               agency_assisting_application AS crm_name, agent_code_post_app, post_app_agent,
               row_number() OVER (PARTITION BY coalesce(banner_id, 0)
                                  ORDER BY source_file, source_row) AS rn
        FROM agent_links) WHERE rn = 1
),
parts AS (
    SELECT coalesce(student_id, 0) AS sid,
           max(CASE WHEN fee_type_t = 'Tuition Fees' AND sponsor_code = 'SELF'
                     AND sponsor_code_t = 'Self' THEN original_transaction_value END) AS t,
           max(CASE WHEN fee_type_t = 'Tuition Fees' AND sponsor_code = 'DET'
                     AND sponsor_code_t = 'Tuition Fee Reduction'
                    THEN original_transaction_value END) AS r,
           max(CASE WHEN programme IN (4287, 4291, 8332, 8383, 8384, 8454, 8802, 8809, 8810, 8811)
                     AND fee_type_t = 'Pre-Sessional Fee Deposit' AND sponsor_code = 'SELF'
                    THEN original_transaction_value END) AS dep
    FROM fee_lines WHERE enrolment_status = 'EN' GROUP BY 1
)
SELECT a.source_file, a.source_row,
       CASE WHEN a.agency_code <> '' THEN a.agency_code WHEN g.crm_code <> '' THEN g.crm_code END
           AS Agent_Code,
       CASE WHEN a.agency_code <> '' THEN 'Banner' WHEN g.crm_code <> '' THEN 'Dynamics' END
           AS Agent_Source,
       coalesce(a.id, 0) AS Student_ID,
       CASE a.levl_code WHEN 'PC' THEN 'PGT' WHEN 'PR' THEN 'PGR' ELSE a.levl_code END AS levl_code,
       g.agent_code_post_app,
       coalesce(CAST(p.t AS DECIMAL(18,2)), 0) AS Tuition_Fees,
       CAST(coalesce(abs(p.r), 0) AS DECIMAL(18,2)) AS Scholarship_Discount,
       coalesce(CAST(p.t - coalesce(abs(p.r), 0) AS DECIMAL(18,2)), 0) AS Commissionable_Amount,
       coalesce(CAST(p.dep AS DECIMAL(18,2)), 0) AS Presessional_Fee
FROM applications a
LEFT JOIN agents_first g ON coalesce(a.id, 0) = g.bid
LEFT JOIN parts p ON coalesce(a.id, 0) = p.sid
WHERE a.registration_code = 'EN'
  AND a.application_date >= TIMESTAMP '2023-08-01' AND a.application_date < TIMESTAMP '2024-08-01'
"""

LINES_SQL = """
WITH agents_first AS (
    SELECT * FROM (
        SELECT coalesce(banner_id, 0) AS bid, agent_code_agency_assisting_application AS code,
               agency_assisting_application AS name,
               row_number() OVER (PARTITION BY coalesce(banner_id, 0)
                                  ORDER BY source_file, source_row) AS rn
        FROM agent_links) WHERE rn = 1
)
SELECT a.source_file, a.source_row, coalesce(a.id, 0) AS Student_ID,
       a.agency_code AS Agent_Code_banner, g.code AS Agent_Code_crm, g.name AS Agent_Name_crm,
       f.source_row AS line_row, f.Transaction_Type AS Transaction_Type,
       f.original_transaction_value AS Original_Transaction_Value
FROM applications a
LEFT JOIN agents_first g ON coalesce(a.id, 0) = g.bid
LEFT JOIN (SELECT *, transaction_type AS Transaction_Type FROM fee_lines
           WHERE enrolment_status = 'EN') f ON a.id = f.student_id
"""
