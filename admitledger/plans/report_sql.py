"""DuckDB statements of what the report queries return, used to test the Spark jobs.

Each statement reads the extract tables as views named ``applications``,
``agent_links`` and ``fee_lines`` and states what its query returns, written
independently of the DataFrame code.
"""

# White space trimmed from text: Unicode white space plus the ASCII separators.
_WS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def trimmed_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


def placeholder_sql(expr: str) -> str:
    t = trimmed_sql(expr)
    return f"(CASE WHEN ({expr}) IS NULL OR {t} IN ('', '--') THEN '--' ELSE {t} END)"


def blank_sql(expr: str) -> str:
    return f"(({expr}) IS NULL OR {trimmed_sql(expr)} IN ('', '--'))"


def _year(expr: str, start: int = 8) -> str:
    return f"(year({expr}) - CASE WHEN month({expr}) < {start} THEN 1 ELSE 0 END)"


def academic_year_sql(expr: str) -> str:
    y = _year(expr)
    return f"(CASE WHEN {expr} IS NOT NULL THEN printf('%d-%02d', {y}, ({y} + 1) % 100) END)"


def academic_year_short_sql(expr: str) -> str:
    y = _year(expr, 7)
    return (f"(CASE WHEN {expr} IS NOT NULL THEN "
            f"printf('%02d-%02d', {y} % 100, ({y} + 1) % 100) END)")


PRE_SESSIONAL_LIST = "4287, 4291, 8332, 8383, 8384, 8454, 8802, 8809, 8810, 8811"
SUMMER_LIST = "9541, 9544, 9546, 9547"

AGENTS_FIRST_CTE = """
agents_first AS (
    SELECT banner_id, agent_code_agency_assisting_application, agency_assisting_application,
           agent_code_post_app, post_app_agent, source_file, source_row
    FROM (SELECT *, row_number() OVER (PARTITION BY banner_id
                                       ORDER BY source_file, source_row) AS rn
          FROM agent_links)
    WHERE rn = 1
)"""

FEE_PARTS_CTE = f"""
fee_parts AS (
    SELECT student_id,
           max(CASE WHEN fee_type_t = 'Tuition Fees' AND sponsor_code = 'SELF'
                     AND sponsor_code_t = 'Self' THEN original_transaction_value END) AS t,
           max(CASE WHEN fee_type_t = 'Tuition Fees' AND sponsor_code = 'DET'
                     AND sponsor_code_t = 'Tuition Fee Reduction'
                    THEN original_transaction_value END) AS r,
           max(CASE WHEN programme IN ({PRE_SESSIONAL_LIST})
                     AND fee_type_t = 'Pre-Sessional Fee Deposit' AND sponsor_code = 'SELF'
                    THEN original_transaction_value END) AS dep
    FROM fee_lines
    WHERE enrolment_status = 'EN' AND student_id IS NOT NULL
    GROUP BY student_id
)"""

FEE_METRICS_CTE = FEE_PARTS_CTE + """,
metrics AS (
    SELECT student_id,
           CAST(NULLIF(coalesce(t, 0), 0) AS DECIMAL(18,2)) AS Tuition_Fees,
           CAST(NULLIF(coalesce(abs(r), 0), 0) AS DECIMAL(18,2)) AS Scholarship_Discount,
           CAST(NULLIF(greatest(coalesce(t, 0) - coalesce(abs(r), 0), 0), 0) AS DECIMAL(18,2))
               AS Commissionable_Amount,
           CAST(dep AS DECIMAL(18,2)) AS Presessional_Fee
    FROM fee_parts
)"""

FEE_METRICS_SQL = "WITH " + FEE_METRICS_CTE + "\nSELECT * FROM metrics"

_CODE = ("CASE WHEN a.agency_code IS NOT NULL AND a.agency_code <> '' THEN a.agency_code "
         "WHEN g.agent_code_agency_assisting_application IS NOT NULL "
         "AND g.agent_code_agency_assisting_application <> '' "
         "THEN g.agent_code_agency_assisting_application END")
_NAME = ("CASE WHEN a.agency_name IS NOT NULL AND a.agency_name <> '' THEN a.agency_name "
         "WHEN g.agency_assisting_application IS NOT NULL AND g.agency_assisting_application <> '' "
         "THEN g.agency_assisting_application ELSE '' END")

_REPORT_BODY = f"""
    a.source_file, a.source_row,
    {{code}} AS AGENT_CODE,
    {{source}} AS AGENT_SOURCE,
    {{name}} AS AGENT_NAME,
    a.id AS APPLICANT_NO,
    a.application_date AS APPLICATION_DATE,
    a.entry_term AS ENTRY_TERM,
    a.faculty_name AS FACULTY,
    {{programme}},
    a.oncampus AS MODE,
    a.latest_decision AS DECISION,
    a.apdc_desc2 AS DECISION_DESCRIPTION,
    a.decision_date AS DECISION_DATE,
    a.ests_code AS ESTS_CODE,
    a.ests_desc AS ESTS_DESC,
    a.last_institution_code AS LAST_INSTITUTION_CODE,
    {academic_year_sql('a.application_date')} AS APPLICATION_YEAR,
    CASE WHEN a.program IN ({PRE_SESSIONAL_LIST}) THEN 'Y' ELSE 'N' END AS PRES_SESSIONAL_COURSE,
    CASE WHEN a.program IN ({SUMMER_LIST}) THEN 'Y' ELSE 'N' END AS SUMMER_SCHOOL,
    CASE WHEN a.oncampus = 'Y' THEN 'CEG' ELSE '' END AS PATHWAY,
    g.agent_code_post_app AS AGENT_CODE_POST_APP,
    g.post_app_agent AS POST_APP_AGENT,
    coalesce(m.Tuition_Fees, 0)::DECIMAL(18,2) AS TUITION_FEE,
    coalesce(m.Scholarship_Discount, 0)::DECIMAL(18,2) AS SCHOLARSHIP,
    coalesce(m.Commissionable_Amount, 0)::DECIMAL(18,2) AS COMMISSIONABLE_AMOUNT,
    coalesce(m.Presessional_Fee, 0)::DECIMAL(18,2) AS PRES_SESSIONAL_FEE,
    '--' AS FORENAME, '--' AS MIDDLE_NAMES, '--' AS SURNAME, '--' AS PATHWAY_1,
    '--' AS PATHWAY_2, '--' AS SCHOOL_NAME, '--' AS ENQUIRY_DETAIL,
    a.domicile_desc AS COUNTRY_OF_DOMICILE,
    {{residency}} AS RESIDENCY_DESCRIPTION,
    CASE a.levl_code WHEN 'PC' THEN 'PGT' WHEN 'PR' THEN 'PGR' ELSE a.levl_code END AS LEVEL
"""

_REPORT_FROM = """
FROM applications a
LEFT JOIN agents_first g ON a.id IS NOT DISTINCT FROM g.banner_id
LEFT JOIN metrics m ON a.id = m.student_id
"""

ENROLMENT_REPORT_SQL = "WITH " + AGENTS_FIRST_CTE + "," + FEE_METRICS_CTE + "\nSELECT " + \
    _REPORT_BODY.format(
        code=placeholder_sql(_CODE), source="'--'", name=placeholder_sql(_NAME),
        programme=("coalesce(CAST(a.program AS VARCHAR), a.program_description) "
                   "AS PROGRAMME_NAME"),
        residency=placeholder_sql("a.resd_desc")) + _REPORT_FROM

ENROLMENT_REPORT_V4_SQL = "WITH " + AGENTS_FIRST_CTE + "," + FEE_METRICS_CTE + "\nSELECT " + \
    _REPORT_BODY.format(
        code=_CODE, source="CAST(NULL AS VARCHAR)", name=_NAME,
        programme=("a.program AS PROGRAMME_NAME, a.program_description AS PROGRAMME_DESCRIPTION"),
        residency="a.residence_description") + _REPORT_FROM

FEE_TUITION_SQL = ("WITH " + FEE_PARTS_CTE +
                   "\nSELECT student_id, CAST(t AS DECIMAL(18,2)) AS tuition FROM fee_parts")
FEE_SCHOLARSHIP_SQL = ("WITH " + FEE_PARTS_CTE + "\nSELECT student_id, "
                       "CAST(coalesce(abs(r), 0) AS DECIMAL(18,2)) AS scholarship FROM fee_parts")
FEE_PRESESSIONAL_SQL = ("WITH " + FEE_PARTS_CTE +
                        "\nSELECT student_id, CAST(dep AS DECIMAL(18,2)) AS deposit FROM fee_parts")
COMMISSIONABLE_FLOORED_SQL = (
    "WITH " + FEE_PARTS_CTE + "\nSELECT student_id, "
    "CAST(greatest(coalesce(t, 0) - coalesce(abs(r), 0), 0) AS DECIMAL(18,2)) AS amount FROM fee_parts")
COMMISSIONABLE_SIGNED_SQL = (
    "WITH " + FEE_PARTS_CTE + "\nSELECT student_id, "
    "CAST(t - coalesce(abs(r), 0) AS DECIMAL(18,2)) AS amount FROM fee_parts")

FEE_NET_AMOUNT_CTE = """
net AS (
    SELECT student_id,
           CAST(max(original_transaction_value) AS DECIMAL(18,2)) AS Tuition_Fees,
           CAST(coalesce(sum(CASE WHEN original_transaction_value < 0
                                  THEN original_transaction_value END), 0) AS DECIMAL(18,2))
               AS Fees_Deductions
    FROM fee_lines
    WHERE transaction_type = 'T' AND sponsor_code = 'DET' AND enrolment_status = 'EN'
      AND student_id IS NOT NULL
    GROUP BY student_id
)"""

FEE_NET_AMOUNT_SQL = ("WITH " + FEE_NET_AMOUNT_CTE + "\nSELECT student_id, Tuition_Fees, "
                      "Fees_Deductions, CAST(Tuition_Fees + Fees_Deductions AS DECIMAL(18,2)) "
                      "AS Net_Amount FROM net")

NET_FEE_REPORT_SQL = "WITH " + AGENTS_FIRST_CTE + "," + FEE_NET_AMOUNT_CTE + f"""
SELECT a.*, {academic_year_short_sql('a.application_date')} AS Application_Year,
       g.agent_code_agency_assisting_application, g.agency_assisting_application,
       g.agent_code_post_app, g.post_app_agent,
       coalesce(n.Tuition_Fees, 0)::DECIMAL(18,2) AS Tuition_Fees,
       coalesce(n.Fees_Deductions, 0)::DECIMAL(18,2) AS Fees_Deductions,
       coalesce(n.Tuition_Fees + n.Fees_Deductions, 0)::DECIMAL(18,2) AS Net_Amount
FROM applications a
LEFT JOIN agents_first g ON a.id IS NOT DISTINCT FROM g.banner_id
LEFT JOIN net n ON a.id = n.student_id
WHERE a.registration_code = 'EN'
  AND {academic_year_short_sql('a.application_date')} = '23-24'
"""

REPORT_SUMMARY_SQL = f"""
WITH r AS ({NET_FEE_REPORT_SQL})
SELECT count(*) AS total_rows,
       CAST(min(application_date) AS DATE) AS first_application_date,
       CAST(max(application_date) AS DATE) AS last_application_date,
       count(agent_code_agency_assisting_application) AS rows_with_agent_code,
       count(*) FILTER (WHERE Tuition_Fees > 0) AS rows_with_tuition
FROM r
"""

DEDUPE_FIRST_SQL = "WITH " + AGENTS_FIRST_CTE + "\nSELECT * FROM agents_first"

JOIN_AGENTS_SQL = "WITH " + AGENTS_FIRST_CTE + """
SELECT a.source_file, a.source_row, a.id, a.agency_code, a.agency_name,
       g.agent_code_agency_assisting_application, g.agency_assisting_application,
       g.agent_code_post_app, g.post_app_agent
FROM applications a
LEFT JOIN agents_first g ON a.id IS NOT DISTINCT FROM g.banner_id
"""

RESOLVE_AGENT_SQL = "WITH " + AGENTS_FIRST_CTE + f"""
SELECT a.source_file, a.source_row, a.id, {_CODE} AS agent_code, {_NAME} AS agent_name
FROM applications a
LEFT JOIN agents_first g ON a.id IS NOT DISTINCT FROM g.banner_id
"""

AGENT_SOURCE_SQL = "WITH " + AGENTS_FIRST_CTE + """
SELECT a.source_file, a.source_row, a.id,
       CASE WHEN a.agency_code IS NOT NULL AND a.agency_code <> '' THEN 'Banner'
            WHEN g.agent_code_agency_assisting_application IS NOT NULL
             AND g.agent_code_agency_assisting_application <> '' THEN 'Dynamics' END AS agent_source
FROM applications a
LEFT JOIN agents_first g ON a.id IS NOT DISTINCT FROM g.banner_id
"""

JOIN_FEE_METRICS_SQL = "WITH " + FEE_METRICS_CTE + """
SELECT a.source_file, a.source_row, a.id, m.Tuition_Fees, m.Scholarship_Discount,
       m.Commissionable_Amount, m.Presessional_Fee
FROM applications a LEFT JOIN metrics m ON a.id = m.student_id
"""

FILL_MONEY_ZERO_SQL = "WITH " + FEE_METRICS_CTE + """
SELECT a.source_file, a.source_row, a.id,
       coalesce(m.Tuition_Fees, 0)::DECIMAL(18,2) AS Tuition_Fees,
       coalesce(m.Scholarship_Discount, 0)::DECIMAL(18,2) AS Scholarship_Discount,
       coalesce(m.Commissionable_Amount, 0)::DECIMAL(18,2) AS Commissionable_Amount,
       coalesce(m.Presessional_Fee, 0)::DECIMAL(18,2) AS Presessional_Fee
FROM applications a LEFT JOIN metrics m ON a.id = m.student_id
"""

JOIN_FEE_LINES_SQL = """
SELECT a.source_file, a.source_row, a.id, f.source_row AS line_row, f.student_id,
       f.fee_type_t, f.original_transaction_value
FROM applications a
LEFT JOIN (SELECT * FROM fee_lines WHERE enrolment_status = 'EN') f ON a.id = f.student_id
"""

STAGE_COUNTS_SQL = "WITH " + AGENTS_FIRST_CTE + "," + FEE_METRICS_CTE + """
SELECT 'applications_loaded' AS stage, (SELECT count(*) FROM applications) AS rows
UNION ALL SELECT 'agents_loaded', (SELECT count(*) FROM agent_links)
UNION ALL SELECT 'agents_deduplicated', (SELECT count(*) FROM agents_first)
UNION ALL SELECT 'fees_loaded', (SELECT count(*) FROM fee_lines)
UNION ALL SELECT 'fees_enrolled', (SELECT count(*) FROM fee_lines WHERE enrolment_status = 'EN')
UNION ALL SELECT 'fee_students', (SELECT count(*) FROM metrics)
UNION ALL SELECT 'report_rows', (SELECT count(*) FROM applications)
"""

COLUMN_COMPLETENESS_SQL = f"""
WITH r AS ({ENROLMENT_REPORT_SQL}),
cols AS (
    SELECT 'AGENT_CODE' AS column_name, AGENT_CODE AS v FROM r
    UNION ALL SELECT 'AGENT_SOURCE', AGENT_SOURCE FROM r
    UNION ALL SELECT 'AGENT_NAME', AGENT_NAME FROM r
)
SELECT column_name, true AS present, count(*) AS total,
       count(*) FILTER (WHERE {trimmed_sql('v')} <> '') AS populated,
       count(*) FILTER (WHERE NOT {blank_sql('v')}) AS non_blank,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE {trimmed_sql('v')} <> '') / count(*) END
           AS pct_populated
FROM cols GROUP BY column_name
"""

AGENT_COMMISSION_TOTALS_SQL = f"""
WITH r AS ({ENROLMENT_REPORT_SQL}),
pairs AS (
    SELECT AGENT_CODE, APPLICANT_NO, count(*) AS n, max(COMMISSIONABLE_AMOUNT) AS amount
    FROM r GROUP BY AGENT_CODE, APPLICANT_NO
)
SELECT AGENT_CODE, CAST(sum(n) AS BIGINT) AS applications, count(APPLICANT_NO) AS students,
       CAST(coalesce(sum(amount) FILTER (WHERE APPLICANT_NO IS NOT NULL), 0) AS DECIMAL(28,2))
           AS commissionable_total
FROM pairs GROUP BY AGENT_CODE
"""

REPORT_PROFILE_DIFF_SQL = "WITH " + FEE_PARTS_CTE + """,
amounts AS (
    SELECT student_id,
           greatest(coalesce(t, 0) - coalesce(abs(r), 0), 0) AS floored,
           t - coalesce(abs(r), 0) AS signed
    FROM fee_parts
),
pairs AS (
    SELECT a.source_file, a.source_row, a.id AS APPLICANT_NO,
           CAST(CASE WHEN a.id IS NULL THEN 0
                     ELSE coalesce(c.floored, 0) END AS DECIMAL(18,2)) AS current_amount,
           CAST(coalesce(m.signed, 0) AS DECIMAL(18,2)) AS modular_amount
    FROM applications a
    LEFT JOIN amounts c ON a.id = c.student_id
    LEFT JOIN amounts m ON coalesce(a.id, 0) = m.student_id
)
SELECT * FROM pairs WHERE current_amount <> modular_amount
"""
