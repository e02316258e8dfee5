"""DuckDB statements of what is returned by the records- and CRM-extract jobs."""

from admitledger.plans.report_sql import (
    PRE_SESSIONAL_LIST,
    SUMMER_LIST,
    academic_year_short_sql,
    academic_year_sql,
    blank_sql,
    placeholder_sql,
)

SELECT_AVAILABLE_SQL = """
SELECT agency_code, agency_name, id, application_date, entry_term, domicile_desc,
       residence_description, levl_code, faculty_name, program, program_description, oncampus,
       latest_decision, apdc_desc2, decision_date, ests_code, ests_desc, last_institution_code,
       resd_desc, registration_code
FROM applications
"""

SELECT_REQUIRED_SQL = """
SELECT banner_id, agent_code_agency_assisting_application, agency_assisting_application,
       agent_code_post_app, post_app_agent
FROM agent_links
"""

COERCE_STRING_SQL = """
SELECT source_file, CAST(source_row AS VARCHAR) AS source_row, CAST(id AS VARCHAR) AS id,
       CAST(program AS VARCHAR) AS program,
       strftime(application_date, '%Y-%m-%d %H:%M:%S') AS application_date
FROM applications
"""

RENAME_KEEP_TARGET_SQL = """
SELECT source_file, source_row, resd_desc, program_description AS PROGRAMME_DESCRIPTION,
       apdc_desc2 AS DECISION_DESCRIPTION, levl_code AS LEVEL
FROM applications
"""

RENAME_COALESCE_SQL = f"""
SELECT source_file, source_row,
       CASE WHEN {blank_sql('resd_desc')} THEN residence_description ELSE resd_desc END
           AS RESIDENCY_DESCRIPTION,
       CASE WHEN program IS NULL THEN program_description ELSE CAST(program AS VARCHAR) END
           AS PROGRAMME_NAME,
       levl_code AS LEVEL
FROM applications
"""

COLUMN_FALLBACK_SQL = """
SELECT source_file, source_row, domicile_desc AS COUNTRY_OF_DOMICILE,
       resd_desc AS RESIDENCY_DESCRIPTION, levl_code AS LEVEL
FROM applications
"""

ARRANGE_COLUMNS_SQL = """
SELECT agency_code, agency_name, id, request_id, source_file, source_row
FROM applications
"""

ACADEMIC_YEAR_SQL = f"""
SELECT source_file, source_row, application_date,
       {academic_year_sql('application_date')} AS academic_year
FROM applications
"""

ACADEMIC_YEAR_SHORT_SQL = f"""
SELECT source_file, source_row, application_date,
       {academic_year_short_sql('application_date')} AS academic_year_short
FROM applications
"""

PROGRAMME_FLAGS_SQL = f"""
SELECT source_file, source_row, program,
       CASE WHEN program IN ({PRE_SESSIONAL_LIST}) THEN 'Y' ELSE 'N' END AS PRES_SESSIONAL_COURSE,
       CASE WHEN program IN ({SUMMER_LIST}) THEN 'Y' ELSE 'N' END AS SUMMER_SCHOOL
FROM applications
"""

PATHWAY_LABEL_SQL = """
SELECT source_file, source_row, oncampus,
       CASE WHEN oncampus = 'Y' THEN 'CEG' ELSE '' END AS PATHWAY
FROM applications
"""

RECODE_LEVEL_SQL = """
SELECT source_file, source_row, levl_code,
       CASE levl_code WHEN 'PC' THEN 'PGT' WHEN 'PR' THEN 'PGR' ELSE levl_code END AS LEVEL
FROM applications
"""

IS_BLANK_SQL = f"""
SELECT source_file, source_row, {blank_sql('agency_code')} AS code_blank,
       {blank_sql('agency_name')} AS name_blank
FROM applications
"""

FILL_PLACEHOLDER_SQL = f"""
SELECT source_file, source_row, {placeholder_sql('agency_code')} AS agency_code,
       {placeholder_sql('agency_name')} AS agency_name,
       {placeholder_sql('residence_description')} AS residence_description,
       {placeholder_sql('resd_desc')} AS resd_desc
FROM applications
"""

FILTER_COHORT_SQL = """
SELECT source_file, source_row, id, application_date, registration_code
FROM applications
WHERE registration_code = 'EN'
  AND application_date >= TIMESTAMP '2023-08-01 00:00:00'
  AND application_date < TIMESTAMP '2024-08-01 00:00:00'
"""

INTAKE_FUNNEL_SQL = f"""
SELECT {academic_year_sql('application_date')} AS academic_year,
       CASE levl_code WHEN 'PC' THEN 'PGT' WHEN 'PR' THEN 'PGR' ELSE levl_code END AS level,
       latest_decision AS decision,
       count(*) AS applications,
       count(*) FILTER (WHERE registration_code = 'EN') AS enrolled
FROM applications
GROUP BY ALL
"""

NARROW_TYPES_SQL = """
WITH cols AS (
    SELECT 'request_id' AS column_name, CAST(request_id AS VARCHAR) AS v FROM applications
    UNION ALL SELECT 'source_file', source_file FROM applications
    UNION ALL SELECT 'source_row', CAST(source_row AS VARCHAR) FROM applications
    UNION ALL SELECT 'agency_code', agency_code FROM applications
    UNION ALL SELECT 'agency_name', agency_name FROM applications
    UNION ALL SELECT 'id', CAST(id AS VARCHAR) FROM applications
    UNION ALL SELECT 'application_date', CAST(application_date AS VARCHAR) FROM applications
    UNION ALL SELECT 'entry_term', entry_term FROM applications
    UNION ALL SELECT 'domicile_desc', domicile_desc FROM applications
    UNION ALL SELECT 'residence_description', residence_description FROM applications
    UNION ALL SELECT 'levl_code', levl_code FROM applications
    UNION ALL SELECT 'faculty_name', faculty_name FROM applications
    UNION ALL SELECT 'program', CAST(program AS VARCHAR) FROM applications
    UNION ALL SELECT 'program_description', program_description FROM applications
    UNION ALL SELECT 'oncampus', oncampus FROM applications
    UNION ALL SELECT 'latest_decision', latest_decision FROM applications
    UNION ALL SELECT 'apdc_desc2', apdc_desc2 FROM applications
    UNION ALL SELECT 'decision_date', CAST(decision_date AS VARCHAR) FROM applications
    UNION ALL SELECT 'ests_code', ests_code FROM applications
    UNION ALL SELECT 'ests_desc', ests_desc FROM applications
    UNION ALL SELECT 'last_institution_code', last_institution_code FROM applications
    UNION ALL SELECT 'resd_desc', resd_desc FROM applications
    UNION ALL SELECT 'registration_code', registration_code FROM applications
),
counts AS (
    SELECT column_name, count(*) AS rows, count(DISTINCT v) AS distinct_values
    FROM cols GROUP BY column_name
),
ints AS (
    SELECT 'source_row' AS column_name, min(source_row) AS lo, max(source_row) AS hi FROM applications
    UNION ALL SELECT 'id', min(id), max(id) FROM applications
    UNION ALL SELECT 'program', min(program), max(program) FROM applications
)
SELECT c.column_name, c.rows, c.distinct_values,
       CASE WHEN c.column_name IN ('application_date', 'decision_date') THEN 'timestamp_ntz'
            WHEN i.column_name IS NOT NULL THEN
                CASE WHEN i.lo IS NULL THEN 'tinyint'
                     WHEN i.lo > -128 AND i.hi < 127 THEN 'tinyint'
                     WHEN i.lo > -32768 AND i.hi < 32767 THEN 'smallint'
                     WHEN i.lo > -2147483648 AND i.hi < 2147483647 THEN 'int'
                     ELSE 'bigint' END
            WHEN c.rows > 0 AND c.distinct_values / c.rows < 0.5 THEN 'category'
            ELSE 'string' END AS target_type
FROM counts c LEFT JOIN ints i ON c.column_name = i.column_name
"""

RENAME_COLUMNS_SQL = """
SELECT request_id, source_file, source_row, agency_code, agency_name, id,
       application_date AS APPLICATION_DATE, entry_term AS ENTRY_TERM,
       domicile_desc AS COUNTRY_OF_DOMICILE, residence_description AS RESIDENCY_DESCRIPTION,
       levl_code AS LEVEL, faculty_name AS FACULTY, program AS PROGRAMME_NAME,
       program_description AS PROGRAMME_DESCRIPTION, oncampus AS MODE,
       latest_decision AS DECISION, apdc_desc2 AS DECISION_DESCRIPTION,
       decision_date AS DECISION_DATE, ests_code AS ESTS_CODE, ests_desc AS ESTS_DESC,
       last_institution_code AS LAST_INSTITUTION_CODE, resd_desc, registration_code
FROM applications
"""
