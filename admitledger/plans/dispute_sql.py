"""Reference statements of the dispute jobs."""

from admitledger.plans.report_sql import ENROLMENT_REPORT_SQL

AGENT_AT_DECISION_SQL = f"""
WITH report AS ({ENROLMENT_REPORT_SQL}),
shown AS (SELECT banner_id, modified_on, agent_code_agency_assisting_application AS code FROM agent_links
          QUALIFY row_number() OVER (PARTITION BY banner_id, modified_on ORDER BY source_file, source_row) = 1)
SELECT r.source_file, r.source_row, r.APPLICANT_NO AS id, r.DECISION_DATE AS decision_date,
       s.code AS agent_at_decision, s.modified_on AS agent_since, r.AGENT_CODE AS credited_code,
       coalesce(trim(s.code) NOT IN ('', '--') AND r.AGENT_CODE <> '--'
                AND lower(trim(s.code)) <> lower(trim(r.AGENT_CODE)), false) AS other_agent
FROM report r ASOF LEFT JOIN shown s ON r.APPLICANT_NO = s.banner_id AND r.DECISION_DATE >= s.modified_on
"""

_CLOSED = ENROLMENT_REPORT_SQL
for _table, _test in (("applications", "application_date IS NULL OR application_date < TIMESTAMP '2025-01-01'"),
                      ("agent_links", "modified_on < TIMESTAMP '2025-01-01'"),
                      ("fee_lines", "extracted_at < TIMESTAMP '2025-01-01'")):
    _CLOSED = _CLOSED.replace(f"FROM {_table}", f"FROM (SELECT * FROM {_table} WHERE {_test})")

REPORT_CHANGES_SQL = f"""
WITH now AS (SELECT DISTINCT * FROM ({ENROLMENT_REPORT_SQL})), before AS (SELECT DISTINCT * FROM ({_CLOSED})),
pairs AS (
    SELECT n.source_file, n.source_row, n.APPLICANT_NO, b.source_file IS NULL AS added, unnest([
        {', '.join(f"{{'c': '{c}', 'old': b.{c}::VARCHAR, 'new': n.{c}::VARCHAR}}" for c in (
            'AGENT_CODE', 'AGENT_NAME', 'AGENT_CODE_POST_APP', 'POST_APP_AGENT', 'TUITION_FEE', 'SCHOLARSHIP',
            'COMMISSIONABLE_AMOUNT', 'PRES_SESSIONAL_FEE'))}]) AS p
    FROM now n LEFT JOIN before b USING (source_file, source_row))
SELECT source_file, source_row, APPLICANT_NO, added, p.c AS column_name, p.old AS old_value, p.new AS new_value
FROM pairs WHERE p.old IS DISTINCT FROM p.new
"""
