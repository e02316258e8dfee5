"""Reference statements of the arrears, accrual and code recovery jobs."""

from admitledger.plans.report_sql import ENROLMENT_REPORT_SQL

FEE_ARREARS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fee_lines
               WHERE student_id IS NOT NULL AND original_transaction_value IS NOT NULL),
credits AS (SELECT student_id, -sum(original_transaction_value) AS credit FROM lines
            WHERE original_transaction_value < 0 GROUP BY 1),
charges AS (SELECT *, original_transaction_value AS charge, sum(original_transaction_value) OVER (
                PARTITION BY student_id ORDER BY transaction_date NULLS FIRST, source_file, source_row
                ROWS UNBOUNDED PRECEDING) AS charged
            FROM lines WHERE original_transaction_value > 0)
SELECT source_file, source_row, student_id, transaction_date, fee_type_t, charge,
       least(charge, charged - coalesce(credit, 0)) AS unpaid
FROM charges LEFT JOIN credits USING (student_id) WHERE charged > coalesce(credit, 0)
"""

COMMISSION_ACCRUALS_SQL = f"""
WITH report AS ({ENROLMENT_REPORT_SQL}),
lines AS (SELECT student_id, date_trunc('month', extracted_at)::DATE AS month, original_transaction_value AS v,
                 sponsor_code = 'SELF' AND sponsor_code_t = 'Self' AS own,
                 sponsor_code = 'DET' AND sponsor_code_t = 'Tuition Fee Reduction' AS reduced
          FROM fee_lines WHERE enrolment_status = 'EN' AND fee_type_t = 'Tuition Fees'),
months AS (SELECT DISTINCT student_id, month FROM lines),
amounts AS (SELECT m.student_id, m.month, greatest(coalesce(max(v) FILTER (own), 0)
                   - coalesce(abs(max(v) FILTER (reduced)), 0), 0) AS amount
            FROM months m JOIN lines l ON l.student_id = m.student_id AND l.month <= m.month GROUP BY ALL),
changes AS (SELECT *, amount - lag(amount, 1, 0) OVER (PARTITION BY student_id ORDER BY month) AS change FROM amounts),
moved AS (SELECT AGENT_CODE, month, count(*) AS students_changed, sum(change) AS movement
          FROM (SELECT DISTINCT AGENT_CODE, APPLICANT_NO FROM report) JOIN changes ON student_id = APPLICANT_NO
          WHERE change <> 0 GROUP BY ALL)
SELECT *, sum(movement) OVER (PARTITION BY AGENT_CODE ORDER BY month) AS balance FROM moved
"""

AGENT_CODE_RECOVERY_SQL = rf"""
WITH report AS ({ENROLMENT_REPORT_SQL}),
named AS (SELECT agency_code AS code, agency_name AS name FROM (SELECT DISTINCT * FROM applications)
          UNION ALL
          SELECT agent_code_agency_assisting_application, agency_assisting_application
          FROM (SELECT DISTINCT * FROM agent_links)),
counted AS (SELECT lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS agency, upper(trim(code)) AS code, count(*) AS n
            FROM named WHERE trim(code) NOT IN ('', '--') AND trim(name) NOT IN ('', '--') GROUP BY ALL),
best AS (SELECT *, count(*) OVER (PARTITION BY agency) - 1 AS others FROM counted
         QUALIFY row_number() OVER (PARTITION BY agency ORDER BY n DESC, code) = 1)
SELECT source_file, source_row, APPLICANT_NO, AGENT_NAME, COMMISSIONABLE_AMOUNT, code AS recovered_code,
       coalesce(n, 0) AS evidence_rows, coalesce(others, 0) AS other_codes
FROM report LEFT JOIN best ON agency = lower(regexp_replace(trim(AGENT_NAME), '\s+', ' ', 'g'))
WHERE AGENT_CODE = '--' AND AGENT_NAME <> '--'
"""

HOLDING_RECEIPT_MATCHES_SQL = f"""
WITH arrears AS ({FEE_ARREARS_SQL}),
receipts AS (SELECT DISTINCT source_file, source_row, transaction_date, -original_transaction_value AS amount
             FROM fee_lines WHERE student_id = 999999999 AND original_transaction_value < 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY amount) AS same_amount FROM receipts),
owing AS (SELECT unpaid, count(DISTINCT student_id) AS n, min(student_id) AS student FROM arrears
          WHERE student_id <> 999999999 GROUP BY 1)
SELECT source_file, source_row, transaction_date, amount, coalesce(n, 0) AS candidate_students, same_amount,
       CASE WHEN n = 1 AND same_amount = 1 THEN student END AS student_id
FROM counted LEFT JOIN owing ON unpaid = amount
"""
