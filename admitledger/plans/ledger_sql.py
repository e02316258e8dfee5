"""DuckDB statements of what is returned by the ledger jobs."""

FILTER_ENROLLED_FEES_SQL = "SELECT * FROM fee_lines WHERE enrolment_status = 'EN'"

FILTER_DEDUCTION_LINES_SQL = """
SELECT source_file, source_row, student_id, transaction_type, sponsor_code, enrolment_status,
       original_transaction_value, fee_type_t, sponsor_code_t
FROM fee_lines
WHERE transaction_type = 'T' AND sponsor_code = 'DET' AND enrolment_status = 'EN'
"""

DUPLICATE_FEE_LINES_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY request_id, source_file, source_row, student_id,
                                          transaction_type, sponsor_code, enrolment_status,
                                          original_transaction_value, fee_type_t, sponsor_code_t,
                                          programme, study_level_t, transaction_date, extracted_at)
               AS copies
    FROM fee_lines
)
SELECT DISTINCT source_file, source_row, student_id, copies,
       CAST((copies - 1) * original_transaction_value AS DECIMAL(28,2)) AS extra_value
FROM counted WHERE copies >= 2
"""

ORPHAN_FEE_STUDENTS_SQL = """
SELECT student_id, count(*) AS lines,
       CAST(coalesce(sum(original_transaction_value), 0) AS DECIMAL(28,2)) AS balance
FROM fee_lines f
WHERE student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM applications a WHERE a.id = f.student_id)
GROUP BY student_id
"""

LATE_LEDGER_LINES_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) AS total_lines,
       count(*) FILTER (WHERE extracted_at > transaction_date + INTERVAL 30 DAY) AS late_lines,
       max(CAST(floor((epoch_us(extracted_at) - epoch_us(transaction_date))
                      / 86400000000) AS BIGINT)) AS max_delay_days
FROM fee_lines
GROUP BY 1
"""

SUBMISSION_INPUTS_CHECK_SQL = """
SELECT r.request_id,
       (SELECT count(*) FROM applications a WHERE a.source_file = r.banner_file) AS banner_rows,
       (SELECT count(*) FROM agent_links g WHERE g.source_file = r.dynamics_file) AS dynamics_rows,
       (SELECT count(*) FROM fee_lines f WHERE f.source_file = r.fee04_file) AS fee04_rows,
       (SELECT count(*) FROM uploads u WHERE u.request_id = r.request_id) AS uploads,
       r.fee04_file IS NULL AS fee04_missing,
       (SELECT count(*) FROM applications a WHERE a.source_file = r.banner_file) > 0
           OR (SELECT count(*) FROM uploads u WHERE u.request_id = r.request_id) = 3 AS ready
FROM report_requests r
"""
