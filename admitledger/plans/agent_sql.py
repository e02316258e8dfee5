"""DuckDB statements of what is returned by the agent audits."""

from admitledger.plans.report_sql import AGENTS_FIRST_CTE, blank_sql, trimmed_sql

AGENT_CONFLICTS_SQL = "WITH " + AGENTS_FIRST_CTE + """,
codes AS (
    SELECT banner_id, count(*) AS crm_rows,
           list_sort(list(DISTINCT agent_code_agency_assisting_application)
                     FILTER (WHERE agent_code_agency_assisting_application IS NOT NULL
                             AND agent_code_agency_assisting_application <> '')) AS codes
    FROM agent_links WHERE banner_id IS NOT NULL GROUP BY banner_id
)
SELECT c.banner_id, c.crm_rows, c.codes,
       g.agent_code_agency_assisting_application AS credited_code
FROM codes c JOIN agents_first g ON c.banner_id = g.banner_id
WHERE len(c.codes) >= 2
"""

_JOINED = "WITH " + AGENTS_FIRST_CTE + """,
joined AS (
    SELECT a.source_file, a.source_row, a.id, a.agency_code,
           g.agent_code_agency_assisting_application AS crm_code
    FROM applications a LEFT JOIN agents_first g ON a.id IS NOT DISTINCT FROM g.banner_id
)"""

BANNER_CRM_AGENT_MISMATCH_SQL = _JOINED + f"""
SELECT source_file, source_row, id, agency_code AS banner_code, crm_code
FROM joined
WHERE NOT {blank_sql('agency_code')} AND NOT {blank_sql('crm_code')}
  AND lower({trimmed_sql('agency_code')}) <> lower({trimmed_sql('crm_code')})
"""

AGENT_CODE_ALIASES_SQL = "WITH RECURSIVE" + _JOINED[len("WITH"):] + f""",
edges AS (
    SELECT DISTINCT upper({trimmed_sql('agency_code')}) AS a, upper({trimmed_sql('crm_code')}) AS b
    FROM joined
    WHERE NOT {blank_sql('agency_code')} AND NOT {blank_sql('crm_code')}
      AND upper({trimmed_sql('agency_code')}) <> upper({trimmed_sql('crm_code')})
),
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(code, other) AS (
    SELECT a, a FROM both_ways
    UNION
    SELECT r.code, e.b FROM reach r JOIN both_ways e ON r.other = e.a
),
comp AS (SELECT code, min(other) AS component FROM reach GROUP BY code)
SELECT code, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
