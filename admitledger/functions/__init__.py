"""Column-level functions (Column in, Column out), all built from Spark SQL functions."""

from admitledger.functions.calendar import academic_year, academic_year_short, in_cohort
from admitledger.functions.programmes import (
    agent_source,
    pathway_label,
    pre_sessional_flag,
    recode_level,
    resolve_agent_code,
    resolve_agent_name,
    summer_school_flag,
)

__all__ = [
    "academic_year", "academic_year_short", "in_cohort", "agent_source", "pathway_label",
    "pre_sessional_flag", "recode_level", "resolve_agent_code", "resolve_agent_name",
    "summer_school_flag",
]
