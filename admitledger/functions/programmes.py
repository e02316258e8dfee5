"""Programme flags, pathway labels, level recoding and agent resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitledger.functions.text import is_non_empty
from admitledger.rules import LEVEL_RECODE, PRE_SESSIONAL_PROGRAMMES, SUMMER_SCHOOL_PROGRAMMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_flag(c, codes) -> Column:
    """'Y' when the code is in the list, else 'N'; a null code gives 'N'."""
    return F.when(_col(c).isin(*codes), F.lit("Y")).otherwise(F.lit("N"))


def pre_sessional_flag(program, codes=PRE_SESSIONAL_PROGRAMMES) -> Column:
    return code_flag(program, codes)


def summer_school_flag(program, codes=SUMMER_SCHOOL_PROGRAMMES) -> Column:
    return code_flag(program, codes)


def pathway_label(oncampus) -> Column:
    """'CEG' when the on-campus flag is exactly 'Y', otherwise ''."""
    return F.when(_col(oncampus) == F.lit("Y"), F.lit("CEG")).otherwise(F.lit(""))


def recode_level(level, mapping: dict | None = None) -> Column:
    """Exact recoding of level codes (PC to PGT, PR to PGR); other values pass through."""
    mapping = LEVEL_RECODE if mapping is None else mapping
    level = _col(level)
    out = None
    for source, target in mapping.items():
        cond = level == F.lit(source)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return level if out is None else out.otherwise(level)


def resolve_agent_code(banner_code, crm_code) -> Column:
    """Records-system code when non-empty, else the CRM code when non-empty, else null."""
    return (F.when(is_non_empty(banner_code), _col(banner_code))
            .when(is_non_empty(crm_code), _col(crm_code)))


def resolve_agent_name(banner_name, crm_name) -> Column:
    """Records-system name when non-empty, else the CRM name when non-empty, else ''."""
    return (F.when(is_non_empty(banner_name), _col(banner_name))
            .when(is_non_empty(crm_name), _col(crm_name))
            .otherwise(F.lit("")))


def agent_source(banner_code, crm_code) -> Column:
    """'Banner' or 'Dynamics' by which system supplied the agent code, else null."""
    return (F.when(is_non_empty(banner_code), F.lit("Banner"))
            .when(is_non_empty(crm_code), F.lit("Dynamics")))
