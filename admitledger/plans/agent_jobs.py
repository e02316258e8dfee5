"""Agent audits: CRM conflicts, records/CRM disagreements and agent-code aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.functions.text import is_blank, is_non_empty, strip_ws
from admitledger.operators.graph import connected_components
from admitledger.operators.relational import dedupe_agents, join_agents
from admitledger.sources.extracts import read_table

CRM_CODE = "agent_code_agency_assisting_application"


def agent_conflicts(agents: DataFrame) -> DataFrame:
    """Students whose CRM rows name two or more distinct agent codes, with the credited code.

    Codes are first reduced per (student, code), so a student with very many
    CRM rows reaches the second aggregation as one row per distinct code.
    """
    keyed = agents.where(F.col("banner_id").isNotNull())
    per_code = (keyed.groupBy("banner_id", F.when(is_non_empty(CRM_CODE), F.col(CRM_CODE))
                              .alias("code"))
                .agg(F.count(F.lit(1)).alias("_rows")))
    per_student = (per_code.groupBy("banner_id")
                   .agg(F.sum("_rows").cast("bigint").alias("crm_rows"),
                        F.array_sort(F.collect_list("code")).alias("codes"))
                   .where(F.size("codes") >= 2))
    credited = dedupe_agents(keyed).select("banner_id", F.col(CRM_CODE).alias("credited_code"))
    return per_student.join(credited, "banner_id", "left").select(
        "banner_id", "crm_rows", "codes", "credited_code")


def agent_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_conflicts(read_table(spark, data_dir, "agent_links"))


def _apps_with_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_table(spark, data_dir, "applications").select(
        "source_file", "source_row", "id", "agency_code")
    return join_agents(apps, dedupe_agents(read_table(spark, data_dir, "agent_links")),
                       fields=(CRM_CODE,))


def _normal_code(c) -> F.Column:
    return F.upper(strip_ws(c))


def banner_crm_agent_mismatch(joined: DataFrame) -> DataFrame:
    """Applications where both systems name an agent code and the codes differ.

    Codes compare after trimming and case folding; both are shown as stored.
    """
    both = ~is_blank("agency_code") & ~is_blank(CRM_CODE)
    differ = F.lower(strip_ws("agency_code")) != F.lower(strip_ws(CRM_CODE))
    return joined.where(both & differ).select(
        "source_file", "source_row", "id", F.col("agency_code").alias("banner_code"),
        F.col(CRM_CODE).alias("crm_code"))


def banner_crm_agent_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return banner_crm_agent_mismatch(_apps_with_agents(spark, data_dir))


def agent_code_aliases(joined: DataFrame) -> DataFrame:
    """Groups of agent codes linked by applications where the two systems name different codes.

    Codes are trimmed and upper-cased.  Each group is named by its smallest code.
    """
    a, b = _normal_code("agency_code"), _normal_code(CRM_CODE)
    edges = (joined.where(~is_blank("agency_code") & ~is_blank(CRM_CODE) & (a != b))
             .select(a.alias("src"), b.alias("dst")).distinct())
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("code"), "component", "component_size")


def agent_code_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_code_aliases(_apps_with_agents(spark, data_dir))
