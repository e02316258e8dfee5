"""Jobs over the records (applications) and CRM (agent_links) extracts on their own.

They expose the report's conformance and labelling steps one at a time, so
each can be checked, reused and run over whole extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.functions.calendar import academic_year, academic_year_short
from admitledger.functions.coerce import as_text, timestamp_text
from admitledger.functions.programmes import (
    pathway_label,
    pre_sessional_flag,
    recode_level,
    summer_school_flag,
)
from admitledger.functions.text import fill_placeholder, is_blank
from admitledger.operators.conform import (
    arrange_columns,
    column_fallback,
    narrow_profile,
    rename_coalesce,
    rename_keep_target,
    select_available,
    select_required,
)
from admitledger.operators.relational import filter_cohort
from admitledger.rules import AGENT_FIELDS, APPLICATION_COLUMNS
from admitledger.sources.extracts import read_table

ROW = ("source_file", "source_row")

# Wanted columns of the records extract: the current layout, then two optional extras.
WANTED_APPLICATION_COLUMNS = (*APPLICATION_COLUMNS, "Agent Source", "registration_code")

# CRM columns the report cannot run without.
REQUIRED_AGENT_COLUMNS = ("banner_id", *AGENT_FIELDS)

# Older-layout renames on typed names; an existing target wins over its source.
KEEP_TARGET_MAP = (
    ("residence_description", "resd_desc"),
    ("program_description", "PROGRAMME_DESCRIPTION"),
    ("apdc_desc2", "DECISION_DESCRIPTION"),
    ("levl_code", "LEVEL"),
)

# Ordered map merging residency and programme sources into their report columns.
COALESCE_MAP = (
    ("resd_desc", "RESIDENCY_DESCRIPTION"),
    ("residence_description", "RESIDENCY_DESCRIPTION"),
    ("program", "PROGRAMME_NAME"),
    ("program_description", "PROGRAMME_NAME"),
    ("levl_code", "LEVEL"),
)

FALLBACKS = (
    ("COUNTRY_OF_DOMICILE", ("COUNTRY_OF_DOMICILE", "domicile_desc")),
    ("RESIDENCY_DESCRIPTION", ("RESIDENCY_DESCRIPTION", "resd_desc", "residence_description")),
    ("LEVEL", ("LEVEL", "levl_code")),
)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def select_available_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted records columns that exist, in wanted order."""
    return select_available(_apps(spark, data_dir), WANTED_APPLICATION_COLUMNS)


def select_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five CRM columns; fails naming every absent one."""
    return select_required(read_table(spark, data_dir, "agent_links"), REQUIRED_AGENT_COLUMNS,
                           "agent_links")


def coerce_string_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer and date columns as text, nulls kept as nulls."""
    a = _apps(spark, data_dir)
    return a.select("source_file", as_text("source_row").alias("source_row"),
                    as_text("id").alias("id"), as_text("program").alias("program"),
                    timestamp_text("application_date").alias("application_date"))


def rename_keep_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_keep_target(_apps(spark, data_dir), KEEP_TARGET_MAP)


def rename_coalesce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped = rename_coalesce(_apps(spark, data_dir), COALESCE_MAP)
    return mapped.select(*ROW, "RESIDENCY_DESCRIPTION", "PROGRAMME_NAME", "LEVEL")


def column_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = column_fallback(_apps(spark, data_dir), FALLBACKS)
    return out.select(*ROW, "COUNTRY_OF_DOMICILE", "RESIDENCY_DESCRIPTION", "LEVEL")


def arrange_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrange_columns(
        _apps(spark, data_dir), ("agency_code", "Agent Source", "agency_name", "id"),
        drop=("residence_description", "agent_code_agency_assisting_application",
              "agency_assisting_application", "banner_id"))


def narrow_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage-type profile of every applications column."""
    return narrow_profile(_apps(spark, data_dir))


def academic_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(
        *ROW, "application_date", academic_year("application_date").alias("academic_year"))


def academic_year_short_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(
        *ROW, "application_date",
        academic_year_short("application_date").alias("academic_year_short"))


def programme_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(
        *ROW, "program", pre_sessional_flag("program").alias("PRES_SESSIONAL_COURSE"),
        summer_school_flag("program").alias("SUMMER_SCHOOL"))


def pathway_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(*ROW, "oncampus", pathway_label("oncampus").alias("PATHWAY"))


def recode_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(*ROW, "levl_code", recode_level("levl_code").alias("LEVEL"))


def is_blank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apps(spark, data_dir).select(*ROW, is_blank("agency_code").alias("code_blank"),
                                         is_blank("agency_name").alias("name_blank"))


def fill_placeholder_job(spark: SparkSession, data_dir: str, placeholder: str = "--") -> DataFrame:
    cols = ("agency_code", "agency_name", "residence_description", "resd_desc")
    return _apps(spark, data_dir).select(*ROW, *[fill_placeholder(c, placeholder).alias(c)
                                                 for c in cols])


def filter_cohort_job(spark: SparkSession, data_dir: str, cohort: str = "2023-24") -> DataFrame:
    return filter_cohort(_apps(spark, data_dir), cohort).select(
        *ROW, "id", "application_date", "registration_code")


def intake_funnel(apps: DataFrame) -> DataFrame:
    """Applications and enrolments per academic year, level and latest decision."""
    return (apps.groupBy(academic_year("application_date").alias("academic_year"),
                         recode_level("levl_code").alias("level"),
                         F.col("latest_decision").alias("decision"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("registration_code") == F.lit("EN")).alias("enrolled")))


def intake_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake_funnel(_apps(spark, data_dir))


def distinct_students_approx(apps: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct applicants per academic year (HyperLogLog++, mergeable partials)."""
    return (apps.groupBy(academic_year("application_date").alias("academic_year"))
            .agg(F.approx_count_distinct("id", relative_error).cast("double")
                 .alias("students_estimate")))


def distinct_students_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_students_approx(_apps(spark, data_dir))


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records extract renamed to report headers by a plain map; absent sources are ignored."""
    from admitledger.operators.conform import rename_columns
    from admitledger.rules import OLDER_HEADER_MAP
    return rename_columns(_apps(spark, data_dir), OLDER_HEADER_MAP, trim_headers=True)


def write_narrowed(df: DataFrame, path: str) -> DataFrame:
    """Profile ``df``, cast it to the chosen storage types and write it as a Parquet table.

    Only the profile (one row per column) reaches the driver; 'category'
    columns stay text, which Parquet stores dictionary-encoded.
    """
    from admitledger.operators.conform import apply_narrowing
    profile = narrow_profile(df).collect()
    apply_narrowing(df, profile).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
