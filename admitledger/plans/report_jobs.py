"""Report jobs: build, write and audit the enrolment reports over the extract tables.

Each ``*_job(spark, data_dir)`` reads the typed extracts under ``data_dir`` and
returns a DataFrame.  Jobs that the business runs as deliverables (the
reports) write their result as a Parquet table under the session's shared
work folder and return the written table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitledger.functions.programmes import agent_source, resolve_agent_code, resolve_agent_name
from admitledger.functions.text import is_blank, strip_ws
from admitledger.operators.conform import rename_keep_target
from admitledger.operators.fees import fee_components, fee_metrics, scholarship
from admitledger.operators.fees import commissionable_floored, commissionable_signed
from admitledger.operators.relational import (
    dedupe_agents,
    fill_money_zero,
    filter_enrolled_fees,
    join_agents,
    join_fee_lines,
    join_fee_metrics,
    zero_as_null,
)
from admitledger.plans.reports import (
    build_enrolment_report,
    build_enrolment_report_modular,
    build_enrolment_report_older,
    build_net_fee_report,
    net_report_summary_columns,
)
from admitledger.rules import (
    DEFAULT_RULES,
    MODULAR_HEADER_MAP,
    MODULAR_UPLOAD_HEADER_MAP,
    MONEY_COLUMNS,
    ReportRules,
)
from admitledger.session import run_folder
from admitledger.sources.extracts import read_extracts, read_table

log = logging.getLogger(__name__)

AUDITED_AGENT_COLUMNS = ("AGENT_CODE", "AGENT_SOURCE", "AGENT_NAME")

STAGES = ("applications_loaded", "agents_loaded", "agents_deduplicated", "fees_loaded",
          "fees_enrolled", "fee_students", "report_rows")


@dataclass
class ReportRun:
    """Outcome of one report run: where it was written and what was counted on the way."""

    path: str
    stage_counts: dict = field(default_factory=dict)
    completeness: list = field(default_factory=list)


def _completeness_metrics(report: DataFrame):
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(AUDITED_AGENT_COLUMNS):
        if c in report.columns:
            col = F.col(c)
            exprs.append(F.count_if(strip_ws(col) != F.lit("")).alias(f"populated_{i}"))
            exprs.append(F.count_if(~is_blank(col)).alias(f"non_blank_{i}"))
    return exprs


def _completeness_rows(report_columns, metrics: dict) -> list[dict]:
    rows = []
    total = int(metrics["rows"])
    for i, c in enumerate(AUDITED_AGENT_COLUMNS):
        if c not in report_columns:
            log.error("report lacks the agent column %s", c)
            rows.append({"column_name": c, "present": False, "total": None, "populated": None,
                         "non_blank": None, "pct_populated": None})
            continue
        populated = int(metrics[f"populated_{i}"])
        pct = 100.0 * populated / total if total else 0.0
        log.info("agent column %s has a value in %d of %d rows, %.1f%%", c, populated, total, pct)
        rows.append({"column_name": c, "present": True, "total": total, "populated": populated,
                     "non_blank": int(metrics[f"non_blank_{i}"]), "pct_populated": pct})
    return rows


def _observed(obs: Observation) -> dict | None:
    """Metrics of an observation, or None when the plan that ran no longer held it."""
    try:
        return obs.get
    except (AssertionError, Py4JJavaError, PySparkException):
        return None


def run_enrolment_report(apps: DataFrame, agents: DataFrame, fees: DataFrame, out_path: str,
                         rules: ReportRules = DEFAULT_RULES, count_stages: bool = False) -> ReportRun:
    """Build the flagship report, write it as a Parquet table and audit it in the same pass.

    The agent columns are counted at the root of the plan.  ``count_stages`` also counts the rows of every
    stage on the way, which keeps filters from reaching the scans.  Spark removes a join branch that turns
    out empty, with the counts in it; only such a stage is counted on its own.
    """
    observations: dict[str, Observation] = {}
    stages: dict[str, DataFrame] = {}
    completeness = Observation("agent_columns")

    def tap(stage: str, df: DataFrame) -> DataFrame:
        if stage == "report_rows":
            return df.observe(completeness, *_completeness_metrics(df))
        if not count_stages:
            return df
        stages[stage], observations[stage] = df, Observation(stage)
        return df.observe(observations[stage], F.count(F.lit(1)).alias("rows"))

    report = build_enrolment_report(apps, agents, fees, rules, tap=tap)
    report.write.mode("overwrite").parquet(out_path)
    audited = _observed(completeness)
    if audited is None:
        written = apps.sparkSession.read.schema(report.schema).parquet(out_path)
        audited = written.agg(*_completeness_metrics(written)).first().asDict()
    counts = {"report_rows": int(audited["rows"])}
    for stage, obs in observations.items():
        seen = _observed(obs)
        counts[stage] = stages[stage].count() if seen is None else int(seen["rows"])
    counts["agents_deduplicated"] = (counts.pop("agents_deduplicated_keyed", 0)
                                     + counts.pop("agents_deduplicated_null", 0))
    return ReportRun(out_path, {s: counts.get(s, 0) for s in STAGES} if count_stages else {},
                     _completeness_rows(report.columns, audited))


def _report_run(spark: SparkSession, data_dir: str, count_stages: bool = False) -> tuple[ReportRun, DataFrame]:
    apps, agents, fees = read_extracts(spark, data_dir)
    run = run_enrolment_report(apps, agents, fees, run_folder(spark, "enrolment_report"), count_stages=count_stages)
    return run, spark.read.parquet(run.path)


# ------------------------------------------------------------------ reports

def enrolment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: credited agent and fee amounts for every application line."""
    return _report_run(spark, data_dir)[1]


def stage_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the flagship report, counted during its run."""
    run, _ = _report_run(spark, data_dir, count_stages=True)
    schema = T.StructType([T.StructField("stage", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame([(s, run.stage_counts[s]) for s in STAGES], schema)


def column_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated and non-blank counts of the report's agent columns, from its run."""
    run, _ = _report_run(spark, data_dir)
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("present", T.BooleanType()),
        T.StructField("total", T.LongType()), T.StructField("populated", T.LongType()),
        T.StructField("non_blank", T.LongType()), T.StructField("pct_populated", T.DoubleType())])
    return spark.createDataFrame(run.completeness, schema)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = run_folder(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrolment_report_v4_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older report layout, written as a table."""
    apps, agents, fees = read_extracts(spark, data_dir)
    return _write_and_read(spark, build_enrolment_report_older(apps, agents, fees),
                           "enrolment_report_v4")


def enrolment_report_modular_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modular report layout (signed commissionable amount, null ids read as 0)."""
    apps, agents, fees = read_extracts(spark, data_dir)
    return build_enrolment_report_modular(apps, agents, fees)


def enrolment_report_modular_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modular report under final headers, with the extract's columns for domicile, level and programme as they are."""
    return rename_keep_target(enrolment_report_modular_job(spark, data_dir), MODULAR_HEADER_MAP)


def enrolment_report_modular_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modular report under final headers throughout; each column stands once."""
    return rename_keep_target(enrolment_report_modular_job(spark, data_dir), MODULAR_UPLOAD_HEADER_MAP)


@dataclass
class NetReportRun:
    path: str
    summary: dict


def run_net_fee_report(apps: DataFrame, agents: DataFrame, fees: DataFrame, out_path: str,
                       cohort: str = "23-24") -> NetReportRun:
    """Write the cohort net-fee report and produce its summary row in the same pass."""
    obs = Observation("net_fee_report_summary")
    report = build_net_fee_report(apps, agents, fees, cohort).observe(
        obs, *net_report_summary_columns())
    report.write.mode("overwrite").parquet(out_path)
    summary = dict(obs.get)
    log.info("net fee report: %s", summary)
    return NetReportRun(out_path, summary)


def net_fee_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled 23-24 cohort with agents and net fees from deduction lines."""
    apps, agents, fees = read_extracts(spark, data_dir)
    run = run_net_fee_report(apps, agents, fees, run_folder(spark, "net_fee_report"))
    return spark.read.parquet(run.path)


def report_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row summary of the net-fee report."""
    apps, agents, fees = read_extracts(spark, data_dir)
    return build_net_fee_report(apps, agents, fees).agg(*net_report_summary_columns())


# ------------------------------------------------------------------ joins

def _agents_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_agents(read_table(spark, data_dir, "agent_links"))


def dedupe_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First CRM row per student in file order."""
    return _agents_first(spark, data_dir)


def join_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with its deduplicated agent row."""
    apps = read_table(spark, data_dir, "applications").select(
        "source_file", "source_row", "id", "agency_code", "agency_name")
    return join_agents(apps, _agents_first(spark, data_dir))


def resolve_agent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent code and name chosen by source priority, each on its own."""
    joined = join_agents_job(spark, data_dir)
    return joined.select(
        "source_file", "source_row", "id",
        resolve_agent_code("agency_code", "agent_code_agency_assisting_application").alias("agent_code"),
        resolve_agent_name("agency_name", "agency_assisting_application").alias("agent_name"))


def agent_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which system supplied each application's agent code."""
    joined = join_agents_job(spark, data_dir)
    return joined.select(
        "source_file", "source_row", "id",
        agent_source("agency_code", "agent_code_agency_assisting_application").alias("agent_source"))


def _apps_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_table(spark, data_dir, "applications").select("source_file", "source_row", "id")
    metrics = fee_metrics(read_table(spark, data_dir, "fee_lines"))
    return join_fee_metrics(apps, metrics)


def join_fee_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with its student's fee metrics (no zero fill)."""
    return _apps_with_metrics(spark, data_dir)


def fill_money_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined fee metrics with missing amounts written as zero."""
    return fill_money_zero(_apps_with_metrics(spark, data_dir), MONEY_COLUMNS)


def join_fee_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications fanned out over their students' enrolled ledger lines."""
    apps = read_table(spark, data_dir, "applications").select("source_file", "source_row", "id")
    lines = filter_enrolled_fees(read_table(spark, data_dir, "fee_lines")).select(
        F.col("source_row").alias("line_row"), "student_id", "fee_type_t",
        "original_transaction_value")
    return join_fee_lines(apps, lines).select(
        "source_file", "source_row", "id", "line_row", "student_id", "fee_type_t",
        "original_transaction_value")


# ------------------------------------------------------------------ report audits

def agent_commission_totals(report: DataFrame) -> DataFrame:
    """Per credited agent code: report rows, distinct students and commission counted once per student.

    Two aggregations: first per (agent, student), which also absorbs a hot
    agent code, then per agent.
    """
    pairs = (report.groupBy("AGENT_CODE", "APPLICANT_NO")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.max("COMMISSIONABLE_AMOUNT").alias("_amount")))
    total = F.sum(F.when(F.col("APPLICANT_NO").isNotNull(), F.col("_amount")))
    return (pairs.groupBy("AGENT_CODE")
            .agg(F.sum("_rows").cast("bigint").alias("applications"),
                 F.count("APPLICANT_NO").alias("students"),
                 F.coalesce(total, F.lit(0)).cast("decimal(28,2)").alias("commissionable_total")))


def agent_commission_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    apps, agents, fees = read_extracts(spark, data_dir)
    return agent_commission_totals(build_enrolment_report(apps, agents, fees))


def commissionable_by_profile(apps: DataFrame, fees: DataFrame) -> DataFrame:
    """Per application row: the flagship's floored amount and the modular report's signed one.

    Both come from one aggregation of the ledger and one join on the student
    number, in which a null number is read as 0 (the modular rule) and the
    flagship ignores the match for null numbers.  Exact copies therefore
    pair one-to-one without a self-join.
    """
    comp = fee_components(filter_enrolled_fees(fees))
    s = scholarship(F.col("reduction"))
    amounts = comp.select(
        "student_id", commissionable_floored(F.col("tuition"), s).alias("_floored"),
        commissionable_signed(F.col("tuition"), s).alias("_signed"))
    keyed = apps.select("source_file", "source_row", F.col("id").alias("APPLICANT_NO"), zero_as_null("id"))
    amounts = amounts.withColumn("student_id", zero_as_null("student_id"))
    joined = join_fee_metrics(keyed, amounts, match_null_keys=True)
    zero = F.lit(0).cast("decimal(18,2)")
    current = F.when(F.col("APPLICANT_NO").isNull(), zero).otherwise(F.coalesce("_floored", zero))
    return joined.select("source_file", "source_row", "APPLICANT_NO",
                         current.cast("decimal(18,2)").alias("current_amount"),
                         F.coalesce("_signed", zero).cast("decimal(18,2)").alias("modular_amount"))


def report_profile_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose commissionable amount differs between the flagship and modular reports."""
    apps = read_table(spark, data_dir, "applications")
    fees = read_table(spark, data_dir, "fee_lines")
    both = commissionable_by_profile(apps, fees)
    return both.where(F.col("current_amount") != F.col("modular_amount"))
