"""Settling disputes: who was a student's agent when it was decided, and what has changed in the report since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitledger.functions.text import is_blank, strip_ws
from admitledger.plans.reports import build_enrolment_report
from admitledger.session import materialize
from admitledger.sources.extracts import read_extracts

CLOSE = dt.datetime(2025, 1, 1)
#: Report columns that commission is settled by.
SETTLED_COLUMNS = ("AGENT_CODE", "AGENT_NAME", "AGENT_CODE_POST_APP", "POST_APP_AGENT", "TUITION_FEE", "SCHOLARSHIP",
                   "COMMISSIONABLE_AMOUNT", "PRES_SESSIONAL_FEE")


def latest_before(rows: DataFrame, history: DataFrame, key: str, at: str, fields: str = "fields") -> DataFrame:
    """Every row with the ``fields`` of the latest ``history`` row of its ``key`` whose ``at`` is not later.

    Both sides are laid in one order of key and time, dealt by ranges of it, and each row takes the last history row
    before it.  What a key carries from one part to the next is one row for each part, so a key with a large share of
    all rows is spread over many tasks.  Rows without key or time take nothing; ``history`` has one row per key and
    time.
    """
    row = F.struct(*rows.columns)
    kind = rows.select(row.alias("row")).schema["row"].dataType
    past = history.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("k"), F.col(at).alias("t"), F.lit(0).alias("asks"), F.col(fields).alias("known"),
        F.lit(None).cast(kind).alias("row"), F.lit(0).cast("long").alias("spread"))
    askers = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("k"), F.col(at).alias("t"), F.lit(1).alias("asks"),
        F.lit(None).cast(history.schema[fields].dataType).alias("known"), row.alias("row"), F.xxhash64(*rows.columns).alias("spread"))
    order = ["k", "t", "asks", "spread"]
    dealt = materialize(past.unionAll(askers).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "latest-before")
    ends = dealt.groupBy("k", "part").agg(F.max_by("known", F.when(F.col("asks") == 0, F.col("t"))).alias("last"))
    earlier = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # only keys that continue from an earlier part: at most one for each part
    carried = ends.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).where(
        F.col("carried").isNotNull()).select("k", "part", "carried")
    so_far = Window.partitionBy("part", "k").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = dealt.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("asks = 1").join(
        F.broadcast(carried), ["k", "part"], "left").select("row.*", F.coalesce("known", "carried").alias(fields))
    rest = rows.where(F.col(key).isNull() | F.col(at).isNull())
    return found.unionByName(rest.withColumn(fields, F.lit(None).cast(history.schema[fields].dataType)))


def agent_at_decision(apps: DataFrame, agents: DataFrame, fees: DataFrame) -> DataFrame:
    """Each application with the agent that the CRM showed when it was decided, beside the credited one.

    Of CRM rows edited at the same moment the first in file order counts, and a blank code counts as one.
    """
    decided = build_enrolment_report(apps, agents, fees).select(
        "source_file", "source_row", F.col("APPLICANT_NO").alias("id"), F.col("DECISION_DATE").alias("decision_date"),
        F.col("AGENT_CODE").alias("credited_code"))
    shown = agents.groupBy(F.col("banner_id").alias("id"), F.col("modified_on").alias("decision_date")).agg(
        F.min(F.struct("source_file", "source_row", F.col("agent_code_agency_assisting_application").alias("code"))).alias("first"))
    history = shown.select("id", "decision_date", F.struct(
        F.col("first.code").alias("code"), F.col("decision_date").alias("since")).alias("shown"))
    code = F.col("shown.code")
    other = ~is_blank(code) & ~is_blank("credited_code") & (F.lower(strip_ws(code)) != F.lower(strip_ws("credited_code")))
    return latest_before(decided, history, "id", "decision_date", "shown").select(
        "source_file", "source_row", "id", "decision_date", code.alias("agent_at_decision"),
        F.col("shown.since").alias("agent_since"), "credited_code", F.coalesce(other, F.lit(False)).alias("other_agent"))


def agent_at_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_at_decision(*read_extracts(spark, data_dir))


def report_changes(apps: DataFrame, agents: DataFrame, fees: DataFrame, close: dt.datetime = CLOSE) -> DataFrame:
    """Every settled value of the report that differs from the report as it stood at ``close``.

    Making these changes to the earlier values gives the current ones.  Copies of a report row count once.
    """
    place = ["source_file", "source_row"]
    moment = F.lit(close).cast("timestamp_ntz")

    def values(*extracts: DataFrame) -> DataFrame:
        report = build_enrolment_report(*extracts)
        return report.groupBy(*place).agg(F.first("APPLICANT_NO").alias("APPLICANT_NO"), F.first(
            F.array(*[F.col(c).cast("string") for c in SETTLED_COLUMNS])).alias("now"))

    current = values(apps, agents, fees)
    earlier = values(
        apps.where(F.col("application_date").isNull() | (F.col("application_date") < moment)),
        agents.where(F.col("modified_on") < moment), fees.where(F.col("extracted_at") < moment)).select(
        *place, F.col("now").alias("before"))
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("before")[i].alias("old_value"),
                                        F.col("now")[i].alias("new_value")) for i, c in enumerate(SETTLED_COLUMNS)]))
    return (current.join(earlier, place, "left")
            .select(*place, "APPLICANT_NO", F.col("before").isNull().alias("added"), pairs)
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def report_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_changes(*read_extracts(spark, data_dir))
