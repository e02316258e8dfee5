"""Money still open: unpaid charges, monthly commission movements and agent codes missing from the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitledger.functions.text import WHITE_SPACE_CHARS, is_blank, strip_ws
from admitledger.operators.fees import VALUE, commissionable_floored, fee_components, scholarship
from admitledger.operators.relational import filter_enrolled_fees
from admitledger.plans.reports import build_enrolment_report
from admitledger.rules import HOLDING_ACCOUNT, PLACEHOLDER
from admitledger.session import materialize
from admitledger.sources.extracts import read_extracts, read_table


def fee_arrears(fees: DataFrame) -> DataFrame:
    """Charges that a student's credits do not settle, oldest charges being settled first.

    A running balance over all credits, then the charges by age, tells what is left of each charge.  Lines
    are dealt by ranges of that order and the balance is carried from part to part, so an account with a
    large share of the ledger is spread over many tasks.
    """
    lines = fees.where(F.col("student_id").isNotNull() & F.col(VALUE).isNotNull()).distinct().select(
        "student_id", (F.col(VALUE) > 0).alias("is_charge"), "transaction_date", "source_file", "source_row",
        "fee_type_t", F.col(VALUE).alias("charge"))
    dealt = materialize(lines.repartitionByRange(*lines.columns).withColumn("part", F.spark_partition_id()), "arrears")
    earlier = Window.partitionBy("student_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # only students that continue from an earlier part: at most one for each part
    carried = (dealt.groupBy("student_id", "part").agg(F.sum("charge").alias("total"))
               .select("student_id", "part", F.sum("total").over(earlier).alias("carried"))
               .where(F.col("carried").isNotNull()))
    so_far = Window.partitionBy("part", "student_id").orderBy(*lines.columns[1:]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balance = F.col("running") + F.coalesce("carried", F.lit(0))
    return (dealt.withColumn("running", F.sum("charge").over(so_far))
            .join(F.broadcast(carried), ["student_id", "part"], "left")
            .where(F.col("is_charge") & (balance > 0))
            .select("source_file", "source_row", "student_id", "transaction_date", "fee_type_t", "charge",
                    F.least("charge", balance).cast("decimal(18,2)").alias("unpaid")))


def fee_arrears_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_arrears(read_table(spark, data_dir, "fee_lines"))


def commission_accruals(apps: DataFrame, agents: DataFrame, fees: DataFrame) -> DataFrame:
    """Change of each agent's commissionable total by the month in which ledger lines arrived.

    The ledger shrinks to one row per student and month before anything is ordered, so no window holds more
    rows than there are months.
    """
    arrived = filter_enrolled_fees(fees).where(F.col("extracted_at").isNotNull()).withColumn(
        "month", F.trunc("extracted_at", "month"))
    by_month = fee_components(arrived, ("month", "student_id"))
    known = Window.partitionBy("student_id").orderBy("month")
    amount = commissionable_floored(F.max("tuition").over(known), scholarship(F.max("reduction").over(known)))
    changes = (by_month.select("student_id", "month", amount.alias("amount"))
               .withColumn("change", F.col("amount") - F.coalesce(F.lag("amount").over(known), F.lit(0)))
               .where(F.col("change") != 0))
    credited = (build_enrolment_report(apps, agents, fees).where(F.col("APPLICANT_NO").isNotNull())
                .select("AGENT_CODE", F.col("APPLICANT_NO").alias("student_id")).distinct())
    moved = credited.join(changes, "student_id").groupBy("AGENT_CODE", "month").agg(
        F.count(F.lit(1)).alias("students_changed"), F.sum("change").cast("decimal(28,2)").alias("movement"))
    to_date = Window.partitionBy("AGENT_CODE").orderBy("month")
    return moved.withColumn("balance", F.sum("movement").over(to_date).cast("decimal(28,2)"))


def commission_accruals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commission_accruals(*read_extracts(spark, data_dir))


def _agency_name(name) -> F.Column:
    return F.lower(F.regexp_replace(strip_ws(name), f"[{WHITE_SPACE_CHARS}]+", " "))


def agent_code_recovery(apps: DataFrame, agents: DataFrame, fees: DataFrame) -> DataFrame:
    """Report rows that name an agency without a code, with the code most often seen beside that name."""
    def pairs(rows: DataFrame, code: str, name: str) -> DataFrame:
        return rows.where(~is_blank(code) & ~is_blank(name)).distinct().select(
            _agency_name(name).alias("agency"), F.upper(strip_ws(code)).alias("code"))

    evidence = pairs(apps, "agency_code", "agency_name").unionByName(
        pairs(agents, "agent_code_agency_assisting_application", "agency_assisting_application"))
    counted = evidence.groupBy("agency", "code").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("agency").agg(F.min(F.struct(-F.col("n"), "code")).alias("first"),
                                         F.count(F.lit(1)).alias("codes")).select(
        "agency", F.col("first.code").alias("recovered_code"), (-F.col("first.col1")).alias("n"), "codes")
    uncredited = build_enrolment_report(apps, agents, fees).where(
        (F.col("AGENT_CODE") == PLACEHOLDER) & (F.col("AGENT_NAME") != PLACEHOLDER))
    none = F.lit(0).cast("long")
    return uncredited.withColumn("agency", _agency_name("AGENT_NAME")).join(best, "agency", "left").select(
        "source_file", "source_row", "APPLICANT_NO", "AGENT_NAME", "COMMISSIONABLE_AMOUNT", "recovered_code",
        F.coalesce("n", none).alias("evidence_rows"), F.coalesce(F.col("codes") - 1, none).alias("other_codes"))


def agent_code_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_code_recovery(*read_extracts(spark, data_dir))


def holding_receipt_matches(fees: DataFrame, holding_account: int = HOLDING_ACCOUNT) -> DataFrame:
    """Receipts of the holding account, each with the student whose unpaid charge it could settle.

    A student is named only if it is the only one who owes just this amount and no other receipt has it.  Charges
    and receipts are counted by amount before they meet, so common amounts make no pairs.
    """
    receipts = fees.where((F.col("student_id") == holding_account) & (F.col(VALUE) < 0)).select(
        "source_file", "source_row", "transaction_date", (-F.col(VALUE)).cast("decimal(18,2)").alias("amount")).distinct()
    owing = fee_arrears(fees.where(F.col("student_id") != holding_account)).groupBy(F.col("unpaid").alias("amount")).agg(
        F.count_distinct("student_id").alias("students"), F.min("student_id").alias("owing_student"))
    amounts = receipts.groupBy("amount").agg(F.count("*").alias("same_amount")).join(owing, "amount", "left")
    candidates = F.coalesce("students", F.lit(0).cast("long"))
    return receipts.join(amounts, "amount").select(
        "source_file", "source_row", "transaction_date", "amount", candidates.alias("candidate_students"), "same_amount",
        F.when((candidates == 1) & (F.col("same_amount") == 1), F.col("owing_student")).alias("student_id"))


def holding_receipt_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holding_receipt_matches(read_table(spark, data_dir, "fee_lines"))
