"""Jobs over the fee ledger: filters, per-student amounts and data-quality audits.

Every aggregation here groups by a key with partial (map-side) aggregation,
so the holding account that carries a tenth of all ledger lines is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.operators.fees import (
    commissionable_amounts,
    fee_metrics,
    fee_net_amount,
    fee_presessional,
    fee_scholarship,
    fee_tuition,
)
from admitledger.operators.relational import filter_deduction_lines, filter_enrolled_fees
from admitledger.rules import TOTAL_MONEY_TYPE
from admitledger.sources.extracts import read_table

DAY_MICROS = 86_400_000_000

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fee_lines")


def filter_enrolled_fees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_enrolled_fees(_fees(spark, data_dir))


def filter_deduction_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_deduction_lines(_fees(spark, data_dir)).select(
        "source_file", "source_row", "student_id", "transaction_type", "sponsor_code",
        "enrolment_status", "original_transaction_value", "fee_type_t", "sponsor_code_t")


def fee_tuition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_tuition(_fees(spark, data_dir))


def fee_scholarship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_scholarship(_fees(spark, data_dir))


def fee_presessional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_presessional(_fees(spark, data_dir))


def commissionable_floored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commissionable_amounts(_fees(spark, data_dir), signed=False)


def commissionable_signed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commissionable_amounts(_fees(spark, data_dir), signed=True)


def fee_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_metrics(_fees(spark, data_dir))


def fee_net_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_net_amount(_fees(spark, data_dir))


def duplicate_fee_lines(fees: DataFrame) -> DataFrame:
    """Ledger rows that landed more than once, with the value they add when summed."""
    counted = fees.groupBy(*fees.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "source_file", "source_row", "student_id", "copies",
        ((F.col("copies") - 1) * F.col("original_transaction_value")).cast(TOTAL_MONEY_TYPE)
        .alias("extra_value"))


def duplicate_fee_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_fee_lines(_fees(spark, data_dir))


def orphan_fee_students(fees: DataFrame, apps: DataFrame) -> DataFrame:
    """Ledger students without any application, with their line count and balance.

    Lines are summed per student first, so only one row per student meets the
    anti join.
    """
    per_student = (fees.where(F.col("student_id").isNotNull()).groupBy("student_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.coalesce(F.sum("original_transaction_value"), F.lit(0))
                        .cast(TOTAL_MONEY_TYPE).alias("balance")))
    ids = apps.select(F.col("id").alias("_app_id")).where(F.col("_app_id").isNotNull())
    return per_student.join(ids, per_student["student_id"] == ids["_app_id"], "left_anti")


def orphan_fee_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_fee_students(_fees(spark, data_dir), read_table(spark, data_dir, "applications"))


def late_ledger_lines(fees: DataFrame, allowance_days: int = 30) -> DataFrame:
    """Per posting month: all lines, lines extracted more than ``allowance_days`` late, worst delay."""
    micros = F.expr("timestampdiff(MICROSECOND, transaction_date, extracted_at)")
    whole_days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    late = F.col("extracted_at") > F.col("transaction_date") + F.expr(
        f"INTERVAL {int(allowance_days)} DAYS")
    return (fees.groupBy(F.trunc("transaction_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(late).alias("late_lines"),
                 F.max(whole_days).cast("bigint").alias("max_delay_days")))


def late_ledger_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_ledger_lines(_fees(spark, data_dir))


def tuition_quantiles(fees: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate tuition quantiles over enrolled students (Greenwald-Khanna summaries).

    ``percentile_approx`` returns values from the data with rank error at most
    n / accuracy, merged from per-partition summaries.
    """
    tuition = fee_metrics(fees).select("Tuition_Fees").where(F.col("Tuition_Fees").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    found = tuition.agg(F.percentile_approx("Tuition_Fees", qs, accuracy).alias("_values"))
    return found.select(F.posexplode(qs).alias("_i", "quantile"), "_values").select(
        "quantile", F.col("_values")[F.col("_i")].cast("decimal(18,2)").alias("tuition"))


def tuition_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuition_quantiles(_fees(spark, data_dir))


def submission_inputs_check(requests: DataFrame, apps: DataFrame, agents: DataFrame,
                            fees: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per request: rows landed for each named extract file, uploads, and readiness."""
    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("source_file").alias(f"_{name}_file")).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"))

    banner = per_file(apps, "banner")
    dynamics = per_file(agents, "dynamics")
    fee04 = per_file(fees, "fee04")
    ups = uploads.groupBy(F.col("request_id").alias("_up_request")).agg(
        F.count(F.lit(1)).alias("uploads"))
    r = requests.select("request_id", "banner_file", "dynamics_file", "fee04_file")
    out = (r.join(banner, r["banner_file"] == banner["_banner_file"], "left")
           .join(dynamics, r["dynamics_file"] == dynamics["_dynamics_file"], "left")
           .join(fee04, r["fee04_file"] == fee04["_fee04_file"], "left")
           .join(ups, r["request_id"] == ups["_up_request"], "left"))
    zero = F.lit(0).cast("bigint")
    banner_rows = F.coalesce("banner_rows", zero)
    n_uploads = F.coalesce("uploads", zero)
    return out.select(
        "request_id", banner_rows.alias("banner_rows"),
        F.coalesce("dynamics_rows", zero).alias("dynamics_rows"),
        F.coalesce("fee04_rows", zero).alias("fee04_rows"), n_uploads.alias("uploads"),
        F.col("fee04_file").isNull().alias("fee04_missing"),
        ((banner_rows > 0) | (n_uploads == 3)).alias("ready"))


def submission_inputs_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in
              ("report_requests", "applications", "agent_links", "fee_lines", "uploads")]
    return submission_inputs_check(*tables)
