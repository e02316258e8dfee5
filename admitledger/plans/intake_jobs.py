"""Management figures of the intake: totals with subtotals, and distinct applicants of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitledger.plans.report_sql import ENROLMENT_REPORT_SQL
from admitledger.plans.reports import build_enrolment_report
from admitledger.session import run_folder
from admitledger.sources.extracts import read_extracts, read_table

LEVELS = ("APPLICATION_YEAR", "FACULTY", "LEVEL")
#: Binary logarithm of the size of a sketch: 32,768 registers, whose standard error is 0.6 %.
SKETCH_SIZE = 15


def intake_totals(report: DataFrame) -> DataFrame:
    """Applications, students and commissionable amount of each group of report rows at four depths.

    Depth 3 groups by year, faculty and level, each smaller depth leaves out the last column, and 0 is the grand
    total.  A student counts once in a group, so subtotals can be less than the sum of their parts.
    """
    students = report.groupBy(*LEVELS, "APPLICANT_NO").agg(
        F.count("*").alias("n"), F.max("COMMISSIONABLE_AMOUNT").alias("amount"))
    columns = [F.col(c) for c in LEVELS]
    student = F.col("APPLICANT_NO")
    # one row per student in each group, then one row per group
    once = students.groupingSets([[*columns[:depth], student] for depth in range(4)], *columns, student).agg(
        (3 - sum(F.grouping(c).cast("int") for c in LEVELS)).alias("depth"), F.sum("n").alias("n"), F.max("amount").alias("amount"))
    amount = F.when(student.isNotNull(), F.col("amount"))
    return once.groupBy("depth", *LEVELS).agg(
        F.sum("n").alias("applications"), F.count(student).alias("students"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("commissionable_total"))


def intake_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake_totals(build_enrolment_report(*read_extracts(spark, data_dir)))


def add_applicant_months(apps: DataFrame, table: str) -> None:
    """Add the applications' monthly summaries to ``table``: a sketch of the distinct applicants of each month.

    Sketches of one month are merged when they are read, so new applications never need earlier ones, and adding
    the same applications again changes nothing.
    """
    month = F.trunc("application_date", "month").alias("month")
    apps.where(F.col("application_date").isNotNull()).groupBy(month).agg(
        F.hll_sketch_agg("id", SKETCH_SIZE).alias("sketch")).write.mode("append").parquet(table)


def applicants_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct applicants between any two months, from the stored summaries alone.

    There is one row for each calendar month here, however many applications there are.
    """
    months = summaries.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    starts = months.select(F.col("month").alias("from_month"))
    to_date = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = months.withColumnRenamed("month", "to_month").join(starts, F.col("from_month") <= F.col("to_month"))
    return spans.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(to_date))
                        .cast("double").alias("students_estimate"))


def applicants_any_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly summaries of all applications and answer every span of months from them."""
    table = f"{run_folder(spark, 'applicant_months')}/months"
    add_applicant_months(read_table(spark, data_dir, "applications"), table)
    return applicants_by_period(spark.read.parquet(table))


INTAKE_TOTALS_SQL = f"""
WITH report AS ({ENROLMENT_REPORT_SQL}),
grouped AS (
    SELECT 3 - grouping(APPLICATION_YEAR) - grouping(FACULTY) - grouping(LEVEL) AS depth, APPLICATION_YEAR, FACULTY, LEVEL,
           count(*) AS applications, count(DISTINCT APPLICANT_NO) AS students,
           list(DISTINCT {{'s': APPLICANT_NO, 'a': COMMISSIONABLE_AMOUNT}}) FILTER (APPLICANT_NO IS NOT NULL) AS amounts
    FROM report GROUP BY ROLLUP (APPLICATION_YEAR, FACULTY, LEVEL))
SELECT depth::INT AS depth, APPLICATION_YEAR, FACULTY, LEVEL, applications, students,
       coalesce(list_sum([x.a FOR x IN amounts]), 0)::DECIMAL(28, 2) AS commissionable_total
FROM grouped
"""
