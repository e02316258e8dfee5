"""Ledger lines booked to accounting months that close after a period of grace, as they stream in.

A month closes at the start of the next one plus the grace.  A line that reaches the extract before its month has
closed is booked there; any other is an adjustment in the earliest month still open.  That depends on the line alone,
so neither stops nor the size of micro-batches change a booking, and a closed month never changes.

Each micro-batch adds its bookings to a journal.  A line may be delivered more than once; copies reach the extract at
one moment, so a new line is compared with the bookings from that moment on, of which the journal's file statistics
leave little to read while lines arrive in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitledger.operators.fees import VALUE
from admitledger.session import run_folder
from admitledger.sources.extracts import FEE_LINES_SCHEMA
from admitledger.streaming.keyed_table import finished

GRACE_DAYS = 30
PLACE = ["source_file", "source_row"]


def booked(lines: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Each line with the ``month`` it is booked in and whether it is an ``adjustment`` there."""
    own = F.trunc("transaction_date", "month")
    grace = F.expr(f"INTERVAL {int(grace_days)} DAY")
    late = F.col("extracted_at") >= F.add_months(own, 1).cast("timestamp_ntz") + grace
    return lines.select(*PLACE, "extracted_at", F.when(late, F.trunc(F.col("extracted_at") - grace, "month")).otherwise(own)
                        .alias("month"), "fee_type_t", F.col(VALUE), late.alias("adjustment"))


def _book(journal: str, grace_days: int) -> Callable[[DataFrame, int], None]:
    def book(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        lines = booked(batch, grace_days).dropDuplicates(PLACE)
        earlier = [n for n in finished(spark, journal, "epoch") if n < epoch]
        since = batch.agg(F.min("extracted_at")).first()[0]
        if earlier and since is not None:
            known = spark.read.parquet(*[f"{journal}/epoch={n}" for n in earlier]).where(F.col("extracted_at") >= F.lit(since))
            lines = lines.join(known, PLACE, "left_anti")
        lines.write.mode("overwrite").parquet(f"{journal}/epoch={epoch}")
    return book


def start_month_close(spark: SparkSession, source_dir: str, journal: str, checkpoint_location: str,
                      grace_days: int = GRACE_DAYS, files_per_trigger: int = 100,
                      file_pattern: str = "*.parquet") -> StreamingQuery:
    """Book the ledger files that have arrived in ``source_dir`` since the last start, then stop."""
    lines = (spark.readStream.schema(FEE_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
             .option("pathGlobFilter", file_pattern).parquet(source_dir))
    return (lines.writeStream.foreachBatch(_book(journal, grace_days)).option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True).start())


def month_totals(spark: SparkSession, journal: str) -> DataFrame:
    """Lines, own postings and adjustments of each booked month and fee type."""
    entries = spark.read.parquet(*[f"{journal}/epoch={n}" for n in finished(spark, journal, "epoch")])

    def total(chosen) -> F.Column:
        return F.coalesce(F.sum(F.when(chosen, F.col(VALUE))), F.lit(0)).cast("decimal(28,2)")

    return entries.groupBy("month", "fee_type_t").agg(
        F.count("*").alias("lines"), total(~F.col("adjustment")).alias("posted"), total(F.col("adjustment")).alias("adjusted"))


def ledger_month_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger table as it lies and return the totals of its months."""
    base = run_folder(spark, "month_close")
    start_month_close(spark, data_dir, f"{base}/journal", f"{base}/checkpoint", file_pattern="fee_lines.parquet").awaitTermination()
    return month_totals(spark, f"{base}/journal")


LEDGER_MONTH_CLOSE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fee_lines),
months AS (SELECT *, date_trunc('month', transaction_date) AS own FROM lines),
booked AS (SELECT *, extracted_at >= own + INTERVAL 1 MONTH + INTERVAL 30 DAY AS late FROM months)
SELECT (CASE WHEN late THEN date_trunc('month', extracted_at - INTERVAL 30 DAY) ELSE own END)::DATE AS month, fee_type_t,
       count(*) AS lines, coalesce(sum(original_transaction_value) FILTER (NOT late), 0) AS posted,
       coalesce(sum(original_transaction_value) FILTER (late), 0) AS adjusted
FROM booked GROUP BY ALL
"""
