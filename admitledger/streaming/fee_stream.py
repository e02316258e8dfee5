"""Per-student fee metrics kept current while ledger lines stream in.

The ledger is read with Structured Streaming.  A streaming aggregation keeps,
per student, the largest tuition, reduction and deposit value seen so far in
the state store under the query's checkpoint.  No watermark is set, because
no line may be dropped for lateness: a line extracted 400 days after it was
posted still updates its student.  The state holds one row per student.

Every value is a running maximum, so the stored table is the per-student maximum
over what the micro-batches changed; :func:`read_fee_metrics` derives the report
amounts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitledger.operators.fees import fee_components, metrics_from_components
from admitledger.operators.relational import filter_enrolled_fees
from admitledger.session import run_folder
from admitledger.sources.extracts import FEE_LINES_SCHEMA
from admitledger.streaming.keyed_table import keep_table, read_keyed_table


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("student_id").agg(*[F.max(c).alias(c) for c in ("tuition", "reduction", "deposit")])


def start_fee_metrics_stream(spark: SparkSession, source_dir: str, table_dir: str,
                             checkpoint_location: str, files_per_trigger: int = 1,
                             file_pattern: str | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream over the ledger files in ``source_dir``.

    With ``available_now`` the query processes what is there (in micro-batches
    of ``files_per_trigger`` files, oldest first) and stops; starting it again
    with the same checkpoint resumes where it left off.
    """
    reader = (spark.readStream.schema(FEE_LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    lines = reader.parquet(source_dir)
    maxima = fee_components(filter_enrolled_fees(lines))
    writer = (maxima.writeStream.outputMode("update")
              .foreachBatch(keep_table(table_dir, _latest))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_fee_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current per-student metrics as report amounts."""
    return metrics_from_components(read_keyed_table(spark, table_dir, _latest))


def fee_metrics_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger table through the incremental metrics and return the current table."""
    base = run_folder(spark, "fee_metrics_stream")
    query = start_fee_metrics_stream(spark, data_dir, f"{base}/table", f"{base}/checkpoint",
                                     file_pattern="fee_lines.parquet")
    query.awaitTermination()
    return read_fee_metrics(spark, f"{base}/table")
