"""A per-student agent lookup table kept current while CRM extracts stream in.

A streaming aggregation keeps each student's first CRM row in file order as keyed state under the query's checkpoint,
with the null student number as one key.  Files arrive in that order, so later ones never replace a row, and a file
that is delivered twice changes nothing.  Only students whose row is new leave a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from admitledger.operators.relational import dedupe_agents
from admitledger.session import run_folder
from admitledger.sources.extracts import AGENT_LINKS_SCHEMA
from admitledger.streaming.keyed_table import keep_table, read_keyed_table


def start_agent_lookup(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                       files_per_trigger: int = 100, file_pattern: str = "*.parquet") -> StreamingQuery:
    """Take in the CRM files that have arrived in ``source_dir`` since the last start, then stop."""
    rows = (spark.readStream.schema(AGENT_LINKS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", file_pattern).parquet(source_dir))
    return (dedupe_agents(rows).writeStream.outputMode("update").foreachBatch(keep_table(table_dir, dedupe_agents))
            .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())


def read_agent_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed_table(spark, table_dir, dedupe_agents)


def agent_lookup_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CRM table as it lies and return the lookup."""
    base = run_folder(spark, "agent_lookup")
    start_agent_lookup(spark, data_dir, f"{base}/table", f"{base}/checkpoint", file_pattern="agent_links.parquet").awaitTermination()
    return read_agent_lookup(spark, f"{base}/table")
