"""A table with one row per key that a stream keeps current.

Each micro-batch writes the keys that it changed to a folder of its own, with overwrite, so a micro-batch that is
replayed after a restart writes the same folder again.  Every tenth one also merges all rows so far into a new base,
so a reader needs the last base and the few folders after it, however long the stream has run.  Folders count once
Spark's success marker is in them.  Older ones are never read again and are left to the store's own expiry rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 10

Combine = Callable[[DataFrame], DataFrame]


def finished(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers n of the folders ``name=n`` under ``folder`` whose write was committed."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def _folders(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """The last base and the changes after it, of micro-batches before ``before`` if given."""
    def known(name: str) -> list[int]:
        return [n for n in finished(spark, table_dir, name) if before is None or n < before]

    base = known("base")[-1:]
    return [f"{table_dir}/base={n}" for n in base] + [
        f"{table_dir}/epoch={n}" for n in known("epoch") if not base or n > base[0]]


def read_keyed_table(spark: SparkSession, table_dir: str, combine: Combine) -> DataFrame:
    """The current rows; ``combine`` makes one row of each key's versions, in any order and with repeats."""
    return combine(spark.read.parquet(*_folders(spark, table_dir)))


def keep_table(table_dir: str, combine: Combine) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the changed keys of each micro-batch to the table."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch}")
        if epoch % MERGE_EVERY == MERGE_EVERY - 1:
            versions = spark.read.parquet(*_folders(spark, table_dir, epoch), f"{table_dir}/epoch={epoch}")
            combine(versions).write.mode("overwrite").parquet(f"{table_dir}/base={epoch}")
    return write
