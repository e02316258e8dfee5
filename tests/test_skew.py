"""Hot keys: a third of the rows on one key must neither break nor change the results."""

from __future__ import annotations

import os

import duckdb
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from admitledger.operators import relational
from admitledger.operators.relational import filter_enrolled_fees
from admitledger.plans import report_jobs as rj
from admitledger.plans import report_sql as rs
from admitledger.plans import agent_jobs as aj
from admitledger.plans import agent_sql as asq


def skewed_tables(spark, base: str, folder: str) -> str:
    """Copies of the extracts where one key carries a third of the rows (made up for the test)."""
    out = os.path.join(folder, "skewed")
    apps = spark.read.parquet(f"{base}/applications.parquet")
    agents = spark.read.parquet(f"{base}/agent_links.parquet")
    fees = spark.read.parquet(f"{base}/fee_lines.parquet")
    hot_id = apps.where("id IS NOT NULL").agg(F.min("id")).collect()[0][0]
    third = F.pmod(F.col("source_row"), F.lit(3))
    apps = apps.withColumn("id", F.when(third == 0, F.lit(None).cast("bigint"))
                           .when(third == 1, F.lit(hot_id)).otherwise(F.col("id")))
    agents = agents.withColumn("banner_id", F.when(third == 0, F.lit(hot_id))
                               .otherwise(F.col("banner_id")))
    fees = fees.withColumn("student_id", F.when(third == 0, F.lit(hot_id))
                           .otherwise(F.col("student_id")))
    for name, df in (("applications", apps), ("agent_links", agents), ("fee_lines", fees)):
        df.repartition(6).write.parquet(f"{out}/{name}.parquet")
    for name in ("report_requests", "uploads", "payload_files"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


def test_hot_keys_keep_results(spark, sf001, tmp_path):
    folder = skewed_tables(spark, sf001, str(tmp_path))
    con = duck(folder)
    assert_same_rows(rj.enrolment_report_job(spark, folder), con, rs.ENROLMENT_REPORT_SQL)
    assert_same_rows(rj.dedupe_first_job(spark, folder), con, rs.DEDUPE_FIRST_SQL)
    assert_same_rows(rj.fill_money_zero_job(spark, folder), con, rs.FILL_MONEY_ZERO_SQL)
    assert_same_rows(aj.agent_conflicts_job(spark, folder), con, asq.AGENT_CONFLICTS_SQL)
    counts = {r["stage"]: r["rows"] for r in rj.stage_counts_job(spark, folder).collect()}
    assert counts["report_rows"] == counts["applications_loaded"]


def test_hot_ledger_account_is_spread(spark, sf001, tmp_path):
    """An account with a third of the ledger, and one that applications share, against the reference statement."""
    fees = filter_enrolled_fees(spark.read.parquet(f"{sf001}/fee_lines.parquet"))
    busy = fees.withColumn("student_id", F.when(F.col("source_row") % 3 == 0, 5).otherwise(F.col("student_id")))
    for tasks in (8, 40):
        hot = relational.hot_keys(busy, "student_id", tasks)
        assert 5 in {r.hot for r in hot.collect()} and hot.count() <= 2 * tasks
        dealt = relational.in_pieces(busy, "student_id", hot).repartition(tasks, "student_id", relational.PIECE)
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 2 * sum(sizes) / tasks
    folder = str(tmp_path / "shared")
    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    number = F.when(F.col("source_row") % 50 == 0, F.lit(999999999)).otherwise(F.col("id"))
    apps.withColumn("id", number).write.parquet(f"{folder}/applications.parquet")
    spark.read.parquet(f"{sf001}/fee_lines.parquet").limit(4000).write.parquet(f"{folder}/fee_lines.parquet")
    con = duckdb.connect()
    for name in ("applications", "fee_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    assert_same_rows(rj.join_fee_lines_job(spark, folder), con, rs.JOIN_FEE_LINES_SQL)
