"""Incremental jobs: streaming fee metrics across restarts, and the agent lookup upsert."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

from conftest import assert_same_rows, duck, spark_rows
from pyspark.sql import functions as F

from admitledger.operators.fees import fee_metrics
from admitledger.plans.report_sql import FEE_METRICS_SQL
from admitledger.sources.extracts import AGENT_LINKS_SCHEMA, FEE_LINES_SCHEMA, read_table
from admitledger.streaming import keyed_table, month_close
from admitledger.streaming.agent_lookup import read_agent_lookup, start_agent_lookup
from admitledger.streaming.fee_stream import read_fee_metrics, start_fee_metrics_stream


def test_fee_stream_survives_restarts(spark, sf001, tmp_path):
    fees = read_table(spark, sf001, "fee_lines")
    source = tmp_path / "arrivals"
    # deliver the ledger in extracted_at order, as three files arriving over time
    bounds = [r[0] for r in fees.selectExpr(
        "percentile_approx(extracted_at, array(0.33, 0.66)) AS b").collect()][0]
    parts = [fees.where(fees.extracted_at <= bounds[0]),
             fees.where((fees.extracted_at > bounds[0]) & (fees.extracted_at <= bounds[1])),
             fees.where(fees.extracted_at > bounds[1])]
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    staging = tmp_path / "staging"
    source.mkdir()
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(staging / f"part{i}"))
        produced = sorted((staging / f"part{i}").glob("*.parquet"))
        shutil.copyfile(produced[0], source / f"arrival{i}.parquet")
        # each arrival is picked up by a fresh start of the query from its checkpoint
        query = start_fee_metrics_stream(spark, str(source), table, checkpoint,
                                         file_pattern="*.parquet")
        query.awaitTermination()
    # a restart with nothing new changes nothing
    start_fee_metrics_stream(spark, str(source), table, checkpoint,
                             file_pattern="*.parquet").awaitTermination()
    got = read_fee_metrics(spark, table)
    assert spark_rows(got) == spark_rows(fee_metrics(fees))
    assert_same_rows(got, duck(sf001), FEE_METRICS_SQL)


def test_agent_lookup_keeps_first_seen(spark, tmp_path):
    """Files of made-up CRM rows: a null key, a null first row, a later conflict and a second delivery."""
    def deliver(name, rows):
        table = spark.createDataFrame([(None, *r[1:3], r[0], r[3], None, None, None, None) for r in rows], AGENT_LINKS_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(str(tmp_path / "arrivals" / name))
        start_agent_lookup(spark, str(tmp_path / "arrivals" / "*"), str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
        return {r.banner_id: r.agent_code_agency_assisting_application
                for r in read_agent_lookup(spark, str(tmp_path / "table")).collect()}

    first = [(1, "a.xlsx", 2, None), (1, "a.xlsx", 3, "X"), (None, "a.xlsx", 4, "N")]
    later = [(1, "b.xlsx", 1, "Y"), (None, "b.xlsx", 2, "M"), (2, "b.xlsx", 3, "Z")]
    assert deliver("1", first) == {1: None, None: "N"}
    assert deliver("2", later) == {1: None, None: "N", 2: "Z"}
    assert deliver("3", later) == {1: None, None: "N", 2: "Z"}


def test_keyed_table_merges_old_changes(spark, tmp_path):
    """Rows survive merging, a replayed micro-batch changes nothing, and few folders are read."""
    folder = str(tmp_path / "table")
    combine = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    write = keyed_table.keep_table(folder, combine)
    for epoch in [*range(23), 19, 22]:
        write(spark.createDataFrame([(epoch % 5, epoch), (100 + epoch, 0)], "k int, v int"), epoch)
    found = {r.k: r.v for r in keyed_table.read_keyed_table(spark, folder, combine).collect()}
    assert found == {**{100 + e: 0 for e in range(23)}, **{e % 5: e for e in range(23)}}
    assert [f.rsplit("/", 1)[1] for f in keyed_table._folders(spark, folder)] == ["base=19", "epoch=20", "epoch=21", "epoch=22"]


def test_months_close_once(spark, sf001, odd_dir, tmp_path):
    for folder in (sf001, odd_dir):
        assert_same_rows(month_close.ledger_month_close_job(spark, folder), duck(folder), month_close.LEDGER_MONTH_CLOSE_SQL)
    # a line may come again in a later file; made-up lines at the edges of the grace
    line = lambda row, posted, arrived: ("r", "f", row, 1, None, None, None, Decimal(10), None, None, None, None, posted, arrived)
    day = dt.datetime
    january = [line(1, day(2024, 1, 31), day(2024, 3, 1, 23)), line(2, day(2024, 1, 1), day(2024, 3, 2)), line(3, day(2024, 1, 1), day(2025, 1, 30))]
    places = [str(tmp_path / name) for name in ("lines/*", "journal", "checkpoint")]
    for n, lines in enumerate((january[:2], january[1:], january)):
        spark.createDataFrame(lines, FEE_LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "lines" / str(n)))
        month_close.start_month_close(spark, *places).awaitTermination()
    found = {r.month: (r.lines, r.posted, r.adjusted) for r in month_close.month_totals(spark, places[1]).collect()}
    assert found == {dt.date(2024, 1, 1): (1, 10, 0), dt.date(2024, 2, 1): (1, 0, 10), dt.date(2024, 12, 1): (1, 0, 10)}
