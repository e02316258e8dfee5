"""The filter audit against SQL on whole tables, and on odd rows made up for the test."""

from __future__ import annotations

import os

import duckdb
import numpy as np
from conftest import assert_same_rows, data_dir

from admitledger.llm import filter_audit
from admitledger.llm.filter_audit_sql import FILTER_INTERACTIONS_SQL


def views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def test_counts_of_all_orders_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(filter_audit.filter_interactions(spark, folder), views(folder), FILTER_INTERACTIONS_SQL)


def test_carry_save_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        want = [int(((words >> np.uint32(bit)) & 1).sum()) for bit in range(32)]
        assert filter_audit.positional_counts(words).tolist() == want


def test_odd_documents(spark):
    fine = " ".join(f"word{i}" for i in range(120))
    docs = spark.createDataFrame(
        [(1, fine, "en", "x"), (2, fine, "en", None), (2, fine, "en", "same key"), (None, fine, "en", "no key"),
         (None, fine, None, "no key"), (5, None, None, "x"), (6, "", "", "x"), (7, "A " * 200, "en", "x")],
        "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {(r.part, r.filter_order, r.step): r for r in
            filter_audit.filter_orders(filter_audit.subset_survivors(docs, labels)).collect()}
    assert len(rows) == 2 * 120 * 5
    # rows without a key repeat nothing; both rows with key 2 repeat the text of key 1
    last = rows["en", "EABCD", 1]
    assert (last.removed, last.kept, last.unique_fails, last.good_lost) == (2, 3, 2, 0)
    assert rows["", "EABCD", 1].removed == 1 and rows["", "ABCDE", 5].kept == 1
    assert rows["en", "BCADE", 1].removed == 1 and rows["en", "CBADE", 2].redundant == 1
    empty = filter_audit.filter_orders(filter_audit.subset_survivors(docs.limit(0), labels.limit(0)))
    assert empty.count() == 0
