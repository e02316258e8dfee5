"""Padding and numeric coercion of workbook rows, and plain renaming of the records extract."""

from __future__ import annotations

import decimal
import re

from conftest import assert_same_rows, duck

from admitledger.plans import extract_jobs as ej
from admitledger.plans import extract_sql as es
from admitledger.sources.extracts import read_table


def test_rename_columns(spark, sf001):
    assert_same_rows(ej.rename_columns_job(spark, sf001), duck(sf001), es.RENAME_COLUMNS_SQL)


def test_write_narrowed_keeps_values(spark, sf001, tmp_path):
    from conftest import spark_rows
    apps = read_table(spark, sf001, "applications")
    written = ej.write_narrowed(apps, str(tmp_path / "narrow"))
    types = dict(written.dtypes)
    assert types["source_row"] in ("smallint", "int") and types["id"] == "int"
    cast_back = written.select(*[written[c].cast(t).alias(c) for c, t in apps.dtypes])
    assert spark_rows(cast_back) == spark_rows(apps)
