"""Uploaded workbooks as one row per sheet row, with the cells of the wanted columns in a fixed order.

Each workbook is parsed once, on an executor, and only the columns that its form field needs leave the task.  The
cells stay as written, so that any number of typed tables and lists can be derived from one pass over the files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitledger.functions.text import normalise_header
from admitledger.session import ship_package
from admitledger.sources.xlsx_read import iter_cells

#: Kind of every cell of a column that the workbook lacks.
ABSENT = "absent"
ROWS_PER_BATCH = 5_000

ROW_SCHEMA = ("upload_id string, form_field string, request_id string, source_file string, sheet_row int, "
              "kinds array<string>, cells array<string>")


def sheet_rows(data: bytes, wanted: Sequence[str], headers: Mapping[str, str]) -> Iterator[tuple[int, list, list]]:
    """(sheet row, kinds, values) from row 2 to the last row with a cell, blank rows in between included.

    ``headers`` maps normalised header texts to column names; of headers with one name the first counts.
    """
    place: dict[int, int] = {}
    found: set[str] = set()
    empty: list[str | None] = []
    at, kinds, values = 1, [], []
    for row, col, kind, value in iter_cells(data):
        if row == 1:
            name = headers.get(normalise_header(value)) if value is not None else None
            if name in wanted and name not in found:
                found.add(name)
                place[col] = wanted.index(name)
            continue
        if at == 1:
            empty = [None if name in found else ABSENT for name in wanted]
        while at < row:
            if at > 1:
                yield at, kinds, values
            at, kinds, values = at + 1, list(empty), [None] * len(wanted)
        if col in place:
            kinds[place[col]], values[place[col]] = kind, value
    if at > 1:
        yield at, kinds, values


def read_workbook_rows(uploads: DataFrame, columns: Mapping[str, Sequence[str]], headers: Mapping[str, str]) -> DataFrame:
    """Rows of the first sheet of every workbook whose form field is in ``columns``, as :data:`ROW_SCHEMA` says.

    Workbooks are spread over the shuffle partitions first, however the uploads table was written.
    """
    spark = uploads.sparkSession
    ship_package(spark)
    names = ["upload_id", "form_field", "request_id", "file_name"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload in batch.to_pylist():
                waiting = []
                rows = sheet_rows(upload["content"], columns[upload["form_field"]], headers)
                for row in rows:
                    waiting.append(row)
                    if len(waiting) == ROWS_PER_BATCH:
                        yield packed(upload, waiting)
                        waiting = []
                if waiting:
                    yield packed(upload, waiting)

    def packed(upload: dict, rows: list) -> pa.RecordBatch:
        number, kinds, values = zip(*rows)
        texts = pa.list_(pa.string())
        return pa.RecordBatch.from_arrays(
            [*(pa.array([upload[n]] * len(rows), pa.string()) for n in names), pa.array(number, pa.int32()),
             pa.array(kinds, texts), pa.array(values, texts)],
            ["upload_id", "form_field", "request_id", "source_file", "sheet_row", "kinds", "cells"])

    spread = uploads.where(F.col("form_field").isin(*columns)).select(*names, "content").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "upload_id")
    return spread.mapInArrow(parse, ROW_SCHEMA)
