"""End to end from raw uploads: workbooks in, typed extract tables and per-request enrolment reports out.

1. Every uploaded workbook is parsed once on the executors into a table of sheet rows, written to the run
   folder so later steps never parse twice.
2. Headers are compared after trimming, making runs of spaces and underscores one space and folding case; names
   of the older and cohort layouts stand for those of the current one (``Faculty`` is ``faculty_name``).
3. Cells are typed: numbers through decimals, dates from date cells or text, and missing-value text (NA, N/A, ...)
   as null.  Blank rows between others are kept, as a spreadsheet reader keeps them.
4. The typed extracts are written as tables beside a list of the cells that gave no value, or feed the flagship
   report with ``request_id`` in every key, written as a table and as workbooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.functions.coerce import coerce_amount, coerce_integer, missing_to_null
from admitledger.functions.text import normalise_header, strip_ws, typed_name
from admitledger.plans.reports import REPORT_COLUMNS, build_enrolment_report
from admitledger.plans.submission_jobs import TAGS
from admitledger.plans.workbook_jobs import cell_timestamp, export_request_workbooks
from admitledger.rules import AGENT_FIELDS, APPLICATION_COLUMNS, FEE_COLUMNS, REQUIRED_HEADERS
from admitledger.session import materialize, run_folder
from admitledger.sources.extracts import SCHEMAS, read_table
from admitledger.sources.workbook_rows import ABSENT, read_workbook_rows

# Records headers that only the older or the cohort layout has, and the current layout's column.
LAYOUT_HEADERS = {
    "Agency Code (Banner)": "agency_code",
    "Agency Name (Banner)": "agency_name",
    "Faculty": "faculty_name",
    "Decision_Description": "apdc_desc2",
    "Level_Code": "levl_code",
    "Program_Code": "program",
    "Domicile": "domicile_desc",
    "Registration_Code": "registration_code",
}
HEADERS = {normalise_header(h): typed_name(h) for columns in REQUIRED_HEADERS.values() for h in columns} | {
    normalise_header(h): column for h, column in LAYOUT_HEADERS.items()}

INTEGER_COLUMNS = {"id", "program", "banner_id", "student_id", "programme"}
TIMESTAMP_COLUMNS = {"application_date", "decision_date"}
MONEY_COLUMNS = {"original_transaction_value"}

FORM_COLUMNS = {
    "banner_file": (*APPLICATION_COLUMNS, "registration_code"),
    "dynamics_file": ("banner_id", *AGENT_FIELDS),
    "fee04_file": FEE_COLUMNS,
}
FORM_TABLES = {"banner_file": "applications", "dynamics_file": "agent_links", "fee04_file": "fee_lines"}


def workbook_rows(uploads: DataFrame) -> DataFrame:
    """Every sheet row of the uploaded workbooks, with its cells in the order of :data:`FORM_COLUMNS`."""
    return read_workbook_rows(uploads, FORM_COLUMNS, HEADERS)


def _typed_value(name: str, kind: Column, value: Column) -> Column:
    if name in TIMESTAMP_COLUMNS:
        return cell_timestamp(kind, value)
    if name in INTEGER_COLUMNS:
        return F.when(kind.isin("number", "text"), coerce_integer(missing_to_null(value)))
    if name in MONEY_COLUMNS:
        return F.when(kind.isin("number", "text"), coerce_amount(missing_to_null(value)))
    return F.when(kind == "text", missing_to_null(value)).when(kind.isin("number", "bool", "date"), value)


def _value(form_field: str, name: str) -> Column:
    at = FORM_COLUMNS[form_field].index(name)
    return _typed_value(name, F.col("kinds")[at], F.col("cells")[at])


def typed_extract(rows: DataFrame, form_field: str, absent_text: str | None = "--") -> DataFrame:
    """One typed row per sheet row of a form field's workbooks.

    A column that a workbook lacks is ``absent_text`` when it is text and null when it is typed.
    """
    typed = INTEGER_COLUMNS | TIMESTAMP_COLUMNS | MONEY_COLUMNS

    def column(at: int, name: str) -> Column:
        value = _value(form_field, name)
        if name not in typed and absent_text is not None:
            value = F.when(F.col("kinds")[at] == ABSENT, absent_text).otherwise(value)
        return value.alias(name)

    return rows.where(F.col("form_field") == form_field).select(
        "request_id", "source_file", F.col("sheet_row").cast("bigint").alias("source_row"),
        *[column(at, name) for at, name in enumerate(FORM_COLUMNS[form_field])])


def load_workbooks(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Write the workbooks as tables ``applications``, ``agent_links`` and ``fee_lines`` under ``out_dir``.

    The tables have all columns of the extracts of those names, null where workbooks carry none.  Returned are the
    cells of number and date columns that hold something but gave no value; their rows are in the tables all the
    same.  So for each of these columns the filled cells are as many as the loaded values and the listed cells.
    """
    rows = materialize(workbook_rows(uploads), "workbook_rows")
    listed = []
    for form_field, table in FORM_TABLES.items():
        extract = typed_extract(rows, form_field, absent_text=None)
        extract.select(*[(F.col(f.name) if f.name in extract.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[table].fields]).write.parquet(f"{out_dir}/{table}.parquet")
        checked = [(at, name) for at, name in enumerate(FORM_COLUMNS[form_field])
                   if name in INTEGER_COLUMNS | TIMESTAMP_COLUMNS | MONEY_COLUMNS]
        cells = F.array(*[F.struct(
            F.lit(name).alias("column_name"), F.col("kinds")[at].alias("kind"), F.col("cells")[at].alias("value"),
            _value(form_field, name).isNotNull().alias("loaded")) for at, name in checked])
        listed.append(rows.where(F.col("form_field") == form_field).select("upload_id", "sheet_row", F.inline(cells)))
    cells = listed[0].unionAll(listed[1]).unionAll(listed[2])
    filled = (F.col("kind") != ABSENT) & ~((F.col("kind") == "text") & (strip_ws("value") == ""))
    return cells.where(filled & ~F.col("loaded")).drop("loaded")


def workbook_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded workbooks into typed tables; returns the cells that could not be read."""
    return load_workbooks(read_table(spark, data_dir, "uploads"), run_folder(spark, "workbook_load"))


def run_workbook_report(spark: SparkSession, uploads: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse, conform and report every request's uploaded workbooks; returns (report, manifest) paths."""
    rows = materialize(workbook_rows(uploads), "workbook_rows")
    apps, agents, fees = (typed_extract(rows, form_field) for form_field in FORM_TABLES)
    report = build_enrolment_report(apps, agents, fees, extra_keys=("request_id",))
    report_path = f"{out_dir}/report"
    report.hint("rebalance", "request_id").write.mode("overwrite") \
        .partitionBy("request_id").parquet(report_path)
    written = spark.read.parquet(report_path)
    ordered = written.select("request_id", "source_file", "source_row",
                             *[n for n, _ in REPORT_COLUMNS])
    manifest_path = f"{out_dir}/manifest"
    export_request_workbooks(ordered, f"{out_dir}/workbooks").write.mode("overwrite") \
        .parquet(manifest_path)
    return report_path, manifest_path


def workbook_enrolment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request flagship reports built from the raw uploaded workbooks, with each request's tags.

    A tag is '' when it is null or the request was not submitted.
    """
    uploads = read_table(spark, data_dir, "uploads")
    report_path, _ = run_workbook_report(spark, uploads, run_folder(spark, "workbook_report"))
    requests = read_table(spark, data_dir, "report_requests").dropDuplicates(["request_id"]).select(
        "request_id", *TAGS)
    return spark.read.parquet(report_path).withColumn("request_id", F.col("request_id").cast("string")).join(
        requests, "request_id", "left").select(
        "request_id", *[F.coalesce(t, F.lit("")).alias(t) for t in TAGS], "source_file", "source_row",
        *[n for n, _ in REPORT_COLUMNS])


# ---------------------------------------------------------------- conformance views

def _typed_rows(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    uploads = read_table(spark, data_dir, "uploads").where(F.col("form_field") == field)
    return typed_extract(materialize(workbook_rows(uploads), "workbook_rows"), field)


def pad_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records workbooks as typed rows of the current layout; absent columns padded.

    A column a workbook lacks is '--' when it is text and null when typed.
    """
    return _typed_rows(spark, data_dir, "banner_file")


def _ledger_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _typed_rows(spark, data_dir, "fee04_file")
    return lines.select("request_id", "source_file", "source_row", "student_id", "programme",
                        "original_transaction_value")


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger workbook numbers parsed from their cells: whole numbers and amounts, junk as null."""
    return _ledger_numbers(spark, data_dir)


def coerce_zero_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As coerce_numeric, with junk and empty cells read as 0."""
    nums = _ledger_numbers(spark, data_dir)
    zero = F.lit(0).cast("bigint")
    return nums.select(
        "request_id", "source_file", "source_row",
        F.coalesce("student_id", zero).alias("student_id"),
        F.coalesce("programme", zero).alias("programme"),
        F.coalesce("original_transaction_value", F.lit(0).cast("decimal(18,2)"))
        .alias("original_transaction_value"))
