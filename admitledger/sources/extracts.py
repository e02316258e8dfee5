"""Typed extract tables: declared schemas and readers.

Each extract has a declared schema: column names, Spark types and a policy
for missing columns.  Readers select only the columns a job asks for, so the
Parquet scan reads just those columns and filters can reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("agency_code", T.StringType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("application_date", T.TimestampNTZType()),
    T.StructField("entry_term", T.StringType()),
    T.StructField("domicile_desc", T.StringType()),
    T.StructField("residence_description", T.StringType()),
    T.StructField("levl_code", T.StringType()),
    T.StructField("faculty_name", T.StringType()),
    T.StructField("program", T.LongType()),
    T.StructField("program_description", T.StringType()),
    T.StructField("oncampus", T.StringType()),
    T.StructField("latest_decision", T.StringType()),
    T.StructField("apdc_desc2", T.StringType()),
    T.StructField("decision_date", T.TimestampNTZType()),
    T.StructField("ests_code", T.StringType()),
    T.StructField("ests_desc", T.StringType()),
    T.StructField("last_institution_code", T.StringType()),
    T.StructField("resd_desc", T.StringType()),
    T.StructField("registration_code", T.StringType()),
])

AGENT_LINKS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("banner_id", T.LongType()),
    T.StructField("agent_code_agency_assisting_application", T.StringType()),
    T.StructField("agency_assisting_application", T.StringType()),
    T.StructField("agent_code_post_app", T.StringType()),
    T.StructField("post_app_agent", T.StringType()),
    T.StructField("modified_on", T.TimestampNTZType()),
])

FEE_LINES_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("sponsor_code", T.StringType()),
    T.StructField("enrolment_status", T.StringType()),
    T.StructField("original_transaction_value", MONEY),
    T.StructField("fee_type_t", T.StringType()),
    T.StructField("sponsor_code_t", T.StringType()),
    T.StructField("programme", T.LongType()),
    T.StructField("study_level_t", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

REPORT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("uni_id", T.StringType()),
    T.StructField("intake_id", T.StringType()),
    T.StructField("bi_log_hint", T.StringType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("callback_url", T.StringType()),
    T.StructField("banner_file", T.StringType()),
    T.StructField("dynamics_file", T.StringType()),
    T.StructField("fee04_file", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("form_field", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

PAYLOAD_FILES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("merge_type", T.StringType()),
    T.StructField("output_filename", T.StringType()),
    T.StructField("s3_bucket", T.StringType()),
    T.StructField("s3_key", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "applications": APPLICATIONS_SCHEMA,
    "agent_links": AGENT_LINKS_SCHEMA,
    "fee_lines": FEE_LINES_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "payload_files": PAYLOAD_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns that an extract table has, with their declared types.

    Absent columns stay absent, so that each job can fail, skip or pad as it must.
    """
    path = table_path(data_dir, name)
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(T.StructType([f for f in SCHEMAS[name] if f.name in present])).parquet(path)


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three report inputs: applications, agent links and fee lines."""
    return (read_table(spark, data_dir, "applications"),
            read_table(spark, data_dir, "agent_links"),
            read_table(spark, data_dir, "fee_lines"))
