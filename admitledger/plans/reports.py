"""Enrolment report builders: (applications, agent_links, fee_lines) -> report DataFrame.

The plan of the flagship report is three scans, one partial+final aggregation
each for the agent dedupe and the fee metrics, two left joins on the student
number sharing one shuffle of the applications, a broadcast of the single
null-key agent row, and one projection.  No Python runs in it.

``extra_keys`` (for example ``("request_id",)``) is added to every dedupe,
grouping and join key, so several independent reports run as one job without
rows of one report reaching another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitledger.functions.calendar import academic_year, academic_year_short
from admitledger.functions.programmes import (
    pathway_label,
    pre_sessional_flag,
    recode_level,
    resolve_agent_code,
    resolve_agent_name,
    summer_school_flag,
)
from admitledger.functions.text import fill_placeholder
from admitledger.operators.conform import (
    Projection,
    arrange_projection,
    coalesce_projection,
    fallback_projection,
    keep_target_projection,
    pad_columns,
    pad_projection,
    require_columns,
    select_available,
)
from admitledger.operators.fees import fee_metrics, fee_metrics_signed, fee_net_amount
from admitledger.operators.relational import (
    SPLIT,
    dedupe_agents,
    fill_money_zero,
    filter_cohort_short,
    filter_enrolled_fees,
    join_agents,
    join_fee_metrics,
    with_split,
    zero_as_null,
)
from admitledger.rules import (
    AGENT_FIELDS,
    APPLICATION_COLUMNS,
    DEFAULT_RULES,
    FINAL_HEADER_MAP,
    MONEY_COLUMNS,
    NEVER_PLACEHOLDER_COLUMNS,
    OLDER_HEADER_MAP,
    PADDED_TEXT_COLUMNS,
    ReportRules,
)

Tap = Callable[[str, DataFrame], DataFrame]

ORDER = ("source_file", "source_row")

# Typed application columns; a missing one is padded with a null of its type.
APPLICATION_TYPES = {"id": "bigint", "program": "bigint",
                     "application_date": "timestamp_ntz", "decision_date": "timestamp_ntz"}

# Final layout of the flagship report, after the two ordering columns.
REPORT_COLUMNS = (
    ("AGENT_CODE", "string"), ("AGENT_SOURCE", "string"), ("AGENT_NAME", "string"),
    ("APPLICANT_NO", "bigint"), ("APPLICATION_DATE", "timestamp_ntz"), ("ENTRY_TERM", "string"),
    ("FACULTY", "string"), ("PROGRAMME_NAME", "string"), ("MODE", "string"),
    ("DECISION", "string"), ("DECISION_DESCRIPTION", "string"),
    ("DECISION_DATE", "timestamp_ntz"), ("ESTS_CODE", "string"), ("ESTS_DESC", "string"),
    ("LAST_INSTITUTION_CODE", "string"), ("APPLICATION_YEAR", "string"),
    ("PRES_SESSIONAL_COURSE", "string"), ("SUMMER_SCHOOL", "string"), ("PATHWAY", "string"),
    ("AGENT_CODE_POST_APP", "string"), ("POST_APP_AGENT", "string"),
    ("TUITION_FEE", "decimal(18,2)"), ("SCHOLARSHIP", "decimal(18,2)"),
    ("COMMISSIONABLE_AMOUNT", "decimal(18,2)"), ("PRES_SESSIONAL_FEE", "decimal(18,2)"),
    ("FORENAME", "string"), ("MIDDLE_NAMES", "string"), ("SURNAME", "string"),
    ("PATHWAY_1", "string"), ("PATHWAY_2", "string"), ("SCHOOL_NAME", "string"),
    ("ENQUIRY_DETAIL", "string"), ("COUNTRY_OF_DOMICILE", "string"),
    ("RESIDENCY_DESCRIPTION", "string"), ("LEVEL", "string"),
)

# The older layout keeps the programme code as a number and its description apart.
OLDER_REPORT_COLUMNS = tuple(
    item for name, typ in REPORT_COLUMNS
    for item in ((("PROGRAMME_NAME", "bigint"), ("PROGRAMME_DESCRIPTION", "string"))
                 if name == "PROGRAMME_NAME" else ((name, typ),))
)

# Columns the older layout reads from the records extract (no resd_desc).
OLDER_APPLICATION_COLUMNS = tuple(c for c in APPLICATION_COLUMNS if c != "resd_desc")

# Output of the modular report: unrenamed working headers.
MODULAR_REPORT_COLUMNS = (
    ("Agent_Code", "string"), ("Agent_Source", "string"), ("Agent_Name", "string"),
    ("Student_ID", "bigint"), ("application_date", "timestamp_ntz"), ("entry_term", "string"),
    ("domicile_desc", "string"), ("residence_description", "string"), ("levl_code", "string"),
    ("faculty_name", "string"), ("program", "bigint"), ("program_description", "string"),
    ("oncampus", "string"), ("latest_decision", "string"), ("apdc_desc2", "string"),
    ("decision_date", "timestamp_ntz"), ("ests_code", "string"), ("ests_desc", "string"),
    ("last_institution_code", "string"), ("Application_Year", "string"),
    ("PresessionalCourse", "string"), ("Summer_School", "string"), ("Pathway", "string"),
    ("agent_code_post_app", "string"), ("post_app_agent", "string"),
    ("Tuition_Fees", "decimal(18,2)"), ("Scholarship_Discount", "decimal(18,2)"),
    ("Commissionable_Amount", "decimal(18,2)"), ("Presessional_Fee", "decimal(18,2)"),
    ("FORENAME", "string"), ("MIDDLE_NAMES", "string"), ("SURNAME", "string"),
    ("PATHWAY_1", "string"), ("PATHWAY_2", "string"), ("SCHOOL_NAME", "string"),
    ("ENQUIRY_DETAIL", "string"), ("COUNTRY_OF_DOMICILE", "string"), ("LEVEL", "string"),
)


def _no_tap(_name: str, df: DataFrame) -> DataFrame:
    return df


def _final(p: Projection, columns, lead: Sequence[str], df: DataFrame) -> DataFrame:
    """One select of the lead columns and the layout's columns, cast to their declared types."""
    exprs = {n: e for n, e, _ in p.items}
    return df.select(*[exprs[n].alias(n) for n in lead],
                     *[exprs[n].cast(t).alias(n) for n, t in columns])


def derive_application_fields(apps: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Academic year, pre-sessional and summer-school flags, and the pathway label."""
    year = (academic_year("application_date", rules.year_start_month)
            if "application_date" in apps.columns else F.lit(None).cast("string"))
    if "program" in apps.columns:
        pres = pre_sessional_flag("program", rules.pre_sessional)
        summer = summer_school_flag("program", rules.summer_school)
    else:
        pres = summer = F.lit(rules.placeholder)
    pathway = pathway_label("oncampus") if "oncampus" in apps.columns else F.lit("")
    return apps.withColumns({"Application_Year": year, "PresessionalCourse": pres,
                             "Summer_School": summer, "Pathway": pathway})


def _load_applications(apps: DataFrame, wanted: Sequence[str], extra_keys: Sequence[str],
                       pad: str | None) -> DataFrame:
    chosen = select_available(apps, (*extra_keys, *ORDER, *wanted))
    if pad is not None:
        chosen = pad_columns(chosen, wanted, pad, APPLICATION_TYPES)
    return chosen


def _joined(apps: DataFrame, agents: DataFrame, metrics: DataFrame, rules: ReportRules,
            extra_keys: Sequence[str], tap: Tap, null_metrics: bool = False) -> DataFrame:
    agents_first = dedupe_agents(agents, extra_keys)
    joined = join_agents(with_split(apps, "id"), agents_first, match_null_keys=rules.match_null_keys,
                         extra_keys=extra_keys, tap=tap)
    joined = join_fee_metrics(joined, tap("fee_students", metrics), extra_keys=extra_keys,
                              match_null_keys=null_metrics).drop(SPLIT)
    return fill_money_zero(joined, MONEY_COLUMNS)


def _agent_fields(p: Projection, code_name: str, source_name: str, name_name: str,
                  id_name: str) -> Projection:
    names = p.names
    code = (resolve_agent_code("agency_code", "agent_code_agency_assisting_application")
            if "agency_code" in names else F.lit(None).cast("string"))
    name = (resolve_agent_name("agency_name", "agency_assisting_application")
            if "agency_name" in names else F.lit(""))
    p.put(code_name, code, "string").put(source_name, F.lit(None).cast("string"), "string")
    p.put(name_name, name, "string")
    return p.rename("id", id_name)


def _clean(p: Projection, rules: ReportRules, fallbacks, front, helpers) -> Projection:
    p = pad_projection(p, PADDED_TEXT_COLUMNS, rules.placeholder)
    p = fallback_projection(p, fallbacks)
    p.put("LEVEL", recode_level(p.expr("LEVEL"), rules.level_recode), p.type_of("LEVEL"))
    return arrange_projection(p, front, drop=helpers)


_FALLBACKS = (
    ("COUNTRY_OF_DOMICILE", ("COUNTRY_OF_DOMICILE", "domicile_desc")),
    ("RESIDENCY_DESCRIPTION", ("RESIDENCY_DESCRIPTION", "resd_desc", "residence_description")),
    ("LEVEL", ("LEVEL", "levl_code")),
)
_OLDER_FALLBACKS = (
    ("COUNTRY_OF_DOMICILE", ("COUNTRY_OF_DOMICILE", "domicile_desc")),
    ("LEVEL", ("LEVEL", "levl_code")),
)


def build_enrolment_report(apps: DataFrame, agents: DataFrame, fees: DataFrame,
                           rules: ReportRules = DEFAULT_RULES, extra_keys: Sequence[str] = (),
                           tap: Tap = _no_tap) -> DataFrame:
    """The flagship report: one row per application line, 35 report columns.

    ``tap(stage, df)`` lets a caller attach observations to the loaded,
    deduplicated, filtered and grouped stages without extra passes.
    """
    apps = tap("applications_loaded", _load_applications(apps, APPLICATION_COLUMNS, extra_keys, "--"))
    agents = tap("agents_loaded", agents)
    fees = tap("fees_loaded", fees)
    enrolled = tap("fees_enrolled", filter_enrolled_fees(fees))
    metrics = fee_metrics(enrolled, keys=(*extra_keys, "student_id"), enrolled_only=False,
                          codes=rules.pre_sessional)
    joined = _joined(derive_application_fields(apps, rules), agents, metrics, rules, extra_keys, tap)

    p = _agent_fields(Projection.of(joined), "AGENT_CODE", "AGENT_SOURCE", "AGENT_NAME",
                      "Student ID")
    p = _clean(p, rules, _FALLBACKS, ("AGENT_CODE", "AGENT_SOURCE", "AGENT_NAME", "Student ID"),
               ("agency_code", "agency_name", "Agent Source",
                "agent_code_agency_assisting_application", "agency_assisting_application",
                "residence_description"))
    p = coalesce_projection(p, FINAL_HEADER_MAP)
    for c in NEVER_PLACEHOLDER_COLUMNS:
        if c in p.names:
            p.put(c, fill_placeholder(p.expr(c), rules.placeholder), "string")
    return tap("report_rows", _final(p, REPORT_COLUMNS, (*extra_keys, *ORDER), joined))


def build_enrolment_report_older(apps: DataFrame, agents: DataFrame, fees: DataFrame,
                                 rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Older layout: same rows and amounts, agent blanks left as they are, description kept apart."""
    apps = _load_applications(apps, OLDER_APPLICATION_COLUMNS, (), "--")
    metrics = fee_metrics(fees, codes=rules.pre_sessional)
    joined = _joined(derive_application_fields(apps, rules), agents, metrics, rules, (), _no_tap)
    p = _agent_fields(Projection.of(joined), "Agent Code", "Agent Source", "Agent Name",
                      "Student ID")
    p = _clean(p, rules, _OLDER_FALLBACKS, ("Agent Code", "Agent Source", "Agent Name", "Student ID"),
               ("agency_code", "agency_name", "agent_code_agency_assisting_application",
                "agency_assisting_application"))
    p = keep_target_projection(p, OLDER_HEADER_MAP)
    return _final(p, OLDER_REPORT_COLUMNS, ORDER, joined)


def build_enrolment_report_modular(apps: DataFrame, agents: DataFrame, fees: DataFrame,
                                   rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Modular report: null student numbers read as 0, signed commissionable amount.

    A null ``id`` or ``banner_id`` becomes 0, so such applications meet the
    agent row of key 0 (and any ledger student 0).  Missing amounts become 0.
    """
    apps = select_available(apps, (*ORDER, *OLDER_APPLICATION_COLUMNS))
    apps = apps.withColumn("id", zero_as_null("id"))
    agents = agents.withColumn("banner_id", zero_as_null("banner_id"))
    metrics = fee_metrics_signed(fees, codes=rules.pre_sessional).withColumn("student_id", zero_as_null("student_id"))
    joined = _joined(derive_application_fields(apps, rules), agents, metrics, replace(rules, match_null_keys=True), (),
                     _no_tap, null_metrics=True)
    joined = joined.withColumn("id", F.coalesce("id", F.lit(0).cast("bigint")))
    p = _agent_fields(Projection.of(joined), "Agent_Code", "Agent_Source", "Agent_Name",
                      "Student_ID")
    p = _clean(p, rules, _OLDER_FALLBACKS, (), ())
    return _final(p, MODULAR_REPORT_COLUMNS, ORDER, joined)


NET_REQUIRED_APPLICATION_COLUMNS = ("id", "application_date", "registration_code")
NET_REQUIRED_AGENT_COLUMNS = ("banner_id", *AGENT_FIELDS)
NET_REQUIRED_FEE_COLUMNS = ("student_id", "transaction_type", "sponsor_code", "enrolment_status",
                            "original_transaction_value")


def build_net_fee_report(apps: DataFrame, agents: DataFrame, fees: DataFrame,
                         cohort: str = "23-24", rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Cohort net-fee report: enrolled applications of one 'YY-YY' year with agents and net fees.

    Fails before running with an error naming any missing required column.
    """
    require_columns(apps, NET_REQUIRED_APPLICATION_COLUMNS, "applications")
    require_columns(agents, NET_REQUIRED_AGENT_COLUMNS, "agent_links")
    require_columns(fees, NET_REQUIRED_FEE_COLUMNS, "fee_lines")
    app_columns = list(apps.columns)
    cohort_apps = filter_cohort_short(apps, cohort, rules.short_year_start_month).withColumn(
        "Application_Year", academic_year_short("application_date", rules.short_year_start_month))
    agents_first = dedupe_agents(agents.select("banner_id", *AGENT_FIELDS, *ORDER))
    joined = join_agents(cohort_apps, agents_first, match_null_keys=rules.match_null_keys)
    net = fee_net_amount(fees)
    joined = join_fee_metrics(joined, net)
    joined = fill_money_zero(joined, ("Tuition_Fees", "Fees_Deductions", "Net_Amount"))
    return joined.select(*app_columns, "Application_Year", *AGENT_FIELDS,
                         "Tuition_Fees", "Fees_Deductions", "Net_Amount")


def net_report_summary_columns():
    """Aggregates of the one-row net report summary."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.to_date(F.min("application_date")).alias("first_application_date"),
        F.to_date(F.max("application_date")).alias("last_application_date"),
        F.count("agent_code_agency_assisting_application").alias("rows_with_agent_code"),
        F.count_if(F.col("Tuition_Fees") > F.lit(0)).alias("rows_with_tuition"),
    ]
