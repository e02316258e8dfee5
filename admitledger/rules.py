"""Business rules of the enrolment report, kept as plain configuration.

The values below must match the established report exactly (programme code
lists, fee predicates, header map, placeholder columns), so they are written
out as text in one place.  Operators take them as parameters with these as the
defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Programme codes of pre-sessional English courses.
PRE_SESSIONAL_PROGRAMMES = (4287, 4291, 8332, 8383, 8384, 8454, 8802, 8809, 8810, 8811)

# Programme codes of summer schools.
SUMMER_SCHOOL_PROGRAMMES = (9541, 9544, 9546, 9547)

# Study level recoding: taught and research postgraduate codes get report labels.
LEVEL_RECODE = {"PC": "PGT", "PR": "PGR"}

# Fee predicates, all exact and case-sensitive.
TUITION_FEE_TYPE = "Tuition Fees"
PRE_SESSIONAL_FEE_TYPE = "Pre-Sessional Fee Deposit"
SELF_SPONSOR = "SELF"
SELF_SPONSOR_TEXT = "Self"
DEDUCTION_SPONSOR = "DET"
REDUCTION_SPONSOR_TEXT = "Tuition Fee Reduction"
ENROLLED_STATUS = "EN"
CHARGE_TRANSACTION = "T"

# Student number of the ledger's holding account for receipts not yet allocated.
HOLDING_ACCOUNT = 999999999

# Placeholder written into blank agent and residency cells.
PLACEHOLDER = "--"

# Final report columns that are never left blank; blanks get the placeholder.
NEVER_PLACEHOLDER_COLUMNS = ("AGENT_CODE", "AGENT_SOURCE", "AGENT_NAME", "RESIDENCY_DESCRIPTION")

# Name and pathway fields the extracts never carry; the report pads them.
PADDED_TEXT_COLUMNS = ("FORENAME", "MIDDLE_NAMES", "SURNAME", "PATHWAY_1", "PATHWAY_2",
                       "SCHOOL_NAME", "ENQUIRY_DETAIL")

# Ordered map from source headers to final report headers.  Names are compared
# after normalising (trim, collapse runs of white space and underscores, fold
# case), so typed column names such as ``entry_term`` match ``ENTRY TERM``.
FINAL_HEADER_MAP = (
    ("AGENCY CODE", "AGENT_CODE"),
    ("Agent Source", "AGENT_SOURCE"),
    ("AGENCY NAME", "AGENT_NAME"),
    ("Student ID", "APPLICANT_NO"),
    ("FORENAME", "FORENAME"),
    ("MIDDLE_NAMES", "MIDDLE_NAMES"),
    ("SURNAME", "SURNAME"),
    ("PATHWAY_1", "PATHWAY_1"),
    ("PATHWAY_2", "PATHWAY_2"),
    ("SCHOOL_NAME", "SCHOOL_NAME"),
    ("ENQUIRY_DETAIL", "ENQUIRY_DETAIL"),
    ("ENTRY TERM", "ENTRY_TERM"),
    ("DOMICILE DESC", "COUNTRY_OF_DOMICILE"),
    ("RESD_DESC", "RESIDENCY_DESCRIPTION"),
    ("LEVL_CODE", "LEVEL"),
    ("FACULTY NAME", "FACULTY"),
    ("PROGRAM", "PROGRAMME_NAME"),
    ("PROGRAM DESCRIPTION", "PROGRAMME_NAME"),
    ("OnCampus", "MODE"),
    ("LATEST DECISION", "DECISION"),
    ("APDC DESC2", "DECISION_DESCRIPTION"),
    ("APPLICATION DATE", "APPLICATION_DATE"),
    ("Application_Year", "APPLICATION_YEAR"),
    ("PresessionalCourse", "PRES_SESSIONAL_COURSE"),
    ("Summer_School", "SUMMER_SCHOOL"),
    ("Pathway", "PATHWAY"),
    ("Agent_Code_Post_App", "AGENT_CODE_POST_APP"),
    ("Post_App_Agent", "POST_APP_AGENT"),
    ("Tuition_Fees", "TUITION_FEE"),
    ("Scholarship_Discount", "SCHOLARSHIP"),
    ("Commissionable_Amount", "COMMISSIONABLE_AMOUNT"),
    ("Presessional_Fee", "PRES_SESSIONAL_FEE"),
    ("DECISION DATE", "DECISION_DATE"),
    ("Last Institution Code", "LAST_INSTITUTION_CODE"),
    ("ESTS CODE", "ESTS_CODE"),
    ("ESTS DESC", "ESTS_DESC"),
)

# Ordered map of the older report layout, on typed column names.  It renames
# exactly (after trimming) and keeps an existing target over its source.
OLDER_HEADER_MAP = (
    ("Agent Code", "AGENT_CODE"),
    ("Agent Source", "AGENT_SOURCE"),
    ("Agent Name", "AGENT_NAME"),
    ("Student ID", "APPLICANT_NO"),
    ("entry_term", "ENTRY_TERM"),
    ("domicile_desc", "COUNTRY_OF_DOMICILE"),
    ("residence_description", "RESIDENCY_DESCRIPTION"),
    ("levl_code", "LEVEL"),
    ("faculty_name", "FACULTY"),
    ("program", "PROGRAMME_NAME"),
    ("program_description", "PROGRAMME_DESCRIPTION"),
    ("oncampus", "MODE"),
    ("latest_decision", "DECISION"),
    ("apdc_desc2", "DECISION_DESCRIPTION"),
    ("application_date", "APPLICATION_DATE"),
    ("Application_Year", "APPLICATION_YEAR"),
    ("PresessionalCourse", "PRES_SESSIONAL_COURSE"),
    ("Summer_School", "SUMMER_SCHOOL"),
    ("Pathway", "PATHWAY"),
    ("agent_code_post_app", "AGENT_CODE_POST_APP"),
    ("post_app_agent", "POST_APP_AGENT"),
    ("Tuition_Fees", "TUITION_FEE"),
    ("Scholarship_Discount", "SCHOLARSHIP"),
    ("Commissionable_Amount", "COMMISSIONABLE_AMOUNT"),
    ("Presessional_Fee", "PRES_SESSIONAL_FEE"),
    ("decision_date", "DECISION_DATE"),
    ("last_institution_code", "LAST_INSTITUTION_CODE"),
    ("ests_code", "ESTS_CODE"),
    ("ests_desc", "ESTS_DESC"),
)

# Final headers of the modular layout.  An existing target is kept over its source.  The extract's own columns
# for domicile, level and programme are renamed only by the second map, which the report on uploads uses.
MODULAR_HEADER_MAP = (
    ("Agent_Code", "AGENT_CODE"),
    ("Agent_Source", "AGENT_SOURCE"),
    ("Agent_Name", "AGENT_NAME"),
    ("Student_ID", "APPLICANT_NO"),
    ("entry_term", "ENTRY_TERM"),
    ("residence_description", "RESIDENCY_DESCRIPTION"),
    ("faculty_name", "FACULTY"),
    ("oncampus", "MODE"),
    ("latest_decision", "DECISION"),
    ("apdc_desc2", "DECISION_DESCRIPTION"),
    ("application_date", "APPLICATION_DATE"),
    ("Application_Year", "APPLICATION_YEAR"),
    ("PresessionalCourse", "PRES_SESSIONAL_COURSE"),
    ("Summer_School", "SUMMER_SCHOOL"),
    ("Pathway", "PATHWAY"),
    ("agent_code_post_app", "AGENT_CODE_POST_APP"),
    ("post_app_agent", "POST_APP_AGENT"),
    ("Tuition_Fees", "TUITION_FEE"),
    ("Scholarship_Discount", "SCHOLARSHIP"),
    ("Commissionable_Amount", "COMMISSIONABLE_AMOUNT"),
    ("Presessional_Fee", "PRES_SESSIONAL_FEE"),
    ("decision_date", "DECISION_DATE"),
    ("last_institution_code", "LAST_INSTITUTION_CODE"),
    ("ests_code", "ESTS_CODE"),
    ("ests_desc", "ESTS_DESC"),
)
MODULAR_UPLOAD_HEADER_MAP = MODULAR_HEADER_MAP + (
    ("domicile_desc", "COUNTRY_OF_DOMICILE"),
    ("levl_code", "LEVEL"),
    ("program", "PROGRAMME_NAME"),
    ("program_description", "PROGRAMME_DESCRIPTION"),
)

# Columns the records extract is read with, in the current layout.
APPLICATION_COLUMNS = (
    "agency_code", "agency_name", "id", "application_date", "entry_term", "domicile_desc",
    "residence_description", "levl_code", "faculty_name", "program", "program_description",
    "oncampus", "latest_decision", "apdc_desc2", "decision_date", "ests_code", "ests_desc",
    "last_institution_code", "resd_desc",
)

# The four agent fields of a CRM record, keyed by ``banner_id``.
AGENT_FIELDS = (
    "agent_code_agency_assisting_application", "agency_assisting_application",
    "agent_code_post_app", "post_app_agent",
)

# Ledger columns the fee rules read.
FEE_COLUMNS = (
    "student_id", "transaction_type", "sponsor_code", "enrolment_status",
    "original_transaction_value", "fee_type_t", "sponsor_code_t", "programme", "study_level_t",
)

# Source headers each uploaded workbook must carry, by form field.
REQUIRED_HEADERS = {
    "banner_file": (
        "AGENCY CODE", "AGENCY NAME", "ID", "APPLICATION DATE", "ENTRY TERM", "DOMICILE DESC",
        "Residence_Description", "LEVL_CODE", "FACULTY NAME", "PROGRAM", "PROGRAM DESCRIPTION",
        "OnCampus", "LATEST DECISION", "APDC DESC2", "DECISION DATE", "ESTS CODE", "ESTS DESC",
        "Last Institution Code", "RESD_DESC",
    ),
    "dynamics_file": (
        "Banner ID", "Agent_Code_Agency_Assisting_Application", "Agency_Assisting_Application",
        "Agent_Code_Post_App", "Post_App_Agent",
    ),
    "fee04_file": (
        "Student ID", "Transaction Type", "Sponsor Code", "Enrolment Status",
        "Original Transaction Value", "Fee Type(T)", "Sponsor Code(T)", "Programme",
        "Study Level(T)",
    ),
}

# The four money columns of the report, in report order.
MONEY_COLUMNS = ("Tuition_Fees", "Scholarship_Discount", "Commissionable_Amount", "Presessional_Fee")

MONEY_TYPE = "decimal(18,2)"
TOTAL_MONEY_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class ReportRules:
    """Parameters of the report rules; the defaults are the established values."""

    pre_sessional: tuple = PRE_SESSIONAL_PROGRAMMES
    summer_school: tuple = SUMMER_SCHOOL_PROGRAMMES
    placeholder: str = PLACEHOLDER
    year_start_month: int = 8
    short_year_start_month: int = 7
    match_null_keys: bool = True
    level_recode: dict = field(default_factory=lambda: dict(LEVEL_RECODE))


DEFAULT_RULES = ReportRules()
