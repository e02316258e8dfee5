"""Type coercion of raw cell text: junk becomes null instead of failing the job.

Spark runs with ANSI casts, under which ``try_cast('12.0' AS BIGINT)`` is null
while ``try_cast(12.7 AS BIGINT)`` truncates.  Integers are therefore parsed as
decimals first and kept only when whole; amounts are parsed as decimals so
that text such as 'NaN' or '12d' becomes null rather than a float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitledger.functions.text import strip_ws
from admitledger.rules import MONEY_TYPE

_WIDE_DECIMAL = "decimal(38,10)"
# Room for every bigint and for fractions too small for the type above.
_WHOLE_DECIMAL = "decimal(38,19)"

# Text that reads as a missing value in spreadsheet extracts.
MISSING_TEXT = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "#N/A", "<NA>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c) -> Column:
    """Cast to text, keeping nulls as nulls."""
    return _col(c).cast("string")


def coerce_integer(c) -> Column:
    """Whole numbers as bigint; fractions, junk and out-of-range values become null."""
    number = strip_ws(as_text(c)).try_cast(_WHOLE_DECIMAL)
    whole = number == F.floor(number)
    return F.when(whole, number.try_cast("bigint"))


def coerce_integer_zero(c) -> Column:
    """As :func:`coerce_integer`, but junk and null become 0."""
    return F.coalesce(coerce_integer(c), F.lit(0).cast("bigint"))


def coerce_amount(c, money_type: str = MONEY_TYPE) -> Column:
    """Amounts as decimal; junk becomes null."""
    return strip_ws(as_text(c)).try_cast(_WIDE_DECIMAL).try_cast(money_type)


def coerce_amount_zero(c, money_type: str = MONEY_TYPE) -> Column:
    return F.coalesce(coerce_amount(c, money_type), F.lit(0).cast(money_type))


def missing_to_null(c) -> Column:
    """Text that spells a missing value (NA, N/A, NULL, None, '') becomes null."""
    c = as_text(c)
    return F.when(~strip_ws(c).isin(*MISSING_TEXT), c)


_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$"
_MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_text_timestamp(c) -> Column:
    """Timestamp from trimmed text in 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'M/d/yyyy'.

    Leading zeros are optional.  Impossible dates (30 February) and any other
    text give null.  The result is a zone-less timestamp and does not depend on
    the session time zone.
    """
    text = strip_ws(as_text(c))

    def part(pattern, idx):
        return F.regexp_extract(text, pattern, idx)

    def num(pattern, idx):
        value = part(pattern, idx)
        return F.when(value != "", value.cast("int"))

    iso = F.try_make_timestamp_ntz(
        num(_ISO, 1), num(_ISO, 2), num(_ISO, 3),
        F.coalesce(num(_ISO, 4), F.lit(0)), F.coalesce(num(_ISO, 5), F.lit(0)),
        F.coalesce(num(_ISO, 6), F.lit(0)).cast("decimal(16,6)"))
    month_first = F.try_make_timestamp_ntz(
        num(_MONTH_FIRST, 3), num(_MONTH_FIRST, 1), num(_MONTH_FIRST, 2),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return (F.when(text.rlike(_ISO), iso)
            .when(text.rlike(_MONTH_FIRST), month_first))


def coerce_timestamp(c) -> Column:
    """Timestamps kept, text parsed by the declared formats, anything else null."""
    c = _col(c)
    return parse_text_timestamp(c)


def timestamp_text(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss', with the time written even at midnight; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
