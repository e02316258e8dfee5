"""Academic-year labels and cohort date ranges."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def academic_start_year(d, start_month: int = 8) -> Column:
    """Calendar year in which the academic year containing ``d`` starts."""
    d = _col(d)
    return F.year(d) - (F.month(d) < F.lit(start_month)).cast("int")


def academic_year(d, start_month: int = 8) -> Column:
    """'YYYY-YY' label for an academic year starting on the 1st of ``start_month``; null stays null."""
    y = academic_start_year(d, start_month)
    return F.when(_col(d).isNotNull(), F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100))))


def academic_year_short(d, start_month: int = 7) -> Column:
    """'YY-YY' label for an academic year starting on the 1st of ``start_month``; null stays null."""
    y = academic_start_year(d, start_month)
    return F.when(_col(d).isNotNull(),
                  F.format_string("%02d-%02d", F.pmod(y, F.lit(100)), F.pmod(y + 1, F.lit(100))))


def cohort_range(cohort: str, start_month: int = 8) -> tuple[dt.datetime, dt.datetime] | None:
    """[start, end) timestamps of a 'YYYY-YY' cohort, or None if the label can never occur."""
    match = re.fullmatch(r"(\d{4})-(\d{2})", cohort.strip())
    if not match:
        return None
    start_year = int(match.group(1))
    if (start_year + 1) % 100 != int(match.group(2)):
        return None
    return (dt.datetime(start_year, start_month, 1), dt.datetime(start_year + 1, start_month, 1))


def in_cohort(d, cohort: str, start_month: int = 8) -> Column:
    """True when ``d`` falls in the cohort; written as a date range so parquet can skip row groups."""
    bounds = cohort_range(cohort, start_month)
    d = _col(d)
    if bounds is None:
        return F.lit(False)
    start, end = bounds
    return (d >= F.lit(start).cast("timestamp_ntz")) & (d < F.lit(end).cast("timestamp_ntz"))
