"""Per-student fee metrics from the ledger.

Every metric is a maximum or a sum over a student's lines, so one
``groupBy(student_id)`` with conditional aggregates computes them all.  Spark
aggregates partially before the shuffle; the holding account that carries a
tenth of all lines reaches the exchange as one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitledger.operators.relational import filter_deduction_lines, filter_enrolled_fees
from admitledger.rules import (
    DEDUCTION_SPONSOR,
    MONEY_TYPE,
    PRE_SESSIONAL_FEE_TYPE,
    PRE_SESSIONAL_PROGRAMMES,
    REDUCTION_SPONSOR_TEXT,
    SELF_SPONSOR,
    SELF_SPONSOR_TEXT,
    TUITION_FEE_TYPE,
)

VALUE = "original_transaction_value"


def is_tuition_line() -> Column:
    """Self-funded tuition charge."""
    return ((F.col("fee_type_t") == F.lit(TUITION_FEE_TYPE))
            & (F.col("sponsor_code") == F.lit(SELF_SPONSOR))
            & (F.col("sponsor_code_t") == F.lit(SELF_SPONSOR_TEXT)))


def is_reduction_line() -> Column:
    """Tuition reduction (scholarship) line sponsored by a deduction."""
    return ((F.col("fee_type_t") == F.lit(TUITION_FEE_TYPE))
            & (F.col("sponsor_code") == F.lit(DEDUCTION_SPONSOR))
            & (F.col("sponsor_code_t") == F.lit(REDUCTION_SPONSOR_TEXT)))


def is_deposit_line(codes=PRE_SESSIONAL_PROGRAMMES) -> Column:
    """Self-funded pre-sessional deposit on a pre-sessional programme (sponsor text unchecked)."""
    return (F.col("programme").isin(*codes)
            & (F.col("fee_type_t") == F.lit(PRE_SESSIONAL_FEE_TYPE))
            & (F.col("sponsor_code") == F.lit(SELF_SPONSOR)))


def fee_components(lines: DataFrame, keys: Sequence[str] = ("student_id",),
                   codes=PRE_SESSIONAL_PROGRAMMES) -> DataFrame:
    """Per key: the largest tuition, reduction and deposit values (null when none).

    Lines with a null student are dropped: grouping never credits them.
    """
    v = F.col(VALUE)
    student = keys[-1]
    return (lines.where(F.col(student).isNotNull())
            .groupBy(*keys)
            .agg(F.max(F.when(is_tuition_line(), v)).alias("tuition"),
                 F.max(F.when(is_reduction_line(), v)).alias("reduction"),
                 F.max(F.when(is_deposit_line(codes), v)).alias("deposit")))


def _money(c: Column) -> Column:
    return c.cast(MONEY_TYPE)


def scholarship(reduction: Column) -> Column:
    """Absolute value of the largest reduction line; 0 when there is none."""
    return _money(F.coalesce(F.abs(reduction), F.lit(0)))


def commissionable_floored(tuition: Column, scholarship_amount: Column) -> Column:
    """Tuition (0 when missing) minus scholarship, never below 0."""
    return _money(F.greatest(F.coalesce(tuition, F.lit(0)) - scholarship_amount, F.lit(0)))


def commissionable_signed(tuition: Column, scholarship_amount: Column) -> Column:
    """Tuition minus scholarship; may be negative, null without tuition."""
    return _money(tuition - scholarship_amount)


def _zero_as_null(c: Column) -> Column:
    return F.when(c != F.lit(0), c)


def metrics_from_components(comp: DataFrame, keys: Sequence[str] = ("student_id",)) -> DataFrame:
    """The four report amounts from per-student maxima (tuition, reduction, deposit)."""
    s = scholarship(F.col("reduction"))
    return comp.select(
        *keys,
        _money(_zero_as_null(F.coalesce(F.col("tuition"), F.lit(0)))).alias("Tuition_Fees"),
        _zero_as_null(s).alias("Scholarship_Discount"),
        _zero_as_null(commissionable_floored(F.col("tuition"), s)).alias("Commissionable_Amount"),
        _money(F.col("deposit")).alias("Presessional_Fee"),
    )


def fee_metrics(lines: DataFrame, keys: Sequence[str] = ("student_id",), enrolled_only: bool = True,
                codes=PRE_SESSIONAL_PROGRAMMES) -> DataFrame:
    """The four report amounts per enrolled student, with zero amounts written as null.

    Columns: keys, Tuition_Fees, Scholarship_Discount, Commissionable_Amount,
    Presessional_Fee.  A zero deposit stays 0; a missing deposit is null.
    """
    source = filter_enrolled_fees(lines) if enrolled_only else lines
    return metrics_from_components(fee_components(source, keys, codes), keys)


def fee_metrics_signed(lines: DataFrame, keys: Sequence[str] = ("student_id",),
                       enrolled_only: bool = True, codes=PRE_SESSIONAL_PROGRAMMES) -> DataFrame:
    """Amounts of the modular report: signed commissionable amount, scholarship 0 when none."""
    source = filter_enrolled_fees(lines) if enrolled_only else lines
    comp = fee_components(source, keys, codes)
    s = scholarship(F.col("reduction"))
    return comp.select(
        *keys,
        _money(F.col("tuition")).alias("Tuition_Fees"),
        s.alias("Scholarship_Discount"),
        commissionable_signed(F.col("tuition"), s).alias("Commissionable_Amount"),
        _money(F.col("deposit")).alias("Presessional_Fee"),
    )


def fee_tuition(lines: DataFrame) -> DataFrame:
    comp = fee_components(filter_enrolled_fees(lines))
    return comp.select("student_id", _money(F.col("tuition")).alias("tuition"))


def fee_scholarship(lines: DataFrame) -> DataFrame:
    comp = fee_components(filter_enrolled_fees(lines))
    return comp.select("student_id", scholarship(F.col("reduction")).alias("scholarship"))


def fee_presessional(lines: DataFrame, codes=PRE_SESSIONAL_PROGRAMMES) -> DataFrame:
    comp = fee_components(filter_enrolled_fees(lines), codes=codes)
    return comp.select("student_id", _money(F.col("deposit")).alias("deposit"))


def commissionable_amounts(lines: DataFrame, signed: bool = False) -> DataFrame:
    comp = fee_components(filter_enrolled_fees(lines))
    s = scholarship(F.col("reduction"))
    amount = (commissionable_signed(F.col("tuition"), s) if signed
              else commissionable_floored(F.col("tuition"), s))
    return comp.select("student_id", amount.alias("amount"))


def fee_net_amount(lines: DataFrame, keys: Sequence[str] = ("student_id",)) -> DataFrame:
    """Per student with enrolled deduction lines: largest value, sum of negatives, and their sum.

    Exact copies are separate lines, so they add to the deductions.
    """
    v = F.col(VALUE)
    student = keys[-1]
    tuition = F.max(v)
    deductions = F.coalesce(F.sum(F.when(v < F.lit(0), v)), F.lit(0))
    agg = (filter_deduction_lines(lines).where(F.col(student).isNotNull())
           .groupBy(*keys).agg(tuition.alias("_t"), deductions.alias("_d")))
    return agg.select(*keys,
                      _money(F.col("_t")).alias("Tuition_Fees"),
                      _money(F.col("_d")).alias("Fees_Deductions"),
                      _money(F.col("_t") + F.col("_d")).alias("Net_Amount"))
