"""Calculations on line item amounts. Money uses decimal types to avoid floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.model import MONEY_SUM_TYPE, WIDE_MONEY_TYPE

# Maximum allowed difference between the billed total and quantity times unit price.
AMOUNT_TOLERANCE = Decimal("0.01")


def money_sum(amount: str | Column) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM_TYPE)


def percent_of(part: str | Column, total: str | Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def calculated_total() -> Column:
    """Return quantity times unit price."""
    return (F.col("quantity") * F.col("unit_price")).cast(WIDE_MONEY_TYPE)


def billing_difference() -> Column:
    """Return the billed total minus quantity times unit price."""
    return (F.col("item_total") - F.col("quantity") * F.col("unit_price")).cast(
        WIDE_MONEY_TYPE
    )


def is_amount_mismatch(tolerance: Decimal = AMOUNT_TOLERANCE) -> Column:
    """Check whether the billed total is off by more than ``tolerance``; null if an input is null."""
    return F.abs(billing_difference()) > F.lit(tolerance)


def discount_flag_mismatch(percent: Column) -> Column:
    """Classify a mismatch between the ``discounted`` flag and ``percent``; null if there is none."""
    flag = F.col("discounted")
    return F.when((flag == 0) & (percent > 0), "unflagged_discount").when(
        (flag == 1) & (percent == 0), "flag_without_discount"
    )
