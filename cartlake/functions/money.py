"""Exact monetary arithmetic. Sums of doubles depend on partitioning, so amounts are summed as cents or decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(18,2)"
MAX_AMOUNT = 1e16

_OVERFLOW_ERROR_SQL = f"raise_error('An amount does not fit {MONEY_TYPE}')"


def to_money_sql(amount: str) -> str:
    """Cast an amount to ``MONEY_TYPE``, rounding half away from zero. Overflow raises regardless of ANSI mode."""
    return f"coalesce(try_cast({amount} AS {MONEY_TYPE}), IF(abs(double({amount})) < double('inf'), {_OVERFLOW_ERROR_SQL}, NULL))"


def to_money(amount: str) -> Column:
    return expr(to_money_sql(amount))


def to_money_or_zero(amount: str) -> Column:
    """Round an amount to cents, treating null as 0."""
    return to_money(f"coalesce({amount}, 0)")


def to_cents_sql(amount: str) -> str:
    """Convert a floating-point amount to integer cents, rounding half away from zero.

    Spark casts double to decimal via a string, so that path is used only for fractional cents or very large amounts.
    """
    rounded_cents = f"rint({amount} * 100)"
    is_whole_cents = f"abs({amount}) < 1e13 AND {rounded_cents} / 100 = {amount}"
    return f"IF({is_whole_cents}, bigint({rounded_cents}), bigint({to_money_sql(amount)} * 100))"


def sum_cents_as_money_sql(cents: str) -> str:
    """Aggregate: sum integer cents into an amount. Raises on overflow, where ``sum`` would wrap with ANSI mode off."""
    return f"coalesce(try_sum({cents}), IF(count({cents}) > 0, {_OVERFLOW_ERROR_SQL}, NULL)) * 0.01"


def sum_rounded_amounts(amount: str) -> Column:
    """Aggregate: round each floating-point amount to cents and sum exactly, returning 0 if all are null."""
    return to_money_or_zero(sum_cents_as_money_sql(to_cents_sql(amount)))


def sum_money(amount: str) -> Column:
    """Aggregate: sum amounts that already have an exact numeric type, returning 0 if all are null."""
    return to_money_or_zero(f"sum({amount})")


def rounded_ratio_sql(numerator: str, count: str) -> str:
    """Divide an exact number by a count, returning a double rounded to two decimal places, or null if the count is 0.

    Rounds half away from zero using integer division, because a floating-point or limited-precision decimal
    quotient can round in the wrong direction near a tie.
    """
    rounding_offset = f"IF({numerator} < 0, -({count}), {count})"
    return f"((({numerator}) * 200 + {rounding_offset}) DIV NULLIF(2 * ({count}), 0)) / 100"
