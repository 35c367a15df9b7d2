"""Exact monetary arithmetic: decimals throughout, rounded once to cents, ties away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def round_money(amount: Column) -> Column:
    """Round an exact decimal amount to ``decimal(18,2)``."""
    return F.round(amount, 2).cast("decimal(18,2)")


def divide_money(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to cents, or null if ``count`` is 0.

    A sum has the maximum decimal precision, so Spark would round its quotient to six places before
    it is rounded to cents. Narrowing the operands gives the quotient a scale of 22, enough that
    double rounding does not affect the result.
    """
    return round_money(
        try_divide(amount.cast("decimal(22,6)"), count.cast("decimal(15,0)"))
    )


def correct_sign(value: Column) -> Column:
    """Return the absolute value, treating a negative price or quantity as a sign error."""
    return F.abs(value)


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
