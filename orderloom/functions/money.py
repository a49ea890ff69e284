"""Exact arithmetic on amounts and counts. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return the quotient rounded to ``places``, or null if the denominator is zero or null."""
    return _rounded_quotient(numerator, denominator, 1, places)


def percentage(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``100 * part / total`` rounded to ``places``, or null if the total is zero or null."""
    return _rounded_quotient(part, total, 100, places)


def growth_percentage(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percentage(current - previous, previous)


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (_column(amount) * 100).cast("bigint")


def sum_amount(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none.

    Cents are summed as 64-bit integers, which Spark stores and shuffles faster than wide decimals.
    The sum is exact up to 92 quadrillion; beyond that the job fails with an overflow.
    """
    return (F.sum(cents(amount)) * Decimal("0.01")).cast(MONEY_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are none."""
    return F.zeroifnull(sum_amount(amount))


def mean_amount(amount: Column | str) -> Column:
    """Average a group's amounts to the cent, avoiding double rounding in ``round(avg(...), 2)``."""
    return ratio(sum_amount(amount), F.count(cents(amount)))


def _rounded_quotient(
    numerator: Column | str, denominator: Column | str, factor: int, places: int
) -> Column:
    # Decimal division rounds its last digit, so subtract the remainder first. This truncates the
    # quotient at one extra decimal place, which never changes the half-up rounding result.
    scaled = _column(numerator).cast("decimal(30,2)") * (factor * 10 ** (places + 1))
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator).cast(
        "decimal(28,0)"
    )
    return F.round(truncated * Decimal(1).scaleb(-places - 1), places).cast(
        f"decimal(20,{places})"
    )


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
