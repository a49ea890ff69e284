"""Exact parsing of strings into integers and monetary amounts.

Spark's casts are both too lenient (tabs, non-ASCII digits, ``12d``) and too strict (``3.0`` as an
integer), so input is validated with a regex. Values never pass through floating point; a double is
used only to check magnitude, since casting exponents such as ``1e-20000000`` to decimal would take
minutes or fail. Plain numbers take a fast path that skips these checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_PLAIN_INTEGER = r"\A\d{1,18}\z"
_PLAIN_AMOUNT = r"\A\d{1,8}\.\d\d\z"


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse an integer (``7``, ``+7.0``, ``0.7e1``); null if invalid or out of the type's range."""
    digits_before_point = F.length(F.regexp_extract(text, r"\A *[+-]?(\d*)", 1))
    digits_to_last_nonzero = F.length(
        F.rtrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    )
    exponent = F.zeroifnull(
        F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double")
    )
    is_integral = digits_to_last_nonzero <= digits_before_point + exponent
    rounded = text.try_cast("decimal(20,0)").try_cast(integer_type)
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast(integer_type))
        .when(~text.rlike(_NUMBER), None)
        .when(digits_to_last_nonzero == 0, 0)
        .when(is_integral & (_magnitude(text) < 1e19), rounded)
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding once to cents; null if invalid or out of range."""
    magnitude = _magnitude(text)
    return (
        F.when(text.rlike(_PLAIN_AMOUNT), text)
        .when(~text.rlike(_NUMBER), None)
        .when(magnitude < 0.001, "0")
        .when(magnitude < 1e9, text)
        .try_cast("decimal(10,2)")
    )


def is_negative(number_text: Column) -> Column:
    """Check whether a number is negative before rounding: ``-0.001`` is, ``-0.00`` is not."""
    return number_text.contains("-") & number_text.rlike(r"\A *+-[0.]*+[1-9]")


def _magnitude(number_text: Column) -> Column:
    return F.abs(number_text.try_cast("double"))
