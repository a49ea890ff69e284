"""Test numeric string parsing and monetary arithmetic against Python's exact fractions."""

from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions.money import (
    mean_amount,
    percentage,
    ratio,
    sum_amount,
    sum_or_zero,
)
from orderloom.functions.numbers import is_negative, parse_amount, parse_integer
from tests.support import evaluate_column_function, make_df_from_columns

NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?([0159]{1,11}\.?0{0,3}[0459]{0,4}|\.[059]{1,4})([eE][+-]?1?[0-9])? ?",
    fullmatch=True,
)
EDGE_CASES = [
    *[
        "3",
        " 3 ",
        "3.0",
        "007",
        "1e2",
        "5.",
        ".75",
        "-0",
        "0e99",
        "3.7",
        "95.705",
        "-95.705",
    ],
    *["2147483647", "2147483648", "-2147483648", "-2147483649", "9223372036854775807"],
    *["9223372036854775808", "-9223372036854775808", "9.223372036854775807e18", "1e19"],
    *[
        "99999999.994",
        "99999999.995",
        "-99999999.995",
        "0.005",
        "0.0049",
        "1e-400",
        "1e400",
    ],
    *[
        "1." + "0" * 60,
        "1." + "0" * 60 + "1",
        "0.004" + "9" * 60,
        "1" + "0" * 60 + "e-60",
    ],
]
NON_NUMERIC_STRINGS = [
    *[
        None,
        "",
        " ",
        ".",
        "+",
        "e5",
        "1e",
        "x",
        "NaN",
        "inf",
        "1,000",
        "$5",
        "12d",
        "0x1F",
    ],
    *["1 2", "1.2.3", "--1", "\t5", "5\n", "٥"],
]


def round_half_up(value, places):
    """Round a fraction to a Decimal with the given number of places, with ties away from zero."""
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


@pytest.mark.parametrize(("integer_type", "bits"), [("int", 31), ("bigint", 63)])
@given(texts=st.lists(NUMERIC_STRINGS, min_size=60, max_size=60))
@example(texts=EDGE_CASES)
def test_parse_integer_accepts_only_whole_numbers_in_range(
    spark, integer_type, bits, texts
):
    values = [Fraction(Decimal(text)) for text in texts]
    expected = [
        v if v.denominator == 1 and -(2**bits) <= v < 2**bits else None for v in values
    ]
    assert (
        evaluate_column_function(
            spark, partial(parse_integer, integer_type=integer_type), texts
        )
        == expected
    )


@given(texts=st.lists(NUMERIC_STRINGS, min_size=60, max_size=60))
@example(texts=EDGE_CASES)
def test_parse_amount_avoids_double_rounding(spark, texts):
    amounts = [round_half_up(Fraction(Decimal(text)), 2) for text in texts]
    assert evaluate_column_function(spark, parse_amount, texts) == [
        a if abs(a) < 10**8 else None for a in amounts
    ]


@pytest.mark.parametrize(
    "parse", [parse_amount, partial(parse_integer, integer_type="bigint")]
)
def test_non_numeric_strings_parse_to_null(spark, parse):
    assert evaluate_column_function(spark, parse, NON_NUMERIC_STRINGS) == [None] * len(
        NON_NUMERIC_STRINGS
    )


def test_extreme_exponents_parse_without_hanging(spark):
    texts = ["1e-2000000000", "1e2000000000", "0e99999999999"]
    assert evaluate_column_function(spark, parse_amount, texts) == [0, None, 0]
    assert evaluate_column_function(
        spark, partial(parse_integer, integer_type="int"), texts
    ) == [None, None, 0]


def test_is_negative_checks_sign_before_rounding(spark):
    texts = ["-0.001", " -1e-400", "-0.00", "-0e5", "1e-5"]
    assert evaluate_column_function(spark, is_negative, texts) == [
        True,
        True,
        False,
        False,
        False,
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(-999, 999)), min_size=50
    )
)
@example([(1, 8), (-1, 8), (1, -8), (5, 0), (10**17 - 1, 2 * 10**19)])
def test_ratio_and_percentage_match_exact_arithmetic(spark, pairs):
    numerators, denominators = (
        [Decimal(cents).scaleb(-2) for cents in column] for column in zip(*pairs)
    )
    quotients_df = make_df_from_columns(
        spark, part=numerators, whole=denominators
    ).select(ratio("part", "whole"), percentage("part", "whole", places=6))
    assert [tuple(row) for row in quotients_df.collect()] == [
        (
            (round_half_up(Fraction(a, b), 2), round_half_up(Fraction(100 * a, b), 6))
            if b
            else (None, None)
        )
        for a, b in pairs
    ]


def test_percentage_does_not_overflow_on_extreme_growth(spark):
    growth = percentage(F.lit(Decimal("90000000000000.00")), F.lit(Decimal("0.01")))
    assert spark.range(1).select(growth).first()[0] == 9 * 10**17


def test_mean_just_under_half_a_cent_rounds_down(spark):
    amounts_df = spark.range(2_000_000).selectExpr(
        "CAST(IF(id < 999999, 0.01, 0) AS decimal(10,2)) a"
    )
    assert amounts_df.agg(mean_amount("a"), F.round(F.avg("a"), 2)).first() == (
        0,
        Decimal("0.01"),
    )


def test_aggregates_handle_all_null_input(spark):
    nulls_df = spark.range(2).selectExpr("CAST(NULL AS decimal(10,2)) AS a")
    assert nulls_df.agg(
        sum_amount("a"), sum_or_zero("a"), mean_amount("a")
    ).first() == (None, 0, None)
