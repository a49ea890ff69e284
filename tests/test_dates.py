"""Tests for parsing date strings."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.functions.dates import (
    guess_date,
    lenient_date,
    parse_date,
    parse_day_first,
)
from orderloom.plans.feeds import recover_dates
from tests.support import (
    evaluate_column_function,
    make_table_df,
    record,
    settings,
    collect_tuples,
)

DAY = date(2003, 2, 24)
ACCEPTED_DATES = {
    "2/24/2003 0:00": DAY,
    "02/24/2003": DAY,
    "2/24/2003 23:59:59": DAY,
    "  2/24/2003 ": DAY,
    "2003-2-24": DAY,
    "2003-02-24 7:05:00": DAY,
    "2003-02-24T23:30:00-08:00": DAY,
    "2003-02-24T": DAY,
    "20030224": DAY,
    "2003/2/24": DAY,
    "2/24/03": DAY,
    "fEB 24, 2003": DAY,
    "24/02/2003": DAY,
    "1/2/2003": date(2003, 1, 2),
    "2/24/95": date(2095, 2, 24),
    "2/29/2024": date(2024, 2, 29),
    "1/1/1678": date(1678, 1, 1),
    "12/31/2261": date(2261, 12, 31),
    "Dec 30, 2011": date(2011, 12, 30),
}
REJECTED_DATES = [
    *[
        None,
        "",
        " ",
        "now",
        "10:30",
        "2003",
        "37676",
        "2003-02",
        "12/31/1677",
        "1/1/2262",
    ],
    *[
        "13/13/2003",
        "2/30/2003",
        "2/29/2023",
        "20031301",
        "2003-00-10T",
        "31/4/2003",
        "24/2/03",
    ],
    *[
        "1/2/2003 24:00",
        "1/2/2003 1:60",
        "1/2/2003 1:5",
        "2003-2-24 7:05",
        "24/2/2003 0:00",
    ],
    *[
        "2003-2-24T10:00",
        "February 24, 2003",
        "Feb 24 2003",
        "2/24/2003\n",
        "\t2/24/2003",
    ],
    "٢/24/2003",
]
INFERRED_FORMATS = {
    "Monday, February 24th, 2003": "month_name_day",
    "Mon Feb 24 10:30:00 UTC 2003": "month_name_day",
    "24th of February 2003": "day_month_name",
    "24FEB2003": "day_month_name",
    "24-Feb-03": "month_name_short_year",
    "2003 Feb 24": "year_month_name",
    "24.02.2003": "dotted_day_first",
    "2003.02.24 10:30": "year_month_day",
    "2-24-2003 1:30 PM": "month_day_year",
    "24/2/2003 0:00": "day_month_year",
    "20030224103000": "compact_timestamp",
    "24/2/03": "day_first_short_year",
    "37676": "day_serial",
    "37676.5": "day_serial",
    "1046082600": "unix_time",
}


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parses_accepted_formats_in_any_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            dict(
                zip(
                    ACCEPTED_DATES,
                    evaluate_column_function(spark, parse_date, list(ACCEPTED_DATES)),
                )
            )
            == ACCEPTED_DATES
        )


def test_parse_date_returns_null_for_invalid_or_unsupported_input(spark):
    assert dict(
        zip(REJECTED_DATES, evaluate_column_function(spark, parse_date, REJECTED_DATES))
    ) == dict.fromkeys(REJECTED_DATES)


@given(
    st.lists(st.dates(date(1678, 1, 1), date(2261, 12, 31)), min_size=100, max_size=100)
)
def test_formatted_dates_round_trip(spark, dates):
    formats = [
        "%m/%d/%Y",
        "%m/%d/%Y 9:05",
        "%Y-%m-%d",
        "%Y%m%d",
        "%Y/%m/%d",
        "%b %d, %Y",
    ]
    date_strings = [day.strftime(fmt) for fmt in formats for day in dates]
    assert evaluate_column_function(spark, parse_date, date_strings) == dates * len(
        formats
    )


def test_parse_day_first_accepts_only_day_first_dates(spark):
    parsed_dates = evaluate_column_function(
        spark, parse_day_first, ["1/2/2003", "2/24/2003", "2003-01-02"]
    )
    assert parsed_dates == [date(2003, 2, 1), None, None]


def test_guess_date_returns_date_and_inferred_format(spark):
    guesses = evaluate_column_function(spark, guess_date, list(INFERRED_FORMATS))
    assert dict(zip(INFERRED_FORMATS, guesses)) == {
        text: (DAY, format_name) for text, format_name in INFERRED_FORMATS.items()
    }


def test_guess_date_returns_null_for_invalid_dates(spark):
    date_strings = [
        None,
        "now",
        "11:45",
        "2024",
        "2/30/2024",
        "13/13/2024",
        "2024-13-01",
    ]
    assert evaluate_column_function(spark, guess_date, date_strings) == [None] * len(
        date_strings
    )


def test_recover_dates_skips_parsed_and_missing_values(spark):
    date_strings = ["2/24/2003", "N/A", None, "March 2003", "soon"]
    records_df = make_table_df(
        spark,
        "extract_rows",
        (record(n, orderdate=text) for n, text in enumerate(date_strings)),
    )
    assert collect_tuples(recover_dates(records_df)) == [
        (3, "March 2003", date(2003, 3, 1), "month_name_only"),
        (4, "soon", None, None),
    ]


def test_lenient_date_returns_date_and_matched_format(spark):
    feb_4 = date(2003, 2, 4)
    expected = {
        "2003-02-04 10:30": (feb_4, "iso_with_minutes"),
        "2/4/2003 1:30 PM": (feb_4, "twelve_hour_clock"),
        " FEBRUARY 4, 2003 ": (feb_4, "full_month_name"),
        "Tuesday, 4 February 2003": (feb_4, "weekday_first"),
        "04-Feb-2003": (feb_4, "dashed_month_name"),
        "04.02.2003": (date(2003, 4, 2), "dotted_month_first"),
        "24.02.2003": (DAY, "dotted_day_first"),
    }
    assert (
        dict(
            zip(expected, evaluate_column_function(spark, lenient_date, list(expected)))
        )
        == expected
    )


def test_lenient_date_returns_null_for_invalid_or_unsupported_input(spark):
    invalid = [
        "February 30, 2003",
        "31.04.2003",
        "2003-02-04 24:00",
        "2/4/2003 13:30 PM",
    ]
    unsupported = [
        None,
        "",
        "37656",
        "2003",
        "February 2003",
        "Febtember 4, 2003",
        "on 04-Feb-2003",
    ]
    assert set(
        evaluate_column_function(spark, lenient_date, invalid + unsupported)
    ) == {None}
