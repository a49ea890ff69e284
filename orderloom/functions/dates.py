"""Date parsing and calendar month expressions.

Each date format is a regex matched against the entire string, so parsing is independent of the run
date and the session time zone, and a bare number is never mistaken for a year.
"""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Valid order years range from 1678 to 2261.
_YEAR = r"(2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(0?[1-9]|[12]\d|3[01])"
_MONTH_NAME = rf"((?i:{'|'.join(MONTH_NAMES)}))"
_TIME_24H = r" (?:[01]?\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d"

# Fallback for strings that ``parse_date`` rejects. Returns a struct of ``date`` and ``reading``
# (the matched format's name), or null.
DateParser = Callable[[Column], Column]


class DateFormat(NamedTuple):
    """A regex-based date format.

    ``pattern`` has three capture groups, and ``groups`` gives their year, month and day order.
    ``century`` is the prefix for a two-digit year.
    """

    pattern: str
    groups: str
    century: str = ""


# Formats accepted during cleaning. Day-first applies only when month-first doesn't match.
NUMERIC_FORMATS = [
    DateFormat(rf"{_MONTH}/{_DAY}/{_YEAR}(?:{_TIME_24H}(?:{_SECONDS})?)?", "mdy"),
    DateFormat(rf"{_YEAR}-{_MONTH}-{_DAY}(?:{_TIME_24H}{_SECONDS})?", "ymd"),
    DateFormat(rf"{_YEAR}-(\d\d)-(\d\d)T(?s:.*)", "ymd"),
    DateFormat(rf"{_YEAR}(\d\d)(\d\d)", "ymd"),
    DateFormat(rf"{_YEAR}/{_MONTH}/{_DAY}", "ymd"),
    DateFormat(rf"{_DAY}/{_MONTH}/{_YEAR}", "dmy"),
]
SHORT_YEAR_FORMAT = DateFormat(rf"{_MONTH}/{_DAY}/(\d\d)", "mdy", century="20")
MONTH_NAME_FORMAT = DateFormat(rf"{_MONTH_NAME} {_DAY}, {_YEAR}", "mdy")

_FULL_MONTH = (
    "(?=(?i:january|february|march|april|may|june"
    "|july|august|september|october|november|december) )"
    rf"{_MONTH_NAME}[A-Za-z]*+"
)
_WEEKDAY = "(?i:monday|tuesday|wednesday|thursday|friday|saturday|sunday)"
_TIME_12H = r" (?:0?[1-9]|1[0-2]):[0-5]\d (?i:am|pm)"

# Additional full-date formats that a load can opt in to.
LENIENT_FORMATS = {
    "iso_with_minutes": DateFormat(rf"{_YEAR}-{_MONTH}-{_DAY}{_TIME_24H}", "ymd"),
    "twelve_hour_clock": DateFormat(rf"{_MONTH}/{_DAY}/{_YEAR}{_TIME_12H}", "mdy"),
    "full_month_name": DateFormat(rf"{_FULL_MONTH} {_DAY}, {_YEAR}", "mdy"),
    "weekday_first": DateFormat(rf"{_WEEKDAY}, {_DAY} {_FULL_MONTH} {_YEAR}", "dmy"),
    "dashed_month_name": DateFormat(rf"{_DAY}-{_MONTH_NAME}-{_YEAR}", "dmy"),
    "dotted_month_first": DateFormat(rf"{_MONTH}\.{_DAY}\.{_YEAR}", "mdy"),
    "dotted_day_first": DateFormat(rf"{_DAY}\.{_MONTH}\.{_YEAR}", "dmy"),
}

_SEPARATOR = r"[\s,./_-]++"
_ORDINAL_DAY = rf"{_DAY}(?i:st|nd|rd|th)?"
_SPELLED_MONTH = (
    rf"(?<![A-Za-z]){_MONTH_NAME}(?i:uary|ruary|ch|il|e|y|ust|tember|t|ober|ember)?"
)


def _unanchored_format(pattern: str, groups: str, century: str = "") -> DateFormat:
    """Build a format that allows surrounding text, such as a weekday, time or time zone."""
    return DateFormat(rf"(?s:.*?)(?<![\d:]){pattern}(?![\d:])(?s:.*)", groups, century)


# Best-effort formats, from least to most ambiguous. The last two default to the 1st of the month.
FREE_TEXT_FORMATS = {
    "year_month_day": _unanchored_format(
        rf"{_YEAR}{_SEPARATOR}{_MONTH}{_SEPARATOR}{_DAY}", "ymd"
    ),
    "day_month_name": _unanchored_format(
        rf"{_ORDINAL_DAY}(?: of)?(?:{_SEPARATOR})?{_SPELLED_MONTH}(?:{_SEPARATOR})?{_YEAR}",
        "dmy",
    ),
    "month_name_day": _unanchored_format(
        rf"{_SPELLED_MONTH}{_SEPARATOR}{_ORDINAL_DAY}(?:{_TIME_24H}{_SECONDS}[ A-Z]*?)?{_SEPARATOR}{_YEAR}",
        "mdy",
    ),
    "year_month_name": _unanchored_format(
        rf"{_YEAR}{_SEPARATOR}{_SPELLED_MONTH}{_SEPARATOR}{_DAY}", "ymd"
    ),
    "dotted_day_first": _unanchored_format(rf"{_DAY}\. ?{_MONTH}\. ?{_YEAR}", "dmy"),
    "month_day_year": _unanchored_format(
        rf"{_MONTH}{_SEPARATOR}{_DAY}{_SEPARATOR}{_YEAR}", "mdy"
    ),
    "day_month_year": _unanchored_format(
        rf"{_DAY}{_SEPARATOR}{_MONTH}{_SEPARATOR}{_YEAR}", "dmy"
    ),
    "compact_timestamp": _unanchored_format(rf"{_YEAR}(\d\d)(\d\d)(?:\d{{6}})?", "ymd"),
    "month_name_short_year": _unanchored_format(
        rf"{_DAY}{_SEPARATOR}{_SPELLED_MONTH}{_SEPARATOR}(\d\d)", "dmy", "20"
    ),
    "month_first_short_year": _unanchored_format(
        rf"{_MONTH}[/-]{_DAY}[/-](\d\d)", "mdy", "20"
    ),
    "day_first_short_year": _unanchored_format(
        rf"{_DAY}[./-]{_MONTH}[./-](\d\d)", "dmy", "20"
    ),
    "month_name_only": DateFormat(rf"{_SPELLED_MONTH}{_SEPARATOR}{_YEAR}", "my"),
    "month_only": DateFormat(rf"{_YEAR}[/-]{_MONTH}", "ym"),
}


def parse_date(text: Column) -> Column:
    """Parse a date string, returning null for invalid dates and unsupported formats."""
    return F.coalesce(
        _parse_with_formats(text, *NUMERIC_FORMATS),
        _parse_with_formats(text, SHORT_YEAR_FORMAT),
        _parse_with_formats(text, MONTH_NAME_FORMAT),
    )


def parse_day_first(text: Column) -> Column:
    """Parse as day/month/year, even where ``parse_date`` would prefer month-first."""
    return _parse_with_formats(
        text, *(fmt for fmt in NUMERIC_FORMATS if fmt.groups == "dmy")
    )


def lenient_date(text: Column) -> Column:
    """Return the first valid ``LENIENT_FORMATS`` match as a struct of ``date`` and ``reading``.

    Times and weekdays are discarded. Any other input returns null, including serial dates.
    """
    return _first_successful_parse(
        {name: _parse_with_formats(text, fmt) for name, fmt in LENIENT_FORMATS.items()}
    )


def guess_date(text: Column) -> Column:
    """Infer a date from free text, returning a struct of ``date`` and ``reading``, or null.

    Parsing is best-effort. Five digits are treated as a spreadsheet serial date, and ten or
    thirteen as a Unix timestamp. Strings with no month (``now``, ``11:45``, ``2024``) or an
    invalid day (``2/30/2024``) return null.
    """
    serial = _extract_leading_int(text, r"(\d{5})(?:\.\d*)?")
    epoch_seconds = _extract_leading_int(text, r"(1\d{9})(?:\d{3}|\.\d*)?")
    candidates = {
        name: _parse_with_formats(text, fmt) for name, fmt in FREE_TEXT_FORMATS.items()
    } | {
        "day_serial": F.date_add(F.lit("1899-12-30").cast("date"), serial),
        "unix_time": F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int")),
    }
    return _first_successful_parse(candidates)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def sales_month() -> Column:
    """Return the month of ``order_date``, aliased as ``sales_month``."""
    return month_start("order_date").alias("sales_month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def _first_successful_parse(candidates: Mapping[str, Column]) -> Column:
    attempts = F.array(
        *(
            F.struct(date.alias("date"), F.lit(name).alias("reading"))
            for name, date in candidates.items()
        )
    )
    return F.get(F.filter(attempts, lambda attempt: attempt["date"].isNotNull()), 0)


def _parse_with_formats(text: Column, *formats: DateFormat) -> Column:
    """Parse with the first matching format; all formats must use the same year and month notation.

    A single regex tries every format and rewrites the string as ``year-month-day``. The other
    formats' capture groups stay empty, and a string that matches none loses all its digits.
    """

    def build_backreferences(part: str) -> str:
        return "".join(
            f"${3 * index + fmt.groups.index(part) + 1}"
            for index, fmt in enumerate(formats)
            if part in fmt.groups
        )

    alternation = "|".join(fmt.pattern for fmt in formats)
    replacement = f"{formats[0].century}{build_backreferences('y')}-{build_backreferences('m')}-{build_backreferences('d') or 1}"
    normalized = F.regexp_replace(
        text, rf"\A(?: *+(?:{alternation}) *+\z|(?s:.*))", replacement
    )
    if _MONTH_NAME in alternation:
        parts = F.split(normalized, "-")
        # lower() would make each executor load Unicode tables first, which takes seconds.
        month_name = F.translate(parts[1], ascii_uppercase, ascii_lowercase)
        month = F.find_in_set(month_name, F.lit(",".join(MONTH_NAMES)))
        normalized = F.concat_ws("-", parts[0], month, parts[2])
    return normalized.try_cast("date")


def _extract_leading_int(text: Column, pattern: str) -> Column:
    pattern = rf"\A *+{pattern} *+\z"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).cast("int"))
