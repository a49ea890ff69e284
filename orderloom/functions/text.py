"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schema import DEFAULTS, DETAIL_COLUMNS

# Null markers written by spreadsheets and export tools. Case- and whitespace-sensitive.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def is_missing(text: Column) -> Column:
    """Check whether a raw string is null or a null marker. Never returns null."""
    return text.isNull() | text.isin(MISSING_TOKENS)


def exceeds_length(text: Column, limit: int) -> Column:
    """Check whether a string exceeds ``limit`` code points. Most short-circuit on byte length."""
    return (F.octet_length(text) > limit) & (F.length(text) > limit)


def replace_missing(text: Column, replacement: str | None) -> Column:
    """Replace missing values with ``replacement``."""
    return F.when(is_missing(text), F.lit(replacement)).otherwise(text)


def is_known(column: str) -> Column:
    """Check whether an optional table column has a non-null, non-default value."""
    value = F.col(column)
    return value.isNotNull() & (value != DEFAULTS[column])


def known(column: str) -> Column:
    """Return an optional table column with its default value replaced by null."""
    return F.when(is_known(column), F.col(column))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def changed_columns(old: Column, new: Column) -> Column:
    """Return the comma-separated detail columns that differ between two order line structs."""
    names = (F.when(~old[name].eqNullSafe(new[name]), name) for name in DETAIL_COLUMNS)
    return F.concat_ws(",", *names)
