"""Sales table schema, source field mappings and validation rules."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES_TABLE = "raw_sales"
SALES_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("order_number", LongType(), nullable=False),
        StructField("order_line_number", IntegerType(), nullable=False),
        StructField("order_date", DateType(), nullable=False),
        StructField("status", StringType()),
        StructField("product_code", StringType(), nullable=False),
        StructField("product_line", StringType()),
        StructField("customer_name", StringType()),
        StructField("country", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(10, 2)),
        StructField("total_amount", DecimalType(10, 2)),
        StructField("deal_size", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

BUSINESS_KEY = ["order_number", "order_line_number"]
BUSINESS_COLUMNS = [
    name for name in SALES_SCHEMA.names if name not in ("id", "created_at")
]
DETAIL_COLUMNS = [name for name in BUSINESS_COLUMNS if name not in BUSINESS_KEY]

# Maps raw string fields from the source to target columns. CSV headers are uppercase.
FIELD_COLUMNS = {
    "ordernumber": "order_number",
    "orderlinenumber": "order_line_number",
    "orderdate": "order_date",
    "status": "status",
    "productcode": "product_code",
    "productline": "product_line",
    "customername": "customer_name",
    "country": "country",
    "quantityordered": "quantity",
    "priceeach": "unit_price",
    "sales": "total_amount",
    "dealsize": "deal_size",
}
FIELDS = list(FIELD_COLUMNS)

# Defaults applied during cleaning to missing values in optional string columns.
DEFAULTS = {
    "status": "Unknown",
    "product_line": "Uncategorized",
    "customer_name": "Unknown Customer",
    "country": "Unknown",
    "deal_size": "Unknown",
}

# Maximum length of each string column, in code points.
MAX_TEXT_LENGTHS = {
    "status": 50,
    "product_code": 50,
    "product_line": 100,
    "customer_name": 255,
    "country": 100,
    "deal_size": 20,
}


class Rule(NamedTuple):
    """A row-level constraint. Like a SQL CHECK, it is violated only if ``check`` is false."""

    kind: str
    column: str
    check: str


# Amount thresholds account for rounding on write: to cents, with ties away from zero.
SALES_RULES = [
    *(
        Rule("not_null", name, f"{name} IS NOT NULL")
        for name in BUSINESS_COLUMNS
        if not SALES_SCHEMA[name].nullable
    ),
    Rule("range", "quantity", "quantity > 0"),
    Rule("range", "unit_price", "unit_price > -0.005"),
    Rule("range", "total_amount", "total_amount > -0.005"),
    *(
        Rule("length", name, f"length({name}) <= {limit}")
        for name, limit in MAX_TEXT_LENGTHS.items()
    ),
    Rule(
        "overflow",
        "order_line_number",
        "order_line_number BETWEEN -2147483648 AND 2147483647",
    ),
    Rule("overflow", "quantity", "quantity BETWEEN -2147483648 AND 2147483647"),
    Rule("overflow", "unit_price", "abs(unit_price) < 99999999.995"),
    Rule("overflow", "total_amount", "abs(total_amount) < 99999999.995"),
]


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(f"the input lacks the columns: {', '.join(missing)}")
