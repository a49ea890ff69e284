"""Sales star schema for dashboards: a fact table with customer, product and date dimensions.

Loads are append-only. Surrogate keys never change, so filters and extracts using them stay valid.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import sales_month
from orderloom.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prune_by_keys,
    union_all,
)
from orderloom.operators.measures import count_rows, compute_column_stats
from orderloom.operators.running import with_row_numbers
from orderloom.plans.staged_loads import append_ignore_conflicts
from orderloom.schema import BUSINESS_COLUMNS, BUSINESS_KEY
from orderloom.session import run_concurrently, temporary_tables
from orderloom.sources.datasets import read_sales, read_staged
from orderloom.sources.sales_table import create_scratch_copy
from orderloom.sources.store import Snapshot, Store, Transaction


class Dimension(NamedTuple):
    """A dimension ``table`` with one surrogate ``key`` per null-safe natural key (``member``)."""

    table: str
    key: str
    member: list[str]


FACT_TABLE = "fact_sales"
CUSTOMER_DIM = Dimension("dim_customer", "customer_key", ["customer_name", "country"])
PRODUCT_DIM = Dimension("dim_product", "product_key", ["product_code", "product_line"])
DATE_DIM = Dimension("dim_date", "date_key", ["order_date"])
DIMENSIONS = [DATE_DIM, CUSTOMER_DIM, PRODUCT_DIM]

_DIMENSION_KEYS = [dimension.key for dimension in DIMENSIONS]
_MEMBER_COLUMNS = [name for dimension in DIMENSIONS for name in dimension.member]


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in each dimension."""


def load_star(star: Store, lines: DataFrame) -> int:
    """Atomically append order lines with new business keys, and their new dimension members.

    The first load creates the tables. New members get surrogate keys above the current maximum, in
    natural key order. Existing facts are never updated, and a load with no new lines is a no-op.
    Returns the store version after the load, which is also the inserted facts' ``load_no``.
    """
    change, lines = star.begin(), lines.select(*BUSINESS_COLUMNS)
    with temporary_tables() as materialize_temp:
        if FACT_TABLE in change:
            existing_keys = prune_by_keys(
                change.read(FACT_TABLE).select(*BUSINESS_KEY), lines, BUSINESS_KEY
            )
            lines = materialize_temp(
                lines.join(existing_keys.hint("merge"), BUSINESS_KEY, "left_anti")
            )
            if lines.isEmpty():
                return change.version
        run_concurrently(
            star.spark,
            *(
                partial(_add_members, change, dimension, lines)
                for dimension in DIMENSIONS
            ),
        )
        facts = change.append(FACT_TABLE, _to_fact_rows(change, lines))
        counts = count_rows(lines=lines, facts=facts)
    if counts["facts"] != counts["lines"]:
        raise ReferentialIntegrityError(
            f"a member has several keys in the star at {star.location}"
        )
    check_referential_integrity(change, facts)
    change.commit()
    return change.version


def check_referential_integrity(star: Snapshot, facts: DataFrame) -> None:
    """Raise an error unless every fact row matches exactly one row in each dimension.

    Foreign keys are aggregated map-side, so a hot key collapses to one row before the shuffle.
    """

    def build_key_struct(dimension: Dimension) -> Column:
        key = F.col(dimension.key).cast("bigint")
        return F.struct(F.lit(dimension.table).alias("dimension"), key.alias("key"))

    foreign_keys = facts.select(
        F.explode(F.array(*map(build_key_struct, DIMENSIONS))).alias("entry")
    )
    dimension_keys = (
        star.read(dimension.table).select(
            build_key_struct(dimension).alias("entry"), F.lit(True).alias("is_member")
        )
        for dimension in DIMENSIONS
    )
    violation = (
        union_all(foreign_keys, *dimension_keys)
        .groupBy("entry.dimension", "entry.key")
        .agg(F.count("is_member").alias("members"), F.count("*").alias("rows"))
        .filter("members != 1 AND rows > members")
        .first()
    )
    if violation:
        raise ReferentialIntegrityError(
            f"{violation.dimension} has {violation.members} members for key {violation.key}"
        )


def read_star(star: Snapshot) -> DataFrame:
    """Return the fact table joined to all of its dimensions."""
    df = star.read(FACT_TABLE)
    for dimension in DIMENSIONS:
        df = df.join(_read_dimension_lookup(star, dimension), dimension.key)
    return df


def _add_members(change: Transaction, dimension: Dimension, lines: DataFrame) -> None:
    members = lines.select(*dimension.member).distinct()
    max_key = 0
    if dimension.table in change:
        existing = change.read(dimension.table)
        members = null_safe_join(members, existing, dimension.member, "left_anti")
        max_key = compute_column_stats(existing, dimension.key)[0].high or 0
    if dimension is DATE_DIM:
        new_rows = _build_date_dimension(members)
    else:
        surrogate_key = (F.col("place") + max_key).alias(dimension.key)
        new_rows = with_row_numbers(members, dimension.member).select(
            surrogate_key, *dimension.member
        )
    change.append(dimension.table, new_rows)


def _build_date_dimension(dates: DataFrame) -> DataFrame:
    return dates.select(
        _date_key().alias(DATE_DIM.key),
        "order_date",
        sales_month(),
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        (F.weekday("order_date") + 1).alias("iso_weekday"),
    )


def _date_key() -> Column:
    return F.expr(
        "year(order_date) * 10000 + month(order_date) * 100 + day(order_date)"
    )


def _to_fact_rows(change: Transaction, lines: DataFrame) -> DataFrame:
    facts = lines.withColumn(DATE_DIM.key, _date_key())
    for dimension in (CUSTOMER_DIM, PRODUCT_DIM):
        facts = null_safe_join(
            facts, _read_dimension_lookup(change, dimension), dimension.member, "left"
        )
    return facts.drop(*_MEMBER_COLUMNS).withColumn("load_no", F.lit(change.version + 1))


def _read_dimension_lookup(star: Snapshot, dimension: Dimension) -> DataFrame:
    """Read a dimension and broadcast it if small. Large dimensions rely on AQE for join skew."""
    members = star.read(dimension.table)
    return broadcast_if_small(members, members.count())


def run_build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales star schema, load the staged rows incrementally, and return the facts."""
    star = Store.scratch(spark)
    initial_version, inserted = run_concurrently(
        spark,
        partial(load_star, star, read_sales(spark, data_dir)),
        partial(
            append_ignore_conflicts,
            create_scratch_copy(spark, data_dir),
            read_staged(spark, data_dir),
        ),
    )
    load_star(star, inserted)
    is_new = (F.col("load_no") > initial_version).alias("is_new")
    return read_star(star.snapshot()).select(
        *BUSINESS_KEY,
        *_DIMENSION_KEYS,
        *_MEMBER_COLUMNS,
        "quantity",
        "total_amount",
        is_new,
    )
