"""Validate and load batches of typed staging rows, ordered by ``stage_id``."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import filter_by_keys, union_all
from orderloom.operators.measures import to_literal_columns, count_rows
from orderloom.operators.running import with_running_totals
from orderloom.operators.validation import (
    count_duplicate_keys,
    count_violations,
    split_by_rules,
)
from orderloom.schema import (
    BUSINESS_COLUMNS,
    DETAIL_COLUMNS,
    BUSINESS_KEY,
    SALES_TABLE,
    SALES_RULES,
)
from orderloom.session import materialize, run_concurrently
from orderloom.sources.datasets import read_sales, read_staged
from orderloom.sources.sales_table import (
    SalesChange,
    SalesTable,
    create_partitioned_copy,
    create_scratch_copy,
)

INVALID_ROWS_TABLE = "invalid_rows"
BATCH_LOG_TABLE = "batch_log"


def validate_contract(staged: DataFrame) -> DataFrame:
    """Count the staged rows that violate the sales table's rules, by rule and column."""
    _, invalid = split_by_rules(staged)
    return count_violations(invalid).unionByName(count_duplicate_keys(staged))


def find_rule_violations(staged: DataFrame, kind: str) -> DataFrame:
    """Return one row per rule violation of the given kind, with the invalid value as a string."""
    rules = [rule for rule in SALES_RULES if rule.kind == kind]
    _, invalid = split_by_rules(staged, rules)
    when_clauses = " ".join(
        f"WHEN '{rule.column}' THEN string({rule.column})" for rule in rules
    )
    return invalid.select("*", F.inline("broken_rules")).selectExpr(
        "stage_id",
        "batch_id",
        "column_name",
        f"CASE column_name {when_clauses} END AS offered_value",
    )


def find_key_conflicts(staged: DataFrame, sales: DataFrame) -> DataFrame:
    """Find staged business keys that are duplicated or already stored, including invalid rows."""
    staged_keys = (
        staged.dropna(subset=BUSINESS_KEY)
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("stage_id").alias("first_stage_id"),
            F.count_distinct(F.struct(*DETAIL_COLUMNS)).alias("distinct_versions"),
        )
    )
    return staged_keys.join(
        lookup_stored_ids(sales, staged), BUSINESS_KEY, "left"
    ).filter("staged_rows > 1 OR stored_id IS NOT NULL")


def lookup_stored_ids(sales: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``stored_id`` for incoming business keys that exist, using the incoming key types."""
    incoming_schema = incoming.schema
    join_keys = [
        F.col(name).cast(incoming_schema[name].dataType).alias(name)
        for name in BUSINESS_KEY
    ]
    matched = filter_by_keys(sales.select("id", *join_keys), incoming, BUSINESS_KEY)
    return matched.groupBy(*BUSINESS_KEY).agg(F.min("id").alias("stored_id"))


def append_ignore_conflicts(
    table: SalesTable, staged: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Insert the first valid row for each new business key and return the inserted rows.

    Existing rows are never updated, so the insert is idempotent. Invalid rows are quarantined in
    the ``invalid_rows`` table along with the rules they violate.
    """
    return _load_valid_rows(table, staged, SalesChange.insert_new, loaded_at)


def upsert_corrections(
    table: SalesTable, staged: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Upsert the latest valid row per key and return the table with each row's ``action``."""
    return _load_valid_rows(table, staged, SalesChange.merge, loaded_at)


def _load_valid_rows(
    table: SalesTable,
    staged: DataFrame,
    load_fn: Callable[[SalesChange, DataFrame, list[str]], DataFrame],
    loaded_at: datetime | None,
) -> DataFrame:
    with table.change(loaded_at) as change:
        valid, invalid = split_by_rules(staged, change.rules)
        loaded, _ = run_concurrently(
            table.spark,
            lambda: load_fn(change, valid, ["stage_id"]),
            lambda: change.set_aside(INVALID_ROWS_TABLE, invalid),
        )
    return loaded


def load_batches(table: SalesTable, staged: DataFrame) -> DataFrame:
    """Load each batch atomically, in ``batch_id`` order, and log its outcome.

    Any invalid row rolls back its batch. Batches are validated independently, so no per-batch loop
    is needed: the first row for each new key across all valid batches is inserted.
    """
    with table.change() as change:
        valid, invalid = split_by_rules(staged, change.rules)
        initial_row_count, invalid = run_concurrently(
            table.spark,
            change.read(SALES_TABLE).count,
            lambda: change.set_aside(INVALID_ROWS_TABLE, invalid),
        )
        invalid_counts = materialize(_count_per_batch(invalid, "rows_invalid"))
        accepted = valid.join(invalid_counts, "batch_id", "left_anti")
        inserted = change.insert_new(accepted, ["batch_id", "stage_id"])
        counts = union_all(
            _count_per_batch(staged, "rows_offered"),
            invalid_counts,
            _count_per_batch(inserted, "rows_inserted"),
        )
        batch_counts = counts.groupBy("batch_id").agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in counts.drop("batch_id").columns
            )
        )
        batch_log = with_running_totals(
            batch_counts, ["batch_id"], {"inserted_so_far": "rows_inserted"}
        ).select(
            "batch_id",
            F.expr("IF(rows_invalid = 0, 'committed', 'rolled_back') AS outcome"),
            "rows_offered",
            "rows_invalid",
            "rows_inserted",
            F.expr(
                "IF(rows_invalid = 0, rows_offered - rows_inserted, 0) AS rows_skipped"
            ),
            (initial_row_count + F.col("inserted_so_far")).alias("total_rows_after"),
        )
        return change.append(BATCH_LOG_TABLE, batch_log)


def _count_per_batch(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("batch_id").agg(F.count("*").alias(count_column))


def run_validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each rule of the sales table."""
    return validate_contract(read_staged(spark, data_dir))


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List NOT NULL violations in the staged rows."""
    return find_rule_violations(read_staged(spark, data_dir), "not_null").drop(
        "offered_value"
    )


def run_check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged quantities, prices and amounts below their allowed minimum."""
    return find_rule_violations(read_staged(spark, data_dir), "range")


def run_check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged strings that exceed their column's maximum length."""
    return find_rule_violations(read_staged(spark, data_dir), "length")


def run_check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged keys that would violate the unique constraint."""
    return find_key_conflicts(read_staged(spark, data_dir), read_sales(spark, data_dir))


def run_append_ignore_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows to a copy of the table and return it with an ``is_new`` flag."""
    table = create_scratch_copy(spark, data_dir)
    last_stored_id = table.last_id()
    append_ignore_conflicts(table, read_staged(spark, data_dir))
    return table.read().select(
        *BUSINESS_COLUMNS, (F.col("id") > last_stored_id).alias("is_new")
    )


def run_assign_surrogate_id(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime | None = datetime(2025, 1, 1, 2),
) -> DataFrame:
    """Append the staged rows to a copy of the table; return their surrogate IDs and load time."""
    table = create_scratch_copy(spark, data_dir)
    inserted = append_ignore_conflicts(table, read_staged(spark, data_dir), loaded_at)
    return inserted.select(*BUSINESS_KEY, "stage_id", "id", "created_at")


def run_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows to a copy of the table and return a one-row load summary."""
    table = create_scratch_copy(spark, data_dir)
    staged = read_staged(spark, data_dir)
    inserted = append_ignore_conflicts(table, staged)
    invalid = table.store.read(INVALID_ROWS_TABLE)
    counts = count_rows(
        rows_offered=staged, rows_invalid=invalid, rows_inserted=inserted
    )
    summary = table.read().agg(
        F.count("*").alias("total_rows_after"), *to_literal_columns(**counts)
    )
    return summary.selectExpr(
        "rows_offered",
        "rows_invalid",
        "rows_offered - rows_invalid - rows_inserted AS rows_skipped",
        "rows_inserted",
        "total_rows_after",
    )


def run_load_batches_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches into a copy of the table and report each batch's outcome."""
    return load_batches(
        create_scratch_copy(spark, data_dir), read_staged(spark, data_dir)
    )


def run_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into a copy of the table and return it with each row's ``action``."""
    merged = upsert_corrections(
        create_partitioned_copy(spark, data_dir), read_staged(spark, data_dir)
    )
    return merged.select(*BUSINESS_COLUMNS, "action")
