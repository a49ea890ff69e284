"""Load audits: reconciliation, dry-run impact analysis and change data capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import sales_month
from orderloom.functions.money import MONEY_TYPE, sum_or_zero
from orderloom.functions.text import changed_columns
from orderloom.operators.cleaning import validate_records
from orderloom.operators.dedup import keep_first, keep_last
from orderloom.operators.joins import filter_by_keys, union_all
from orderloom.operators.validation import filter_valid_rows
from orderloom.plans.staged_loads import lookup_stored_ids, upsert_corrections
from orderloom.schema import DETAIL_COLUMNS, BUSINESS_KEY, SALES_TABLE
from orderloom.session import materialize
from orderloom.sources.datasets import read_extract, read_sales, read_staged
from orderloom.sources.sales_table import SalesTable, create_partitioned_copy
from orderloom.sources.store import Snapshot

# Possible load outcomes for a valid record.
LOAD_OUTCOMES = ["duplicate", "already_stored", "inserted"]


def delivery_reconciliation(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute control totals for each file: row counts and amounts by load outcome.

    The counts sum to ``rows_delivered``. Amounts of invalid records are unreliable and excluded.
    """
    validated = materialize(
        validate_records(records).select(
            "file_name", "row_id", *BUSINESS_KEY, "total_amount", "reject_reason"
        )
    )
    valid = validated.filter(F.isnull("reject_reason"))
    deduplicated = keep_first(valid, BUSINESS_KEY, ["row_id"]).join(
        lookup_stored_ids(sales, valid), BUSINESS_KEY, "left"
    )
    entries = union_all(
        validated.selectExpr(
            "*", "IF(reject_reason IS NULL, 'valid', 'invalid') AS fate"
        ),
        deduplicated.selectExpr(
            "*", "IF(stored_id IS NULL, 'inserted', 'already_stored') AS fate"
        ),
    )
    outcomes = ["valid", "invalid", "already_stored", "inserted"]
    has_outcome = {outcome: F.col("fate") == outcome for outcome in outcomes}
    counts = {outcome: F.count_if(has_outcome[outcome]) for outcome in outcomes}
    amounts = {
        outcome: sum_or_zero(F.when(has_outcome[outcome], F.col("total_amount")))
        for outcome in outcomes
    }
    # Derive duplicate totals by subtraction to avoid joining back on skewed keys.
    for totals in (counts, amounts):
        totals["duplicate"] = (
            totals["valid"] - totals["already_stored"] - totals["inserted"]
        )
    return entries.groupBy("file_name").agg(
        (counts["valid"] + counts["invalid"]).alias("rows_delivered"),
        *(
            counts[outcome].alias(f"{outcome}_rows")
            for outcome in ("invalid", *LOAD_OUTCOMES)
        ),
        *(
            amounts[outcome].cast(MONEY_TYPE).alias(f"{outcome}_amount")
            for outcome in LOAD_OUTCOMES
        ),
    )


def correction_impact(staged: DataFrame, sales: DataFrame) -> DataFrame:
    """Report how ``upsert_corrections`` would restate monthly line counts and revenue (dry run)."""
    columns = [*BUSINESS_KEY, "order_date", "total_amount"]
    latest = materialize(
        keep_last(
            filter_valid_rows(staged).select(*columns, "stage_id"),
            BUSINESS_KEY,
            ["stage_id"],
        )
    )
    stored = sales.select(columns)
    entries = union_all(
        stored.withColumn("sign", F.lit(0)),
        latest.withColumn("sign", F.lit(1)),
        filter_by_keys(stored, latest, BUSINESS_KEY).withColumn("sign", F.lit(-1)),
    )
    sign = F.col("sign")
    amount = F.col("total_amount")
    stored_revenue = sum_or_zero(F.when(sign == 0, amount))
    delta = sum_or_zero(sign * amount)
    return (
        entries.groupBy(sales_month())
        .agg(
            F.count_if(sign == 0).alias("stored_lines"),
            F.sum(sign).alias("line_change"),
            stored_revenue.alias("stored_revenue"),
            delta.alias("revenue_change"),
            (stored_revenue + delta).cast(MONEY_TYPE).alias("restated_revenue"),
        )
        .orderBy("sales_month")
    )


def table_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the order lines ``inserted``, ``updated`` or ``deleted`` between two snapshots.

    Folders shared by both snapshots are not read.
    """
    old_folders = set(before.folders(SALES_TABLE))
    new_folders = set(after.folders(SALES_TABLE))
    return _diff_rows(
        before.read(SALES_TABLE, sorted(old_folders - new_folders)),
        after.read(SALES_TABLE, sorted(new_folders - old_folders)),
    )


def upsert_change_feed(table: SalesTable, staged: DataFrame) -> DataFrame:
    """Upsert the staged rows and return a ``table_changes``-style feed for downstream tables.

    The upsert reports which lines it changed, so only those need to be compared.
    """
    before = table.read()
    changed = upsert_corrections(table, staged).filter("action <> 'unchanged'")
    updated_ids = materialize(changed.filter("action = 'updated'").select("id"))
    return _diff_rows(before.join(updated_ids, "id", "left_semi"), changed)


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    details = F.struct(*DETAIL_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    amount_delta = F.zeroifnull(new["total_amount"]) - F.zeroifnull(old["total_amount"])
    return (
        before.select(*BUSINESS_KEY, details.alias("old"))
        .join(
            after.select(*BUSINESS_KEY, details.alias("new")),
            BUSINESS_KEY,
            "full_outer",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *BUSINESS_KEY,
            change_type.alias("change"),
            F.when(change_type == "updated", changed_columns(old, new)).alias(
                "changed_columns"
            ),
            amount_delta.cast(MONEY_TYPE).alias("amount_difference"),
        )
    )


def run_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts and amounts of each delivered file."""
    return delivery_reconciliation(
        read_extract(spark, data_dir), read_sales(spark, data_dir)
    )


def run_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how upserting the staged rows would restate each month."""
    return correction_impact(read_staged(spark, data_dir), read_sales(spark, data_dir))


def run_upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into a copy of the table and list the changed lines and columns."""
    return upsert_change_feed(
        create_partitioned_copy(spark, data_dir), read_staged(spark, data_dir)
    )
