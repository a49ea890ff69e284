"""The stored sales table, with its validation rules, id sequence and atomic loads.

Rows are partitioned into buckets of consecutive order numbers, and optionally by month first. A
load reads only the buckets of its keys, and a merge rewrites only the partitions with changed rows.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.operators.dedup import keep_first, keep_last
from orderloom.operators.ids import with_surrogate_ids
from orderloom.operators.joins import filter_by_keys, prune_by_keys, prefilter_by_bitmap
from orderloom.operators.measures import ColumnStats, extent_of, compute_column_stats
from orderloom.operators.validation import enforce_rules
from orderloom.schema import (
    DETAIL_COLUMNS,
    BUSINESS_KEY,
    SALES_TABLE,
    SALES_RULES,
    SALES_SCHEMA,
    Rule,
)
from orderloom.session import (
    Materializer,
    materialize,
    create_scratch_folder,
    temporary_tables,
)
from orderloom.sources.datasets import read_sales, sales_paths
from orderloom.sources.store import Snapshot, Store, Transaction

# Sorting each month by these columns lets lookups skip data using Parquet statistics.
LOOKUP_COLUMNS = ["product_line", "country", "status", "order_date"]
# A block spans 2^22 order numbers. Blocks wrap around a fixed bucket count to cap folders per load.
ORDER_BLOCK_BITS = 22
ORDER_BLOCKS = 4096
# Above this row count, a load compares keys first so that most rows avoid a shuffle.
LARGE_LOAD_ROWS = 500_000


class LoadBounds(NamedTuple):
    """A load's order buckets (``blocks``), and stats for its order number and sequence columns."""

    blocks: list[int]
    orders: ColumnStats
    span: ColumnStats


def compute_load_bounds(incoming: DataFrame, sequence_col: str) -> LoadBounds:
    """Compute the order buckets and column stats of the incoming rows in a single pass."""
    buckets, *column_stats = incoming.select(
        F.collect_set(_order_bucket()),
        extent_of("order_number"),
        extent_of(sequence_col),
    ).first()
    return LoadBounds(buckets, *(ColumnStats(*stats) for stats in column_stats))


class SalesTable:
    """The sales table at a location. Its ``store`` also holds rejected rows and load logs."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.store = Store(spark, location)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        by_month: bool = False,
        rules: Sequence[Rule] = SALES_RULES,
    ) -> Self:
        """Create an empty table, dropping any existing table at the location.

        With ``by_month``, every load is also partitioned by the month of ``order_date``.
        """
        table = cls(spark, location)
        with table.change() as transaction:
            transaction.reset(by_month, rules)
        return table

    @classmethod
    def from_rows(cls, sales: DataFrame, location: str, by_month: bool = False) -> Self:
        """Create the table from a copy of existing sales rows, preserving their ids."""
        table = cls(sales.sparkSession, location)
        with table.change() as transaction:
            transaction.reset(by_month)
            transaction.write(sales)
        return table

    @classmethod
    def from_parquet(cls, spark: SparkSession, location: str, *paths: str) -> Self:
        """Like ``from_rows``, but reference the Parquet files at ``paths`` instead of copying them.

        The source files are never modified: loads and merges write new files.
        """
        table = cls(spark, location)
        with table.change() as transaction:
            transaction.reset()
            for path in paths:
                transaction.attach(SALES_TABLE, path)
            transaction.reserve_ids(transaction.read(SALES_TABLE))
        return table

    def change(
        self, loaded_at: datetime | None = None, fresh: bool = False
    ) -> "SalesChange":
        """Begin a load transaction with timestamp ``loaded_at``, by default the current UTC time.

        Set ``fresh`` if the same input is never loaded twice, so that ``set_aside`` can skip
        deduplicating against the side tables.
        """
        return SalesChange(
            self.store, loaded_at or datetime.now(UTC).replace(tzinfo=None), fresh
        )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the table, optionally filtered to order dates from ``start`` to ``end`` inclusive.

        Partitions for other months are pruned before file listing.
        """
        snapshot = self.store.snapshot()
        start_month = (start or date.min).replace(day=1)
        end_date = end or date.max
        folders = [
            folder
            for folder, month in _get_folder_months(snapshot).items()
            if month is None or start_month <= month <= end_date
        ]
        rows = snapshot.read(SALES_TABLE, folders)
        if start:
            rows = rows.filter(F.col("order_date") >= start)
        return rows.filter(F.col("order_date") <= end) if end else rows

    def last_id(self) -> int:
        """Return the id high-water mark; the next load assigns ids above it."""
        return _get_table_metadata(self.store.snapshot())["last_id"]

    def describe(self) -> DataFrame:
        """Return the table's columns in order, with their declared types and nullability."""
        columns = ", ".join(
            f"('{SALES_TABLE}', {position}, '{field.name}', '{field.dataType.simpleString()}', "
            f"'{'YES' if field.nullable else 'NO'}')"
            for position, field in enumerate(
                self.store.snapshot().schema(SALES_TABLE), start=1
            )
        )
        names = "table_name, ordinal_position, column_name, data_type, is_nullable"
        return self.spark.sql(f"VALUES {columns} AS columns({names})")


class SalesChange(Transaction):
    """A transaction for one load of the sales table, including its rejected rows and logs.

    Incoming rows are ranked by their ``order_by`` columns. The last of these must be a unique
    integer, such as ``row_id`` or ``stage_id``, and new ids are assigned in its order.
    """

    def __init__(self, store: Store, loaded_at: datetime, fresh: bool):
        super().__init__(store.spark, store.location)
        self._fresh = fresh
        self.loaded_at = F.lit(loaded_at.isoformat()).cast("timestamp_ntz")

    @property
    def rules(self) -> list[Rule]:
        """The row-level validation rules declared when the table was created."""
        return [Rule(*rule) for rule in _get_table_metadata(self)["rules"]]

    @property
    def unique_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return _get_table_metadata(self)["unique_key"]

    def require_table(self) -> None:
        """Fail fast if there is no sales table at the location."""
        _get_table_metadata(self)

    def reset(
        self, by_month: bool = False, rules: Sequence[Rule] = SALES_RULES
    ) -> None:
        """Drop the table and its side tables, then recreate it empty."""
        self.drop_all()
        self.create(SALES_TABLE, SALES_SCHEMA)
        self.properties[SALES_TABLE] = {
            "rules": list(rules),
            "unique_key": BUSINESS_KEY,
            "by_month": by_month,
            "last_id": 0,
        }

    def clear(self) -> None:
        """Like ``reset``, but preserve the partitioning and rules if the table exists."""
        if SALES_TABLE in self:
            self.reset(_get_table_metadata(self)["by_month"], self.rules)
        else:
            self.reset()

    def insert_new(
        self,
        incoming: DataFrame,
        order_by: Sequence[str],
        bounds: LoadBounds | None = None,
    ) -> DataFrame:
        """Insert the first incoming row for each new key and return the written rows.

        Any rule violation fails the load. Only the key columns of existing rows are read.
        Incoming columns outside the table schema are kept in the files for lineage.
        Pass ``bounds`` if they have already been computed for ``incoming``.
        """
        key, sequence_col = self.unique_key, order_by[-1]
        buckets, key_stats, sequence_stats = bounds or compute_load_bounds(
            incoming, sequence_col
        )
        existing_keys = prune_by_keys(
            self._stored_keys(self._locate(buckets)), incoming, key, key_stats
        )
        validated = enforce_rules(incoming, self.rules)
        with temporary_tables() as materialize_temp:
            if key_stats.rows > LARGE_LOAD_ROWS:
                keys = materialize_temp(
                    _classify_incoming_keys(validated, existing_keys, key)
                )
                if keys.filter("stored IS NULL").isEmpty():
                    # No new keys (e.g. on a rerun), so skip rereading rows and assigning ids.
                    validated, sequence_stats = validated.limit(0), ColumnStats(
                        0, None, None
                    )
                new_rows = _select_new_rows_bulk(validated, keys, key, order_by)
            else:
                new_rows = _select_new_rows(validated, existing_keys, key, order_by)
            return self.write(
                self._stamped(new_rows, incoming, sequence_col, sequence_stats)
            )

    def merge(self, incoming: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Upsert the latest incoming row for each key.

        Updated rows keep their ``id`` and ``created_at``. Returns all rows of the merged table,
        with the ``action`` taken on each.

        Only folders with changed rows are rewritten. The join doesn't shuffle them unless there
        are too many corrections to broadcast.
        """
        key = self.unique_key
        sequence_col = order_by[-1]
        details = F.struct(*DETAIL_COLUMNS)
        with temporary_tables() as materialize_temp:
            latest = materialize_temp(
                keep_last(enforce_rules(incoming, self.rules), key, order_by)
            )
            buckets, _, sequence_stats = compute_load_bounds(latest, sequence_col)
            candidate_folders = self._locate(buckets)
            stored = self.read(SALES_TABLE, candidate_folders).select(
                *key, details.alias("stored"), _row_folder_path()
            )
            matched = materialize_temp(
                filter_by_keys(stored, latest, key)
                .join(latest, key)
                .select(
                    *key,
                    "folder",
                    F.nullif(details, F.col("stored")).alias("correction"),
                )
            )
            corrections = matched.filter(F.isnotnull("correction"))
            affected_folders = self._folders_named(corrections)
            corrected = _apply_corrections(
                self.read(SALES_TABLE, affected_folders),
                corrections.drop("folder"),
                key,
            )
            inserts = self._stamped(
                latest.join(matched, key, "left_anti"),
                latest,
                sequence_col,
                sequence_stats,
            )
            self.retire(SALES_TABLE, affected_folders)
            unchanged = _with_action(self.read(SALES_TABLE), "unchanged")
            written = self.write(
                corrected.unionByName(_with_action(inserts, "inserted"))
            )
        return unchanged.unionByName(written)

    def partitions(self) -> list[list[str]]:
        """Return the folders written by loads, grouped by partition."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders(SALES_TABLE):
            if not self.is_attached(folder):
                folders_by_partition[tuple(folder.split("/")[2:])].append(folder)
        return list(folders_by_partition.values())

    def rewrite(self, folders: Sequence[str]) -> None:
        """Compact the given folders into one folder per partition."""
        if folders:
            self._append_sales(self.read(SALES_TABLE, folders))
            self.retire(SALES_TABLE, folders)

    def store_by_month(self, sort_by: Sequence[str] = ()) -> None:
        """Rewrite the table partitioned by month, and use that layout for later loads.

        Within each file, rows are sorted by ``sort_by``, e.g. ``LOOKUP_COLUMNS``.
        """
        _get_table_metadata(self)["by_month"] = True
        self._append_sales(self.take_out(SALES_TABLE), sort_by)

    def compact(self) -> None:
        """Compact small files in the sales table and its side tables."""
        self.rewrite(self.folders(SALES_TABLE))
        for name in self.names():
            if name != SALES_TABLE and len(self.folders(name)) > 1:
                self.append(name, self.take_out(name))

    def replace_month(self, month: date, sales: DataFrame) -> None:
        """Overwrite one month with ``sales``, which must be complete rows dated in that month.

        Other months aren't read, so the caller must ensure that ids and keys stay unique.
        """
        if not _get_table_metadata(self)["by_month"]:
            raise ValueError(f"the table at {self.location} is not stored by month")
        month = month.replace(day=1)
        month_check = F.assert_true(
            month_start("order_date") == month, f"a row is not of {month:%Y-%m}"
        )
        self.retire(
            SALES_TABLE,
            [
                folder
                for folder, folder_month in _get_folder_months(self).items()
                if folder_month == month
            ],
        )
        self.write(enforce_rules(sales, self.rules).filter(F.isnull(month_check)))

    def set_aside(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a side table with the load timestamp, skipping those already stored.

        Returns all of ``rows``, read from disk. Rows from files are compared without ``row_id``,
        since it depends on the other files in the input folder.
        """
        unstable_cols = ("row_id", "kept_row_id") if "line_no" in rows.columns else ()
        digest_cols = ", ".join(
            f"`{column}`" for column in rows.columns if column not in unstable_cols
        )
        digest = F.expr(f"md5(to_json(struct({digest_cols})))")
        hashed_rows = rows.withColumns(
            {"loaded_at": self.loaded_at, "row_digest": digest}
        )
        self.add_columns(name, hashed_rows.schema)

        def append_partitioned(df: DataFrame) -> DataFrame:
            # A partitioned write leaves no folder if there are no rows.
            with_load_date = df.withColumn("loaded_on", self.loaded_at.cast("date"))
            return self.append(name, with_load_date, ["loaded_on"]).drop("loaded_on")

        if self._fresh or not self.folders(name):
            return append_partitioned(hashed_rows)
        hashed_rows = materialize(hashed_rows)
        new_rows = hashed_rows.join(
            self.read(name).select("row_digest"), "row_digest", "left_anti"
        )
        # This check reads only digests, so a rerun doesn't shuffle full rows.
        if not new_rows.isEmpty():
            append_partitioned(new_rows)
        return hashed_rows

    def write(self, sales: DataFrame) -> DataFrame:
        """Append complete rows without validation and return the written rows."""
        written = self._append_sales(sales)
        self.reserve_ids(written)
        return written

    def reserve_ids(self, sales: DataFrame) -> None:
        """Advance the id sequence past the highest id in ``sales``."""
        (id_stats,) = compute_column_stats(sales, "id")
        metadata = _get_table_metadata(self)
        metadata["last_id"] = max(metadata["last_id"], id_stats.high or 0)

    def _append_sales(self, sales: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        month_partition = (
            {"sales_month": month_start("order_date")}
            if _get_table_metadata(self)["by_month"]
            else {}
        )
        partition_cols = {**month_partition, "order_block": _order_bucket()}
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        rebalanced = (
            sales.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, *(sort_by or BUSINESS_KEY))
        )
        return self.append(SALES_TABLE, rebalanced, list(partition_cols)).drop(
            *partition_cols
        )

    def _stamped(
        self,
        rows: DataFrame,
        incoming: DataFrame,
        sequence_col: str,
        sequence_stats: ColumnStats,
    ) -> DataFrame:
        with_ids = with_surrogate_ids(
            rows,
            incoming,
            sequence_col,
            sequence_stats,
            after=_get_table_metadata(self)["last_id"],
        )
        return with_ids.withColumn("created_at", self.loaded_at)

    def _locate(self, buckets: Sequence[int]) -> list[str]:
        """Return the folders that may contain keys in the given order buckets."""
        target_buckets = {"", *map(str, buckets)}
        return [
            folder
            for folder in self.folders(SALES_TABLE)
            if _get_folder_bucket(folder) in target_buckets
        ]

    def _stored_keys(self, folders: Sequence[str]) -> DataFrame:
        return self.read(SALES_TABLE, folders).select(*self.unique_key)

    def _folders_named(self, rows: DataFrame) -> list[str]:
        """Return the folders in the ``folder`` column, treating all attached files as one unit."""
        folders = self.folders(SALES_TABLE)
        referenced = {row.folder for row in rows.select("folder").distinct().collect()}
        has_attached = not referenced.issubset(folders)
        return [
            folder
            for folder in folders
            if folder in referenced or (has_attached and self.is_attached(folder))
        ]


class KnownKeys(NamedTuple):
    """Cached keys from ``folders``, including at least those that a series of loads may resend."""

    folders: frozenset[str]
    keys: DataFrame


class BacklogChange(SalesChange):
    """One of a series of ``fresh`` loads that can share a single scan of the stored keys."""

    def __init__(self, table: SalesTable, known: KnownKeys | None = None):
        super().__init__(
            table.store, datetime.now(UTC).replace(tzinfo=None), fresh=True
        )
        self.require_table()
        self._known = known

    def keys_of(self, orders: DataFrame, keep: Materializer) -> KnownKeys:
        """Prefetch the stored keys for loads whose order numbers are all in ``orders``."""
        orders = keep(orders.distinct())
        buckets, order_stats, _ = compute_load_bounds(orders, "order_number")
        folders = self._locate(buckets)
        in_range = F.col("order_number").between(order_stats.low, order_stats.high)
        candidate_keys = self._stored_keys(folders).filter(in_range)
        keys = keep(
            prefilter_by_bitmap(candidate_keys, orders, ["order_number"], "left_semi")
        )
        return KnownKeys(frozenset(folders), keys)

    def _stored_keys(self, folders: Sequence[str]) -> DataFrame:
        cached = self._known
        # Folders are immutable, but another job may have retired one since the keys were cached.
        if not cached or not cached.folders.issubset(self.folders(SALES_TABLE)):
            return super()._stored_keys(folders)
        uncached_folders = [
            folder for folder in folders if folder not in cached.folders
        ]
        return cached.keys.unionByName(super()._stored_keys(uncached_folders))


def create_scratch_copy(spark: SparkSession, data_dir: str) -> SalesTable:
    """Shallow-clone the sales table in ``data_dir``, for jobs that must not modify the original."""
    return SalesTable.from_parquet(
        spark, create_scratch_folder(spark), *sales_paths(spark, data_dir)
    )


def create_partitioned_copy(spark: SparkSession, data_dir: str) -> SalesTable:
    """Like ``create_scratch_copy``, but rewrite the data into order buckets, for merge jobs."""
    return SalesTable.from_rows(
        read_sales(spark, data_dir), create_scratch_folder(spark)
    )


def read_months(snapshot: Snapshot, months: Sequence[date]) -> DataFrame:
    """Read the sales for the given calendar months, each identified by its first day."""
    target_months = {None, *months}
    folders = [
        folder
        for folder, month in _get_folder_months(snapshot).items()
        if month in target_months
    ]
    first_month = min(months, default=None)
    last_month = max(months, default=None)
    # Unlike the month list filter, the date range predicate is pushed down to the scan.
    in_range = F.col("order_date").between(first_month, F.last_day(F.lit(last_month)))
    return snapshot.read(SALES_TABLE, folders).filter(
        in_range & month_start("order_date").isin(list(months))
    )


def _get_table_metadata(snapshot: Snapshot) -> dict:
    """Return the table's rules, unique key, partitioning and last id."""
    if SALES_TABLE not in snapshot:
        raise FileNotFoundError(f"there is no sales table at {snapshot.location}")
    return snapshot.properties[SALES_TABLE]


def _select_new_rows(
    incoming: DataFrame,
    existing_keys: DataFrame,
    key: list[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first incoming row for each key not in ``existing_keys``."""
    # Sort-merge join: deduplicated rows are already sorted, and keys look deceptively small on disk.
    return keep_first(incoming, key, order_by).join(
        existing_keys.hint("merge"), key, "left_anti"
    )


def _classify_incoming_keys(
    incoming: DataFrame, existing_keys: DataFrame, key: list[str]
) -> DataFrame:
    """Return the distinct incoming keys with ``repeated`` and ``stored`` (true or null) flags."""
    return (
        incoming.groupBy(*key)
        .agg((F.count("*") > 1).alias("repeated"))
        .join(
            existing_keys.withColumn("stored", F.lit(True)).hint("merge"), key, "left"
        )
    )


def _select_new_rows_bulk(
    incoming: DataFrame, keys: DataFrame, key: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``_select_new_rows``, but skip the shuffle for keys known to be stored or unique."""
    existing_keys = keys.filter("stored")
    new_keys = keys.filter("stored IS NULL")
    conflicting_keys = keys.filter("repeated OR stored")
    candidates = prefilter_by_bitmap(
        prefilter_by_bitmap(incoming, conflicting_keys, key, "left_semi"),
        new_keys,
        key,
        "left_semi",
    )
    deduplicated = _select_new_rows(
        candidates, existing_keys.select(*key), key, order_by
    )
    return deduplicated.unionByName(
        prefilter_by_bitmap(incoming, conflicting_keys, key, "left_anti")
    )


def _apply_corrections(
    stored: DataFrame, corrections: DataFrame, key: list[str]
) -> DataFrame:
    """Apply matching corrections to the stored rows and label each row with its ``action``."""
    details = F.struct(*DETAIL_COLUMNS)
    correction = F.col("correction")
    return (
        stored.join(corrections, key, "left")
        .withColumns(
            {
                "details": F.coalesce(correction, details),
                "action": F.when(correction.isNotNull(), "updated").otherwise(
                    "unchanged"
                ),
            }
        )
        .select("id", *key, "details.*", "created_at", "action")
    )


def _with_action(sales: DataFrame, action: str) -> DataFrame:
    return sales.select(*SALES_SCHEMA.names, F.lit(action).alias("action"))


def _row_folder_path() -> Column:
    """Return each row's folder as listed in the manifest; valid only for rows written by a load."""
    relative_path = F.substring_index("_metadata.file_path", f"/{SALES_TABLE}/", -1)
    folder_length = F.length(relative_path) - F.length("_metadata.file_name") - 1
    return F.concat(
        F.lit(f"{SALES_TABLE}/"), F.left(relative_path, folder_length)
    ).alias("folder")


def _order_bucket() -> Column:
    return F.pmod(F.shiftright("order_number", ORDER_BLOCK_BITS), F.lit(ORDER_BLOCKS))


def _get_folder_bucket(folder: str) -> str:
    """Return a folder's bucket number, or an empty string if it may contain any bucket."""
    match = re.search(r"/order_block=(\d+)$", folder)
    return match[1] if match else ""


def _get_folder_months(snapshot: Snapshot) -> dict[str, date | None]:
    """Map each folder to its partition month, or to None if it may contain any month."""
    matches = {
        folder: re.search(
            r"/sales_month=((?!0000)\d{4}-\d\d-01)(/order_block=\d+)?$", folder
        )
        for folder in snapshot.folders(SALES_TABLE)
    }
    return {
        folder: match and date.fromisoformat(match[1])
        for folder, match in matches.items()
    }
