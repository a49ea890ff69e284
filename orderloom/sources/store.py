"""A store of Parquet tables with atomic multi-table commits.

Spark reads and writes the data; this module only controls its visibility. Every write goes to a
new folder. A versioned JSON manifest lists the folders of each table, and readers use the latest
one, so a job that fails before committing its manifest leaves no visible changes. Data is never
overwritten or deleted, so a reader of an earlier version can always finish.
"""

import json
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.session import create_scratch_folder, write_parquet
from orderloom.sources import filesystem


class ConcurrentChangeError(RuntimeError):
    """Another job committed to the store after this transaction began; retry the job."""


class Snapshot:
    """The tables and properties of a store at a given ``version``, by default the latest."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location
        if version is None:
            version = int(
                filesystem.find_last_matching_name(
                    spark, f"{location}/_versions/[0-9]*"
                )
                or 0
            )
        self.version = version
        manifest_json = (
            filesystem.read_text(spark, self._manifest_path(version))
            if version
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self.properties: dict = manifest.get("properties", {})
        self._tables: dict = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema."""
        return StructType.fromJson(self._table(name)["schema"])

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders."""
        return list(self._table(name)["folders"])

    @staticmethod
    def is_attached(folder: str) -> bool:
        """Return whether a folder is external to the store, i.e. listed with a URI scheme."""
        return ":" in folder

    def path(self, folder: str) -> str:
        """Resolve a folder listed in the manifest to its full path."""
        return folder if self.is_attached(folder) else f"{self.location}/{folder}"

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        selected_folders = self.folders(name) if folders is None else folders
        return self.spark.read.schema(self.schema(name)).parquet(
            *map(self.path, selected_folders)
        )

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it's missing."""
        return (
            self.read(name)
            if name in self
            else self.spark.read.schema(like.schema).parquet()
        )

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise FileNotFoundError(f"there is no table {name} at {self.location}")
        return self._tables[name]

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_versions/{version:012d}/manifest.json"


class Transaction(Snapshot):
    """A set of changes to a store, visible only within the transaction until ``commit``.

    As a context manager, it commits when the block exits without an exception. Multiple threads may
    write concurrently, provided that they write to different tables.
    """

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self._tables[name] = {"schema": schema.jsonValue(), "folders": []}

    def drop_all(self) -> None:
        """Remove all tables and properties from the manifest."""
        self._tables.clear()
        self.properties.clear()

    def attach(self, name: str, path: str) -> None:
        """Register existing Parquet files with a table, without copying or modifying them."""
        self._table(name)["folders"].append(
            filesystem.to_absolute_path(self.spark, path)
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as read from disk.

        With ``partition_by``, each partition is written to its own folder.
        """
        with filesystem.folder_unless_empty(self.spark, self.path(name)) as write_id:
            folders = [f"{name}/{write_id}"]
            written = write_parquet(df, self.path(folders[0]), partition_by)
            for _ in partition_by:
                folders = [
                    f"{folder}/{partition}"
                    for folder in folders
                    for partition in filesystem.list_subfolders(
                        self.spark, self.path(folder)
                    )
                ]
        if name not in self:
            self.create(name, df.schema)
        self._table(name)["folders"].extend(folders)
        return written

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as read from disk."""
        self.create(name, df.schema)
        return self.append(name, df)

    def add_columns(self, name: str, schema: StructType) -> None:
        """Create the table if needed and add missing columns, which are null for existing rows."""
        if name not in self:
            self.create(name, schema)
        existing_cols = self.schema(name).names
        new_fields = [
            field.jsonValue() for field in schema if field.name not in existing_cols
        ]
        self._table(name)["schema"]["fields"] += new_fields

    def retire(self, name: str, folders: Sequence[str]) -> None:
        """Remove folders from a table's manifest entry without deleting their files."""
        removed = set(folders)
        remaining = [folder for folder in self.folders(name) if folder not in removed]
        self._table(name)["folders"] = remaining

    def take_out(self, name: str) -> DataFrame:
        """Truncate a table and return its previous rows so that they can be rewritten."""
        df = self.read(name)
        self.retire(name, self.folders(name))
        return df

    def commit(self) -> None:
        """Commit all changes atomically."""
        version = self.version + 1
        manifest = {"properties": self.properties, "tables": self._tables}
        try:
            filesystem.write_text_atomically(
                self.spark, self._manifest_path(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.location} changed while this job ran"
            ) from error
        self.version = version

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()


class Store:
    """A location that holds named tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a temporary store that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version``, by default the latest, isolated from later commits."""
        return Snapshot(self.spark, self.location, version)

    def begin(self) -> Transaction:
        """Begin a transaction."""
        return Transaction(self.spark, self.location)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in a single transaction and return the written rows."""
        with self.begin() as transaction:
            return transaction.replace(name, df)

    def unused_folders(self) -> list[str]:
        """List the replaced or uncommitted folders that the latest version doesn't reference.

        They can be archived or deleted when no job is running and no earlier version is needed.
        """
        latest = self.snapshot()
        if not latest.version:
            raise FileNotFoundError(f"there are no tables at {self.location}")
        active_folders = (
            folder for name in latest.names() for folder in latest.folders(name)
        )
        active_writes = {tuple(folder.split("/")[:2]) for folder in active_folders}
        return [
            latest.path(f"{name}/{write_id}")
            for name in filesystem.list_subfolders(self.spark, self.location)
            if not name.startswith("_")
            for write_id in filesystem.list_subfolders(self.spark, latest.path(name))
            if _is_write_id(write_id) and (name, write_id) not in active_writes
        ]


def _is_write_id(name: str) -> bool:
    return len(name) == 32 and set(name) <= set("0123456789abcdef")
