"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot commit two Parquet writes atomically or update a row in place. Existing files are therefore
immutable: a commit writes new folders, then publishes a small versioned manifest that lists the folders of
every table. Until then readers see the previous version, and a failed run leaves only unreferenced
folders. The cost of a commit scales with the size of its changes, not the size of the tables.

Each root supports one writer at a time. Nothing is ever deleted, so earlier versions stay readable.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from shelfline.functions.columns import named, null_safe_join_condition
from shelfline.operators.cleaning import keep_first
from shelfline.operators.frames import union_all
from shelfline.sources import files
from shelfline.sources.csv_files import read_csv, write_csv
from shelfline.sources.date_layout import write_by_date
from shelfline.workspace import run_concurrently, make_scratch_path

# Small folders are compacted once a table has this many appended folders or update folders.
MAX_FOLDERS = 16
# Updates are merged into the base table only once they reach this fraction of its size.
REWRITE_SHARE = 0.5
_VERSION = "_version"


@dataclass(frozen=True)
class Adopt:
    """Register ``rows`` already stored as Parquet at ``path`` as the table. The files must not change afterwards."""

    rows: DataFrame
    path: str


@dataclass(frozen=True)
class Replace:
    """Overwrite the table, using the date layout on ``date_column`` if one is given."""

    rows: DataFrame
    date_column: str | None = None


@dataclass(frozen=True)
class ExportCsv:
    """Like :class:`Replace`, but writes CSV for consumers outside Spark. The table then only supports overwrites."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append rows. New columns are added to the schema and are null in existing rows."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing existing rows with the same key. Expects complete rows, at most one per key."""

    rows: DataFrame
    key: tuple[str, ...]


Change = Adopt | Replace | ExportCsv | Append | Upsert


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    folders: list[str] = field(default_factory=list)
    update_folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    is_csv: bool = False

    def scan_groups(self) -> list[list[str]]:
        """Group folders into scans. Only the first can be partitioned, and Spark must then read it separately."""
        return [paths for paths in (self.folders[:1], self.folders[1:]) if paths]


@dataclass(frozen=True)
class Snapshot:
    """One version of all tables under ``root``. Version 0 has no tables.

    ``progress`` holds metadata that must commit atomically with the data, such as a stream's last batch ID.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, _TableMetadata] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Snapshot":
        """Load the latest committed snapshot."""
        root = files.qualify_path(spark, root)
        version = _find_latest_version(spark, root)
        if version == 0:
            return cls(spark, root)
        manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
        tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        return cls(spark, root, version, tables, manifest["progress"])

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Snapshot":
        """Return an empty snapshot at a new root in the shared scratch space."""
        return cls.latest(spark, make_scratch_path(spark, label))

    def read(self, name: str) -> DataFrame:
        """Read the named table as of this version."""
        if name not in self.tables:
            raise LookupError(
                f"{self.root} has no table {name}, only {sorted(self.tables)}"
            )
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if table.is_csv:
            return read_csv(self.spark, self.folder(name), schema)
        scans = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in table.scan_groups()
        ]
        base_df = union_all(scan.select(*map(named, schema.names)) for scan in scans)
        if not table.update_folders:
            return base_df
        return _upsert_rows(
            base_df,
            self._latest_updates(table, table.update_folders).drop(_VERSION),
            table.key,
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's data and update folders as of this version."""
        return [*self.tables[name].folders, *self.tables[name].update_folders]

    def folder(self, name: str) -> str:
        """Return the single folder of a table that was last written in full."""
        (path,) = self.folders(name)
        return path

    def not_yet_in(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Anti-join ``rows`` against a table with one row per key. Return all rows if the table does not exist."""
        return (
            rows.join(self.read(name).select(key), key, "left_anti")
            if name in self.tables
            else rows
        )

    def stage(self, name: str, rows: DataFrame) -> Adopt:
        """Write a table ahead of its commit, so that other tables in the same commit can be derived from it."""
        folder = self._new_folder(name)
        rows.write.parquet(folder)
        return Adopt(self.spark.read.schema(rows.schema).parquet(folder), folder)

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, int] | None = None
    ) -> "Snapshot":
        """Write the changes and publish them as the next version.

        Raises ``FileExistsError`` if this snapshot is no longer the latest.
        """
        writes = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        tables = {
            **self.tables,
            **dict(zip(changes, run_concurrently(self.spark, writes))),
        }
        progress = {**self.progress, **(progress or {})}
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "progress": progress,
        }
        files.publish_text(
            self.spark,
            _manifest_path(self.root, self.version + 1),
            json.dumps(manifest),
        )
        return replace(self, version=self.version + 1, tables=tables, progress=progress)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> "Snapshot":
        """Commit a new version that contains only the given tables."""
        return replace(self, tables={}).commit(
            {name: Replace(df) for name, df in tables.items()}
        )

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/v{self.version + 1}-{uuid.uuid4().hex}"

    def _write(self, name: str, change: Change) -> _TableMetadata:
        if isinstance(change, Adopt):
            return _TableMetadata(
                change.rows.schema.jsonValue(),
                [files.qualify_path(self.spark, change.path)],
            )

        folder = self._new_folder(name)
        table = self.tables.get(name)
        if table is None or isinstance(change, Replace | ExportCsv):
            return _write_full_table(change, folder)
        table = self._tidied(name, table)
        if isinstance(change, Append):
            change.rows.write.parquet(folder)
            schema = StructType.fromJson(table.schema)
            merged_schema = StructType(
                [
                    *schema,
                    *(
                        col
                        for col in change.rows.schema
                        if col.name not in schema.names
                    ),
                ]
            )
            return replace(
                table,
                schema=merged_schema.jsonValue(),
                folders=[*table.folders, folder],
            )
        change.rows.withColumn(
            _VERSION, lit(self.version + 1).cast("bigint")
        ).write.parquet(folder)
        return replace(
            table, update_folders=[*table.update_folders, folder], key=list(change.key)
        )

    def _tidied(self, name: str, table: _TableMetadata) -> _TableMetadata:
        """Compact the table if needed. A row is rewritten only when its folder doubles in size, so O(log n) times."""
        if len(table.folders) > MAX_FOLDERS:
            large, small = self._by_size(table.folders[1:])
            compacted = self.stage(
                name,
                self.spark.read.schema(StructType.fromJson(table.schema)).parquet(
                    *small
                ),
            )
            table = replace(table, folders=[table.folders[0], *large, compacted.path])
        if len(table.update_folders) < MAX_FOLDERS:
            return table
        if sum(self._sizes(table.update_folders)) >= REWRITE_SHARE * sum(
            self._sizes(table.folders)
        ):
            return _TableMetadata(
                table.schema, [self.stage(name, self.read(name)).path]
            )
        large, small = self._by_size(table.update_folders)
        return replace(
            table,
            update_folders=[
                *large,
                self.stage(name, self._latest_updates(table, small)).path,
            ],
        )

    def _by_size(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Split folders into the oldest, each larger than all later ones combined, and a non-empty remainder."""
        sizes, split_index = self._sizes(folders), 0
        while split_index < len(folders) - 2 and sizes[split_index] > sum(
            sizes[split_index + 1 :]
        ):
            split_index += 1
        return folders[:split_index], folders[split_index:]

    def _sizes(self, folders: list[str]) -> list[int]:
        return [files.size(self.spark, folder) for folder in folders]

    def _latest_updates(self, table: _TableMetadata, folders: list[str]) -> DataFrame:
        versioned_schema = StructType(
            [*StructType.fromJson(table.schema), StructField(_VERSION, LongType())]
        )
        updates = self.spark.read.schema(versioned_schema).parquet(*folders)
        return (
            keep_first(updates, table.key, [-F.col(_VERSION)])
            if len(folders) > 1
            else updates
        )


def _write_full_table(change: Change, folder: str) -> _TableMetadata:
    if isinstance(change, ExportCsv):
        write_csv(change.rows, folder)
    elif isinstance(change, Replace) and change.date_column:
        write_by_date(change.rows, folder, change.date_column)
    else:
        change.rows.write.parquet(folder)
    return _TableMetadata(
        change.rows.schema.jsonValue(), [folder], is_csv=isinstance(change, ExportCsv)
    )


def _upsert_rows(rows: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    unchanged = rows.alias("old").join(
        updates.alias("new"), null_safe_join_condition("old", "new", key), "left_anti"
    )
    return unchanged.unionByName(updates)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
    version, step = 0, 1
    while step:
        if files.exists(spark, _manifest_path(root, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
