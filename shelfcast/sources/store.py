"""Versioned store for a job's output tables, which are written, validated and committed atomically.

Spark's `overwrite` mode deletes the old files first, so a job that fails midway leaves no usable
data. Here every write goes to a new folder, and a small commit file lists the current folders:

    <root>/<table>/<version>-<id>/part-*
    <root>/<table>/_CURRENT                 current folder name, for external readers
    <root>/_commits/<version>.json

Readers always see a consistent snapshot from before or after a commit. Only one writer is supported
at a time; a concurrent writer's commit fails.
"""

import bisect
import dataclasses
import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, quarter, struct, year
from pyspark.sql.types import StructType

from shelfcast.cluster import fits_broadcast, new_run_dir, side_by_side
from shelfcast.operators.scaling import semi_join_batch
from shelfcast.schemas import BOOLEAN
from shelfcast.sources.files import read_buckets, read_files, write_buckets, write_files
from shelfcast.sources.filesystem import FileSystem

POINTER_FILE = "_CURRENT"
# Commit metadata key listing the folders that external readers still reference.
FOLDERS_IN_USE_KEY = "folders_in_use"
RETAINED_MARKER = "_kept"

_PARTITION_COLUMN = "_slice"
_DATA_FOLDER = re.compile(r"(?P<version>\d{8})-[0-9a-f]{12}")


@dataclasses.dataclass(frozen=True)
class Table:
    """A table's commit entry: a folder per partition (`slices`) and any unmerged `changes`."""

    schema: dict[str, Any]
    file_format: str
    slices: dict[str, str]
    key: list[str] | None = None
    changes: str | None = None
    buckets: int = 0


class Store:
    """The committed tables under `root`, plus this instance's uncommitted writes.

    `marks` holds metadata that is committed with the data, such as which stages have completed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self.version = self._latest_version()
        commit = {"tables": {}, "marks": {}}
        if self.version:
            commit = json.loads(self._files.read_text(self._commit_file(self.version)))
        self._tables = {
            name: Table(**entry) for name, entry in commit["tables"].items()
        }
        self.marks: dict[str, Any] = commit["marks"]

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "Store":
        """Open the store at `output_dir`, or in a new run directory on shared cluster storage."""
        store = cls(spark, output_dir or new_run_dir(spark, job_name))
        # The previous job may have stopped after committing but before updating the pointer files.
        store._move_pointers()
        return store

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __getitem__(self, name: str) -> Table:
        if name not in self:
            raise LookupError(f"There is no table {name} in {self.root}")
        return self._tables[name]

    def folders(self, name: str) -> list[str]:
        """Return a table's current folders, changes last. A replaced table has exactly one."""
        folders = (*self[name].slices.values(), self[name].changes)
        return [f"{self.root}/{name}/{folder}" for folder in folders if folder]

    def state_of(self, *names: str) -> list[list[str] | None]:
        """Return a version token for `marks` that changes on any write to one of these tables."""
        return [self.folders(name) if name in self else None for name in names]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._read(name, self[name].slices)

    def read_matching(
        self, name: str, batch_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Read the stored rows that match `batch_df` on the table's key.

        Partitions that the batch does not touch are pruned. If the table does not exist, return an
        empty DataFrame with the batch's schema.
        """
        if name not in self:
            return batch_df.limit(0)
        return semi_join_batch(
            self._read(name, _list_partitions(batch_df, key)), batch_df, key
        )

    def read_by_product(self, names: Sequence[str]) -> DataFrame:
        """Read the union of tables written by `replace_by_product`, with each product in one task.

        The tables must have the same schema and bucket count.
        """
        first_table = self[names[0]]
        root_uri = self._files.full_address(self.root)
        folders = ",".join(f"{name}/{self[name].slices['']}" for name in names)
        schema = StructType.fromJson(first_table.schema)
        return read_buckets(
            self.spark, f"{root_uri}/{{{folders}}}", schema, "sku", first_table.buckets
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Overwrite the table with `rows`, passing `options` to the Spark writer."""
        folder = self._write(name, rows, file_format, partition_by, **options)
        self._tables[name] = Table(
            rows.schema.toNullable().jsonValue(), file_format, {"": folder}
        )

    def replace_by_product(self, name: str, rows: DataFrame, num_buckets: int) -> None:
        """Overwrite the table with `rows`, bucketed by `sku`."""
        folder = self._new_folder()
        schema = rows.schema.toNullable().jsonValue()
        folder_uri = self._files.full_address(f"{self.root}/{name}/{folder}")
        write_buckets(rows, folder_uri, "sku", num_buckets)
        self._tables[name] = Table(schema, "parquet", {"": folder}, buckets=num_buckets)

    def replace_all(
        self, tables: Mapping[str, tuple[DataFrame, str]], **options: str
    ) -> None:
        """Overwrite tables concurrently. `tables` maps each name to (DataFrame, file format)."""
        writes = (
            partial(self.replace, name, *table, **options)
            for name, table in tables.items()
        )
        side_by_side(self.spark, *writes)

    def forget(self, *names: str) -> None:
        """Drop tables from the next commit without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        keep: Column | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same `key`. Create the table if needed.

        Rows that fail `keep`, and all rows in `withdrawn`, act as tombstones: they delete the
        stored rows with their key and do not appear in the table.

        If the key includes a date, the table is partitioned by quarter. Changes stay in a separate
        folder and are merged on read while their keys fit in a broadcast, so reads never shuffle
        the table. Beyond that size, they are compacted into the affected partitions.
        """
        key = list(key)
        keep = lit(True) if keep is None else keep.eqNullSafe(True)
        if name not in self:
            partitions = self._write_slices(name, rows.filter(keep), key)
            self._tables[name] = Table(
                rows.schema.toNullable().jsonValue(), "parquet", partitions, key
            )
            return
        table = self[name]
        if table.key != key and (table.key or _partition_value(key) is not None):
            raise ValueError(f"{name} is changed by the key {table.key}, not {key}")
        changes_df = rows.withColumn(RETAINED_MARKER, keep)
        if withdrawn is not None:
            tombstones_df = withdrawn.select(*key, lit(False).alias(RETAINED_MARKER))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if table.changes:
            changes_df = _upsert_rows(
                self._read_changes(name), changes_df, changes_df, key
            )
        folder = self._write(name, changes_df, "parquet")
        self._tables[name] = dataclasses.replace(table, key=key, changes=folder)
        if not fits_broadcast(keys_df := self._read_changes(name).select(*key)):
            affected = _list_partitions(keys_df, key)
            compacted = self._write_slices(
                name, self._read(name, affected, broadcast=False), key
            )
            unaffected = {
                part: path
                for part, path in table.slices.items()
                if part not in affected
            }
            self._tables[name] = Table(
                table.schema, "parquet", unaffected | compacted, key
            )

    def commit(self, **marks: Any) -> None:
        """Atomically commit all pending writes together with the metadata in `marks`."""
        tables = {
            name: dataclasses.asdict(table) for name, table in self._tables.items()
        }
        commit = {"marks": self.marks | marks, "tables": tables}
        self._files.publish_text(
            self._commit_file(self.version + 1), json.dumps(commit)
        )
        self.version, self.marks = self.version + 1, commit["marks"]
        self._move_pointers()

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders of earlier or aborted runs for a retention job to expire."""
        in_use = [
            *self.marks.get(FOLDERS_IN_USE_KEY, []),
            *(path for name in self for path in self.folders(name)),
        ]
        candidates = (
            f"{self.root}/{name}/{folder}"
            for name in (self._files.names_in(self.root) if self.version else ())
            for folder in self._files.names_in(f"{self.root}/{name}")
            if (match := _DATA_FOLDER.fullmatch(folder))
            and int(match["version"]) <= self.version
        )
        return [
            folder
            for folder in candidates
            if not any(folder.rpartition("/")[2] in path for path in in_use)
        ]

    def _read(
        self, name: str, partitions: Collection[str], broadcast: bool = True
    ) -> DataFrame:
        table = self[name]
        schema = StructType.fromJson(table.schema)
        folders = [
            f"{self.root}/{name}/{path}"
            for part, path in table.slices.items()
            if part in partitions
        ]
        df = read_files(self.spark, folders, table.file_format, schema)
        if table.changes:
            changes_df = self._read_changes(name)
            keys_df = F.broadcast(changes_df) if broadcast else changes_df
            df = _upsert_rows(
                df,
                changes_df.filter(RETAINED_MARKER).drop(RETAINED_MARKER),
                keys_df,
                table.key,
            )
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def _read_changes(self, name: str) -> DataFrame:
        changes_schema = StructType.fromJson(self[name].schema).add(
            RETAINED_MARKER, BOOLEAN
        )
        return read_files(self.spark, self.folders(name)[-1], "parquet", changes_schema)

    def _write_slices(
        self, name: str, rows: DataFrame, key: Sequence[str]
    ) -> dict[str, str]:
        if (partition_expr := _partition_value(key)) is None:
            return {"": self._write(name, rows, "parquet")}
        folder = self._write(
            name,
            rows.withColumn(_PARTITION_COLUMN, partition_expr),
            "parquet",
            [_PARTITION_COLUMN],
        )
        entries = self._files.names_in(f"{self.root}/{name}/{folder}")
        return {
            entry: f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(_PARTITION_COLUMN)
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> str:
        """Write `rows` to a new folder under the table and return the folder name."""
        folder = self._new_folder()
        write_files(
            rows, f"{self.root}/{name}/{folder}", file_format, partition_by, **options
        )
        return folder

    def _new_folder(self) -> str:
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _move_pointers(self) -> None:
        """Update the pointer file of each single-folder table and clear all other pointers."""
        for name, table in self._tables.items():
            pointer_path = f"{self.root}/{name}/{POINTER_FILE}"
            folder = "" if table.changes else table.slices.get("", "")
            if folder != (
                self._files.read_text(pointer_path)
                if self._files.exists(pointer_path)
                else ""
            ):
                self._files.swap_text(pointer_path, folder)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Versions are contiguous, so an exponential search avoids listing a long commit history.
        """

        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_uncommitted)


def _partition_value(key: Sequence[str]) -> Column | None:
    """Return the year and quarter of the key's date column (e.g. 20244), or None if it has none."""
    date_columns = [name for name in ("date", "month") if name in key]
    return (
        coalesce(year(date_columns[0]) * 10 + quarter(date_columns[0]), lit(0))
        if date_columns
        else None
    )


def _list_partitions(rows: DataFrame, key: Sequence[str]) -> set[str]:
    if (partition_expr := _partition_value(key)) is None:
        return {""}
    return {
        f"{_PARTITION_COLUMN}={value}"
        for value in rows.agg(collect_set(partition_expr)).first()[0]
    }


def _upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union the updates with target rows whose key is not in `keys_df`. The join is null-safe."""
    join_key = struct(*key).alias("_key")
    unchanged_df = target_df.select("*", join_key).join(
        keys_df.select(join_key), "_key", "left_anti"
    )
    return unchanged_df.drop("_key").unionByName(updates_df)
