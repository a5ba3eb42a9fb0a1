"""Parquet tables with atomic, manifest-based commits.

Overwriting Parquet in place leaves a mix of old and new rows if a job fails. Instead, Spark writes
every change to a new folder, ``<table>/load=<id>/<partition>=<value>``, and the job then
commits a small manifest listing each table's current folders. Readers use the latest manifest,
so they never see a partial write, and no files are deleted while they are reading.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from roomnights.operators.keyed import anti_join_null_safe
from roomnights.schemas import Table
from roomnights.session import run_in_parallel, scratch_folder
from roomnights.sources.files import FileSystemClient
from roomnights.sources.literals import create_literal_df
from roomnights.sources.revisions import apply_revisions, get_revision_table

_OPENING_FOLDER = "setting:opening_folder"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table after this job read it. Rerun the job."""


@dataclass(frozen=True)
class TableChange:
    """A pending write: the rows to add to a table and the partitions they replace (``None`` for all).

    Set ``gathered`` if each task already holds only a few table partitions, to skip the shuffle on write.
    """

    table: Table
    rows: DataFrame
    replaces: frozenset[str] | None
    gathered: bool = False


def append(table: Table, rows: DataFrame) -> TableChange:
    """Return a change that appends ``rows`` to the table."""
    return TableChange(table, rows, frozenset())


def overwrite(table: Table, rows: DataFrame, gathered: bool = False) -> TableChange:
    """Return a change that overwrites the whole table with ``rows``."""
    return TableChange(table, rows, None, gathered)


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` in a folder of plain Parquet tables."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


class Warehouse:
    """A snapshot of the tables under ``root`` taken when opened, plus this instance's own commits.

    A table that has never been written here is read from ``opening_folder``, or is empty if not found.
    That folder holds the seed data, as plain Parquet tables or another warehouse. It is read-only and
    its path is saved in the manifest. A table's seed data is copied in on its first change.
    """

    def __init__(
        self, spark: SparkSession, root: str, opening_folder: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark)
        self._lock = threading.RLock()
        self._is_draft = False
        _, self._manifest = self._newest_manifest()
        self.opening_folder = str(
            opening_folder or self._manifest.get(_OPENING_FOLDER) or self.root
        ).rstrip("/")
        if opening_folder and not self._files.exists(self.opening_folder):
            raise FileNotFoundError(f"There is no folder {opening_folder}")
        self._opening = (
            None
            if self.opening_folder == self.root
            else Warehouse(spark, self.opening_folder)
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, opening_folder: str | None = None
    ) -> Warehouse:
        """Create a scratch warehouse in the cluster's shared folder, for working on copies of the tables."""
        return cls(spark, scratch_folder(spark, "warehouse"), opening_folder)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or has seed data."""
        if table.name in self._manifest:
            return True
        return (
            self._opening.has(table)
            if self._opening
            else self._files.exists(table_path(self.root, table))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later changes do not affect the returned DataFrame."""
        if table.name in self._manifest or not self.has(table):
            df = self._scan(table, self.folders(table))
            revision_table = get_revision_table(table)
            return (
                apply_revisions(table, df, self.read(revision_table))
                if self.folders(revision_table)
                else df
            )
        if self._opening:
            return self._opening.read(table)
        return self.spark.read.schema(table.ddl).parquet(table_path(self.root, table))

    def require(self, table: Table) -> DataFrame:
        """Read a required input table. Unlike ``read``, raise ``FileNotFoundError`` if it does not exist."""
        if not self.has(table):
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.opening_folder}"
            )
        return self.read(table)

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given ``partitions`` of a written table without listing files in the others."""
        return self._scan(
            table,
            [
                folder
                for folder in self.folders(table)
                if _get_partition_name(folder) in partitions
            ],
        )

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Map each partition, such as ``date=2026-03-16``, to its folders, which change whenever its rows do."""
        return {
            name: list(group)
            for name, group in groupby(
                sorted(self.folders(table), key=_get_partition_name),
                _get_partition_name,
            )
        }

    def written_tables(self) -> dict[str, Table]:
        """Return the last committed definition of each table in this or the seed warehouse, keyed by name."""
        definitions = (
            json.loads(value)
            for name, value in self._manifest.items()
            if name.startswith("table:")
        )
        inherited = self._opening.written_tables() if self._opening else {}
        return inherited | {fields["name"]: Table(**fields) for fields in definitions}

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders."""
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self._manifest.get(table.name, [])
        ]

    def superseded_folders(self) -> list[str]:
        """Return folders referenced only by older manifests. They can be deleted once older readers finish."""

        def get_referenced_folders(manifest: dict) -> set[str]:
            tables = {
                name: folders
                for name, folders in manifest.items()
                if isinstance(folders, list)
            }
            return {
                f"{self.root}/{name}/{folder}"
                for name, folders in tables.items()
                for folder in folders
            }

        latest_version, latest_manifest = self._newest_manifest()
        previous_folders = (
            get_referenced_folders(self._read_manifest(version))
            for version in range(1, latest_version)
        )
        return sorted(
            set().union(*previous_folders) - get_referenced_folders(latest_manifest)
        )

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        update: Callable[[DataFrame], DataFrame],
    ) -> TableChange:
        """Return a change that applies ``update`` to the partitions in ``affected_df``, without reading the others.

        ``update`` maps existing rows to their replacements. It must not modify or add rows in
        other partitions.
        """
        if table.partition_by is None or table.name not in self._manifest:
            return overwrite(table, update(self.read(table)))
        partition_values = (
            affected_df.select(col(table.partition_by).cast("string"))
            .distinct()
            .collect()
        )
        partitions = frozenset(
            f"{table.partition_by}={value}" for (value,) in partition_values
        )
        return TableChange(
            table, update(self.read_partitions(table, partitions)), partitions
        )

    def insert_new(self, table: Table, rows: DataFrame) -> TableChange:
        """Return a change that appends only rows with new keys, so reruns are idempotent."""
        return append(table, anti_join_null_safe(rows, self.read(table), table.key))

    def adopt(self, *tables: Table) -> None:
        """Copy the seed data of ``tables`` into their declared layout, skipping tables already written here."""
        pending = [
            table
            for table in tables
            if table.name not in self._manifest and self.has(table)
        ]
        if pending:
            self.publish(*(overwrite(table, self.read(table)) for table in pending))

    def publish(self, *changes: TableChange) -> list[int]:
        """Write all changes in parallel, commit them atomically and return their row counts."""
        self.adopt(*(change.table for change in changes if change.replaces is not None))
        write_results = run_in_parallel(self.spark, self._write, changes)
        with self._lock:
            manifest = dict(self._manifest)
            for change, (new_folders, _) in zip(changes, write_results):
                existing_folders = (
                    []
                    if change.replaces is None
                    else manifest.get(change.table.name, [])
                )
                retained_folders = [
                    folder
                    for folder in existing_folders
                    if _get_partition_name(folder) not in change.replaces
                ]
                manifest[change.table.name] = retained_folders + new_folders
                manifest[f"table:{change.table.name}"] = json.dumps(
                    asdict(change.table)
                )
            self._commit(self._manifest, manifest)
        return [n_rows for _, n_rows in write_results]

    def has_finished(self, step: str, position: int = 0) -> bool:
        """Return whether ``step`` has been committed at or after ``position``."""
        return self._manifest.get(f"step:{step}", -1) >= position

    @contextmanager
    def step(self, step: str, position: int = 0) -> Iterator[Warehouse]:
        """Yield a transaction that commits its changes and a completion marker when the block succeeds.

        A restarted job therefore finds either the marker and all of the changes, or neither.
        """
        txn = copy.copy(self)
        txn._is_draft = True
        base_manifest = txn._manifest
        yield txn
        self._commit(base_manifest, {**txn._manifest, f"step:{step}": position})

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, table.columns)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*folders).select(*table.columns)

    def _write(self, change: TableChange) -> tuple[list[str], int]:
        """Write a change to a new folder; return its folders, relative to the table, and its row count."""
        table = change.table
        load_folder = f"load=x{uuid.uuid4().hex}"
        target_path = f"{self.root}/{table.name}/{load_folder}"
        partition_by = [table.partition_by] if table.partition_by else []
        df = table.conform(change.rows)
        if partition_by and not change.gathered:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        # Observe the row count in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        df = df.observe(observation, count("*").alias("n_rows"))
        if table.cluster_by:
            df = df.sortWithinPartitions(*partition_by, *table.cluster_by)
        df.write.partitionBy(*partition_by).parquet(target_path)
        folders = (
            [f"{load_folder}/{name}" for name in self._files.names_in(target_path)]
            if partition_by
            else [load_folder]
        )
        n_rows = observation.get["n_rows"]
        return (folders if n_rows else []), n_rows

    def _commit(self, base_manifest: dict, new_manifest: dict) -> None:
        """Commit the entries changed since ``base_manifest`` onto the latest manifest, using optimistic concurrency."""
        changed_entries = {
            name: value
            for name, value in new_manifest.items()
            if base_manifest.get(name) != value
        }
        with self._lock:
            while changed_entries and not self._is_draft:
                version, latest_manifest = self._newest_manifest()
                if conflicts := [
                    name
                    for name in changed_entries
                    if latest_manifest.get(name) != base_manifest.get(name)
                ]:
                    raise ConcurrentModificationError(
                        f"Changed by another job: {', '.join(conflicts)}"
                    )
                path = self._manifest_path(version + 1)
                seed_setting = (
                    {_OPENING_FOLDER: self.opening_folder} if self._opening else {}
                )
                if self._files.create_text(
                    path,
                    json.dumps({**latest_manifest, **changed_entries, **seed_setting}),
                ):
                    break
                if not self._files.exists(path):
                    raise OSError(f"Cannot create {path}")
            self._manifest = {**self._manifest, **changed_entries}

    def _newest_manifest(self) -> tuple[int, dict]:
        names = self._files.names_in(f"{self.root}/manifests")
        version = max((int(name.removesuffix(".json")) for name in names), default=0)
        return version, self._read_manifest(version) if version else {}

    def _read_manifest(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"


def _get_partition_name(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]
