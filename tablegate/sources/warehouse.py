"""A Parquet warehouse with atomic multi-table commits.

Spark commits each write independently, so readers could see partial results of several in-place
appends. Instead, every write goes to a new directory that readers ignore until a commit file lists it::

    <root>/data/<table>-<random>/part-*.parquet
    <root>/commits/0000000007.json      table directories, view definitions and stream progress

A job that fails before writing the commit file leaves the tables unchanged and is safe to rerun.
"""

from __future__ import annotations

import bisect
import copy
import hashlib
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.core import files
from tablegate.core.joins import exclude_matching
from tablegate.core.scratch import save
from tablegate.core.session import create_empty_df
from tablegate.functions.logic import first_matching_label
from tablegate.sources.commits import MERGE_SEQUENCE_COLUMN, Commit, StoredTable
from tablegate.sources.namespaces import Namespace
from tablegate.sources.views import split_statements
from tablegate.spec import Table

log = logging.getLogger(__name__)

# Compact a table's merge directories into one when there are this many.
MAX_MERGED_FOLDERS = 16


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first, invalidating this transaction's checks."""


class MergeResult(NamedTuple):
    """A table after a merge: the upserted rows (``written``) and the unchanged existing rows (``kept``)."""

    written: DataFrame
    kept: DataFrame


class Snapshot:
    """The tables as of one commit. DataFrames read from it are mutually consistent and immutable."""

    def __init__(self, spark: SparkSession, commit: Commit):
        self.spark = spark
        self.commit = commit
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, name: str) -> bool:
        return name in self.commit.tables

    def table(self, name: str) -> StoredTable:
        if not self.has(name):
            raise LookupError(
                f"The warehouse has no table {name!r}; create the tables first."
            )
        return self.commit.tables[name]

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        base_df = self._scan(table.schema, table.folders)
        if not table.merged:
            return base_df
        upserts_df = self._scan(table.merged_schema, table.merged)
        return self.spark.sql(
            table.rows_sql("{rows}", "{merged}"), rows=base_df, merged=upserts_df
        )

    def _scan(self, schema: StructType, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return create_empty_df(self.spark, schema)
        # Reuse scans: each new DataFrame triggers a file listing, which is slow for large tables.
        if (cache_key := (schema.json(), *directories)) not in self._scans:
            self._scans[cache_key] = self.spark.read.schema(schema).parquet(
                *directories
            )
        return self._scans[cache_key]


class Transaction(Snapshot):
    """Staged changes, visible only to this transaction until committed. Does not enforce constraints.

    Different tables may be modified from different threads.
    """

    def __init__(self, spark: SparkSession, data_dir: str, base_commit: Commit):
        super().__init__(spark, copy.deepcopy(base_commit))
        self._data_folder = data_dir
        self._folders: list[files.UniqueDirectory] = []

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.commit.tables.setdefault(name, StoredTable(schema.jsonValue()))

    def adopt(self, name: str, path: str) -> None:
        """Add existing Parquet data to a table without copying it. Its files are never modified or deleted."""
        self.table(name).folders.append(files.qualify_path(self.spark, path))

    def append(
        self, name: str, rows: DataFrame, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them as written.

        ``notes`` lists extra columns to keep in the returned DataFrame. They are not part of the table schema.
        """
        directory, written_df = self._write(name, rows, notes)
        self.table(name).folders.append(directory)
        return written_df

    def distribute(self, rows: DataFrame, destinations: Mapping[str, Column]) -> None:
        """Route each row to the first table whose condition it meets, in one pass. Tables must share a schema."""
        destination = first_matching_label(
            (condition, name) for name, condition in destinations.items()
        )
        routed_df = rows.select(
            *self._columns(next(iter(destinations))), destination.alias("to_table")
        )
        directory = self._new_folder("-".join(destinations))
        routed_df.write.partitionBy("to_table").parquet(directory)
        for name in destinations:
            if files.exists(
                self.spark, partition_dir := f"{directory}/to_table={name}"
            ):
                self.table(name).folders.append(partition_dir)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, creating it if needed, and return the rows as written."""
        self.create(name, rows.schema)
        self.commit.tables[name] = StoredTable(self.table(name).columns)
        return self.append(name, rows)

    def merge(
        self, name: str, rows: DataFrame, key: str, notes: Sequence[str] = ()
    ) -> MergeResult:
        """Upsert ``rows``, which must be unique by ``key``.

        This is merge-on-read: only these rows are written, regardless of table size. Readers apply them
        over the existing rows until :meth:`Warehouse.compact` or a delete rewrites the table.
        """
        table = self.table(name)
        existing_df = self.read(name)
        if table.key not in (None, key):
            raise ValueError(
                f"Rows are merged into {name!r} by {table.key!r}, not by {key!r}."
            )
        if len(table.merged) >= MAX_MERGED_FOLDERS:
            latest_df = self.spark.sql(
                table.newest_sql("{merged}"),
                merged=self._scan(table.merged_schema, table.merged),
            )
            table.merged = [self._write(name, latest_df, [MERGE_SEQUENCE_COLUMN])[0]]
        table.key, table.merges = key, table.merges + 1
        sequenced_df = rows.withColumn(
            MERGE_SEQUENCE_COLUMN, F.lit(table.merges).cast("long")
        )
        directory, written_df = self._write(
            name, sequenced_df, [*notes, MERGE_SEQUENCE_COLUMN]
        )
        table.merged.append(directory)
        return MergeResult(
            written_df.drop(MERGE_SEQUENCE_COLUMN),
            existing_df.join(written_df.select(key), key, "left_anti"),
        )

    def delete(self, name: str, values_by_column: Mapping[str, DataFrame]) -> None:
        """Rewrite a table, dropping rows where any given column matches its DataFrame of distinct values."""
        self.replace(name, exclude_matching(self.read(name), values_by_column))

    def keys_to_check(self, name: str) -> DataFrame:
        """Return the rows a load must check for duplicate keys: all of them, as Parquet has no unique index."""
        return self.read(name)

    def discard(self) -> None:
        """Delete the files written by this transaction."""
        for directory in self._folders:
            directory.discard()

    def _write(
        self, name: str, rows: DataFrame, notes: Sequence[str]
    ) -> tuple[str, DataFrame]:
        directory = self._new_folder(name)
        return directory, save(rows.select(*self._columns(name), *notes), directory)

    def _columns(self, name: str) -> list[Column]:
        return [
            F.col(column.name).cast(column.dataType)
            for column in self.table(name).schema
        ]

    def _new_folder(self, label: str) -> str:
        directory = files.UniqueDirectory(self.spark, self._data_folder, label)
        self._folders.append(directory)
        return directory.path


class Warehouse:
    """The tables and views under ``root``. All state is in storage, so any session can open it.

    ``namespace`` is the warehouse's namespace in the Spark catalog. It is persisted with the next commit
    and defaults to a name derived from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.data_folder = f"{self.root}/data"
        self._latest = Commit()
        self._chosen_namespace = namespace

    @property
    def namespace(self) -> str:
        default_namespace = (
            f"warehouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        return (
            self.snapshot().commit.namespace
            or self._chosen_namespace
            or default_namespace
        )

    def snapshot(self) -> Snapshot:
        version = self._latest_version()
        if version != self._latest.version:
            self._latest = Commit.from_json(
                json.loads(files.read_text(self.spark, self._path_of(version)))
            )
        return Snapshot(self.spark, self._latest)

    def read(self, name: str) -> DataFrame:
        """Read a table or view as of the latest commit."""
        snapshot = self.snapshot()
        if name not in snapshot.commit.views:
            return snapshot.read(name)
        if not self.spark.catalog.databaseExists(self.namespace):
            self._open_namespace()
        return self.spark.table(f"`{self.namespace}`.`{name}`")

    def create_tables(self, tables: Sequence[Table]) -> None:
        """Create any missing tables, leaving existing tables and their data unchanged."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.create(table.name, table.stored_schema)

    @contextmanager
    def transaction(self, based_on: Snapshot | None = None) -> Iterator[Transaction]:
        """Commit the block's changes atomically. If it raises, roll back its writes and re-raise.

        Raises :class:`ConcurrentCommitError` if ``based_on`` (by default, the snapshot at the start of the
        block) is no longer the latest at commit time.
        """
        base_commit = (based_on or self.snapshot()).commit
        transaction = Transaction(self.spark, self.data_folder, base_commit)
        transaction.commit.namespace = base_commit.namespace or self._chosen_namespace
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        if transaction.commit != base_commit:
            self._publish(transaction)
        # Sync the catalog even if nothing changed: the last writer may have crashed between commit and sync.
        if (
            self.spark.catalog.databaseExists(self.namespace)
            and transaction.commit.views == base_commit.views
        ):
            self._open_namespace().show_tables(self._latest.tables)

    def compact(self, name: str, key: str) -> None:
        """Rewrite a table into fewer files, sorted by key and with upserts applied, to speed up reads."""
        with self.transaction() as transaction:
            transaction.replace(name, transaction.read(name).orderBy(key))

    def create_views(self, script: str) -> None:
        """Run a script of ``CREATE VIEW`` and ``DROP VIEW`` statements, rolling all back if one fails.

        The script refers to tables and views by unqualified name. Any session that shares the catalog can
        then query the views under :attr:`namespace`, and they reflect later commits.
        """
        if not (statements := split_statements(script)):
            return
        namespace = self._open_namespace()
        base_snapshot = self.snapshot()
        try:
            with self.transaction(base_snapshot) as transaction:
                for statement in statements:
                    namespace.run(statement, transaction.commit)
                if len(base_snapshot.commit.views) + len(statements) > len(
                    transaction.commit.views
                ):
                    namespace.check_views(list(transaction.commit.views))
        except Exception:
            namespace.drop_views(list(transaction.commit.views))
            namespace.restore_views(self.snapshot().commit.views)
            raise
        log.info(
            "%s now has the views %s.",
            self.namespace,
            ", ".join(transaction.commit.views),
        )

    def register(self) -> str:
        """Register the latest tables and views in this session's catalog and return their namespace.

        Only needed when the catalog is not shared with the writers, such as an in-memory catalog.
        """
        namespace = self._open_namespace()
        commit = self.snapshot().commit
        namespace.show_tables(commit.tables)
        namespace.restore_views(commit.views)
        return self.namespace

    def _open_namespace(self) -> Namespace:
        return Namespace(self.spark, self.namespace, self.root, self.snapshot().commit)

    def _publish(self, transaction: Transaction) -> None:
        commit = transaction.commit
        commit.version += 1
        try:
            files.atomic_write_text(
                self.spark, self._path_of(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            transaction.discard()
            raise ConcurrentCommitError(
                f"{self.root} changed meanwhile; run the job again."
            ) from error
        self._latest = copy.deepcopy(commit)

    def _path_of(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._path_of(version))

        lower_bound, step = self._latest.version, 1
        while not is_missing(lower_bound + step):
            lower_bound, step = lower_bound + step, step * 2
        return lower_bound + bisect.bisect_left(
            range(lower_bound + 1, lower_bound + step), True, key=is_missing
        )
