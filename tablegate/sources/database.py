"""JDBC sink for relational databases.

Spark commits each JDBC partition independently. To keep a load atomic, the executors write to unconstrained
staging tables in parallel, and one database transaction then copies these into the target tables,
parents first. No row passes through the Python process.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablegate.core import files
from tablegate.core.scratch import ScratchSpace, create_scratch_dir
from tablegate.core.session import run_concurrently
from tablegate.report import LoadRefused, LoadReport, Violation
from tablegate.sources import jdbc
from tablegate.sources.views import STANDARD_QUOTES, split_statements
from tablegate.spec import Table, sort_by_dependency

JDBC_CONF_PREFIX = "spark.tablegate.jdbc."

_REPLACE_VIEW_PATTERN = re.compile(
    r"\ACREATE\s+OR\s+REPLACE\s+VIEW\s+(?P<name>\w+)", re.IGNORECASE
)


class _KeyRange(NamedTuple):
    rows: int
    low: int
    high: int


@contextmanager
def _reject_load_on_bad_data(table_name: str) -> Iterator[None]:
    try:
        yield
    except jdbc.BadData as error:
        raise LoadRefused(
            LoadReport(violations=[Violation(table_name, str(error), None)])
        ) from None


class _Staging:
    """Stages a load's rows in the shared scratch directory until all checks have passed.

    The write also collects row counts (``sizes``) and balanced partition boundaries on the first column (``cuts``).
    """

    def __init__(self, database: Database, scratch: ScratchSpace, num_partitions: int):
        self._database = database
        self._scratch = scratch
        self._shares = [index / num_partitions for index in range(num_partitions)]
        self.tables: dict[str, DataFrame] = {}
        self.sizes: Counter[str] = Counter()
        self.cuts: dict[tuple[str, str], list[int]] = {}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        df = df.select(*self._database.read(name).columns)
        observation = Observation()
        key = df.columns[0]
        boundaries = F.percentile_approx(
            F.col(key).try_cast("long"), self._shares, 100
        ).alias("cuts")
        staged_df = self._scratch.save(
            df.observe(observation, F.count("*").alias("rows"), boundaries)
        )
        self.tables[name] = (
            self.tables[name].union(staged_df) if name in self.tables else staged_df
        )
        self.sizes[name] += observation.get["rows"]
        self.cuts[name, key] = sorted(set(observation.get["cuts"] or ()))[1:]
        return staged_df

    def keys_to_check(self, name: str) -> None:
        """Return None: the database's indexes check existing keys, which is cheaper than reading them into Spark."""


class Database:
    """A JDBC database whose tables enforce constraints.

    Pass ``user`` and ``password`` in ``properties``; neither they nor the URL are ever logged.
    ``connections`` limits the parallel connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        batch_size: int = 10_000,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._batch_size = batch_size
        self._is_derby = url.startswith("jdbc:derby:")
        self._connect = partial(jdbc.connect, spark, url, self._properties)
        self._just_created: dict[str, Table] = {}
        self._known_cuts: dict[tuple[str, str], list[int]] = {}

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """The database at ``url``, or else at ``spark.tablegate.jdbc.url``, or else a new embedded one.

        Other settings under ``spark.tablegate.jdbc.``, such as ``user``, become connection properties.
        """
        properties = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        configured_url = properties.pop("url", None)
        url = url or configured_url
        return cls(spark, url, properties) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession, **options) -> Database:
        """Create an embedded Derby database in Spark's JVM for experimentation. It opens no port.

        Executors in other processes cannot reach it, so it requires a local session. Data is stored in the
        shared scratch directory if that is on a local disk, and otherwise in memory.
        """
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"An embedded database needs a local session; set {JDBC_CONF_PREFIX}url instead."
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream_method
        )
        scheme, _, path = files.qualify_path(
            spark, create_scratch_dir(spark, "database").path
        ).partition(":")
        location = path if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        return cls(spark, f"jdbc:derby:{location};create=true", **options)

    def create_tables(self, tables: Sequence[Table]) -> None:
        """Create missing tables with their key and check constraints, leaving existing tables unchanged."""
        with self._connect() as connection:
            missing = [
                table
                for table in sort_by_dependency(tables)
                if not connection.has(table.name)
            ]
            for table in missing:
                connection.execute(jdbc.table_ddl(table, self._is_derby))
        self._just_created |= {table.name: table for table in missing}

    def create_views(self, script: str) -> None:
        """Run a script of view definitions, written in the database's SQL dialect, in one transaction."""
        statements = split_statements(script, STANDARD_QUOTES)
        with self._connect() as connection:
            if self._is_derby:
                # Derby cannot replace a view, nor drop one that another view depends on.
                replaced_views = [
                    match["name"]
                    for match in map(_REPLACE_VIEW_PATTERN.match, statements)
                    if match
                ]
                for name in filter(connection.has, reversed(replaced_views)):
                    connection.execute(f"DROP VIEW {name}")
                statements = [
                    _REPLACE_VIEW_PATTERN.sub(r"CREATE VIEW \g<name>", statement)
                    for statement in statements
                ]
            for statement in statements:
                connection.execute(statement)

    @contextmanager
    def transaction(self) -> Iterator[_Staging]:
        """Atomically insert the rows appended within the block, loading tables in the order they were appended."""
        with ScratchSpace(self.spark, "database-load") as scratch:
            staging = _Staging(self, scratch, self._connections)
            yield staging
            self._commit(staging.tables, staging.sizes)
        # A new table contains only its first load, so reads can reuse that load's partition boundaries.
        self._known_cuts = {
            table_column: boundaries
            for table_column, boundaries in staging.cuts.items()
            if table_column[0] in self._just_created
        }
        self._just_created.clear()

    def read(self, name: str, key: str | None = None) -> DataFrame:
        """Read a table or view, using parallel range partitions if ``key`` names an integer key column."""
        options = self._properties | {"fetchsize": str(self._batch_size)}
        predicates = self._key_ranges(name, key) if key else None
        df = self.spark.read.jdbc(
            self._url, name, predicates=predicates, properties=options
        )
        return df.toDF(*[column.lower() for column in df.columns])

    def _commit(
        self, tables: Mapping[str, DataFrame], row_counts: Mapping[str, int]
    ) -> None:
        staging_tables = {
            name: f"{name}_load_{uuid.uuid4().hex[:12]}" for name in tables
        }
        with self._connect() as connection:
            for name, staging_table in staging_tables.items():
                connection.execute(
                    f"CREATE TABLE {staging_table} AS SELECT * FROM {name} WITH NO DATA"
                )
        try:
            run_concurrently(
                self.spark,
                [
                    partial(self._fill, staging_tables[name], df)
                    for name, df in tables.items()
                ],
            )
            with self._connect() as connection, self._keys_lifted(connection):
                for name, staging_table in staging_tables.items():
                    self._copy(connection, staging_table, name, row_counts[name])
        finally:
            with self._connect() as connection:
                for staging_table in staging_tables.values():
                    connection.execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=self._batch_size, numPartitions=self._connections
        )
        writer.jdbc(self._url, staging_table, "append", self._properties)

    @contextmanager
    def _keys_lifted(self, connection: jdbc.Connection) -> Iterator[None]:
        """Drop the key constraints of new tables for their first load, then rebuild and validate them in bulk.

        This takes half the time of inserting with them in place, and the drop is not visible outside the transaction.
        """
        constraints = [
            (table.name, constraint, definition)
            for get_constraints in (jdbc.unique_keys, jdbc.foreign_keys)
            for table in self._just_created.values()
            for constraint, definition in get_constraints(table).items()
        ]
        for name, constraint, _ in reversed(constraints):
            connection.execute(f"ALTER TABLE {name} DROP CONSTRAINT {constraint}")
        yield
        for name, constraint, definition in constraints:
            with _reject_load_on_bad_data(name):
                connection.execute(
                    f"ALTER TABLE {name} ADD CONSTRAINT {constraint} {definition}"
                )

    def _copy(
        self,
        connection: jdbc.Connection,
        staging_table: str,
        target_table: str,
        expected_count: int,
    ) -> None:
        # If an executor is lost after its task commits, the task is retried and stages its rows twice.
        # The load's rows have unique keys, so DISTINCT removes exactly those duplicates.
        distinct = (
            "DISTINCT"
            if connection.integers(f"SELECT COUNT(*) FROM {staging_table}")
            != [expected_count]
            else ""
        )
        with _reject_load_on_bad_data(target_table):
            inserted_count = connection.execute(
                f"INSERT INTO {target_table} SELECT {distinct} * FROM {staging_table}"
            )
        if inserted_count != expected_count:
            raise RuntimeError(
                f"{expected_count} rows were sent to {target_table}, but {inserted_count} arrived."
            )

    def _key_ranges(self, name: str, key: str) -> list[str] | None:
        """Build the range predicates for a partitioned JDBC read, or return None for a single partition."""
        boundaries = self._known_cuts.get((name, key)) or self._find_cuts(name, key)
        if not boundaries:
            return None
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        ]
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _find_cuts(self, name: str, key: str) -> list[int]:
        """Find partition boundaries. Keys are unevenly distributed, so repeatedly bisect the range with most rows."""
        with self._connect() as connection:

            def get_range_stats(condition: str) -> _KeyRange:
                sql = f"SELECT COUNT(*), MIN({key}), MAX({key}) FROM {name} WHERE {condition}"
                return _KeyRange(*connection.integers(sql))

            ranges = [get_range_stats(f"{key} IS NOT NULL")]
            while len(ranges) < self._connections:
                row_count, low, high = largest_range = max(ranges)
                if row_count <= 2 * self._batch_size or low == high:
                    break
                midpoint = (low + high) // 2
                ranges.remove(largest_range)
                ranges.append(get_range_stats(f"{key} BETWEEN {low} AND {midpoint}"))
                ranges.append(
                    get_range_stats(f"{key} BETWEEN {midpoint + 1} AND {high}")
                )
        return sorted(key_range.low for key_range in ranges)[1:]
