"""Expose a warehouse as a namespace in the Spark catalog, so any session can query it with SQL.

Each table is a view over one shared union view, which reads external tables on the committed
directories. Altering the union view therefore publishes a commit to all tables atomically, and the
optimizer prunes the other tables' branches from a query.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablegate.sources.commits import Commit, StoredTable

RESERVED_PREFIX = "tablegate_"
ALL_ROWS = f"{RESERVED_PREFIX}rows"
FILES_PREFIX = f"{RESERVED_PREFIX}files_"


class Namespace:
    """Open the catalog namespace ``name``, creating it from ``commit`` if it does not exist.

    Uses a separate session to stay isolated from the caller's current database and temporary views.
    Raises ``ValueError`` if the namespace exists but does not belong to the warehouse at ``root``.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, commit: Commit):
        self._session = spark.newSession()
        # Without this, Spark requires an alias even for columns named in the view's column list.
        self._session.conf.set(
            "spark.sql.legacy.allowAutoGeneratedAliasForView", "true"
        )
        self._sql = self._session.sql
        owner = f"The tablegate warehouse at {root}"
        is_new = not self._session.catalog.databaseExists(name)
        if is_new:
            self._sql(
                f"CREATE DATABASE `{name}` COMMENT {_quote_sql_string(owner)} LOCATION {_quote_sql_string(f'{root}/catalog')}"
            )
        elif self._session.catalog.getDatabase(name).description != owner:
            raise ValueError(
                f"The catalog already has a namespace {name!r} that is not this warehouse's."
            )
        self._session.catalog.setCurrentDatabase(name)
        if is_new:
            self.show_tables(commit.tables)
            self.restore_views(commit.views)

    def show_tables(self, tables: Mapping[str, StoredTable]) -> None:
        """Sync the catalog with the directories of ``tables``. Dropping an external table keeps its files."""
        existing_tables = {row.tableName for row in self._sql("SHOW TABLES").collect()}
        referenced_tables: set[str] = set()

        def register_relation(schema: StructType, directories: Sequence[str]) -> str:
            scans = (
                [f"SELECT {_null_columns_sql(schema)} WHERE false"]
                if not directories
                else []
            )
            for pattern in _to_glob_patterns(directories):
                name = (
                    FILES_PREFIX
                    + hashlib.sha256(f"{schema.json()}{pattern}".encode()).hexdigest()[
                        :20
                    ]
                )
                if name not in existing_tables | referenced_tables:
                    self._session.catalog.createTable(name, pattern, "parquet", schema)
                referenced_tables.add(name)
                scans.append(f"TABLE {name}")
            return f"({' UNION ALL '.join(scans)})"

        branches = []
        for name, table in tables.items():
            relation = register_relation(table.schema, table.folders)
            if table.merged:
                relation = f"({table.rows_sql(relation, register_relation(table.merged_schema, table.merged))})"
            columns = [
                "*" if other is table else _null_columns_sql(other.schema)
                for other in tables.values()
            ]
            branches.append(
                f"SELECT {_quote_sql_string(name)}, {', '.join(columns)} FROM {relation}"
            )
        if not branches:
            return

        aliases = {
            name: [f"`{name}.{column}`" for column in table.schema.names]
            for name, table in tables.items()
        }
        alias_list = ", ".join(
            alias for table_aliases in aliases.values() for alias in table_aliases
        )
        query = f"SELECT * FROM ({' UNION ALL '.join(branches)}) AS stacked (table_name, {alias_list})"
        self._sql(
            f"{'ALTER' if ALL_ROWS in existing_tables else 'CREATE'} VIEW {ALL_ROWS} AS {query}"
        )
        for name, table in tables.items():
            if name.lower() not in existing_tables:
                projection = ", ".join(
                    f"{alias} AS `{column}`"
                    for alias, column in zip(aliases[name], table.schema.names)
                )
                self._sql(
                    f"CREATE VIEW `{name}` AS SELECT {projection} FROM {ALL_ROWS} WHERE table_name = {_quote_sql_string(name)}"
                )
        for name in existing_tables - referenced_tables:
            if name.startswith(FILES_PREFIX):
                self._sql(f"DROP TABLE {name}")

    def run(self, statement: str, commit: Commit) -> None:
        """Run a ``CREATE VIEW`` or ``DROP VIEW`` and record it in ``commit``. An existing view is replaced."""
        plan = (
            self._session._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        )
        statement_type = plan.nodeName()
        if (
            statement_type not in ("CreateView", "DropView")
            or plan.child().nameParts().size() != 1
        ):
            raise ValueError(
                f"A view file may only create and drop the warehouse's own views: {statement}"
            )
        name = plan.child().nameParts().head().lower()
        if name in map(str.lower, commit.tables) or name.startswith(RESERVED_PREFIX):
            raise ValueError(f"The view {name!r} would hide or drop a table.")

        if statement_type == "DropView":
            self._sql(statement)
            commit.views.pop(name, None)
        elif not (plan.allowExisting() and name in commit.views):
            if name in commit.views and not plan.replace():
                self.drop_views([name])
            self._sql(statement)
            commit.views[name] = statement

    def check_views(self, names: Sequence[str]) -> None:
        """Raise if a view depends on a view or column that no longer exists."""
        for name in names:
            self._sql(f"TABLE `{name}`")

    def drop_views(self, names: Sequence[str]) -> None:
        for name in names:
            self._sql(f"DROP VIEW IF EXISTS `{name}`")

    def restore_views(self, views: Mapping[str, str]) -> None:
        """Recreate views, retrying any whose dependencies have not been created yet."""
        self.drop_views(list(views))
        pending = list(views.values())
        while pending:
            unresolved = []
            for statement in pending:
                try:
                    self._sql(statement)
                except AnalysisException:
                    unresolved.append(statement)
                    if len(unresolved) == len(pending):
                        raise
            pending = unresolved


def _to_glob_patterns(directories: Sequence[str]) -> list[str]:
    """Combine directories into one glob pattern per parent directory."""
    by_parent = defaultdict(list)
    for directory in directories:
        by_parent[posixpath.dirname(directory)].append(posixpath.basename(directory))
    patterns = {
        parent: "{" + ",".join(names) + "}" if names[1:] else names[0]
        for parent, names in by_parent.items()
    }
    return [f"{parent}/{pattern}" for parent, pattern in patterns.items()]


def _null_columns_sql(schema: StructType) -> str:
    return ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
