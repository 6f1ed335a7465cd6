"""Export tables as PostgreSQL bulk-load files and a ``psql`` script, without connecting to a server.

``COPY`` is several times faster than inserts over JDBC, and the script loads everything in one transaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablegate.core import files
from tablegate.core.session import run_concurrently
from tablegate.sources.jdbc import table_ddl
from tablegate.sources.views import STANDARD_QUOTES, split_statements
from tablegate.spec import Field, Table, sort_by_dependency

LOAD_SCRIPT_NAME = "load.sql"

# Escape sequences and null marker of the COPY text format. Escapes must be applied in this order.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL_MARKER = "\\N"


def export_tables(
    spark: SparkSession,
    tables: Sequence[Table],
    dfs: Mapping[str, DataFrame],
    export_dir: str,
    views_sql: str = "",
) -> None:
    """Write each table to ``<export_dir>/<table>``, then a script that loads them and runs ``views_sql``.

    The script is written last, so its presence marks a complete export. Run it from ``export_dir``.
    """

    def export_table(table: Table) -> list[str]:
        dfs[table.name].select(
            F.concat_ws("\t", *map(_to_copy_text, table.fields))
        ).write.text(f"{export_dir}/{table.name}")
        # Collect the file names to the driver, since the script needs one copy command per file.
        file_names = (
            read_export(spark, table, export_dir)
            .select("_metadata.file_name")
            .distinct()
            .collect()
        )
        columns = ", ".join(table.columns)
        return [
            f"\\copy {table.name} ({columns}) FROM '{table.name}/{name}'"
            for (name,) in sorted(file_names)
        ]

    tables = sort_by_dependency(tables)
    copy_commands = run_concurrently(
        spark, [partial(export_table, table) for table in tables]
    )
    lines = [
        f"-- Run from this folder: psql --file {LOAD_SCRIPT_NAME} DATABASE",
        "\\set ON_ERROR_STOP on",
        "\\encoding UTF8",
        "BEGIN;",
        *[f"{table_ddl(table, is_derby=False, if_missing=True)};" for table in tables],
        *[command for table_commands in copy_commands for command in table_commands],
        *[
            f"{statement};"
            for statement in split_statements(views_sql, STANDARD_QUOTES)
        ],
        "COMMIT;",
    ]
    files.atomic_write_text(
        spark, f"{export_dir}/{LOAD_SCRIPT_NAME}", "\n".join(lines) + "\n"
    )


def read_export(spark: SparkSession, table: Table, export_dir: str) -> DataFrame:
    """Read a table's exported files into a ``value`` column, one row per line."""
    return spark.read.text(f"{export_dir}/{table.name}", lineSep="\n")


def _to_copy_text(field: Field) -> Column:
    text = F.col(field.name).cast(field.stored_as).cast("string")
    for character, escape in (
        ESCAPES.items() if isinstance(field.stored_as, StringType) else ()
    ):
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL_MARKER))
