"""CSV feeds with fixed schemas.

Lines end with LF or CRLF. Each file's first line is skipped regardless of its content, as are lines
containing only spaces and tabs. Every other line produces a row. Fields are mapped by position and
extra ones are ignored. An empty, missing or malformed field becomes null without affecting the other
fields. Text is never trimmed.

Spark's CSV source would treat the first *non-blank* line as the header, and drop lines of control
characters. Files are therefore read as text, and Spark's CSV parser is only used on individual lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablegate.core.skew import draw_sample
from tablegate.functions.logic import evaluate_once
from tablegate.functions.numbers import parse_float
from tablegate.spec import Field, Table

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
ROW_IN_TASK_MASK = (1 << 33) - 1


def read_feed(
    spark: SparkSession, table: Table, path: str | list[str], **options
) -> DataFrame:
    """Read the CSV files at ``path`` into one row per data line, in a single pass and without a shuffle.

    ``options`` accepts Spark's CSV reader options, except ``multiLine``.
    """
    lines = _read_lines(spark, path, options)
    return _parse_text(
        lines.where("NOT is_first") if _has_header(options) else lines, table, options
    )


def stream_feed(
    spark: SparkSession, table: Table, input_dir: str, **options
) -> DataFrame:
    """Like :func:`read_feed`, but stream files as they arrive in ``input_dir``."""

    # Streaming DataFrames cannot number their rows, so each task detects a header by a change of source file.
    def drop_headers(batches):
        previous_hash = 0
        for batch in filter(len, batches):
            path_hashes = batch["opened"].to_numpy()
            yield batch.filter(
                pa.array(
                    (path_hashes == 0)
                    | (path_hashes == np.append(previous_hash, path_hashes[:-1]))
                )
            )
            previous_hash = path_hashes[-1]

    lines = spark.readStream.options(**_text_options(options)).text(input_dir)
    if _has_header(options):
        path_hash = F.when(
            F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
        ).otherwise(0)
        tagged_lines = lines.select(
            F.col("value").cast("binary"), path_hash.alias("opened")
        )
        lines = tagged_lines.mapInArrow(drop_headers, tagged_lines.schema)
    return _parse_text(lines, table, options)


def sample_feed(
    spark: SparkSession, table: Table, path: str | list[str], **options
) -> DataFrame:
    """Sample a feed for hot key detection. Only the sampled lines are parsed."""
    return _parse_text(
        draw_sample(spark.read.options(**_text_options(options)).text(path)),
        table,
        options,
    )


def has_content() -> Column:
    return F.expr(r"trim(LEADING ' \t' FROM line) NOT IN ('', '\r')")


def parse_lines(
    lines: DataFrame, table: Table, *passthrough_columns: str, **options: str
) -> DataFrame:
    """Parse each non-blank ``line`` into the table's fields, keeping ``passthrough_columns``."""
    fields, values = _build_parse_expressions(table, tuple(options.items()))
    return (
        lines.where(has_content())
        .select(*passthrough_columns, fields)
        .select(*passthrough_columns, *values)
    )


@cache
def _build_parse_expressions(
    table: Table, options: tuple[tuple[str, str], ...]
) -> tuple[Column, list[Column]]:
    """Build the expressions that parse a line into the ``_fields`` struct and extract each field from it."""
    line_without_cr = F.expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    fields = F.from_csv(
        line_without_cr, _csv_schema(table).simpleString(), dict(options)
    ).alias("_fields")

    def extract_value(field: Field) -> Column:
        parsed = F.col("_fields")[field.name]
        return (
            parse_float(parsed).cast(field.incoming_type)
            if field.is_floating
            else parsed
        )

    return evaluate_once(fields), [
        extract_value(field).alias(field.name) for field in table.fields
    ]


def _read_lines(
    spark: SparkSession, path: str | list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read each line as ``value``, with ``is_first`` flagging the first row of each file's first split.

    This requires one task per split, but Spark packs small files together unless the file open cost is that of a
    full split. That setting comes from the session that created the scan, so the scan uses a cloned session.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = scan_session.read.options(**_text_options(options)).text(path)
    is_first = f"monotonically_increasing_id() & {ROW_IN_TASK_MASK} = 0 AND _metadata.file_block_start = 0"
    # A union uses the session of its first DataFrame, so this binds the result to the caller's session.
    return spark.sql("SELECT '' AS value, false AS is_first LIMIT 0").union(
        lines.selectExpr("value", is_first)
    )


def _parse_text(
    lines: DataFrame, table: Table, options: Mapping[str, str]
) -> DataFrame:
    raw = F.col("value")
    line = (
        F.decode(raw.cast("binary"), options["encoding"])
        if "encoding" in options
        else raw.cast("string")
    )
    parser_options = {
        name: str(value)
        for name, value in options.items()
        if name not in ("encoding", "header", "lineSep")
    }
    return parse_lines(lines.select(line.alias("line")), table, **parser_options)


def _has_header(options: Mapping[str, str]) -> bool:
    return str(options.get("header", True)).lower() == "true"


def _text_options(options: Mapping[str, str]) -> dict[str, str]:
    if str(options.get("multiLine", False)).lower() == "true":
        raise ValueError("A feed has one row per line, so multiLine is not supported.")
    return TEXT_OPTIONS | dict(options)


def _csv_schema(table: Table) -> StructType:
    """Build the input schema, reading floats as strings so they can be parsed more strictly than Spark would."""
    return StructType(
        [
            StructField(
                field.name, StringType() if field.is_floating else field.incoming_type
            )
            for field in table.fields
        ]
    )
