"""Profiling of incoming data: column statistics, file audits and row sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.session import union_all
from tablegate.functions.numbers import is_finite, zero_if_null
from tablegate.operators.validation import is_complete, is_missing
from tablegate.sources.archives import (
    field_count,
    header_style,
    is_data_line,
    parse_archive,
)
from tablegate.spec import Field, Table


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return each field's row, missing and distinct counts, and the range of finite numbers or string lengths."""
    return union_all(_profile_column(df, field) for field in table.fields)


def _profile_column(df: DataFrame, field: Field) -> DataFrame:
    value = F.col(field.name)
    value_or_length = (
        F.when(is_finite(value), value) if field.is_number else F.char_length(value)
    )
    return (
        df.groupBy(field.name)
        .agg(F.count("*").alias("_rows"))
        .agg(
            F.lit(field.name).alias("column_name"),
            zero_if_null(F.sum("_rows")).alias("row_count"),
            zero_if_null(F.sum(F.when(is_missing(field), F.col("_rows")))).alias(
                "missing_count"
            ),
            F.count_if(~is_missing(field)).alias("distinct_count"),
            F.min(value_or_length).cast("double").alias("min_value"),
            F.max(value_or_length).cast("double").alias("max_value"),
        )
    )


def audit_files(archive: DataFrame, table: Table) -> DataFrame:
    """Return each file's ``header`` style and its counts of total, short, long and incomplete data lines."""
    expected_field_count = len(table.fields)
    parsed = parse_archive(archive, table).withColumn(
        "_count", field_count(F.col("line"), expected_field_count)
    )
    line_flags = parsed.select(
        "file_name",
        F.lit(True).alias("data_lines"),
        (F.col("_count") < expected_field_count).alias("short_lines"),
        (F.col("_count") > expected_field_count).alias("long_lines"),
        (~is_complete(table)).alias("incomplete_lines"),
    )
    header = F.when(F.col("line_no") == 1, header_style(F.col("line"), table))
    non_data_lines = archive.where(~is_data_line()).select(
        "file_name", header.alias("header")
    )
    return (
        union_all([line_flags, non_data_lines])
        .groupBy("file_name")
        .agg(
            F.coalesce(F.max("header"), F.lit("missing")).alias("header"),
            *[F.count_if(name).alias(name) for name in line_flags.columns[1:]],
        )
    )


def sample_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    id_columns: Sequence[str],
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic uniform sample of ``sample_size`` rows per group, with the group size as ``group_rows``.

    Selects the rows with the lowest hashes of ``id_columns``. Spark applies the rank limit in each
    task before the shuffle, so even a very large group shuffles only a few rows per task.
    """
    window = Window.partitionBy(*group_by).orderBy(
        F.xxhash64(F.lit(seed), *id_columns), *id_columns
    )
    sampled = df.withColumn("_draw", F.row_number().over(window)).where(
        F.col("_draw") <= sample_size
    )
    group_sizes = df.groupBy(*group_by).agg(F.count("*").alias("group_rows"))
    return sampled.drop("_draw").join(group_sizes, list(group_by))
