"""Raw CSV files stored as *archives*: tables of ``file_name``, ``line_no`` (1-based) and ``line``.

An archive parses to the same rows as its source files, and can also trace each invalid line to its location.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.core.files import UniqueDirectory
from tablegate.core.joins import lookup
from tablegate.core.scratch import keep
from tablegate.core.session import run_concurrently
from tablegate.functions.text import ascii_lower
from tablegate.sources.feeds import (
    ROW_IN_TASK_MASK,
    TEXT_OPTIONS,
    has_content,
    parse_lines,
)
from tablegate.spec import Table

EXACT = "exact"
RESTYLED = "restyled"
REORDERED = "reordered"

# Safe as a sentinel because no field can contain a newline.
END_MARKER = "\n"

# Number of leading lines per file that are restored in their original order.
HEAD_LINES = 100


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into an archive.

    A large file is read by many tasks. Each numbers the lines of its own split, and the numbers are
    then offset by the line counts of the file's earlier splits.
    """
    raw_lines = (
        spark.read.options(**TEXT_OPTIONS)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        )
    )
    lines = keep(raw_lines, "lines")
    splits = lines.groupBy("file_name", "split").agg(
        F.max("row").alias("last"), F.count("*").alias("size")
    )
    offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("last")
    split_offsets = keep(
        splits.select("file_name", "split", offset.alias("shift")), "splits"
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return lookup(lines, split_offsets, ["file_name", "split"]).select(
        "file_name", line_no, "line"
    )


def restore_files(
    archive: DataFrame, output_dir: str, head_lines: int = HEAD_LINES
) -> None:
    """Write all lines of an archive, unchanged, as CSV files in new subdirectories of ``output_dir``.

    Each file's first ``head_lines`` lines are restored as one file with the original header. Each task
    writes its remaining lines from their current partition, under an empty header line. This avoids shuffling
    most of the data and never sends a huge file through a single task.
    """
    spark = archive.sparkSession
    is_head = F.col("line_no") <= head_lines
    sorted_lines_sql = (
        "array_join(sort_array(collect_list((line_no, line))).line, chr(10))"
    )
    head_text = F.expr(f"concat(if(min(line_no) = 1, '', chr(10)), {sorted_lines_sql})")
    tail_line = F.expr(
        f"if(monotonically_increasing_id() & {ROW_IN_TASK_MASK} = 0, concat(chr(10), line), line)"
    )
    head_df = archive.where(is_head).groupBy("file_name").agg(head_text)
    tail_df = archive.where(~is_head).select(tail_line)
    writers = head_df.drop("file_name").write.options(
        maxRecordsPerFile=1
    ), tail_df.write.options(maxRecordsPerFile=0)
    run_concurrently(
        spark,
        [
            partial(writer.text, UniqueDirectory(spark, output_dir, "lines").path)
            for writer in writers
        ],
    )


def is_data_line() -> Column:
    return (F.col("line_no") != 1) & has_content()


def parse_archive(archive: DataFrame, table: Table) -> DataFrame:
    """Parse an archive's data lines into the table's fields, keeping the archive columns."""
    return parse_lines(archive.where(F.col("line_no") != 1), table, *archive.columns)


def text_fields(line: Column, num_fields: int) -> Column:
    """Return a line's first ``num_fields`` fields as an array of raw strings."""
    names = [f"field_{index}" for index in range(num_fields)]
    parsed = F.from_csv(line, ", ".join(f"{name} string" for name in names))
    return F.transform(
        F.array(parsed), lambda fields: F.array(*[fields[name] for name in names])
    )[0]


def field_count(line: Column, max_fields: int) -> Column:
    """Count a line's fields, including empty ones, capped at ``max_fields + 1``."""
    # The parser cannot distinguish empty fields from missing ones, so append a sentinel to mark the end.
    fields = text_fields(F.concat(line, F.lit(f",{END_MARKER}")), max_fields + 1)
    parsed_count = F.array_position(F.array_append(fields, END_MARKER), END_MARKER) - 1
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), parsed_count).otherwise(
        F.least(comma_count, F.lit(max_fields)) + 1
    )


def header_names(line: Column) -> Column:
    """Return the column names in a header line, ASCII-lowercased and trimmed."""
    return F.transform(F.split(ascii_lower(line), ","), lambda name: F.trim(name))


def header_style(line: Column, table: Table) -> Column:
    """Classify a header as ``exact``, ``restyled`` (different case or spacing) or ``reordered``; otherwise null."""
    names = header_names(line)
    return (
        F.when(line == ",".join(table.columns), EXACT)
        .when(names == F.lit(table.columns), RESTYLED)
        .when(F.sort_array(names) == F.lit(sorted(table.columns)), REORDERED)
    )
