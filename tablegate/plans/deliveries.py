"""Jobs that read and validate a CSV delivery without loading it."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.core.scratch import keep
from tablegate.core.session import run_concurrently
from tablegate.operators.profiling import audit_files, sample_per_group
from tablegate.operators.repair import repair_lines
from tablegate.operators.validation import drop_incomplete, validate_load
from tablegate.plans.dataset import ShopData, union_per_entity
from tablegate.shop.quality import compute_missing_parent_impact
from tablegate.shop.tables import ORDERS, PRODUCTS, TABLES, USERS
from tablegate.sources.archives import parse_archive
from tablegate.sources.feeds import read_feed
from tablegate.spec import INCOMPLETE, INVALID, VALID, Table

log = logging.getLogger(__name__)

LINE_COLUMNS = ("file_name", "line_no", "line")
LINE_QUARANTINE_TABLE = "rejected_lines"
LINES_PER_SAMPLE = 20


def _scan(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_feed(
        spark, table, ShopData(spark, data_dir).feed_files([table])[table.name]
    )


def _read_all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    paths = ShopData(spark, data_dir).feed_files()
    return {table.name: read_feed(spark, table, paths[table.name]) for table in TABLES}


def scan_user_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user CSV files. Unparseable fields become null and their rows are retained."""
    return _scan(spark, data_dir, USERS)


def scan_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product CSV files, with prices as unrounded doubles."""
    return _scan(spark, data_dir, PRODUCTS)


def scan_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order CSV files, keep rows whose four fields parse as integers and log the row count."""
    orders = drop_incomplete(_scan(spark, data_dir, ORDERS), ORDERS)
    log.info("The order feed has %d complete rows.", orders.count())
    return orders


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files of all three feeds and drop rows with missing fields."""
    feeds = _read_all_feeds(spark, data_dir)
    return union_per_entity(lambda table: drop_incomplete(feeds[table.name], table))


def list_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the complete rows that fail validation: malformed emails, invalid prices and orphan orders.

    Duplicates are retained. Orders with a quantity below 1 have a separate status and are excluded.
    """
    validated = validate_load(_read_all_feeds(spark, data_dir), TABLES)
    return union_per_entity(lambda table: validated[table.name].invalid)


def count_feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's complete, valid and rejected lines as a dry run of the load.

    The valid, invalid and low-quantity counts sum to the complete row count.
    """
    validated = ShopData(spark, data_dir).validated_delivery()
    status = F.col("status")
    count_exprs = [
        F.count("*").alias("data_lines"),
        F.count_if(status != INCOMPLETE).alias("complete_rows"),
        *[
            F.count_if(status == name).alias(f"{name}_rows")
            for name in (VALID, "low_quantity", INVALID)
        ],
    ]
    return union_per_entity(lambda table: validated[table.name].rows.agg(*count_exprs))


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected line with its file name, line number and reason so the sender can fix it.

    A missing parent is reported as ``rejected`` if its id appears in the parent feed, otherwise as ``unknown``.
    """
    data = ShopData(spark, data_dir)
    validated = data.validated_delivery()

    def select_rejected_lines(table: Table) -> DataFrame:
        result = validated[table.name]
        return result.rejected.select(*LINE_COLUMNS, result.detailed_reason())

    with data.new_warehouse().transaction() as transaction:
        return transaction.replace(
            LINE_QUARANTINE_TABLE, union_per_entity(select_rejected_lines)
        )


def sample_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejected lines per feed and rejection reason for manual review.

    Sampling is uniform within each group and deterministic for a given delivery.
    """
    validated = ShopData(spark, data_dir).validated_delivery()
    rejected_df = union_per_entity(
        lambda table: validated[table.name].rejected.select(*LINE_COLUMNS, "reason")
    )
    group_cols = ["entity", "reason"]
    key_cols = ["file_name", "line_no"]
    sample_df = sample_per_group(
        keep(rejected_df, "rejected-lines"), group_cols, key_cols, LINES_PER_SAMPLE
    )
    return sample_df.select(
        *rejected_df.columns, F.col("group_rows").alias("group_lines")
    )


def repair_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for swapped columns and malformed numbers, and validate the repaired lines.

    ``reason`` holds the rejection reason for a repaired line, or null if the line would load.
    """
    data = ShopData(spark, data_dir)
    is_repaired = F.col("line") != F.col("original_line")

    def reparse(table: Table) -> tuple[str, DataFrame]:
        lines = repair_lines(data.archive(table), table)
        # Unmodified users and products are still needed for the foreign key checks.
        lines_to_parse = lines.where(is_repaired) if table is ORDERS else lines
        return table.name, keep(parse_archive(lines_to_parse, table), "repaired-lines")

    validated = validate_load(
        dict(run_concurrently(spark, [partial(reparse, table) for table in TABLES])),
        TABLES,
    )
    columns = [
        "file_name",
        "line_no",
        "original_line",
        F.col("line").alias("repaired_line"),
        "reason",
    ]
    return union_per_entity(
        lambda table: validated[table.name].rows.where(is_repaired).select(columns)
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files for header and field count mismatches that positional parsing would silently accept.

    ``header`` is ``exact``, ``restyled`` (different case or spacing), ``reordered`` or ``missing``.
    """
    data = ShopData(spark, data_dir)
    return union_per_entity(lambda table: audit_files(data.archive(table), table))


def rejected_parent_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's orders that fail validation because of each rejected or missing user or product.

    Fix the parents with the highest ``recoverable_orders`` first to recover the most orders.
    """
    return compute_missing_parent_impact(
        ShopData(spark, data_dir).validated_delivery()[ORDERS.name]
    )
