"""Incrementally maintain the shop's reports from a stream of orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.core.joins import filter_by_key_ranges
from tablegate.core.session import (
    create_empty_df,
    estimated_size,
    is_small,
    run_concurrently,
)
from tablegate.operators.constraints import filter_valid_rows
from tablegate.operators.validation import is_complete, passes_rules
from tablegate.shop import spend
from tablegate.shop.tables import ORDERS
from tablegate.sources.warehouse import Snapshot, Transaction, Warehouse
from tablegate.streaming.sink import start_stream
from tablegate.streaming.versions import record_newer_versions, create_versions_table

VALUED_ORDERS = "valued_orders"
HOURLY_REJECTS = "hourly_order_rejects"

# Rewrite the spend report if a large batch reaches this fraction of its size, or every read would shuffle the batch.
FULL_RECOMPUTE_RATIO = 0.1


def enrich_orders(
    orders_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Enrich valid orders of existing users and products with names and value; append to ``valued_orders``."""

    def enrich(df: DataFrame, snapshot: Snapshot) -> DataFrame:
        users_df = snapshot.read("users")
        products_df = snapshot.read("products")
        return spend.with_names_and_value(
            filter_valid_rows(df, ORDERS), users_df, products_df
        )

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.append(VALUED_ORDERS, enrich(batch_df, transaction))

    with warehouse.transaction() as transaction:
        empty_df = create_empty_df(warehouse.spark, orders_df.schema)
        transaction.create(VALUED_ORDERS, enrich(empty_df, transaction).schema)
    return start_stream(orders_df, warehouse, VALUED_ORDERS, append_batch, every=every)


def maintain_user_spend(
    orders_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert new and corrected orders into the warehouse and keep ``user_spend`` in sync.

    The report is computed in full once and then updated incrementally from the changed orders, so
    call :func:`save_spend_report` again whenever another job modifies the shop's tables.
    """
    with warehouse.transaction() as transaction:
        create_versions_table(transaction, ORDERS, orders_df)
        if not transaction.has(spend.SPEND_REPORT):
            spend.save_spend_report(transaction)

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        updates_df = record_newer_versions(transaction, ORDERS, batch_df)
        candidates_df = filter_by_key_ranges(
            transaction.read(ORDERS.name), updates_df, ORDERS.key
        )
        replaced_df = candidates_df.join(updates_df, ORDERS.key, "left_semi")
        report_size = estimated_size(transaction.read(spend.SPEND_REPORT))
        is_bulk = (
            not is_small(updates_df)
            and estimated_size(updates_df) >= FULL_RECOMPUTE_RATIO * report_size
        )
        update_report = (
            spend.rewrite_spend_report if is_bulk else spend.adjust_spend_report
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(update_report, transaction, replaced_df, updates_df),
                partial(transaction.merge, ORDERS.name, updates_df, ORDERS.key),
            ],
        )

    return start_stream(
        orders_df, warehouse, spend.SPEND_REPORT, upsert_batch, every=every
    )


def count_hourly_rejects(
    orders_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_order_rejects``: counts of incomplete and low-quantity rows per ``changed_at`` hour.

    There is no watermark, so late rows are always counted in their window. State is one row per hour.
    """
    rejected_count = F.col("incomplete_rows") + F.col("low_quantity_rows")
    hourly_df = (
        orders_df.groupBy(F.window("changed_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_complete(ORDERS)).alias("incomplete_rows"),
            F.count_if(is_complete(ORDERS) & ~passes_rules(ORDERS)).alias(
                "low_quantity_rows"
            ),
        )
        .withColumn("reject_rate", rejected_count / F.col("row_count"))
    )
    with warehouse.transaction() as transaction:
        transaction.create(HOURLY_REJECTS, hourly_df.schema)

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.merge(HOURLY_REJECTS, batch_df, "hour_start")

    return start_stream(
        hourly_df, warehouse, HOURLY_REJECTS, upsert_batch, "update", every
    )
