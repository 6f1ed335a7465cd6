"""Exact reports over the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.core import files
from tablegate.core.ordered import ordered_groups
from tablegate.core.scratch import keep
from tablegate.core.session import small_tasks, union_all
from tablegate.operators.relations import attach_parents, nest_children
from tablegate.plans.dataset import ShopData, union_per_entity
from tablegate.shop import prices, spend
from tablegate.shop.tables import (
    BIG_BUYER_VIEWS,
    ORDERS,
    PRODUCTS,
    REPEAT_PURCHASE_VIEWS,
    REPORT_VIEWS,
    USERS,
)
from tablegate.sources.views import ViewFile, read_views
from tablegate.spec import ForeignKey, Table

log = logging.getLogger(__name__)


def _report_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    warehouse = ShopData(spark, data_dir).working_copy()
    warehouse.create_views(read_views(spark, REPORT_VIEWS))
    return warehouse.read(view_name)


def _spend_per_user(data: ShopData) -> DataFrame:
    return spend.spend_per_user(
        data.stored(USERS), data.stored(ORDERS), data.stored(PRODUCTS)
    )


def users_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of each user's total spend, order count and average order value.

    All three are 0 for a user without orders. The average is per order, and is not rounded.
    """
    return _report_view(spark, data_dir, "users_extended")


def orders_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of orders enriched with user name, product name and order value."""
    return _report_view(spark, data_dir, "orders_extended")


def replace_views(
    spark: SparkSession, data_dir: str, views_file: ViewFile = BIG_BUYER_VIEWS
) -> DataFrame:
    """Create views from a SQL file that redefines one of them, then read ``big_buyers``.

    An empty file and a missing file are applied after it; each only produces a warning.
    """
    warehouse = ShopData(spark, data_dir).working_copy([PRODUCTS, ORDERS])
    empty_file = f"{warehouse.root}/empty.sql"
    missing_file = f"{warehouse.root}/missing.sql"
    files.atomic_write_text(spark, empty_file, "")
    for path in (views_file, empty_file, missing_file):
        warehouse.create_views(read_views(spark, path))
    return warehouse.read("big_buyers")


def run_view_script(
    spark: SparkSession,
    data_dir: str,
    view_files: Sequence[ViewFile] = REPEAT_PURCHASE_VIEWS,
) -> DataFrame:
    """Apply each view file atomically, in order, then read ``repeat_purchases``.

    A failing file is logged and leaves the views unchanged. The second default file is expected to fail.
    """
    warehouse = ShopData(spark, data_dir).working_copy([PRODUCTS, ORDERS])
    for path in view_files:
        try:
            warehouse.create_views(read_views(spark, path))
        except AnalysisException as exc:
            log.error(
                "%s failed, so the views stay as they were: %s",
                path,
                str(exc).partition("\n")[0],
            )
    with small_tasks(warehouse.read(ORDERS.name)):
        return keep(warehouse.read("repeat_purchases"), "repeat-purchases")


def products_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units sold, distinct buyer count and revenue for each product."""
    data = ShopData(spark, data_dir)
    return spend.sales_per_product(data.stored(PRODUCTS), data.stored(ORDERS))


def rank_users_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by spend, with the cumulative share of revenue at each rank.

    Tied users share a rank and leave a gap after it, as in SQL ``RANK``.
    """
    return spend.rank_by_spend(_spend_per_user(ShopData(spark, data_dir)))


def top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three products by spend."""
    data = ShopData(spark, data_dir)
    return spend.top_products(data.stored(ORDERS), data.stored(PRODUCTS))


def spend_by_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, buyer and order counts, total spend and exact median spend for each email domain."""
    return spend.spend_per_domain(_spend_per_user(ShopData(spark, data_dir)))


def restate_spend_after_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose historical spend would change under the staged prices, as orders store no price."""
    data = ShopData(spark, data_dir)
    return prices.compute_repricing_impact(
        data.staged(PRODUCTS), data.stored(PRODUCTS), data.stored(ORDERS)
    )


def orders_at_price_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged order's value using the product price as of the order's event time.

    Uses the latest staged price at or before that time, falling back to the stored price and then to null.
    """
    data = ShopData(spark, data_dir)
    return prices.value_at_order_time(
        data.staged(ORDERS), data.staged(PRODUCTS), data.stored(PRODUCTS)
    )


def attach_order_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the full user and product records to each order as structs."""
    data = ShopData(spark, data_dir)
    parents = {table.name: data.stored(table) for table in (USERS, PRODUCTS)}
    enriched_orders = attach_parents(data.stored(ORDERS), ORDERS, parents)
    return enriched_orders.select("id", "quantity", "user_record", "product_record")


def nest_orders_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest orders under each user and each product, in pages of 1,000.

    Pagination prevents oversized rows for parents with many orders. A parent without orders has one empty
    page.
    """
    data = ShopData(spark, data_dir)

    def build_order_pages(fk: ForeignKey) -> DataFrame:
        return nest_children(
            data.stored(fk.parent), data.stored(ORDERS), ORDERS, fk
        ).select(
            F.lit(fk.parent.name).alias("parent"),
            F.col("id").alias("parent_id"),
            "page_no",
            "name",
            F.col("child_count").alias("order_count"),
            F.col("children").alias("order_list"),
        )

    return union_all(map(build_order_pages, ORDERS.foreign_keys))


def read_back_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all three tables, numbering the rows of each by ascending id."""
    data = ShopData(spark, data_dir)

    def read_with_row_numbers(table: Table) -> DataFrame:
        ordered = ordered_groups(data.stored(table), [], [F.col(table.key)])
        return ordered.with_row_number("row_no").rows.select(
            table.key, "row_no", *table.value_columns
        )

    return union_per_entity(read_with_row_numbers)
