"""Price history. The target table holds one price per product; changes are derived from staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.ordered import ordered_groups
from tablegate.core.scratch import keep
from tablegate.core.session import union_all
from tablegate.functions.numbers import epoch_seconds, to_money
from tablegate.operators.constraints import filter_valid_rows
from tablegate.operators.upsert import get_latest_versions
from tablegate.shop.tables import ORDERS, PRODUCTS

# Sentinel event time for stored prices, in epoch seconds. Sorts before any real timestamp.
MIN_EVENT_TIME = -(10**13)


def get_price_changes(staged_products: DataFrame) -> DataFrame:
    """Return one valid ``price`` per ``product_id`` and ``changed_at``: the highest from the latest batch."""
    return (
        filter_valid_rows(staged_products, PRODUCTS)
        .dropna(subset=["changed_at"])
        .groupBy(F.col("id").alias("product_id"), "changed_at")
        .agg(F.max(F.struct("batch_id", "price"))["price"].alias("price"))
    )


def build_price_history(
    staged_products: DataFrame, stored_products: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 price history per product, with version numbers, ``valid_from`` and ``valid_to``.

    The stored price comes first and has a null ``valid_from``. An unchanged price does not start a new version.
    """
    initial_prices = stored_products.select(F.col("id").alias("product_id"), "price")
    prices = keep(
        union_all([get_price_changes(staged_products), initial_prices]), "prices"
    )
    event_time = F.col("changed_at")
    event_seconds = F.coalesce(epoch_seconds(event_time), F.lit(MIN_EVENT_TIME))
    versions = (
        ordered_groups(prices, ["product_id"], [event_time], event_seconds)
        .with_previous(price_before=F.col("price"))
        .where(~F.col("price").eqNullSafe(F.col("price_before")))
        .with_row_number("version_no")
        .with_next(valid_to=event_time)
    )
    return versions.rows.select(
        "product_id",
        F.col("version_no").cast("int"),
        "price",
        event_time.alias("valid_from"),
        "valid_to",
    )


def value_at_order_time(
    staged_orders: DataFrame, staged_products: DataFrame, stored_products: DataFrame
) -> DataFrame:
    """Price each valid, timestamped order as of its event time, falling back to the stored price.

    The as-of join sorts orders and prices into one timeline per product, so no order is ever paired
    with more than one price.
    """
    orders = filter_valid_rows(staged_orders, ORDERS).dropna(subset=["changed_at"])
    initial_prices = stored_products.select(F.col("id").alias("product_id"), "price")
    prices = keep(
        union_all([get_price_changes(staged_products), initial_prices]), "prices"
    )
    timeline = union_all(
        [orders.select("id", "product_id", "quantity", "changed_at"), prices]
    )

    event_time = F.col("changed_at")
    is_order = F.col("id").isNotNull()
    event_seconds = F.coalesce(epoch_seconds(event_time), F.lit(MIN_EVENT_TIME))
    by_product = ordered_groups(
        timeline, ["product_id"], [event_time, is_order], event_seconds, is_order
    )
    priced_orders = by_product.with_previous(price_then=F.col("price")).rows.where(
        is_order
    )
    order_value = to_money(F.col("quantity") * F.col("price_then")).alias("value_then")
    return priced_orders.select(
        "id", "product_id", "quantity", "changed_at", "price_then", order_value
    )


def compute_repricing_impact(
    staged_products: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the change in historical spend for each user affected by the latest staged prices."""
    latest_products = get_latest_versions(
        filter_valid_rows(staged_products, PRODUCTS), PRODUCTS
    )
    prices = products.join(
        latest_products.selectExpr("id", "price AS staged"), "id", "left"
    ).selectExpr(
        "id AS product_id", "price AS old_price", "coalesce(staged, price) AS new_price"
    )
    return (
        lookup(orders.drop("id"), keep(prices, "prices"), "product_id", "inner")
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("new_price") != F.col("old_price")).alias(
                "repriced_orders"
            ),
            to_money(F.sum(F.col("quantity") * F.col("old_price"))).alias("old_total"),
            to_money(F.sum(F.col("quantity") * F.col("new_price"))).alias("new_total"),
        )
        .where(F.col("repriced_orders") > 0)
        .withColumn("difference", to_money(F.col("new_total") - F.col("old_total")))
    )
