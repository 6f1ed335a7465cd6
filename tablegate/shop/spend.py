"""User spend and product revenue reports.

Orders have no price column: an order's value is exactly its quantity times its product's stored price.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import LookupTable, lookup, lookup_all, lookup_popular_first
from tablegate.core.ordered import ordered_groups, values_at_ranks
from tablegate.core.scratch import keep
from tablegate.core.session import estimate_task_count
from tablegate.core.skew import draw_sample, find_hot_keys
from tablegate.functions.numbers import to_money, zero_if_null, ratio_or_zero
from tablegate.functions.text import email_domain
from tablegate.shop.tables import ORDERS
from tablegate.sources.warehouse import Transaction

SPEND_REPORT = "user_spend"


def with_value(
    orders: DataFrame, products: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Add each order's ``value``, null if its product is missing."""
    prices = products.select(F.col("id").alias("product_id"), "price")
    priced_orders = join_fn(orders, prices, "product_id")
    return priced_orders.withColumn("value", F.col("quantity") * F.col("price")).drop(
        "price"
    )


def with_names_and_value(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join orders to users and products, adding both names and ``total_price_per_order``."""
    user_dim = users.selectExpr("id AS user_id", "name AS user_name")
    product_dim = products.selectExpr(
        "id AS product_id", "name AS product_name", "price"
    )
    enriched_orders = lookup_all(
        orders,
        [
            LookupTable(user_dim, "user_id", "inner"),
            LookupTable(product_dim, "product_id", "inner"),
        ],
    )
    order_value = to_money(F.col("quantity") * F.col("price")).alias(
        "total_price_per_order"
    )
    extra_columns = [name for name in orders.columns if name not in ORDERS.columns]
    return enriched_orders.select(
        "id",
        "user_id",
        "user_name",
        "product_id",
        "product_name",
        "quantity",
        order_value,
        *extra_columns,
    )


def _build_spend_metrics(total: Column, order_count: Column) -> dict[str, Column]:
    return {
        "total_spent": to_money(total),
        "order_count": order_count,
        "avg_spent": ratio_or_zero(total, order_count),
    }


def spend_per_buyer(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``total_spent``, ``order_count`` and ``avg_spent`` for each ``user_id`` that has orders."""
    metrics = _build_spend_metrics(F.sum("value"), F.count("*"))
    order_values = with_value(
        orders.select("user_id", "product_id", "quantity"),
        products,
        lookup_popular_first,
    )
    return order_values.groupBy("user_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def spend_per_user(
    users: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the :func:`spend_per_buyer` metrics to every user, defaulting to 0 for users without orders."""
    spend = spend_per_buyer(orders, products).withColumnRenamed("user_id", "id")
    return users.join(spend, "id", "left").fillna(
        0, ["total_spent", "order_count", "avg_spent"]
    )


def save_spend_report(transaction: Transaction) -> None:
    """Compute :func:`spend_per_user` from the transaction's tables and write it to ``user_spend``."""
    users, orders, products = map(transaction.read, ("users", "orders", "products"))
    transaction.replace(SPEND_REPORT, spend_per_user(users, orders, products))


def adjust_spend_report(
    transaction: Transaction, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update ``user_spend`` from the removed and added orders, and return the changed rows."""
    return transaction.merge(
        SPEND_REPORT, _apply_spend_deltas(transaction, removed, added, "inner"), "id"
    ).written


def rewrite_spend_report(
    transaction: Transaction, removed: DataFrame, added: DataFrame
) -> None:
    """Like :func:`adjust_spend_report`, but overwrite the whole table, which is cheaper when many rows change."""
    transaction.replace(
        SPEND_REPORT, _apply_spend_deltas(transaction, removed, added, "left")
    )


def _apply_spend_deltas(
    transaction: Transaction, removed: DataFrame, added: DataFrame, how: str
) -> DataFrame:
    signed_orders = [
        orders.select("user_id", "product_id", "quantity", F.lit(sign).alias("sign"))
        for orders, sign in ((removed, -1), (added, 1))
    ]
    deltas = (
        with_value(
            signed_orders[0].union(signed_orders[1]), transaction.read("products")
        )
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            F.sum(F.col("sign") * F.col("value")).alias("amount"),
            F.sum("sign").alias("placed"),
        )
        .where("amount != 0 OR placed != 0")
    )
    metrics = _build_spend_metrics(
        F.col("total_spent") + zero_if_null("amount"),
        F.col("order_count") + zero_if_null("placed"),
    )
    return transaction.read(SPEND_REPORT).join(deltas, "id", how).withColumns(metrics)


def sales_per_product(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_count``, ``units_sold``, ``buyer_count`` and ``revenue`` to every product."""
    sales = orders.groupBy(F.col("product_id").alias("id")).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.count_distinct("user_id").alias("buyer_count"),
    )
    product_sales = products.join(sales, "id", "left").fillna(0, sales.columns[1:])
    return product_sales.withColumn(
        "revenue", to_money(F.col("units_sold") * F.col("price"))
    )


def top_products(orders: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's ``top_n`` products by spend, breaking ties by lowest product id."""
    num_partitions = estimate_task_count(orders)
    group_keys = ["user_id", "product_id"]
    # Most pairs have one order, so map-side aggregation would hold a whole file split in memory for little gain.
    units = (
        orders.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units"))
    )
    product_dim = products.selectExpr(
        "id AS product_id", "name AS product_name", "price"
    )
    priced_units = lookup(units, product_dim, "product_id", "inner", keys_from=orders)
    spend_window = Window.partitionBy("user_id").orderBy(F.desc("spent"), "product_id")
    (hot_keys,) = find_hot_keys(draw_sample(orders), ["user_id"])
    salt = F.pmod(F.hash("product_id"), hot_keys.piece_count if hot_keys else F.lit(1))
    # Spark applies the rank limit in each task before the final shuffle, so only ``top_n`` rows per user and salt are shuffled.
    return (
        priced_units.repartition(num_partitions, "user_id", salt)
        .withColumn("spent", to_money(F.col("units") * F.col("price")))
        .withColumn("place", F.row_number().over(spend_window))
        .where(F.col("place") <= top_n)
        .select("user_id", "place", "product_id", "product_name", "units", "spent")
    )


def rank_by_spend(spend: DataFrame) -> DataFrame:
    """Return each user's ``spend_rank`` and the ``cumulative_share`` of revenue from users who spent at least as much.

    Ranks distinct amounts rather than users, so any number of tied users collapses to a single row.
    """
    spend = keep(spend.select("id", "total_spent"), "spend")
    amounts = keep(
        spend.groupBy("total_spent").agg(
            F.count("*").alias("users"), F.sum("total_spent").alias("sum")
        ),
        "amounts",
    )
    revenue = amounts.agg(zero_if_null(F.sum("sum"))).first()[0]
    amounts_desc = ordered_groups(amounts, [], [-F.col("total_spent")])
    ranks = amounts_desc.with_running_sums(
        users_so_far=F.col("users"), so_far=F.col("sum")
    ).rows.select(
        "total_spent",
        (F.col("users_so_far") - F.col("users") + 1).alias("spend_rank"),
        ratio_or_zero(F.col("so_far"), F.lit(revenue)).alias("cumulative_share"),
    )
    return lookup(spend, ranks, "total_spent").select("id", *ranks.columns)


def spend_per_domain(spend: DataFrame) -> DataFrame:
    """Aggregate :func:`spend_per_user` by email domain, including the exact ``median_spent``."""
    amounts = keep(
        spend.groupBy(email_domain(F.col("email")).alias("domain"), "total_spent").agg(
            F.count("*").alias("count"),
            F.count_if(F.col("order_count") > 0).alias("buyers"),
            F.sum("order_count").alias("orders"),
            F.sum("total_spent").alias("sum"),
        ),
        "amounts",
    )
    totals = amounts.groupBy("domain").agg(
        F.sum("count").alias("user_count"),
        F.sum("buyers").alias("buyer_count"),
        F.sum("orders").alias("order_count"),
        to_money(F.sum("sum")).alias("total_spent"),
    )
    median_ranks = {"lower": "(size + 1) DIV 2", "upper": "size DIV 2 + 1"}
    medians = values_at_ranks(amounts, ["domain"], "total_spent", median_ranks).select(
        "domain",
        ((F.col("lower") + F.col("upper")).cast("double") / 2).alias("median_spent"),
    )
    return totals.join(medians, "domain")
