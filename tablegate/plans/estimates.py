"""Approximate jobs that trade a small, known error for a much smaller shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.core.scratch import create_scratch_dir
from tablegate.core.session import run_concurrently, union_all
from tablegate.functions.numbers import to_money, zero_if_null
from tablegate.operators import sketches
from tablegate.plans.dataset import ShopData
from tablegate.shop.spend import spend_per_user, with_value
from tablegate.shop.tables import ORDERS, TABLES

PERCENTILES = (1, 25, 50, 75, 90, 99)
HOT_KEY_SHARE = 0.001
USER_SKETCHES = "batch_user_sketches"


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact order count and approximate distinct buyer count for each ordered product."""
    approx_buyers = sketches.approx_distinct("user_id").alias("approx_buyers")
    orders = ShopData(spark, data_dir).stored(ORDERS)
    return orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"), approx_buyers
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order value and total spend per user.

    Each estimate is an observed value with a relative rank error of at most 0.02%.
    """
    users, products, orders = map(ShopData(spark, data_dir).stored, TABLES)
    measures = {
        "order_value": with_value(orders, products).select(to_money(F.col("value"))),
        "user_spend": spend_per_user(users, orders, products).select("total_spent"),
    }

    def estimate_percentiles(name: str) -> DataFrame:
        percentiles_df = sketches.approx_percentiles(measures[name], PERCENTILES)
        return percentiles_df.select(F.lit(name).alias("measure"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(estimate_percentiles, name) for name in measures]
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that each account for at least 0.1% of the staged orders.

    There are no false negatives, but keys with as little as half that share may also be returned.
    """
    orders = ShopData(spark, data_dir).staged(ORDERS)
    return sketches.frequent_values(orders, ["user_id", "product_id"], HOT_KEY_SHARE)


def approx_key_conflict_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored order ids and flag the staged ids that may conflict with them.

    There are no false negatives, and the false positive rate is under 1%. Only flagged ids need an exact check.
    """
    data = ShopData(spark, data_dir)
    path = create_scratch_dir(spark, "order-id-screen").path
    return sketches.KeyBloomFilter.build(data.stored(ORDERS), "id", path).screen(
        data.staged(ORDERS), "id"
    )


def approx_users_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch of each batch's buyers and estimate per-batch and cumulative distinct counts.

    Sketches are mergeable, so later runs do not need to rescan earlier batches.
    """
    data = ShopData(spark, data_dir)
    user_sketches = sketches.sketch_per_period(
        data.staged(ORDERS), "batch_id", "user_id"
    )
    warehouse = data.new_warehouse()
    with warehouse.transaction() as transaction:
        transaction.create(USER_SKETCHES, user_sketches.schema)
        transaction.merge(USER_SKETCHES, user_sketches, "batch_id")
    batches_with_sketches = data.read("load_batches").join(
        warehouse.read(USER_SKETCHES), "batch_id", "left"
    )
    return sketches.running_distinct(batches_with_sketches, "batch_id").select(
        "batch_id",
        zero_if_null("value_count").alias("order_rows"),
        F.col("approx_distinct").alias("approx_users"),
        F.col("approx_distinct_so_far").alias("approx_users_so_far"),
    )
