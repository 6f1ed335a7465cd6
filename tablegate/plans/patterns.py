"""Entity resolution, co-purchase, segmentation and recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators.overlap import frequent_pairs
from tablegate.operators.validation import passes_rules
from tablegate.plans.dataset import ShopData
from tablegate.shop.accounts import cluster_by_email, find_similar_users
from tablegate.shop.recommendations import count_purchases, get_last_orders, recommend
from tablegate.shop.segments import segment_buyers
from tablegate.shop.spend import spend_per_buyer
from tablegate.shop.tables import ORDERS, PRODUCTS, USERS

MIN_COMMON_BUYERS = 5


def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored and valid staged accounts that are transitively linked by shared emails.

    Returns each id with its cluster's minimum id and size, so that duplicate accounts can be merged before
    loading.
    """
    data = ShopData(spark, data_dir)
    staged = data.staged(USERS).where(passes_rules(USERS)).select(*USERS.columns)
    return cluster_by_email(data.stored(USERS).union(staged))


def match_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged users that are likely duplicates of stored users under a new id.

    The unique constraint misses these when the email differs in case, domain or a single character. See
    :func:`find_similar_users` for the matching rules.
    """
    data = ShopData(spark, data_dir)
    return find_similar_users(data.staged(USERS), data.stored(USERS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least five buyers in common, with their exact count and lift."""
    orders = ShopData(spark, data_dir).stored(ORDERS)
    pairs = frequent_pairs(
        orders.selectExpr("user_id AS owner", "product_id AS item"), MIN_COMMON_BUYERS
    )
    return pairs.toDF("product_a", "product_b", "common_buyers", "lift")


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to five segments by order count and average order value."""
    data = ShopData(spark, data_dir)
    return segment_buyers(
        spend_per_buyer(data.stored(ORDERS), data.stored(PRODUCTS)).drop("total_spent")
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each user with at least five orders.

    Each such user's last order is held out of the training data so that it can be used for evaluation.
    """
    orders = ShopData(spark, data_dir).stored(ORDERS)
    held_out = get_last_orders(orders)
    return recommend(count_purchases(orders, leave_out=held_out), held_out)
