"""Product recommendations based on users who share the same favourite product.

Each such group ranks products by their number of buyers in the group, and a user is recommended the
top-ranked products that they have not bought. Every step is a join or an aggregation over the purchases,
which avoids both a user-product cross join and pairwise product comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import lookup, shuffled_lookup
from tablegate.core.ordered import ordered_groups
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import small_tasks, get_shuffle_partitions
from tablegate.functions.numbers import zero_if_null

# A product with more than this share of the best seller's buyer count is too common to indicate a preference.
COMMON_SHARE = 0.25

# A product bought by only one user in a group is not evidence of a group preference.
MIN_BUYERS_IN_GROUP = 2

# Each user's candidate ranks are distributed across tasks in buckets of this size.
RANK_BUCKET_SIZE = 10_000

OWN_GROUP, EVERYONE = 0, 1


def get_last_orders(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return ``user_id`` and ``product_id`` of the last order of each user with at least ``min_orders`` orders."""
    last_product = F.max_by("product_id", "id").alias("product_id")
    user_stats = orders.groupBy("user_id").agg(
        last_product, F.count("*").alias("orders")
    )
    with small_tasks(orders):
        return keep(
            user_stats.where(F.col("orders") >= min_orders).drop("orders"),
            "last-orders",
        )


def count_purchases(orders: DataFrame, leave_out: DataFrame | None = None) -> DataFrame:
    """Count ``orders`` per user and product, subtracting those in ``leave_out``."""
    signed_orders = orders.select("user_id", "product_id", F.lit(1).alias("sign"))
    if leave_out is not None:
        signed_orders = signed_orders.union(
            leave_out.select("user_id", "product_id", F.lit(-1))
        )
    order_counts = signed_orders.groupBy("user_id", "product_id").agg(
        F.sum("sign").alias("orders")
    )
    with small_tasks(orders):
        return keep(order_counts.where(F.col("orders") > 0), "purchases")


def recommend(purchases: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend to each buyer in ``users`` the ``top_n`` products in ``purchases`` that they have not bought.

    Returns ``user_id``, ``place`` (1-based) and ``product_id``. Falls back to the global ranking when
    the group's ranking has too few candidates.
    """
    with small_tasks(purchases), ScratchSpace(
        purchases.sparkSession, "charts"
    ) as scratch:
        buyer_counts = scratch.save(
            purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        user_groups = scratch.save(_group_by_favourite(purchases, buyer_counts))
        rankings = scratch.save(
            _build_popularity_rankings(purchases, user_groups, buyer_counts, scratch)
        )
        target_users = user_groups.join(users.select("user_id"), "user_id", "left_semi")
        return keep(
            _select_top_candidates(target_users, rankings, purchases, top_n),
            "recommendations",
        )


def _select_top_candidates(
    target_users: DataFrame, rankings: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-ranked products for each target user, excluding those already purchased."""
    candidates = (
        shuffled_lookup(
            _get_candidate_ranks(target_users, rankings, top_n),
            rankings,
            ["chart", "group", "rank"],
            "inner",
        )
        .groupBy("user_id", "product_id")
        .agg(F.min("chart").alias("chart"), F.min_by("rank", "chart").alias("rank"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
    )
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("chart", "rank")
    )
    return candidates.select("user_id", row_number.alias("place"), "product_id").where(
        F.col("place") <= top_n
    )


def _group_by_favourite(purchases: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Return each user's ``group`` (most ordered product, preferring uncommon ones) and ``owned`` product count."""
    (max_buyers,) = buyer_counts.agg(zero_if_null(F.max("buyers"))).first()
    is_uncommon = F.col("buyers") <= COMMON_SHARE * max_buyers
    favourite = F.max(F.struct(is_uncommon, "orders", "buyers", "product_id"))[
        "product_id"
    ]
    enriched_purchases = lookup(purchases, buyer_counts, "product_id")
    return enriched_purchases.groupBy("user_id").agg(
        favourite.alias("group"), F.count("*").alias("owned")
    )


def _build_popularity_rankings(
    purchases: DataFrame,
    user_groups: DataFrame,
    buyer_counts: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Rank products by descending buyer count, per group and globally. ``chart`` identifies the ranking's scope."""
    group_counts = (
        lookup(purchases, user_groups.select("user_id", "group"), "user_id")
        .groupBy(F.lit(OWN_GROUP).alias("chart"), "group", "product_id")
        .agg(F.count("*").alias("buyers"))
        .where(F.col("buyers") >= MIN_BUYERS_IN_GROUP)
    )
    all_counts = group_counts.union(
        buyer_counts.select(F.lit(EVERYONE), F.lit(0), "product_id", "buyers")
    )
    # Break ties with a hash-based fraction so that a long tail of equal counts can be split across partitions.
    sort_key = F.pmod(F.xxhash64("product_id"), F.lit(1 << 20)) / (1 << 20) - F.col(
        "buyers"
    )
    sorted_groups = ordered_groups(
        scratch.save(all_counts), ["chart", "group"], [sort_key, F.col("product_id")]
    )
    return sorted_groups.with_row_number("rank").rows.drop("buyers")


def _get_candidate_ranks(
    user_groups: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the ranks that are guaranteed to contain each user's ``top_n`` unpurchased products."""
    ranking_sizes = (
        rankings.where(F.col("chart") == OWN_GROUP)
        .groupBy("group")
        .agg(F.max("rank").alias("length"))
    )
    # This depth yields enough candidates regardless of where the user's purchased products rank.
    required_depth = F.col("owned") + top_n
    is_own_group = F.col("chart") == OWN_GROUP
    widest_scope = F.when(F.col("length") >= required_depth, OWN_GROUP).otherwise(
        EVERYONE
    )
    bucket_ranks = F.sequence(
        "start", F.least(F.col("start") + RANK_BUCKET_SIZE - 1, "depth")
    )
    return (
        lookup(user_groups, ranking_sizes, "group")
        .withColumn("chart", F.explode(F.sequence(F.lit(OWN_GROUP), widest_scope)))
        .withColumn("group", F.when(is_own_group, F.col("group")).otherwise(0))
        .withColumn(
            "depth",
            F.when(
                is_own_group, F.least(required_depth, zero_if_null("length"))
            ).otherwise(required_depth),
        )
        .where(F.col("depth") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(RANK_BUCKET_SIZE)))
        )
        .repartition(
            get_shuffle_partitions(user_groups.sparkSession), "user_id", "start"
        )
        .select("user_id", "chart", "group", F.explode(bucket_ranks).alias("rank"))
    )
