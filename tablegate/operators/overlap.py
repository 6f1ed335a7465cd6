"""Exact co-occurrence counts for item pairs that share a minimum number of owners.

Pairing all items of an owner is quadratic, and the heaviest owner may have most of the items. The prefix
filter for set-overlap joins (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids that. Among ``n`` or more
common owners, the lightest has ``n - 1`` heavier ones on both items. So each item can *exclude* its
``n - 1`` heaviest owners (the ``aside`` column), and a remaining owner still generates every qualifying pair
as a candidate. Excluded owners only add to the counts of candidate pairs and never generate any.

Most pairs occur once or twice, so map-side aggregation saves little. Candidates are therefore emitted as
adjacency lists: each item with its *partners*, the owner's more popular items. The lists are shuffled by item,
and only then exploded and counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tablegate.core.joins import LookupTable, lookup, lookup_all
from tablegate.core.scratch import keep
from tablegate.core.session import get_shuffle_partitions
from tablegate.functions.numbers import zero_if_null

# Owners with more items than this are treated as heavy. Also the block size used to split their items.
BASKET_SIZE = 400

# Number of most popular items treated as hot. They form fewer than half a million pairs among themselves.
HOT_ITEMS = 1000

# Target number of candidate pairs per task. A task holds one counter per distinct pair.
PAIRS_PER_TASK = 2_000_000


def frequent_pairs(
    owner_items: DataFrame, min_owners: int, basket_size: int = BASKET_SIZE
) -> DataFrame:
    """Given ``owner`` and ``item``, return each item pair ``a < b`` with at least ``min_owners`` ``common`` owners.

    ``lift`` is that count divided by the count expected if the two items were owned independently.
    """
    owner_items = keep(owner_items.select("owner", "item").distinct(), "holdings")
    heavy_owners, owner_counts = _find_heavy_owners(owner_items, basket_size)
    items = keep(_find_frequent_items(owner_items, heavy_owners, min_owners), "items")

    # Entries sort by popularity. An item's slack is the most its excluded owners can add to a pair's count.
    entry = F.struct("owners", "item", F.size("aside").alias("slack")).alias("entry")
    prefix_entries = (
        lookup_all(
            owner_items,
            [LookupTable(heavy_owners, "owner"), LookupTable(items, "item", "inner")],
        )
        .where(~F.array_contains("aside", F.col("owner")))
        .select("owner", "basket", entry)
    )
    candidates = _generate_pairs(
        _collect_sorted_entries(prefix_entries.where(F.col("basket").isNull()), "owner")
    )
    if owner_counts["busy"] < min_owners:
        pairs = _count_candidate_pairs(
            candidates, owner_counts["pairs"], items, owner_items, min_owners
        )
    else:
        heavy_entries = keep(
            prefix_entries.where(F.col("basket").isNotNull()), "busy-holdings"
        )
        candidates = candidates.union(
            _generate_pairs_by_block(heavy_entries, basket_size)
        )
        (heavy_pairs,) = (
            heavy_entries.groupBy("owner")
            .count()
            .agg(_total_pair_count(F.col("count")))
            .first()
        )
        pairs = _count_candidate_pairs(
            candidates,
            owner_counts["pairs"] + heavy_pairs,
            items,
            owner_items,
            min_owners,
        )
        pairs = _add_one_sided_owner_counts(
            keep(pairs, "pairs"), heavy_entries, min_owners
        )

    # Up to here ``a`` is the less frequent item of a pair. Reorder so that ``a < b`` in the result.
    a = F.least("a", "b").alias("a")
    b = F.greatest("a", "b").alias("b")
    owners_a = F.expr("if(a < b, owners_a, owners_b)")
    owners_b = F.expr("if(a < b, owners_b, owners_a)")
    lift = F.col("common").cast("double") * owner_counts["all"] / owners_a / owners_b
    return pairs.where(F.col("common") >= min_owners).select(
        a, b, "common", lift.alias("lift")
    )


def _total_pair_count(basket_size: Column) -> Column:
    """Return the total number of item pairs across baskets of the given sizes."""
    return zero_if_null(F.sum(basket_size * (basket_size - 1) / 2))


def _find_heavy_owners(
    owner_items: DataFrame, basket_size: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the heavy owners with their ``basket`` size, and summary counts.

    The counts are ``all`` (owners), ``busy`` (heavy owners) and ``pairs`` (item pairs of non-heavy owners).
    """
    metrics = Observation()
    is_heavy = F.col("basket") > basket_size
    owners = owner_items.groupBy("owner").agg(F.count("*").alias("basket"))
    pair_count = _total_pair_count(F.when(~is_heavy, F.col("basket"))).alias("pairs")
    observed = owners.observe(
        metrics,
        F.count("*").alias("all"),
        F.count_if(is_heavy).alias("busy"),
        pair_count,
    )
    return keep(observed.where(is_heavy), "busy-owners"), metrics.get


def _find_frequent_items(
    owner_items: DataFrame, heavy_owners: DataFrame, min_owners: int
) -> DataFrame:
    """Return the items with at least ``min_owners`` ``owners``, listing their excluded heavy owners in ``aside``."""
    # Spark applies the rank limit in each task before the shuffle, which reduces skew from hot items.
    heaviest_first = Window.partitionBy("item").orderBy(F.desc("basket"), "owner")
    excluded_owners = (
        lookup(owner_items, heavy_owners, "owner", "inner")
        .withColumn("rank", F.row_number().over(heaviest_first))
        .where(F.col("rank") < min_owners)
        .groupBy("item")
        .agg(F.collect_list("owner").alias("aside"))
    )
    frequent = (
        owner_items.groupBy("item")
        .agg(F.count("*").alias("owners"))
        .where(F.col("owners") >= min_owners)
    )
    return frequent.join(excluded_owners, "item", "left").withColumn(
        "aside", F.coalesce("aside", F.array())
    )


def _collect_sorted_entries(df: DataFrame, *keys: str) -> DataFrame:
    """Collect sorted ``entries`` per key. The partition count is fixed because pairing expands a small input."""
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )


def _generate_pairs(entry_lists: DataFrame) -> DataFrame:
    """Emit each entry ``x`` of a list except the last, with the subsequent items as its ``partners``."""
    with_items = entry_lists.withColumn("items", F.col("entries.item"))
    exploded = with_items.select("items", F.posexplode("entries").alias("index", "x"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.where(F.col("index") + 1 < F.size("items")).select(
        "x", later_items.alias("partners")
    )


def _generate_pairs_by_block(heavy_entries: DataFrame, block_size: int) -> DataFrame:
    """Pair the heavy owners' remaining items block by block, distributing the block pairs across all tasks."""
    with_blocks = heavy_entries.withColumn(
        "blocks", F.ceil(F.col("basket") / block_size)
    )
    with_blocks = with_blocks.withColumn(
        "block", F.pmod(F.xxhash64("entry.item"), F.col("blocks"))
    )
    entry_lists = _collect_sorted_entries(with_blocks, "owner", "blocks", "block")
    block_pairs = entry_lists.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    join_keys = ["owner", "low", "high"]
    lower = (
        block_pairs.where("block < other")
        .select("owner", "block", "other", "entries")
        .toDF(*join_keys, "xs")
    )
    upper = (
        block_pairs.where("block > other")
        .select("owner", "other", "block", "entries")
        .toDF(*join_keys, "ys")
    )
    cross_block_candidates = (
        lower.repartition(
            get_shuffle_partitions(heavy_entries.sparkSession), *join_keys
        )
        .join(upper.hint("merge"), join_keys)
        .selectExpr("stack(2, xs, ys, ys, xs) AS (xs, ys)")
        .select(F.explode("xs").alias("x"), "ys")
        .select("x", F.filter("ys", lambda y: y > F.col("x"))["item"].alias("partners"))
    )
    return _generate_pairs(entry_lists).union(cross_block_candidates)


def _count_candidate_pairs(
    candidates: DataFrame,
    total_pairs: float,
    items: DataFrame,
    owner_items: DataFrame,
    min_owners: int,
) -> DataFrame:
    """Return the pairs that may qualify. ``common`` counts the shared owners excluded by both items or neither."""
    items_by_side = {
        side: items.toDF(side, f"owners_{side}", f"aside_{side}") for side in "ab"
    }

    def count_pairs(partner_lists: DataFrame) -> DataFrame:
        return (
            partner_lists.select("a", "slack", F.explode("partners").alias("b"))
            .groupBy("a", "slack", "b")
            .agg(F.count("*").alias("common"))
            .where(F.col("common") + F.col("slack") >= min_owners)
            .drop("slack")
            .join(items_by_side["a"], "a", "left")
        )

    # The partners of a hot item are hot too. Those few pairs repeat often, so aggregate them before the shuffle.
    top_non_hot = (
        items.select("owners").orderBy(F.desc("owners")).offset(HOT_ITEMS).first()
    )
    is_hot = F.col("x.owners") > (top_non_hot["owners"] if top_non_hot else 0)
    columns = F.col("x.item").alias("a"), "x.slack", "partners"
    hot_pairs = count_pairs(candidates.where(is_hot).select(*columns))
    # After a repartition, the partial and final aggregations run in the same task, so give each task half the data.
    num_partitions = max(
        2 * get_shuffle_partitions(items.sparkSession),
        math.ceil(total_pairs / PAIRS_PER_TASK),
    )
    other_pairs = count_pairs(
        candidates.where(~is_hot).select(*columns).repartition(num_partitions, "a")
    )
    pairs = lookup(
        hot_pairs.union(other_pairs),
        items_by_side["b"],
        "b",
        keys_from=owner_items.selectExpr("item AS b"),
    )
    return pairs.withColumn(
        "common", F.col("common") + F.size(F.array_intersect("aside_a", "aside_b"))
    )


def _add_one_sided_owner_counts(
    pairs: DataFrame, heavy_entries: DataFrame, min_owners: int
) -> DataFrame:
    """Add to ``common`` the shared owners excluded by exactly one item of a pair."""
    # An item retains a heavy owner only when its exclusion list is full, so most counts are already final.
    needs_recount = F.greatest(F.size("aside_a"), F.size("aside_b")) == min_owners - 1
    pending = pairs.where(needs_recount)
    one_sided_expr = "stack(2, a, array_except(aside_b, aside_a), b, array_except(aside_a, aside_b)) AS (item, aside)"
    probes = pending.selectExpr("a", "b", one_sided_expr).select(
        "a", "b", "item", F.explode("aside").alias("owner")
    )

    retained_owner_items = heavy_entries.select("owner", "entry.item")
    matched = lookup(probes, retained_owner_items, ["owner", "item"], "left_semi")
    one_sided_counts = matched.groupBy("a", "b").agg(F.count("*").alias("one_sided"))
    common = F.col("common") + zero_if_null("one_sided")
    recounted = pending.join(one_sided_counts, ["a", "b"], "left").withColumn(
        "common", common
    )
    return pairs.where(~needs_recount).unionByName(recounted.drop("one_sided"))
