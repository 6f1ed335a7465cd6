"""Tests for duplicate clusters, fuzzy matching, frequent pairs, segmentation and recommendations.

The names and emails are synthetic.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, islice

import numpy as np
import pytest

from tablegate.core.scratch import ScratchSpace
from tablegate.operators import overlap
from tablegate.operators.components import connected_components
from tablegate.operators.overlap import frequent_pairs
from tablegate.plans import patterns
from tablegate.plans.dataset import ShopData
from tablegate.plans.dataset_sql import VALID_USER
from tablegate.plans.reports_sql import SPEND_PER_USER
from tablegate.shop.accounts import find_similar_users
from tablegate.shop.segments import segment_buyers
from tablegate.shop.tables import USERS
from tests.compare import query_duckdb_rows, collect_sorted_rows
from tests.datasets import create_table_df


def merge_overlapping_groups(groups) -> set[frozenset]:
    """Merge groups that share a member into disjoint sets."""
    group_by_member: dict[int, frozenset] = {}
    for group in groups:
        members = frozenset(group).union(
            *{group_by_member.get(member, frozenset()) for member in group}
        )
        group_by_member.update(dict.fromkeys(members, members))
    return set(group_by_member.values())


def test_duplicate_clusters_group_ids_linked_by_shared_emails(spark, any_dir):
    sql = f"SELECT id, email FROM stored_users UNION SELECT id, email FROM staged_users WHERE {VALID_USER}"
    ids_by_email = defaultdict(set)
    for key, email in query_duckdb_rows(any_dir, sql):
        ids_by_email[email.encode().lower()].add(key)
    expected = [
        (key, min(ids), len(ids))
        for ids in merge_overlapping_groups(ids_by_email.values())
        for key in ids
    ]
    assert collect_sorted_rows(
        patterns.duplicate_user_clusters(spark, any_dir)
    ) == sorted(expected)


def test_connected_components_handles_chains_stars_and_random_edges(large):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        *chain[:9],
        (5000, 5000),
        (-(2**63), 2**63 - 1),
    ]
    nodes_by_component = defaultdict(set)
    with ScratchSpace(large, "trial") as scratch:
        labels_df = connected_components(
            large.createDataFrame(edges, "a long, b long"), scratch
        )
        for node, component in labels_df.collect():
            nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_groups(
        edges
    ) - {frozenset([5000])}


@pytest.mark.parametrize(
    "basket_size", [6, 25, 1000], ids=["many busy", "few busy", "none busy"]
)
def test_frequent_pairs_match_brute_force_counts(spark, basket_size):
    rng = random.Random(4)
    sizes = [40, 35, 20, 20, 15, 12, 9, *[rng.randint(1, 6) for _ in range(60)]]
    baskets = [sorted(rng.sample(range(-5, 40), size)) for size in sizes]
    owner_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (
            a,
            b,
            support,
            pytest.approx(support * len(baskets) / owner_counts[a] / owner_counts[b]),
        )
        for (a, b), support in Counter(
            pair for basket in baskets for pair in combinations(basket, 2)
        ).items()
        if support >= 3
    ]
    owner_items = [
        (owner, item)
        for owner, basket in enumerate(baskets)
        for item in [*basket, basket[0]]
    ]
    result_df = frequent_pairs(
        spark.createDataFrame(owner_items, "owner long, item long"), 3, basket_size
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize(("hot_items", "basket_size"), [(0, 6), (12, 6), (12, 1000)])
def test_frequent_pairs_are_exact_regardless_of_hot_items(
    either, monkeypatch, hot_items, basket_size
):
    monkeypatch.setattr(overlap, "HOT_ITEMS", hot_items)
    rng = random.Random(7)
    items = [-(2**63), *range(-5, 38), 2**63 - 1]
    sizes = [45, 35, 20, 20, 15, 12, 9, *[rng.randint(1, 6) for _ in range(60)]]
    baskets = [sorted({0, *rng.sample(items, size)}) for size in sizes]
    owner_items = [
        (owner, item)
        for owner, basket in enumerate(baskets)
        for item in [*basket, basket[0], None]
    ]
    # The null owner counts once in the per-item and total owner counts, but never toward a pair's support.
    null_owner_items = items[::2]
    owner_counts = Counter(
        item for basket in [*baskets, null_owner_items] for item in basket
    )
    expected = [
        (
            a,
            b,
            support,
            support * (len(baskets) + 1) / owner_counts[a] / owner_counts[b],
        )
        for (a, b), support in Counter(
            pair for basket in baskets for pair in combinations(basket, 2)
        ).items()
        if support >= 3
    ]
    df = either.createDataFrame(
        [*owner_items, *[(None, item) for item in null_owner_items]],
        "owner long, item long",
    )
    assert collect_sorted_rows(frequent_pairs(df, 3, basket_size)) == sorted(expected)


def test_matches_spelling_variants_but_not_different_users_with_same_name(either):
    stored = [
        (1, "Annika Lée", "annika.lee@shop.test"),
        (2, "Annika Lée", "gardener@shop.test"),
        (3, "Borislav Petrov", "bpetrov7@shop.test"),
        (4, "", "@"),
    ]
    incoming = {
        (11, "LEE, ANNIKA", "Annika.Lee+news@other.test"): 1,
        (12, "Anika Lee", "gardener@shop.test"): 2,
        (13, "Borislav Petrov", "bpertov7@shop.test"): 3,
        (14, "Borislav Petrov", "bpetrov8@shop.test"): None,
        (15, "Carmen Ortiz", "gardener@other.test"): None,
        (16, "", "@"): None,
        (17, None, "gardener@shop.test"): None,
        (1, "Annika Lee", "annika.lee@shop.test"): None,
    }
    matches_df = find_similar_users(
        create_table_df(either, USERS, [*incoming, *incoming]),
        create_table_df(either, USERS, stored),
    )
    expected = [
        (user[0], stored_id) for user, stored_id in incoming.items() if stored_id
    ]
    assert collect_sorted_rows(matches_df.select("staged_id", "stored_id")) == expected


def test_matches_changed_emails_and_short_names(spark):
    stored = [
        (1, "Jo Li", "joli@shop.test"),
        (2, "Borislav Petrovski", "bpetrovski@shop.test"),
        (3, "Jonathan Field", "jonathan.field@shop.test"),
        (4, "Katharina Meyer", "km77@shop.test"),
        *[(key, "Ann Lee", f"ann.lee@host{key}.test") for key in range(5, 25)],
    ]
    incoming = {
        (31, "Jo Ly", "JOLI@shop.test"): 1,
        (32, "Borislav Petrovski", "borislav.petrovski@shop.test"): 2,
        (33, "Borislav Petrovski", "bpetrovski2@shop.test"): 2,
        (34, "Jonathon Field", "jonathon.field@shop.test"): 3,
        (35, "Catharina Meier", "KM77@SHOP.TEST"): 4,
        (36, "Ann Lee", "Ann.Lee@host9.test"): 9,
        (37, "Ann Lee", "ann.lee@elsewhere.test"): None,
        (38, "Borislav Petrovski", "gardener@shop.test"): None,
        (39, "Someone Else", "km77@shop.test"): None,
    }
    matches_df = find_similar_users(
        create_table_df(spark, USERS, list(incoming)),
        create_table_df(spark, USERS, stored),
    )
    assert dict(collect_sorted_rows(matches_df.select("staged_id", "stored_id"))) == {
        u[0]: m for u, m in incoming.items() if m
    }


def test_match_similarity_equals_brute_force_maximum(spark):
    rng = random.Random(6)
    names = ["marina", "marine", "mariana", "karina", "maria", "mraina", "mia"]
    local_parts = ["post", "posts", "pots", "xy"]

    def generate_users(keys: range) -> list[tuple]:
        return [
            (
                key,
                rng.choice(names),
                f"{rng.choice(local_parts)}@{rng.choice('abcdef')}.c",
            )
            for key in keys
        ]

    def levenshtein(left: str, right: str) -> int:
        costs = range(len(right) + 1)
        for left_char in left:
            row = [costs[0] + 1]
            for i, right_char in enumerate(right):
                row.append(
                    min(
                        row[-1] + 1,
                        costs[i + 1] + 1,
                        costs[i] + (left_char != right_char),
                    )
                )
            costs = row
        return costs[-1]

    def score_strings(left: str, right: str) -> float:
        def get_deletion_variants(word: str) -> dict[str, float]:
            return {
                word[:i] + word[i + 1 :]: 1 - 0.5 / len(word) for i in range(len(word))
            } | {word: 1}

        return max(
            weight * get_deletion_variants(right).get(variant, 0)
            for variant, weight in get_deletion_variants(left).items()
        )

    def score_users(user: tuple, other: tuple) -> float:
        (local_part, domain), (other_local_part, other_domain) = user[2].split(
            "@"
        ), other[2].split("@")
        same_email_score = (user[2] == other[2]) * (
            1 - levenshtein(user[1], other[1]) / max(len(user[1]), len(other[1]))
        )
        typo_scores = (user[1] == other[1]) * score_strings(
            local_part, other_local_part
        ), (local_part == other_local_part) * score_strings(user[1], other[1])
        return max(
            same_email_score,
            0.95 * max(typo_scores) * (1 if domain == other_domain else 0.9),
        )

    stored = generate_users(range(15))
    incoming = generate_users(range(100, 300))
    best_scores = {
        user[0]: max(score_users(user, other) for other in stored) for user in incoming
    }
    matches_df = find_similar_users(
        create_table_df(spark, USERS, incoming), create_table_df(spark, USERS, stored)
    )
    actual_scores = dict(
        collect_sorted_rows(matches_df.select("staged_id", "similarity"))
    )
    assert actual_scores == pytest.approx(
        {key: score for key, score in best_scores.items() if score >= 0.6}
    )


def test_match_precision_and_recall_on_synthetic_variants(spark, sample_dir):
    stored_df = ShopData(spark, sample_dir).stored(USERS)
    users = [
        user
        for user in collect_sorted_rows(stored_df)
        if re.fullmatch(r"[A-Z][a-z]{3,} [A-Z][a-z]{3,}", user[1])
    ][:200]

    def generate_variants(name: str, email: str) -> dict[str, tuple[str, str]]:
        (first, last), (local_part, domain) = name.split(), email.split("@")
        digits = re.sub(r"\D", "", local_part)
        misspelled_first = f"{first[:2]}y{first[3:]}"
        return {
            "capitals and two slips": (f"{misspelled_first} {last}e", email.upper()),
            "other domain": (f"{last}, {first}", f"{local_part}@moved.test"),
            "restyled mailbox": (name, f"{last}_{first}{digits}@{domain}"),
            "no number": (name, f"{first}-{last}@{domain}"),
            "slip in both": (
                f"{misspelled_first} {last}",
                f"{misspelled_first}.{last}{digits}@{domain}",
            ),
            "namesake": (name, f"{first}.{last}999999@{domain}"),
            "stranger": (name, f"gardener@{domain}"),
        }

    cases = [
        (kind, key, *variant)
        for key, name, email in users
        for kind, variant in generate_variants(name, email).items()
    ]
    incoming_df = create_table_df(
        spark,
        USERS,
        [(-1 - i, name, email) for i, (_, _, name, email) in enumerate(cases)],
    )
    matches = [
        (cases[-1 - row.staged_id], row.stored_id)
        for row in find_similar_users(incoming_df, stored_df).collect()
    ]
    true_positives = Counter(
        kind
        for (kind, key, *_), stored_id in matches
        if stored_id == key and kind not in ("namesake", "stranger")
    )
    assert len(true_positives) == 5 and min(true_positives.values()) >= 0.9 * len(users)
    assert true_positives.total() >= 0.99 * len(matches)


def test_users_with_injected_typos_match_their_original_records(spark, sample_dir):
    rng = random.Random(5)
    stored_df = ShopData(spark, sample_dir).stored(USERS)

    def perturb_user(name: str, email: str) -> tuple[str, str]:
        drop_index = rng.choice(
            [i for i in range(1, len(name)) if name[i - 1 : i + 1].isalpha()]
        )
        return (
            name[:drop_index] + name[drop_index + 1 :],
            email.upper().partition("@")[0] + "@moved.test",
        )

    originals = rng.sample(
        [
            user
            for user in collect_sorted_rows(stored_df)
            if sum(map(str.isalpha, user[1])) > 7
        ],
        300,
    )
    incoming_df = create_table_df(
        spark,
        USERS,
        [(-key, *perturb_user(name, email)) for key, name, email in originals],
    )
    matches = collect_sorted_rows(
        find_similar_users(incoming_df, stored_df).select("staged_id", "stored_id")
    )
    assert all(staged_id == -stored_id for staged_id, stored_id in matches)
    assert len(matches) >= 0.97 * len(originals)


def test_each_match_links_unique_new_id_to_stored_user(spark, any_dir):
    stored_ids = {
        key for (key,) in query_duckdb_rows(any_dir, "SELECT id FROM stored_users")
    }
    matches = patterns.match_similar_users(spark, any_dir).collect()
    assert len({match.staged_id for match in matches} - stored_ids) == len(matches)
    assert all(
        match.stored_id in stored_ids and 0 <= match.similarity <= 1
        for match in matches
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, any_dir):
    sql = f"SELECT id, order_count, avg_spent FROM ({SPEND_PER_USER}) WHERE order_count > 0 ORDER BY id"
    actual = collect_sorted_rows(patterns.segment_users(spark, any_dir))
    expected = [
        (user, order_count, pytest.approx(avg_spent))
        for user, order_count, avg_spent in query_duckdb_rows(any_dir, sql)
    ]
    assert [row[:3] for row in actual] == expected
    if actual:
        log_features = np.log([row[1:3] for row in actual])
        segments = np.array([row[3] for row in actual])
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(segments) == {1, 2, 3, 4, 5}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(1, 6)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) + 1 == segments).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(points)), segments - 1].sum()
            <= 0.35 * (points**2).sum()
        )


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_segment_count_equals_distinct_buyer_profiles_up_to_limit(spark, different):
    amounts = [0.1, 0.100001, 0.100002, 0.100003, 900.0, 901.0][:different]
    buyers = [(user, 3, amounts[user % different]) for user in range(30)]
    spend_df = spark.createDataFrame(
        buyers, "user_id long, order_count long, avg_spent double"
    )
    assignments = set(
        collect_sorted_rows(segment_buyers(spend_df).select("avg_spent", "segment"))
    )
    assert len(assignments) == different
    assert len({segment for _, segment in assignments}) == min(different, 5)


def test_recommendations_exclude_purchased_products_and_beat_best_seller_baseline(
    spark, any_dir, sample_dir
):
    sql = "SELECT user_id, list(product_id ORDER BY id) FROM stored_orders GROUP BY user_id"
    histories = dict(query_duckdb_rows(any_dir, sql))
    held_out = {
        user: products.pop()
        for user, products in histories.items()
        if len(products) >= 5
    }
    purchased = {user: set(products) for user, products in histories.items()}
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for user, rank, product in collect_sorted_rows(
        patterns.recommend_products(spark, any_dir)
    ):
        recommendations[user].append(product)
        assert (
            rank == len(recommendations[user])
            and product in buyer_counts
            and product not in purchased[user]
        )
    assert set(recommendations) <= set(held_out)

    hits = baseline_hits = 0
    for user, product in held_out.items():
        baseline = list(
            islice(
                (
                    candidate
                    for candidate in best_sellers
                    if candidate not in purchased[user]
                ),
                10,
            )
        )
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == len(baseline)
        )
        hits += product in recommendations[user]
        baseline_hits += product in baseline
    if any_dir == sample_dir:
        assert hits >= 1.2 * baseline_hits > 0
