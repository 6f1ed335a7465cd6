"""Entity resolution: find accounts that belong to the same person."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup, shuffled_lookup
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import run_concurrently
from tablegate.functions.logic import evaluate_once
from tablegate.functions.text import ascii_lower, mailbox_key, name_key
from tablegate.operators.components import connected_components
from tablegate.operators.validation import drop_incomplete
from tablegate.shop.tables import USERS

# Similarity multipliers for the same mailbox, a related mailbox and a different domain.
SAME_MAILBOX_WEIGHT = 0.95
RELATED_MAILBOX_WEIGHT = 0.85
OTHER_DOMAIN_WEIGHT = 0.9

MIN_SIMILARITY = 0.6

NO_NUMBER, SOME_NUMBER = "", "some"


def cluster_by_email(users: DataFrame) -> DataFrame:
    """Cluster ids transitively linked by shared emails, returning each with its cluster's minimum id and size.

    Email comparison ignores ASCII case. Each shared email becomes one node, identified by its minimum
    id, and only ids with multiple shared emails connect nodes. The graph therefore stays small even if
    a million accounts share an email.
    """
    user_emails = users.select("id", ascii_lower(F.col("email")).alias("email"))
    id_ranges = user_emails.groupBy("email").agg(
        F.min("id").alias("node"), F.max("id").alias("highest")
    )
    shared_emails = id_ranges.where("node != highest").select("email", "node")
    with ScratchSpace(users.sparkSession, "clusters") as scratch:
        user_nodes = scratch.save(
            lookup(user_emails, shared_emails, "email", "inner")
            .select("id", "node")
            .distinct()
        )
        min_nodes = user_nodes.groupBy("id").agg(F.min("node").alias("home"))
        edges = lookup(user_nodes, min_nodes, "id").selectExpr("node AS a", "home AS b")
        components = connected_components(edges, scratch).toDF("home", "component")
        members = lookup(min_nodes, components, "home").withColumn(
            "component", F.coalesce("component", "home")
        )
        cluster_stats = members.groupBy("component").agg(
            F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
        )
        clustered_users = keep(
            lookup(members, cluster_stats, "component").drop("home", "component"),
            "clusters",
        )
    return (
        users.select("id")
        .distinct()
        .join(clustered_users, "id", "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def find_similar_users(
    incoming: DataFrame, stored: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the best fuzzy match among stored users, if any, for each incoming id that is not yet stored.

    Names and mailboxes (email local parts) are compared ignoring case, accents, punctuation, word order and
    +tag. An *edit* inserts, deletes, substitutes or moves one character, and lowers the ``similarity`` more
    for shorter strings. ``agrees_on`` holds the match type:

    * ``address``: the emails are equal after trimming and lowercasing. Scored by the names' edit distance.
    * ``mailbox``: name and mailbox are equal, allowing one edit in one of them.
    * ``name``: the names are within one edit, and the mailboxes have the same letters or both contain a
      token of the name.

    Mailboxes with different numbers never match. If the mailbox adds no information beyond the name, the
    score is down-weighted by the name's frequency among stored users. Ties go to the lower id, and
    ``same_email`` flags matches that the unique constraint also detects.

    Two strings within one edit become equal after deleting at most one character from each, so matching is
    an equi-join on these deletion variants. Selecting the best stored user per variant first preserves every
    best match and prevents join fan-out, regardless of how many users are similar.
    """
    spark = incoming.sparkSession
    incoming = drop_incomplete(incoming, USERS).select(*USERS.columns).distinct()
    new_users = lookup(incoming, stored.select("id"), "id", "left_anti")
    with ScratchSpace(spark, "similar-users") as scratch:
        new_keyed, stored_keyed = run_concurrently(
            spark,
            [
                partial(scratch.save, _with_match_keys(users))
                for users in (new_users, stored)
            ],
        )
        name_rarity = stored_keyed.groupBy("person").agg(
            (1 / F.count("*")).alias("rarity")
        )
        new_signatures = _build_match_signatures(
            new_keyed.withColumn("rarity", F.lit(1.0)), is_stored=False
        )
        stored_signatures = _build_match_signatures(
            lookup(stored_keyed, name_rarity, "person"), is_stored=True
        )
        blocking_keys = scratch.save(
            _find_shared_blocking_keys(new_signatures, stored_signatures)
        )
        new_variants, stored_variants = (
            _generate_deletion_variants(
                scratch.save(lookup(signatures, blocking_keys, "anchor", "left_semi"))
            )
            for signatures in (new_signatures, stored_signatures)
        )
        candidates = stored_variants.groupBy("form").agg(
            F.min(F.struct(-F.col("weight"), "user", "weight")).alias("offer")
        )
        fuzzy_matches = shuffled_lookup(
            new_variants, candidates, "form", "inner"
        ).select(
            "user", "offer.user", F.col("weight") * F.col("offer.weight"), "agrees_on"
        )
        matches = (
            _match_by_email(new_keyed, stored_keyed)
            .union(fuzzy_matches)
            .where(F.col("similarity") >= min_similarity)
        )
        best = F.min(
            F.struct(
                -F.col("similarity"), "stored", "agrees_on", "staged", "similarity"
            )
        ).alias("best")
        best_matches = matches.groupBy("staged.id").agg(best).select("best.*")
        user_columns = [
            F.col(side)[name].alias(f"{side}_{name}")
            for name in USERS.columns
            for side in ("staged", "stored")
        ]
        same_email = (F.col("staged.email") == F.col("stored.email")).alias(
            "same_email"
        )
        return keep(
            best_matches.select(*user_columns, "agrees_on", "similarity", same_email),
            "similar-users",
        )


def _with_match_keys(users: DataFrame) -> DataFrame:
    match_keys = [
        name_key(F.col("name")).alias("person"),
        mailbox_key(F.col("email")).alias("mailbox"),
    ]
    normalized_email = F.lower(F.trim("email")).alias("address")
    keyed_users = users.select(
        F.struct(*USERS.columns).alias("user"),
        normalized_email,
        evaluate_once(*match_keys),
    )
    return keyed_users.where("person != '' AND mailbox != ''")


def _match_by_email(new_users: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Join users on normalized email. Stored emails are unique, so only case variants share a join key."""
    pairs = new_users.join(
        stored_users.selectExpr("address", "user AS stored", "person AS other"),
        "address",
    )
    name_similarity = 1 - F.levenshtein("person", "other") / F.greatest(
        F.length("person"), F.length("other")
    )
    matches = pairs.select("user", "stored", name_similarity, F.lit("address"))
    return matches.toDF("staged", "stored", "similarity", "agrees_on")


def _build_match_signatures(users: DataFrame, is_stored: bool) -> DataFrame:
    """Build each user's match signatures: a blocking key (``anchor``) and a string to fuzzy match (``loose``).

    ``loose`` may differ by one edit. A match's similarity is the product of both sides' ``weight``.
    """
    digits, letters = (
        F.regexp_replace("mailbox", pattern, "") for pattern in (r"\P{N}+", r"\p{N}+")
    )
    contains_name = F.exists(
        F.split("person", " "),
        lambda token: (F.length(token) > 1) & F.contains("mailbox", token),
    )
    has_digits = digits != NO_NUMBER
    rarity = F.col("rarity")

    def build_signature(
        match_type: str, fuzzy_column: str, weight: Column, *exact_columns: Column | str
    ) -> Column:
        return F.struct(
            F.xxhash64(
                F.concat_ws("@", F.lit(match_type), F.lit(fuzzy_column), *exact_columns)
            ).alias("anchor"),
            F.col(fuzzy_column).alias("loose"),
            (weight if is_stored else F.lit(1.0)).alias("weight"),
            F.lit(match_type).alias("agrees_on"),
        )

    mailbox_weight = SAME_MAILBOX_WEIGHT * F.when(
        contains_name & ~has_digits, (1 + rarity) / 2
    ).otherwise(1)
    signatures = [
        build_signature("mailbox", "person", mailbox_weight, "mailbox"),
        build_signature("mailbox", "mailbox", mailbox_weight, "person", digits),
    ]
    # Related mailboxes must have the same digits, unless one of them has none.
    if is_stored:
        digit_keys = [
            (digits, F.when(has_digits, 1).otherwise(rarity)),
            (F.when(has_digits, SOME_NUMBER), rarity),
        ]
    else:
        digit_keys = [
            (digits, rarity),
            (F.when(has_digits, NO_NUMBER).otherwise(SOME_NUMBER), rarity),
        ]
    for digit_key, weight in digit_keys:
        for condition, letter_key in (
            (contains_name, F.lit("")),
            (letters != "", letters),
        ):
            signature = build_signature(
                "name", "person", RELATED_MAILBOX_WEIGHT * weight, letter_key, digit_key
            )
            signatures.append(F.when(condition & digit_key.isNotNull(), signature))
    return users.select(
        "user", "address", F.inline(F.array_compact(F.array(*signatures)))
    )


def _find_shared_blocking_keys(
    new_signatures: DataFrame, stored_signatures: DataFrame
) -> DataFrame:
    """Return the blocking keys present on both sides.

    Avoids ``intersect``, where Spark would underestimate the size of the signatures and broadcast them.
    """
    tagged_keys = new_signatures.selectExpr("anchor", "true AS is_new").union(
        stored_signatures.selectExpr("anchor", "false")
    )
    in_both = F.min("is_new") != F.max("is_new")
    return (
        tagged_keys.groupBy("anchor")
        .agg(in_both.alias("in_both"))
        .where("in_both")
        .select("anchor")
    )


def _generate_deletion_variants(signatures: DataFrame) -> DataFrame:
    """Explode each signature into its original text and all single-character deletions, with and without its domain."""
    domains = F.array(
        F.concat(F.lit("@"), F.substring_index("address", "@", -1)), F.lit("")
    )
    has_deletion = F.col("gap") > 0
    text = F.when(has_deletion, F.overlay("loose", F.lit(""), "gap", 1)).otherwise(
        F.col("loose")
    )
    edit_weight = F.when(has_deletion, 1 - 0.5 / F.length("loose")).otherwise(1)
    domain_weight = F.when(
        F.col("domain") == "", math.sqrt(OTHER_DOMAIN_WEIGHT)
    ).otherwise(1)
    variant_key = F.struct("anchor", F.xxhash64(text, "domain").alias("rest")).alias(
        "form"
    )
    return (
        signatures.withColumn("domain", F.explode(domains))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("loose"))))
        .select(
            "user",
            "agrees_on",
            variant_key,
            (F.col("weight") * edit_weight * domain_weight).alias("weight"),
        )
    )
