"""URL filtering with site allow/block lists and association rules mined from labelled URLs.

Each URL is treated as a basket of tokens. FP-growth finds the itemsets that are frequent among unwanted URLs.
Long baskets have too many subsets to enumerate, so they use a level-wise search instead. Itemsets with enough
support and confidence over all labelled URLs become rules, unless a shorter rule implies them.
Rules are matched through an inverted index keyed by each rule's rarest token. Everything here
is a DataFrame operation, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import get_shuffle_partitions, union_all
from tablegate.functions.text import ascii_lower
from tablegate.llm.columns import temp_column_name, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str | Column) -> Column:
    """Return the host with ASCII letters lowercased, or an empty string if the URL is null or has no ``://``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), URL_PARTS_PATTERN, 1))


def url_path(url: str | Column) -> Column:
    return F.regexp_extract(text_or_empty(url), URL_PARTS_PATTERN, 2)


def url_tokens(url: str | Column) -> Column:
    """Return a URL's distinct alphabetic tokens, sorted and prefixed with their component, e.g. ``host:casino``."""

    def tokenise(component: str, group: int) -> Column:
        text = F.lower(F.regexp_extract(text_or_empty(url), URL_PARTS_PATTERN, group))
        words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(tokenise("host", 1), tokenise("path", 2), tokenise("query", 3))
        )
    )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_count: int = 10,
    max_basket_size: int = 10,
) -> DataFrame:
    """Mine association rules from rows with ``url`` and ``unwanted`` columns.

    Returns each rule's ``tokens``, ``support``, ``confidence`` and index ``key``. Support is the number of
    unwanted URLs that contain all of the rule's tokens. It must be at least ``min_count`` and at least the
    ``min_support`` fraction of all labelled URLs. Confidence is the fraction of matching URLs that are unwanted.
    URLs with more than ``max_basket_size`` frequent tokens, excluding single-token rules, use a level-wise
    search instead of FP-growth. This threshold does not affect the resulting rules.

    A duplicate URL counts once and is unwanted only if all of its labels say so. Null URLs and labels are
    ignored, and input without labels produces no rules.
    """
    spark = labelled.sparkSession
    urls = (
        labelled.groupBy("url")
        .agg(F.min(F.col("unwanted").cast("boolean")).alias("unwanted"))
        .dropna()
    )
    metrics = [
        F.sum("support").alias("support"),
        (F.sum("support") / F.sum("urls")).alias("confidence"),
    ]
    with ScratchSpace(spark, "url-rules") as scratch:
        by_basket = urls.groupBy(url_tokens("url").alias("basket"))
        baskets = scratch.save(
            by_basket.agg(
                F.count("*").alias("urls"), F.count_if("unwanted").alias("support")
            )
        )
        n_urls, n_unwanted = baskets.agg(F.sum("urls"), F.sum("support")).first()
        support_threshold = max(min_count, math.ceil(min_support * (n_urls or 0)))
        by_token = baskets.withColumn("token", F.explode("basket")).groupBy("token")
        token_stats = scratch.save(
            by_token.agg(F.sum("urls").alias("urls"), *metrics).where(
                F.col("support") >= support_threshold
            )
        )

        # A single-token rule makes every larger itemset containing that token redundant.
        single_token_rules = token_stats.where(
            F.col("confidence") >= min_confidence
        ).select(F.array("token").alias("tokens"))
        weak_tokens = token_stats.where(F.col("confidence") < min_confidence)
        unwanted_urls = urls.where("unwanted").select(
            "url", url_tokens("url").alias("tokens")
        )
        by_url = _with_token_stats(unwanted_urls, weak_tokens).groupBy("url")
        transactions = scratch.save(by_url.agg(F.collect_list("token").alias("items")))
        is_short = F.size("items") <= max_basket_size
        n_short, n_long = transactions.agg(
            F.count_if(is_short), F.count_if(~is_short)
        ).first()

        # A rule is either a subset of some long basket or gets all of its support from short baskets.
        fp_growth = FPGrowth(
            minSupport=min((support_threshold - 0.5) / (n_short or 1), 1.0),
            numPartitions=get_shuffle_partitions(spark),
        )
        frequent_itemsets = fp_growth.fit(
            transactions.where(is_short)
        ).freqItemsets.select(F.sort_array("items").alias("tokens"))
        long_basket_rules = (
            _grow_rules(
                baskets,
                weak_tokens,
                support_threshold,
                min_confidence,
                max_basket_size,
                scratch,
            )
            if n_long
            else []
        )
        itemsets = scratch.save(
            union_all([single_token_rules, frequent_itemsets, *long_basket_rules])
        )

        rarest_token = F.min(F.struct("urls", "token"))["token"].alias("key")
        index = scratch.save(
            _with_token_stats(itemsets, token_stats).groupBy("tokens").agg(rarest_token)
        )
        rule_stats = _match_rules(baskets, index).groupBy("tokens", "key").agg(*metrics)
        rules = scratch.save(
            rule_stats.where(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= support_threshold)
            )
        )
        redundant = _match_rules(
            rules.select(F.col("tokens").alias("basket")), rules
        ).where("size(tokens) < size(basket)")
        return keep(
            rules.join(
                redundant.select(F.col("basket").alias("tokens")), "tokens", "left_anti"
            ),
            "url-rules",
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching site ``rule``, the matching ``mined_rule`` and the ``verdict``.

    The longest matching site rule takes precedence, with ties going to the first listed. If none matches, a URL
    is blocked when a mined rule matches, and the highest-confidence one is reported. Null or malformed URLs
    are allowed.
    """
    tokens = url_tokens(url)
    matches = _match_rules(pages.select(tokens.alias("basket")).distinct(), mined_rules)
    best_rule = F.max(
        F.struct("confidence", "support", F.array_join("tokens", " ").alias("name"))
    )["name"]
    join_key = temp_column_name()
    blocked = keep(
        matches.groupBy(F.array_join("basket", " ").alias(join_key)).agg(
            best_rule.alias("mined_rule")
        ),
        "blocked",
    )

    keyed_pages = pages.withColumns(
        {
            join_key: F.array_join(tokens, " "),
            "host": url_host(url),
            "path": url_path(url),
        }
    )
    sorted_rules = sorted(site_rules, key=lambda rule: -len(rule.name))
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    verdict_columns = {
        "rule": F.coalesce(
            *[F.when(_matches_site_rule(rule), rule.name) for rule in sorted_rules],
            F.lit(None).cast("string"),
        ),
        "verdict": F.coalesce(
            *[F.when(_matches_site_rule(rule), rule.verdict) for rule in sorted_rules],
            mined_verdict,
        ),
    }
    return (
        lookup(keyed_pages.drop("mined_rule"), blocked, join_key)
        .drop(join_key)
        .withColumns(verdict_columns)
    )


def _grow_rules(
    baskets: DataFrame,
    weak_tokens: DataFrame,
    support_threshold: int,
    min_confidence: float,
    max_basket_size: int,
    scratch: ScratchSpace,
) -> list[DataFrame]:
    """Find minimal rules in long unwanted baskets, returning one ``tokens`` DataFrame per rule length from two up.

    An itemset is not extended once it is infrequent or qualifies as a rule. It is also pruned when one of its
    tokens excludes no wanted URL, since any rule extending it would still be a rule without that token. Tokens
    that always co-occur, such as a set of tracking parameters, are therefore never combined further.
    """
    wanted_count = (F.col("urls") - F.col("support")).alias("wanted")
    exploded = _with_token_stats(
        baskets.withColumnRenamed("basket", "tokens"), weak_tokens.select("token")
    )
    pruned = exploded.groupBy("tokens", "urls", "support").agg(
        F.sort_array(F.collect_list("token")).alias("rest")
    )
    is_long = ((F.col("support") > 0) & (F.size("rest") > max_basket_size)).alias(
        "is_long"
    )
    candidates = _extend_itemsets(
        pruned.select(
            F.array().cast("array<string>").alias("tokens"),
            "rest",
            "support",
            wanted_count,
            is_long,
        )
    )
    frontier = weak_tokens.select(F.array("token").alias("tokens"), wanted_count)

    metrics = [
        F.sum("support").alias("support"),
        F.sum("wanted").alias("wanted"),
        F.max("is_long").alias("is_long"),
    ]
    subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    is_minimal = (F.col("subsets") == F.size("tokens")) & (
        F.col("wanted") < F.col("before")
    )
    is_rule = F.col("support") / (F.col("support") + F.col("wanted")) >= min_confidence
    rules = []
    while True:
        candidates = _extend_itemsets(candidates)
        frequent_itemsets = (
            candidates.groupBy("tokens")
            .agg(*metrics)
            .where(F.col("is_long") & (F.col("support") >= support_threshold))
        )
        with_subsets = frequent_itemsets.withColumn("subset", subset).join(
            frontier.toDF("subset", "before"), "subset"
        )
        by_itemset = with_subsets.groupBy("tokens", "support", "wanted")
        level = by_itemset.agg(
            F.count("*").alias("subsets"), F.min("before").alias("before")
        )
        level = scratch.save(level.where(is_minimal))
        rules.append(level.where(is_rule).select("tokens"))
        frontier = level.where(~is_rule).select("tokens", "wanted")
        if frontier.isEmpty():
            return rules
        candidates = scratch.save(
            candidates.where(F.size("rest") > 0).join(frontier, "tokens", "left_semi")
        )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per token in the sorted ``rest``, appending it to ``tokens`` and leaving later ones in ``rest``."""
    exploded = itemsets.select("*", F.posexplode("rest").alias("at", "token"))
    remaining = F.slice("rest", F.col("at") + 2, F.size("rest"))
    return exploded.withColumns(
        {"tokens": F.concat("tokens", F.array("token")), "rest": remaining}
    ).drop("at", "token")


def _matches_site_rule(rule: SiteRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _with_token_stats(df: DataFrame, token_stats: DataFrame) -> DataFrame:
    return lookup(
        df.withColumn("token", F.explode("tokens")), token_stats, "token", "inner"
    )


def _match_rules(baskets: DataFrame, index: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose ``tokens`` it contains, using the index ``key`` to limit candidates."""
    candidates = baskets.withColumn("key", F.explode("basket")).join(index, "key")
    return candidates.where(F.size(F.array_except("tokens", "basket")) == 0)
