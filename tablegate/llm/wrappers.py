"""Extract the main text of web pages using per-host wrapper induction.

1. The DOM trees of a few seed pages per host are aligned and merged into a *wrapper*, a tree of numbered *slots*.
2. Each page is aligned with its host's wrapper, which assigns a slot to every text block.
3. Spark counts each text across all pages of the host. Text that appears under the same label path on most
   pages is *template* text. The *content region* runs from the headline to the end of the smallest subtree
   that contains most of the non-template text.
4. A page's main text consists of its non-template blocks in that region, or in the article if the page marks one.

Menus, adverts and comments also vary from page to page, so the parser drops elements that the markup itself
identifies as such boilerplate.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import default_settings
from tablegate.llm.columns import text_or_empty
from tablegate.llm.dom import Match, Node, match_trees, parse
from tablegate.llm.tasks import Columns, annotate, map_records
from tablegate.llm.urls import url_host

# Wrapper size limits. A node with no matching slot inherits its parent's slot.
MAX_CHILDREN = 32
MAX_SLOTS = 400

# Template text must appear under one path on at least this many distinct pages, and on more than this share of the
# host's pages. Plain paragraphs in a marked article have stricter thresholds, since articles also quote each other.
TEMPLATE_PAGES, TEMPLATE_SHARE = 2, 0.5
PROSE_TEMPLATE_PAGES = 8
PROSE_TEMPLATE_SHARE = 0.9

REGION_RATIO = 0.6

# ``path`` is a hash of the labels from the root to the block. ``is_prose`` flags plain text in a marked article,
# and ``is_marked`` flags headlines and any block inside a marked article.
BLOCKS_TYPE = "array<struct<slot:int, path:bigint, text:string, is_prose:boolean, is_marked:boolean>>"


def extract_main_text(pages: DataFrame, seed_pages: int = 6) -> DataFrame:
    """Extract the main text of each page.

    Reads ``page_id``, ``url`` and ``html``, ignoring other columns, and returns ``page_id``, ``url``, ``text``
    and ``n_chars``. Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with a blank line. Null or empty HTML yields an empty string.

    Each host's wrapper is induced from up to ``seed_pages`` pages, while template detection uses all of its
    pages. Pages without a host share one wrapper, and a host with a single page has no template. Duplicate
    rows each produce a result but are counted only once.
    """
    spark = pages.sparkSession
    pages = pages.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        text_or_empty("html").alias("html"),
    )
    with ScratchSpace(spark, "wrappers") as scratch:
        wrappers = scratch.save(_induce_wrappers(pages, seed_pages, scratch))
        schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, host string, blocks {BLOCKS_TYPE}"
        aligned = map_records(
            lookup(pages, wrappers.select("host", "wrapper"), "host", "inner"),
            _align_page,
            schema,
        )
        with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            aligned = keep(aligned, "blocks")
        roles = keep(_assign_roles(aligned, wrappers, scratch), "slot-roles")
    extracted = lookup(aligned, roles, "host").select(
        "page_id", "url", _main_text().alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _induce_wrappers(
    pages: DataFrame, seed_pages: int, scratch: ScratchSpace
) -> DataFrame:
    # Spark applies the per-host rank limit before the shuffle for this window.
    seed_window = Window.partitionBy("host").orderBy("seed")
    hashed = pages.withColumn("seed", F.xxhash64("host", "html"))
    ranked = (
        hashed.select("host", "seed")
        .distinct()
        .withColumn("rank", F.row_number().over(seed_window))
    )
    seeds = hashed.join(
        scratch.save(ranked.where(F.col("rank") <= seed_pages).select("seed")),
        "seed",
        "left_semi",
    )
    parsed_seeds = annotate(seeds, "html", _build_page_trees, "tree string")
    trees = parsed_seeds.groupBy("host").agg(
        F.sort_array(F.collect_set("tree")).alias("trees")
    )
    return map_records(
        trees,
        _induce_host_wrapper,
        "host string, wrapper string, subtrees array<struct<first:int, last:int>>",
    )


def _assign_roles(
    aligned: DataFrame, wrappers: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each host's ``template`` block keys and the slot range of its content ``region``."""

    def summarise_block(block: Column) -> Column:
        enriched = block.withField("key", _block_key(block)).withField(
            "chars", F.length(block["text"])
        )
        return enriched.dropFields("path", "text")

    content_hash = F.xxhash64("blocks.text").alias("content")
    page_summaries = aligned.select(
        "host", content_hash, F.transform("blocks", summarise_block).alias("blocks")
    )
    distinct_pages = scratch.save(page_summaries.dropDuplicates(["host", "content"]))
    templates = scratch.save(_find_templates(distinct_pages))
    blocks = lookup(distinct_pages, templates, "host").select(
        "host", "template", F.inline("blocks")
    )
    by_slot = blocks.where(~F.array_contains("template", F.col("key"))).groupBy(
        "host", "slot"
    )
    slot_stats = by_slot.agg(
        F.max("is_marked").alias("is_marked"), F.sum("chars").alias("chars")
    )
    host_slots = slot_stats.groupBy("host").agg(
        F.collect_list(F.struct("slot", "is_marked", "chars")).alias("varying")
    )

    def meets_region_ratio(subtree: Column) -> Column:
        subtree_slots = F.filter(
            "varying",
            lambda slot: slot["slot"].between(subtree["first"], subtree["last"]),
        )
        return _total_chars(subtree_slots) >= REGION_RATIO * _total_chars(
            F.col("varying")
        )

    with_body = host_slots.join(wrappers, "host").withColumn(
        "body", F.array_max(F.filter("subtrees", meets_region_ratio))
    )
    headlines = F.filter(
        "varying", lambda slot: slot["is_marked"] & (slot["slot"] < F.col("body.first"))
    )
    region = F.col("body").withField(
        "first", F.coalesce(F.array_max(headlines["slot"]), "body.first")
    )
    return templates.join(
        with_body.select("host", region.alias("region")), "host", "left"
    )


def _find_templates(distinct_pages: DataFrame) -> DataFrame:
    """Return each host's ``template`` block keys.

    Each key appears on most pages, so the array is smaller than twice the average number of blocks per page.
    """
    host_aggs = F.count("*").alias("host_pages"), F.sum(
        _total_chars(F.col("blocks"))
    ).alias("host_chars")
    host_stats = distinct_pages.groupBy("host").agg(*host_aggs)
    blocks = distinct_pages.select("host", "content", F.inline("blocks"))
    block_stats = blocks.groupBy("host", "key").agg(
        F.count_distinct("content").alias("pages"),
        F.max("is_prose").alias("is_prose"),
        F.sum("chars").alias("chars"),
    )

    def meets_threshold(min_pages: int, share: float) -> Column:
        return (F.col("pages") >= min_pages) & (
            F.col("pages") > share * F.col("host_pages")
        )

    is_frequent_prose = meets_threshold(PROSE_TEMPLATE_PAGES, PROSE_TEMPLATE_SHARE)
    is_constant = F.when(F.col("is_prose"), is_frequent_prose).otherwise(
        meets_threshold(TEMPLATE_PAGES, TEMPLATE_SHARE)
    )
    repeated = lookup(
        block_stats.where(F.col("pages") >= TEMPLATE_PAGES),
        host_stats,
        "host",
        "inner",
        keys_from=distinct_pages,
    )
    constant_agg = F.collect_list(F.struct("key", "is_prose", "chars")).alias(
        "constant"
    )
    host_constants = repeated.where(is_constant).groupBy("host").agg(constant_agg)

    # Constant prose with more characters than all varying text is an article duplicated across pages, not template text.
    constant_blocks = F.coalesce("constant", F.array())
    constant_prose = F.filter(constant_blocks, lambda block: block["is_prose"])
    is_duplicate_article = _total_chars(constant_prose) > F.col(
        "host_chars"
    ) - _total_chars(constant_blocks)
    template = F.when(
        is_duplicate_article,
        F.filter(constant_blocks, lambda block: ~block["is_prose"]),
    ).otherwise(constant_blocks)
    return host_stats.join(host_constants, "host", "left").select(
        "host", template["key"].alias("template")
    )


def _block_key(block: Column) -> Column:
    return F.xxhash64(block["path"], block["text"])


def _total_chars(items: Column) -> Column:
    return F.aggregate(
        items, F.lit(0).cast("long"), lambda acc, item: acc + item["chars"]
    )


def _main_text() -> Column:
    def is_varying(block: Column) -> Column:
        return ~F.array_contains("template", _block_key(block))

    def in_region(block: Column) -> Column:
        return block["slot"].between(F.col("region.first"), F.col("region.last"))

    varying_blocks = F.filter("blocks", is_varying)
    content_blocks = F.filter(
        varying_blocks, lambda block: block["is_marked"] | in_region(block)
    )
    # Fall back to all non-template blocks if none is in the region, as when a page's layout differs from the rest of its host.
    return F.array_join(
        F.when(F.exists(varying_blocks, in_region), content_blocks).otherwise(
            varying_blocks
        )["text"],
        "\n\n",
    )


def _build_page_trees(htmls: pa.Array) -> Columns:
    return {"tree": [_to_json(_prune_tree(parse(html))) for html in htmls.to_pylist()]}


def _induce_host_wrapper(host: dict) -> dict:
    trees = [_from_json(tree) for tree in host["trees"]]
    digest_counts = Counter(
        digest for tree in trees for digest in {node.digest for node in _preorder(tree)}
    )
    wrapper, *other_trees = [_generalise_tree(tree, digest_counts) for tree in trees]
    for tree in other_trees:
        _merge_into_wrapper(match_trees(tree, wrapper))
    wrapper = _prune_tree(wrapper)

    # A node that shares its label with a sibling, such as a paragraph or a section, is never the whole content region.
    slots = list(_preorder(wrapper))
    subtrees, queue = [], [wrapper]
    for slot in queue:
        start_index = next(
            index for index, candidate in enumerate(slots) if candidate is slot
        )
        subtrees.append(
            (start_index, start_index + sum(1 for _ in _preorder(slot)) - 1)
        )
        label_counts = Counter(child.label for child in slot.children)
        queue += [
            child
            for child in slot.children
            if label_counts[child.label] == 1 and _is_region_candidate(child)
        ]
    return {"host": host["host"], "wrapper": _to_json(wrapper), "subtrees": subtrees}


def _is_region_candidate(slot: Node) -> bool:
    return slot.tag in (
        "article",
        "center",
        "div",
        "form",
        "main",
        "section",
        "table",
        "tbody",
        "td",
        "tr",
    )


def _generalise_tree(node: Node, digest_counts: Counter[int]) -> Node:
    """Copy a tree, clearing digests unique to one seed page and collapsing consecutive equal siblings into one slot."""
    children = [
        child
        for child, _ in groupby(
            _generalise_tree(child, digest_counts) for child in node.children
        )
    ]
    return Node(
        node.label, node.digest if digest_counts[node.digest] > 1 else 0, children
    )


def _merge_into_wrapper(match: Match) -> None:
    """Insert each unmatched node into the wrapper before its next matched sibling, or at the end if there is none."""
    child_matches = {
        id(child_match.node): child_match
        for child_match in match.children
        if child_match.node.digest == child_match.slot.digest
    }
    insert_before, unmatched = {}, []
    for child in match.node.children:
        if child_match := child_matches.get(id(child)):
            _merge_into_wrapper(child_match)
            insert_before[id(child_match.slot)], unmatched = unmatched, []
        else:
            unmatched.append(child)
    slots = [
        node
        for slot in match.slot.children
        for node in (*insert_before.get(id(slot), ()), slot)
    ]
    match.slot.children = slots + unmatched


def _prune_tree(root: Node) -> Node:
    """Prune a tree in place to the wrapper size limits, keeping the upper levels and the first and last children."""
    retained_nodes = [root]
    for node in retained_nodes:
        child_limit = min(MAX_CHILDREN, MAX_SLOTS - len(retained_nodes))
        if len(node.children) > child_limit:
            del node.children[
                child_limit - child_limit // 2 : len(node.children) - child_limit // 2
            ]
        retained_nodes += node.children
    return root


def _align_page(page: dict) -> dict:
    tree = parse(page["html"])
    wrapper, slot_indices = _load_wrapper(page["wrapper"])
    article = _find_article(tree.children)

    def iter_blocks(
        node: Node,
        match: Match | None,
        slot: int,
        path: int,
        in_article: bool,
        is_prose: bool,
    ) -> Iterator[tuple]:
        slot = slot_indices[id(match.slot)] if match else slot
        path = zlib.crc32(f" {node.label}".encode(errors="replace"), path)
        in_article = in_article or node is article
        is_prose = node is article or (is_prose and "." not in node.label)
        if node.text and (
            in_article
            if article
            else 2 * node.link_chars <= node.chars or node.tag == "h1"
        ):
            yield slot, path, node.text, is_prose, in_article or node.tag == "h1"
        child_matches = (
            {id(child_match.node): child_match for child_match in match.children}
            if match
            else {}
        )
        for child in node.children:
            yield from iter_blocks(
                child, child_matches.get(id(child)), slot, path, in_article, is_prose
            )

    return page | {
        "blocks": list(
            iter_blocks(tree, match_trees(tree, wrapper), 0, 0, False, False)
        )
    }


def _find_article(nodes: Sequence[Node]) -> Node | None:
    """Return the largest element marked as an article, preferring a nested article that contains most of its text."""
    candidates = []
    for node in nodes:
        nested_article = _find_article(node.children) if node.children else None
        if node.marks_article and not (
            nested_article and 2 * nested_article.chars > node.chars
        ):
            candidates.append(node)
        elif nested_article:
            candidates.append(nested_article)
    return max(candidates, key=lambda node: node.chars, default=None)


@lru_cache(maxsize=256)
def _load_wrapper(wrapper_json: str) -> tuple[Node, dict[int, int]]:
    wrapper = _from_json(wrapper_json)
    return wrapper, {id(slot): index for index, slot in enumerate(_preorder(wrapper))}


def _preorder(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _preorder(child)


def _to_json(root: Node) -> str:
    return json.dumps(
        root,
        default=lambda node: {
            key: getattr(node, key) for key in ("label", "digest", "children")
        },
    )


def _from_json(tree_json: str) -> Node:
    return json.loads(tree_json, object_hook=lambda fields: Node(**fields))
