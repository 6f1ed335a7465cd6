"""Tests for main-text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs
from tablegate.llm.dom import Node, match_trees
from tablegate.llm.wrappers import extract_main_text
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text
from tests.sessions import create_large_scale_session

SINGLE_PAGE_CASES = {
    "<title>t</title><p> a \n b&nbsp;&amp;<b>c</b>d&#33;<br>e<p>f": "a b &cd! e\n\nf",
    '<p>a <script>x = "</p><p>no"</script>b<!-- <p>no --><style>p {}</style></p>': "a b",
    "<header>no</header><main><article><header><h1>T</h1></header><p>a<aside>no</aside>b</article>"
    '<section id="comments"><article>no no no no</article></section></main><footer>no</footer>': "T\n\na\n\nb",
    '<article><p>a <span class="ad"><span>no</span> no</span>b</p><form><p>no</form><div hidden>no</div>': "a b",
    "<article><ul><li>a<li>a</ul><table><tr><td>b<td>c<tr><td>d</table><p><a href=x>e</a>": "\n\n".join(
        "aabcde"
    ),
    '<form><div class="has-sidebar"><main>a</main><div class="cookie-notice">no</div></div></form>': "a",
    "<div>" * 3000 + "deep<script>no</script>" + "</div>" * 3000 + "end": "deep\n\nend",
    "<article>" + "<h2>a</h2><p>b</p>" * 5000: "\n\n".join("ab" * 5000),
    "<![if x]>plain text</b></p>": "plain text",
    "": "",
    None: "",
}


def generate_non_semantic_page(rng: random.Random) -> tuple[str, str]:
    """Return HTML and expected text for a page whose boilerplate can only be inferred from other pages on its site."""
    title = generate_text(rng, 4)
    lead = generate_text(rng, 9)
    paragraphs = [generate_text(rng, 40) for _ in range(rng.randint(2, 6))]
    replies = "".join(
        f'<div class="z">{generate_text(rng, 25)}</div>'
        for _ in range(rng.randint(0, 4))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    banner = '<div class="x9">Sale this week</div>' * (rng.random() < 0.8)
    page = (
        f'<div class="x1">The Daily Example</div>{banner}<div class="l"><h1>{title}</h1>'
        f'<div class="q">{lead}</div><div class="m"><p>Print this page</p>{body}<p>Thank you for reading</p></div>'
        f'<div class="y">{replies}</div></div>'
        f'<div class="r">Next up: {generate_text(rng, 5)}</div><div>All rights reserved</div>'
    )
    return page, "\n\n".join([title, lead, *paragraphs])


def generate_semantic_page(rng: random.Random) -> tuple[str, str]:
    paragraphs = ["A popular quotation"] * (rng.random() < 0.6) + [
        generate_text(rng, 20)
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<article><div class="k">Members only</div>{body}<p>Tell a friend</p></article>',
        "\n\n".join(paragraphs),
    )


def generate_near_duplicate_page(rng: random.Random) -> tuple[str, str]:
    paragraphs = ["The same story", "told again", generate_text(rng, 3)]
    return "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)


def generate_pages_by_site() -> dict[str, list[tuple[str | None, str]]]:
    rng = random.Random(1)
    return {
        "unmarked": [
            *[generate_non_semantic_page(rng) for _ in range(20)],
            ("<table><td>Another layout", "Another layout"),
        ],
        "marked": [generate_semantic_page(rng) for _ in range(30)],
        "few near copies": [generate_near_duplicate_page(rng) for _ in range(3)],
        "many near copies": [generate_near_duplicate_page(rng) for _ in range(12)],
        "copies": [("<div>Just one story</div>", "Just one story")] * 12,
        **{f"single {i}": [page] for i, page in enumerate(SINGLE_PAGE_CASES.items())},
    }


@pytest.fixture(scope="module", params=["small", "large"])
def extracted(request, spark) -> list[tuple]:
    session = create_large_scale_session(spark) if request.param == "large" else spark
    rows = [
        (page_id, f"http://{host}/", page)
        for host, pages in generate_pages_by_site().items()
        for page_id, (page, _) in enumerate(pages)
    ]
    pages_df = create_summary_df(
        session, rows * 2, "page_id long, url string, html string"
    )
    colliding_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "seed", "wrapper"], F.lit(0))
    )
    return collect_sorted_rows(extract_main_text(colliding_df))


@pytest.mark.parametrize("host", generate_pages_by_site())
def test_extracts_article_text_from_each_page(extracted, host):
    expected = [
        (text, len(text))
        for _, text in generate_pages_by_site()[host]
        for _ in range(2)
    ]
    assert [
        (text, length) for _, url, text, length in extracted if url == f"http://{host}/"
    ] == expected


@pytest.mark.parametrize("repeats", [1, 6])
def test_frequent_notice_is_removed_regardless_of_seed_pages(spark, repeats):
    rng, rows, expected = random.Random(2), [], []
    for page_id in range(3000):
        paragraphs = [generate_text(rng, 12), generate_text(rng, 12)]
        notice = '<div class="k">Members read on</div>' * (page_id % 30 < 18)
        page = (
            f'<div class="m"><p>{paragraphs[0]}</p>{notice}<p>{paragraphs[1]}</p></div>'
        )
        rows += [(page_id, f"http://site{page_id // 30}.test/", page)] * repeats
        expected += ["\n\n".join(paragraphs)] * repeats
    texts = [
        row[2]
        for row in collect_sorted_rows(
            extract_main_text(create_summary_df(spark, rows, jobs.SCHEMAS["pages"]))
        )
    ]
    assert (
        sum(text != article for text, article in zip(texts, expected, strict=True)) == 0
    )


def test_boilerplate_without_template_slot_is_removed_and_counted_once_per_page(spark):
    rng, rows, expected = random.Random(3), [], []
    for page_id in range(8):
        paragraphs = [generate_text(rng, 12) for _ in range(450)] + [
            "A refrain"
        ] * 9 * (page_id < 2)
        body = "".join(
            f"<p>{text}</p><p>Hint {i % 450}</p>" for i, text in enumerate(paragraphs)
        )
        rows.append((page_id, "http://wide.test/", f"<div>{body}</div>"))
        expected.append("\n\n".join(paragraphs))
    texts = [
        row[2]
        for row in collect_sorted_rows(
            extract_main_text(create_summary_df(spark, rows, jobs.SCHEMAS["pages"]))
        )
    ]
    assert (
        sum(text != article for text, article in zip(texts, expected, strict=True)) == 0
    )


def test_tree_matching_preserves_sibling_order_and_hierarchy():
    def build_tree(label: str, *children: Node) -> Node:
        return Node(label, children=list(children))

    left = build_tree(
        "r",
        build_tree("a", build_tree("x")),
        build_tree("b", build_tree("x"), build_tree("y")),
        build_tree("c"),
    )
    right = build_tree(
        "r",
        build_tree("b", build_tree("x"), build_tree("y")),
        build_tree("a", build_tree("x")),
        build_tree("d", build_tree("c")),
    )
    match = match_trees(left, right)
    assert match.weight == 4 and [pair.node.label for pair in match.children] == ["b"]


def test_job_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted_rows(jobs.read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(jobs.main_texts(spark, sample_dir)) == expected


def test_job_handles_edge_case_pages_and_empty_corpus(spark, odd_corpus, empty_corpus):
    assert [row[2] for row in collect_sorted_rows(jobs.main_texts(spark, odd_corpus))][
        :4
    ] == ["", "", "a & b", "deep"]
    assert jobs.main_texts(spark, empty_corpus).isEmpty()
