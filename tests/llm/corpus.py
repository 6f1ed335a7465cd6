"""Small test corpora. All texts, pages and conversations are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.core.session import create_summary_df
from tablegate.llm.jobs import SCHEMAS

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


LONG_TEXT = generate_text(random.Random(0), 200_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO\tthree\n",
    "one two three",
    "Ünï çödé 😀 漢字 no\N{NO-BREAK SPACE}break \x00 <s> | # a",
    "la la la la la la la la\nla la\n\nla la\n \n ",
    "x" * 100_000,
    "12345 !!! ...",
]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_summary_df(spark, enumerate(texts), "doc_id long, text string")


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every nullable column, empty and very long texts, ties and duplicate rows."""
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    duplicate_text = generate_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:150_000],
        duplicate_text,
        duplicate_text,
        f"{duplicate_text} more",
        f"{generate_text(rng, 60)} {benchmark_text}",
    ]
    texts += [generate_text(rng, 70) for _ in range(20)]
    docs = [
        (doc_id, text, rng.choice(["aa", "bb", None]), None, len(text or ""))
        for doc_id, text in enumerate(texts, -3)
    ]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://A.Example.NET/en/1?q#f",
        "x://net",
        "x://org/fr/",
        "x://net/\n",
    ]
    htmls = [
        None,
        "",
        "<p>a &amp; b",
        "<div>" * 2000 + "deep",
        f"<article><p>{LONG_TEXT[:150_000]}",
        "<![x",
        "<",
    ]
    return {
        "documents": docs,
        "labels": [
            (row[0], rng.choice([0, 1, 1, None]), rng.choice([0, 0, 0, 1, None]))
            for row in docs
        ],
        "benchmark": [
            (1, benchmark_text),
            (1, benchmark_text),
            (None, benchmark_text),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
        "pages": [
            (key, url, html)
            for key, (url, html) in enumerate(zip(urls, htmls, strict=True))
        ],
        "conversations": [
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, 1, "assistant", ""),
            (1, None, None, "late"),
            (2, 5, "assistant", LONG_TEXT[:150_000]),
        ],
    }


def write_corpus(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
