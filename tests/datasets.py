"""Small test datasets. All names, emails and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate import Table
from tablegate.core.session import create_summary_df
from tablegate.plans.dataset import SCHEMAS
from tablegate.shop.tables import TABLES

SMALL_SHOP = {
    "users": [(1, "Ann", "ann@shop.test"), (2, "Bo", "bo@shop.test")],
    "products": [(10, "Pen", 2.0), (20, "Ink", 7.25)],
    "orders": [(100, 1, 10, 3), (200, 2, 20, 1)],
}

SMALL_FEED_LINES = {
    "users": [
        "1,Ann,ann@shop.test",
        "2, Zoë 😀,ANN@shop.test",
        "3,Cy,cy@shop",
        "4,,di@shop.test",
    ],
    "products": ["10,Pen,1.005", '20,"Ink, blue",15.5', "30,Air,0"],
    "orders": ["1,1,10,3", "2,1,20,1", "3,3,10,1", "4,1,30,1", "5,1,10,0", "6,1,10,"],
}

# The hours after this timestamp include New York's daylight saving time gap.
START_TIME = datetime(2024, 3, 10)

IDS = [-(2**63), -1, 0, *range(1, 22), 2**31, 2**53 + 1, 2**63 - 1]
NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "",
    " ",
    "Zoë",
    "Жан",
    "～",
    "😀",
    "😀" * 255,
    "x" * 256,
    'a,"b\n',
]
EMAILS = [
    *[f"{local_part}@shop.test" for local_part in "abcdefghijklmnop"],
    *[
        "A@SHOP.TEST",
        "É@É.test",
        "é@é.test",
        "a@b.c\n",
        "a@b.c ",
        "a@...",
        "a@" + "b" * 254 + ".c",
    ],
    *["", "plain", "a@b", "a@@b.c", " a@b.c", "a@b.c\t"],
]
PRICES = [
    *[1.0, 1.004, 1.005, 1.01, 2.675, 19.99, 19.99, 250.0, 250.0, 0.005, 9999999999.99],
    *[
        0.004,
        0.0,
        -0.0,
        -0.004,
        -3.5,
        -1e300,
        9999999999.995,
        1e300,
        math.inf,
        -math.inf,
        math.nan,
    ],
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 5, 40, 2**31 - 1, 2**31, 0, -1, -(2**31) - 1]

MALFORMED_USER_LINES = [
    *[
        "",
        " \t ",
        ",,",
        "id,name,email",
        "junk",
        "#50,Hash,hash@shop.test",
        "51,Short",
        '52,"",a@b.c',
    ],
    *[
        "53.0,Float,f@shop.test",
        " 54,Padded,p@shop.test",
        "9223372036854775808,Big,big@shop.test",
    ],
    *[
        "55,Bad,bad@shop",
        "55,Bad,bad@shop",
        "101,Again,no email",
        '+56,"Lee, Ann",lee@shop.test,,',
    ],
    *[
        '057,"A \\"B\\"",ab@shop.test',
        '58,"A ""B""",abb@shop.test',
        "59, ,LEE@shop.test,extra",
    ],
    f"60,{'😀' * 255},emoji@shop.test",
]
MALFORMED_PRODUCT_LINES = [
    *[
        "50,NaN,NaN",
        "51,Dollar,$4.50",
        '52,Quoted,"4,50"',
        "53,Split,4,50",
        "54,Padded, 2.5 ",
    ],
    *[
        "55,Free,0",
        "56,Exponent,1.005e0",
        "57,Java,4f",
        "58,Word,Infinity",
        "59,Low,-Inf",
        "60,Dot,.5",
    ],
    *["61,Top,9999999999.99", "62,Empty,", '"63","Quoted","7."'],
]
MALFORMED_ORDER_LINES = [
    *[
        "1,101,101",
        "2,101,101,",
        "3,101,101,2.0",
        "4,101,101,2147483648",
        "5,101,61,2147483647",
    ],
    *[
        "6,101,101,0",
        "6,101,101,0",
        "6,101,101,1,,",
        '"7","+101","0101","3"',
        "8,55,101,1",
        "9,55,55,2",
    ],
    *[
        "10,999,55,3",
        "11,101,50,4",
        "12,101,999,5",
        "13,51,101,-1",
        "-- page break --",
        "   ",
    ],
]


def create_table_df(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with a table's columns, using their staging types."""
    return staged(spark, 0, **{table.name: rows})[table.name].select(table.columns)


def create_table_dfs(
    spark: SparkSession, **rows: Sequence[tuple]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each shop table. Omitted tables are empty."""
    return {
        name: df.drop("batch_id", "changed_at")
        for name, df in staged(spark, 0, **rows).items()
    }


def staged(
    spark: SparkSession, batch_id: int, **rows: Sequence[tuple]
) -> dict[str, DataFrame]:
    """Like :func:`create_table_dfs`, but return the rows as a single staged batch."""
    return {
        name: create_summary_df(
            spark,
            [(*row, batch_id, START_TIME) for row in rows.get(name, [])],
            SCHEMAS[f"staged_{name}"],
        )
        for name in (table.name for table in TABLES)
    }


def write_csv_feeds(output_dir: Path) -> dict[str, str]:
    """Write ``SMALL_FEED_LINES`` as three CSV files and return their paths."""
    paths = {table.name: str(output_dir / f"{table.name}.csv") for table in TABLES}
    for table in TABLES:
        lines = [",".join(table.columns), *SMALL_FEED_LINES[table.name]]
        Path(paths[table.name]).write_text("\n".join(lines), encoding="utf-8")
    return paths


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every shop table as Parquet. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def archive(
    file_name: str, lines: Sequence[str], first_line_no: int = 1
) -> list[tuple]:
    return [
        (file_name, line_no, line) for line_no, line in enumerate(lines, first_line_no)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Sample rows from a few edge-case values to produce many nulls, ties, duplicates and hot keys."""
    rng = random.Random(seed)

    def choose_skewed(values: Sequence):
        return values[0] if rng.random() < 0.35 else rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def generate_staged_rows(count: int, *samplers) -> list[tuple]:
        rows = [
            (
                *[maybe_null(sampler()) for sampler in samplers],
                rng.choice([1, 2, 3, 4, 99]),
                maybe_null(
                    START_TIME
                    + timedelta(minutes=rng.choice([0, 59, 60, 130, 150, 185, 2000]))
                ),
            )
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 5)

    def make_sampler(values: Sequence):
        return lambda: rng.choice(values)

    user_ids = rng.sample(IDS, 12)
    product_ids = rng.sample(IDS, 12)
    storable_names = [name for name in NAMES if len(name) <= 255]
    emails = rng.sample([email for email in EMAILS if len(email) <= 255], len(user_ids))
    prices = ["0.01", "1.01", "19.99", "19.99", "250.00", "9999999999.99"]
    order_ids = [*IDS, *range(1000, 1250)]
    tables = {
        "load_batches": [
            (batch_id, START_TIME + timedelta(hours=24 + batch_id - 2))
            for batch_id in range(1, 12)
        ],
        "stored_users": [
            (key, rng.choice(storable_names), email)
            for key, email in zip(user_ids, emails)
        ],
        "stored_products": [
            (key, rng.choice(storable_names), Decimal(rng.choice(prices)))
            for key in product_ids
        ],
        "stored_orders": [
            (
                key,
                choose_skewed(user_ids[:9]),
                choose_skewed(product_ids[:10]),
                rng.choice(QUANTITIES[:8]),
            )
            for key in order_ids[len(IDS) - 3 :]
        ]
        + [(-(2**63), user_ids[1], product_ids[1], 2**31 - 1)],
        "staged_users": generate_staged_rows(
            120,
            lambda: choose_skewed(IDS[3:] + IDS),
            make_sampler(NAMES),
            make_sampler(EMAILS),
        ),
        "staged_products": generate_staged_rows(
            150,
            lambda: choose_skewed(product_ids + IDS),
            make_sampler(NAMES),
            make_sampler(PRICES),
        ),
        "staged_orders": generate_staged_rows(
            400,
            make_sampler([*IDS, *range(1200, 1400)]),
            lambda: choose_skewed(user_ids + IDS),
            lambda: choose_skewed(product_ids + IDS),
            make_sampler(QUANTITIES),
        ),
        "delete_requests": [
            (1, user_ids[2], None),
            (2, user_ids[2], product_ids[3]),
            (3, None, None),
            (4, 777, 777),
            (5, None, product_ids[11]),
        ],
        "order_edits": [
            (
                edit_id,
                choose_skewed(order_ids[20:80]),
                maybe_null(rng.choice([*user_ids, 777])),
                maybe_null(choose_skewed([*product_ids, 777])),
            )
            for edit_id in rng.sample(range(1000), 120)
        ],
    }
    tables["staged_orders"] += [
        (1500, user_ids[0], product_ids[0], 2, 1, START_TIME + timedelta(hours=1))
    ] * 200

    # Clean batches. Batch 6 duplicates an email from batch 5, batch 7 an order ID from the rejected batch 6,
    # batch 8 is empty, batch 9 duplicates a product from batch 7, and batch 10 has no valid rows.
    clean_batches = [
        (5, "v", 505, 5),
        (6, "v", 506, 6),
        (7, "w", 507, 6),
        (9, "x", 507, 9),
    ]
    for batch_id, email, product_id, order_offset in clean_batches:
        tables["staged_users"].append(
            (500 + batch_id, "New", f"{email}@new.test", batch_id, START_TIME)
        )
        tables["staged_products"].append(
            (product_id, "New", 2.675, batch_id, START_TIME)
        )
        tables["staged_orders"].append(
            (5000 + order_offset, 500 + batch_id, product_id, batch_id, batch_id, None)
        )
    tables["staged_orders"].append((5010, 505, 505, 1, 10, START_TIME))

    user_lines = [f"{key},User {key},user{key}@feed.test" for key in range(101, 110)]
    product_lines = [f"{key},Product {key},{key / 8}" for key in range(101, 110)]
    order_lines = [
        f"{key},{choose_skewed([*range(101, 108), 56, 57])},{choose_skewed([*range(101, 108), 53, 56])},2"
        for key in range(100, 160)
    ]
    for name, header, valid_lines, malformed_lines in [
        ("user_feed", "id,name,email", user_lines, MALFORMED_USER_LINES),
        ("product_feed", "id,name,price", product_lines, MALFORMED_PRODUCT_LINES),
        (
            "order_feed",
            "id,user_id,product_id,quantity",
            order_lines,
            MALFORMED_ORDER_LINES,
        ),
    ]:
        tables[name] = [
            *archive("plain.csv", [header, *valid_lines[3:]]),
            *archive(
                "a b/odd=name%.csv",
                [header.upper().replace(",", " , "), *malformed_lines],
            ),
            *archive("only_header.csv", [",".join(reversed(header.split(",")))]),
            *archive("blank_header.csv", ["", valid_lines[0]]),
            *archive("_no_first_line.csv", valid_lines[1:3], first_line_no=2),
        ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
