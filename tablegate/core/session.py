"""Utilities for working with the caller's Spark session."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# A row of a few integers takes about ten bytes in a file or a shuffle, but over a hundred once it is hashed or
# sorted. Spark's limits use the serialized size, so the defaults give a task many millions of such rows.
INPUT_BYTES_PER_TASK = 4 << 20
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}

# Size of a key-value entry in a hash table: three 8-byte words for the row and two for its slot.
KEYED_ROW_BYTES = 40


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all to finish."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for the Spark config keys that the caller has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the size of the source files, with the default parallelism as the minimum."""
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    num_tasks = (
        get_shuffle_partitions(spark)
        if max(sizes) >= unknown_size
        else math.ceil(sum(sizes) / INPUT_BYTES_PER_TASK)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes for a DataFrame of narrow rows, regardless of its row count.

    Applies to actions run inside the ``with`` block. Settings that already give smaller partitions are kept.
    """
    spark = df.sparkSession
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        key: min(limit, as_bytes(spark.conf.get(key, str(limit))))
        for key, limit in SMALL_TASK_BYTES.items()
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), estimate_task_count(df)
    )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_small(df: DataFrame, num_tasks: int = 1) -> bool:
    """Check whether the optimizer's estimated size per task is within the broadcast threshold."""
    return estimated_size(df) <= _broadcast_limit(df.sparkSession) * num_tasks


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a materialized table, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def max_broadcast_rows(spark: SparkSession, row_bytes: int = KEYED_ROW_BYTES) -> int:
    """Return how many key-value rows fit the broadcast threshold in memory. They can be far smaller on disk."""
    return _broadcast_limit(spark) // row_bytes


def _broadcast_limit(spark: SparkSession) -> int:
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of a job's summary metrics without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
