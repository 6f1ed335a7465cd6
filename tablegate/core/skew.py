"""Hot key detection and salting for skewed data.

Sampling affects only how rows are *partitioned*; it never changes results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablegate.core.session import get_shuffle_partitions

SALT = "_salt"

SAMPLE_FRACTION_SETTING = "spark.tablegate.hotKeys.sampleFraction"
MIN_ROWS_SETTING = "spark.tablegate.hotKeys.minRows"

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Salt buckets are hash-partitioned, so each must be much smaller than a partition to keep tasks balanced.
SALT_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, with their estimated total row count in ``rows``.

    ``pieces`` maps the hash of each hot key to its number of salt buckets.
    """

    columns: Sequence[str]
    pieces: Mapping[int, int]
    rows: int

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(list(self.pieces))

    @property
    def piece_count(self) -> Column:
        """The number of salt buckets for a row's key, or 1 if the key is not hot."""
        num_salts_by_hash = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.when(
            self.is_hot, num_salts_by_hash[F.xxhash64(*self.columns)]
        ).otherwise(1)


def draw_sample(df: DataFrame) -> DataFrame:
    return df.sample(_sample_fraction(df.sparkSession), seed=1)


def _sample_fraction(spark: SparkSession) -> float:
    return float(spark.conf.get(SAMPLE_FRACTION_SETTING, "0.01"))


def find_hot_keys(sample_df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """For each list of key columns, find values that fill at least half a partition in a :func:`draw_sample` result."""
    spark = sample_df.sparkSession
    fraction = _sample_fraction(spark)
    num_tasks = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, "2000"))

    hashes = F.posexplode(F.array(*[F.xxhash64(*columns) for columns in keys])).alias(
        "key", "hash"
    )
    # The grand total has a null key and the highest count, so it sorts first.
    counts_df = (
        sample_df.select(hashes)
        .groupingSets([["key", "hash"], []], "key", "hash")
        .count()
    )
    top_counts = counts_df.orderBy(F.desc("count"), "key").take(
        len(keys) * min(2 * num_tasks, MAX_HOT_KEYS) + 1
    )
    rows_per_task = top_counts[0]["count"] / len(keys) / num_tasks if top_counts else 0
    threshold = max(min_rows * fraction, rows_per_task / 2)

    def build_hot_keys(index: int) -> HotKeys:
        hot_counts = {
            key_hash: count
            for key, key_hash, count in top_counts
            if key == index and count >= threshold
        }
        num_salts = {
            key_hash: math.ceil(SALT_BUCKETS_PER_TASK * count / rows_per_task)
            for key_hash, count in hot_counts.items()
        }
        return HotKeys(
            keys[index], num_salts, round(sum(hot_counts.values()) / fraction)
        )

    return [build_hot_keys(index) for index in range(len(keys))]


def with_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    """Add a salt in ``[0, num_salts)`` that is deterministic across task retries, regardless of row order.

    The hash includes the partition id, so that even identical rows are distributed.
    """
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return df.withColumn(
        SALT, F.pmod(F.hash(F.spark_partition_id(), *integer_cols), num_salts)
    )


def explode_salts(df: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row for every salt in ``[0, num_salts)``, to join with rows salted by :func:`with_salt`."""
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
