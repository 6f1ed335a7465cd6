"""Mergeable sketches that approximate queries whose exact result would require a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, Window
from pyspark.sql import functions as F

from tablegate.core import files
from tablegate.core.scratch import keep
from tablegate.core.session import get_shuffle_partitions
from tablegate.functions.numbers import zero_if_null

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
HLL_PRECISION = 14

# Five keys per 64-bit word, at six bits per key, give a false positive rate of about 0.8%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 6

# Number of groups that per-task percentile sketches are merged into. Each group emits evenly spaced quantiles.
SKETCH_GROUPS = 128

# Decimals of up to 15 significant digits round-trip through a double.
DOUBLE_DIGITS = 15


def approx_distinct(column: str) -> Column:
    """Estimate the distinct count with an HLL sketch, which starts small unlike a fixed register array."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION))


def sketch_per_period(df: DataFrame, period_column: str, column: str) -> DataFrame:
    """Return a column's ``value_count`` and a mergeable ``sketch`` of its distinct values for each period."""
    partial_df = _group_for_partial_merge(df, period_column).agg(
        F.count(column).alias("value_count"),
        F.hll_sketch_agg(column, HLL_PRECISION).alias("sketch"),
    )
    return partial_df.groupBy(period_column).agg(
        F.sum("value_count").alias("value_count"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )


def _group_for_partial_merge(df: DataFrame, key: str) -> GroupedData:
    """Group by a salted key for a two-stage merge, so that no single task receives every file's sketch."""
    salt = F.spark_partition_id() % math.isqrt(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("_group", salt).groupBy(key, "_group")


def running_distinct(sketches_df: DataFrame, period_column: str) -> DataFrame:
    """Add ``approx_distinct`` and ``approx_distinct_so_far``, given one ``sketch`` row per period.

    The unpartitioned window covers only these aggregated rows. A null sketch is treated as empty.
    """
    running_window = Window.orderBy(period_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketch_columns = {
        "approx_distinct": F.col("sketch"),
        "approx_distinct_so_far": F.hll_union_agg("sketch", True).over(running_window),
    }
    return sketches_df.withColumns(
        {
            name: zero_if_null(F.hll_sketch_estimate(sketch))
            for name, sketch in sketch_columns.items()
        }
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values that make up at least ``min_support`` of a column's non-null rows, in a single pass.

    Returns ``column_name``, ``key_value``, ``approx_rows`` and the exact ``total_rows``. The frequency error
    is less than ``min_support / 4``, so values with a frequency below ``min_support / 2`` are never returned.
    """
    max_items_tracked = math.ceil(12 / min_support)
    values_df = (
        df.select(*columns).unpivot([], list(columns), "column_name", "value").dropna()
    )
    partial_df = _group_for_partial_merge(values_df, "column_name").agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS state"),
        F.count("*").alias("n"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(state, {max_items_tracked}), {math.ceil(2 / min_support)})"
    return (
        partial_df.groupBy("column_name")
        .agg(F.expr(top_k_sql).alias("top"), F.sum("n").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .where(F.col("approx_rows") >= 0.75 * min_support * F.col("total_rows"))
    )


def approx_percentiles(
    df: DataFrame, percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Estimate percentiles of a DataFrame's only decimal column, with a rank error of at most ``1 / accuracy``.

    Returns ``percentile``, the exact ``value_count`` and ``approx_value``, which is always an input value.
    """
    df = df.toDF("value").dropna()
    decimal_type = df.schema["value"].dataType
    probabilities = F.expr(
        f"array({', '.join(f'{(step + 0.5) / accuracy}D' for step in range(accuracy))})"
    )
    double_value = F.col("value").cast("double")
    quantiles = F.percentile_approx(double_value, probabilities, 2 * accuracy).alias(
        "points"
    )
    grouped = df.withColumn("group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "group"
    )
    sketches_df = grouped.agg(quantiles, F.count("*").alias("size"))
    # These unpartitioned windows cover a bounded number of quantiles, each weighted by its group's size.
    ranked_df = sketches_df.select(F.explode("points").alias("rough"), "size").select(
        "rough",
        F.sum("size").over(Window.orderBy("rough")).alias("rank"),
        F.expr("sum(size) OVER () AS total"),
    )
    exploded_df = ranked_df.withColumn(
        "percentile", F.explode(F.lit(list(percentiles)))
    )
    aggs = [
        F.min("rough").alias("rough"),
        F.expr(f"max(total) DIV {accuracy:d} AS value_count"),
    ]
    result_df = keep(
        exploded_df.where("100 * rank >= percentile * total")
        .groupBy("percentile")
        .agg(*aggs),
        "ranks",
    )
    if result_df.where(
        F.abs("rough") >= 10.0 ** (DOUBLE_DIGITS - decimal_type.scale)
    ).isEmpty():
        result_df = result_df.withColumn("value", F.col("rough").cast(decimal_type))
    else:
        # The sketch stores doubles, which lose precision at this magnitude. Join back to get the exact values.
        matched_df = df.join(F.broadcast(result_df), double_value == F.col("rough"))
        result_df = matched_df.groupBy("percentile", "value_count").agg(
            F.min("value").alias("value")
        )
    return result_df.select(
        "percentile", "value_count", F.col("value").alias("approx_value")
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter of keys, stored as a table of 64-bit words.

    All bits of a key are in one word, so probing is a regular join on the word index. The filter
    never has to fit in one machine's memory, and Spark broadcasts it only when it is small.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, keys_df: DataFrame, column: str, path: str) -> KeyBloomFilter:
        """Build a filter from the keys and write it to a new ``path``, using under two bytes per key."""
        word_count = keys_df.count() // KEYS_PER_WORD + 1
        words_df = keys_df.groupBy(_word_index(column, word_count)).agg(
            F.bit_or(_bit_mask(column)).alias("_bits")
        )
        # Parquet v2 delta-encodes integers, so the sorted word indexes take little space.
        writer = words_df.sortWithinPartitions("_word").write.option(
            "parquet.writer.version", "v2"
        )
        writer.parquet(f"{path}/words")
        files.atomic_write_text(
            keys_df.sparkSession, f"{path}/word_count", str(word_count)
        )
        return cls.open(keys_df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyBloomFilter:
        word_count = int(files.read_text(spark, f"{path}/word_count"))
        return cls(
            spark.read.schema("_word long, _bits long").parquet(f"{path}/words"),
            word_count,
        )

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Return each distinct non-null key with a ``maybe_stored`` flag, which has no false negatives.

        The column must have the same type as the keys used to build the filter.
        """
        keys_df = (
            df.select(column)
            .dropna()
            .distinct()
            .select(column, _word_index(column, self.word_count))
        )
        has_all_bits = zero_if_null("_bits").bitwiseAND(_bit_mask(column)) == _bit_mask(
            column
        )
        return keys_df.join(self.words, "_word", "left").select(
            column, has_all_bits.alias("maybe_stored")
        )


def _word_index(column: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(word_count)).alias("_word")


def _bit_mask(column: str) -> Column:
    """Build a key's bitmask, using six-bit slices of a second hash as the bit positions."""
    key_hash = F.xxhash64(F.lit(1), column)
    positions = [
        F.shiftright(key_hash, 6 * index).bitwiseAND(63)
        for index in range(BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
