"""Bitmap sets of integer keys, with one 64-bit word per *block* of 64 consecutive keys.

The bitmaps are exact for any keys. Sequential keys share blocks, so they need up to 64 times fewer rows
to shuffle or broadcast. Sparse keys need one row each, the same as without bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def block_index(key: Column) -> Column:
    return F.shiftright(key.cast("long"), 6)


def estimate_blocks(key: Column, *group_cols: str) -> Column:
    """Return an aggregate that estimates the number of distinct (``group_cols``, block) combinations."""
    return F.approx_count_distinct(F.xxhash64(*group_cols, block_index(key)))


def key_bitmask(key: Column) -> Column:
    """Return a block bitmap with only this key's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )


def has_key(bitmap: Column, key: Column) -> Column:
    """Check whether the key's bit is set in the bitmap of its block."""
    return bitmap.bitwiseAND(key_bitmask(key)) != 0


def may_have_duplicates(df: DataFrame, column: str) -> bool:
    """Return False only if all non-null values are unique. Non-integer values are compared by hash."""
    key = F.col(column)
    non_null = df.where(key.isNotNull())
    if is_integer(df, column):
        grouped = non_null.groupBy(block_index(key))
        num_distinct = F.bit_count(F.bit_or(key_bitmask(key)))
    else:
        # Partial aggregation before the shuffle gains nothing when values are mostly unique.
        grouped = (
            non_null.select(F.xxhash64(key).alias(column)).repartition(key).groupBy(key)
        )
        num_distinct = F.lit(1)
    return (
        grouped.agg((F.count("*") > num_distinct).alias("_repeats"))
        .where("_repeats")
        .count()
        > 0
    )
