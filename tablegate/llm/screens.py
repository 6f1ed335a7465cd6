"""A bitmap prefilter that avoids shuffling all texts when only a few join to a table too large to broadcast."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.columns import temp_column_name

# Size limit of the broadcast bitmap, in 64-bit words. Saturation only sends more rows to the downstream exact join.
MAX_WORDS = 2_000_000
KEYS_PER_WORD = 2


class PrefilterResult(NamedTuple):
    """Rows whose join key may have a match (``suspects``) and rows whose key definitely has none (``others``)."""

    suspects: DataFrame
    others: DataFrame


def screen(df: DataFrame, lookup_df: DataFrame, join_key: str) -> PrefilterResult:
    """Split ``df`` without shuffling it, using a bitmap of hashed ``lookup_df`` keys (about 3% false positives)."""
    word_index = F.pmod(
        F.xxhash64(join_key),
        F.lit(min(lookup_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)),
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(join_key), F.lit(64))
    )
    keys = lookup_df.select(F.col(join_key).cast(df.schema[join_key].dataType))
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    is_set = (word_index == F.col(index_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return PrefilterResult(
        df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
    )
