"""Many-to-one joins that handle large inputs on either side and skewed join keys.

The join strategy depends on the size of each side:

* Small lookup tables are left to Spark's automatic broadcast.
* With a small input and a large lookup table, as in a micro-batch, the input's keys are broadcast to
  prefilter the lookup table, so that the large table is not shuffled.
* With both sides large, hot keys are salted across many tasks, and only their lookup rows are
  replicated. Adaptive query execution splits a skewed join only if both sides come directly from a
  shuffle, and most lookup tables here are aggregates, such as the distinct valid ids of a feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablegate.core.scratch import keep
from tablegate.core.session import is_small, max_broadcast_rows
from tablegate.core.skew import (
    SALT,
    HotKeys,
    draw_sample,
    find_hot_keys,
    explode_salts,
    with_salt,
)
from tablegate.functions.logic import any_of


@dataclass(frozen=True, eq=False)
class LookupTable:
    """The lookup side of a many-to-one join, with at most one row per value of the join key ``on``.

    ``is_large`` marks the table as too large to broadcast, regardless of Spark's size estimate.
    """

    rows: DataFrame
    on: str | Sequence[str]
    how: str = "left"
    is_large: bool = False

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-one join of ``rows`` to the lookup table ``parents``. See :func:`lookup_all`."""
    return lookup_all(rows, [LookupTable(parents, on, how)], keys_from)


def lookup_all(
    rows: DataFrame,
    parents: Iterable[LookupTable],
    keys_from: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each lookup table in ``parents``, in order.

    If any table is too large to broadcast, the join keys of ``rows`` are scanned an extra time. If that
    is expensive, pass the DataFrame that ``rows`` was filtered or aggregated from as ``keys_from``, or
    a ``sample`` drawn before the expensive step.
    """
    parents = [_align_key_types(rows, table) for table in parents]
    source_df = rows if keys_from is None else keys_from
    large_tables = [
        table for table in parents if table.is_large or not is_small(table.rows)
    ]
    hot_keys: dict[LookupTable, HotKeys] = {}
    if large_tables and not is_small(source_df):
        sample = draw_sample(source_df) if sample is None else sample
        hot_keys = dict(
            zip(
                large_tables,
                find_hot_keys(sample, *[table.keys for table in large_tables]),
                strict=True,
            )
        )

    for table in parents:
        if table in hot_keys:
            rows = _shuffle_join(rows, table, hot_keys[table])
        elif table in large_tables and table.how != "inner":
            prefiltered_df = table.rows.join(
                source_df.select(*table.keys), table.keys, "left_semi"
            )
            rows = rows.join(prefiltered_df, table.keys, table.how)
        else:
            rows = rows.join(table.rows, table.keys, table.how)
    return rows


def shuffled_lookup(
    rows: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup` without broadcasting either side. Intended for exploded DataFrames.

    Spark estimates their size from the source files, regardless of how many rows the explode produces.
    """
    table = _align_key_types(rows, LookupTable(parents, on, how, is_large=True))
    (hot_keys,) = find_hot_keys(draw_sample(rows), table.keys)
    return _shuffle_join(rows, table, hot_keys)


def lookup_popular_first(rows: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Run a left :func:`lookup` that shuffles only rare keys. Intended for narrow lookup tables and materialized input.

    Lookup rows for the most frequent sampled keys are broadcast, up to the limit, so ``rows`` is scanned twice.
    """
    max_rows = max_broadcast_rows(rows.sparkSession)
    if not max_rows or is_small(parents) or is_small(rows):
        return lookup(rows, parents, on)
    repeated_keys = draw_sample(rows).groupBy(on).count().where("count > 1")
    top_keys = repeated_keys.orderBy(F.desc("count"), on).limit(max_rows)
    broadcast_df = F.broadcast(
        keep(parents.join(F.broadcast(top_keys), on, "left_semi"), "popular")
    )
    return rows.join(broadcast_df, on).unionByName(
        lookup(rows.join(broadcast_df, on, "left_anti"), parents, on)
    )


def _align_key_types(rows: DataFrame, table: LookupTable) -> LookupTable:
    """Cast the join keys to their types in ``rows``, since hot keys are matched by type-dependent hashes."""
    casts = {
        key: F.col(key).try_cast(rows.schema[key].dataType)
        for key in table.keys
        if table.rows.schema[key].dataType != rows.schema[key].dataType
    }
    return replace(table, rows=table.rows.withColumns(casts)) if casts else table


def _shuffle_join(rows: DataFrame, table: LookupTable, hot_keys: HotKeys) -> DataFrame:
    lookup_df, join_keys = table.rows, table.keys
    if hot_keys:
        num_salts = hot_keys.piece_count
        join_keys = [*join_keys, SALT]
        rows = with_salt(rows, num_salts)
        lookup_df = explode_salts(lookup_df, num_salts)
    return rows.join(
        lookup_df.hint("merge") if table.is_large else lookup_df, join_keys, table.how
    ).drop(SALT)


def flag_matches(rows: DataFrame, lookup_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``_found_<column>`` flag per entry, true if that lookup DataFrame contains the row's value.

    Duplicate lookup values do not fan out rows, and nulls never match.
    """
    flags = {column: f"_found_{column}" for column in lookup_dfs}
    lookup_tables = [
        LookupTable(
            lookup_dfs[column].select(column).distinct().withColumn(flag, F.lit(True)),
            column,
        )
        for column, flag in flags.items()
    ]
    flag_exprs = [F.col(flag).isNotNull().alias(flag) for flag in flags.values()]
    return lookup_all(rows, lookup_tables).select(*rows.columns, *flag_exprs)


def filter_matching(rows: DataFrame, lookup_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows where any of the given columns has a match in its lookup DataFrame."""
    has_match = any_of(F.col(f"_found_{column}") for column in lookup_dfs)
    return flag_matches(rows, lookup_dfs).where(has_match).select(*rows.columns)


def exclude_matching(rows: DataFrame, lookup_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Anti-join ``rows`` on each given column against that column's DataFrame of distinct values."""
    exclusions = [
        LookupTable(df.select(column), column, "left_anti")
        for column, df in lookup_dfs.items()
    ]
    return lookup_all(rows, exclusions).select(*rows.columns)


def filter_by_key_ranges(
    stored_df: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    """Filter a large table to the ranges that an integer column covers in ``rows``.

    Incoming ids are mostly recent, so Parquet statistics let the scan skip most of the table.
    There is one range per order of magnitude, at most twenty, as ids may come from several sequences.
    """
    if not isinstance(stored_df.schema[column].dataType, IntegralType) or is_small(
        stored_df
    ):
        return stored_df
    key_ranges = (
        rows.groupBy(F.floor(F.log10(column)))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return stored_df.where(
        any_of(
            F.col(column).between(F.lit(low), F.lit(high))
            for _, low, high in key_ranges
        )
    )


def prefilter_for_join(stored_df: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Drop rows of a large table that cannot match ``rows``, where possible without a shuffle.

    Use this before an outer join, where Spark cannot broadcast a small preserved side.
    """
    if is_small(stored_df):
        return stored_df
    in_range_df = filter_by_key_ranges(stored_df, rows, column)
    keys_df = rows.select(column)
    return (
        in_range_df.join(keys_df, column, "left_semi")
        if is_small(keys_df)
        else in_range_df
    )
