"""Window calculations over groups that may be too large for one task.

A window sorts each group in a single task. Here a hot group is range-partitioned into *buckets* along
its sort order. The window runs within each bucket, and a second window over one summary row per bucket
carries totals and last values across bucket boundaries. Other groups have one bucket and need no carry.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablegate.core import skew
from tablegate.core.joins import lookup
from tablegate.core.session import get_shuffle_partitions
from tablegate.functions.numbers import zero_if_null

POSITION = "_position"
BUCKET = "_piece"

# Split points are chosen from a sample of positions collected to the driver, at most about 330,000 rows.
MAX_BUCKETS = 16_384
SAMPLED_ROWS_PER_BUCKET = 20


@dataclass(frozen=True)
class _Scan:
    """A cumulative calculation (prefix scan) over an ordered group.

    ``accumulate`` is the window function, applied to both rows and bucket summaries.
    ``summarise`` aggregates a whole bucket. ``combine`` merges a row's result within its bucket with
    the value carried over from the preceding buckets.
    """

    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool
    backwards: bool = False

    def window(
        self, keys: Sequence[str], order_by: Sequence[Column], includes_own_row: bool
    ) -> WindowSpec:
        sort_cols = [column.desc() if self.backwards else column for column in order_by]
        window_spec = Window.partitionBy(*keys).orderBy(*sort_cols)
        return window_spec.rowsBetween(
            Window.unboundedPreceding, 0 if includes_own_row else -1
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Create instances with :func:`ordered_groups`.

    ``is_cut`` flags the rows of groups split into several buckets, and is None if there are none.
    ``spread`` is the number of salt values for a bucket, and is None if no bucket is salted.
    """

    pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    is_cut: Column | None = None
    spread: Column | None = None

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(BUCKET)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, pieces=self.pieces.where(condition))

    def with_running_sums(self, **exprs: Column) -> OrderedGroups:
        """Add the running sum of each expression within the group, including the current row."""
        sum_scan = _Scan(
            F.sum,
            F.sum,
            lambda local_sum, carry: local_sum + zero_if_null(carry),
            includes_own_row=True,
        )
        return self._run(sum_scan, exprs)

    def with_row_number(self, name: str) -> OrderedGroups:
        return self.with_running_sums(**{name: F.lit(1)})

    def with_previous(self, **exprs: Column) -> OrderedGroups:
        """Add the last non-null value of each expression before the current row."""
        return self._run(self._nearest(backwards=False), exprs)

    def with_next(self, **exprs: Column) -> OrderedGroups:
        """Add the first non-null value of each expression after the current row."""
        return self._run(self._nearest(backwards=True), exprs)

    def _nearest(self, backwards: bool) -> _Scan:
        boundary_agg = F.min_by if backwards else F.max_by
        return _Scan(
            accumulate=lambda expr: F.last(expr, ignorenulls=True),
            summarise=lambda expr: boundary_agg(
                expr, F.when(expr.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
            includes_own_row=False,
            backwards=backwards,
        )

    def _run(self, scan: _Scan, exprs: Mapping[str, Column]) -> OrderedGroups:
        df = self.pieces
        partition_cols = [*self.keys, BUCKET]
        if self.spread is not None:
            df = skew.with_salt(df, self.spread)
            partition_cols = [*partition_cols, skew.SALT]
        bucket_window = scan.window(partition_cols, self.order, scan.includes_own_row)
        df = df.withColumns(
            {
                name: scan.accumulate(expr).over(bucket_window)
                for name, expr in exprs.items()
            }
        )
        if self.is_cut is None:
            return replace(self, pieces=df)

        result_cols = [
            scan.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name in exprs
        ]
        joined_df = df.join(self._carries(scan, exprs), partition_cols, "left")
        return replace(
            self, pieces=joined_df.select(*self.pieces.columns, *result_cols)
        )

    def _carries(self, scan: _Scan, exprs: Mapping[str, Column]) -> DataFrame:
        """Return, for each bucket of a split group, a ``_carried`` struct aggregating the preceding buckets."""
        summary_df = (
            self.pieces.where(self.is_cut)
            .groupBy(*self.keys, BUCKET)
            .agg(*[scan.summarise(expr).alias(name) for name, expr in exprs.items()])
        )
        # This window processes one row per bucket, regardless of the group's size.
        summary_window = scan.window(self.keys, [F.col(BUCKET)], includes_own_row=False)
        carry = F.struct(
            *[
                scan.accumulate(F.col(name)).over(summary_window).alias(name)
                for name in exprs
            ]
        )
        carry_df = summary_df.select(*self.keys, BUCKET, carry.alias("_carried"))
        return (
            carry_df
            if self.spread is None
            else skew.explode_salts(carry_df, self.spread)
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    position: Column | None = None,
    passive: Column | None = None,
) -> OrderedGroups:
    """Group ``df`` by the non-null ``keys`` and order each group by ``order_by``, ascending.

    With no keys, all rows form one group. ``df`` is scanned several times, so materialize it if it is expensive.

    Groups are split on ``position``, a non-null number that must be non-decreasing in the sort order and
    defaults to the first sort column. Rows with equal positions go to the same task, except for
    ``passive`` rows: these only receive values and sort last among ties, so they can be salted.
    """
    if keys:
        (hot_keys,) = skew.find_hot_keys(skew.draw_sample(df), keys)
        is_split = hot_keys.is_hot
        num_rows = hot_keys.rows
        num_buckets = sum(hot_keys.pieces.values())
    else:
        is_split = F.lit(True)
        num_rows = df.count()
        num_buckets = skew.SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            df.sparkSession
        )
    position_df = df.withColumn(
        POSITION, (order_by[0] if position is None else position).cast("double")
    )
    split_points = (
        _sample_split_points(
            position_df.where(is_split), num_rows, min(num_buckets, MAX_BUCKETS)
        )
        if num_rows
        else Counter()
    )
    if not split_points:
        return OrderedGroups(df.withColumn(BUCKET, F.lit(0)), keys, order_by)

    # Bucketizer includes the lower bound. Splitting just above each point makes it an inclusive upper bound.
    splits = [
        -math.inf,
        *[math.nextafter(point, math.inf) for point in split_points],
        math.inf,
    ]
    range_df = Bucketizer(
        splits=splits, inputCol=POSITION, outputCol="_range"
    ).transform(position_df)

    # Ranges get even bucket ids. Passive rows at a range's hot upper bound go to the next (odd) bucket.
    bucket_id = 2 * F.col("_range").cast("int")
    num_salts = None
    hot_positions = {point: count for point, count in split_points.items() if count > 1}
    if passive is not None and hot_positions:
        bucket_id += (passive & F.col(POSITION).isin(list(hot_positions))).cast("int")
        num_salts = F.when(
            F.col(BUCKET) % 2 == 1, max(hot_positions.values())
        ).otherwise(1)
    bucketed_df = range_df.select(
        *df.columns, F.when(is_split, bucket_id).otherwise(0).alias(BUCKET)
    )
    return OrderedGroups(bucketed_df, keys, order_by, is_split, num_salts)


def _sample_split_points(
    df: DataFrame, num_rows: int, num_buckets: int
) -> Counter[float]:
    """Use a bounded sample to pick ascending split points that divide about ``num_rows`` rows into equal buckets.

    A position whose rows span several buckets is counted once per bucket.
    """
    sample_size = SAMPLED_ROWS_PER_BUCKET * num_buckets
    sample_df = df.select(POSITION).sample(min(1.0, sample_size / num_rows), seed=2)
    positions = sorted(position for (position,) in sample_df.collect())
    step = max(len(positions) // num_buckets, 1)
    return Counter(positions[step::step])


def values_at_ranks(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Compute exact quantiles, returning each group's ``size`` and its value at each named rank.

    ``counts_df`` has one row per group and ``value_col`` value, with its frequency in ``count``. Each rank
    is a SQL expression over ``size`` and is 1-based, in ascending order of value.
    """
    groups = ordered_groups(
        counts_df.select(*keys, value_col, "count"), keys, [F.col(value_col)]
    )
    ranked_df = groups.with_running_sums(_last_rank=F.col("count")).rows
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("size"))
    quantile_exprs = [
        F.min(F.when(F.col("_last_rank") >= F.expr(rank), F.col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        lookup(ranked_df, sizes_df, keys, "inner", keys_from=counts_df)
        .groupBy(*keys, "size")
        .agg(*quantile_exprs)
    )
