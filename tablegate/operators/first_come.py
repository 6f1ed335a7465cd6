"""First-write-wins conflict resolution over multiple unique columns. Equivalent to inserting rows one at
a time and skipping any that duplicates a unique value of an earlier *inserted* row.

A skipped row causes no conflicts, so a row's outcome can depend on an arbitrarily long chain of earlier rows.
Most rows are resolved by aggregation. The rest are grouped into connected components and ranked once.
Components are independent, and each is scanned in order, one bounded chunk per task and iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup, filter_by_key_ranges, exclude_matching
from tablegate.core.ordered import ordered_groups
from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import union_all
from tablegate.operators.components import connected_components
from tablegate.operators.upsert import VERSION_COLUMNS, filter_loadable_rows
from tablegate.sources.warehouse import Warehouse
from tablegate.spec import Table

# Maximum number of rows per component whose values a task holds in memory.
ROWS_PER_TASK = 500_000


def insert_skipping_conflicts(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Append and return the loadable rows that have no conflict on the key or any other unique column.

    Rows are processed in order of ``batch_id``, then ``changed_at``, then the key and the tie-break columns.
    """
    order_by = ["batch_id", "changed_at", table.key, *table.tie_break]
    with ScratchSpace(
        warehouse.spark, "first-come"
    ) as scratch, warehouse.transaction() as transaction:
        stored = transaction.read(table.name)
        existing = {
            column: filter_by_key_ranges(stored, df, column)
            for column in table.unique_columns
        }
        candidates = exclude_matching(
            filter_loadable_rows(df, table, transaction), existing
        )
        accepted = resolve_conflicts_in_order(
            candidates, table.unique_columns, order_by, scratch
        )
        return transaction.append(table.name, accepted, notes=VERSION_COLUMNS)


def resolve_conflicts_in_order(
    df: DataFrame,
    unique_columns: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchSpace,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the rows accepted when inserted in ascending ``order_by`` order, materialised in ``scratch``.

    ``unique_columns`` must be non-null. Nulls in ``order_by`` sort first, and the remaining columns break ties.
    """
    order_by = list(dict.fromkeys([*order_by, *df.columns]))
    pending = scratch.save(_get_earliest_per_key(df, unique_columns, order_by))
    accepted_dfs = []

    def accept_rows(accepted: DataFrame) -> DataFrame:
        """Record the accepted rows and return the pending rows that do not conflict with them."""
        accepted = scratch.save(accepted.select(*df.columns))
        accepted_dfs.append(accepted)
        return scratch.save(
            exclude_matching(pending, dict.fromkeys(unique_columns, accepted))
        )

    pending = accept_rows(_get_first_occurrences(pending, unique_columns, order_by))
    if not pending.isEmpty():
        pending = scratch.save(
            _with_row_numbers(
                _with_component_ids(pending, unique_columns, scratch), order_by, scratch
            )
        )
        (max_component_size,) = pending.agg(F.max("_place")).first()
        for chunk_end in range(task_rows, max_component_size + task_rows, task_rows):
            pending = accept_rows(
                _resolve_sequentially(
                    pending.where(F.col("_place") <= chunk_end), unique_columns
                )
            )
    return union_all(accepted_dfs)


def _get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("_earliest"))
        .select("_earliest.*")
    )


def _get_first_occurrences(
    df: DataFrame, unique_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that are the first occurrence of their value in every unique column."""
    earliest_per_column = [
        _get_earliest_per_key(df, [column], order_by) for column in unique_columns
    ]
    return reduce(
        lambda left, right: left.join(right, list(unique_columns), "left_semi"),
        earliest_per_column,
    )


def _with_component_ids(
    df: DataFrame, unique_columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``_chain``, the component ID of rows linked by shared values. A hash collision only merges components."""
    first_hash, *other_hashes = [
        F.xxhash64(F.lit(column), column) for column in unique_columns
    ]
    edges = df.select(
        first_hash.alias("a"), F.explode(F.array(*other_hashes)).alias("b")
    )
    components = connected_components(edges, scratch).toDF("_node", "_chain")
    labelled = lookup(df.withColumn("_node", first_hash), components, "_node")
    return labelled.withColumn("_chain", F.coalesce("_chain", "_node")).drop("_node")


def _with_row_numbers(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``_place``, the 1-based row number within each component."""
    ranked = scratch.save(
        df.orderBy(*order_by).withColumn("_rank", F.monotonically_increasing_id())
    )
    return (
        ordered_groups(ranked, ["_chain"], [F.col("_rank")])
        .with_row_number("_place")
        .rows.drop("_rank")
    )


def _resolve_sequentially(df: DataFrame, unique_columns: Sequence[str]) -> DataFrame:
    """Scan each ``_chain`` in order, keeping the rows that do not conflict with an earlier accepted row."""

    def drop_conflicting_rows(batches):
        current_component, used_values = None, set()
        for batch in batches:
            keep_mask = []
            for component, *values in zip(
                *[batch[name].to_pylist() for name in ("_chain", *unique_columns)]
            ):
                if component != current_component:
                    current_component, used_values = component, set()
                keep_mask.append(used_values.isdisjoint(enumerate(values)))
                if keep_mask[-1]:
                    used_values.update(enumerate(values))
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    sorted_df = df.repartition("_chain").sortWithinPartitions("_chain", "_place")
    return sorted_df.mapInArrow(drop_conflicting_rows, df.schema)
