"""Foreign key operations: joining parents, nesting children and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import LookupTable, lookup_all, filter_matching
from tablegate.core.ordered import ordered_groups
from tablegate.core.session import run_concurrently
from tablegate.functions.numbers import zero_if_null
from tablegate.sources.warehouse import Warehouse
from tablegate.spec import ForeignKey, Table, sort_by_dependency


def attach_parents(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each parent's full row as the struct ``<label>_record``, or null if there is no match."""

    def build_parent_lookup(fk: ForeignKey) -> LookupTable:
        join_key = F.col(fk.parent.key).alias(fk.column)
        record = F.struct(*fk.parent.columns).alias(f"{fk.label}_record")
        return LookupTable(parents[fk.parent.name].select(join_key, record), fk.column)

    return lookup_all(df, map(build_parent_lookup, table.foreign_keys))


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    table: Table,
    fk: ForeignKey,
    page_size: int = 1000,
) -> DataFrame:
    """Nest each parent's ``children`` in key order, with one page per row to bound the row size.

    Adds ``page_no`` (1-based), ``child_count`` (across all pages) and ``children``. A parent without
    children has one empty page.
    """
    page_no = F.expr(f"CAST((_place - 1) DIV {page_size:d} + 1 AS INT)").alias(
        "page_no"
    )
    page = F.sort_array(
        F.collect_list(F.struct(table.key, *table.value_columns))
    ).alias("children")
    keyed_parents = parents.withColumn(fk.column, F.col(fk.parent.key))
    child_groups = ordered_groups(children, [fk.column], [F.col(table.key)])
    is_hot = F.lit(False) if child_groups.is_cut is None else child_groups.is_cut

    # The children of a non-hot key are counted, paginated and joined within a single shuffle partition.
    window = Window.partitionBy(fk.column).orderBy(table.key)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pages = (
        children.where(~is_hot)
        .withColumns(
            {
                "_place": F.row_number().over(window),
                "child_count": F.count("*").over(full_window),
            }
        )
        .groupBy(fk.column, "child_count", page_no)
        .agg(page)
    )
    nested = keyed_parents.where(~is_hot).join(pages.hint("merge"), fk.column, "left")

    if child_groups.is_cut is not None:
        counts = (
            children.where(is_hot)
            .groupBy(fk.column)
            .agg(F.count("*").alias("child_count"))
        )
        # Safe to broadcast: there are at most MAX_HOT_KEYS hot parents.
        hot_parents = F.broadcast(keyed_parents.where(is_hot).join(counts, fk.column))
        pages = (
            child_groups.where(is_hot)
            .with_row_number("_place")
            .rows.groupBy(fk.column, page_no)
            .agg(page)
        )
        nested = nested.unionByName(pages.join(hot_parents, fk.column))

    return nested.select(
        *parents.columns,
        F.coalesce("page_no", F.lit(1)).alias("page_no"),
        zero_if_null("child_count").alias("child_count"),
        F.coalesce("children", F.array()).alias("children"),
    )


def delete_cascading(
    warehouse: Warehouse, tables: Sequence[Table], keys: Mapping[str, DataFrame]
) -> None:
    """Delete the rows with the given keys (mapped by table name) and all their descendants in one commit.

    Null, duplicate and unknown keys are ignored, so the operation is idempotent.
    """
    parent_names = {fk.parent.name for table in tables for fk in table.foreign_keys}
    with warehouse.transaction() as transaction:
        deleted_keys: dict[str, DataFrame] = {}
        deletes = []
        for table in sort_by_dependency(tables):
            match_keys = {
                fk.column: deleted_keys[fk.parent.name].toDF(fk.column)
                for fk in table.foreign_keys
                if fk.parent.name in deleted_keys
            }
            has_deleted_parents = bool(match_keys)
            if table.name in keys:
                match_keys[table.key] = deleted_keys[table.name] = (
                    keys[table.name].select(table.key).distinct()
                )
            if has_deleted_parents and table.name in parent_names:
                deleted_keys[table.name] = filter_matching(
                    transaction.read(table.name), match_keys
                ).select(table.key)
            if match_keys:
                deletes.append(partial(transaction.delete, table.name, match_keys))
        run_concurrently(warehouse.spark, deletes)
