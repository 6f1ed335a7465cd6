"""Upserts of versioned rows into stored tables.

Incoming rows have ``changed_at``, the time the source wrote the version, and ``batch_id``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablegate.core.joins import (
    LookupTable,
    lookup,
    lookup_all,
    prefilter_for_join,
    filter_by_key_ranges,
)
from tablegate.core.scratch import ScratchSpace
from tablegate.functions.logic import first_matching_label
from tablegate.operators.constraints import filter_valid_rows
from tablegate.operators.conversion import cast_to_stored_types
from tablegate.sources.warehouse import Snapshot, Transaction, Warehouse
from tablegate.spec import ForeignKey, Table

log = logging.getLogger(__name__)

VERSION_COLUMNS = ("changed_at", "batch_id")


def version_sort_key(table: Table) -> Column:
    """Return a struct of a version's values that sorts from oldest to latest. Null timestamps sort first."""
    return F.struct(
        *dict.fromkeys([*VERSION_COLUMNS, *table.tie_break, *table.value_columns])
    )


def get_latest_versions(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces hot keys before the shuffle."""
    latest_df = df.groupBy(table.key).agg(
        F.max(version_sort_key(table)).alias("newest")
    )
    return latest_df.select(table.key, "newest.*").select(
        *table.columns, *VERSION_COLUMNS
    )


def filter_loadable_rows(df: DataFrame, table: Table, snapshot: Snapshot) -> DataFrame:
    """Return the storable rows whose parents exist in the snapshot, cast to the stored types."""

    def build_parent_lookup(fk: ForeignKey) -> LookupTable:
        keys_df = snapshot.read(fk.parent.name).select(
            F.col(fk.parent.key).alias(fk.column)
        )
        return LookupTable(keys_df, fk.column, "left_semi")

    return lookup_all(
        filter_valid_rows(df, table),
        map(build_parent_lookup, table.foreign_keys),
        keys_from=df,
    )


def _stored_values(stored_df: DataFrame, table: Table) -> DataFrame:
    return stored_df.select(table.key, F.struct(*table.value_columns).alias("_stored"))


def find_changed_columns(
    incoming_df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Return the rows whose key is already stored, with a comma-separated list of ``changed_columns``.

    Values are compared in the stored types. A value that is null or cannot be stored always counts as changed.
    """
    existing_df = _stored_values(
        filter_by_key_ranges(stored_df, incoming_df, table.key), table
    )
    joined_df = lookup(
        cast_to_stored_types(incoming_df, table), existing_df, table.key, "inner"
    )
    changed_names = [
        F.when(~F.col(name).eqNullSafe(F.col("_stored")[name]), name)
        for name in table.value_columns
    ]
    return joined_df.withColumn(
        "changed_columns", F.concat_ws(",", *changed_names)
    ).drop("_stored")


def rejected_table_name(table: Table) -> str:
    return f"{table.name}_refused"


def upsert(warehouse: Warehouse, table: Table, incoming_df: DataFrame) -> DataFrame:
    """Upsert the latest loadable version of each key in a single commit.

    Returns the resulting table with an ``action`` of ``inserted``, ``updated`` or ``unchanged``. Versions
    that would violate a unique constraint are written to ``<table>_refused`` instead.
    """
    with ScratchSpace(
        warehouse.spark, "upsert"
    ) as scratch, warehouse.transaction() as transaction:
        stored_df = transaction.read(table.name)
        candidates_df = get_latest_versions(
            filter_loadable_rows(incoming_df, table, transaction), table
        )
        if len(table.unique_columns) > 1:
            flagged_df = scratch.save(
                _flag_unique_conflicts(candidates_df, incoming_df, stored_df, table)
            )
            _write_rejected_rows(
                transaction, table, flagged_df.where(F.col("refused").isNotNull())
            )
            candidates_df = flagged_df.where(F.col("refused").isNull())

        existing_df = _stored_values(
            prefilter_for_join(stored_df, incoming_df, table.key), table
        )
        changes_df = (
            candidates_df.join(existing_df, table.key, "left")
            .where(~F.struct(*table.value_columns).eqNullSafe(F.col("_stored")))
            .withColumn(
                "action",
                F.when(F.col("_stored").isNull(), "inserted").otherwise("updated"),
            )
        )
        upserted_df, unchanged_df = transaction.merge(
            table.name, changes_df, table.key, notes=["action"]
        )
    return upserted_df.unionByName(
        unchanged_df.withColumn("action", F.lit("unchanged"))
    )


def _flag_unique_conflicts(
    candidates_df: DataFrame, incoming_df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Add ``refused``: the first unique column whose value belongs to another key, or null.

    A stored value stays reserved for its current key even if this upsert changes it, so the result does
    not depend on update order. A new value is assigned to the lowest candidate key that has it.
    """
    unique_columns = [column for column in table.unique_columns if column != table.key]

    def build_owner_lookup(column: str) -> LookupTable:
        min_keys_df = candidates_df.groupBy(column).agg(
            F.min(table.key).alias("_claimant")
        )
        existing_df = prefilter_for_join(
            stored_df.select(column, F.col(table.key).alias("_holder")),
            incoming_df,
            column,
        )
        owner_key = F.coalesce("_holder", "_claimant").alias(f"_owner_{column}")
        return LookupTable(
            min_keys_df.join(existing_df, column, "left").select(column, owner_key),
            column,
        )

    conflict = first_matching_label(
        (F.col(f"_owner_{name}") != F.col(table.key), name) for name in unique_columns
    )
    joined_df = lookup_all(
        candidates_df, map(build_owner_lookup, unique_columns), keys_from=incoming_df
    )
    return joined_df.select(*candidates_df.columns, conflict.alias("refused"))


def _write_rejected_rows(
    transaction: Transaction, table: Table, rejected_df: DataFrame
) -> None:
    rejected_table = rejected_table_name(table)
    observation = Observation()
    transaction.create(rejected_table, rejected_df.schema)
    transaction.append(
        rejected_table, rejected_df.observe(observation, F.count("*").alias("rows"))
    )
    if count := observation.get["rows"]:
        log.warning(
            "%d changes to %s claim a taken value and were put in %s.",
            count,
            table.name,
            rejected_table,
        )
