"""Handling of late-arriving parents: rows are deferred until their parents are stored or arrive in a batch."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import LookupTable, lookup, lookup_all
from tablegate.core.scratch import keep
from tablegate.core.session import run_concurrently
from tablegate.functions.logic import all_of
from tablegate.operators.validation import passes_rules
from tablegate.sources.warehouse import Transaction, Warehouse
from tablegate.spec import ForeignKey, Table

MIN_BATCH_ID = -(2**63)


def pending_table_name(table: Table) -> str:
    return f"{table.name}_waiting"


def defer_until_parents_arrive(
    warehouse: Warehouse, table: Table, staged: Mapping[str, DataFrame]
) -> DataFrame:
    """For each row that passes the table's rules, find the first batch in which it and its parents are available.

    Adds ``ready_batch_id`` and a ``status`` of ``on_time``, ``delayed`` or ``waiting``. A single commit saves the
    pending rows, each parent's first-seen batch and the processed batch ids. The next run re-evaluates the
    pending rows and skips batches that were already processed, so batches can be loaded incrementally and
    reruns are idempotent.
    """
    parent_batch_ids = [F.col(f"{fk.label}_since") for fk in table.foreign_keys]
    has_parents = all_of(batch_id.isNotNull() for batch_id in parent_batch_ids)
    ready_batch_id = F.when(has_parents, F.greatest("batch_id", *parent_batch_ids))
    status = (
        F.when(~has_parents, "waiting")
        .when(ready_batch_id > F.col("batch_id"), "delayed")
        .otherwise("on_time")
    )

    pending_table = pending_table_name(table)
    processed_batches_table = f"{table.name}_batches_taken"
    with warehouse.transaction() as transaction:
        incoming_df = (
            staged[table.name]
            .where(passes_rules(table))
            .select(*table.columns, "batch_id")
        )
        transaction.create(pending_table, incoming_df.schema)
        transaction.create(
            processed_batches_table, incoming_df.select("batch_id").schema
        )
        new_df = lookup(
            incoming_df,
            transaction.read(processed_batches_table),
            "batch_id",
            "left_anti",
        )
        *parent_lookups, _ = run_concurrently(
            warehouse.spark,
            [
                *[
                    partial(
                        _update_first_seen_batches,
                        transaction,
                        fk,
                        staged[fk.parent.name],
                    )
                    for fk in table.foreign_keys
                ],
                partial(
                    transaction.append,
                    processed_batches_table,
                    new_df.select("batch_id").distinct(),
                ),
            ],
        )
        joined_df = lookup_all(
            new_df.unionByName(transaction.read(pending_table)), parent_lookups
        )
        readiness_columns = [
            ready_batch_id.alias("ready_batch_id"),
            status.alias("status"),
        ]
        scheduled_df = keep(
            joined_df.select(*incoming_df.columns, *readiness_columns), "scheduled"
        )
        transaction.replace(
            pending_table, scheduled_df.where(F.col("status") == "waiting")
        )
    return scheduled_df


def _update_first_seen_batches(
    transaction: Transaction, fk: ForeignKey, staged: DataFrame
) -> LookupTable:
    """Record new or earlier arrivals of parent keys, and return a lookup of each key's first-seen batch."""
    key = fk.parent.key
    first_seen_table = f"{fk.parent.name}_first_batches"

    def get_first_batch_per_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(F.min("batch_id").alias("batch_id"))

    incoming_df = get_first_batch_per_key(staged.where(passes_rules(fk.parent)))
    transaction.create(first_seen_table, incoming_df.schema)
    recorded_df = transaction.read(first_seen_table).toDF("_key", "_batch")
    is_already_seen = (F.col(key) == F.col("_key")) & (
        F.col("batch_id") >= F.col("_batch")
    )
    transaction.append(
        first_seen_table, incoming_df.join(recorded_df, is_already_seen, "left_anti")
    )
    stored_df = transaction.read(fk.parent.name).select(key, F.lit(MIN_BATCH_ID))
    first_seen_df = get_first_batch_per_key(
        transaction.read(first_seen_table).union(stored_df)
    )
    return LookupTable(first_seen_df.toDF(fk.column, f"{fk.label}_since"), fk.column)
