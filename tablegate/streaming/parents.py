"""Streaming foreign key checks: validate rows immediately, or buffer them until their parents arrive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablegate.core.joins import filter_matching, exclude_matching
from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import (
    max_broadcast_rows,
    run_concurrently,
    small_tasks,
    union_all,
)
from tablegate.operators.constraints import flag_orphans, is_orphan
from tablegate.operators.validation import passes_rules, validate
from tablegate.sources.warehouse import Snapshot, Transaction, Warehouse
from tablegate.spec import VALID, ForeignKey, Table
from tablegate.streaming.sink import start_stream

# Purge released rows from the buffer table once it has more than this many directories (one per batch).
MAX_PENDING_FOLDERS = 32


def validate_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    parent_dfs: Mapping[str, DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Append each row, with its ``status``, to ``<table>_accepted`` or ``<table>_rejected``.

    ``parent_dfs`` holds the valid rows of the static parent tables. They are counted once up front,
    since files that look small enough to broadcast can contain millions of keys.
    """
    is_valid = F.col("status") == VALID
    destinations = {
        f"{table.name}_accepted": is_valid,
        f"{table.name}_rejected": ~is_valid,
    }
    with warehouse.transaction() as transaction:
        for name in destinations:
            transaction.create(
                name, StructType(list(stream_df.schema)).add("status", "string")
            )
    large_parents = [
        name
        for name, df in parent_dfs.items()
        if df.count() > max_broadcast_rows(warehouse.spark)
    ]

    def validate_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with small_tasks(batch_df), ScratchSpace(
            warehouse.spark, "arrivals"
        ) as scratch:
            # A shuffle join rescans the batch to detect hot keys, so materialize it to avoid parsing it twice.
            input_df = scratch.save(batch_df) if large_parents else batch_df
            transaction.distribute(
                validate(input_df, table, parent_dfs, large_parents=large_parents).rows,
                destinations,
            )

    return start_stream(
        stream_df, warehouse, f"validate_{table.name}", validate_batch, every=every
    )


def buffer_until_parents_arrive(
    streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Buffer each row that passes its table's rules until all its parents are stored or have arrived.

    ``streams`` holds the streams of the table and its parents; all new parent rows must arrive through them.
    Rows go to ``<table>_released``, via ``<table>_held`` if they need buffering, and ``<parent>_arrived``
    tracks the parent keys. A batch only appends to these tables. Buffering has no timeout, so a table is
    a better fit than a stream-stream join, which would keep all state for a hot parent key in one task.
    """
    inputs = {_held_table_name(table): streams[table.name].where(passes_rules(table))}
    for parent in (fk.parent for fk in table.foreign_keys):
        inputs[_arrived_table_name(parent)] = (
            streams[parent.name].where(passes_rules(parent)).select(parent.key)
        )
    with warehouse.transaction() as transaction:
        for name, stream_df in {
            _released_table_name(table): inputs[_held_table_name(table)],
            **inputs,
        }.items():
            transaction.create(name, stream_df.schema)

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with ScratchSpace(warehouse.spark, "arrivals") as scratch:
            staged_df = scratch.save(batch_df)
            incoming_dfs = {
                name: staged_df.where(F.col("_table") == name).select(
                    *stream_df.columns
                )
                for name, stream_df in inputs.items()
            }
            _release_resolved_rows(incoming_dfs, table, transaction)

    combined_df = union_all(
        stream_df.withColumn("_table", F.lit(name))
        for name, stream_df in inputs.items()
    )
    return start_stream(
        combined_df, warehouse, f"await_{table.name}", process_batch, every=every
    )


def get_pending_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the rows buffered by :func:`buffer_until_parents_arrive` that are still missing a parent."""
    held_df = snapshot.read(_held_table_name(table))
    return (
        flag_orphans(held_df, table, _get_known_parent_keys(snapshot, table))
        .where(is_orphan(table))
        .select(*held_df.columns)
    )


def _release_resolved_rows(
    incoming_dfs: Mapping[str, DataFrame], table: Table, transaction: Transaction
) -> None:
    """Release or buffer incoming rows, and recheck only the buffered rows that reference a new parent key.

    Each key is new only once, so released rows are never rechecked and can be purged from the buffer later.
    """
    held_table = _held_table_name(table)
    known_keys = _get_known_parent_keys(transaction, table)

    def record_new_keys(fk: ForeignKey) -> tuple[str, DataFrame]:
        parent = fk.parent
        arrived_table = _arrived_table_name(fk.parent)
        new_keys_df = exclude_matching(
            incoming_dfs[arrived_table].distinct(),
            {parent.key: known_keys[parent.name]},
        )
        return fk.column, transaction.append(arrived_table, new_keys_df).toDF(fk.column)

    new_keys = dict(
        run_concurrently(
            transaction.spark,
            [partial(record_new_keys, fk) for fk in table.foreign_keys],
        )
    )
    retry_df = filter_matching(transaction.read(held_table), new_keys).withColumn(
        "_is_new", F.lit(False)
    )
    candidates_df = retry_df.union(
        incoming_dfs[held_table].withColumn("_is_new", F.lit(True))
    )
    flagged_df = flag_orphans(
        candidates_df, table, _get_known_parent_keys(transaction, table)
    )
    changed_df = flagged_df.where(F.col("_is_new") | ~is_orphan(table))
    transaction.distribute(
        changed_df,
        {held_table: is_orphan(table), _released_table_name(table): ~is_orphan(table)},
    )
    if len(transaction.table(held_table).folders) > MAX_PENDING_FOLDERS:
        transaction.replace(held_table, get_pending_rows(transaction, table))


def _get_known_parent_keys(snapshot: Snapshot, table: Table) -> dict[str, DataFrame]:
    return {
        parent.name: snapshot.read(parent.name)
        .select(parent.key)
        .union(snapshot.read(_arrived_table_name(parent)))
        for parent in (fk.parent for fk in table.foreign_keys)
    }


def _held_table_name(table: Table) -> str:
    return f"{table.name}_held"


def _arrived_table_name(parent: Table) -> str:
    return f"{parent.name}_arrived"


def _released_table_name(table: Table) -> str:
    return f"{table.name}_released"
