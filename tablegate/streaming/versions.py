"""Streaming upserts and deduplication for rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablegate.core.joins import prefilter_for_join
from tablegate.core.session import default_settings
from tablegate.core.skew import SALT
from tablegate.operators import upsert
from tablegate.sources.warehouse import Snapshot, Transaction, Warehouse
from tablegate.spec import Table
from tablegate.streaming.sink import ROCKSDB_STATE_CONFIG, start_stream

DEDUP_SALTS = 64


def versions_table_name(table: Table) -> str:
    return f"{table.name}_versions"


def create_versions_table(
    transaction: Transaction, table: Table, stream_df: DataFrame
) -> None:
    """Create ``<table>_versions``, which tracks the latest version received for each key."""
    version_fields = [stream_df.schema[name] for name in upsert.VERSION_COLUMNS]
    transaction.create(
        versions_table_name(table), StructType([*table.stored_schema, *version_fields])
    )


def record_newer_versions(
    transaction: Transaction, table: Table, batch_df: DataFrame
) -> DataFrame:
    """Record and return the latest loadable row per key, if it is newer than any version already recorded."""
    name = versions_table_name(table)
    sort_key = upsert.version_sort_key(table)
    latest_df = upsert.get_latest_versions(
        upsert.filter_loadable_rows(batch_df, table, transaction), table
    )
    known_df = prefilter_for_join(transaction.read(name), batch_df, table.key).select(
        table.key, sort_key.alias("_known")
    )
    updates_df = latest_df.join(known_df, table.key, "left").where(
        F.col("_known").isNull() | (sort_key > F.col("_known"))
    )
    return transaction.merge(name, updates_df, table.key).written


def upsert_stream(
    stream_df: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream into a table. A late-arriving older version never overwrites a newer one."""
    if len(table.unique_columns) > 1:
        raise ValueError(
            f"Who gets a unique value of {table.name} would depend on arrival order."
        )
    with warehouse.transaction() as transaction:
        create_versions_table(transaction, table, stream_df)

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.merge(
            table.name, record_newer_versions(transaction, table, batch_df), table.key
        )

    return start_stream(
        stream_df, warehouse, f"upsert_{table.name}", upsert_batch, every=every
    )


def with_change_time(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return a streamed table with each row's ``changed_at``, which is null if the stream never wrote the row."""
    change_times_df = snapshot.read(versions_table_name(table)).select(
        table.key, "changed_at"
    )
    return snapshot.read(table.name).join(change_times_df, table.key, "left")


def deduplicate_stream(
    stream_df: DataFrame, warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row of a stream to the table ``name`` once, however late its duplicates arrive.

    A single ``dropDuplicates`` would shuffle all duplicates of a row to one task, so a salted pass runs first.
    """
    with warehouse.transaction() as transaction:
        transaction.create(name, stream_df.schema)
    salted_df = stream_df.withColumn(
        SALT, F.spark_partition_id() % DEDUP_SALTS
    ).dropDuplicates()

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.append(name, batch_df)

    with default_settings(stream_df.sparkSession, ROCKSDB_STATE_CONFIG):
        return start_stream(
            salted_df.dropDuplicates(stream_df.columns),
            warehouse,
            name,
            append_batch,
            every=every,
        )
