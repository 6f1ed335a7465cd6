"""Streaming jobs, run by replaying saved input data.

All rows land as files in two phases. Each job stops after the first and resumes from its
checkpoint for the second. The result is then read from the job's output tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import run_concurrently
from tablegate.operators.validation import drop_incomplete, validate
from tablegate.plans.dataset import ShopData
from tablegate.shop.spend import SPEND_REPORT
from tablegate.shop.tables import ORDERS, PRODUCTS, USERS
from tablegate.sources.archives import parse_archive, restore_files
from tablegate.sources.feeds import stream_feed
from tablegate.spec import Table
from tablegate.streaming import orders, parents, versions
from tablegate.streaming.replay import replay_batches

DISTINCT_ORDERS = "distinct_orders"


def _replay_staged_batches(
    data: ShopData, table: Table, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    replay_batches(
        {table.name: data.staged(table)}, lambda streams: start(streams[table.name])
    )


def stream_validate_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order CSV files as they land, writing accepted and rejected rows to separate tables."""
    data = ShopData(spark, data_dir)
    warehouse = data.new_warehouse()
    with ScratchSpace(spark, "landing") as scratch:

        def load_valid_keys(table: Table) -> DataFrame:
            valid_rows = validate(
                parse_archive(data.archive(table), table), table
            ).valid
            return scratch.save(valid_rows.select(table.key))

        users, products = run_concurrently(
            spark, [partial(load_valid_keys, USERS), partial(load_valid_keys, PRODUCTS)]
        )
        parent_keys = {USERS.name: users, PRODUCTS.name: products}
        landing_dir = f"{scratch.path}/orders"
        # About half of the files land before the restart, and the rest after it.
        is_first_phase = F.xxhash64("file_name") < 0
        for phase_filter in (is_first_phase, ~is_first_phase):
            restore_files(data.archive(ORDERS).where(phase_filter), landing_dir)
            stream = stream_feed(spark, ORDERS, landing_dir)
            parents.validate_stream(
                stream, warehouse, ORDERS, parent_keys
            ).awaitTermination()
    snapshot = warehouse.snapshot()
    return snapshot.read("orders_accepted").union(snapshot.read("orders_rejected"))


def stream_orders_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming orders that reference stored users and products with their names and the order value."""
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy([USERS, PRODUCTS])
    _replay_staged_batches(
        data,
        ORDERS,
        lambda stream: orders.enrich_orders(stream.drop("changed_at"), warehouse),
    )
    return warehouse.read(orders.VALUED_ORDERS)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete orders across batches, emitting each version once.

    Two rows are the same version if their fields and ``changed_at`` are equal.
    """
    data = ShopData(spark, data_dir)
    warehouse = data.new_warehouse()

    def start_query(stream: DataFrame) -> StreamingQuery:
        complete_orders = drop_incomplete(stream, ORDERS).drop("batch_id")
        return versions.deduplicate_stream(complete_orders, warehouse, DISTINCT_ORDERS)

    _replay_staged_batches(data, ORDERS, start_query)
    return warehouse.read(DISTINCT_ORDERS)


def stream_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update spend per user as new orders and corrections arrive.

    Each order id is counted once, using its latest valid version.
    """
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy()
    _replay_staged_batches(
        data, ORDERS, lambda stream: orders.maintain_user_spend(stream, warehouse)
    )
    return warehouse.read(SPEND_REPORT)


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming product changes; a late-arriving older version never overwrites a newer one."""
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy([PRODUCTS])
    _replay_staged_batches(
        data,
        PRODUCTS,
        lambda stream: versions.upsert_stream(stream, warehouse, PRODUCTS),
    )
    return versions.with_change_time(warehouse.snapshot(), PRODUCTS)


def stream_orders_await_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each incoming order until its user and product exist, then emit it once.

    Returns all orders that pass the row-level rules, and whether each was ``released`` by the end of the run.
    """
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy([USERS, PRODUCTS])
    staged = {name: df.drop("changed_at") for name, df in data.all_staged().items()}
    replay_batches(
        staged,
        lambda streams: parents.buffer_until_parents_arrive(streams, warehouse, ORDERS),
    )
    snapshot = warehouse.snapshot()
    released = snapshot.read("orders_released").withColumn("released", F.lit(True))
    return released.union(
        parents.get_pending_rows(snapshot, ORDERS).withColumn("released", F.lit(False))
    )


def stream_hourly_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected orders in hourly event-time windows."""
    data = ShopData(spark, data_dir)
    warehouse = data.new_warehouse()
    _replay_staged_batches(
        data, ORDERS, lambda stream: orders.count_hourly_rejects(stream, warehouse)
    )
    return warehouse.read(orders.HOURLY_REJECTS)
