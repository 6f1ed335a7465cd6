"""Tests for streaming with failures, restarts and out-of-order data. The data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tablegate import Warehouse
from tablegate.operators.validation import drop_incomplete
from tablegate.plans import streams_sql
from tablegate.plans.dataset import ShopData
from tablegate.shop.spend import save_spend_report
from tablegate.shop.tables import ORDERS, PRODUCTS, TABLES
from tablegate.streaming import orders, parents, versions
from tests.compare import assert_same_rows, query_duckdb
from tests.datasets import staged


def land_as_stream(df, landing_dir):
    """Append rows to a landing directory and return a streaming DataFrame that reads from it."""
    df.write.parquet(str(landing_dir), mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(str(landing_dir))


def land_batches_newest_first(df, landing_dir):
    for batch_filter in ("batch_id > 3", "batch_id IN (2, 3)", "batch_id < 2"):
        yield land_as_stream(df.where(batch_filter), landing_dir)


def test_late_arriving_version_does_not_overwrite_newer_version(
    spark, awkward_dir, tmp_path
):
    data = ShopData(spark, awkward_dir)
    warehouse = data.working_copy()
    for stream_df in land_batches_newest_first(data.staged(PRODUCTS), tmp_path):
        versions.upsert_stream(
            stream_df, Warehouse(spark, warehouse.root), PRODUCTS
        ).awaitTermination()
    merged_df = versions.with_change_time(warehouse.snapshot(), PRODUCTS)
    assert_same_rows(merged_df, query_duckdb(awkward_dir, streams_sql.LATEST_PRODUCTS))


def test_spend_report_is_independent_of_arrival_order(spark, awkward_dir, tmp_path):
    data = ShopData(spark, awkward_dir)
    warehouse = data.working_copy()
    for stream_df in land_batches_newest_first(data.staged(ORDERS), tmp_path):
        orders.maintain_user_spend(
            stream_df, Warehouse(spark, warehouse.root)
        ).awaitTermination()
    assert_same_rows(
        warehouse.read("user_spend"),
        query_duckdb(awkward_dir, streams_sql.SPEND_AFTER_MERGE),
    )


def test_bytes_written_for_small_batch_do_not_scale_with_table_size(spark, tmp_path):
    def measure_bytes_written(row_count: int) -> int:
        base_dir = tmp_path / str(row_count)
        warehouse = Warehouse(spark, str(base_dir / "shop"))
        keys_df = spark.range(row_count)
        warehouse.create_tables(TABLES)
        with warehouse.transaction() as transaction:
            transaction.append(
                "users",
                keys_df.selectExpr(
                    "id", "'Ann' AS name", "id || '@shop.test' AS email"
                ),
            )
            transaction.append(
                "products", keys_df.selectExpr("id", "'Pen' AS name", "2 AS price")
            )
            transaction.append(
                "orders",
                keys_df.selectExpr(
                    "id", "id AS user_id", "id AS product_id", "1 AS quantity"
                ),
            )
            save_spend_report(transaction)
        existing_files = set(base_dir.glob("shop/data/*/*.parquet"))
        batch_df = staged(
            spark, 1, orders=[(key, key + 1, key, 2) for key in range(0, 5000, 500)]
        )["orders"]
        orders.maintain_user_spend(
            land_as_stream(batch_df, base_dir / "landing"), warehouse
        ).awaitTermination()
        return sum(
            path.stat().st_size
            for path in set(base_dir.glob("shop/data/*/*.parquet")) - existing_files
        )

    assert 0 < measure_bytes_written(50_000) <= 1.2 * measure_bytes_written(5000)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, committed
):
    class CrashingWarehouse(Warehouse):
        def _publish(self, transaction):
            if committed:
                super()._publish(transaction)
            raise OSError("The machine is gone.")

    def run_stream(warehouse_cls: type[Warehouse], stream_df) -> None:
        complete_df = drop_incomplete(stream_df, ORDERS).drop("batch_id")
        versions.deduplicate_stream(
            complete_df, warehouse_cls(spark, root), "distinct_orders"
        ).awaitTermination()

    root = str(tmp_path / "warehouse")
    orders_df = ShopData(spark, awkward_dir).staged(ORDERS)
    run_stream(
        Warehouse, land_as_stream(orders_df.where("batch_id > 2"), tmp_path / "landing")
    )
    stream_df = land_as_stream(orders_df, tmp_path / "landing")
    with pytest.raises(StreamingQueryException, match="gone"):
        run_stream(CrashingWarehouse, stream_df)
    run_stream(Warehouse, stream_df)
    deduplicated_df = Warehouse(spark, root).read("distinct_orders")
    assert_same_rows(
        deduplicated_df, query_duckdb(awkward_dir, streams_sql.DISTINCT_ORDER_VERSIONS)
    )
