"""Access to the shop's data directory, which holds one Parquet file or directory per table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.core.scratch import create_scratch_dir
from tablegate.core.session import run_concurrently, union_all
from tablegate.core.skew import draw_sample
from tablegate.operators.validation import Validated, validate_load
from tablegate.shop.tables import ORDERS, TABLES
from tablegate.sources.archives import archive_files, parse_archive, restore_files
from tablegate.sources.warehouse import Warehouse
from tablegate.spec import Table

log = logging.getLogger(__name__)

_ARCHIVE_SCHEMA = "file_name string, line_no bigint, line string"
_VERSION_SCHEMA = "batch_id bigint, changed_at timestamp_ntz"

SCHEMAS = {
    "user_feed": _ARCHIVE_SCHEMA,
    "product_feed": _ARCHIVE_SCHEMA,
    "order_feed": _ARCHIVE_SCHEMA,
    "load_batches": "batch_id bigint, received_at timestamp_ntz",
    "staged_users": f"id bigint, name string, email string, {_VERSION_SCHEMA}",
    "staged_products": f"id bigint, name string, price double, {_VERSION_SCHEMA}",
    "staged_orders": f"id bigint, user_id bigint, product_id bigint, quantity bigint, {_VERSION_SCHEMA}",
    "stored_users": "id bigint, name string, email string",
    "stored_products": "id bigint, name string, price decimal(12,2)",
    "stored_orders": "id bigint, user_id bigint, product_id bigint, quantity int",
    "delete_requests": "request_id bigint, user_id bigint, product_id bigint",
    "order_edits": "edit_id bigint, order_id bigint, user_id bigint, product_id bigint",
}

ARCHIVES = {"users": "user_feed", "products": "product_feed", "orders": "order_feed"}


@dataclass(frozen=True)
class ShopData:
    """Immutable job inputs: an archived CSV delivery, typed *staged* batches and the *stored* target tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stored(self, table: Table) -> DataFrame:
        return self.read(f"stored_{table.name}")

    def staged(self, table: Table) -> DataFrame:
        return self.read(f"staged_{table.name}")

    def all_stored(self) -> dict[str, DataFrame]:
        return {table.name: self.stored(table) for table in TABLES}

    def all_staged(self) -> dict[str, DataFrame]:
        return {table.name: self.staged(table) for table in TABLES}

    def archive(self, table: Table) -> DataFrame:
        return self.read(ARCHIVES[table.name])

    def add_archive(self, table: Table, csv_path: str) -> None:
        """Archive a feed's CSV files. The data directory must not already contain an archive of that feed."""
        archive_files(self.spark, csv_path).write.parquet(
            self.path(ARCHIVES[table.name])
        )

    def validated_delivery(self) -> dict[str, Validated]:
        """Validate the delivery's data lines as a single load, preserving file names and line numbers."""
        parsed_feeds = {
            table.name: parse_archive(self.archive(table), table) for table in TABLES
        }
        orders_sample = parse_archive(draw_sample(self.archive(ORDERS)), ORDERS)
        return validate_load(parsed_feeds, TABLES, samples={ORDERS.name: orders_sample})

    def validated_batches(self) -> dict[str, Validated]:
        """Validate the staged rows, treating each batch as a separate load."""
        return validate_load(self.all_staged(), TABLES, scope=["batch_id"])

    def feed_files(self, tables: Sequence[Table] = TABLES) -> dict[str, str]:
        """Restore the delivery's CSV files to the shared scratch directory and return each feed's path."""
        root = create_scratch_dir(self.spark, "delivery").path
        paths = {table.name: f"{root}/{table.name}" for table in tables}
        run_concurrently(
            self.spark,
            [
                partial(restore_files, self.archive(table), paths[table.name])
                for table in tables
            ],
        )
        return paths

    def new_warehouse(self) -> Warehouse:
        warehouse = Warehouse(
            self.spark, create_scratch_dir(self.spark, "warehouse").path
        )
        log.info("This job works in the new warehouse %s.", warehouse.root)
        return warehouse

    def working_copy(self, tables: Sequence[Table] = TABLES) -> Warehouse:
        """Create a warehouse as a shallow clone of the stored tables, without copying their data files."""
        warehouse = self.new_warehouse()
        with warehouse.transaction() as transaction:
            for table in tables:
                transaction.create(table.name, table.stored_schema)
                transaction.adopt(table.name, self.path(f"stored_{table.name}"))
        return warehouse


def union_per_entity(
    build_df: Callable[[Table], DataFrame], tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Union one DataFrame per table, prepending an ``entity`` column with the table name."""
    return union_all(
        build_df(table).select(F.lit(table.name).alias("entity"), "*")
        for table in tables
    )
