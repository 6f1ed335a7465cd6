"""Jobs that upsert, reassign and delete stored rows. Each runs on a copy of the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.first_come import insert_skipping_conflicts
from tablegate.operators.relations import delete_cascading
from tablegate.operators.upsert import upsert
from tablegate.operators.waiting import defer_until_parents_arrive
from tablegate.plans.dataset import ShopData, union_per_entity
from tablegate.shop.edits import resolve_edits
from tablegate.shop.prices import build_price_history
from tablegate.shop.spend import SPEND_REPORT, save_spend_report
from tablegate.shop.tables import ORDERS, PRODUCTS, TABLES, USERS

PRICE_HISTORY = "price_history"


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest storable version, unless its email belongs to another user.

    Returns all resulting users with their ``action``. Rejected versions are written to ``users_refused``.
    """
    data = ShopData(spark, data_dir)
    return upsert(data.working_copy([USERS]), USERS, data.staged(USERS))


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest storable version into the target.

    Returns all resulting products, each marked ``inserted``, ``updated`` or ``unchanged``.
    """
    data = ShopData(spark, data_dir)
    return upsert(data.working_copy([PRODUCTS]), PRODUCTS, data.staged(PRODUCTS))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected orders whose user and product exist in the target.

    Returns all resulting orders, each marked ``inserted``, ``updated`` or ``unchanged``.
    """
    data = ShopData(spark, data_dir)
    return upsert(data.working_copy(), ORDERS, data.staged(ORDERS))


def insert_users_skip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert storable users in arrival order, skipping any whose id or email already exists.

    Returns the inserted users. Skipped rows do not cause conflicts for later rows.
    """
    data = ShopData(spark, data_dir)
    inserted_df = insert_skipping_conflicts(
        data.working_copy([USERS]), USERS, data.staged(USERS)
    )
    return inserted_df.select(*USERS.columns, "batch_id")


def replay_waiting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first batch in which each staged order has both parents, and save the pending orders.

    An order is ``on_time``, ``delayed`` until its ``ready_batch_id``, or ``waiting``.
    """
    data = ShopData(spark, data_dir)
    return defer_until_parents_arrive(
        data.working_copy([USERS, PRODUCTS]), ORDERS, data.all_staged()
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested users and products along with their orders, and return the remaining ids."""
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy()
    requests_df = data.read("delete_requests")
    keys_to_delete = {
        fk.parent.name: requests_df.select(F.col(fk.column).alias(fk.parent.key))
        for fk in ORDERS.foreign_keys
    }
    delete_cascading(warehouse, TABLES, keys_to_delete)
    snapshot = warehouse.snapshot()
    return union_per_entity(lambda table: snapshot.read(table.name).select(table.key))


def delete_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order edits: reassign orders to their new parents and delete orphaned orders.

    Only the latest edit of each order applies. Returns the remaining orders, each marked ``moved``,
    ``unchanged`` or, if the edit references an unknown parent, ``refused``.
    """
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy()
    with warehouse.transaction() as transaction:
        edits = resolve_edits(data.read("order_edits"), transaction)
        edits.apply(transaction)
    orders_df = warehouse.read(ORDERS.name).join(
        edits.rows.select("id", "outcome"), "id", "left"
    )
    return orders_df.fillna({"outcome": "unchanged"})


def refresh_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize spend per user, then apply the order edits and refresh the report incrementally.

    Returns the refreshed report with a ``changed`` flag for each user.
    """
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy()
    with warehouse.transaction() as transaction:
        save_spend_report(transaction)
    with warehouse.transaction() as transaction:
        edits = resolve_edits(data.read("order_edits"), transaction)
        changed_df = edits.apply_with_report(transaction)
    report_df = warehouse.read(SPEND_REPORT).drop("name", "email")
    flagged_df = report_df.join(
        changed_df.select("id", F.lit(True).alias("changed")), "id", "left"
    )
    return flagged_df.fillna({"changed": False})


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table of each product's prices and their validity periods.

    The stored price is version 1 and has no start time. The current price has no end time.
    """
    data = ShopData(spark, data_dir)
    warehouse = data.working_copy([PRODUCTS])
    with warehouse.transaction() as transaction:
        history_df = build_price_history(
            data.staged(PRODUCTS), transaction.read(PRODUCTS.name)
        )
        transaction.replace(PRICE_HISTORY, history_df)
    return warehouse.read(PRICE_HISTORY)
