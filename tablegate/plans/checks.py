"""Data quality jobs that check staged rows before they are loaded.

The ``check_*`` jobs treat all staged rows as a single unvalidated load and report violations of the
target's constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import constraints
from tablegate.operators.batches import find_batch_violations
from tablegate.operators.constraints import (
    BELOW_MINIMUM,
    NULL,
    OUT_OF_RANGE,
    ROUNDS_TO_ZERO,
    TOO_LONG,
)
from tablegate.operators.conversion import (
    CONVERTED,
    conversion_outcome,
    cast_to_stored_types,
)
from tablegate.operators.profiling import profile_columns
from tablegate.operators.upsert import find_changed_columns
from tablegate.operators.validation import Validated, validate
from tablegate.plans.dataset import ShopData, union_per_entity
from tablegate.shop.quality import quality_per_batch, find_quantity_outliers
from tablegate.shop.tables import ORDERS, PRODUCTS, TABLES, USERS
from tablegate.spec import Table


def _summarize_validation(validated: Validated, *flag_columns: str) -> DataFrame:
    """Log row counts by status and return all rows with their status.

    To get the valid and invalid rows separately, see :class:`Validated`.
    """
    validated.count()
    return validated.rows.select(
        *validated.table.columns, "batch_id", *flag_columns, "status"
    )


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each staged user as incomplete, or as valid or invalid based on the email format."""
    return _summarize_validation(
        validate(ShopData(spark, data_dir).staged(USERS), USERS)
    )


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each staged product as incomplete, or as valid or invalid based on whether its price is positive."""
    return _summarize_validation(
        validate(ShopData(spark, data_dir).staged(PRODUCTS), PRODUCTS)
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged order's quantity and check for a valid user and product in the same batch.

    The ``status`` is the first match among ``incomplete``, ``low_quantity``, ``invalid`` and
    ``valid``.
    """
    validated = ShopData(spark, data_dir).validated_batches()[ORDERS.name]
    return _summarize_validation(validated, "user_ok", "product_ok")


def convert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round staged prices to cents, and flag the rows that a load would skip or could not store.

    A row without an id or price is ``skipped``, and one whose price is too large or NaN is ``unfit``.
    """
    products_df = ShopData(spark, data_dir).staged(PRODUCTS)
    converted_df = cast_to_stored_types(
        products_df.withColumn("outcome", conversion_outcome(PRODUCTS)), PRODUCTS
    )
    stored_price = F.when(F.col("outcome") == CONVERTED, F.col("price")).alias(
        "stored_price"
    )
    return converted_df.select("id", "name", "batch_id", "outcome", stored_price)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, and whether their rows are exact duplicates or have conflicting values."""
    data = ShopData(spark, data_dir)
    return union_per_entity(
        lambda table: constraints.find_duplicate_keys(data.staged(table), table)
    )


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails that appear in more than one user row."""
    return constraints.find_duplicate_values(
        ShopData(spark, data_dir).staged(USERS), USERS, "email"
    )


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged ids and emails that already exist in the target.

    Returns one row per ``conflict`` type, staged id and stored id, with the number of matching staged
    rows.
    """
    data = ShopData(spark, data_dir)
    return union_per_entity(
        lambda table: constraints.find_stored_conflicts(
            data.staged(table), data.stored(table), table
        )
    )


def _field_violations(
    data: ShopData, violations: list[str], tables=TABLES
) -> DataFrame:
    def find_table_violations(table: Table) -> DataFrame:
        violations_df = constraints.find_field_violations(
            data.staged(table), table, violations
        )
        return violations_df.drop(*table.value_columns)

    return union_per_entity(find_table_violations, tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each null in a required column."""
    violations_df = _field_violations(ShopData(spark, data_dir), [NULL])
    return violations_df.select("entity", "batch_id", "id", "column_name")


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices and quantities below their minimum, including prices that round to zero."""
    violation_types = [BELOW_MINIMUM, ROUNDS_TO_ZERO]
    violations_df = _field_violations(
        ShopData(spark, data_dir), violation_types, (PRODUCTS, ORDERS)
    )
    only_after_rounding = (F.col("violation") == ROUNDS_TO_ZERO).alias(
        "only_after_rounding"
    )
    return violations_df.select(
        "entity", "batch_id", "id", "bad_value", only_after_rounding
    )


def check_storage_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List strings that are too long and numbers that are out of range for their columns."""
    violations_df = _field_violations(
        ShopData(spark, data_dir), [TOO_LONG, OUT_OF_RANGE]
    )
    return violations_df.select("entity", "batch_id", "id", "column_name", "char_count")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose user or product is neither stored nor staged."""
    data = ShopData(spark, data_dir)
    parent_keys = {
        table.name: data.stored(table)
        .select("id")
        .union(data.staged(table).select("id"))
        for table in (USERS, PRODUCTS)
    }
    orders_df = data.staged(ORDERS).select("id", "user_id", "product_id", "batch_id")
    return constraints.flag_orphans(orders_df, ORDERS, parent_keys).where(
        constraints.is_orphan(ORDERS)
    )


def preflight_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every target constraint that the valid rows of each batch would violate.

    Each batch is checked independently against the stored tables. Batches without violations are omitted.
    """
    data = ShopData(spark, data_dir)
    violations = find_batch_violations(TABLES, data.all_staged(), data.all_stored())
    return union_per_entity(lambda table: violations[table.name]).select(
        "batch_id", "entity", "violation", "row_count"
    )


def diff_staged_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changed columns of staged rows whose id is stored; empty means an identical redelivery."""
    data = ShopData(spark, data_dir)

    def diff_table(table: Table) -> DataFrame:
        diff_df = find_changed_columns(data.staged(table), data.stored(table), table)
        return diff_df.select("id", "batch_id", "changed_columns")

    return union_per_entity(diff_table)


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incomplete, valid and late rows and the reject rate across batches.

    A row is late if the source wrote it more than 24 hours before its batch arrived.
    """
    data = ShopData(spark, data_dir)
    validated = data.validated_batches()
    batches_df = data.read("load_batches")
    report_df = union_per_entity(
        lambda table: quality_per_batch(validated[table.name], batches_df)
    )
    return report_df.select("batch_id", "entity", *report_df.columns[2:])


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column, so that rules and column sizes can be checked against real data.

    For string columns, ``min_value`` and ``max_value`` are lengths.
    """
    data = ShopData(spark, data_dir)
    return union_per_entity(lambda table: profile_columns(data.staged(table), table))


def flag_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged orders whose quantity exceeds the 99th percentile of their product's stored orders.

    Products with fewer than 100 stored orders fall back to the threshold across all stored orders.
    """
    data = ShopData(spark, data_dir)
    outliers_df = find_quantity_outliers(data.staged(ORDERS), data.stored(ORDERS))
    return outliers_df.select(
        *ORDERS.columns, "batch_id", "quantity_limit", "own_history"
    )
