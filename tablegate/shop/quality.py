"""Data quality metrics for incoming data, and the impact of validation failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.ordered import values_at_ranks
from tablegate.core.scratch import keep
from tablegate.operators.validation import MISSING_PARENT, Validated, drop_incomplete
from tablegate.shop.tables import ORDERS
from tablegate.spec import INCOMPLETE, VALID

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def compute_missing_parent_impact(validated: Validated) -> DataFrame:
    """Count the otherwise valid orders orphaned by each rejected or missing parent.

    ``recoverable_orders`` have no other missing parent, so fixing this one would make them valid.
    """
    foreign_keys = validated.table.foreign_keys
    parent_refs = [
        F.struct(
            F.lit(fk.parent.name).alias("parent"),
            F.col(fk.column).alias("parent_id"),
            F.col(f"{fk.label}_seen").alias("in_feed"),
            F.col(f"{fk.label}_ok").alias("is_valid"),
        )
        for fk in foreign_keys
    ]
    missing_parent_count = sum(
        (~F.col(f"{fk.label}_ok")).cast("int") for fk in foreign_keys
    )
    return (
        validated.rows.where(F.col("reason") == MISSING_PARENT)
        .select(
            "quantity",
            missing_parent_count.alias("lacking"),
            F.inline(F.array(*parent_refs)),
        )
        .where("NOT is_valid")
        .groupBy("parent", "parent_id", "in_feed")
        .agg(
            F.count("*").alias("lost_orders"),
            F.sum("quantity").alias("lost_units"),
            F.count_if(F.col("lacking") == 1).alias("recoverable_orders"),
        )
    )


def quality_per_batch(validated: Validated, batches: DataFrame) -> DataFrame:
    """Count a table's incomplete, valid and late rows per batch, with the current and previous reject rates."""
    is_late = F.col("changed_at") < F.col("received_at") - F.expr(
        LATE_ARRIVAL_THRESHOLD
    )
    counts = (
        lookup(validated.rows, batches, "batch_id", "inner")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("status") == INCOMPLETE).alias("incomplete_rows"),
            F.count_if(F.col("status") == VALID).alias("valid_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    previous_batches = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        batches.select("batch_id")
        .join(counts, "batch_id", "left")
        .fillna(0)
        .withColumn(
            "reject_rate",
            F.try_divide(F.col("row_count") - F.col("valid_rows"), "row_count"),
        )
        .withColumn(
            "previous_reject_rate",
            F.last("reject_rate", ignorenulls=True).over(previous_batches),
        )
    )


def find_quantity_outliers(
    incoming: DataFrame,
    history: DataFrame,
    percentile: int = 99,
    min_history: int = 100,
) -> DataFrame:
    """Return complete incoming orders whose quantity exceeds an exact percentile of historical quantities.

    Products with at least ``min_history`` past orders use their own threshold; the rest use the global one.
    """
    is_product_level = (F.grouping("product_id") == 0).alias("own_history")
    counts = keep(
        history.groupingSets(
            [["product_id", "quantity"], ["quantity"]], "product_id", "quantity"
        )
        .agg(is_product_level, F.count("*").alias("count"))
        .fillna({"product_id": 0}),
        "quantities",
    )
    rank_exprs = {"quantity_limit": f"(size * {percentile:d} + 99) DIV 100"}
    thresholds = keep(
        values_at_ranks(counts, ["own_history", "product_id"], "quantity", rank_exprs),
        "limits",
    )
    global_threshold = (
        thresholds.where("NOT own_history").agg(F.max("quantity_limit")).first()[0]
    )
    product_thresholds = thresholds.where(
        F.col("own_history") & (F.col("size") >= min_history)
    ).drop("size")
    return (
        lookup(drop_incomplete(incoming, ORDERS), product_thresholds, "product_id")
        .withColumn(
            "quantity_limit", F.coalesce("quantity_limit", F.lit(global_threshold))
        )
        .fillna({"own_history": False})
        .where(F.col("quantity") > F.col("quantity_limit"))
    )
