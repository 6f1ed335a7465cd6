"""Edits that reassign an order to another user or product, or detach it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import prefilter_for_join
from tablegate.core.scratch import keep
from tablegate.core.session import run_concurrently
from tablegate.operators.constraints import flag_orphans, is_orphan
from tablegate.shop.spend import adjust_spend_report
from tablegate.shop.tables import ORDERS
from tablegate.sources.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class OrderEdits:
    """One row per edited order, with its new foreign keys, the ``stored`` ones and the edit's ``outcome``.

    The outcome is ``removed`` if the edit sets either foreign key to null, ``refused`` if it
    references a user or product that is not stored, and otherwise ``moved`` or ``unchanged``.
    """

    rows: DataFrame

    @property
    def before(self) -> DataFrame:
        """The stored rows that the edits remove or replace."""
        return self.rows.where("outcome IN ('removed', 'moved')").select(
            "id", "stored.*", "quantity"
        )

    @property
    def after(self) -> DataFrame:
        """The replacement rows for reassigned orders."""
        return self.rows.where("outcome = 'moved'").select(*ORDERS.columns)

    def apply(self, transaction: Transaction) -> None:
        transaction.delete(ORDERS.name, {"id": self.before})
        transaction.append(ORDERS.name, self.after)

    def apply_with_report(self, transaction: Transaction) -> DataFrame:
        """Update the orders and ``user_spend`` in one transaction, and return the changed report rows."""
        update_report = partial(
            adjust_spend_report, transaction, self.before, self.after
        )
        return run_concurrently(
            transaction.spark, [update_report, partial(self.apply, transaction)]
        )[0]


def resolve_edits(edits: DataFrame, snapshot: Snapshot) -> OrderEdits:
    """Classify the latest edit of each stored order, with no fallback to earlier edits if it is refused."""
    edits = edits.withColumnRenamed("order_id", "id")
    latest_edits = edits.groupBy("id").agg(
        *[F.max_by(name, "edit_id").alias(name) for name in ("user_id", "product_id")]
    )
    flagged_edits = flag_orphans(
        latest_edits,
        ORDERS,
        {name: snapshot.read(name) for name in ("users", "products")},
    )
    parent_keys = F.struct("user_id", "product_id")
    candidate_orders = prefilter_for_join(snapshot.read(ORDERS.name), edits, "id")
    orders = candidate_orders.select("id", "quantity", parent_keys.alias("stored"))
    outcome = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), "removed")
        .when(is_orphan(ORDERS), "refused")
        .when(parent_keys != F.col("stored"), "moved")
        .otherwise("unchanged")
    )
    resolved_edits = orders.join(flagged_edits, "id").select(
        *ORDERS.columns, "stored", outcome.alias("outcome")
    )
    return OrderEdits(keep(resolved_edits, "edits"))
