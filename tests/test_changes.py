"""Tests for upserts, deletes and partial loads across multiple runs. All names and emails are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablegate import Table
from tablegate.core.scratch import ScratchSpace
from tablegate.operators.first_come import resolve_conflicts_in_order
from tablegate.operators.relations import nest_children
from tablegate.operators.upsert import upsert
from tablegate.operators.waiting import defer_until_parents_arrive
from tablegate.plans import changes
from tablegate.plans.dataset import ShopData
from tablegate.plans.dataset_sql import VALID_ROW_CTES
from tablegate.shop.edits import resolve_edits
from tablegate.shop.spend import save_spend_report, spend_per_user
from tablegate.shop.tables import ORDERS, PRODUCTS, USERS
from tests.compare import query_duckdb_rows, collect_sorted_rows
from tests.datasets import staged


def test_upsert_is_idempotent(spark, awkward_dir):
    data = ShopData(spark, awkward_dir)
    warehouse = data.working_copy()
    first_run_df = upsert(warehouse, PRODUCTS, data.staged(PRODUCTS))
    assert collect_sorted_rows(first_run_df.drop("action")) == collect_sorted_rows(
        warehouse.read("products")
    )
    second_run_df = upsert(warehouse, PRODUCTS, data.staged(PRODUCTS))
    assert collect_sorted_rows(second_run_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_rows(first_run_df)
    ]


def simulate_sequential_inserts(
    rows: list[tuple], existing_ids: set, existing_emails: set
) -> list[tuple]:
    inserted = []
    for row in rows:
        if row[0] not in existing_ids and row[1] not in existing_emails:
            existing_ids.add(row[0])
            existing_emails.add(row[1])
            inserted.append(row)
    return sorted(inserted)


def test_skipping_conflicts_matches_sequential_inserts(spark, any_dir):
    incoming_rows = query_duckdb_rows(
        any_dir,
        f"WITH {VALID_ROW_CTES} SELECT id, email, name, batch_id FROM sound_users "
        "ORDER BY batch_id, changed_at NULLS FIRST, id, email, name",
    )
    stored_emails_by_id = dict(
        query_duckdb_rows(any_dir, "SELECT id, email FROM stored_users")
    )
    inserted_df = changes.insert_users_skip_conflicts(spark, any_dir).select(
        "id", "email", "name", "batch_id"
    )
    assert collect_sorted_rows(inserted_df) == simulate_sequential_inserts(
        incoming_rows, set(stored_emails_by_id), set(stored_emails_by_id.values())
    )


def test_resolves_conflict_chain_longer_than_task_row_limit(spark):
    rng = random.Random(2)
    conflict_chain = [(i // 2, f"e{(i + 1) // 2}") for i in range(300)]
    random_conflicts = [
        (rng.randrange(1000, 1040), f"e{rng.randrange(1000, 1040)}") for _ in range(200)
    ]
    incoming_rows = [
        (*row, position)
        for position, row in enumerate(
            [*conflict_chain, *random_conflicts, *conflict_chain[:5]]
        )
    ]
    df = spark.createDataFrame(
        rng.sample(incoming_rows, len(incoming_rows)),
        "id long, email string, turn long",
    )
    with ScratchSpace(spark, "trial") as scratch:
        accepted_df = resolve_conflicts_in_order(
            df, ["id", "email"], ["turn"], scratch, task_rows=170
        )
        assert collect_sorted_rows(accepted_df) == simulate_sequential_inserts(
            incoming_rows, set(), set()
        )


def test_deferred_orders_are_retried_and_reruns_are_idempotent(spark, warehouse):
    def collect_tables() -> dict[str, list[tuple]]:
        return {
            name: collect_sorted_rows(warehouse.read(name))
            for name in warehouse.snapshot().commit.tables
        }

    first_batch = staged(
        spark, 1, products=[(10, "Pen", 1.0)], orders=[(1, 5, 10, 1), (2, 6, 10, 1)]
    )
    defer_until_parents_arrive(warehouse, ORDERS, first_batch)
    tables_after_first_run = collect_tables()
    defer_until_parents_arrive(warehouse, ORDERS, first_batch)
    assert collect_tables() == tables_after_first_run
    retried_df = defer_until_parents_arrive(
        warehouse, ORDERS, staged(spark, 2, users=[(5, "Eve", "eve@shop.test")])
    )
    assert collect_sorted_rows(retried_df) == [
        (1, 5, 10, 1, 1, 2, "delayed"),
        (2, 6, 10, 1, 1, None, "waiting"),
    ]
    assert collect_sorted_rows(warehouse.read("orders_waiting")) == [(2, 6, 10, 1, 1)]


def test_incremental_runs_match_single_run(spark, awkward_dir):
    data = ShopData(spark, awkward_dir)
    final_rows = Counter()
    warehouse = data.working_copy()
    for batch_filter in ("batch_id < 2", "batch_id IN (2, 3)", "batch_id > 3"):
        staged_dfs = {
            name: df.where(batch_filter) for name, df in data.all_staged().items()
        }
        result_df = defer_until_parents_arrive(warehouse, ORDERS, staged_dfs)
        final_rows.update(collect_sorted_rows(result_df.where("status != 'waiting'")))
    final_rows.update(collect_sorted_rows(result_df.where("status = 'waiting'")))
    assert final_rows == Counter(
        collect_sorted_rows(changes.replay_waiting_orders(spark, awkward_dir))
    )


def test_saved_report_matches_full_recompute_after_each_refresh(spark, awkward_dir):
    data = ShopData(spark, awkward_dir)
    warehouse = data.working_copy()
    with warehouse.transaction() as transaction:
        save_spend_report(transaction)
    for is_rerun in (False, True):
        with warehouse.transaction() as transaction:
            changed_df = resolve_edits(
                data.read("order_edits"), transaction
            ).apply_with_report(transaction)
        assert changed_df.isEmpty() == is_rerun
        recomputed_df = spend_per_user(
            *map(warehouse.read, ("users", "orders", "products"))
        )
        assert collect_sorted_rows(warehouse.read("user_spend")) == collect_sorted_rows(
            recomputed_df
        )


@pytest.mark.parametrize("page_size", [1, 7])
def test_children_are_paginated_in_key_order(large, awkward_dir, page_size):
    data = ShopData(large, awkward_dir)
    user_fk = ORDERS.foreign_keys[0]
    orders = collect_sorted_rows(data.stored(ORDERS))
    expected = []
    for (user_id,) in collect_sorted_rows(data.stored(USERS).select("id")):
        user_orders = [order for order in orders if order[1] == user_id]
        pages = [
            user_orders[start : start + page_size]
            for start in range(0, len(user_orders) or 1, page_size)
        ]
        expected += [
            (user_id, page_number, len(user_orders), page)
            for page_number, page in enumerate(pages, start=1)
        ]
    nested_df = nest_children(
        data.stored(USERS).select("id"), data.stored(ORDERS), ORDERS, user_fk, page_size
    )
    assert collect_sorted_rows(nested_df) == expected
