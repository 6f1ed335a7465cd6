"""Tests that the physical plans of reports and checks avoid unnecessary data movement and Cartesian joins."""

from __future__ import annotations

import re

import pytest

from tablegate.plans import checks, deliveries, reports
from tests.compare import get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        checks.check_not_null,
        checks.check_value_bounds,
        checks.check_storage_limits,
        deliveries.ingest_feeds,
    ],
)
def test_row_level_checks_do_not_shuffle(spark, awkward_dir, job):
    assert "Exchange" not in get_executed_plan(job(spark, awkward_dir))


def test_top_products_applies_partial_window_group_limit_before_shuffle(
    spark, awkward_dir
):
    plan = get_executed_plan(reports.top_products_per_user(spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        checks.check_key_conflicts,
        reports.attach_order_parents,
        reports.orders_at_price_then,
    ],
)
def test_large_table_plans_avoid_broadcasts_cartesian_joins_and_python_udfs(
    large, awkward_dir, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_executed_plan(job(large, awkward_dir))
    )
