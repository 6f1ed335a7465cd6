"""Tests that results remain correct after losing an executor and its shuffle output."""

from __future__ import annotations

import pytest

from tablegate.plans import checks, checks_sql, reports, reports_sql
from tests.compare import assert_same_rows, query_duckdb


def drop_first_shuffle_map_outputs(spark) -> int:
    """Unregister each shuffle's first map output to force recomputation. Return the number of outputs dropped."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().values().iterator()
    dropped_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if len(shuffle.mapStatuses()) and (map_status := shuffle.mapStatuses()[0]):
            shuffle.removeMapOutput(0, map_status.location())
            dropped_count += 1
    return dropped_count


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (checks.check_foreign_keys, checks_sql.ORPHAN_ORDERS),
        (reports.orders_at_price_then, reports_sql.ORDERS_AT_HISTORIC_PRICES),
        (reports.read_back_ordered, reports_sql.NUMBERED_ROWS),
    ],
    ids=["salted joins", "spread window", "numbered rows"],
)
def test_results_are_correct_after_partial_shuffle_recomputation(
    large, awkward_dir, job, sql
):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = job(large, awkward_dir)
    result_df.collect()
    assert drop_first_shuffle_map_outputs(large)
    assert_same_rows(result_df, query_duckdb(awkward_dir, sql))
