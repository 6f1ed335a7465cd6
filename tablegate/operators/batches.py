"""Load a backlog of batches in order, committing each one atomically.

Loading them one by one would scan the backlog and the stored keys once per batch. However, whether a batch is
accepted depends on earlier batches only through the keys they share, so a whole group of batches is validated
and checked at once. The accepted batches are written together, and each gets its own commit.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.files import UniqueDirectory
from tablegate.core.scratch import ScratchSpace, keep, save
from tablegate.core.session import run_concurrently, union_all
from tablegate.operators.constraints import count_violations
from tablegate.operators.conversion import cast_to_stored_types
from tablegate.operators.validation import validate
from tablegate.report import LoadReport, Violation
from tablegate.sources.warehouse import Snapshot, Warehouse
from tablegate.spec import VALID, Table, group_by_dependency_level

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"

# Each batch in a group takes one bit of a mask stored in a signed 64-bit integer.
BATCH_GROUP_SIZE = 63


@dataclass(frozen=True)
class BatchLoadResult:
    """Load reports in ascending batch id order, and each table's inserted rows with their ``batch_id``.

    The reports count only valid rows.
    """

    reports: dict[int, LoadReport]
    inserted: dict[str, DataFrame]


def find_batch_violations(
    tables: Sequence[Table],
    source_dfs: Mapping[str, DataFrame],
    existing_dfs: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Return every constraint ``violation`` per table, checking each batch independently against existing rows."""
    valid_dfs = _validate_batches(tables, source_dfs, partial(keep, label="valid"))
    return {
        table.name: count_violations(df, table, existing_dfs[table.name], [BATCH_ID])
        for table, df in valid_dfs.items()
    }


def load_batches(
    warehouse: Warehouse,
    tables: Sequence[Table],
    source_dfs: Mapping[str, DataFrame],
    batch_ids: Sequence[int],
    group_size: int = BATCH_GROUP_SIZE,
) -> BatchLoadResult:
    """Load batches in ascending id order, with the same result as running one validated load per batch.

    A rejected batch is logged, writes nothing to the warehouse and does not block later batches.
    """
    if not 0 < group_size <= BATCH_GROUP_SIZE:
        raise ValueError(f"A wave holds 1 to {BATCH_GROUP_SIZE} batches.")
    sorted_ids = sorted(set(batch_ids))
    results = [
        _load_batch_group(
            warehouse, tables, source_dfs, sorted_ids[start : start + group_size]
        )
        for start in range(0, len(sorted_ids) or 1, group_size)
    ]
    return BatchLoadResult(
        {
            batch_id: report
            for result in results
            for batch_id, report in result.reports.items()
        },
        {
            table.name: union_all(result.inserted[table.name] for result in results)
            for table in tables
        },
    )


def _load_batch_group(
    warehouse: Warehouse,
    tables: Sequence[Table],
    source_dfs: Mapping[str, DataFrame],
    batch_ids: list[int],
) -> BatchLoadResult:
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    output_dir = UniqueDirectory(spark, warehouse.data_folder, "batches").path

    def write_accepted_batches(table: Table) -> tuple[str, DataFrame]:
        df = cast_to_stored_types(
            valid_dfs[table].where(F.col(BATCH_ID).isin(accepted_ids)), table
        )
        return table.name, save(df, f"{output_dir}/{table.name}", [BATCH_ID])

    with ScratchSpace(spark, "batches") as scratch:
        group_dfs = {
            name: df.where(F.col(BATCH_ID).isin(batch_ids))
            for name, df in source_dfs.items()
        }
        valid_dfs = _validate_batches(tables, group_dfs, scratch.save)
        reports = _build_load_reports(valid_dfs, snapshot, batch_ids)
        accepted_ids = [
            batch_id for batch_id, report in reports.items() if report.committed
        ]
        inserted = dict(
            run_concurrently(
                spark, [partial(write_accepted_batches, table) for table in tables]
            )
        )

    for batch_id, report in reports.items():
        if not report.committed:
            log.warning(
                "Batch %d was refused. %s",
                batch_id,
                "; ".join(map(str, report.violations)),
            )
            continue
        with warehouse.transaction(based_on=snapshot) as transaction:
            for name in filter(report.inserted, inserted):
                transaction.adopt(name, f"{output_dir}/{name}/{BATCH_ID}={batch_id}")
        snapshot = transaction
        log.info(
            "Batch %d was committed: %s.",
            batch_id,
            {name: report.inserted(name) for name in inserted},
        )
    return BatchLoadResult(reports, inserted)


def _validate_batches(
    tables: Sequence[Table],
    source_dfs: Mapping[str, DataFrame],
    materialise: Callable[[DataFrame], DataFrame],
) -> dict[Table, DataFrame]:
    """Validate each batch as an independent load and ``materialise`` the valid rows of each table."""
    valid_dfs: dict[str, DataFrame] = {}

    def validate_table(table: Table) -> None:
        df = source_dfs[table.name].select(*table.columns, BATCH_ID)
        valid_dfs[table.name] = materialise(
            validate(df, table, valid_dfs, [BATCH_ID]).valid
        )

    for level in group_by_dependency_level(tables):
        spark = source_dfs[level[0].name].sparkSession
        run_concurrently(spark, [partial(validate_table, table) for table in level])
    return {table: valid_dfs[table.name] for table in tables}


def _build_load_reports(
    valid_dfs: Mapping[Table, DataFrame], snapshot: Snapshot, batch_ids: list[int]
) -> dict[int, LoadReport]:
    """Accept or reject each batch, reporting its per-table row counts, violations and key conflicts."""
    reports = {
        batch_id: LoadReport({table.name: {VALID: 0} for table in valid_dfs})
        for batch_id in batch_ids
    }
    conflicts_by_table: dict[str, dict[int, set[int]]] = {}

    def count_rows(table: Table) -> None:
        for batch_id, row_count in valid_dfs[table].groupBy(BATCH_ID).count().collect():
            reports[batch_id].counts[table.name][VALID] = row_count

    def find_violations(table: Table) -> None:
        violations = count_violations(
            valid_dfs[table], table, snapshot.read(table.name), [BATCH_ID]
        )
        for batch_id, violation, row_count in violations.collect():
            reports[batch_id].violations.append(
                Violation(table.name, violation, row_count)
            )

    def find_conflicts(table: Table) -> None:
        conflicts_by_table[table.name] = _find_conflicting_batches(
            valid_dfs[table], table, batch_ids
        )

    steps = [
        partial(step, table)
        for table in valid_dfs
        for step in (count_rows, find_violations, find_conflicts)
    ]
    run_concurrently(snapshot.spark, steps)

    committed_ids: set[int] = set()
    for batch_id, report in reports.items():
        for name, conflicts in conflicts_by_table.items():
            conflicting_ids = sorted(conflicts[batch_id] & committed_ids)
            report.violations += [
                Violation(name, f"key taken by batch {other_id}", None)
                for other_id in conflicting_ids
            ]
        report.violations.sort()
        if report.committed:
            committed_ids.add(batch_id)
    return reports


def _find_conflicting_batches(
    df: DataFrame, table: Table, batch_ids: list[int]
) -> dict[int, set[int]]:
    """Map each batch to the batches with which it shares a key or a unique column value.

    Build a bitmask of the batches containing each value, then OR together the masks that include each batch.
    This avoids a self-join, no matter how many batches share a value.
    """
    if not batch_ids:
        return {}
    batch_index = (
        F.array_position(F.lit(batch_ids).cast("array<bigint>"), F.col(BATCH_ID)) - 1
    )
    batch_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), batch_index.cast("int")
    )
    value_masks = union_all(
        df.groupBy(column).agg(F.bit_or(batch_bit).alias("mask")).drop(column)
        for column in table.unique_columns
    )
    mask_exprs = [
        f"bit_or(mask) FILTER (WHERE getbit(mask, {index}) = 1)"
        for index in range(len(batch_ids))
    ]
    conflict_masks = (
        value_masks.where("bit_count(mask) > 1").selectExpr(*mask_exprs).first()
    )
    return {
        batch_id: {
            other_id
            for index, other_id in enumerate(batch_ids)
            if (mask or 0) >> index & 1
        }
        for batch_id, mask in zip(batch_ids, conflict_masks, strict=True)
    }
