"""Load valid rows and quarantine the rest instead of rejecting the whole load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import (
    LookupTable,
    lookup,
    lookup_all,
    filter_by_key_ranges,
    exclude_matching,
)
from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import run_concurrently
from tablegate.functions.logic import any_of, first_matching_label
from tablegate.operators.constraints import (
    flag_orphans,
    is_orphan,
    is_sound,
    filter_valid_rows,
)
from tablegate.operators.conversion import cast_to_stored_types
from tablegate.sources.warehouse import Snapshot, Transaction, Warehouse
from tablegate.spec import Table, group_by_dependency_level

LOADED = "loaded"
DUPLICATE = "repeat"


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def load_or_quarantine(
    warehouse: Warehouse, tables: Sequence[Table], source_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Append valid rows to each table and the rest to ``<table>_quarantine``, in one commit.

    Returns, per table, the key of every input row and the first ``outcome`` that applies:

    ``unsound``         it violates a table rule or a field constraint of the target
    ``already_stored``  its key or one of its unique values already exists in the target
    ``contradicted``    it shares its key or a unique value with a differing row that passed the checks above
    ``orphan``          one of its parents is neither stored nor loaded in this commit
    ``repeat``          it is an exact duplicate of a loaded row
    ``loaded``          none of the above
    """
    spark = warehouse.spark
    conflicts: dict[str, list[LookupTable]] = {}
    outcomes: dict[str, DataFrame] = {}

    def find_conflicts(table: Table) -> None:
        stored = transaction.read(table.name)
        conflicts[table.name] = _find_conflicting_values(
            source_dfs[table.name], table, stored, scratch
        )

    def classify_and_write(table: Table) -> None:
        labelled = _with_outcome(
            source_dfs[table.name], table, conflicts[table.name], transaction
        )
        outcomes[table.name] = _write_by_outcome(
            _resolve_duplicates(labelled, table.key, scratch), table, transaction
        )

    with ScratchSpace(
        spark, "quarantine"
    ) as scratch, warehouse.transaction() as transaction:
        run_concurrently(spark, [partial(find_conflicts, table) for table in tables])
        for level in group_by_dependency_level(tables):
            run_concurrently(
                spark, [partial(classify_and_write, table) for table in level]
            )
    return outcomes


def _find_conflicting_values(
    df: DataFrame, table: Table, stored: DataFrame, scratch: ScratchSpace
) -> list[LookupTable]:
    """Find, per unique column, the incoming values that are already stored or duplicated among new rows.

    The results are usually small enough to broadcast, which avoids shuffling the input rows to join them.
    """

    def save_per_unique_column(
        find_values: Callable[[str], DataFrame],
    ) -> dict[str, DataFrame]:
        saves = [
            partial(scratch.save, find_values(column))
            for column in table.unique_columns
        ]
        return dict(
            zip(
                table.unique_columns,
                run_concurrently(df.sparkSession, saves),
                strict=True,
            )
        )

    def find_existing_values(column: str) -> DataFrame:
        stored_values = filter_by_key_ranges(stored.select(column), df, column)
        return (
            df.select(column)
            .distinct()
            .join(stored_values, column)
            .withColumn(f"_stored_{column}", F.lit(True))
        )

    def find_duplicates(column: str) -> DataFrame:
        has_conflict = any_of(
            F.min(name) != F.max(name) for name in table.columns if name != column
        )
        counts = new_rows.groupBy(column).agg(
            has_conflict.alias(f"_disputed_{column}"), F.count("*").alias("_rows")
        )
        return counts.where(F.col("_rows") > 1).drop("_rows")

    existing = save_per_unique_column(find_existing_values)
    new_rows = exclude_matching(filter_valid_rows(df, table), existing)
    duplicates = save_per_unique_column(find_duplicates)
    return [
        LookupTable(values, column)
        for column, values in [*existing.items(), *duplicates.items()]
    ]


def _with_outcome(
    df: DataFrame, table: Table, conflicts: Sequence[LookupTable], snapshot: Snapshot
) -> DataFrame:
    """Add the ``outcome`` column. At this stage, every copy of a duplicated row is labelled ``repeat``."""
    parents = {
        fk.parent.name: snapshot.read(fk.parent.name) for fk in table.foreign_keys
    }
    outcome = first_matching_label(
        [
            (~is_sound(table), "unsound"),
            *[
                (F.col(f"_stored_{column}"), "already_stored")
                for column in table.unique_columns
            ],
            *[
                (F.col(f"_disputed_{column}"), "contradicted")
                for column in table.unique_columns
            ],
            (is_orphan(table), "orphan"),
            (F.col(f"_disputed_{table.key}").isNotNull(), DUPLICATE),
        ]
    )
    flagged = lookup_all(flag_orphans(df, table, parents), conflicts, keys_from=df)
    return flagged.select(*df.columns, outcome.otherwise(LOADED).alias("outcome"))


def _resolve_duplicates(
    labelled: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    # Materialise the row IDs before comparing them, so they stay stable across task retries.
    with_ids = scratch.save(
        labelled.withColumn("_row", F.monotonically_increasing_id())
    )
    duplicates = with_ids.where(F.col("outcome") == DUPLICATE)
    first_row_ids = duplicates.groupBy(key).agg(F.min("_row").alias("_first"))
    outcome = F.when(F.col("_row") == F.col("_first"), LOADED).otherwise(DUPLICATE)
    resolved = (
        lookup(duplicates, first_row_ids, key)
        .withColumn("outcome", outcome)
        .select(*labelled.columns)
    )
    return with_ids.where(F.col("outcome") != DUPLICATE).drop("_row").union(resolved)


def _write_by_outcome(
    labelled: DataFrame, table: Table, transaction: Transaction
) -> DataFrame:
    """Write each row to the target or its quarantine table, and return the keys and outcomes as written."""
    is_loaded = F.col("outcome") == LOADED
    transaction.create(quarantine_table_name(table), labelled.schema)
    appends = [
        partial(
            transaction.append,
            table.name,
            cast_to_stored_types(labelled.where(is_loaded), table),
        ),
        partial(
            transaction.append, quarantine_table_name(table), labelled.where(~is_loaded)
        ),
    ]
    loaded, quarantined = run_concurrently(labelled.sparkSession, appends)
    return loaded.select(table.key, F.lit(LOADED).alias("outcome")).union(
        quarantined.select(table.key, "outcome")
    )
