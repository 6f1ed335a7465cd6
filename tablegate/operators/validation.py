"""Row validation: completeness, table rules and referential integrity.

Each row is tagged once, so the valid and rejected rows are two filters on the same DataFrame and
their union always equals the input. Only foreign key checks require a join.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablegate.core.bitmaps import (
    key_bitmask,
    block_index,
    estimate_blocks,
    has_key,
    is_integer,
)
from tablegate.core.joins import LookupTable, lookup_all
from tablegate.core.scratch import save
from tablegate.core.session import is_small, max_broadcast_rows
from tablegate.functions.logic import all_of, first_matching_label, is_true
from tablegate.spec import (
    INCOMPLETE,
    INVALID,
    VALID,
    Field,
    ForeignKey,
    Rule,
    Table,
    sort_by_dependency,
)

log = logging.getLogger(__name__)

MISSING_PARENT = "missing_parent"

# A block of parent keys takes three 64-bit words: its index, the seen-key bitmap and the valid-key bitmap.
BLOCK_BYTES = 24


def is_missing(field: Field) -> Column:
    """Check for null, or NaN in a floating-point field. Empty strings do not count as missing."""
    value = F.col(field.name)
    return value.isNull() | F.isnan(value) if field.is_floating else value.isNull()


@cache
def is_complete(table: Table) -> Column:
    return all_of(~is_missing(field) for field in table.fields)


@cache
def passes_rules(table: Table) -> Column:
    """Check that a row is complete and passes every rule. Foreign keys are not checked."""
    return all_of([is_complete(table), *map(_passes_rule, table.rules)])


def drop_incomplete(df: DataFrame, table: Table) -> DataFrame:
    return df.where(is_complete(table))


def get_statuses(table: Table) -> list[str]:
    """Return all possible validation statuses for this table."""
    return list(
        dict.fromkeys(
            [VALID, INVALID, INCOMPLETE, *[rule.status for rule in table.rules]]
        )
    )


def _passes_rule(rule: Rule) -> Column:
    return is_true(rule.passes(F.col(rule.column)))


@dataclass(frozen=True)
class Validated:
    """Input rows with their validation results.

    ``rows`` has the input columns, ``status`` and ``reason``, which is null for a valid row. Each
    foreign key adds ``<label>_ok`` (a valid parent has that key) and ``<label>_seen``
    (any parent row has it).
    """

    table: Table
    rows: DataFrame
    columns: Sequence[str]

    @property
    def valid(self) -> DataFrame:
        return self.with_status(VALID)

    @property
    def invalid(self) -> DataFrame:
        """Complete rows that lack a parent or fail a rule, excluding rules with a custom status."""
        return self.with_status(INVALID)

    @property
    def rejected(self) -> DataFrame:
        """All rows that are not valid, including their validation columns."""
        return self.rows.where(F.col("status") != VALID)

    def with_status(self, status: str) -> DataFrame:
        return self.rows.where(F.col("status") == status).select(*self.columns)

    def detailed_reason(self) -> Column:
        """Return ``reason`` with missing parents reported as ``rejected_<label>`` or ``unknown_<label>``."""
        cases = [(F.col("reason") != MISSING_PARENT, F.col("reason"))]
        for fk in self.table.foreign_keys:
            cases.append((~F.col(f"{fk.label}_seen"), f"unknown_{fk.label}"))
            cases.append((~F.col(f"{fk.label}_ok"), f"rejected_{fk.label}"))
        return first_matching_label(cases).alias("reason")

    def count(self) -> dict[str, int]:
        """Return and log row counts by status. Reads only the columns that determine the status."""
        counts = (
            self.rows.agg(*count_by_status(get_statuses(self.table))).first().asDict()
        )
        log.info("Validated %s: %s.", self.table.name, counts)
        return counts

    def save(self, path: str) -> tuple[Validated, dict[str, int]]:
        """Write the rows partitioned by status and log their counts, in a single pass.

        Returns the materialized results, which can be reused without recomputation, and the counts.
        """
        observation = Observation()
        saved_df = save(
            self.rows.observe(observation, *count_by_status(get_statuses(self.table))),
            path,
            ["status"],
        )
        log.info("Validated %s into %s: %s.", self.table.name, path, observation.get)
        return replace(self, rows=saved_df), observation.get


def count_by_status(statuses: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col("status") == status).alias(status) for status in statuses]


def validate(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, Validated | DataFrame] | None = None,
    scope: Sequence[str] = (),
    sample_df: DataFrame | None = None,
    large_parents: Collection[str] = (),
    parent_blocks: Mapping[str, int] | None = None,
) -> Validated:
    """Tag each row with its validation result. Duplicate rows are kept, and duplicate parents cause no fan-out.

    ``parents`` maps each parent table name to validated rows, or to a DataFrame whose rows are all treated
    as valid. ``scope`` lists additional join keys that a row and its parent must share, such as a batch id.
    ``sample_df`` is used to detect hot keys when the input is expensive to read; see :func:`lookup_all`.
    ``large_parents`` names parents with too many keys to broadcast, regardless of their file size.
    ``parent_blocks`` holds precomputed :func:`estimate_blocks` results, to avoid scanning those parents twice.
    """
    tagged_df, lookups = df, []
    for fk in table.foreign_keys:
        parent = (parents or {})[fk.parent.name]
        is_valid = F.lit(True)
        if isinstance(parent, Validated):
            parent = parent.rows
            is_valid = F.col("status") == VALID
        join_key = (
            F.col(fk.parent.key)
            .try_cast(df.schema[fk.column].dataType)
            .alias(fk.column)
        )
        keys_df = parent.select(*scope, join_key, is_valid.alias("_valid"))
        validity_df = keys_df.groupBy(*scope, fk.column).agg(
            F.max("_valid").alias(f"{fk.label}_ok")
        )
        is_large = fk.parent.name in large_parents
        block_count = (parent_blocks or {}).get(fk.parent.name)
        if (
            is_large
            or is_small(validity_df)
            or is_small(df)
            or not _can_broadcast_bitmaps(keys_df, fk, scope, block_count)
        ):
            lookups.append(
                LookupTable(validity_df, [*scope, fk.column], is_large=is_large)
            )
        else:
            tagged_df = _look_up_in_bitmaps(tagged_df, keys_df, fk, scope)

    tagged_df = lookup_all(tagged_df, lookups, keys_from=df, sample=sample_df)
    return Validated(
        table, tagged_df.withColumns(_build_validation_columns(table)), df.columns
    )


def _can_broadcast_bitmaps(
    keys_df: DataFrame, fk: ForeignKey, scope: Sequence[str], block_count: int | None
) -> bool:
    """Estimate whether a parent's key bitmaps are small enough to broadcast. This never affects the results."""
    max_blocks = max_broadcast_rows(keys_df.sparkSession, BLOCK_BYTES)
    if not max_blocks or not is_integer(keys_df, fk.column):
        return False
    if block_count is None:
        (block_count,) = keys_df.agg(estimate_blocks(F.col(fk.column), *scope)).first()
    return block_count <= max_blocks


def _look_up_in_bitmaps(
    df: DataFrame, keys_df: DataFrame, fk: ForeignKey, scope: Sequence[str]
) -> DataFrame:
    """Add ``<label>_ok``, which is null for an unknown parent, without shuffling ``df``."""
    key = F.col(fk.column)
    bitmaps_df = keys_df.groupBy(*scope, block_index(key).alias("_block")).agg(
        F.bit_or(key_bitmask(key)).alias("_seen_keys"),
        F.bit_or(F.when(F.col("_valid"), key_bitmask(key)).otherwise(0)).alias(
            "_valid_keys"
        ),
    )
    joined_df = df.withColumn("_block", block_index(key)).join(
        F.broadcast(bitmaps_df), [*scope, "_block"], "left"
    )
    has_valid_parent = F.when(
        has_key(F.col("_seen_keys"), key), has_key(F.col("_valid_keys"), key)
    )
    return joined_df.withColumn(f"{fk.label}_ok", has_valid_parent).drop(
        "_block", "_seen_keys", "_valid_keys"
    )


@cache
def _build_validation_columns(table: Table) -> dict[str, Column]:
    """Build the validation result columns. Expects ``<label>_ok`` to be null for an unknown parent."""
    columns = {}
    failures = [(~is_complete(table), INCOMPLETE, INCOMPLETE)]
    failures += [
        (~_passes_rule(rule), rule.reason, rule.status) for rule in table.rules
    ]
    for fk in table.foreign_keys:
        ok_column = f"{fk.label}_ok"
        columns |= {
            f"{fk.label}_seen": F.col(ok_column).isNotNull(),
            ok_column: is_true(ok_column),
        }
        failures.append((~columns[ok_column], MISSING_PARENT, INVALID))
    status = first_matching_label((failed, status) for failed, _, status in failures)
    reason = first_matching_label((failed, reason) for failed, reason, _ in failures)
    return columns | {"status": status.otherwise(VALID), "reason": reason}


def validate_load(
    dfs: Mapping[str, DataFrame],
    tables: Sequence[Table],
    scope: Sequence[str] = (),
    samples: Mapping[str, DataFrame] | None = None,
) -> dict[str, Validated]:
    """Validate related tables in dependency order, so that rejecting a parent also rejects its children."""
    validated: dict[str, Validated] = {}
    for table in sort_by_dependency(tables):
        sample_df = (samples or {}).get(table.name)
        validated[table.name] = validate(
            dfs[table.name], table, validated, scope, sample_df
        )
    return validated
