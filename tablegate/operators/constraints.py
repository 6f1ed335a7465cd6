"""Spark checks for the target's integrity constraints.

A database stops at the first violation and Parquet enforces no constraints. These checks find every violation.
They take rows in their source types and aggregate by key before joining, so a heavily duplicated
key enters a join as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.bitmaps import may_have_duplicates
from tablegate.core.joins import flag_matches, lookup, filter_by_key_ranges
from tablegate.core.session import is_small, union_all
from tablegate.functions.logic import any_of, is_true
from tablegate.functions.numbers import is_finite
from tablegate.operators.conversion import (
    as_double,
    is_out_of_range,
    stored_value,
    cast_to_stored_types,
)
from tablegate.operators.validation import passes_rules
from tablegate.spec import Field, Table

NULL = "null"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
BELOW_MINIMUM = "below_minimum"
ROUNDS_TO_ZERO = "rounds_to_zero"


class FieldCheck(NamedTuple):
    violation: str
    field: Field
    fails: Column


@cache
def field_checks(table: Table) -> list[FieldCheck]:
    """Build a check for every constraint that can be evaluated on a single value."""
    checks = []
    for field in table.fields:
        value = F.col(field.name)
        checks.append(FieldCheck(NULL, field, value.isNull()))
        if field.max_length is not None:
            checks.append(
                FieldCheck(TOO_LONG, field, F.char_length(value) > field.max_length)
            )
        if field.is_number:
            checks.append(FieldCheck(OUT_OF_RANGE, field, is_out_of_range(field)))
        if field.minimum is not None:
            number = as_double(field)
            stored_meets_minimum = is_true(stored_value(field) >= field.minimum)
            below_minimum = (
                (number < field.minimum) & is_finite(value) & ~stored_meets_minimum
            )
            if field.is_floating:
                rounds_to_zero = (number > 0) & (stored_value(field) == 0)
                checks.append(
                    FieldCheck(ROUNDS_TO_ZERO, field, below_minimum & rounds_to_zero)
                )
                below_minimum &= ~rounds_to_zero
            checks.append(FieldCheck(BELOW_MINIMUM, field, below_minimum))
    return checks


@cache
def row_violations(table: Table) -> dict[str, Column]:
    """Map each violation type to a non-null flag that is true if any field of the row has that violation."""
    conditions_by_violation: dict[str, list[Column]] = {}
    for check in field_checks(table):
        conditions_by_violation.setdefault(check.violation, []).append(check.fails)
    return {
        name: is_true(any_of(conditions))
        for name, conditions in conditions_by_violation.items()
    }


@cache
def is_sound(table: Table) -> Column:
    """Return whether a row passes the table's rules and field constraints. Key constraints are not checked."""
    return passes_rules(table) & ~any_of(row_violations(table).values())


def filter_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that pass :func:`is_sound`, cast to the stored types."""
    return cast_to_stored_types(df.where(is_sound(table)), table)


def find_field_violations(
    df: DataFrame, table: Table, violations: Sequence[str]
) -> DataFrame:
    """Return one row per input row and field with one of the given violations.

    Adds ``violation``, ``column_name`` and, depending on the field's type, ``bad_value`` or ``char_count``.
    """
    checks = [check for check in field_checks(table) if check.violation in violations]

    def build_violation_struct(check: FieldCheck) -> Column:
        value, null = F.col(check.field.name), F.lit(None)
        return F.struct(
            F.when(check.fails, check.violation).alias("violation"),
            F.lit(check.field.name).alias("column_name"),
            (value if check.field.is_number else null)
            .try_cast("double")
            .alias("bad_value"),
            F.char_length(null if check.field.is_number else value).alias("char_count"),
        )

    return (
        df.where(any_of(check.fails for check in checks))
        .select("*", F.inline(F.array(*map(build_violation_struct, checks))))
        .where(F.col("violation").isNotNull())
    )


def _count_occurrences(df: DataFrame, column: str, *group_columns: str) -> DataFrame:
    non_null = df.where(F.col(column).isNotNull())
    return non_null.groupBy(column, *group_columns).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return the duplicate keys. ``variant_count`` is 1 for exact duplicates, higher if the rows differ."""
    return (
        _count_occurrences(df, table.key, *table.value_columns)
        .groupBy(table.key)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("variant_count"))
        .where(F.col("row_count") > 1)
    )


def find_duplicate_values(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Return each duplicate value of a unique column, with the number of distinct keys that share it."""
    return (
        _count_occurrences(df, column, table.key)
        .groupBy(column)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(table.key).alias(f"{table.key}_count"),
            F.min(table.key).alias(f"min_{table.key}"),
        )
        .where(F.col("row_count") > 1)
    )


def find_stored_conflicts(df: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Match incoming keys to the stored rows they conflict with on a unique column."""
    staged_key = f"staged_{table.key}"
    stored_key = f"stored_{table.key}"
    staged = df.withColumn(staged_key, F.col(table.key)).dropna(subset=[staged_key])

    def find_conflicts(column: str) -> DataFrame:
        existing = filter_by_key_ranges(
            stored.select(column, F.col(table.key).alias(stored_key)), df, column
        )
        matched = lookup(
            _count_occurrences(staged, column, staged_key),
            existing,
            column,
            "inner",
            keys_from=staged,
        )
        return matched.select(
            F.lit(column).alias("conflict"), staged_key, stored_key, "row_count"
        )

    return union_all(map(find_conflicts, table.unique_columns))


def flag_orphans(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``<label>_missing`` per foreign key, true if the key is non-null and matches no parent row."""
    parent_keys = {
        fk.column: parents[fk.parent.name].select(F.col(fk.parent.key).alias(fk.column))
        for fk in table.foreign_keys
    }
    missing_flags = [
        (F.col(fk.column).isNotNull() & ~F.col(f"_found_{fk.column}")).alias(
            f"{fk.label}_missing"
        )
        for fk in table.foreign_keys
    ]
    return flag_matches(df, parent_keys).select(*df.columns, *missing_flags)


def is_orphan(table: Table) -> Column:
    """Return whether :func:`flag_orphans` found any parent missing."""
    return any_of(F.col(f"{fk.label}_missing") for fk in table.foreign_keys)


def _count_flags(
    flags: Mapping[str, Column], df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(*group_by).agg(
        *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    )
    return counts.unpivot(list(group_by), list(flags), "violation", "row_count").where(
        "row_count > 0"
    )


def count_row_violations(
    df: DataFrame, table: Table, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``violation`` and ``row_count`` for the field-level checks, per ``group_by`` group."""
    return _count_flags(row_violations(table), df, group_by)


def count_orphans(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``violation`` (``missing_<label>``) and ``row_count``. The table must have foreign keys."""
    flags = {
        f"missing_{fk.label}": F.col(f"{fk.label}_missing") for fk in table.foreign_keys
    }
    return _count_flags(flags, flag_orphans(df, table, parents), ())


def count_key_violations(
    df: DataFrame,
    table: Table,
    stored: DataFrame | None,
    group_by: Sequence[str] = (),
    prescreen: bool = False,
) -> DataFrame:
    """Return ``violation`` (``repeated_<column>``, ``stored_<column>``) and ``row_count``, per ``group_by`` group.

    ``prescreen`` gives the same counts and suits large loads that are usually clean: each column gets a compact
    duplicate check first, and its values are shuffled only if it may contain duplicates.
    """
    violations = []
    for column in table.unique_columns:
        counts = _count_occurrences(df, column, *group_by)
        existing = (
            None
            if stored is None
            else filter_by_key_ranges(stored.select(column), df, column)
        )
        if prescreen and not is_small(df):
            values = df.select(column)
            if not may_have_duplicates(
                values if existing is None else values.union(existing), column
            ):
                counts = counts.limit(0)
        violating_keys = {f"repeated_{column}": counts.where(F.col("row_count") > 1)}
        if existing is not None:
            # An inner join lets Spark broadcast a small load instead of shuffling the stored keys.
            violating_keys[f"stored_{column}"] = counts.join(existing, column)
        violations += [
            keys.select(*group_by, F.lit(name).alias("violation"), "row_count")
            for name, keys in violating_keys.items()
        ]
    return (
        union_all(violations)
        .groupBy(*group_by, "violation")
        .agg(F.sum("row_count").alias("row_count"))
    )


def count_violations(
    df: DataFrame, table: Table, stored: DataFrame | None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count violations of all the target's constraints except foreign keys."""
    field_counts = count_row_violations(df, table, group_by)
    return field_counts.unionByName(count_key_violations(df, table, stored, group_by))
