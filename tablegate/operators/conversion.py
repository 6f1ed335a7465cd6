"""Conversion of incoming values to the stored types.

A double is cast to a decimal via its shortest decimal string, rounding half away from zero,
so 1.005 is stored as 1.01. An out-of-range value becomes null and never fails the job.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, IntegralType

from tablegate.functions.logic import any_of, is_true
from tablegate.spec import Field, Table

CONVERTED = "converted"
SKIPPED = "skipped"
OVERFLOW = "unfit"


@cache
def stored_value(field: Field) -> Column:
    """Cast the field to its stored type, returning null if that type cannot represent the value."""
    converted = F.col(field.name).try_cast(field.stored_as)
    bounds = _get_type_bounds(field.stored_as)
    # On overflow, try_cast throws and catches an exception, which is far slower than this bounds check.
    return F.when(as_double(field).between(*bounds), converted) if bounds else converted


def is_out_of_range(field: Field) -> Column:
    """Return whether the value is out of range for the stored type: too large, infinite or NaN."""
    fails = F.col(field.name).isNotNull() & stored_value(field).isNull()
    bounds = _get_type_bounds(field.stored_as)
    # Rounding to a decimal is expensive and only matters near the bounds.
    return (
        ~is_true(as_double(field).between(bounds[0] + 1, bounds[1] - 1)) & fails
        if bounds
        else fails
    )


def as_double(field: Field) -> Column:
    return F.col(field.name).try_cast("double")


def _get_type_bounds(data_type: DataType) -> tuple[float, float] | None:
    """Return inclusive bounds outside which the type overflows, if a double has integer precision there."""
    if isinstance(data_type, IntegerType):
        return -(2.0**31), 2.0**31 - 1
    if (
        isinstance(data_type, DecimalType)
        and (integer_digits := data_type.precision - data_type.scale) <= 15
    ):
        return -(10.0**integer_digits), 10.0**integer_digits
    return None


def is_unconvertible(table: Table) -> Column:
    """Return whether any numeric field is null or unparseable, or any integer field holds a non-integer string."""

    def is_invalid_number(field: Field) -> Column:
        value = F.col(field.name)
        is_missing = as_double(field).isNull()
        if not isinstance(field.stored_as, IntegralType):
            return is_missing
        return is_missing | (
            (F.typeof(value) == "string")
            & ~value.cast("string").rlike(r"\A\s*[+-]?\d+\s*\z")
        )

    return any_of(is_invalid_number(field) for field in table.fields if field.is_number)


def conversion_outcome(table: Table) -> Column:
    """Classify each row's conversion. ``skipped`` rows are dropped, while one ``unfit`` row fails the load."""
    has_overflow = any_of(map(is_out_of_range, table.fields))
    return (
        F.when(is_unconvertible(table), SKIPPED)
        .when(has_overflow, OVERFLOW)
        .otherwise(CONVERTED)
    )


def cast_to_stored_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's fields by name, leaving other columns unchanged."""
    return df.withColumns({field.name: stored_value(field) for field in table.fields})
