"""Column expressions for prices and amounts. Monetary values stay decimal; only means and ratios are doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)

# A floating-point CSV field: decimal or scientific notation with optional spaces, or NaN, Inf or -Inf.
FLOAT_PATTERN = r"\A(?: *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *|NaN|-?Inf)\z"


def parse_float(text: Column) -> Column:
    """Parse a double, returning null if invalid. A plain cast would also accept Java literals such as ``4f``."""
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(number.try_cast("double")) < math.inf


def to_money(amount: Column) -> Column:
    return amount.cast(MONEY)


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or 0 if the denominator is null or not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to seconds since the Unix epoch, regardless of the session time zone."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(20,6)")
