"""Helpers for combining conditions and columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [F.lit(False)])


def is_true(condition: Column | str) -> Column:
    """Treat null as false, so that a filter and its negation together cover every row."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive named columns in a generator so that each is evaluated once per row.

    Spark would otherwise inline them into every downstream filter, but it does not push those below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def first_matching_label(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    first_case, *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(*first_case)
    )
