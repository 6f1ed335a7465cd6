"""Validated, atomic loads of related tables on Spark."""

from tablegate.operators.validation import Validated, validate, validate_load
from tablegate.sources.database import Database
from tablegate.sources.feeds import read_feed
from tablegate.sources.warehouse import Warehouse
from tablegate.spec import Field, ForeignKey, Rule, Table

__all__ = [
    "Database",
    "Field",
    "ForeignKey",
    "Rule",
    "Table",
    "Validated",
    "Warehouse",
    "read_feed",
    "validate",
    "validate_load",
]
