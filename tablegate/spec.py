"""Table declarations.

A table is declared once. Its CSV schema, validation, integrity checks and database DDL
are all derived from that declaration. Violations have two severities:

* a failed :class:`Rule` or a missing parent rejects *the row*, and the load continues;
* a :class:`Field` constraint violation or a duplicate key aborts *the whole load*.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

# Row statuses assigned by validation. A rule may define a custom status.
VALID = "valid"
INVALID = "invalid"
INCOMPLETE = "incomplete"


@dataclass(frozen=True)
class Field:
    """A required column.

    ``read_as`` is the source data type, if it differs from ``stored_as``.
    ``max_length`` counts code points. ``minimum`` is inclusive and applies to the stored value.
    """

    name: str
    stored_as: DataType
    read_as: DataType | None = None
    max_length: int | None = None
    minimum: int | Decimal | None = None
    unique: bool = False

    @property
    def incoming_type(self) -> DataType:
        return self.read_as or self.stored_as

    @property
    def is_number(self) -> bool:
        return isinstance(self.stored_as, NumericType)

    @property
    def is_floating(self) -> bool:
        """Whether incoming values can be NaN or infinite."""
        return isinstance(self.incoming_type, (DoubleType, FloatType))


@dataclass(frozen=True)
class Rule:
    """A validation rule for one input column. Rows that fail it get this ``reason`` and ``status``."""

    reason: str
    column: str
    passes: Callable[[Column], Column]
    status: str = INVALID


@dataclass(frozen=True)
class ForeignKey:
    """``column`` references the key of ``parent``. ``label`` identifies the parent in derived column names."""

    column: str
    parent: Table
    label: str


@dataclass(frozen=True)
class Table:
    """A table with a primary key. ``tie_break`` orders equally recent versions of a row, greatest last."""

    name: str
    fields: tuple[Field, ...]
    key: str = "id"
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    tie_break: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def unique_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.unique or field.name == self.key
        ]

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.stored_as) for field in self.fields]
        )

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max((fk.parent.depth + 1 for fk in self.foreign_keys), default=0)


def group_by_dependency_level(tables: Sequence[Table]) -> list[list[Table]]:
    """Group tables by dependency depth, parents first, so each table depends only on earlier groups."""
    depths = sorted({table.depth for table in tables})
    return [[table for table in tables if table.depth == depth] for depth in depths]


def sort_by_dependency(tables: Sequence[Table]) -> list[Table]:
    return sorted(tables, key=lambda table: table.depth)
