"""Commit metadata describing one version of a warehouse."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

MERGE_SEQUENCE_COLUMN = "_merge"


@dataclass
class StoredTable:
    """A table's base Parquet directories (``folders``) and its deltas since the last rewrite (``merged``).

    A delta row replaces the row with the same ``key`` and carries its merge sequence number.
    """

    columns: dict
    folders: list[str] = field(default_factory=list)
    merged: list[str] = field(default_factory=list)
    key: str | None = None
    merges: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def merged_schema(self) -> StructType:
        return self.schema.add(MERGE_SEQUENCE_COLUMN, "long")

    def newest_sql(self, delta_relation: str) -> str:
        """Build the query that selects the latest row for each key in ``delta_relation``."""
        latest_row_sql = f"max_by(struct(*), {MERGE_SEQUENCE_COLUMN}) AS newest"
        return f"SELECT newest.* FROM (SELECT {latest_row_sql} FROM {delta_relation} GROUP BY `{self.key}`)"

    def rows_sql(self, base_relation: str, delta_relation: str) -> str:
        """Build the merge-on-read query for the table's current rows from its base and delta relations."""
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        unchanged_sql = f"SELECT {columns} FROM {base_relation} LEFT ANTI JOIN {delta_relation} USING (`{self.key}`)"
        return f"{unchanged_sql} UNION ALL SELECT {columns} FROM ({self.newest_sql(delta_relation)})"


@dataclass
class Commit:
    """A snapshot of the warehouse at one version. ``views`` maps each view name to its defining statement."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)
    namespace: str | None = None

    @classmethod
    def from_json(cls, fields: dict) -> Commit:
        return cls(
            **fields
            | {
                "tables": {
                    name: StoredTable(**table)
                    for name, table in fields["tables"].items()
                }
            }
        )
