"""Import rows from another system, remapping their source keys to new surrogate keys in the target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import LookupTable, lookup, lookup_all
from tablegate.core.ordered import ordered_groups
from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import run_concurrently
from tablegate.functions.numbers import zero_if_null
from tablegate.operators.constraints import filter_valid_rows
from tablegate.operators.upsert import get_latest_versions
from tablegate.sources.warehouse import Transaction, Warehouse
from tablegate.spec import ForeignKey, Table, group_by_dependency_level

MAX_KEY = 2**63 - 1


def id_mapping_table_name(table: Table) -> str:
    return f"{table.name}_new_ids"


def import_with_new_keys(
    warehouse: Warehouse, tables: Sequence[Table], staged: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Append the latest valid version of each source row under a new key, for all tables in one commit.

    New keys are assigned consecutively in old-key order, after the highest stored key. Foreign keys are remapped,
    and children of dropped parents are dropped too. Rows sharing a unique value, such as an email, are
    deduplicated to the stored row with that value, or else to the row with the lowest old key.

    Returns each table's ID mapping and appends it to ``<table>_new_ids``: ``old_id``, ``new_id``, whether the row
    was ``inserted``, and its remapped foreign keys. Raises ``OverflowError`` if a new key would exceed ``MAX_KEY``.
    """
    if any(len(table.unique_columns) > 2 for table in tables):
        raise ValueError(
            "Rows can be merged by one unique column besides the key, not by several."
        )
    id_mappings: dict[str, DataFrame] = {}

    def build_parent_lookup(fk: ForeignKey) -> LookupTable:
        keys = (
            id_mappings[fk.parent.name]
            .select("old_id", "new_id")
            .toDF(fk.column, f"_new_{fk.column}")
        )
        return LookupTable(keys, fk.column, "inner")

    def import_table(table: Table) -> None:
        latest = get_latest_versions(
            filter_valid_rows(staged[table.name], table), table
        )
        joined = lookup_all(
            latest,
            map(build_parent_lookup, table.foreign_keys),
            keys_from=staged[table.name],
        )
        remapped = joined.withColumns(
            {fk.column: F.col(f"_new_{fk.column}") for fk in table.foreign_keys}
        )
        df = scratch.save(
            remapped.select(F.col(table.key).alias("old_id"), *table.value_columns)
        )
        id_mapping = _append_renumbered(transaction, table, df, scratch)
        transaction.create(id_mapping_table_name(table), id_mapping.schema)
        id_mappings[table.name] = transaction.append(
            id_mapping_table_name(table), id_mapping
        )

    with ScratchSpace(
        warehouse.spark, "import"
    ) as scratch, warehouse.transaction() as transaction:
        for level in group_by_dependency_level(tables):
            run_concurrently(
                warehouse.spark, [partial(import_table, table) for table in level]
            )
    return id_mappings


def _append_renumbered(
    transaction: Transaction, table: Table, df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    stored = transaction.read(table.name)
    new_rows = df
    natural_key = [column for column in table.unique_columns if column != table.key]
    if natural_key:
        deduplicated = (
            df.groupBy(natural_key)
            .agg(F.min_by(F.struct("*"), "old_id").alias("first"))
            .select("first.*")
        )
        new_rows = scratch.save(deduplicated.join(stored, natural_key, "left_anti"))

    (max_id,) = stored.agg(zero_if_null(F.max(table.key))).first()
    if max_id + new_rows.count() > MAX_KEY:
        raise OverflowError(
            f"There are too few keys left after the highest one of {table.name}."
        )
    numbered = (
        ordered_groups(new_rows, [], [F.col("old_id")]).with_row_number("_place").rows
    )
    inserted = transaction.append(
        table.name, numbered.withColumn(table.key, F.col("_place") + max_id), ["old_id"]
    )

    id_mapping = inserted.withColumn("inserted", F.lit(True))
    if natural_key:
        target_rows = inserted.withColumnRenamed("old_id", "_first").unionByName(
            stored, allowMissingColumns=True
        )
        matched = lookup(
            df,
            target_rows.select(*natural_key, table.key, "_first"),
            natural_key,
            "inner",
        )
        id_mapping = matched.withColumn(
            "inserted", F.col("old_id").eqNullSafe(F.col("_first"))
        )
    fk_columns = [fk.column for fk in table.foreign_keys]
    return id_mapping.select(
        "old_id", F.col(table.key).alias("new_id"), "inserted", *fk_columns
    )
