"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike an RDD checkpoint, it can be read
column by column and tells the optimizer its true size.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablegate.core.files import UniqueDirectory


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="tablegate-")).as_uri())
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> UniqueDirectory:
    return UniqueDirectory(spark, get_shared_dir(spark), label)


def save(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory without cleanup, so lazy results can read them later."""
    return save(rows, create_scratch_dir(rows.sparkSession, label).path)


class ScratchSpace:
    """Context manager that stores temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, label)
        self.path = self._folder.path

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def save(self, rows: DataFrame) -> DataFrame:
        return save(rows, UniqueDirectory(self._spark, self.path, "step").path)
