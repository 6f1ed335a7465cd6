"""Helpers for running vectorised Python on executors in size-bounded chunks."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.core import files
from tablegate.core.scratch import create_scratch_dir
from tablegate.llm.columns import text_or_empty, with_struct_fields

# Small enough that the arrays derived from one chunk fit in the CPU caches.
CHUNK_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

Columns = Mapping[str, object]

_prepared_contexts: WeakSet = WeakSet()
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def annotate(
    df: DataFrame,
    text: str | Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of text. Nulls are treated as empty strings.

    Only the text column is sent to the Python workers, and only the new columns are sent back.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in _chunk_bounds(batch, chunk_bytes):
                yield _to_record_batch(
                    func(batch[start:stop]), arrow_schema
                ).to_struct_array()
            release_memory()

    # Mark the UDF nondeterministic, or Spark evaluates it twice when its result is also used in a filter.
    udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    return with_struct_fields(df, udf(text_or_empty(text)), output_schema.names)


def map_texts(
    docs: DataFrame,
    text: str,
    func: Callable[[np.ndarray, pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ids and texts to any number of output rows. Rows with a null ``doc_id`` are dropped."""

    def process_batches(batches):
        for batch in batches:
            for start, stop in _chunk_bounds(batch["text"], chunk_bytes):
                yield func(
                    batch["doc_id"][start:stop].to_numpy(), batch["text"][start:stop]
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(text).alias("text"))
    return map_batches(
        texts.where(F.col("doc_id").isNotNull()), process_batches, schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_with_cleanup(batches):
        for batch in batches:
            yield batch
            release_memory()

    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema)
            for columns in func(iter_with_cleanup(batches))
        ),
        schema,
    )


def map_records(
    df: DataFrame, func: Callable[[dict], dict], schema: str, chunk_rows: int = 256
) -> DataFrame:
    """Map each row to one output row, for work that cannot be vectorised, such as parsing."""

    def process_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                records = [
                    func(record)
                    for record in batch.slice(start, chunk_rows).to_pylist()
                ]
                yield {
                    name: [record[name] for record in records] for name in records[0]
                }

    return map_batches(df, process_batches, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files("tablegate"), "tablegate")
    path = files.qualify_path(
        spark, f"{create_scratch_dir(spark, 'tablegate').path}.zip"
    )
    files.atomic_write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, path: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterable[tuple[int, int]]:
    """Return ``(start, stop)`` index ranges, each covering at most ``chunk_bytes`` plus the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def as_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [as_array(columns[field.name], field.type) for field in schema], schema=schema
    )
