"""Backfill a streaming job from saved batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import run_concurrently, union_all


def replay_batches(
    dfs: Mapping[str, DataFrame],
    start_query: Callable[[dict[str, DataFrame]], StreamingQuery],
    num_runs: int = 2,
) -> None:
    """Write ``dfs`` to landing directories in ``num_runs`` increments, in ascending ``batch_id`` order.

    After each increment, ``start_query`` receives the landing directories as streams, keyed like ``dfs``,
    and its query runs until it has caught up, as a scheduled job would.
    """
    batch_ids_df = union_all(df.select("batch_id") for df in dfs.values())
    spark = batch_ids_df.sparkSession
    min_id, max_id = (
        bound or 0
        for bound in batch_ids_df.agg(F.min("batch_id"), F.max("batch_id")).first()
    )
    cutoffs = [
        min_id + (max_id - min_id) * run // num_runs for run in range(1, num_runs + 1)
    ]

    with ScratchSpace(spark, "landing") as landing:
        landing_dirs = {name: f"{landing.path}/{name}" for name in dfs}
        is_written = F.lit(False)
        for cutoff in cutoffs:
            within_cutoff = F.col("batch_id") <= cutoff
            writers = {
                name: df.where(within_cutoff & ~is_written).write
                for name, df in dfs.items()
            }
            run_concurrently(
                spark,
                [
                    partial(writers[name].parquet, landing_dirs[name], "append")
                    for name in dfs
                ],
            )
            is_written = within_cutoff
            streams = {
                name: spark.readStream.schema(df.schema).parquet(landing_dirs[name])
                for name, df in dfs.items()
            }
            start_query(streams).awaitTermination()
