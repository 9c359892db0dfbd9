"""Small helpers that keep corpus jobs recoverable and their broadcasts bounded."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.known_words import release
from plantlens.session import scratch_path

#: A side of a join is broadcast up to this many rows of a few narrow columns.
BROADCAST_ROWS = 500_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the stored rows: nothing upstream runs twice, and a
    lost executor costs only its own tasks. The folder belongs to the run; the
    owner of the checkpoint folder clears it.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows; else as it is, for a shuffled join.

    Counting reads ``df`` once more, so pass stored or cheap rows. Both ways
    give the same result.
    """
    return F.broadcast(df) if len(df.select(F.lit(1)).limit(limit + 1).groupBy().count().where(F.col("count") <= limit).take(1)) else df


def small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A few rows from the driver as a table.

    They go as Arrow data. From a list, Spark would start further Python workers
    on every executor to read them, next to those that work on texts.
    """
    columns = zip(*rows) if rows else [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema))


def give_back() -> None:
    """Hand memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema, keep: str | None = None
) -> DataFrame:
    """``df.mapInArrow(work, schema)`` whose workers hand free memory back after each batch and at the end.

    Workers live next to the executor's own memory, also while they are idle.
    What a process holds for later tasks goes too, unless ``keep`` names it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release(keep)

        def fed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                del batch
                give_back()

        try:
            yield from work(fed())
        finally:
            give_back()

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-cut batches sorted by their first column, a long, so that no group is split between two."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where groups of equal values start in a sorted array, with its length at the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
