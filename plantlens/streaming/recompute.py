"""Exactly-once keyed merges for file streams, by staging and partition recompute.

Parquet has no MERGE, and the merge rules here are not per-row upserts: a
late exact repeat must change nothing, a late second version of a key must
turn an accepted row into two quarantined ones. Both follow if every output
partition is always a pure function of *all* input rows that belong to it.

Each micro-batch therefore

1. appends its raw rows to a staging table partitioned by (partition key,
   batch id) - written with dynamic partition overwrite, so a batch replayed
   after a failure replaces exactly its own earlier files;
2. finds the partition keys it touched (a handful of values per batch);
3. re-reads the staged rows of just those partitions (partition pruning) and
   rewrites the corresponding output partitions, again with dynamic
   partition overwrite.

Progress lives in the stream's checkpoint; together with the idempotent
writes this gives exactly-once results across stops, restarts and lost
executors. The partition key must keep every row that can interact (same
key, same group) in one partition: the calendar day for readings, an id
bucket for runs.

Every output is defined on *distinct* rows, so the staged rows may be
compacted at any time the stream is stopped: :func:`compact_stage` writes
their distinct rows, as one batch per partition, into a fresh staging
generation and moves the generation pointer to it. Later runs read only the
new generation; earlier generations are left for the operator to remove.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch"
GENERATION = "stage_generation"
COMPACTED_BATCH = -1


@dataclass
class PartitionedOutput:
    """An output table recomputed per partition from the staged rows of that partition."""

    path: str
    compute: Callable[[DataFrame], DataFrame]


@dataclass
class RecomputeSink:
    """``foreachBatch`` handler staging each batch and recomputing the partitions it touched."""

    stage_path: str
    schema: T.StructType
    partition_col: str
    partition_expr: Column
    partition_type: T.DataType
    outputs: list[PartitionedOutput] = field(default_factory=list)

    def staged_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [T.StructField(self.partition_col, self.partition_type), T.StructField(BATCH_COL, T.LongType())]
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.select(
            *self.schema.fieldNames(),
            self.partition_expr.alias(self.partition_col),
            F.lit(batch_id).cast("long").alias(BATCH_COL),
        )
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col, BATCH_COL)
            .parquet(self.stage_path)
        )
        touched = [
            r[0]
            for r in spark.read.schema(self.staged_schema())
            .parquet(self.stage_path)
            .where(F.col(BATCH_COL) == batch_id)
            .select(self.partition_col)
            .distinct()
            .collect()
        ]
        if not touched:
            return
        rows = self.read_partitions(spark, touched)
        for out in self.outputs:
            (
                out.compute(rows)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.partition_col)
                .parquet(out.path)
            )

    def read_partitions(self, spark: SparkSession, values: list) -> DataFrame:
        """Staged raw rows of the given partitions, across all batches."""
        part = F.col(self.partition_col)
        present = [v for v in values if v is not None]
        cond = part.isin(present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | part.isNull()
        return (
            spark.read.schema(self.staged_schema())
            .parquet(self.stage_path)
            .where(cond)
            .drop(BATCH_COL)
        )


def _generation(spark: SparkSession, state_root: str) -> int:
    try:
        row = spark.read.text(f"{state_root.rstrip('/')}/{GENERATION}").first()
    except AnalysisException:
        return 0
    return int(row[0]) if row else 0


def current_stage(spark: SparkSession, state_root: str) -> str:
    """The staging folder the stream under ``state_root`` currently reads and appends to."""
    return f"{state_root.rstrip('/')}/staged-{_generation(spark, state_root)}"


def compact_stage(
    spark: SparkSession, state_root: str, schema: T.StructType, partition_col: str, partition_type: T.DataType
) -> str:
    """Rewrite the staged rows of a stopped stream as their distinct rows, one batch per partition.

    The rows go to a new staging generation, and the pointer moves to it only
    after the write has finished, so a failed compaction leaves the current
    generation in use. Returns the new staging folder.
    """
    root = state_root.rstrip("/")
    generation = _generation(spark, state_root)
    old = f"{root}/staged-{generation}"
    new = f"{root}/staged-{generation + 1}"
    staged_schema = T.StructType(
        list(schema.fields)
        + [T.StructField(partition_col, partition_type), T.StructField(BATCH_COL, T.LongType())]
    )
    (
        spark.read.schema(staged_schema)
        .parquet(old)
        .drop(BATCH_COL)
        .distinct()
        .withColumn(BATCH_COL, F.lit(COMPACTED_BATCH).cast("long"))
        .write.mode("overwrite")
        .partitionBy(partition_col, BATCH_COL)
        .parquet(new)
    )
    spark.createDataFrame([(str(generation + 1),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/{GENERATION}"
    )
    return new


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``, as they appear."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_completion(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
