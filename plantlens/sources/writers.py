"""Writing typed tables: create, append by column name, replace.

Appends align the incoming rows to the target schema *by name* (a
positional insert silently swaps columns of equal type), cast each column to
its declared type, and fill declared columns the input lacks with nulls. An
input column the schema does not declare is an error rather than a silent
drop.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.session import scratch_path


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the schema's columns, in its order and types."""
    declared = set(schema.fieldNames())
    extra = [c for c in df.columns if c not in declared]
    if extra:
        raise ValueError(f"columns not in the target schema: {extra}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed table at ``path``, replacing what is there."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Append the result of a query to a typed table, matching columns by name."""
    writer = align_to_schema(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_values(
    spark: SparkSession, rows: Iterable[tuple], path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> None:
    """Append literal rows (in schema order) to a typed table."""
    append_rows(spark.createDataFrame(list(rows), schema), path, schema, partition_by)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``, replacing the previous contents; reruns leave the same table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table written at ``path``, with its columns in the schema's order."""
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    What follows starts from the written rows, so nothing upstream runs twice
    and a lost executor costs only its own tasks.
    """
    path = scratch_path(df.sparkSession, label)
    replace_table(df, path)
    return read_back(df.sparkSession, path, df.schema)
