"""Keyed loading: split raw rows into accepted rows and quarantined rows with a reason.

A raw table is de-duplicated (exact repeats are one row), then every distinct
row is checked in a fixed order: a null key part, then the row checks the
caller passes, then a key held by more than one distinct row. The first
failing check is the row's ``reason``; accepted rows have none.

Plan shape, chosen for skewed input:

* Repeats are removed first by an aggregate over the whole row, which Spark
  partially applies inside each task before the shuffle - so even a group of
  copies holding a large share of the table is one row by the time it moves.
* Rows with a null key part are rejected as they are; in the per-key step a
  hash of the whole row spreads them, so a flood of id-less rows cannot pile
  up in one task, and the raw table is read once.
* The remaining distinct rows are counted per key with a window. A key's
  partition holds only the distinct versions of one record (one sensor at one
  instant, one run id), so it stays small however skewed other columns are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.operators.keys import any_null

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def classify_rows(
    raw: DataFrame,
    keys: Sequence[str],
    row_checks: Sequence[tuple[str, Column]] = (),
    conflict_reason: str = DUPLICATE_KEY,
) -> DataFrame:
    """Distinct rows of ``raw`` with ``reason`` (null when accepted) and ``_copies`` (raw rows per distinct row).

    ``row_checks`` are (reason, failing-condition) pairs evaluated after the
    null-key check and before the duplicate-key check.
    """
    keys = list(keys)
    cols = raw.columns
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    spread = F.when(any_null(keys), F.xxhash64(*cols))
    variants = F.count(F.lit(1)).over(Window.partitionBy(*keys, spread))
    reason = F.when(any_null(keys), F.lit(NULL_KEY))
    for name, failing in row_checks:
        reason = reason.when(failing, F.lit(name))
    return rows.select(*cols, reason.when(variants > 1, F.lit(conflict_reason)).alias("reason"), "_copies")


@dataclass
class LoadResult:
    """Accepted rows and quarantined rows of one load, sharing one classification."""

    classified: DataFrame
    columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNull()).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNotNull()).select(*self.columns, "reason")


def write_load(
    result: LoadResult,
    accepted_path: str,
    quarantine_path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write accepted and quarantined rows; a rerun replaces both tables.

    The classification is persisted (memory, spilling to disk) so the two
    writes share one pass over the raw input; lost blocks are recomputed
    from lineage.
    """
    classified = result.classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = result.accepted
        if partition_by:  # rows of one folder meet in few tasks, so it gets few files
            accepted = accepted.hint("rebalance", *map(F.col, partition_by))
        writer = accepted.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(accepted_path)
        result.rejected.write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
