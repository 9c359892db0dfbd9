"""Links within groups of any size, found in tasks of bounded size.

A solver looks at the members of one group at a time and tells which belong
together. A group within the limit is one unit of work. A larger one is dealt
into blocks that each also get the group's head, its smallest member: what is
joined to the head there is settled, for two settled members are joined
already. Only the unsettled ones then meet all other blocks. A dense group, of
copies for example, costs one visit per member however large it is. A large
group of members that mostly don't belong together can instead be split into
finer groups, if the caller knows how.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.llm.tables import group_bounds, map_batches, small_side, whole_groups, written

#: Takes a batch and where its groups begin; returns for each row the first row of its group that it belongs with.
Solver = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

#: Takes rows and returns them, repeated as needed, under finer groups in which all that belong together still meet.
Splitter = Callable[[DataFrame], DataFrame]

#: Visits per member from which a group is split rather than searched block by block.
SPLIT_FROM = 16


def _solved(rows: DataFrame, unit: Column, columns: list[str], solve: Solver) -> DataFrame:
    """(group, a, b, settled) for every member a but the first of its unit: b is the first member it belongs with."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            bounds = group_bounds(batch.column("unit").to_numpy())
            first = np.repeat(bounds[:-1], np.diff(bounds))
            roots, rest = solve(batch, bounds), np.flatnonzero(first != np.arange(len(first)))
            ids, groups = batch.column("doc_id").to_numpy(), batch.column("group").to_numpy()
            yield pa.record_batch({"group": groups[rest], "a": ids[rest], "b": ids[roots[rest]], "settled": roots[rest] == first[rest]})

    dealt = rows.select(unit.alias("unit"), *columns).repartition("unit").sortWithinPartitions("unit", "doc_id")
    return map_batches(dealt, work, "group long, a long, b long, settled boolean")


def group_links(rows: DataFrame, solve: Solver, limit: int, label: str, split: Splitter | None = None) -> DataFrame:
    """Links (a, b) that join all members of a group that belong together.

    ``rows`` has ``group``, ``doc_id`` and ``weight`` (longs without nulls) and
    what ``solve`` reads. It is read several times, so pass stored or cheap
    rows. A unit of work weighs up to about ``limit``, or twice that where two
    blocks meet. ``split`` is used again on its own result where that still has
    such groups, so it must come to groups whose members all belong together.
    """
    columns = rows.columns
    totals = rows.groupBy("group").agg(F.sum("weight").alias("total"), F.count("*").alias("members"), F.min("doc_id").alias("head"))
    totals = totals.where(F.col("total") > limit)
    large = written(totals.select("group", "head", "members", F.ceil(F.col("total") / limit).cast("int").alias("blocks")), f"{label}-large")
    small = _solved(rows.join(small_side(large.select("group")), "group", "left_anti"), F.col("group"), columns, solve)

    spread = rows.join(small_side(large), "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    visited = F.when(F.col("doc_id") == F.col("head"), every_block).otherwise(F.array("block"))
    first = _solved(spread.withColumn("block", F.explode(visited)), F.xxhash64("group", "block"), columns, solve)
    first = written(first, f"{label}-blocks")

    unsettled = written(first.where("not settled").select("group", F.col("a").alias("doc_id")).distinct(), f"{label}-unsettled")
    n_unsettled = unsettled.groupBy("group").agg(F.count("*").alias("n_unsettled"))
    found = small.unionByName(first)
    if split:
        visits = 2 * F.col("n_unsettled") * F.col("blocks") / F.col("members")
        scattered = written(n_unsettled.join(large, "group").where(visits > SPLIT_FROM).select("group"), f"{label}-scattered")
        if not scattered.isEmpty():
            finer = written(split(rows.join(small_side(scattered), "group", "left_semi").select(columns)), f"{label}-finer")
            n_unsettled = n_unsettled.join(scattered, "group", "left_anti")
            found = found.select("a", "b").unionByName(group_links(finer, solve, limit, label, split))
    parts = F.ceil(F.col("n_unsettled") * F.col("blocks") / F.col("members")).cast("int")
    spread = spread.join(small_side(n_unsettled), "group").withColumn("parts", parts)
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts").cast("int")
    everyone = spread.withColumn("part", F.explode(every_part))
    searching = spread.join(unsettled, ["group", "doc_id"], "left_semi").select(spread.columns)
    searching = searching.withColumn("part", part).withColumn("block", F.explode(every_block))
    second = _solved(everyone.unionByName(searching), F.xxhash64("group", "block", "part"), columns, solve)
    return found.select("a", "b").unionByName(second.select("a", "b")).where("a != b")
