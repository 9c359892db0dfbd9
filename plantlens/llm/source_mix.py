"""Mix overlapping sources to target weights with as little repetition as possible.

Documents that belong to the same sources are alike, so they are summed into
one row per membership pattern. Between patterns and source targets runs a
min-cost flow: a pattern's words can be used up to ``MAX_REPEATS`` times, each
time at a higher cost, so the flow repeats words only where a target can't be
met otherwise, and spreads the repeats. The flow runs on the driver over
patterns and sources, never over documents. Each pattern's share is then
filled with whole passes over its documents and a last, partial pass in a
seeded order; one document is then added or left out where that brings the sum
nearer to the share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlens.llm.tables import small_table, written

MAX_REPEATS = 3

#: Slices of a pattern's seeded order; the running sum within a slice is the only ordered step.
SLICES = 4096

PLAN_SCHEMA = pa.schema([("pattern", pa.int64()), ("passes", pa.int32()), ("rest", pa.float64()), ("source_size", pa.int64()), ("target", pa.float64())])


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Words each source should give: all words shared by weight, no source above ``most`` times its size.

    What a capped source leaves is shared among the others by weight, until
    none is above its cap.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[k] for k in open_)
        capped = {k for k in open_ if left * weights[k] > most * sizes[k] * total}
        for k in capped or open_:
            targets[k] = float(most * sizes[k]) if capped else left * weights[k] / total
        if not capped:
            break
        left -= sum(targets[k] for k in capped)
        open_ -= capped
    return targets


@dataclass
class _Arc:
    end: int
    room: int
    cost: int
    back: int


def min_cost_flow(supplies: Sequence[int], members: Sequence[Sequence[int]], targets: Sequence[int]) -> list[dict[int, int]]:
    """Words that each pattern gives to each of its sources, cheapest first.

    ``supplies`` are the patterns' words, ``members`` their sources. The k-th
    use of a pattern's words costs k. Targets that the patterns can't reach
    are met as far as possible. All amounts are whole words, so none is too
    small to count. A source that shares no pattern with another, and has one
    pattern only, takes what it needs; the flow runs over the rest.
    """
    patterns = [0] * len(targets)
    for own in members:
        for s in own:
            patterns[s] += 1
    alone = [len(own) == 1 and patterns[own[0]] == 1 for own in members]
    rest = [p for p in range(len(supplies)) if not alone[p]]
    flows = [{own[0]: min(targets[own[0]], MAX_REPEATS * supply)} if lone else {} for supply, own, lone in zip(supplies, members, alone)]
    sources = sorted({s for p in rest for s in members[p]})
    place = {s: k for k, s in enumerate(sources)}
    for p, found in zip(rest, _flow([supplies[p] for p in rest], [[place[s] for s in members[p]] for p in rest], [targets[s] for s in sources])):
        flows[p] = {sources[k]: amount for k, amount in found.items()}
    return [{s: amount for s, amount in flow.items() if amount} for flow in flows]


def _flow(supplies: Sequence[int], members: Sequence[Sequence[int]], targets: Sequence[int]) -> list[dict[int, int]]:
    """The flow itself, by cheapest paths."""
    n, start, end = len(supplies), len(supplies) + len(targets), len(supplies) + len(targets) + 1
    arcs: list[list[_Arc]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        arcs[a].append(_Arc(b, room, cost, len(arcs[b])))
        arcs[b].append(_Arc(a, 0, -cost, len(arcs[a]) - 1))

    for p, supply in enumerate(supplies):
        for k in range(MAX_REPEATS):
            connect(start, p, supply, k)
        for s in members[p]:
            connect(p, n + s, MAX_REPEATS * supply, 0)
    for s, target in enumerate(targets):
        connect(n + s, end, target, 0)
    while True:
        costs, via, queue = {start: 0}, {}, [start]
        for a in queue:
            for k, arc in enumerate(arcs[a]):
                if arc.room > 0 and costs[a] + arc.cost < costs.get(arc.end, float("inf")):
                    costs[arc.end], via[arc.end] = costs[a] + arc.cost, (a, k)
                    queue.append(arc.end)
        if end not in costs:
            break
        path, at = [], end
        while at != start:
            a, k = via[at]
            path.append(arcs[a][k])
            at = a
        amount = min(arc.room for arc in path)
        for arc in path:
            arc.room -= amount
            arcs[arc.end][arc.back].room += amount
    flows = []
    for p in range(n):
        own = {arc.end - n: arcs[arc.end][arc.back].room for arc in arcs[p] if n <= arc.end < start}
        flows.append(own)
    return flows


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 17) -> DataFrame:
    """How often each document is taken for a mix whose sources have the given weights.

    Reads ``doc_id``, ``size`` (words) and ``sources`` (an array; a document may
    have several, and null is a source of its own). Sources in code point order,
    null last, get ``weights`` in turn, and share the sum of all sizes under
    ``source_targets``; a document counts in the size of each of its sources.
    Returns doc_id, size, sources, source_size and target (of its first source),
    repeats (0 to 3) and taken (size times repeats). Equal input gives equal
    output. A document without words or without any source is never taken.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.coalesce(F.array_distinct("sources"), F.array().cast("array<string>")).alias("sources"))
    docs = written(docs.withColumn("rank", F.xxhash64(F.lit(seed), "doc_id")), "mix")
    # Hashes leave out nulls, so a null source gets a value here.
    named = F.transform("sources", lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit("-")))
    docs = docs.withColumn("pattern", F.xxhash64(named))
    patterns = docs.groupBy("pattern", "sources").agg(F.sum("size").alias("size")).collect()
    patterns = sorted(patterns, key=lambda row: [(x is None, x or "") for x in row["sources"] or []])
    names = sorted({x for row in patterns for x in row["sources"] or []}, key=lambda x: (x is None, x or ""))
    place = {name: k for k, name in enumerate(names)}
    members = [[place[x] for x in row["sources"] or []] for row in patterns]
    sizes = [sum(row["size"] for row, own in zip(patterns, members) if k in own) for k in range(len(names))]
    shares = source_targets(sizes, [weights[k % len(weights)] for k in range(len(names))])
    flows = min_cost_flow([row["size"] for row in patterns], members, [round(share) for share in shares])
    plan = []
    for row, own, flow in zip(patterns, members, flows):
        passes = min(MAX_REPEATS, sum(flow.values()) // row["size"]) if row["size"] else 0
        rest = float(sum(flow.values()) - passes * row["size"])
        first = own[0] if own else None
        plan.append((row["pattern"], passes, rest, sizes[first] if own else 0, shares[first] if own else 0.0))
    plan = small_table(spark, plan, PLAN_SCHEMA)

    docs = docs.withColumn("slice", F.pmod("rank", F.lit(SLICES)))
    slices = docs.groupBy("pattern", "slice").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("pattern").orderBy("slice")) - F.col("n")
    slices = slices.select("pattern", "slice", before.alias("before"))
    within = Window.partitionBy("pattern", "slice").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = docs.withColumn("within", F.sum("size").over(within)).join(slices, ["pattern", "slice"]).join(F.broadcast(plan), "pattern")
    middle = F.col("before") + F.col("within") - F.col("size") / 2
    ordered = written(ordered.withColumn("extra", (F.col("size") > 0) & (middle <= F.col("rest"))), "mix")

    gaps = ordered.groupBy("pattern", "rest").agg(F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("filled"))
    gaps = gaps.select("pattern", (F.col("rest") - F.col("filled")).alias("gap"))
    change = F.abs(F.col("gap") - F.when(F.col("extra"), -F.col("size")).otherwise(F.col("size")))
    swaps = ordered.where("size > 0").join(F.broadcast(gaps), "pattern").where(change < F.abs("gap"))
    swaps = swaps.groupBy("pattern").agg(F.min(F.struct(change.alias("left"), "slice", "within")).alias("swap"))
    swapped = F.coalesce((F.col("slice") == F.col("swap.slice")) & (F.col("within") == F.col("swap.within")) & (F.col("size") > 0), F.lit(False))
    repeats = F.when(F.col("size") > 0, F.col("passes") + (F.col("extra") != swapped).cast("int")).otherwise(0)
    return (
        ordered.join(F.broadcast(swaps), "pattern", "left")
        .withColumn("repeats", F.least(repeats, F.lit(MAX_REPEATS)))
        .select("doc_id", "size", "sources", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).cast("long").alias("taken"))
    )
