"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.tables import written


#: A node with more than one in this many of all pairs is joined by broadcast; there are fewer than this many.
HUBS = 1000


def _towards_least(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """For every distinct (node, near) pair, the smallest neighbour of its node, or the node if smaller.

    ``n_pairs`` is at least the number of pairs. A hub of many pairs gets its
    neighbour where the pairs lie; the pairs are then dealt out by their other end.
    """
    least = pairs.groupBy("node").agg(F.min("near").alias("least"), F.count("*").alias("degree"))
    is_hub = F.col("degree") > n_pairs / HUBS
    hubs = F.broadcast(least.where(is_hub).select("node", F.col("least").alias("hub_least")))
    others = least.where(~is_hub).select(F.col("node").alias("key"), "least")
    keyed = pairs.join(hubs, "node", "left").withColumn("key", F.when(F.col("hub_least").isNull(), F.col("node")).otherwise(F.col("near")))
    return keyed.join(others, "key", "left").select("node", "near", F.least("node", F.coalesce("hub_least", "least")).alias("least"))


def _ends(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Each row's ``pairs`` of columns as rows (node, near), from one pass over ``df``."""
    return df.select(F.inline(F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a, b in pairs))))


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) for each node that ``links`` (a, b) joins to another; a component is its smallest node.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours to the smallest one, then its smaller neighbours. Links
    turn into stars around the smallest node after a logarithmic number of
    rounds. Each contraction aggregates and joins by node and is stored, so no
    task holds a component, and plans stay small: one over both contractions
    would repeat the first wherever the second reads it. Self links and null
    ends are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    links, before = written(links, label), None
    n_links = links.count()
    while True:
        both = _ends(links, ("node", "near"), ("near", "node"))
        large = _towards_least(both, 2 * n_links).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = _towards_least(written(large.distinct(), label), 2 * n_links)
        stars = _ends(small, ("node", "least"), ("near", "least")).where("node > near")
        links = written(stars.distinct(), label)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("near").alias("component"))
        before, n_links = now, now[0]
