"""Key checks: duplicate or null primary keys, and references without a parent.

Parquet tables cannot enforce keys, so these audits state them as queries.
Each aggregates before it joins: a child table is reduced to one row per
distinct key value (partial aggregation per task) before the anti-join to the
parent's distinct keys, so the join input grows with distinct keys, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_violations(df: DataFrame, keys: Sequence[str], *, with_distinct_rows: bool = False) -> DataFrame:
    """Key values held by two or more rows, or with a null part; nulls group together.

    ``rows`` counts rows with the key, exact repeats included. With
    ``with_distinct_rows`` also ``distinct_rows``: how many different rows
    share the key (1 means only exact repeats). That count first groups on the
    whole row, then on the key - two partial aggregations, no row lists.
    """
    keys = list(keys)
    if with_distinct_rows:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        grouped = per_row.groupBy(*keys).agg(
            F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
    else:
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return grouped.where((F.col("rows") > 1) | any_null(keys))


def orphan_keys(
    child: DataFrame,
    child_keys: Sequence[str],
    parent: DataFrame,
    parent_keys: Sequence[str] | None = None,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Child key values (no null part) that equal no parent key, with ``rows`` per value.

    A key with a null part passes, as a SQL foreign key allows. ``aggs`` adds
    further per-value aggregates computed in the same pass.
    """
    child_keys = list(child_keys)
    parent_keys = list(parent_keys or child_keys)
    present = child.where(~any_null(child_keys))
    per_key = present.groupBy(*child_keys).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)]).distinct()
    return per_key.join(parents, child_keys, "left_anti")
