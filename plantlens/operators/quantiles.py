"""Grouped statistics: counts, means and two kinds of quantile.

Two quantile rules are offered because they answer different questions:

* **interpolated** (``percentile_cont``): the p-quantile of the m non-null
  values at rank ``p * (m - 1)``, linearly interpolated. Built on Spark's
  exact ``percentile`` aggregate, whose buffer is a value->count map, so it
  aggregates partially before the shuffle and a hot group costs memory only
  in proportion to its *distinct* values, not its rows.
* **positional**: the n values of a group (nulls included) sorted ascending
  with nulls first; the median is the mean of the non-null among
  ``s[floor(n/2)]`` and ``s[ceil(n/2) - 1]``, the first quartile the mean of
  the non-null among ``s[floor(n/4)]`` and ``s[ceil(n/4)]`` (an index past the
  end is skipped). It is computed from a (group, value) -> count table and a
  running sum over that table, never from an array of the group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import mean_of_present, ratio


def interpolated_stats(
    rows: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    *,
    count_name: str = "count",
    mean_name: str = "avg_value",
    median_name: str = "median",
    quartile_name: str = "first_quartile",
) -> DataFrame:
    """Per group: row count (nulls included), mean and interpolated median and first quartile.

    Both quantiles come from one ``percentile`` call, so each group keeps one
    value->count buffer. All three statistics are null for an all-null group.
    """
    v = F.col(value)
    q = F.percentile(v, [0.5, 0.25])
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.avg(v).cast("double").alias(mean_name),
            q.alias("_q"),
        )
        .select(
            *keys,
            count_name,
            mean_name,
            F.get(F.col("_q"), 0).cast("double").alias(median_name),
            F.get(F.col("_q"), 1).cast("double").alias(quartile_name),
        )
    )


def approximate_stats(
    rows: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    *,
    accuracy: int = 10_000,
    count_name: str = "count",
    mean_name: str | None = "avg_value",
    median_name: str = "median",
    quartile_name: str = "first_quartile",
) -> DataFrame:
    """Exact count and mean with approximate median and first quartile.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error about
    ``1 / accuracy`` of the group size), so memory does not grow with a hot
    group's distinct values either.
    """
    v = F.col(value)
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if mean_name:
        aggs.append(F.avg(v).cast("double").alias(mean_name))
    aggs.append(F.percentile_approx(v, [0.5, 0.25], accuracy).alias("_q"))
    out = [*keys, count_name] + ([mean_name] if mean_name else [])
    return rows.groupBy(*keys).agg(*aggs).select(
        *out,
        F.get(F.col("_q"), 0).cast("double").alias(median_name),
        F.get(F.col("_q"), 1).cast("double").alias(quartile_name),
    )


def value_counts(rows: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """One row per (group, value) with its multiplicity ``_c``; null is a value."""
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def _element_at_rank(value: Column, start: Column, end: Column, index: Column) -> Column:
    """The value whose run of equal sorted values covers position ``index``."""
    return F.max(F.when((start <= index) & (index < end), value))


def positional_stats(
    rows: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    *,
    with_sorted: bool = False,
    count_name: str = "count",
    mean_name: str = "avg_value",
    median_name: str = "median",
    quartile_name: str = "first_quartile",
    sorted_name: str = "sorted",
    interpolated_names: tuple[str, str] | None = None,
) -> DataFrame:
    """Per group: n (nulls included), mean and positional median and first quartile.

    The group's values are first reduced to (value, multiplicity) pairs, which
    aggregates partially before the shuffle. A running sum over the sorted
    pairs of one group gives each run of equal values its position range
    ``[start, end)`` in the sorted sequence; the wanted positions are then
    picked with a plain aggregate. Work per group grows with its distinct
    values, not with its rows.

    ``with_sorted`` adds the sorted values as an array (nulls first). That
    column holds a whole group by definition, so it is off by default.
    ``interpolated_names`` adds the interpolated median and first quartile
    under those names, computed in the same pass by weighting each distinct
    value with its multiplicity.
    """
    keys = list(keys)
    v = F.col(value)
    counts = value_counts(rows, keys, value)
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys,
        v,
        F.col("_c"),
        F.sum("_c").over(running).alias("_end"),
        F.sum("_c").over(by_group).alias("_n"),
    ).withColumn("_start", F.col("_end") - F.col("_c"))

    n = F.col("_n")
    start, end = F.col("_start"), F.col("_end")
    mid_hi = F.floor(n / F.lit(2))
    mid_lo = F.ceil(n / F.lit(2)) - F.lit(1)
    q_lo = F.floor(n / F.lit(4))
    q_hi = F.ceil(n / F.lit(4))

    aggs = [
        F.sum("_c").alias(count_name),
        F.sum(F.when(v.isNotNull(), v.cast("long") * F.col("_c"))).alias("_sum"),
        F.sum(F.when(v.isNotNull(), F.col("_c"))).alias("_m"),
        _element_at_rank(v, start, end, mid_hi).alias("_m1"),
        _element_at_rank(v, start, end, mid_lo).alias("_m2"),
        _element_at_rank(v, start, end, q_lo).alias("_q1"),
        _element_at_rank(v, start, end, q_hi).alias("_q2"),
    ]
    if interpolated_names:
        aggs.append(F.percentile(v, [0.5, 0.25], F.col("_c")).alias("_pq"))
    if with_sorted:
        aggs.append(F.sort_array(F.collect_list(F.struct(v.alias("v"), F.col("_c").alias("c")))).alias("_runs"))
    stats = ranked.groupBy(*keys).agg(*aggs)
    out = [
        *keys,
        F.col(count_name),
        ratio(F.col("_sum"), F.col("_m")).alias(mean_name),
        mean_of_present(F.col("_m1"), F.col("_m2")).alias(median_name),
        mean_of_present(F.col("_q1"), F.col("_q2")).alias(quartile_name),
    ]
    if interpolated_names:
        out.append(F.get(F.col("_pq"), 0).cast("double").alias(interpolated_names[0]))
        out.append(F.get(F.col("_pq"), 1).cast("double").alias(interpolated_names[1]))
    if with_sorted:
        out.append(
            F.flatten(F.transform(F.col("_runs"), lambda r: F.array_repeat(r["v"], r["c"].cast("int")))).alias(
                sorted_name
            )
        )
    return stats.select(*out)
