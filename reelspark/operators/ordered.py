"""Skew-resistant window functions for groups that may be too large for one task.

A standard window sorts an entire group in one task. Here a large group is range-partitioned into
slices of consecutive rows. The window is evaluated per slice, and the result is merged with a one-row
summary of the preceding slices. Other groups use a standard window; their only overhead is a count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lag,
    lead,
    lit,
    reverse,
    spark_partition_id,
    when,
)

from reelspark.operators.joins import HotKeys, broadcast_if_small, lookup
from reelspark.workspace import materialize

# Groups with more rows than this are split into slices of about this size, or into MAX_SLICES larger ones.
SLICE_ROWS = 200_000
MAX_SLICES = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be evaluated per slice and merged with a summary of the preceding rows."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[WindowSpec], Column]
    fold: Callable[[Column, WindowSpec], Column]
    resume: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row."""

    def sum_over(window: WindowSpec) -> Column:
        return F.sum(value).over(_frame_through_current_row(window))

    return RunningAggregate(
        sum_over,
        sum_over,
        lambda slice_sum, slice_window: F.sum(slice_sum).over(
            _frame_before_current_row(slice_window)
        ),
        lambda carry, partial: coalesce(carry, lit(0)) + partial,
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return the cumulative maximum of ``value``, including the current row."""

    def max_over(window: WindowSpec) -> Column:
        return F.max(value).over(_frame_through_current_row(window))

    return RunningAggregate(
        max_over,
        max_over,
        lambda slice_max, slice_window: F.max(slice_max).over(
            _frame_before_current_row(slice_window)
        ),
        greatest,
    )


def running_lag(value_col: str) -> RunningAggregate:
    """Return the previous row's ``value_col``, or null for a group's first row. The input must be non-null."""
    return RunningAggregate(
        lambda window: lag(value_col).over(window),
        lambda window: col(value_col),
        lambda slice_last, slice_window: lag(slice_last).over(slice_window),
        lambda carry, partial: coalesce(partial, carry),
    )


def running_last_n(value: Column, length: int) -> RunningAggregate:
    """Return the last ``length`` values up to and including the current row, latest first."""

    def last_n_over(window: WindowSpec) -> Column:
        return reverse(collect_list(value).over(window.rowsBetween(1 - length, 0)))

    def merge_slices(slice_tail: Column, slice_window: WindowSpec) -> Column:
        preceding_tails = collect_list(slice_tail).over(
            slice_window.rowsBetween(-length, -1)
        )
        return F.slice(flatten(reverse(preceding_tails)), 1, length)

    return RunningAggregate(
        last_n_over,
        last_n_over,
        merge_slices,
        lambda carry, partial: F.slice(concat(partial, carry), 1, length),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and ordered by ``order``.

    ``rows`` is read more than once, so pass a scan or a materialized table.
    """
    if not keys:
        return with_running_aggregates(
            rows.withColumn("_all", lit(0)), ["_all"], order, **aggregates
        ).drop("_all")

    def apply_window(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return df.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )

    hot_keys = HotKeys.of(rows, keys, SLICE_ROWS)
    if not hot_keys.n_keys:
        return apply_window(rows, *keys)

    n_slices = min(hot_keys.n_shards, MAX_SLICES)
    # The input partition id breaks ties, so even a run of identical rows can be split. Range boundaries
    # are sampled, so materialize the slices to give both consumers below the same boundaries.
    sliced = materialize(
        lookup(
            rows.withColumn("_slice", spark_partition_id()),
            hot_keys.shards,
            keys,
            "left_semi",
        )
        .repartitionByRange(n_slices, *keys, *order, "_slice")
        .withColumn("_slice", spark_partition_id())
    ).repartitionById(n_slices, "_slice")
    slice_carry = broadcast_if_small(
        _compute_slice_carry(sliced, keys, order, aggregates),
        hot_keys.n_keys + n_slices,
    )
    skewed = lookup(
        apply_window(sliced, *keys, "_slice"), slice_carry, [*keys, "_slice"]
    )
    merged_cols = [
        agg.resume(col(f"_{name}"), col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    non_skewed = apply_window(lookup(rows, hot_keys.shards, keys, "left_anti"), *keys)
    return non_skewed.unionByName(skewed.select(*rows.columns, *merged_cols))


def _compute_slice_carry(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one row per group and slice, with each aggregate's carry-over from the preceding slices."""
    row_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = sliced.select(
        *keys,
        "_slice",
        lead("_slice").over(row_window).isNull().alias("_closes"),
        *[
            agg.summary(row_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    ).filter("_closes")
    carry_cols = [
        agg.fold(col(f"_{name}"), slice_window).alias(f"_{name}")
        for name, agg in aggregates.items()
    ]
    return summaries.select(*keys, "_slice", *carry_cols)


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_rank_ranges(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each value's rank range, ``rank_from`` to ``rank_to``, for computing exact quantiles.

    ``histogram`` has one row per group and distinct value. Also adds ``n_total``, the group size.
    """
    totals = histogram.groupBy(*keys).agg(F.sum(count_col).alias("n_total"))
    ranked = with_running_aggregates(
        histogram, keys, [value_col], rank_to=running_sum(count_col)
    )
    return lookup(ranked, totals, keys).withColumn(
        "rank_from", col("rank_to") - col(count_col) + 1
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of :func:`with_rank_ranges` to the group's ``rank``-th smallest value."""
    return F.max(when(rank.between(col("rank_from"), col("rank_to")), col(value_col)))
