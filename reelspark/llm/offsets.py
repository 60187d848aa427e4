"""Per-group running totals in seeded random order, without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from reelspark.functions.draws import uniform
from reelspark.llm.columns import get_shuffle_partitions

# Slices of each group per shuffle partition. Using several keeps tasks balanced when group sizes are skewed.
SLICES_PER_PARTITION = 4


def with_offsets(
    df: DataFrame, group_col: str, length: Column, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``offset``, the total ``length`` of the preceding rows in the group, in seeded random order.

    Rows are ordered by a hash of ``key_cols``. Each group is split into slices by hash range, and a
    row's offset is the total of the earlier slices plus its offset within its own slice. The result
    is independent of the partitioning and the number of slices. ``df`` is read twice, and
    ``group_col`` must not contain nulls.
    """
    hashed = df.withColumns(
        {"_draw": uniform(*key_cols, seed=seed), "_length": length.cast("long")}
    )
    sliced = hashed.withColumn(
        "_slice",
        floor(col("_draw") * SLICES_PER_PARTITION * get_shuffle_partitions(df)),
    )

    def sum_preceding(*partition_cols: str, order_cols: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_length").over(window) - col("_length")

    slice_totals = sliced.groupBy(group_col, "_slice").agg(
        F.sum("_length").alias("_length")
    )
    slice_starts = slice_totals.select(
        group_col,
        "_slice",
        sum_preceding(group_col, order_cols=["_slice"]).alias("_start"),
    )
    offset = col("_start") + sum_preceding(
        group_col, "_slice", order_cols=["_draw", *key_cols]
    )
    return sliced.join(slice_starts, [group_col, "_slice"]).select(
        *df.columns, offset.alias("offset")
    )
