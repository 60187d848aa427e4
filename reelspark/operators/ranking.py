"""Top-k selection per group, and conversion between flat and nested ranked lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
)

from reelspark.operators.joins import lookup
from reelspark.workspace import materialize

# Maximum number of chart positions that a single row is exploded into.
CHART_PAGE_SIZE = 4_096


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    pos_col: str = "pos",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based position in ``pos_col``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(pos_col, row_number).filter(col(pos_col) <= k)


def collect_sorted(order: Column | str, **fields: Column | str) -> Column:
    """Aggregate ``fields`` into an array of structs, sorted ascending by ``order`` and then by the fields."""
    field_cols = [
        (col(v) if isinstance(v, str) else v).alias(name) for name, v in fields.items()
    ]
    entries = sort_array(collect_list(struct(order, *field_cols)))
    return transform(
        entries, lambda entry: struct(*[entry[name].alias(name) for name in fields])
    )


def nest_recs(
    df: DataFrame,
    key: str,
    mid_col: str = "mid",
    score_col: str = "score",
    order: Column | str = "pos",
) -> DataFrame:
    """Collect movies and scores into one sorted ``recs`` array per ``key``, breaking ties by lower id."""
    recs = collect_sorted(order, mid=mid_col, score=col(score_col).cast("double"))
    return df.groupBy(key).agg(recs.alias("recs"))


def with_recs(df: DataFrame, nested_recs: DataFrame, key: str) -> DataFrame:
    """Left join ``nested_recs`` onto ``df``, defaulting ``recs`` to an empty array."""
    return df.join(nested_recs, key, "left").withColumn(
        "recs", coalesce("recs", array())
    )


def explode_recs(nested_recs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``recs`` into one row per entry: the other columns, then ``pos`` and the entry's fields.

    With ``keep_empty``, an empty array produces one row with ``pos`` 0 and null fields.
    """
    other_cols = [name for name in nested_recs.columns if name != "recs"]
    explode = posexplode_outer if keep_empty else posexplode
    entries = nested_recs.select(*other_cols, explode("recs").alias("pos", "entry"))
    return entries.select(
        *other_cols, coalesce(col("pos") + 1, lit(0)).alias("pos"), "entry.*"
    )


def top_k_unseen(
    users: DataFrame,
    chart: DataFrame,
    seen: DataFrame,
    k: int,
    chart_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each user's top ``k`` movies from a shared chart, excluding their movies in ``seen``.

    ``chart`` holds 1-based positions in ``place``. With multiple charts, ``chart_keys`` identify the
    chart and join each user to one. For a user who has seen n of a chart's movies, only the first
    n + k positions are needed, so the cost scales with the size of ``seen``, not users times movies.
    """
    user_seen = lookup(
        seen.select("uid", "mid"), users.select("uid", *chart_keys), "uid"
    )
    chart_positions = chart.select(*chart_keys, "mid", "place")
    seen_positions = materialize(
        lookup(user_seen, chart_positions, [*chart_keys, "mid"])
        .select("uid", "place")
        .distinct()
    )
    depths = users.join(
        seen_positions.groupBy("uid").agg(count("*").alias("_depth")), "uid", "left"
    )
    depths = depths.withColumn("_depth", coalesce("_depth", lit(0)) + k)
    # Paginate so that the positions of a user who has seen nearly everything are spread across tasks.
    pages = depths.withColumn(
        "_page", F.explode(sequence(lit(1), "_depth", lit(CHART_PAGE_SIZE)))
    )
    page_end = least("_depth", col("_page") + CHART_PAGE_SIZE - 1)
    candidate_positions = pages.repartition("uid", "_page").select(
        *users.columns, F.explode(sequence("_page", page_end)).alias("place")
    )
    unseen_positions = top_k(
        candidate_positions.join(seen_positions, ["uid", "place"], "left_anti"),
        ["uid"],
        ["place"],
        k,
    )
    return lookup(unseen_positions, chart, [*chart_keys, "place"]).drop("place")
