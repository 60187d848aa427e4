"""Predicates and aggregates over scores, which may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, try_divide, when

from reelspark.config import LIKE_THRESHOLD

INFINITY = float("inf")


def has_finite_score() -> Column:
    """Return whether ``score`` is finite, using plain comparisons to allow predicate pushdown."""
    # Spark sorts NaN above infinity.
    return (col("score") > -INFINITY) & (col("score") < INFINITY)


def finite_score() -> Column:
    """Return ``score`` if it is finite, otherwise null so that aggregates ignore it."""
    return when(has_finite_score(), col("score"))


def is_like() -> Column:
    """Return whether ``score`` is finite and above ``LIKE_THRESHOLD``."""
    return (col("score") > LIKE_THRESHOLD) & (col("score") < INFINITY)


def score_total_aggs() -> list[Column]:
    """Return additive aggregates from which counts and means can be derived."""
    return [
        count("*").alias("n_ratings"),
        count(finite_score()).alias("n_scored"),
        F.sum(finite_score()).alias("score_sum"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregates that merge partial results of :func:`score_total_aggs`."""
    return [F.sum(name).alias(name) for name in ("n_ratings", "n_scored", "score_sum")]


def mean_score() -> Column:
    """Return the mean finite score from the :func:`score_total_aggs` columns, or null if there are none."""
    return try_divide("score_sum", "n_scored")


def fast_round(value: Column | str, decimals: int = 9) -> Column:
    """Round ``value`` to remove floating-point noise before thresholding or sorting.

    Unlike ``round``, this does not allocate a decimal for every row.
    """
    scale = 10.0**decimals
    return rint((col(value) if isinstance(value, str) else value) * scale) / scale
