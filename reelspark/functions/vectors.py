"""Column expressions for latent vectors stored as float arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    forall,
    lit,
    sqrt,
)
from pyspark.sql.types import DoubleType

from reelspark.functions.kernels.arrays import row_dots
from reelspark.functions.scores import INFINITY


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision, or null if either vector is null.

    An Arrow UDF is about twice as fast here as ``zip_with``, which Spark interprets per element.
    """
    return arrow_udf(row_dots, DoubleType())(left, right)


def norm(vector: Column | str) -> Column:
    """Return the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def is_nonzero(vector: Column | str) -> Column:
    """Return whether the vector has a nonzero component."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def is_finite(vector: Column | str) -> Column:
    """Return false if any component is NaN or infinite, null if any is null, and true otherwise."""
    return forall(vector, lambda x: F.abs(x) < INFINITY)
