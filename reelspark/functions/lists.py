"""Sorting and searching within array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def sort_array_by(entries: Column | str, key: Callable[[Column], Column]) -> Column:
    """Sort an array in ascending order of ``key``, breaking ties by element value."""
    return sort_array(
        transform(entries, lambda entry: struct(key(entry), entry.alias("entry")))
    )["entry"]


def binary_search(values: str, target: Column, max_length: int) -> Column:
    """Return the index of ``target`` in an ascending array of at most ``max_length`` values, or null if absent."""
    strides = lit(
        [1 << bit for bit in reversed(range(max(max_length.bit_length(), 1)))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(values, index + stride) <= target, index + stride).otherwise(
            index
        )

    return aggregate(
        strides,
        lit(0),
        advance,
        lambda index: when(get(values, index) == target, index),
    )
