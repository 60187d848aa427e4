"""Column expressions for parsing delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    split,
    transform,
    when,
)

# Trim the space and the control characters below it. Non-breaking spaces are preserved.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 from ``text``."""
    return btrim(text, lit(TRIM_CHARS))


def as_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null on invalid input or 64-bit overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    """Parse a decimal number as a double. Return null if it is invalid or not finite."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def split_on_literal(text: Column, separator: str, limit: int = -1) -> Column:
    """Split ``text`` on a literal separator, keeping empty fields."""
    return split(text, re.escape(separator), limit)


def parse_pipe_list(text: Column) -> Column:
    """Split a pipe-delimited field into trimmed, non-empty values. Null input gives an empty array."""
    values = transform(split_on_literal(coalesce(text, lit("")), "|"), trimmed)
    return array_remove(values, "")
