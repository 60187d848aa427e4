"""Parse delimited lines into typed rows, for both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from reelspark.functions.text import as_integer, as_number, split_on_literal, trimmed
from reelspark.tables import MOVIE_TEXT_FIELDS

OnError = Literal["fail", "drop", "flag"]


@dataclass(frozen=True)
class RecordFormat:
    """A delimited format with positional, unquoted fields. Each field maps to a parser, or None for free text."""

    separator: str
    fields: Mapping[str, Callable[[Column], Column] | None]


# Wire formats for the catalogue, rating and tag files, the rating topic, and cache entries.
MOVIE_LINE_FORMAT = RecordFormat(
    "^", {"mid": as_integer, **dict.fromkeys(MOVIE_TEXT_FIELDS)}
)
RATING_LINE_FORMAT = RecordFormat(
    ",", {"uid": as_integer, "mid": as_integer, "score": as_number, "ts": as_integer}
)
TAG_LINE_FORMAT = RecordFormat(
    ",", {"uid": as_integer, "mid": as_integer, "tag": None, "ts": as_integer}
)
RATING_MESSAGE_FORMAT = RecordFormat("|", RATING_LINE_FORMAT.fields)
CACHE_ENTRY_FORMAT = RecordFormat(":", {"mid": as_integer, "score": as_number})


def parse_records(
    lines: DataFrame,
    record_format: RecordFormat,
    on_error: OnError = "fail",
    line_col: str = "line",
) -> DataFrame:
    """Replace the text in ``line_col`` with its trimmed, typed fields. Extra fields are ignored.

    ``on_error`` controls whether a malformed line fails the job, is dropped or is flagged. Flagging adds
    ``reason`` ('short' or the name of the first invalid field) and keeps the raw text of malformed lines only.
    """
    if on_error not in ("fail", "drop", "flag"):
        raise ValueError(f"on_error must be 'fail', 'drop' or 'flag', not {on_error!r}")
    tokens = split_on_literal(
        col(line_col), record_format.separator, len(record_format.fields) + 1
    )
    raw_fields = {
        f"_{name}": trimmed(get("_pieces", i))
        for i, name in enumerate(record_format.fields)
    }
    typed_fields = [
        (parser(col(f"_{name}")) if parser else col(f"_{name}")).alias(name)
        for name, parser in record_format.fields.items()
    ]
    has_missing_fields = col(list(raw_fields)[-1]).isNull().alias("_short")
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    parsed = (
        lines.withColumn("_pieces", tokens)
        .withColumns(raw_fields)
        .select(
            *lines.columns, inline(array(struct(*typed_fields, has_missing_fields)))
        )
    )
    reason = when(col("_short"), "short")
    for name, parser in record_format.fields.items():
        if parser:
            reason = reason.when(col(name).isNull(), name)
    flagged = parsed.withColumn("reason", reason).drop("_short")
    if on_error == "flag":
        return flagged.withColumn(
            line_col, when(col("reason").isNotNull(), col(line_col))
        )
    if on_error == "fail":
        parse_error = raise_error(
            format_string("malformed line (%s): %s", "reason", line_col)
        )
        valid_or_raise = when(col("reason").isNull(), True).otherwise(parse_error)
        return flagged.filter(valid_or_raise).drop("reason", line_col)
    return filter_valid_records(flagged, line_col)


def filter_valid_records(flagged: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the well-formed records, dropping the ``reason`` and raw text columns."""
    return flagged.filter(col("reason").isNull()).drop("reason", line_col)


def build_malformed_report(flagged: DataFrame, source: str) -> DataFrame:
    """Return each distinct malformed line per file, with its failure reason and occurrence count."""
    return (
        flagged.filter(col("reason").isNotNull())
        .groupBy("file_name", trimmed(col("line")).alias("line"), "reason")
        .agg(count("*").alias("n_lines"))
        .select(lit(source).alias("source"), "*")
    )
