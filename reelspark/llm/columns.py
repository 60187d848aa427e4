"""Column helpers shared by the corpus operators."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count
from pyspark.sql.udf import UserDefinedFunction


def whole_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def word_count(column: str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return regexp_count(whole_text(column), lit(r"\S+")).cast("long")


def once(udf: UserDefinedFunction) -> UserDefinedFunction:
    """Mark a costly UDF nondeterministic so the optimiser cannot inline it into filters and run it twice per row."""
    return udf.asNondeterministic()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def unpack_struct(rows: DataFrame, struct_col: str, /, **added: Column) -> DataFrame:
    """Select the fields of ``struct_col`` followed by the ``added`` columns, which replace fields of the same name.

    Operators wrap the input row in a struct so that its column names cannot collide with their own.
    """
    # Compute the added columns before unpacking, or a name inside a lambda could resolve to an input column.
    extended = rows.select(
        struct_col, *[column.alias(name) for name, column in added.items()]
    )
    field_names = [
        name
        for name in rows.schema[struct_col].dataType.names
        if name.lower() not in added
    ]
    return extended.select(
        *[col(struct_col)[name].alias(name) for name in field_names], *added
    )


def as_fraction(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that comparisons can use integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"a similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
