"""Read and write raw text files as rows of ``file_name`` and ``line``.

A large file may be split into part files under a partition directory named ``file_name=<name>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, url_decode


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob."""
    return _to_file_lines(spark.read.text(path))


def read_lines_stream(
    spark: SparkSession, path: str, in_parts: bool = False
) -> DataFrame:
    """Stream the lines of each file that arrives in the directory ``path``."""
    schema = "value STRING, file_name STRING" if in_parts else "value STRING"
    return _to_file_lines(spark.readStream.schema(schema).text(path))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write archived lines to a new directory, partitioned by file name so that several tasks can write each file."""
    lines_df.select("file_name", "line").write.partitionBy("file_name").text(path)


def _to_file_lines(text_df: DataFrame) -> DataFrame:
    if "file_name" in text_df.columns:
        # Spark reads an empty partition value back as null.
        file_name = coalesce(col("file_name").cast("string"), lit(""))
    else:
        # The file name is percent-encoded. Escape literal plus signs so they are not decoded as spaces.
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
    return text_df.select(file_name.alias("file_name"), col("value").alias("line"))
