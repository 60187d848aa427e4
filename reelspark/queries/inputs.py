"""Helpers that convert a dataset's tables into job inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators.als import FactorModel
from reelspark.plans.loading import FEEDS, Delivery, Feed
from reelspark.sources.datasets import read_dataset_table, read_dataset_tables
from reelspark.sources.text_files import read_lines, write_lines
from reelspark.tables import MOVIE_FACTORS, USER_FACTORS
from reelspark.workspace import run_concurrently, new_shared_path


def load_dataset_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a factor model from the dataset's saved user and movie factors."""
    return FactorModel(
        *read_dataset_tables(spark, data_dir, USER_FACTORS, MOVIE_FACTORS)
    )


def read_archived_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read each feed's raw lines directly from its archive table."""
    return {feed: read_dataset_table(spark, data_dir, feed.lines) for feed in FEEDS}


def restored_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Restore a feed's text files from its archive table and read their lines."""
    restore_dir = new_shared_path(spark, feed.lines.name)
    write_lines(read_dataset_table(spark, data_dir, feed.lines), restore_dir)
    return read_lines(spark, restore_dir)


def restore_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Restore and read the text files of all three feeds concurrently."""
    return dict(
        zip(
            FEEDS,
            run_concurrently(
                spark,
                [partial(restored_files, spark, data_dir, feed) for feed in FEEDS],
            ),
        )
    )
