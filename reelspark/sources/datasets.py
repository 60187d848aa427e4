"""Dataset readers. A dataset is a directory with one ``<table>.parquet`` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.sources.store import Store
from reelspark.tables import Table
from reelspark.workspace import new_shared_path


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path of ``table`` within a dataset."""
    return f"{data_dir}/{table.name}.parquet"


def read_dataset_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_dataset_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read multiple dataset tables and return them in the order given."""
    return [read_dataset_table(spark, data_dir, table) for table in tables]


def working_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared directory and attach the given dataset ``tables`` to it."""
    store = Store(spark, new_shared_path(spark, "store"))
    if tables:
        store.attach({table: table_path(data_dir, table) for table in tables})
    return store
