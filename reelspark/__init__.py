"""Movie recommendations on Spark: ingestion, statistics, matrix factorization and real-time scoring."""

__version__ = "0.1.0"
