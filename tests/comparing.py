"""Helpers for comparing Spark results with DuckDB, ignoring row order, and for inspecting plans and metrics."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB query, within floating-point tolerance."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    with create_duckdb_connection(data_dir) as connection:
        expected, actual = connection.sql(query), connection.from_arrow(arrow_table)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        float_columns = [
            name
            for name, dtype in zip(actual.columns, actual.types)
            if dtype == "DOUBLE"
        ]
        exact_columns = [
            f'"{name}"' for name in actual.columns if name not in float_columns
        ]
        order_by = ", ".join(
            exact_columns + [f'round("{name}", 7)' for name in float_columns]
        )
        actual, expected = (
            relation.order(order_by).to_arrow_table() for relation in (actual, expected)
        )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def collect_sorted_rows(df: DataFrame, decimals: int = 6) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with floats rounded."""
    rows = [
        tuple(round(v, decimals) if isinstance(v, float) else v for v in row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_nodes(df: DataFrame) -> list[str]:
    """Return a one-line description of each physical plan node, excluding nodes upstream of a cache."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    descriptions = []
    while stack:
        node = stack.pop()
        descriptions.append(node.simpleString(10))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return descriptions


def count_input_rows(spark, action) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_shuffle_write_rows(spark, action) -> int:
    """Run ``action`` and return the number of shuffle rows its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
