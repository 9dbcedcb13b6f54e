"""Helpers for collecting Spark and DuckDB results and comparing them regardless of row order."""

from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.schemas import SOURCE_SCHEMAS
from daybook.specs import expand_sql

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        rows,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert actual_rows == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(expand_sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    cursor = run_sql(data_dir, sql)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert_rows(df, cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plans(spark: SparkSession, limit: int = 30) -> dict[int, str]:
    """Return the final plans of the session's latest executions, including checkpoints, keyed by execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    java_executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(limit)
    )
    executions = (
        java_executions.apply(index) for index in range(java_executions.size())
    )
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in executions
    }


def capture_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the physical plans of the queries it executes."""
    last_execution_id = max(get_executed_plans(spark), default=-1)
    job()
    plans = (
        plan
        for execution_id, plan in get_executed_plans(spark, 100).items()
        if execution_id > last_execution_id
    )
    return [plan.split("== Initial Plan ==")[0] for plan in plans]
