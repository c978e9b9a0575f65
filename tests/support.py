"""Test helpers for comparing results and temporarily overriding Spark configuration."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark-to-DuckDB type mapping, for type names that differ by more than case.
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        return (
            [repr(value) for value in row if not isinstance(value, float)],
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            [isinstance(value, float) for value in row],
        )

    return sorted(map(tuple, rows), key=get_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, allowing for floating-point summation error."""
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of a DuckDB query over the same Parquet tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = connection.sql(query)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. ``explain`` only prints it, and stdout can't be captured per thread."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins, or Python or pandas UDFs."""
    plan = get_physical_plan(df)
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert operator not in plan


def measure_shuffle_bytes(df: DataFrame) -> list[float]:
    """Execute the query and return the uncompressed size of each shuffle in bytes."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)", plan
    )
    return [float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes]


@contextmanager
def shuffles_of_writes() -> Iterator[list[float]]:
    """Record ``measure_shuffle_bytes`` for every Parquet write in this context, including intermediate tables."""
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        shuffle_bytes.extend(measure_shuffle_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield shuffle_bytes


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def list_data_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark uses new file names on each write, so a rewrite changes the set."""
    return set(Path(directory).rglob("*.parquet"))
