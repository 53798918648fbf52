"""Compare results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _sort_rows(
    rows: Iterable[Mapping[str, Any]], columns: list[str]
) -> list[list[Any]]:
    def exact_values_first(row: list[Any]) -> tuple[str, str]:
        return repr(
            [value for value in row if not isinstance(value, float | list)]
        ), repr(row)

    return sorted(
        ([row[name] for name in columns] for row in rows), key=exact_values_first
    )


def assert_rows(
    df: DataFrame, expected: Iterable[Mapping[str, Any]], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order. Extra fields in ``expected`` are ignored."""
    actual_rows = _sort_rows(collect_rows(df), df.columns)
    expected_rows = _sort_rows(expected, df.columns)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(
            left, right, tolerance
        ), f"{df.columns}\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"got {df.schema.simpleString()}, expected {expected_schema}"
    assert_rows(df, expected.to_pylist())
