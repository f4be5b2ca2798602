"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    return [dict(zip(result.schema.names, row)) for row in collect_rows(result)]


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows equal `expected` in any order, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(actual, collect_rows(expected))


def exact_page_rank(edges, damping=0.85):
    """Compute PageRank for (src, dst, weight) edges by solving the linear system directly."""
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    transition_matrix = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        transition_matrix[node_index[dst], node_index[src]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(node_index)
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - damping * transition_matrix, teleport
            ),
        )
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Return a key that compares floats last, so rounding can't reorder otherwise distinct rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value for value in float_values
    ]
