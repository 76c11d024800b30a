"""Helpers for collecting Spark results and comparing them with reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.sources.tables import SCHEMAS


def collect_all(
    queries: Mapping[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future]:
    """Run small queries concurrently. A failure is raised only in the test that reads its future."""
    with ThreadPoolExecutor(8) as pool:
        return {
            key: pool.submit(lambda query=query: query().toArrow())
            for key, query in queries.items()
        }


def collect_by_pair(df: DataFrame, *value_cols: str) -> dict:
    """Collect ``value_cols`` into a dict keyed by (user_id, movie_id); one column gives scalars."""
    rows = df.select("user_id", "movie_id", *value_cols).collect()
    result = {row[:2]: row[2] if len(value_cols) == 1 else row[2:] for row in rows}
    assert len(result) == len(rows), "a pair occurs twice"
    return result


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.cast(pa.list_(actual_col.type.value_type))
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name
