"""Compare results against DuckDB row by row, with a tolerance for floating-point values only."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-process database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(_strip_timezones, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _strip_timezones(row: Sequence) -> tuple:
    return tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(v) for v in row if not isinstance(v, float)]
    return non_floats, [v for v in row if isinstance(v, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def validate_and_group_lists(
    rows: Iterable[Sequence], longest: int = 10
) -> dict[str, dict[str, float]]:
    """Check that (user, position, product, score) rows form valid ranked lists, and group them by user."""
    scores_by_user: dict[str, dict[str, float]] = {}
    for user, position, product, score in sorted(rows, key=lambda row: row[:2]):
        product_scores = scores_by_user.setdefault(user, {})
        score = -math.inf if score is None else score
        assert (
            position == len(product_scores) + 1 <= longest
            and product not in product_scores
        )
        assert all(
            score <= previous_score for previous_score in product_scores.values()
        )
        product_scores[product] = score
    return scores_by_user
