"""Helpers for writing test tables and for reading and comparing results."""

import csv
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from impactband import schemas


def write_rows(path, table_name: str, rows: list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name])), path
    )


def write_tables(data_dir, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys: str) -> dict:
    """Collect a DataFrame into a dict of rows indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def band_scores(row: dict, prefix: str) -> list:
    """Return the values of a row's four per-band score columns."""
    return [row[f"{prefix}_{band}"] for band in ("uncited", "low", "medium", "high")]


def latest_version_dir(path: str) -> Path:
    return max(Path(path).glob("v*/_PUBLISHED")).parent


def read_published_csv(path: str) -> list[dict]:
    """Read the rows of the latest published version of a CSV report."""
    parts = sorted(latest_version_dir(path).glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]


def read_published_parquet(path: str) -> list[dict]:
    """Read the rows of the latest published version of a Parquet table."""
    return pq.read_table(latest_version_dir(path)).to_pylist()


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def _normalise_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            repr(_normalise_value(value))
            for value in row
            if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result, ignoring row order."""
    columns, expected = run_sql(query, data_dir)
    actual = [row.values() for row in collect_rows(df)]
    assert df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
