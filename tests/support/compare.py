"""Comparing a job's result with another, regardless of row order."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The given columns, or all, as sorted tuples with nulls first."""
    rows = map(tuple, result.select(*(columns or result.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def simplified_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """``rows_of`` with decimals as floats and dates as text, to compare with short literals."""

    def plain(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    return [tuple(map(plain, row)) for row in sorted_rows(result, *columns)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the folder's tables as views."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return database.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Equal names, kinds of type and rows: doubles up to rounding error, all else exactly."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(actual.schema, expected.schema, strict=True):
        assert _type_family(got.type) == _type_family(
            wanted.type
        ), f"{got} should be like {wanted.type}"
    inexact = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=inexact.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (got, wanted) in enumerate(pairs):
            if got != wanted and not (name in inexact and _is_close(got, wanted)):
                row = actual.slice(index, 1).to_pylist()[0]
                raise AssertionError(
                    f"{name} is {got!r}, expected {wanted!r}, in {row}"
                )


def _type_family(data_type: pa.DataType) -> str:
    """The type without its width, which the two engines choose differently."""
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return "exact number"
    return (
        "float"
        if pa.types.is_floating(data_type)
        else str(data_type).removeprefix("large_")
    )


def _is_close(got: float | None, wanted: float | None) -> bool:
    return None not in (got, wanted) and math.isclose(
        got, wanted, rel_tol=1e-9, abs_tol=1e-9
    )
