"""Helpers for comparing tables regardless of row order, with floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.queries.plain_sql import render_statement
from touchline.sources.schemas import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | pd.DataFrame


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(render_statement(name)))


def assert_same_rows(actual: Rows, expected: Rows | list) -> None:
    """Assert that both contain the same rows, including duplicates. A list may hold tuples or dictionaries."""
    actual = _to_arrow(actual)
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    expected = _to_arrow(expected, schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    actual, expected = _sort_table(actual), _sort_table(expected.cast(schema))
    for field in schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatches = [
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            ]
            assert not mismatches[:2], f"{len(mismatches)} rows differ in {field.name}"


def _to_arrow(rows: Rows | list, schema: pa.Schema | None = None) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, list):
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        return pa.Table.from_pylist(records, schema)
    return rows


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
