"""Shared test helpers."""

import signal
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from secondcart.operators.reshape import small_table
from secondcart.sources.marketplace import table_path
from secondcart.sources.schemas import SCHEMAS
from secondcart.workspace import SHARED_FOLDER_CONF_KEY

create_df = small_table


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    """Convert a small DataFrame to pandas, indexed and sorted by ``index`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf if index is None else pdf.set_index(index).sort_index()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any row order, with a 1e-9 float tolerance."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], field.name


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the currently materialized intermediate tables."""
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_CONF_KEY))
    return {marker.parent for marker in shared_dir.rglob("_SUCCESS")}


@contextmanager
def time_limit(seconds: int) -> Iterator[None]:
    """Raise ``TimeoutError`` if the block exceeds ``seconds``, even during Spark query planning."""

    def handle_timeout(*_) -> None:
        raise TimeoutError(f"not done within {seconds} seconds")

    previous_handler = signal.signal(signal.SIGALRM, handle_timeout)
    signal.alarm(seconds)
    try:
        yield
    finally:
        signal.alarm(0)
        signal.signal(signal.SIGALRM, previous_handler)
