"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderflow.models.provider import ForestSettings
from tenderflow.sources import tables

# For tests that need a random forest but do not depend on model quality.
SMALL_FOREST = ForestSettings(trees=5, max_depth=4)

TABLES = (
    tables.ATTEMPTS,
    tables.FEES,
    tables.EXPORT_LINES,
    tables.UPDATES,
    tables.REQUESTS,
    tables.SUGGESTIONS,
)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(table: tables.Table, rows: Iterable[Sequence], data_dir: Path) -> None:
    pq.write_table(make_arrow_table(rows, table.schema), table.path(data_dir))


def read_table(table: tables.Table, data_dir: Path | str) -> pa.Table:
    return pq.read_table(table.path(data_dir))


def read_json_lines(directory: Path | str) -> list[dict]:
    files = Path(directory).glob("part-*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if Path(table.path(data_dir)).exists():
                connection.register(table.name, read_table(table, data_dir))
        return connection.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding error does not affect order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    float_mask = [pa.types.is_floating(column.type) for column in table.columns]

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (v is None, v) for v, is_float in zip(row, float_mask) if not is_float
        ]
        float_keys = [
            (v is None, round(v or 0, 6))
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return (*exact_keys, *float_keys)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            left.type.id == right.type.id
        ), f"{left.name}: {left.type} is not {right.type}"
    assert actual.num_rows == expected.num_rows
    for left, right in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(map(_is_close, left, right)), f"{left} is not {right}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. Only use for keys the test session leaves at their defaults."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
