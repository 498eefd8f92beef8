"""Helpers for building small test inputs and comparing results with reference SQL in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import SALES_SCHEMA
from starmart.sources.tables import VersionedTable

# Force small inputs to execute like large ones, with shuffle joins and many partitions. The time
# zone has a half-hour offset and daylight saving time, and must not affect any result.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_sale(sale_id: int = 1, **overrides: Any) -> dict[str, Any]:
    """Build a synthetic sale record from default values and the given column overrides."""
    return {
        "sale_id": sale_id,
        "branch_id": 10,
        "branch_name": "North",
        "dealer_id": 1,
        "dealer_name": "Ash Motors",
        "model_id": "Alfa-100",
        "date_id": "2024-03-04",
        "sale_year": 2024,
        "units_sold": 1,
        "revenue": 100,
        "channel": "showroom",
        "remarks": None,
        "ingested_at": "2024-03-05",
        **overrides,
    }


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return parse_utc_timestamp(value)
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return value


def create_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples, coercing date, timestamp and decimal literals."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = (
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    )
    typed_records = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in arrow_schema}
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable, schema: str = SALES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_file(path: Path, rows: Iterable, schema: str = SALES_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = _to_tuples(df.select(*columns or ["*"]).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result.

    Row order is ignored, and floating-point values are compared with a tolerance.
    """
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type or pa.types.is_timestamp(left.type), (
            left,
            right,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    if not actual.select(exact_columns).equals(expected.select(exact_columns)):
        left, right = (
            Counter(_to_tuples(table.select(exact_columns)))
            for table in (actual, expected)
        )
        extra = list(left - right)[:3]
        missing = list(right - left)[:3]
        raise AssertionError(f"Surplus rows: {extra}; missing rows: {missing}")
    for name in float_columns:
        for left, right in zip(actual[name].to_pylist(), expected[name].to_pylist()):
            is_close = None not in (left, right) and math.isclose(
                left, right, abs_tol=1e-9
            )
            assert is_close or left == right, (name, left, right)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_write(table_name: str, write: int = 1) -> Iterator[None]:
    """Fail the table's nth write (`write`, 1-based) and expect the block to raise that error."""
    original_stage = VersionedTable.stage
    write_counter = count(1)

    def stage_or_fail(table: VersionedTable, *args: Any, **kwargs: Any) -> Any:
        if table.root.endswith(f"/{table_name}") and next(write_counter) == write:
            raise ConnectionError
        return original_stage(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "stage", stage_or_fail)
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
