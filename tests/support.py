"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from obsflow.sources.tables import CHANGE_SCHEMA, LINE_SCHEMA, SCHEMAS

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def station(number: int, country: str = "XA") -> str:
    return f"{country}C{number:08d}"


def make_line(
    station_id: str,
    day: date,
    value: object,
    element: str = "TMAX",
    q_flag: str = "",
    source: str = "S",
) -> str:
    return f"{station_id},{day:%Y%m%d},{element},{value},,{q_flag},{source},"


def make_daily_lines(
    station_id: str, start: date, values: Iterable[object], element: str = "TMAX"
) -> list[str]:
    """Build CSV lines for consecutive days, skipping days whose value is ``None``."""
    daily_values = (
        (start + timedelta(offset), value) for offset, value in enumerate(values)
    )
    return [
        make_line(station_id, day, value, element)
        for day, value in daily_values
        if value is not None
    ]


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table([("lines.csv", line) for line in lines], LINE_SCHEMA)
    )


def make_changes_df(spark: SparkSession, changes: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(changes, CHANGE_SCHEMA))


def make_arrow_table(records: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def write_data_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def _sort_key(record: tuple) -> tuple:
    """Build a sort key with floats last, so rounding errors cannot reorder rows that have a key."""
    exact_values = [
        repr(value) if not isinstance(value, (float, datetime)) else ""
        for value in record
    ]
    timestamps = [value.timestamp() for value in record if isinstance(value, datetime)]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in record
        if isinstance(value, float)
    ]
    return exact_values, timestamps, floats


def sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(table, key=_sort_key)


def assert_rows(
    actual: DataFrame | pa.Table, expected: object, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Floats may differ by ``tolerance``, and NaN equals NaN but not null."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
                left != left and right != right
            )
        return left == right

    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def diff_tables(actual: pa.Table, expected: pa.Table) -> list[str]:
    """Return any row count or schema mismatch, otherwise the names of differing columns. Row order is ignored."""

    def get_shape(table: pa.Table) -> tuple:
        return len(table), [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]

    def columns_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> bool:
        if not pa.types.is_floating(left.type):
            return left.equals(right.cast(left.type))
        return left.is_null().equals(right.is_null()) and np.allclose(
            left, right, 1e-9, 1e-9, equal_nan=True
        )

    if get_shape(actual) != get_shape(expected):
        return [f"{get_shape(actual)} instead of {get_shape(expected)}"]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    return [
        name
        for name in actual.column_names
        if not columns_equal(actual[name], expected[name])
    ]


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""
    total = 0
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return total
