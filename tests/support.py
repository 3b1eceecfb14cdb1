"""Helpers for building small tables and comparing results."""

import json
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from edgelog.operators import joins
from edgelog.plans.sql import expand_includes
from edgelog.schema import SCHEMAS, parse_column_types
from edgelog.storage.scratch import Scratch

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A synthetic log entry in raw and decoded form.
RAW_ENTRY = {
    "clientIP": "192.0.2.1",
    "ispID": "64512",
    "countryCode": "US",
    "requests": "1",
    "isIPv6": "0",
    "isH2": True,
    "urlPath": "/writing/post/",
    "httpReferer": "",
    "httpUA": "Mozilla/5.0",
    "cacheState": "HIT",
    "respStatus": 200,
    "respTotalBytes": "5120",
    "timeElapsed": "1234",
    "reqStartTime": "Thu, 25 Jan 2024 03:04:05 +0000",
}
ENTRY = {
    "client_ip": "192.0.2.1",
    "asn": 64512,
    "country_code": "US",
    "requests": 1,
    "ipv6": False,
    "http2": True,
    "url_path": "/writing/post/",
    "referer": "",
    "user_agent": "Mozilla/5.0",
    "cache_state": "HIT",
    "response_status": 200,
    "response_bytes": 5120,
    "response_duration_us": 1234,
    "request_start_time": datetime(2024, 1, 25, 3, 4, 5, tzinfo=timezone.utc),
}
DELIVERED_AT = datetime(2024, 1, 25, 4, tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def log_line(**overrides) -> str:
    return json.dumps(RAW_ENTRY | overrides, ensure_ascii=False)


def entry_row(object_name: str = "a", entry_no: int = 0, **overrides) -> dict:
    key = {
        "object_name": object_name,
        "entry_no": entry_no,
        "delivered_at": DELIVERED_AT,
    }
    return key | ENTRY | overrides


def line_rows(object_name: str, lines: Iterable[str]) -> list[dict]:
    return [
        {
            "object_name": object_name,
            "line_no": line_no,
            "delivered_at": DELIVERED_AT,
            "line": line,
        }
        for line_no, line in enumerate(lines)
    ]


def object_rows(contents: Mapping[str, bytes]) -> list[dict]:
    return [
        {"object_name": name, "delivered_at": DELIVERED_AT, "content": content}
        for name, content in contents.items()
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = parse_column_types(SCHEMAS[table_name]).items()
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to a folder as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def query(folder: str, statement: str) -> list[dict]:
    """Run DuckDB SQL over exported tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(expand_includes(statement)).to_arrow_table().to_pylist()


def run_to_arrow(plan, spark: SparkSession, folder: str) -> pa.Table:
    return plan(spark, folder).toArrow()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = [tuple(row.values()) for row in rows(df.select(*columns or "*"))]
    return sorted(records, key=_sort_key)


def _sort_key(values: Iterable) -> list:
    return [
        (value is not None, value) for value in values if not isinstance(value, float)
    ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding error."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_key(row: dict) -> list:
        return _sort_key(value for name, value in row.items() if name not in float_cols)

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == expected_row or actual_row == expected_row | {
            name: pytest.approx(expected_row[name], rel=1e-9) for name in float_cols
        }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame's plan and return the total number of shuffle records written."""

    def count_shuffled(plan) -> int:
        children = plan.children()
        metric = plan.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffled(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return count_shuffled(plan)


@contextmanager
def saves_measured_by(measure):
    """Record ``measure(df)`` for every intermediate table just before it is saved."""
    measurements, original_save = [], Scratch.save

    def measure_and_save(scratch: Scratch, df: DataFrame) -> DataFrame:
        measurements.append(measure(df))
        return original_save(scratch, df)

    with patch.object(Scratch, "save", measure_and_save):
        yield measurements


@contextmanager
def routes_for_huge_tables(spark: SparkSession):
    """Force large-table plans: disable auto-broadcast and partition coalescing; salt hot keys."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    salting_patch = patch.multiple(joins, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=10, SALTS=7)
    with settings(spark, large_table_conf), salting_patch:
        yield
