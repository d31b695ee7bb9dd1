"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import cache
from hashlib import shake_128
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "text": pa.string(),
    "time": pa.timestamp("us"),
    "money": pa.decimal128(12, 2),
    "units": pa.decimal128(12, 3),
    "flag": pa.bool_(),
    "blob": pa.binary(),
    "settings": pa.list_(
        pa.struct(
            {
                "id": pa.string(),
                "name": pa.string(),
                "restype": pa.int32(),
                "content": pa.binary(),
            }
        )
    ),
}
_STATE_COLUMNS = (
    "created_at:time updated_at:time status:int attempts:int applied_at:time msg"
)
_TABLE_SCHEMAS = {
    "tills": "host resources:settings",
    "receipts": "id money datenew:time attributes:blob",
    "tickets": "id ticketid:long tickettype:int person buyer",
    "ticketlines": "ticket line:int product units:units price:money taxid attributes:blob",
    "payments": "id receipt tender total:money note",
    "taxlines": "receipt taxid base:money amount:money",
    "side_rows": "table_name row_key image",
    "products": "id is_current:flag code title pricesell:money packsize:int onsale:flag",
    "outbox": f"id:long table_name op key1_name key1_val key2_name key2_val {_STATE_COLUMNS}",
    "inbox": f"id:long chid table_name key_name key_val {_STATE_COLUMNS}",
    "change_feed": "seq:long table_name op changed_at:time changed_by old_row new_row",
    "service_replies": "seq:long run_id:long phase entry_id:long replied_at:time content_type body",
}
TABLES = list(_TABLE_SCHEMAS)
NOON = datetime(2024, 3, 1, 12)
JSON_CONTENT_TYPE = "application/json; charset=utf-8"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source schema. ``source_id`` defaults to 1 and other columns to null."""
    column_specs = (
        spec.partition(":") for spec in f"source_id:long {_TABLE_SCHEMAS[name]}".split()
    )
    schema = pa.schema(
        {column: _TYPES[type_name or "text"] for column, _, type_name in column_specs}
    )
    return pa.Table.from_pylist([{"source_id": 1, **row} for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    arrow_table = make_arrow_table(name, rows)
    with session_conf(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.createDataFrame(arrow_table)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def till(
    source_id: int = 1,
    name: bytes | None = b"Front desk",
    host: str | None = "till.invalid",
) -> dict:
    return {
        "source_id": source_id,
        "host": host,
        "resources": [{"name": "POS.clientSyncName", "content": name}],
    }


def make_entry(
    id: int, table_name: str = "APP.RECEIPTS", key: str = "r1", **columns: object
) -> dict:
    defaults = {
        "op": "I",
        "key1_name": "ID",
        "key1_val": key,
        "created_at": NOON,
        "attempts": 0,
    }
    return {"id": id, "table_name": table_name, **defaults, **columns}


def change(
    seq: int,
    table_name: str,
    op: str,
    new: dict | None = None,
    old: dict | None = None,
    **columns: object,
) -> dict:
    row_images = {
        "new_row": new and json.dumps(new),
        "old_row": old and json.dumps(old),
    }
    return {
        "seq": seq,
        "table_name": table_name,
        "op": op,
        "changed_at": NOON,
        "changed_by": "APP",
        **row_images,
        **columns,
    }


def make_reply(
    seq: int,
    phase: str,
    entry_id: int | None,
    body: dict | str | None,
    **columns: object,
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"run_id": 1, "replied_at": NOON, "content_type": JSON_CONTENT_TYPE}
    return {
        "seq": seq,
        "phase": phase,
        "entry_id": entry_id,
        "body": body_text,
        **defaults,
        **columns,
    }


def result(state: object, **fields: object) -> dict:
    return {"resultItem": {"STATE": state, **fields}}


def item(chid: str, key: str, **values: object) -> dict:
    return {
        "item": {
            "CHID": chid,
            "TABLENAME": "APP.PRODUCTS",
            "KEYNAME": "ID",
            "KEYVAL": key,
            "VALUES": values,
        }
    }


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def run_duckdb_query(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``folder`` and return the rows as dicts."""
    cursor = _connect_duckdb(folder).execute(sql)
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).sort(*columns).collect()]


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(
            sorted(
                (name, _normalize_value(field_value))
                for name, field_value in value.items()
            )
        )
    return value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def make_padding(seed: object) -> str:
    """Return 1,000 pseudorandom bytes as hex, so that rows with this synthetic padding stand out in shuffle metrics."""
    return shake_128(str(seed).encode()).hexdigest(1000)


def measure_rows_read(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> int:
    """Return the total number of rows output by the scans in ``action``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, folder, action)
    )


def measure_shuffle_bytes(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> int:
    """Return the total shuffle bytes written by ``action``."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in _collect_task_metrics(spark, folder, action)
    )


def _collect_task_metrics(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` while writing a Spark event log to ``folder``, and return the metrics for each task."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (folder / "events").read_text(encoding="utf-8").splitlines()
    )
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
