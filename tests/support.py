"""Test helpers for comparing results and reading tables without Spark."""

import json
import math
import tempfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from claimlake.schemas import TABLE_SCHEMAS
from claimlake.session import MAX_GROUP_ROWS, MAX_INLINE_ROWS

# Force the large-data code paths on a few hundred rows: no broadcast, salted joins and chunked windows.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS: "20",
    MAX_INLINE_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def read_table_rows(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(data_dir, query) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table().to_pylist()


def load_json_lines(directory) -> list[dict]:
    """Load the records from a JSON Lines directory, skipping hidden subdirectories."""
    files = [
        file
        for file in Path(directory).rglob("part-*.json")
        if not file.parent.name.startswith(".")
    ]
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").split("\n")
        if line
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles may differ by summation error, and NaN equals NaN."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(left, right), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def measure_rows_read(spark, job) -> list[int]:
    """Run ``job`` and return the input row count per stage from the event log, omitting stages that read nothing from storage."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    rows_by_stage = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.io.File(log_dir).toURI(),
            log_conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "job").read_bytes().splitlines()):
            if "Task Metrics" in event:
                rows_by_stage[event["Stage ID"]] += event["Task Metrics"][
                    "Input Metrics"
                ]["Records Read"]
    return [count for _, count in sorted(rows_by_stage.items()) if count]


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return _sort_key(
            sorted(value.values(), key=lambda item: isinstance(item, float))
        )
    if isinstance(value, list):
        return "|".join(map(_sort_key, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.8g}" if isinstance(value, float) else repr(value)
