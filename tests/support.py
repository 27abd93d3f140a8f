"""Test helpers for Spark sessions, small source tables and result comparison."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.session import get_or_create_session
from airside.sources.raw import SCHEMAS

BASE_DATE = datetime(2026, 3, 10)


def start_test_session(checkpoint_dir: Path) -> SparkSession:
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(checkpoint_dir),
        # This time zone has a DST transition within the date range of the test tables.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
    }
    return get_or_create_session("tests", local_conf)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(clock: str, days: int = 0) -> datetime:
    """Return the timestamp for a time such as "09:30" or "09:30:15" on BASE_DATE plus ``days``."""
    parts = dict(zip(("hours", "minutes", "seconds"), map(int, clock.split(":"))))
    return BASE_DATE + timedelta(days=days, **parts)


@cache
def source_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def make_source_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema.

    Omitted columns are null, and decimals may be passed as plain numbers.
    """
    schema = source_schema(table)

    def coerce_value(name: str, value: object) -> object:
        is_decimal = pa.types.is_decimal(schema.field(name).type) and value is not None
        return Decimal(str(value)) if is_decimal else value

    return pa.Table.from_pylist(
        [{k: coerce_value(k, v) for k, v in row.items()} for row in rows], schema
    )


def make_source_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_source_table(table, rows), SCHEMAS[table])


def append_source_file(
    folder: Path, table: str, rows: Sequence[dict] | pa.Table
) -> None:
    """Append one Parquet file to a source table."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_source_table(table, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def write_sources(folder: Path, **tables: Sequence[dict] | pa.Table) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        append_source_file(folder, table, tables.get(table, []))
    return str(folder)


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        t.sort_by([(f.name, "ascending") for f in fields]) for t in (actual, expected)
    )
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
            matches |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert not len(
            mismatches
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written by ``df`` with AQE and automatic broadcast joins off."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(df.sparkSession, static_plan_conf):
        replanned_df = df.select("*")
        replanned_df.collect()
        return count_records_written(replanned_df._jdf.queryExecution().executedPlan())


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of ``df``."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids.to_numpy()).max() / len(partition_ids)
