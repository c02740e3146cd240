"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, StructType

from stockloom.plans.sql import equivalent_sql
from stockloom.sources import schemas
from stockloom.sources.schemas import INPUT_TABLES

Record = Mapping[str, object] | Sequence[object]

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_number: int) -> datetime.date:
    """Convert a day number to a date. Day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=day_number)


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null; integer dates are converted with ``day``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(schemas.TABLES[name], tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_sale(ingest_order: int, **overrides: object) -> dict[str, object]:
    """Build a valid raw sale with ``ingest_order`` as its transaction ID, then apply ``overrides``."""
    return {
        "ingest_order": ingest_order,
        "transaction_id": ingest_order,
        "date": 1,
        "store_id": "S1",
        "product_id": "P1",
        "quantity": 1,
        "selling_price": 10,
        "discount_pct": 0,
        "revenue": 10,
        "cost": 6,
        "profit": 4,
        "load_date": 2,
        **overrides,
    }


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance, all other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert left == right or all(
            _is_close(*pair) for pair in zip(left, right, strict=True)
        ), (left, right)


def query_tables(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(
    df: DataFrame, data_dir: str, query_name: str, *, ignoring: Sequence[str] = ()
) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of the named SQL query."""
    expected = query_tables(data_dir, equivalent_sql(query_name))
    df = df.drop(*ignoring)
    sql_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_dtypes
    ], (df.dtypes, sql_dtypes)
    assert_same_rows(df.collect(), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's current physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Run the ``with`` block in a new Spark job group and yield its ID. Metrics are complete once the block exits."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()


def get_stage_metrics(spark: SparkSession, group_id: str) -> list:
    """Return the Spark metrics for each stage of a ``job_group``."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash at a chosen point."""


@contextmanager
def stop_at_marker(
    module: ModuleType, ending: str, *, written: bool = False, occurrence: int = 1
) -> Iterator[None]:
    """Raise ``SimulatedCrash`` when ``module`` writes a marker whose path ends with ``ending``.

    ``occurrence`` selects the matching write. The crash happens before that write, or after it if ``written`` is true.
    """
    write_marker = module.write_marker
    match_counter = itertools.count(1)

    def write_or_crash(spark: SparkSession, path: str, text: str = "") -> None:
        should_crash = path.endswith(ending) and next(match_counter) == occurrence
        if written or not should_crash:
            write_marker(spark, path, text)
        if should_crash:
            raise SimulatedCrash(path)

    with mock.patch.object(module, "write_marker", write_or_crash):
        yield


def _to_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    rows = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    assert all(set(row) <= set(schema.names) for row in rows)
    columns = {
        field.name: [_coerce_value(row.get(field.name), field.dataType) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return (
        day(value)
        if isinstance(value, int) and isinstance(data_type, DateType)
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            ()
            if value is None
            else (float(f"{value:.7g}") if isinstance(value, float) else value,)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
