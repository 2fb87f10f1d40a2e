"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from importlib import import_module, util
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from forecourt.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

FEED_START = datetime(2025, 10, 1, tzinfo=timezone.utc)

DEFAULT_LISTING = {
    "make_name": "Ford",
    "model_name": "Focus",
    "price": "10000",
    "year": "2020",
    "horsepower": "120",
    "engine_displacement": "2000",
    "city": "Reno",
    "daysonmarket": "10",
    "description": "clean car",
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_arguments, **_options):
    raise Stopped


def listing(**overrides) -> dict:
    """Build a valid raw listing with optional field overrides."""
    return {
        "listing_id": 1,
        **DEFAULT_LISTING,
        "listed_date": "2025-01-15",
        **overrides,
    }


def change(
    change_id: int, listing_id: int, change_type: str, hours: float, **overrides
) -> dict:
    """Build a change event `hours` after FEED_START, with no arrival delay by default."""
    changed_at = FEED_START + timedelta(hours=hours)
    return {
        "change_id": change_id,
        "listing_id": listing_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "received_at": changed_at + overrides.pop("delay", timedelta()),
        **({} if change_type == "remove" else DEFAULT_LISTING),
        **overrides,
    }


def make_arrow_table(records: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. `schema` is a raw table name or a DDL string."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in records
    ]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, records: Iterable, schema: str = "listings"):
    return spark.createDataFrame(make_arrow_table(records, schema))


def read_records(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list) -> str:
    """Write all raw tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, **contents: str) -> str:
    """Write one CSV file per keyword argument and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def read_output_lines(folder: Path) -> list[str]:
    part_files = sorted(folder.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def rows(df) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's DuckDB reference SQL from its sibling `sql` module, if any."""
    module_name = f"{query.__module__.rpartition('.')[0]}.sql"
    sql_module = import_module(module_name) if util.find_spec(module_name) else None
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(statement: str, folder: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, comparing doubles with a 1e-10 relative tolerance."""
    left, right = (
        sorted(map(_plain, side), key=_sort_key) for side in (actual, expected)
    )
    assert len(left) == len(right)
    for found, wanted in zip(left, right):
        assert len(found) == len(wanted) and all(map(_is_close, found, wanted)), (
            found,
            wanted,
        )


def run_cases_concurrently(run_case: Callable, cases: Iterable) -> dict[object, Future]:
    """Run small Spark jobs concurrently. A failure is raised by that case's `Future.result()`."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


@contextmanager
def measured_stages(spark) -> Iterator[list]:
    """Capture Spark metrics for the stages run in the block. The list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    attempts = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        stage_ids = set(job.stageIds)
        for stage_id in stage_ids:
            # In a long session the status store evicts stages, starting with skipped ones.
            with suppress(Py4JJavaError):
                attempts[stage_id] = store.lastStageAttempt(stage_id)
        executed = [
            sid
            for sid in stage_ids & attempts.keys()
            if attempts[sid].status().name() != "SKIPPED"
        ]
        assert (
            len(executed) >= store.job(job.jobId).numCompletedStages()
        ), "a stage that ran is missing"
    stages += attempts.values()


def get_text_scan_stages(spark, stages: list) -> list:
    """Return the successfully completed stages that scanned text files."""
    get_graph = spark.sparkContext._jsc.sc().statusStore().operationGraphForStage
    to_dot = spark._jvm.org.apache.spark.ui.scope.RDDOperationGraph.makeDotFile
    completed = [stage for stage in stages if stage.status().name() == "COMPLETE"]
    return [
        stage
        for stage in completed
        if "Scan text" in to_dot(get_graph(stage.stageId()))
    ]


def _plain(row) -> tuple:
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row: tuple) -> list:
    values = [
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in values]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10)
    return found == wanted
