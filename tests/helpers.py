"""Test helpers for writing small datasets, reading tables back, and comparing rows."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mostrador import Shop
from mostrador.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,1)": pa.decimal128(4, 1),
}


def write_file(path, table, rows):
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in TABLES[table].columns.items()
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(directory, **tables):
    """Write each list of dicts as a Parquet table, with null for omitted columns, and return the directory."""
    for name, rows in tables.items():
        write_file(f"{directory}/{name}.parquet", name, rows)
    return str(directory)


class LazyTables(dict):
    """Tables in a plain Parquet directory as lists of dicts, loaded on first access without Spark."""

    def __init__(self, directory):
        super().__init__()
        self.folder = directory

    def __missing__(self, name):
        self[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self[name]

    def by_id(self, name):
        return {row[TABLES[name].id_column]: row for row in self[name]}


def collect_records(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return df.select(name).toArrow()[0].to_pylist()


def stored(spark, directory, table):
    return collect_records(Shop(spark, directory)[table])


def query(directory, sql):
    """Run a DuckDB query over the tables in a plain Parquet directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected, ignore=()):
    """Assert that two lists of dicts are equal as multisets, comparing floats to 12 significant digits."""
    actual, expected = (
        Counter(
            tuple(
                (name, _to_comparable(row[name]))
                for name in sorted(row)
                if name not in ignore
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous.items()):
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def get_stage_metrics(spark, job_ids):
    """Return the aggregated task metrics for each stage of the given jobs."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def list_data_files(directory):
    return set(Path(directory).rglob("part-*.parquet"))


def count_rows_written(directory, version, table="*"):
    """Count the rows in a version's data files, for one table or (by default) all tables."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).glob(f"v{version}/{table}-*/**/*.parquet")
    )


def write_multi_file_tables(directory, rows_per_file, **tables):
    """Like ``write_tables``, but write each table as a directory of multiple files."""
    for name, rows in tables.items():
        for start in range(0, len(rows), rows_per_file):
            write_file(
                f"{directory}/{name}.parquet/{start:07d}.parquet",
                name,
                rows[start : start + rows_per_file],
            )
    return str(directory)
