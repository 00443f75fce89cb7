"""Helpers for building test inputs and inspecting results. All posts and products are synthetic."""

from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.sources import schemas

START = datetime(2024, 3, 8, 12, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_post(post_id, text, offset_seconds=0, **overrides) -> dict:
    """Build an English post created and received `offset_seconds` after `START`."""
    times = {
        "created_at": timestamp_at(offset_seconds),
        "received_at": timestamp_at(offset_seconds),
    }
    return (
        {"post_id": post_id, "text": text, "lang": "en", "user_id": post_id}
        | times
        | overrides
    )


def make_heartbeat(offset_seconds: float) -> dict:
    return {"received_at": timestamp_at(offset_seconds)}


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(spark, schema: str, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def add_file(folder, schema: str, records) -> None:
    """Atomically add a Parquet file to `folder`, simulating a feed delivery or an editor's update."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    temp_path = Path(folder, f"_{uuid4().hex}")
    pq.write_table(make_arrow_table(schema, records), temp_path)
    temp_path.rename(Path(folder, f"{uuid4().hex}.parquet"))


def add_rows(data_dir, table: str, records) -> None:
    add_file(f"{data_dir}/{table}.parquet", schemas.BY_TABLE[table], records)


def write_tables(folder, **tables) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in schemas.BY_TABLE:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect a result as a multiset of tuples, converting timestamps to UTC and lists to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(tuple(map(_to_comparable, row)) for row in zip(*values))


def to_multiset(*records) -> Counter:
    """Build a multiset to compare with `rows`. Single-column records may be passed as scalars."""
    return Counter(
        record if isinstance(record, tuple) else (record,) for record in records
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict, asserting that the keys are unique."""
    pairs = list(rows(df, key, value).elements())
    assert len(pairs) == len(dict(pairs)), f"{key} is not unique"
    return dict(pairs)


def run_sql(data_dir, query: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.BY_TABLE:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(query))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run `action` and return its total shuffle write bytes, including streaming stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def measure_rows_read(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows it read from files, including streaming stages."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        marker_rdd = spark.sparkContext.range(1, numSlices=1)
        return marker_rdd.map(lambda _: TaskContext.get().stageId()).sum()

    first_stage_id = run_marker_stage() + 1
    action()
    stage_ids = range(first_stage_id, run_marker_stage())
    jvm_context.listenerBus().waitUntilEmpty()
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value
