"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcounts.schemas import COUNT_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from playcounts.sources.topics import Batching, FolderTopic

NOON = datetime(2025, 11, 3, 12, tzinfo=UTC)

# Read each segment passed to ``create_topic`` as a separate micro-batch.
ONE_SEGMENT_PER_BATCH = Batching(segments=1)


def at(minutes=0, **offset):
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **offset)


def record(played_at=NOON, user="u1", track="t1", genre="pop"):
    return user, track, genre, played_at.replace(tzinfo=None).isoformat()


def make_payload(played_at=NOON, user="u1", track="t1", genre="pop"):
    fields = ("user_id", "track_id", "genre", "timestamp")
    return json.dumps(dict(zip(fields, record(played_at, user, track, genre)))).encode()


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def create_records_df(spark, rows):
    return create_df(spark, rows, RECORD_SCHEMA)


def create_messages_df(spark, values, first_offset=0):
    """Create messages for one topic partition from payloads or (payload, arrival time) tuples."""
    pairs = (value if isinstance(value, tuple) else (value, NOON) for value in values)
    rows = [
        (0, offset, arrived_at, value)
        for offset, (value, arrived_at) in enumerate(pairs, first_offset)
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


def create_counts_df(spark, rows):
    """Create a DataFrame of per-minute counts from (window start, genre, count) tuples."""
    minute = timedelta(minutes=1)
    return create_df(
        spark, [(start, start + minute, *rest) for start, *rest in rows], COUNT_SCHEMA
    )


def create_topic(spark, root, *segments):
    """Create a ``FolderTopic`` with one segment per list of message values."""
    topic = FolderTopic(spark, str(root))
    for index, values in enumerate(segments):
        topic.restore(
            create_messages_df(spark, values, first_offset=1_000 * index).coalesce(1)
        )
    return topic


def collect_rows(df, *columns):
    """Collect rows as a list of tuples, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_multiset(df, *columns):
    """Collect rows into a ``Counter`` for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


@contextmanager
def noting_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    stages_before, captured_stages = iter_stages(), []
    last_stage_id = stages_before.next().stageId() if stages_before.hasNext() else -1
    yield captured_stages
    stages_after = iter_stages()
    while (
        stages_after.hasNext()
        and (stage := stages_after.next()).stageId() > last_stage_id
    ):
        captured_stages.append(stage)


def count_shuffled_or_written_rows(stages):
    """Return the total number of shuffle write and output records across the stages."""
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


@contextmanager
def measuring(spark):
    """Yield a counter populated on exit with the block's ``read`` and ``written`` row counts."""
    row_counts = Counter()
    with noting_stages(spark) as stages:
        yield row_counts
    for stage in stages:
        row_counts.update(read=stage.inputRecords(), written=stage.outputRecords())


def run_duckdb_sql(query, data_dir):
    """Run a DuckDB query over the Parquet datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.schema == expected.schema
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_and_sort(table):
    """Cast temporal columns to integers to avoid Python's year limit; sort by non-float columns."""
    columns = [
        (
            column.cast(f"int{column.type.bit_width}")
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return pa.table(columns, table.column_names).sort_by(
        [(key, "ascending") for key in sort_keys]
    )


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
