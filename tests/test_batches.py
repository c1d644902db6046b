"""Metric jobs must not depend on how a topic is split into micro-batches."""

import json
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.values import event_time_value, user_id_value
from clickpulse.operators import decode
from clickpulse.operators.windows import latest_per_key
from clickpulse.plans import metrics, playback
from clickpulse.sinks.store import LatestValueStore
from clickpulse.sinks.versioned import KeyedTable
from clickpulse.sources.records import read_record_stream
from clickpulse.streaming import jobs

CASES = [
    ("user_event_records", jobs.ACTIVE_USERS, metrics.active_users_windows),
    ("course_event_records", jobs.ACTIVE_USERS_IN_COURSE, metrics.active_users_in_course_windows),
    ("course_event_records", jobs.EVENT_TYPE_COUNT, metrics.event_type_count_windows),
    ("course_event_records", jobs.EVENT_TYPE_COUNT_IN_COURSE, metrics.event_type_count_in_course_windows),
    ("video_event_records", jobs.COURSE_PLAYED_TIME, playback.course_played_time_windows),
]


@pytest.mark.parametrize("table, metric, history", CASES, ids=[c[2].__name__ for c in CASES])
def test_job_over_partitions_read_one_after_the_other(spark, small_dir, scratch, table, metric, history):
    records = spark.read.parquet(f"{small_dir}/{table}.parquet")
    for part in range(4):
        piece = records.where(F.col("partition") % 4 == (3 * part) % 4)
        piece.coalesce(1).write.parquet(f"{scratch}/topic/{part}")
    paths = jobs.JobPaths(f"{scratch}/job")
    jobs.await_all(jobs.start_windowed_metric(read_record_stream(spark, f"{scratch}/topic", max_files_per_trigger=1), metric, paths))
    expected = latest_per_key(history(spark, small_dir), metric.keys, metric.value)
    columns = [*metric.keys, metric.value, "window_end"]
    store = LatestValueStore(spark, paths.store, metric.keys)
    got = store.read().select(columns)
    assert got.exceptAll(expected.select(columns)).count() == 0
    assert got.count() == expected.count() > 0
    # Keys hold the partition and a batch has a quarter of these, so no batch writes what another one did.
    written = [store.table.changes.read(number).count() for number in store.table.changes.versions()]
    assert len(written) == 4 and sum(written) == got.count()


@pytest.mark.parametrize("full_every", [2, 16])
def test_versions_hold_changed_keys_only(spark, scratch, full_every):
    table = KeyedTable(spark, scratch, ["key"], full_every)
    rows = lambda text: spark.createDataFrame([(pair[0] if pair[0] != "-" else None, pair[1]) for pair in text.split()], "key string, value string")
    steps = [("a1 a2 b1 -1", "-1 a1 a2 b1"), ("b2 c1", "-1 a1 a2 b2 c1"), ("a3 -2", "-2 a3 b2 c1"), ("c2 c3", "-2 a3 b2 c2 c3")]
    for version, (changed, whole) in enumerate(steps):
        # A repeated version replaces itself.
        table.write(rows("a9 b9 z9"), version)
        assert table.write(rows(changed), version).count() == len(changed.split())
        assert sorted(f"{r['key'] or '-'}{r['value']}" for r in table.read().collect()) == whole.split()


def test_a_new_checkpoint_adds_to_the_event_log(spark, small_dir, scratch):
    source = f"{small_dir}/course_event_records.parquet"
    first, second = jobs.JobPaths(scratch), jobs.JobPaths(scratch)
    jobs.start_event_log(read_record_stream(spark, source), first).awaitTermination()
    once = jobs.read_event_table(spark, first).count()
    os.rename(first.checkpoint, f"{scratch}/old-checkpoint")
    jobs.start_event_log(read_record_stream(spark, source), second).awaitTermination()
    assert jobs.read_event_table(spark, second).count() == 2 * once


def test_line_breaks_and_trailing_text_are_rejected(spark):
    assert spark.range(1).select(user_id_value(F.lit("7\n")), event_time_value(F.lit("2026-09-13T09:14:05\n"))).first() == (None, None)
    # A made-up event followed by text that tries to close the parser's array.
    event = json.dumps({"course_id": "crs-000001", "user_id": "7", "session_id": "s", "event_type": "enroll", "event_time": "2026-09-13T09:14:05"})
    rows = [(bytearray(x.encode()),) for x in (event, event + ',"\\u0000end-of-payload"] junk', event + ',"x"]')]
    records = spark.createDataFrame(rows, "value binary").selectExpr(
        "cast(null as binary) as key", "value", "'t' as topic", "0 as partition", "monotonically_increasing_id() as offset", "timestamp_seconds(0) as timestamp"
    )
    assert decode.valid_events(records, decode.ALL_MEMBERS).count() == 1


def test_a_single_capture_file_is_read_without_those_in_sub_folders(spark, small_dir, scratch):
    records = spark.read.parquet(f"{small_dir}/user_event_records.parquet").limit(10)
    for place in (f"{scratch}/capture", f"{scratch}/capture/old"):
        records.toPandas().to_parquet(os.path.join(_made(place), "topic.parquet"), coerce_timestamps="us")
    query = read_record_stream(spark, f"{scratch}/capture/topic.parquet").writeStream.format("memory").queryName("single_file")
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("single_file").count() == 10


def _made(folder: str) -> str:
    os.makedirs(folder)
    return folder
