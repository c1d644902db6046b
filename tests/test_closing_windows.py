import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import payload, records_df
from clickpulse.operators import decode
from clickpulse.operators.playback import course_played_time_by_event_time
from clickpulse.operators.windows import ONE_HOUR_EVERY_MINUTE, ONE_MINUTE_EVERY_10S, windowed_distinct
from clickpulse.sources.records import read_record_stream, read_records
from clickpulse.streaming import event_time, jobs

KEYS = ("course_id", "partition")


def write_capture(spark, folder):
    """Made-up events of three hours in two files; the second ends with one that is two hours late."""
    start = dt.datetime(2026, 9, 13, 8, tzinfo=dt.timezone.utc)
    items = []
    for number in range(240):
        second = number * 45 if number < 239 else 3600
        kind = ("play_video", "pause_video", "seek_video")[number % 3]
        when = (start + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S")
        value = payload(course=f"c{number % 2}", user=str(number % 5), event_type=kind, event_time=when)
        items.append((b"k", value, number % 2, number, number * 45))
    for number, part in enumerate((items[:200], items[200:])):
        records_df(spark, part).coalesce(1).write.parquet(f"{folder}/{number}")
        for name in os.listdir(f"{folder}/{number}"):
            os.utime(f"{folder}/{number}/{name}", (1_700_000_000 + number * 100,) * 2)


def users(events):
    return windowed_distinct(events, "event_time", KEYS, "user_id", *ONE_MINUTE_EVERY_10S)


def played(events):
    return course_played_time_by_event_time(events, *ONE_HOUR_EVERY_MINUTE, KEYS)


@pytest.mark.parametrize("metric", ["users", "played"])
def test_events_wait_once_for_all_their_windows(spark, scratch, metric):
    write_capture(spark, f"{scratch}/capture")
    stream = read_record_stream(spark, f"{scratch}/capture", max_files_per_trigger=1)
    paths = jobs.JobPaths(f"{scratch}/{metric}")
    if metric == "users":
        queries = event_time.start_active_users_stream(stream, paths, KEYS, decode.ALL_MEMBERS)
    else:
        queries = event_time.start_course_played_time_stream(stream, paths, KEYS)
    jobs.await_all(queries)
    # The late event finds all its windows closed, and no other event is kept twice.
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{paths.root}/waiting").count() == 239
    assert event_time.dropped_late_rows(queries[0]) == 1
    on_time = decode.decode_video_events_timed(read_records(spark, f"{scratch}/capture/*")).where("offset < 239")
    newest = on_time.agg(F.max("event_time")).first()[0]
    expected = (users if metric == "users" else played)(on_time).where(F.col("window_end") <= newest - dt.timedelta(minutes=10))
    got = spark.read.parquet(paths.table).select(expected.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
