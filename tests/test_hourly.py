"""Hourly reports against a plain model, over several cuts into micro-batches, and events dated far ahead."""

import collections
import datetime as dt
import os

import brute
import pytest
from builders import payload, records_df
from pyspark.sql import functions as F
from test_streaming import split_capture

from clickpulse.plans import jobs as plans
from clickpulse.plans.tables import COURSE_RECORDS, records
from clickpulse.sources.records import read_record_stream
from clickpulse.streaming import event_time, hourly, jobs

HOUR = dt.timedelta(hours=1)


def expected_report(spark, base):
    rows = records(spark, base, COURSE_RECORDS).collect()
    newest = max(row["timestamp"] for row in rows)
    events, learners, late = collections.Counter(), collections.defaultdict(set), collections.Counter()
    for row in rows:
        typed, _, _ = brute.check(row["value"])
        if typed:
            when = typed["event_time"].replace(tzinfo=None)
            key = (when.replace(minute=0, second=0, microsecond=0), typed["course_id"])
            if row["timestamp"] < key[0] + 1.5 * HOUR:
                events[key] += 1
                learners[key].add(typed["user_id"])
            else:
                late[key] += 1
    keys = [key for key in {*events, *late} if key[0] + 1.5 * HOUR <= newest]
    return {(*key, events[key], len(learners[key]), late[key]) for key in keys}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_equals_a_plain_model(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    found = {tuple(row) for row in plans.hourly_report_job(spark, base).collect()}
    assert found == expected_report(spark, base)
    assert any(row[4] for row in found)


def test_cuts_restarts_and_a_repeated_batch_change_nothing(spark, small_dir, scratch):
    parts = split_capture(spark, small_dir, COURSE_RECORDS, f"{scratch}/all", parts=5)
    os.makedirs(f"{scratch}/capture")
    paths = hourly.ReportPaths(f"{scratch}/report")
    published = set()
    for number, some in enumerate((parts[:2], parts[2:])):
        for part in some:
            os.rename(part, f"{scratch}/capture/{os.path.basename(part)}")
        hourly.start_hourly_report(read_record_stream(spark, f"{scratch}/capture", max_files_per_trigger=1), paths).awaitTermination()
        now = {tuple(row)[:4] for row in hourly.read_hourly_report(spark, paths).where("events > 0").collect()}
        assert published < now
        published = now
        # Without its commit, the newest micro-batch runs again.
        newest = max((name for name in os.listdir(f"{paths.checkpoint}/commits") if name.isdigit()), key=int)
        for name in (newest, f".{newest}.crc"):
            os.rename(f"{paths.checkpoint}/commits/{name}", f"{scratch}/commit-{number}-{name}")
    hourly.start_hourly_report(read_record_stream(spark, f"{scratch}/capture", max_files_per_trigger=1), paths).awaitTermination()
    assert {tuple(row) for row in hourly.read_hourly_report(spark, paths).collect()} == expected_report(spark, small_dir)


def test_an_event_dated_far_ahead_does_not_close_windows(spark, scratch):
    # Made-up events: one is dated 2099, all others arrive as they happen.
    times = ["2026-09-13T08:00:05", "2099-01-01T00:00:00", "2026-09-13T08:00:20", "2026-09-13T08:30:00"]
    for number, when in enumerate(times):
        arrival = 0 if number < 3 else 1800
        records_df(spark, [(b"k", payload(user=str(number), event_time=when), 0, number, arrival)]).coalesce(1).write.parquet(f"{scratch}/capture/{number}")
    for number in range(len(times)):
        for name in os.listdir(f"{scratch}/capture/{number}"):
            os.utime(f"{scratch}/capture/{number}/{name}", (1_700_000_000 + number * 100,) * 2)
    paths = jobs.JobPaths(f"{scratch}/users")
    queries = event_time.start_active_users_stream(read_record_stream(spark, f"{scratch}/capture", max_files_per_trigger=1), paths)
    jobs.await_all(queries)
    assert spark.read.parquet(paths.table).agg(F.max("user_count")).first()[0] == 2
    assert event_time.dropped_late_rows(queries[0]) == 0
    assert [tuple(r) for r in spark.read.parquet(paths.quarantine).select("offset", "reason", "field").collect()] == [(1, "ahead", "event_time")]
