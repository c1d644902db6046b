import datetime as dt
import os

from pyspark.sql import functions as F

from builders import T0, payload, records_df
from clickpulse.operators.decode import ALL_MEMBERS
from clickpulse.operators.windows import latest_per_key
from clickpulse.plans import metrics, playback
from clickpulse.plans.tables import COURSE_RECORDS, VIDEO_RECORDS, records
from clickpulse.sinks.store import LatestValueStore
from clickpulse.sources.records import read_record_stream
from clickpulse.streaming import archive, event_time, jobs


def split_capture(spark, base, name, folder, parts=4):
    """Write a capture as ``parts`` files in arrival order, returning their paths."""
    raw = records(spark, base, name)
    bounds = raw.agg(F.min("timestamp"), F.max("timestamp")).first()
    start, end = bounds[0], bounds[1]
    step = (end - start) / parts
    paths = []
    for i in range(parts):
        lo = start + step * i
        hi = end + dt.timedelta(seconds=1) if i == parts - 1 else start + step * (i + 1)
        path = os.path.join(folder, f"part-{i}.parquet")
        raw.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def staged_stream(spark, folder):
    return read_record_stream(spark, folder, max_files_per_trigger=1)


def test_metric_job_survives_restart(spark, small_dir, scratch):
    capture = os.path.join(scratch, "capture")
    parts = split_capture(spark, small_dir, COURSE_RECORDS, os.path.join(scratch, "all"))
    os.makedirs(capture)
    paths = jobs.JobPaths(os.path.join(scratch, "job"))
    # First run sees half of the files, the restart sees the rest.
    for part in parts[:2]:
        os.rename(part, os.path.join(capture, os.path.basename(part)))
    jobs.await_all(jobs.start_windowed_metric(staged_stream(spark, capture), jobs.ACTIVE_USERS_IN_COURSE, paths))
    for part in parts[2:]:
        os.rename(part, os.path.join(capture, os.path.basename(part)))
    jobs.await_all(jobs.start_windowed_metric(staged_stream(spark, capture), jobs.ACTIVE_USERS_IN_COURSE, paths))
    store = LatestValueStore(spark, paths.store, ["course_id", "partition"]).read()
    expected = latest_per_key(metrics.active_users_in_course_windows(spark, small_dir), ["course_id", "partition"], "user_count")
    assert sorted(store.select("course_id", "partition", "user_count", "window_end").collect()) == sorted(expected.collect())
    assert len(LatestValueStore(spark, paths.store, ["course_id", "partition"]).table.changes.versions()) >= 4
    quarantined = spark.read.parquet(paths.quarantine).count()
    assert quarantined == records(spark, small_dir, COURSE_RECORDS).count() - metrics._course_events(spark, small_dir).count()


def test_played_time_job_over_batches(spark, small_dir, scratch):
    capture = os.path.join(scratch, "capture")
    split_capture(spark, small_dir, VIDEO_RECORDS, capture, parts=3)
    paths = jobs.JobPaths(os.path.join(scratch, "job"))
    jobs.await_all(jobs.start_course_played_time(staged_stream(spark, capture), paths))
    store = LatestValueStore(spark, paths.store, ["course_id", "partition"]).read()
    expected = latest_per_key(playback.course_played_time_windows(spark, small_dir), ["course_id", "partition"], "play_time")
    assert sorted(store.select("course_id", "partition", "play_time", "window_end").collect()) == sorted(expected.collect())


def test_event_time_counts_stream_equals_batch(spark, small_dir, scratch):
    capture = os.path.join(scratch, "capture")
    split_capture(spark, small_dir, COURSE_RECORDS, capture, parts=3)
    paths = jobs.JobPaths(os.path.join(scratch, "job"))
    jobs.await_all(event_time.start_event_type_count_stream(staged_stream(spark, capture), paths))
    # A second start over the same input finds nothing new and changes nothing.
    jobs.await_all(event_time.start_event_type_count_stream(staged_stream(spark, capture), paths))
    result = event_time.read_result_table(spark, paths)
    expected = metrics.event_type_count_by_event_time(spark, small_dir)
    assert sorted(result.select("window_end", "event_type", "partition", "event_count").collect()) == sorted(expected.collect())


def test_archive_lines_and_event_log(spark, scratch):
    # Records made up for the test; the second one is not JSON on purpose.
    items = [(b"k", b'{"a":1}', 0, 0, 0), (None, b"oops", 0, 1, 12), (b"1:c", payload(course="c", user="1"), 0, 2, 13), (b"1:c", payload(course="c", user="1"), 0, 2, 13)]
    folder = os.path.join(scratch, "capture")
    records_df(spark, items).coalesce(1).write.parquet(folder)
    paths = jobs.JobPaths(os.path.join(scratch, "archive"))
    archive.start_raw_backup(read_record_stream(spark, folder), paths).awaitTermination()
    archived = sorted((r["batch_end"], r["line"]) for r in archive.read_archive(spark, paths).collect())
    tenth = T0 + dt.timedelta(seconds=10)
    lines = [(b.replace(tzinfo=dt.timezone.utc), line) for b, line in archived]
    assert (tenth, '(k,{"a":1})') in lines
    assert (tenth + dt.timedelta(seconds=10), "(null,oops)") in lines
    assert len(lines) == 4
    log = jobs.JobPaths(os.path.join(scratch, "log"))
    jobs.start_event_log(read_record_stream(spark, folder), log).awaitTermination()
    events = jobs.read_event_table(spark, log).collect()
    assert len(events) == 2 and len({e["event_id"] for e in events}) == 2
    stable = jobs.JobPaths(os.path.join(scratch, "stable"))
    jobs.start_event_log(read_record_stream(spark, folder), stable, stable_ids=True).awaitTermination()
    ids = {e["event_id"] for e in jobs.read_event_table(spark, stable).collect()}
    assert len(ids) == 1


def test_store_upsert_semantics(spark, scratch):
    store = LatestValueStore(spark, os.path.join(scratch, "store"), ["key"])
    t1, t2 = T0, T0 + dt.timedelta(minutes=1)
    store.upsert(spark.createDataFrame([("a", 3, t1), ("b", 5, t1)], "key string, value int, window_end timestamp"), 0)
    store.upsert(spark.createDataFrame([("a", 1, t2)], "key string, value int, window_end timestamp"), 1)
    assert sorted((r["key"], r["value"]) for r in store.read().collect()) == [("a", 1), ("b", 5)]
    # The same batch delivered again gives the same table.
    store.upsert(spark.createDataFrame([("a", 1, t2)], "key string, value int, window_end timestamp"), 1)
    assert sorted((r["key"], r["value"]) for r in store.read().collect()) == [("a", 1), ("b", 5)]


def test_replay_closes_windows_behind_the_watermark(spark, scratch):
    # A replay made up for the test: one partition, three files arriving in
    # order, one late record inside the watermark and a far-future record.
    files = [
        [(0, "a", 1, "play_video", 5), (1, "a", 1, "pause_video", 25), (2, "a", 2, "play_video", 30), (3, "a", 1, "play_video", 65)],
        [(4, "a", 1, "pause_video", 80), (5, "a", 2, "pause_video", 50), (6, "b", 3, "pause_video", 100)],
        [(7, "z", 9, "x", 9000)],
    ]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    capture = os.path.join(scratch, "capture")
    for number, rows in enumerate(files):
        items = []
        for offset, course, user, kind, second in rows:
            when = (start + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.000")
            value = payload(course=course, user=str(user), event_type=kind, event_time=when)
            items.append((f"{user}:{course}".encode(), value, 0, offset, offset))
        folder = os.path.join(capture, f"file-{number}")
        records_df(spark, items).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_700_000_000 + number * 100, 1_700_000_000 + number * 100))
    users = jobs.JobPaths(os.path.join(scratch, "users"))
    jobs.await_all(
        event_time.start_active_users_stream(
            staged_stream(spark, capture), users, keys=("course_id",), members=ALL_MEMBERS,
            watermark="1 minute", size="60 seconds", slide="30 seconds",
        )
    )
    played = jobs.JobPaths(os.path.join(scratch, "played"))
    jobs.await_all(
        event_time.start_course_played_time_stream(
            staged_stream(spark, capture), played, keys=("course_id",), watermark="1 minute", size="60 seconds", slide="30 seconds",
        )
    )
    def seconds(ts):
        return int((ts.replace(tzinfo=dt.timezone.utc) - start).total_seconds())

    got_users = {(seconds(r["window_end"]), r["course_id"]): r["user_count"] for r in spark.read.parquet(users.table).collect()}
    got_played = {(seconds(r["window_end"]), r["course_id"]): r["play_time"] for r in spark.read.parquet(played.table).collect()}
    expected = {(30, "a"): (1, 20), (60, "a"): (2, 40), (90, "a"): (2, 35), (120, "a"): (1, 15), (120, "b"): (1, 0), (150, "b"): (1, 0)}
    assert got_users == {k: v[0] for k, v in expected.items()}
    assert got_played == {k: v[1] for k, v in expected.items()}
