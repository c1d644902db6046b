"""Every job through its start function, and the raw archive's line and retry rules."""

import dataclasses
import datetime as dt
import os

import pytest
from builders import payload, records_df
from pyspark.sql import functions as F

from clickpulse.operators import decode
from clickpulse.plans import jobs as plans
from clickpulse.sources.records import read_record_stream
from clickpulse.streaming import archive, jobs, presets
from clickpulse.streaming.launch import start, start_job, table_columns


def capture(spark, scratch, items):
    folder = f"{scratch}/capture"
    records_df(spark, items).coalesce(1).write.parquet(folder)
    return folder


@pytest.mark.parametrize("preset", presets.ALL_JOBS, ids=[p.name for p in presets.ALL_JOBS])
def test_each_preset_writes_its_table(spark, scratch, preset):
    items = [(b"7:c", payload(course="c", user="7"), 0, 0, 0), (b"8:c", payload(course="c", user="8"), 0, 1, 2)]
    folder = capture(spark, scratch, items)
    paths = jobs.JobPaths(f"{scratch}/own")
    start_job(preset, read_record_stream(spark, folder), paths.root).awaitTermination()
    if preset == presets.RAW_BACKUP:
        assert archive.read_archive(spark, paths).count() == 2
        with pytest.raises(ValueError):
            start_job(preset, read_record_stream(spark, folder), f"{scratch}/other", keyspace="k")
        return
    written = []

    def sink(rows, number):
        named = rows.select([F.col(source).alias(target) for target, source in table_columns(preset).items()])
        written.extend(row.asDict() for row in named.collect())

    start_job(preset, read_record_stream(spark, folder), f"{scratch}/other", sink=sink).awaitTermination()
    expected = {
        "active_users": [{"tof": 1, "partition": 0, "user_count": 2}],
        "active_users_in_course": [{"course_id": "c", "partition": 0, "user_count": 2}],
        "event_type_count": [{"event_type": "play_video", "partition": 0, "event_count": 2}],
        "event_type_count_in_course": [{"course_id": "c", "event_type": "play_video", "partition": 0, "event_count": 2}],
        "course_played_time": [{"course_id": "c", "partition": 0, "play_time": 0}],
    }
    if preset == presets.EVENT_LOG:
        assert sorted(row["user_id"] for row in written) == [7, 8] and len({row["uuid"] for row in written}) == 2
        assert jobs.read_event_table(spark, paths).count() == 2
    else:
        assert written == expected[preset.name]


@pytest.mark.parametrize("positions", [False, True])
def test_archive_keeps_line_breaks_and_replaces_a_retried_batch(spark, scratch, positions):
    # Made-up payloads with line breaks, a tab, bytes that are not UTF-8, and none at all.
    values = [b'{\n "a": 1\r\n}', b"\r\n\n", b"a\tb", b"\xff\n\xff", b"", None]
    folder = capture(spark, scratch, [(b"k", value, 0, n, 0) for n, value in enumerate(values)])
    paths = jobs.JobPaths(f"{scratch}/archive")
    expected = sorted(["(k,%s)" % (value or b"").decode("utf-8", "replace") for value in values])
    for turn in range(2):
        archive.start_raw_backup(read_record_stream(spark, folder), paths, positions=positions).awaitTermination()
        found = archive.read_archive(spark, paths, positions).collect()
        assert sorted(row["line"] for row in found) == expected
        if positions:
            assert sorted((row["partition"], row["offset"]) for row in found) == [(0, n) for n in range(len(values))]
        # Without its commit, the micro-batch runs again.
        if not turn:
            os.rename(f"{paths.checkpoint}/commits", f"{scratch}/earlier-commits")


def test_archive_of_an_empty_topic(spark, scratch):
    folder = capture(spark, scratch, [])
    paths = jobs.JobPaths(f"{scratch}/archive")
    archive.start_raw_backup(read_record_stream(spark, folder), paths).awaitTermination()
    assert archive.read_archive(spark, paths).collect() == []


def test_a_second_upsert_gives_the_same_table(spark, small_dir):
    first = plans.active_users_in_course_upsert(spark, small_dir)
    second = plans.active_users_in_course_upsert(spark, small_dir)
    assert first.inputFiles() != second.inputFiles()
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_lines_of_one_arrival_batch_share_a_folder_over_micro_batches(spark, scratch):
    for number in range(2):
        items = [(b"k", b"value %d" % n, number, n, 4 * n) for n in range(5)]
        records_df(spark, items).coalesce(1).write.parquet(f"{scratch}/capture/{number}")
    # A second checkpoint adds lines, the same one does not.
    for turn, lines in enumerate([10, 10, 20, 30]):
        paths = jobs.JobPaths(f"{scratch}/archive")
        if turn > 1:
            os.rename(paths.checkpoint, f"{scratch}/earlier-{turn}")
        stream = read_record_stream(spark, f"{scratch}/capture", max_files_per_trigger=1)
        archive.start_raw_backup(stream, paths).awaitTermination()
        folders = [name for name in os.listdir(paths.table) if name.startswith("batch=")]
        assert len(folders) == 2 and archive.read_archive(spark, paths).count() == lines


def test_restored_events_equal_the_event_log_and_are_stored_once(spark, odd_dir, scratch):
    columns = ["course_id", "user_id", "session_id", "event_type", "event_time"]
    source = f"{odd_dir}/course_event_records.parquet"
    # Fewer arrival batches make fewer folders.
    records = spark.read.parquet(source).withColumn("timestamp", F.date_trunc("hour", "timestamp"))
    backup, restored = jobs.JobPaths(f"{scratch}/backup"), jobs.JobPaths(f"{scratch}/restored")
    expected = spark.createDataFrame([], "course_id string, user_id int, session_id string, event_type string, event_time timestamp")
    for part in range(2):
        piece = records.where(F.col("partition") % 2 == part)
        piece.coalesce(1).write.parquet(f"{scratch}/capture/{part}")
        archive.start_raw_backup(read_record_stream(spark, f"{scratch}/capture"), backup).awaitTermination()
        expected = expected.unionByName(decode.decode_events(piece).select(columns))
        for _ in range(2):
            archive.start_event_log_restore(spark, backup, restored).awaitTermination()
            found = jobs.read_event_table(spark, restored)
            assert found.count() == expected.count() == found.select("event_id").distinct().count()
            assert found.select(columns).exceptAll(expected).count() == 0
    reasons = spark.read.parquet(restored.quarantine).groupBy("reason", "field").count()
    assert sorted(map(tuple, reasons.collect()), key=str) == sorted(map(tuple, decode.invalid_events(records).groupBy("reason", "field").count().collect()), key=str)


def test_report_of_all_jobs(spark, small_dir):
    found = {row["job"]: row for row in plans.run_jobs(spark, small_dir).collect()}
    assert len(found) == 7
    for name, row in found.items():
        table = plans.TOPIC_RECORDS[row["topic"]]
        records = spark.read.parquet(f"{small_dir}/{table}.parquet")
        members = {"active_users_job": decode.USER_MEMBERS, "course_played_time_job": decode.VIDEO_MEMBERS}.get(name, decode.ALL_MEMBERS)
        rejected = 0 if name == "raw_backup_job" else decode.invalid_events(records, members).count()
        stored = getattr(plans, name)(spark, small_dir).count()
        assert (row["rows_read"], row["rows_rejected"], row["rows_stored"]) == (records.count(), rejected, stored), name
    assert found["event_log_job"]["target"] == "events_by_user_course" and found["event_log_job"]["start_policy"] == "earliest"


@pytest.mark.parametrize("events", [0, 3])
def test_jobs_started_together_parse_each_topic_once(spark, scratch, monkeypatch, events):
    for table in plans.TOPIC_RECORDS.values():
        # Made-up events; the last one is not valid.
        items = [(b"7:c", payload() if n < events - 1 else b"[]", 0, n, n) for n in range(events)]
        records_df(spark, items).coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    parsed, check = [], jobs.checked_records
    monkeypatch.setattr(jobs, "checked_records", lambda batch, members, *rest: parsed.append(members) or check(batch, members, *rest))
    found = {row["job"]: (row["rows_read"], row["rows_rejected"]) for row in plans.run_jobs(spark, scratch).collect()}
    rejected = min(events, 1)
    assert found == {f"{preset.name}_job": (events, 0 if preset == presets.RAW_BACKUP else rejected) for preset in presets.ALL_JOBS}
    assert sorted(parsed) == sorted([decode.ALL_MEMBERS, decode.USER_MEMBERS, decode.VIDEO_MEMBERS])


def test_jobs_that_need_other_members_do_not_take_checked_records(spark, scratch):
    for name in ("active_users", "course_played_time", "raw_backup"):
        with pytest.raises(ValueError, match=name):
            start(spark, name, f"{scratch}/{name}", checked=jobs.JobPaths(f"{scratch}/checked"))


def test_arrival_batches_are_not_archived_once_per_task(spark, scratch):
    for number in range(4):
        records_df(spark, [(b"k", b"made up", number, n, 10 * n) for n in range(30)]).coalesce(1).write.parquet(f"{scratch}/capture/{number}")
    paths, counts = jobs.JobPaths(f"{scratch}/archive"), jobs.JobCounts()
    archive.start_raw_backup(read_record_stream(spark, f"{scratch}/capture"), paths, counts=counts).awaitTermination()
    files = [name for _, _, names in os.walk(paths.table) for name in names if name.startswith("part-")]
    assert archive.read_archive(spark, paths).count() == counts.read == 120
    assert 30 <= len(files) <= 34


def test_a_job_started_by_name_twice_reads_once_and_uses_its_time_zone(spark, scratch):
    # Made-up events; the second is not valid.
    folder = capture(spark, scratch, [(b"7:c", payload(event_time="2026-07-01T12:00:00"), 0, 0, 0), (b"7:c", b"[]", 0, 1, 0)])
    for read in (2, 0):
        run = start(spark, "event_log", f"{scratch}/log", folder, zone="Asia/Tehran")
        run.query.awaitTermination()
        assert (run.counts.read, run.counts.rejected, run.stored(spark)) == (read, read // 2, 1)
    times = jobs.read_event_table(spark, run.paths).select(F.unix_seconds("event_time")).first()
    assert times[0] == dt.datetime(2026, 7, 1, 8, 30, tzinfo=dt.timezone.utc).timestamp()
    renamed = dataclasses.replace(presets.named("active_users"), table="own_table")
    assert start(spark, renamed, f"{scratch}/users", folder).preset.table == "own_table"
    with pytest.raises(ValueError, match="active_users"):
        start(spark, "unknown", scratch, folder)
