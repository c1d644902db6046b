import collections
import datetime as dt

import pytest

import brute
from clickpulse.plans import decoding, jobs
from clickpulse.plans.tables import COMMITTED_OFFSETS, COURSE_RECORDS, VIDEO_RECORDS, records, table

UTC = dt.timezone.utc


def us(ts):
    return brute.micros_of(ts.replace(tzinfo=UTC))


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def starts_for(spark, base, group, topic, name, earliest):
    newest = {}
    for r in table(spark, base, COMMITTED_OFFSETS).collect():
        if r["group_id"] == group and r["topic"] == topic:
            rank = (r["commit_time"], r["committed_offset"])
            if r["partition"] not in newest or rank > newest[r["partition"]][0]:
                newest[r["partition"]] = (rank, r["committed_offset"])
    bounds = {}
    for r in records(spark, base, name).select("partition", "offset").collect():
        lo, hi = bounds.get(r["partition"], (r["offset"], r["offset"]))
        bounds[r["partition"]] = (min(lo, r["offset"]), max(hi, r["offset"]))
    return {p: newest[p][1] if p in newest else (lo if earliest else hi + 1) for p, (lo, hi) in bounds.items()}


def test_envelope_matches_bytes(spark, base):
    raw = records(spark, base, COURSE_RECORDS).collect()
    expected = collections.Counter(
        (brute.text_of(r["key"]), brute.text_of(r["value"]), r["partition"], r["offset"]) for r in raw
    )
    got = collections.Counter((r["key"], r["value"], r["partition"], r["offset"]) for r in decoding.record_envelope(spark, base).collect())
    assert got == expected


def test_event_log_and_archive_resume(spark, base):
    starts = starts_for(spark, base, "cassandra-writer", "events_by_user_id_course_id", COURSE_RECORDS, True)
    expected = collections.Counter()
    for r in records(spark, base, COURSE_RECORDS).collect():
        typed, _, _ = brute.check(r["value"])
        if typed is not None and r["offset"] >= starts[r["partition"]]:
            expected[(r["partition"], r["offset"], brute.stable_id(r["topic"], r["partition"], r["offset"]), typed["course_id"], typed["user_id"])] += 1
    got = collections.Counter(
        (r["partition"], r["offset"], r["event_id"], r["course_id"], r["user_id"]) for r in jobs.event_log_resume(spark, base).collect()
    )
    assert got == expected

    starts = starts_for(spark, base, "exporter", "events_by_user_id_course_id", COURSE_RECORDS, True)
    expected = collections.Counter()
    for r in records(spark, base, COURSE_RECORDS).collect():
        if r["offset"] >= starts[r["partition"]]:
            key = "null" if r["key"] is None else brute.text_of(r["key"])
            ts = us(r["timestamp"])
            batch_end = ts - ts % 10_000_000 + 10_000_000
            expected[(r["partition"], r["offset"], batch_end, f"({key},{brute.text_of(r['value']) or ''})")] += 1
    got = collections.Counter((r["partition"], r["offset"], us(r["batch_end"]), r["line"]) for r in jobs.raw_backup_resume(spark, base).collect())
    assert got == expected


def test_played_time_resume(spark, base):
    starts = starts_for(spark, base, "course-played-time-writer", "video_events_by_user_id_course_id", VIDEO_RECORDS, False)
    timelines = collections.defaultdict(list)
    for r in records(spark, base, VIDEO_RECORDS).collect():
        typed, _, _ = brute.check(r["value"], ("course_id", "user_id", "event_type", "event_time"))
        if typed is None or r["offset"] < starts[r["partition"]]:
            continue
        for end in brute.window_ends(us(r["timestamp"]), 3_600_000_000, 60_000_000):
            timelines[(end, typed["course_id"], typed["user_id"], r["partition"])].append(
                (brute.epoch_second(typed["event_time"]), r["offset"], typed["event_type"])
            )
    course = collections.Counter()
    for (end, c, _, p), timeline in timelines.items():
        course[(end, c, p)] += brute.played_seconds(sorted(timeline))
    newest = {}
    for (end, c, p), value in course.items():
        if (c, p) not in newest or end > newest[(c, p)][0]:
            newest[(c, p)] = (end, value)
    got = {(r["course_id"], r["partition"]): (us(r["window_end"]), r["play_time"]) for r in jobs.course_played_time_resume(spark, base).collect()}
    assert got == newest


@pytest.mark.parametrize(
    "job,history,keys,value",
    [
        ("active_users_job", "active_users_windows", ["partition"], "user_count"),
        ("event_type_count_job", "event_type_count_windows", ["event_type", "partition"], "event_count"),
        ("event_type_count_in_course_job", "event_type_count_in_course_windows", ["course_id", "event_type", "partition"], "event_count"),
    ],
)
def test_job_store_is_newest_window_of_history(spark, small_dir, job, history, keys, value):
    from clickpulse.operators.windows import latest_per_key
    from clickpulse.plans import metrics

    store = getattr(jobs, job)(spark, small_dir).select(*keys, value, "window_end")
    expected = latest_per_key(getattr(metrics, history)(spark, small_dir), keys, value)
    assert sorted(store.collect()) == sorted(expected.select(*keys, value, "window_end").collect())


def test_store_merges_and_diff(spark, base):
    from clickpulse.operators.windows import latest_per_key
    from clickpulse.plans import playback
    from clickpulse.plans.tables import STORED_COURSE_PLAYED_TIME

    keys = ["course_id", "partition"]
    newest = {
        (r["course_id"], r["partition"]): (r["play_time"], r["window_end"])
        for r in latest_per_key(playback.course_played_time_windows(spark, base), keys, "play_time").collect()
    }
    stored = {(r["course_id"], r["partition"]): r["play_time"] for r in table(spark, base, STORED_COURSE_PLAYED_TIME).collect()}
    expected = dict(newest)
    for key, value in stored.items():
        if key not in newest:
            expected[key] = (value, None)
    got = {(r["course_id"], r["partition"]): (r["play_time"], r["window_end"]) for r in jobs.course_played_time_upsert(spark, base).collect()}
    assert got == expected

    def status(key):
        if key not in stored:
            return "new"
        if key not in newest:
            return "kept"
        return "same" if stored[key] is not None and stored[key] == newest[key][0] else "changed"

    diff = {(r["course_id"], r["partition"]): (r["stored_play_time"], r["new_play_time"], r["status"]) for r in jobs.snapshot_diff(spark, base).collect()}
    assert diff == {
        key: (stored.get(key), newest[key][0] if key in newest else None, status(key)) for key in set(stored) | set(newest)
    }
