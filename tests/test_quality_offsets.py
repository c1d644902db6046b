import collections
import datetime as dt

import pytest

import brute
from clickpulse.plans import offsets as offset_plans
from clickpulse.plans import quality
from clickpulse.plans.tables import COMMITTED_OFFSETS, COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS, records, table
from clickpulse.streaming.presets import ALL_JOBS

UTC = dt.timezone.utc


def us(ts):
    return brute.micros_of(ts.replace(tzinfo=UTC))


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_late_records_match_model(spark, base):
    rows = []
    for r in records(spark, base, COURSE_RECORDS).collect():
        typed, _, _ = brute.check(r["value"])
        if typed is not None:
            rows.append((us(r["timestamp"]), r["partition"], r["offset"], brute.micros_of(typed["event_time"])))
    rows.sort()
    expected = collections.Counter()
    newest = None
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][:3] == rows[i][:3]:
            j += 1
        if newest is not None:
            watermark = newest - 60_000_000
            for row in rows[i:j]:
                if row[3] < watermark:
                    expected[(row[1], row[2], (watermark - row[3]) // 1000)] += 1
        for row in rows[i:j]:
            newest = row[3] if newest is None else max(newest, row[3])
        i = j
    got = collections.Counter((r["partition"], r["offset"], r["lateness_ms"]) for r in quality.late_records(spark, base).collect())
    assert got == expected


def test_duplicate_payloads_match_model(spark, base):
    groups = collections.defaultdict(set)
    for r in records(spark, base, COURSE_RECORDS).collect():
        key = None if r["key"] is None else bytes(r["key"])
        value = None if r["value"] is None else bytes(r["value"])
        groups[(key, value)].add((r["partition"], r["offset"]))
    expected = {
        k: (len(v), min(o for _, o in v), max(o for _, o in v), len({p for p, _ in v}))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = {
        (None if r["key"] is None else bytes(r["key"]), None if r["value"] is None else bytes(r["value"])): (r["copies"], r["first_offset"], r["last_offset"], r["partition_count"])
        for r in quality.duplicate_payloads(spark, base).collect()
    }
    assert got == expected


def test_redelivered_and_dedup(spark, base):
    counts = collections.Counter()
    for name in (COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS):
        for r in records(spark, base, name).select("topic", "partition", "offset").collect():
            counts[tuple(r)] += 1
    got = {(r["topic"], r["partition"], r["offset"]): r["copies"] for r in quality.redelivered_records(spark, base).collect()}
    assert got == {k: v for k, v in counts.items() if v > 1}
    deduped = quality.dedup_records(spark, base)
    course_positions = {k for k in counts if k[0] == "events_by_user_id_course_id"}
    assert deduped.count() == len(course_positions)


def test_split_viewers_and_mismatch(spark, base):
    pairs = collections.defaultdict(lambda: [set(), 0, 0])
    mismatched = 0
    for r in records(spark, base, COURSE_RECORDS).collect():
        typed, _, _ = brute.check(r["value"])
        if typed is None:
            continue
        entry = pairs[(typed["course_id"], typed["user_id"])]
        entry[0].add(r["partition"])
        entry[1] += 1
        entry[2] += r["key"] is None
        if r["key"] is not None and bytes(r["key"]).decode("utf-8", "replace") != f"{typed['user_id']}:{typed['course_id']}":
            mismatched += 1
    expected = {k: (len(v[0]), v[1], v[2]) for k, v in pairs.items() if len(v[0]) >= 2}
    got = {(r["course_id"], r["user_id"]): (r["partition_count"], r["rows"], r["null_key_rows"]) for r in quality.split_viewers(spark, base).collect()}
    assert got == expected
    assert quality.key_payload_mismatch(spark, base).count() == mismatched


def test_quantiles_are_observed_delays(spark, base):
    delays = collections.defaultdict(list)
    for r in records(spark, base, COURSE_RECORDS).collect():
        typed, _, _ = brute.check(r["value"])
        if typed is not None:
            ts = us(r["timestamp"])
            delays[(ts - ts % 3_600_000_000, r["partition"])].append((ts - brute.micros_of(typed["event_time"])) // 1000)
    for row in quality.arrival_delay_quantiles(spark, base).collect():
        values = sorted(delays[(us(row["hour_start"]), row["partition"])])
        assert row["rows"] == len(values)
        for q, column in ((0.5, "p50_delay_ms"), (0.95, "p95_delay_ms"), (0.99, "p99_delay_ms")):
            target = -(-q * len(values) // 1)
            positions = [i + 1 for i, v in enumerate(values) if v == row[column]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def newest_commits(commits):
    newest = {}
    for r in commits:
        key = (r["group_id"], r["topic"], r["partition"])
        rank = (r["commit_time"], r["committed_offset"])
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, r["committed_offset"])
    return {k: v[1] for k, v in newest.items()}


def test_offsets_match_model(spark, base):
    commits = table(spark, base, COMMITTED_OFFSETS).collect()
    newest = newest_commits(commits)
    bounds = {}
    for name in (COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS):
        for r in records(spark, base, name).select("topic", "partition", "offset").collect():
            lo, hi = bounds.get((r["topic"], r["partition"]), (r["offset"], r["offset"]))
            bounds[(r["topic"], r["partition"])] = (min(lo, r["offset"]), max(hi, r["offset"]))
    expected_starts = {}
    for job in ALL_JOBS:
        for (topic, partition), (lo, hi) in bounds.items():
            if topic != job.topic:
                continue
            commit = newest.get((job.group_id, topic, partition))
            if commit is not None:
                expected_starts[(job.group_id, partition)] = (commit, True)
            else:
                expected_starts[(job.group_id, partition)] = (lo if job.reset == "earliest" else hi + 1, False)
    got = {(r["group_id"], r["partition"]): (r["start_offset"], r["from_commit"]) for r in offset_plans.start_offsets(spark, base).collect()}
    assert got == expected_starts
    lag = {(r["group_id"], r["topic"], r["partition"]): r["lag"] for r in offset_plans.consumer_lag(spark, base).collect()}
    assert lag == {k: bounds[k[1:]][1] + 1 - v for k, v in newest.items() if k[1:] in bounds}
    ordered = collections.defaultdict(list)
    for r in commits:
        ordered[(r["group_id"], r["topic"], r["partition"])].append((r["commit_time"], r["committed_offset"]))
    rewinds = sum(
        1 for v in ordered.values() for a, b in zip(sorted(v), sorted(v)[1:]) if b[1] < a[1]
    )
    assert offset_plans.offset_rewinds(spark, base).count() == rewinds


def test_session_summary_and_quarantine_trend(spark, base):
    sessions = collections.defaultdict(list)
    trend = collections.Counter()
    members = {
        COURSE_RECORDS: brute.MEMBERS,
        USER_RECORDS: ("user_id",),
        VIDEO_RECORDS: ("course_id", "user_id", "event_type", "event_time"),
    }
    for name, needed in members.items():
        for r in records(spark, base, name).collect():
            typed, reason, field = brute.check(r["value"], needed)
            if reason is not None:
                ts = us(r["timestamp"])
                trend[(ts - ts % 3_600_000_000, r["topic"], reason, field)] += 1
            elif name == COURSE_RECORDS:
                sessions[(typed["user_id"], typed["course_id"], typed["session_id"])].append(typed)
    expected = {
        k: (min(brute.micros_of(t["event_time"]) for t in v), max(brute.micros_of(t["event_time"]) for t in v), len(v), len({t["event_type"] for t in v}))
        for k, v in sessions.items()
    }
    got = {
        (r["user_id"], r["course_id"], r["session_id"]): (us(r["first_event_time"]), us(r["last_event_time"]), r["events"], r["event_types"])
        for r in quality.session_summary(spark, base).collect()
    }
    assert got == expected
    got_trend = {(us(r["hour_start"]), r["topic"], r["reason"], r["field"]): r["rows"] for r in quality.quarantine_trend(spark, base).collect()}
    assert got_trend == dict(trend)


def test_history_totals_and_hourly_dashboard(spark, base):
    from clickpulse.plans import metrics, playback

    history = collections.defaultdict(list)
    totals = collections.defaultdict(lambda: [0, set()])
    hourly = collections.defaultdict(lambda: [0, set(), 0])
    for r in records(spark, base, COURSE_RECORDS).collect():
        typed, _, _ = brute.check(r["value"])
        if typed is None:
            continue
        history[(typed["user_id"], typed["course_id"])].append(
            (brute.micros_of(typed["event_time"]), r["partition"], r["offset"], typed["event_type"], typed["session_id"])
        )
        entry = totals[(typed["course_id"], typed["event_type"])]
        entry[0] += 1
        entry[1].add(typed["user_id"])
        ts = us(r["timestamp"])
        hour = hourly[(ts - ts % 3_600_000_000, typed["course_id"])]
        hour[0] += 1
        hour[1].add(typed["user_id"])
    timelines = collections.defaultdict(list)
    for r in records(spark, base, VIDEO_RECORDS).collect():
        typed, _, _ = brute.check(r["value"], ("course_id", "user_id", "event_type", "event_time"))
        if typed is None:
            continue
        ts = us(r["timestamp"])
        timelines[(ts - ts % 3_600_000_000, typed["course_id"], typed["user_id"], r["partition"])].append(
            (brute.epoch_second(typed["event_time"]), r["offset"], typed["event_type"])
        )
    for (hour, course, _, _), timeline in timelines.items():
        hourly[(hour, course)][2] += brute.played_seconds(sorted(timeline))

    got = {}
    for row in quality.user_course_history(spark, base).collect():
        events = [(us(e["event_time"]), e["partition"], e["offset"], e["event_type"], e["session_id"]) for e in row["events"]]
        got[(row["user_id"], row["course_id"])] = (events, row["sessions"], us(row["first_event_time"]), us(row["last_event_time"]))
    expected = {}
    for key, events in history.items():
        ordered = sorted(events)
        expected[key] = (ordered, len({e[4] for e in events}), ordered[0][0], ordered[-1][0])
    assert got == expected

    got_totals = {(r["course_id"], r["event_type"]): (r["events"], r["learners"]) for r in metrics.event_type_totals_per_course(spark, base).collect()}
    assert got_totals == {k: (v[0], len(v[1])) for k, v in totals.items()}

    got_hourly = {(us(r["hour_start"]), r["course_id"]): (r["events"], r["learners"], r["play_time"]) for r in playback.course_activity_hourly(spark, base).collect()}
    assert got_hourly == {k: (v[0], len(v[1]), v[2]) for k, v in hourly.items()}
