import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from builders import T0, payload, records_df
from clickpulse.operators import decode, playback
from clickpulse.plans import playback as playback_plans
from clickpulse.plans.tables import VIDEO_RECORDS, records
from clickpulse.streaming.jobs import played_seconds, timeline_entry

UTC = dt.timezone.utc
HOUR, MINUTE = 3_600_000_000, 60_000_000

# (events as "type@second" in offset order, expected seconds played)
CASES = [
    ("play@0 pause@30", 30),
    ("play@0 play@10 pause@30", 30),
    ("play@0 pause@10 play@50 stop@70", 30),
    ("pause@20", 0),
    ("pause@5 pause@10 play@20 pause@25", 5),
    ("play@0", 0),
    ("play@0 play@40", 40),
    ("play@0 seek@10 pause@30", 10),
    ("PLAY_VIDEO@0 pause@30", 0),
    ("play@0.9 pause@1.1", 1),
    ("pause@30 play@0", 30),
    ("pause@10 play@10 pause@30", 20),
    ("play@10 pause@10 pause@30", 0),
    ("pause@10.9 play@10.1 pause@30", 20),
]

NAMES = {"play": "play_video", "pause": "pause_video", "stop": "stop_video", "seek": "seek_video"}


def case_records(spark):
    items = []
    offset = 0
    for case_no, (events, _) in enumerate(CASES):
        for position, event in enumerate(events.split()):
            kind, second = event.split("@")
            when = T0 + dt.timedelta(seconds=float(second))
            text = when.strftime("%Y-%m-%dT%H:%M:%S.") + f"{when.microsecond // 1000:03d}"
            value = payload(course=f"crs-{case_no:06d}", user="1", event_type=NAMES.get(kind, kind), event_time=text)
            items.append((b"1:c", value, 0, offset, position))
            offset += 1
    return records_df(spark, items, topic="video_events_by_user_id_course_id")


def test_hand_worked_cases(spark):
    video = decode.decode_video_events(case_records(spark))
    end = T0 + dt.timedelta(minutes=1)
    got = {
        r["course_id"]: r["play_time"]
        for r in playback.viewer_played_time(video, "60 minutes", "1 minute").where(F.col("window_end") == F.lit(end)).collect()
    }
    assert got == {f"crs-{i:06d}": expected for i, (_, expected) in enumerate(CASES)}


def test_timeline_fold_matches_lead(spark):
    video = decode.decode_video_events(case_records(spark))
    folded = video.groupBy("course_id").agg(
        played_seconds(F.collect_list(timeline_entry())).alias("play_time")
    )
    assert {r["course_id"]: r["play_time"] for r in folded.collect()} == {
        f"crs-{i:06d}": expected for i, (_, expected) in enumerate(CASES)
    }


def video_rows(spark, base):
    rows = []
    for r in records(spark, base, VIDEO_RECORDS).collect():
        typed, _, _ = brute.check(r["value"], ("course_id", "user_id", "event_type", "event_time"))
        if typed is not None:
            rows.append(
                dict(
                    course=typed["course_id"], user=typed["user_id"], part=r["partition"], off=r["offset"],
                    ts=brute.micros_of(r["timestamp"].replace(tzinfo=UTC)), et=brute.micros_of(typed["event_time"]),
                    sec=brute.epoch_second(typed["event_time"]), type=typed["event_type"],
                )
            )
    return rows


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def us(ts):
    return brute.micros_of(ts.replace(tzinfo=UTC))


def test_arrival_windows_match_model(spark, base):
    timelines = collections.defaultdict(list)
    for x in video_rows(spark, base):
        for end in brute.window_ends(x["ts"], HOUR, MINUTE):
            timelines[(end, x["course"], x["user"], x["part"])].append((x["sec"], x["off"], x["type"]))
    course = collections.Counter()
    for (end, c, _, p), timeline in timelines.items():
        course[(end, c, p)] += brute.played_seconds(sorted(timeline))
    got = {(us(r["window_end"]), r["course_id"], r["partition"]): r["play_time"] for r in playback_plans.course_played_time_windows(spark, base).collect()}
    assert got == dict(course)
    shapes = playback_plans.viewer_timelines(spark, base).collect()
    assert len(shapes) == len(timelines)
    for row in shapes[:200]:
        key = (us(row["window_end"]), row["course_id"], row["user_id"], row["partition"])
        expected = sorted(timelines[key])
        assert [(e["event_second"], e["offset"], e["event_type"]) for e in row["events"]] == expected
        assert row["first_second"] == expected[0][0] and row["last_second"] == expected[-1][0]


def test_event_time_windows_match_model(spark, base):
    timelines = collections.defaultdict(list)
    for x in video_rows(spark, base):
        for end in brute.window_ends(x["et"], HOUR, MINUTE):
            timelines[(end, x["course"], x["user"], x["part"])].append((x["sec"], x["off"], x["type"]))
    course = collections.Counter()
    for (end, c, _, p), timeline in timelines.items():
        course[(end, c, p)] += brute.played_seconds(sorted(timeline))
    got = {(us(r["window_end"]), r["course_id"], r["partition"]): r["play_time"] for r in playback_plans.course_played_time_by_event_time(spark, base).collect()}
    assert got == dict(course)
    total = collections.Counter()
    for (end, c, _), value in course.items():
        total[(end, c)] += value
    got = {(us(r["window_end"]), r["course_id"]): r["play_time"] for r in playback_plans.course_played_time_total_by_event_time(spark, base).collect()}
    assert got == dict(total)


def test_long_windows_and_times_before_1970(spark):
    actions = [("play_video", "1969-12-31T23:59:01"), ("pause_video", "1969-12-31T23:59:59.500"), ("play_video", "1970-01-01T00:30:00"), ("stop_video", "1970-01-01T02:00:00")]
    items = [(b"5:c", payload(course="c", user="5", event_type=kind, event_time=when), 0, n, n) for n, (kind, when) in enumerate(actions)]
    video = decode.decode_video_events_timed(records_df(spark, items))
    found = playback.course_played_time_by_event_time(video, "180 minutes", "60 minutes").select(F.unix_seconds("window_end"), "play_time")
    assert {r[0] // 3600: r[1] for r in found.collect()} == {0: 59, 1: 59, 2: 59, 3: 5400, 4: 0, 5: 0}


def test_learner_totals_match_model(spark, base):
    timelines = collections.defaultdict(list)
    for x in video_rows(spark, base):
        timelines[(x["course"], x["user"])].append((x["sec"], x["part"], x["off"], x["type"]))
    expected = {k: (len(v), brute.played_seconds(sorted(v))) for k, v in timelines.items()}
    got = {(r["course_id"], r["user_id"]): (r["events"], r["play_time"]) for r in playback_plans.learner_played_time(spark, base).collect()}
    assert got == expected


def test_hour_buckets_join_across_boundary(spark):
    # A play just before an hour boundary is closed by the first event after it.
    items = []
    for offset, (kind, seconds) in enumerate([("play_video", 3590), ("pause_video", 3620), ("play_video", 7300), ("stop_video", 7300 + 4000)]):
        when = T0 + dt.timedelta(seconds=seconds)
        value = payload(course="crs-000009", user="5", event_type=kind, event_time=when.strftime("%Y-%m-%dT%H:%M:%S.000"))
        items.append((b"5:crs-000009", value, 1, offset, offset))
    video = decode.decode_video_events(records_df(spark, items, topic="video_events_by_user_id_course_id"))
    row = playback.learner_played_time(video).collect()[0]
    assert (row["events"], row["play_time"]) == (4, 30 + 4000)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_course_totals_exact_under_shuffled_arrival(spark, seed):
    import random

    from pyspark.sql import types as T

    rng = random.Random(seed)
    schema = T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("course_id", T.StringType()),
            T.StructField("user_id", T.IntegerType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("event_second", T.LongType()),
        ]
    )
    rows = []
    base = int(T0.timestamp())
    for offset in range(400):
        course = f"crs-{rng.randrange(2):06d}"
        user, partition = rng.randrange(3), rng.randrange(2)
        second = base + rng.randrange(4 * 3600)
        # Arrival is shuffled up to 90 minutes either way around the event time.
        arrival = T0 + dt.timedelta(seconds=second - base + rng.randrange(-5400, 5400), microseconds=rng.randrange(10**6))
        kind = rng.choice(["play_video", "play_video", "pause_video", "seek_video"])
        rows.append((partition, offset, arrival, course, user, kind, second))
        if rng.random() < 0.05:
            rows.append(rows[-1])  # an exact copy of the message
    video = spark.createDataFrame(rows, schema)
    timelines = collections.defaultdict(list)
    for partition, offset, arrival, course, user, kind, second in rows:
        for end in brute.window_ends(brute.micros_of(arrival), HOUR, MINUTE):
            timelines[(end, course, user, partition)].append((second, offset, kind))
    expected = collections.Counter()
    for (end, course, _, partition), timeline in timelines.items():
        expected[(end, course, partition)] += brute.played_seconds(sorted(timeline))
    got = {
        (us(r["window_end"]), r["course_id"], r["partition"]): r["play_time"]
        for r in playback.course_played_time_arrival(video, "60 minutes", "1 minute").collect()
    }
    assert got == dict(expected)


def test_course_totals_over_partitions_match_model(spark, base):
    timelines = collections.defaultdict(list)
    for x in video_rows(spark, base):
        for end in brute.window_ends(x["ts"], HOUR, MINUTE):
            timelines[(end, x["course"], x["user"], x["part"])].append((x["sec"], x["off"], x["type"]))
    expected = collections.Counter()
    for (end, course, _, _), timeline in timelines.items():
        expected[(end, course)] += brute.played_seconds(sorted(timeline))
    got = {(us(r["window_end"]), r["course_id"]): r["play_time"] for r in playback_plans.course_played_time_total(spark, base).collect()}
    assert got == dict(expected)


def test_viewer_windows_match_model(spark, base):
    timelines = collections.defaultdict(list)
    for x in video_rows(spark, base):
        for end in brute.window_ends(x["ts"], HOUR, MINUTE):
            timelines[(end, x["course"], x["user"], x["part"])].append((x["sec"], x["off"], x["type"]))
    expected = {k: brute.played_seconds(sorted(v)) for k, v in timelines.items()}
    got = {
        (us(r["window_end"]), r["course_id"], r["user_id"], r["partition"]): r["play_time"]
        for r in playback_plans.viewer_played_time_windows(spark, base).collect()
    }
    assert got == expected
