"""Concurrency, completion, heat maps, funnels and the course board against plain models."""

import collections
import datetime as dt
import math

import brute
import pytest
from builders import payload, records_df
from pyspark.sql import functions as F

from clickpulse.operators import decode, levels
from clickpulse.operators.funnel import funnel
from clickpulse.plans import audience, jobs
from clickpulse.plans.tables import COURSE_RECORDS, VIDEO_RECORDS, records
from clickpulse.sinks.board import CourseBoard

VIDEO_MEMBERS = ("course_id", "user_id", "event_type", "event_time")


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def timelines(spark, base):
    """(second, partition, offset, event type, payload) of every learner in a course, in order."""
    found = collections.defaultdict(set)
    for row in records(spark, base, VIDEO_RECORDS).collect():
        typed, _, _ = brute.check(row["value"], VIDEO_MEMBERS)
        if typed:
            entry = (brute.epoch_second(typed["event_time"]), row["partition"], row["offset"], typed["event_type"], bytes(row["value"]))
            found[(typed["course_id"], typed["user_id"])].add(entry)
    return {key: sorted(entries) for key, entries in found.items()}


def playing(timeline):
    for entry, following in zip(timeline, timeline[1:]):
        if entry[3] == "play_video" and following[0] > entry[0]:
            yield entry, following[0]


def test_peaks_equal_a_count_of_every_second(spark, base):
    changes = collections.defaultdict(collections.Counter)
    for (course, _), timeline in timelines(spark, base).items():
        for key in (course, None):
            changes[key].update()
            for entry, end in playing(timeline):
                changes[key][entry[0]] += 1
                changes[key][end] -= 1
    expected = set()
    for key, own in changes.items():
        level, best = 0, (0, None)
        for second in sorted(own):
            level += own[second]
            if level > best[0]:
                best = (level, second)
        expected.add((key, *best))
    assert {tuple(row) for row in audience.peak_concurrent_viewers(spark, base).collect()} == expected


def test_levels_pass_from_span_to_span(spark):
    # One interval over many hours, others inside it, and one that starts where another ends.
    rows = [("a", 100, 90_000), ("a", 5_000, 5_010), ("a", 5_010, 8_000), ("a", 40_000, 40_001), ("b", 7, 7)]
    covered = spark.createDataFrame(rows, "key string, start long, end long")
    found = sorted(map(tuple, levels.stretches(covered, ("key",)).collect()))
    assert found == [("a", 100, 5_000, 1), ("a", 5_000, 8_000, 2), ("a", 8_000, 40_000, 1), ("a", 40_000, 40_001, 2), ("a", 40_001, 90_000, 1)]


def test_heat_map_equals_a_count_of_every_second(spark, base):
    plays = collections.defaultdict(collections.Counter)
    for (course, _), timeline in timelines(spark, base).items():
        for entry, end in playing(timeline):
            body = brute.parse_object(entry[4])
            video, position = body.get("video_id"), body.get("position")
            if isinstance(video, str) and type(position) in (int, float) and 0 <= position <= 2**31 - 1:
                start = math.floor(position)
                for second in range(start, start + end - entry[0]):
                    plays[(course, video)][second] += 1
    expected = set()
    for key, own in plays.items():
        start = None
        for second in sorted(own):
            if start is None or own.get(second - 1) != own[second]:
                start = second
            if own.get(second + 1) != own[second]:
                expected.add((*key, start, second + 1, own[second]))
    assert {tuple(row) for row in audience.video_heatmap(spark, base).collect()} == expected


def test_positions_must_be_numbers_in_range(spark):
    # Made-up payloads.
    given = [5, 5.9, -1, "7", 2**31 - 1, 2**31, None, True, 1e3, [1]]
    items = [(b"k", payload(video_id="v" if n else 3, position=value), 0, n, 0) for n, value in enumerate(given)]
    found = {r["offset"]: (r["video_id"], r["position"]) for r in decode.decode_video_positions(records_df(spark, items)).collect()}
    assert [found[n][1] for n in range(len(given))] == [5, 5, None, None, 2**31 - 1, None, None, None, 1000, None]
    assert found[0][0] is None and found[1][0] == "v"


def test_completion_equals_each_viewers_last_action(spark, base):
    last = {}
    for row in records(spark, base, VIDEO_RECORDS).collect():
        typed, _, _ = brute.check(row["value"], VIDEO_MEMBERS)
        video = typed and brute.parse_object(row["value"]).get("video_id")
        if isinstance(video, str):
            rank = (brute.epoch_second(typed["event_time"]), row["partition"], row["offset"], typed["event_type"])
            key = (typed["course_id"], video, typed["user_id"])
            last[key] = max(last.get(key, rank), rank)
    expected = collections.defaultdict(collections.Counter)
    for (course, video, _), rank in last.items():
        expected[(course, video)].update(["viewers", rank[3]])
    found = {(r["course_id"], r["video_id"]): (r["viewers"], r["stopped"], r["paused"]) for r in audience.video_completion(spark, base).collect()}
    assert found == {key: (own["viewers"], own["stop_video"], own["pause_video"]) for key, own in expected.items()}


def funnel_model(events, steps):
    """(learners, reached steps) per group by walking each member's events in time order."""
    found = collections.defaultdict(lambda: [0] * (1 + len(steps)))
    members = collections.defaultdict(list)
    for group, member, kind, when in events:
        members[(group, member)].append((when, steps.index(kind) if kind in steps else len(steps), kind))
    for (group, _), own in members.items():
        # Events of the same time count in the order of the steps.
        reached = 0
        for _, _, kind in sorted(own):
            reached += reached < len(steps) and kind == steps[reached]
        for step in range(1 + reached):
            found[group][step] += 1
    return {group: tuple(counts) for group, counts in found.items()}


def test_funnel_equals_a_walk_through_time(spark, base):
    events = []
    for row in records(spark, base, COURSE_RECORDS).collect():
        typed, _, _ = brute.check(row["value"])
        if typed:
            events.append((typed["course_id"], typed["user_id"], typed["event_type"], typed["event_time"]))
    found = {r["course_id"]: tuple(r)[1:] for r in audience.course_funnel(spark, base).collect()}
    assert found == funnel_model(events, ["open_lesson", "play_video", "submit_quiz"])
    assert any(counts[3] for counts in found.values())


def test_funnel_with_ties_and_steps_out_of_order(spark):
    day = dt.datetime(2026, 1, 1)
    kinds = {1: "abc", 2: "cba", 3: "bac", 4: "cabbc", 5: "x", 6: "bca"}
    events = [("g", member, kind, day + dt.timedelta(hours=n)) for member, own in kinds.items() for n, kind in enumerate(own)]
    events += [("g", 7, kind, day) for kind in "cbaabc"]
    rows = spark.createDataFrame(events, "g string, m int, event_type string, event_time timestamp")
    found = funnel(rows, "g", "m", {"first": "a", "second": "b", "third": "c"}).collect()
    assert [tuple(r) for r in found] == [("g", *funnel_model(events, ["a", "b", "c"])["g"])] == [("g", 7, 6, 3, 3)]


def test_board_adds_up_the_refreshed_tables(spark, base):
    expected = collections.defaultdict(lambda: [None] * 4)
    for place, table, value in ((0, jobs.active_users_in_course_upsert, "user_count"), (1, jobs.course_played_time_upsert, "play_time")):
        for row in table(spark, base).collect():
            line = expected[row["course_id"]]
            if row[value] is not None:
                line[place] = (line[place] or 0) + row[value]
            if row["window_end"]:
                line[place + 2] = max(line[place + 2] or row["window_end"], row["window_end"])
    assert {r["course_id"]: list(r)[1:] for r in jobs.course_board(spark, base).collect()} == dict(expected)


def test_a_refresh_that_stops_half_way_leaves_the_board_as_it_was(spark, scratch):
    users = lambda n: spark.createDataFrame([("c", 0, n, None)], "course_id string, partition int, user_count long, window_end timestamp")
    played = lambda n: users(n).withColumnRenamed("user_count", "play_time")
    board = CourseBoard(spark, scratch)
    assert board.lines() is None and board.tables() is None
    board.refresh(users(1), played(10))
    with pytest.raises(Exception, match="stopped"):
        board.refresh(users(2), played(20).withColumn("play_time", F.raise_error(F.lit("stopped")).cast("long")))
    again = CourseBoard(spark, scratch)
    assert tuple(again.lines().first())[:3] == ("c", 1, 10)
    assert [table.collect()[0][2] for table in again.tables()] == [1, 10]
    again.refresh(users(3), played(30))
    assert tuple(board.lines().first())[:3] == ("c", 3, 30)
