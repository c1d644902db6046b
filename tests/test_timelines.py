import datetime as dt
from collections import defaultdict

from builders import T0
from clickpulse.operators.playback import viewer_played_time, viewer_timelines

VIDEO = "partition int, offset bigint, timestamp timestamp, course_id string, user_id int, event_type string, event_second bigint"


def test_actions_are_shuffled_before_they_are_copied_into_windows(spark):
    # Made-up actions around full hours, one of them twice and one behind its successor.
    arrivals = [0, 59, 60, 3540, 3599, 3600, 3660, 7199, 7199, 7300]
    rows = [(0, n, T0 + dt.timedelta(seconds=at), "c", n % 2, "play_video", at - 100 * (n == 6)) for n, at in enumerate(arrivals)]
    rows.append(rows[3])
    video = spark.createDataFrame(rows, VIDEO)
    expected = defaultdict(list)
    for (_, offset, _, _, user, kind, second), at in zip(rows, [*arrivals, arrivals[3]]):
        for end in range(at // 60 * 60 + 60, at // 60 * 60 + 3660, 60):
            expected[end, user].append((second, kind, offset))
    expected = {key: sorted(found, key=lambda e: (e[0], e[2])) for key, found in expected.items()}
    timelines = viewer_timelines(video, "60 minutes", "1 minute")
    plan = timelines._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "window_end" in line]
    start = T0.timestamp()
    got = timelines.selectExpr("unix_seconds(window_end) as end", "*").collect()
    assert {(r["end"] - start, r["user_id"]): [tuple(e) for e in r["events"]] for r in got} == expected
    assert all((r["first_second"], r["last_second"], r["event_count"]) == (r["events"][0][0], r["events"][-1][0], len(r["events"])) for r in got)
    played = viewer_played_time(video, "60 minutes", "1 minute").selectExpr("unix_seconds(window_end) as end", "user_id", "play_time").collect()
    assert {(r["end"] - start, r["user_id"]): r["play_time"] for r in played} == {k: v[-1][0] - v[0][0] for k, v in expected.items()}
