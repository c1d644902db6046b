"""The played-time rule against a count of the seconds that a viewer plays, and plan shape checks."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from clickpulse.plans import decoding, metrics, playback, quality
from clickpulse.streaming.jobs import played_seconds, timeline_entry

TYPES = ["play_video", "pause_video", "stop_video", "seek_video", "PLAY_VIDEO"]

timelines = st.lists(
    st.tuples(st.integers(min_value=0, max_value=600), st.sampled_from(TYPES)), min_size=1, max_size=12
)


def playing_seconds(events):
    """Seconds before the last entry in which the latest entry so far is a play; ``events`` are in order."""
    latest = dict(events)
    count, kind = 0, None
    for second in range(events[0][0], events[-1][0]):
        kind = latest.get(second, kind)
        count += kind == "play_video"
    return count


@settings(max_examples=2000, deadline=None)
@given(timelines)
def test_gap_rule_counts_playing_seconds(events):
    ordered = sorted(enumerate(events), key=lambda item: (item[1][0], item[0]))
    sorted_events = [event for _, event in ordered]
    assert brute.played_seconds([(second, kind) for second, kind in sorted_events]) == playing_seconds(sorted_events)


def test_array_fold_counts_playing_seconds(spark):
    import random

    rng = random.Random(7)
    rows = []
    expected = {}
    for viewer in range(300):
        events = [(rng.randrange(0, 300), rng.choice(TYPES)) for _ in range(rng.randrange(1, 9))]
        for offset, (second, kind) in enumerate(events):
            rows.append((viewer, second, offset, kind))
        ordered = sorted(((s, o, k) for o, (s, k) in enumerate(events)))
        expected[viewer] = playing_seconds([(s, k) for s, _, k in ordered])
    df = spark.createDataFrame(rows, "viewer int, event_second long, offset long, event_type string")
    folded = df.groupBy("viewer").agg(
        played_seconds(F.collect_list(timeline_entry())).alias("play_time")
    )
    assert {r["viewer"]: r["play_time"] for r in folded.collect()} == expected


def test_plans_have_no_python_udfs(spark, small_dir):
    plans = [
        decoding.decode_events,
        decoding.invalid_events,
        metrics.active_users_in_course_windows,
        metrics.event_type_count_windows,
        metrics.active_users_in_course_approx,
        playback.course_played_time_windows,
        playback.course_played_time_by_event_time,
        playback.learner_played_time,
        quality.late_records,
        quality.duplicate_payloads,
    ]
    for plan in plans:
        text = plan(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text, plan.__name__


def test_partition_counts_add_up(spark, small_dir):
    totals = metrics.event_type_count_total(spark, small_dir)
    per_partition = metrics.event_type_count_windows(spark, small_dir).groupBy("window_end", "event_type").agg(
        F.sum("event_count").alias("summed")
    )
    joined = totals.join(per_partition, ["window_end", "event_type"], "full_outer")
    assert joined.where(F.col("event_count").isNull() | F.col("summed").isNull() | (F.col("event_count") != F.col("summed"))).count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from pyspark.sql import types as T

    def epoch_rows(df):
        cols = [
            F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields
        ]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                (
                    epoch_rows(playback.course_activity_hourly(spark, small_dir)),
                    epoch_rows(decoding.normalize_event_times(spark, small_dir)),
                    epoch_rows(quality.arrival_delay_quantiles(spark, small_dir)),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1]
