"""Played-time queries over the video topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import decode, playback
from clickpulse.operators.windows import ONE_HOUR_EVERY_MINUTE
from clickpulse.plans.tables import COURSE_RECORDS, VIDEO_RECORDS, records
from clickpulse.functions.time import floor_timestamp


def _video(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.decode_video_events(records(spark, base_dir, VIDEO_RECORDS))


def viewer_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewer's ordered video actions per 1-hour arrival window (every minute)."""
    return playback.viewer_timelines(_video(spark, base_dir), *ONE_HOUR_EVERY_MINUTE)


def viewer_played_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each viewer played in every 1-hour arrival window, 0 included."""
    return playback.viewer_played_time(_video(spark, base_dir), *ONE_HOUR_EVERY_MINUTE).select(
        "window_end", "course_id", "user_id", "partition", "play_time"
    )


def course_played_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds played per course and partition for every 1-hour arrival window."""
    return playback.course_played_time_arrival(_video(spark, base_dir), *ONE_HOUR_EVERY_MINUTE).select(
        "window_end", "course_id", "partition", "play_time"
    )


def course_played_time_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds played per course over all partitions per 1-hour arrival window.

    Viewers stay split by partition, as in the per-partition metric.
    """
    return playback.course_played_time_arrival(
        _video(spark, base_dir), *ONE_HOUR_EVERY_MINUTE, keys=("course_id",)
    ).select("window_end", "course_id", "play_time")


def course_played_time_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds played per course and partition over 1-hour event-time windows every minute."""
    video = decode.decode_video_events_timed(records(spark, base_dir, VIDEO_RECORDS))
    return playback.course_played_time_by_event_time(video, *ONE_HOUR_EVERY_MINUTE).select(
        "window_end", "course_id", "partition", "play_time"
    )


def course_played_time_total_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds played per course over all partitions for 1-hour event-time windows every minute.

    Viewers stay split by partition, as in the per-partition metric.
    """
    video = decode.decode_video_events_timed(records(spark, base_dir, VIDEO_RECORDS))
    return playback.course_played_time_by_event_time(video, *ONE_HOUR_EVERY_MINUTE, keys=("course_id",))


def learner_played_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each learner played per course over the whole video topic."""
    return playback.learner_played_time(_video(spark, base_dir)).select(
        "course_id", "user_id", "events", "play_time"
    )


def course_activity_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly course dashboard: events and learners beside seconds of video played."""
    events = decode.decode_events(records(spark, base_dir, COURSE_RECORDS))
    activity = events.groupBy(floor_timestamp("timestamp", "1 hour").alias("hour_start"), "course_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").cast("long").alias("learners")
    )
    played = playback.hourly_played_time(_video(spark, base_dir))
    joined = activity.join(played, ["hour_start", "course_id"], "full_outer")
    return joined.select(
        "hour_start",
        "course_id",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("learners", F.lit(0)).cast("long").alias("learners"),
        F.coalesce("play_time", F.lit(0)).cast("long").alias("play_time"),
    )
