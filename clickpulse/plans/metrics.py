"""Windowed metric queries: active users and event-type counts.

``*_windows`` is the full history a job walks through (one row per window
and key), placed by arrival time like the running jobs; ``*_by_event_time``
places rows by the time the event happened instead, so replays and late
records land where they belong; ``*_total`` drops the partition from the key
and counts each learner once over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators import decode
from clickpulse.operators.windows import (
    ONE_HOUR_EVERY_MINUTE,
    ONE_MINUTE_EVERY_10S,
    explode_windows,
    pane_micros,
    windowed_count,
    windowed_distinct,
    windowed_sketch,
)
from clickpulse.plans.tables import COURSE_RECORDS, USER_RECORDS, records


def _course_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.decode_events(records(spark, base_dir, COURSE_RECORDS))


def _user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.decode_user_events(records(spark, base_dir, USER_RECORDS))


# Arrival-time histories ---------------------------------------------------


def active_users_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per user-topic partition for every 1-minute window every 10 s."""
    counts = windowed_distinct(_user_events(spark, base_dir), "timestamp", ["partition"], "user_id", *ONE_MINUTE_EVERY_10S)
    return counts.select("window_end", F.lit(1).alias("tof"), "partition", "user_count")


def active_users_in_course_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per course and partition for every 1-minute window every 10 s."""
    return windowed_distinct(
        _course_events(spark, base_dir), "timestamp", ["course_id", "partition"], "user_id", *ONE_MINUTE_EVERY_10S
    ).select("window_end", "course_id", "partition", "user_count")


def event_type_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per type and partition for every 1-hour window every minute."""
    return windowed_count(
        _course_events(spark, base_dir), "timestamp", ["event_type", "partition"], *ONE_HOUR_EVERY_MINUTE
    ).select("window_end", "event_type", "partition", "event_count")


def event_type_count_in_course_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per course, type and partition for every 1-hour window every minute."""
    return windowed_count(
        _course_events(spark, base_dir), "timestamp", ["course_id", "event_type", "partition"], *ONE_HOUR_EVERY_MINUTE
    ).select("window_end", "course_id", "event_type", "partition", "event_count")


# All partitions together --------------------------------------------------


def _with_partition_sum(spark: SparkSession, events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct users per window and key over all partitions, and the per-partition sum.

    Both come from one set of distinct (pane, key, partition, user) rows, so
    the events are decoded and deduplicated once.
    """
    size, slide = ONE_MINUTE_EVERY_10S
    panes = (
        events.select(pane_micros("timestamp", slide).alias("_pane"), *keys, "partition", "user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    spread = explode_windows(panes, "_pane", size, slide)
    total = spread.groupBy("window_end", *keys).agg(F.count_distinct("user_id").cast("long").alias("user_count"))
    per_partition = spread.groupBy("window_end", *keys, "partition").agg(F.count_distinct("user_id").alias("_users"))
    summed = per_partition.groupBy("window_end", *keys).agg(F.sum("_users").cast("long").alias("partition_sum"))
    return total.join(summed, ["window_end", *keys], "inner")


def active_users_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users over all user-topic partitions per window, beside the per-partition sum."""
    joined = _with_partition_sum(spark, _user_events(spark, base_dir), [])
    return joined.select("window_end", "user_count", "partition_sum")


def active_users_in_course_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per course over all partitions per window, beside the per-partition sum."""
    joined = _with_partition_sum(spark, _course_events(spark, base_dir), ["course_id"])
    return joined.select("window_end", "course_id", "user_count", "partition_sum")


def event_type_count_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per type over all partitions for every 1-hour window every minute."""
    return windowed_count(
        _course_events(spark, base_dir), "timestamp", ["event_type"], *ONE_HOUR_EVERY_MINUTE
    ).select("window_end", "event_type", "event_count")


# Event-time placement ------------------------------------------------------


def active_users_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per partition over 1-minute event-time windows every 10 s."""
    events = decode.decode_user_events_timed(records(spark, base_dir, USER_RECORDS))
    return windowed_distinct(events, "event_time", ["partition"], "user_id", *ONE_MINUTE_EVERY_10S).select(
        "window_end", "partition", "user_count"
    )


def active_users_in_course_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per course and partition over 1-minute event-time windows every 10 s."""
    return windowed_distinct(
        _course_events(spark, base_dir), "event_time", ["course_id", "partition"], "user_id", *ONE_MINUTE_EVERY_10S
    ).select("window_end", "course_id", "partition", "user_count")


def event_type_count_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per type and partition over 1-hour event-time windows every minute."""
    return windowed_count(
        _course_events(spark, base_dir), "event_time", ["event_type", "partition"], *ONE_HOUR_EVERY_MINUTE
    ).select("window_end", "event_type", "partition", "event_count")


def event_type_count_in_course_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per course, type and partition over 1-hour event-time windows every minute."""
    return windowed_count(
        _course_events(spark, base_dir), "event_time", ["course_id", "event_type", "partition"], *ONE_HOUR_EVERY_MINUTE
    ).select("window_end", "course_id", "event_type", "partition", "event_count")


# Approximate forms ---------------------------------------------------------


def active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per partition and window from merged HLL sketches."""
    return windowed_sketch(
        _user_events(spark, base_dir), "timestamp", ["partition"], "user_id", *ONE_MINUTE_EVERY_10S
    ).select("window_end", "partition", "approx_user_count")


def active_users_in_course_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per course, partition and window from merged HLL sketches."""
    return windowed_sketch(
        _course_events(spark, base_dir), "timestamp", ["course_id", "partition"], "user_id", *ONE_MINUTE_EVERY_10S
    ).select("window_end", "course_id", "partition", "approx_user_count")


def course_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximate distinct learners per course over the whole course topic.

    Sketches are built per (course, partition) first and merged per course,
    so the hot course is summarised on many tasks before one merge.
    """
    events = _course_events(spark, base_dir)
    partial = events.groupBy("course_id", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("user_id", 12).alias("_sketch")
    )
    merged = partial.groupBy("course_id").agg(
        F.sum("rows").cast("long").alias("rows"), F.hll_union_agg("_sketch", True).alias("_sketch")
    )
    return merged.select(
        "course_id",
        "rows",
        F.greatest(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(1.0)).alias("approx_learners"),
    )


# Whole-history totals ------------------------------------------------------


def event_type_totals_per_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct learners per course and event type over the whole course topic."""
    return _course_events(spark, base_dir).groupBy("course_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").cast("long").alias("learners")
    )


def course_traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each course's share of valid course-topic rows and the partitions it uses.

    The grand total is summed over the per-course counts (one row per
    course), so the records are read and decoded once.
    """
    per_course = _course_events(spark, base_dir).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("partition").cast("long").alias("partitions")
    )
    # One row per course: the grand total is a window over that small table.
    total = F.sum("rows").over(Window.partitionBy())
    return per_course.select(
        "course_id", "rows", (F.col("rows") / total).cast("double").alias("share"), "partitions"
    )
