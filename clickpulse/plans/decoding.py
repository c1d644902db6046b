"""Decoding queries: the envelope, payload members, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.values import epoch_second, event_time_value, stable_event_id, user_id_value
from clickpulse.operators import decode
from clickpulse.plans.tables import COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS, records
from clickpulse.sources.records import envelope


def record_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course-topic messages as the text envelope every job reads."""
    return envelope(records(spark, base_dir, COURSE_RECORDS))


def decode_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each course-topic payload's five members as raw strings, with a JSON-object flag."""
    return decode.decode_payload(records(spark, base_dir, COURSE_RECORDS))


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid course-topic events as typed columns."""
    return decode.decode_events(records(spark, base_dir, COURSE_RECORDS))


def invalid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course-topic rows that fail validation, with the first failing member and reason."""
    return decode.invalid_events(records(spark, base_dir, COURSE_RECORDS))


def invalid_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined course-topic rows per partition, reason and field, with their share.

    One pass: every row is checked, the partition total is a window over the
    small per-(partition, reason, field) counts.
    """
    checked = decode.check_events(records(spark, base_dir, COURSE_RECORDS))
    counts = checked.groupBy("partition", "reason", "field").agg(F.count(F.lit(1)).alias("rows"))
    per_partition = Window.partitionBy("partition")
    with_share = counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_partition))
    return with_share.where(F.col("reason").isNotNull()).select(
        "partition", "reason", "field", "rows", F.col("share").cast("double").alias("share")
    )


def decode_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-topic rows with a valid user id, in the active-users shape."""
    return decode.decode_user_events(records(spark, base_dir, USER_RECORDS))


def decode_video_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video-topic rows in the played-time shape."""
    return decode.decode_video_events(records(spark, base_dir, VIDEO_RECORDS))


def parse_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct user_id string of the course topic with its parsed value and row count."""
    parsed = decode.parse_payload(records(spark, base_dir, COURSE_RECORDS), ("user_id",))
    texts = parsed.where(F.col("user_id_kind") == "string")
    counted = texts.groupBy(F.col("user_id_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("user_id_text", user_id_value(F.col("user_id_text")).alias("user_id"), "rows")


def normalize_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event_time string of the course topic with its UTC value and epoch second.

    Distinct strings are counted first, so each string is parsed once.
    """
    parsed = decode.parse_payload(records(spark, base_dir, COURSE_RECORDS), ("event_time",))
    texts = parsed.where(F.col("event_time_kind") == "string")
    counted = texts.groupBy(F.col("event_time_text")).agg(F.count(F.lit(1)).alias("rows"))
    value = event_time_value(F.col("event_time_text"))
    with_value = counted.select("event_time_text", value.alias("event_time"), "rows")
    return with_value.select(
        "event_time_text", "event_time", epoch_second(F.col("event_time")).alias("event_second"), "rows"
    )


def event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """A replay-stable, UUID-shaped id for every distinct course-topic message."""
    positions = records(spark, base_dir, COURSE_RECORDS).select("topic", "partition", "offset").distinct()
    return positions.select(
        "topic", "partition", "offset", stable_event_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("event_id")
    )


# Reference SQL (DuckDB, tables registered as views under their names).

EVENT_IDS_SQL = """
SELECT topic, "partition", "offset",
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS event_id
FROM (SELECT DISTINCT topic, "partition", "offset",
             md5(topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR)) AS h
      FROM course_event_records)
"""
