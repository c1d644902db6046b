"""Capture audits: repeats, partitioning problems, batch sizing and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.payload import utf8_text
from clickpulse.functions.time import floor_timestamp, floor_to
from clickpulse.operators import decode
from clickpulse.plans.tables import COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS, records
from clickpulse.sinks.versioned import checkpointed

PLAYER_ACTIONS = ("play_video", "pause_video", "seek_video", "stop_video")


def split_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """(course, user) pairs whose valid course-topic rows sit in two or more partitions."""
    valid = decode.valid_events(records(spark, base_dir, COURSE_RECORDS))
    pairs = valid.groupBy("course_id", "user_id").agg(
        F.count_distinct("partition").cast("long").alias("partition_count"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("null_key_rows"),
    )
    return pairs.where(F.col("partition_count") >= 2)


def video_topic_strays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video-topic rows per partition and event type that is not one of the player actions."""
    video = decode.decode_video_events(records(spark, base_dir, VIDEO_RECORDS))
    strays = video.where(~F.col("event_type").isin(*PLAYER_ACTIONS))
    return strays.groupBy("partition", "event_type").agg(F.count(F.lit(1)).alias("rows"))


def key_payload_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid course-topic rows whose message key is not '<user_id>:<course_id>' of the payload."""
    valid = decode.valid_events(records(spark, base_dir, COURSE_RECORDS)).where(F.col("key").isNotNull())
    keyed = valid.select("partition", "offset", utf8_text("key").alias("key_text"), "user_id", "course_id")
    expected = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("course_id"))
    return keyed.where(F.col("key_text") != expected)


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions (topic, partition, offset) held more than once, over the three topics."""
    positions = None
    for name in (COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS):
        part = records(spark, base_dir, name).select("topic", "partition", "offset")
        positions = part if positions is None else positions.unionByName(part)
    counted = positions.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def dedup_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each course-topic message once: copies at the same position are dropped."""
    raw = records(spark, base_dir, COURSE_RECORDS)
    return raw.dropDuplicates(["topic", "partition", "offset"])


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical key and value bytes stored at two or more positions.

    Groups are found on SHA-256 digests of key and value, with copies at one
    position counted once; only the few groups that repeat fetch their bytes
    back, so payloads are never shuffled wholesale.
    """
    raw = records(spark, base_dir, COURSE_RECORDS)
    digested = raw.select(
        F.sha2("key", 256).alias("_kd"),
        F.sha2("value", 256).alias("_vd"),
        "partition",
        "offset",
    )
    positions = digested.distinct()
    groups = positions.groupBy("_kd", "_vd").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("partition").cast("long").alias("partition_count"),
    )
    repeated = groups.where(F.col("copies") >= 2)
    payloads = raw.select(
        F.sha2("key", 256).alias("_kd"), F.sha2("value", 256).alias("_vd"), "key", "value"
    )
    # A null key (or value) is a value of its own, so digests join null-safely.
    cond = repeated["_kd"].eqNullSafe(payloads["_kd"]) & repeated["_vd"].eqNullSafe(payloads["_vd"])
    bytes_ = (
        payloads.join(repeated.select("_kd", "_vd"), cond, "left_semi")
        .groupBy("_kd", "_vd")
        .agg(F.any_value("key").alias("key"), F.any_value("value").alias("value"))
    )
    joined = repeated.join(bytes_, repeated["_kd"].eqNullSafe(bytes_["_kd"]) & repeated["_vd"].eqNullSafe(bytes_["_vd"]))
    return joined.select(
        bytes_["key"], bytes_["value"], "copies", "first_offset", "last_offset", "partition_count"
    )


def records_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, messages, offset range and bytes per 10-second arrival batch and partition."""
    raw = records(spark, base_dir, COURSE_RECORDS)
    batch_end = F.timestamp_micros(floor_to(F.unix_micros("timestamp"), 10_000_000) + F.lit(10_000_000))
    sized = raw.select(
        batch_end.alias("batch_end"),
        "partition",
        "offset",
        (F.coalesce(F.length("value"), F.lit(0)) + F.coalesce(F.length("key"), F.lit(0))).alias("_bytes"),
    )
    return sized.groupBy("batch_end", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").cast("long").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_bytes").cast("long").alias("bytes"),
    )


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid course-topic events that a 1-minute event-time watermark would drop.

    Rows are taken in arrival order (timestamp, partition, offset) and cut into
    ranges of about equal size.  The running maximum of event time is that of the
    earlier ranges (a running maximum over one row per range) or that of earlier
    rows of the same range.  Copies of a message share a position, so they are
    folded into one row with a count and neither counts as earlier than the other.
    """
    order = ["timestamp", "partition", "offset"]
    valid = decode.decode_events(records(spark, base_dir, COURSE_RECORDS))
    positions = valid.groupBy(*order, "event_time").agg(F.count(F.lit(1)).alias("_copies"))
    # Written once: the ranges must stay as they are for both maxima.
    positions = checkpointed(positions.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))

    per_range = positions.groupBy("_range").agg(F.max("event_time").alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = per_range.select("_range", F.max("_range_max").over(before).alias("_prior_max"))

    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = positions.withColumn("_inner_max", F.max("event_time").over(inside))
    joined = running.join(earlier_ranges, "_range", "left")
    newest = F.greatest("_prior_max", "_inner_max")
    marked = joined.withColumn("watermark", newest - F.expr("INTERVAL 1 MINUTE"))
    late = marked.where(F.col("event_time") < F.col("watermark"))
    repeated = late.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(
        "partition",
        "offset",
        "timestamp",
        "event_time",
        "watermark",
        (F.unix_millis("watermark") - F.unix_millis("event_time")).alias("lateness_ms"),
    )


def arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of arrival delay per arrival hour and partition."""
    valid = decode.decode_events(records(spark, base_dir, COURSE_RECORDS))
    delay_us = F.unix_micros("timestamp") - F.unix_micros("event_time")
    delays = valid.select(
        floor_timestamp("timestamp", "1 hour").alias("hour_start"),
        "partition",
        ((delay_us - F.pmod(delay_us, F.lit(1000))) / 1000).cast("long").alias("delay_ms"),
    )
    stats = delays.groupBy("hour_start", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], 10000).alias("_q"),
    )
    return stats.select(
        "hour_start",
        "partition",
        "rows",
        F.col("_q")[0].cast("long").alias("p50_delay_ms"),
        F.col("_q")[1].cast("long").alias("p95_delay_ms"),
        F.col("_q")[2].cast("long").alias("p99_delay_ms"),
    )


def user_course_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each learner's valid events in one course, in time order (the event table's read path)."""
    valid = decode.decode_events(records(spark, base_dir, COURSE_RECORDS))
    grouped = valid.groupBy("user_id", "course_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("session_id").cast("long").alias("sessions"),
        F.array_sort(
            F.collect_list(F.struct("event_time", "partition", "offset", "event_type", "session_id"))
        ).alias("_sorted"),
    )
    events = F.transform(
        "_sorted",
        lambda e: F.struct(
            e["event_time"].alias("event_time"),
            e["event_type"].alias("event_type"),
            e["session_id"].alias("session_id"),
            e["partition"].alias("partition"),
            e["offset"].alias("offset"),
        ),
    )
    return grouped.select(
        "user_id", "course_id", "first_event_time", "last_event_time", "sessions", events.alias("events")
    )



# Reference SQL (DuckDB, tables registered as views under their names).

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM (SELECT topic, "partition", "offset" FROM course_event_records
      UNION ALL SELECT topic, "partition", "offset" FROM user_event_records
      UNION ALL SELECT topic, "partition", "offset" FROM video_event_records)
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

DEDUP_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM course_event_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "partition") AS partition_count
FROM (SELECT DISTINCT key, value, "partition", "offset" FROM course_event_records)
GROUP BY key, value
HAVING count(*) >= 2
"""

RECORDS_PER_BATCH_SQL = """
SELECT to_timestamp((epoch_us("timestamp") // 10000000) * 10 + 10) AS batch_end, "partition",
       count(*) AS rows, count(DISTINCT "offset") AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(sum(coalesce(octet_length(value), 0) + coalesce(octet_length(key), 0)) AS BIGINT) AS bytes
FROM course_event_records
GROUP BY 1, 2
"""


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per learner session (user, course, session_id): its span, events and distinct event types."""
    valid = decode.decode_events(records(spark, base_dir, COURSE_RECORDS))
    return valid.groupBy("user_id", "course_id", "session_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").cast("long").alias("event_types"),
    )


def quarantine_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows per arrival hour, topic, reason and field over the three topics.

    Each topic is checked with the members its job needs (all five for the
    course topic, the user id for the user topic, all but the session for
    the video topic), so the counts are what each job's quarantine holds.
    """
    parts = []
    for name, members in (
        (COURSE_RECORDS, decode.ALL_MEMBERS),
        (USER_RECORDS, decode.USER_MEMBERS),
        (VIDEO_RECORDS, decode.VIDEO_MEMBERS),
    ):
        bad = decode.check_events(records(spark, base_dir, name), members).where(F.col("reason").isNotNull())
        parts.append(bad.select(floor_timestamp("timestamp", "1 hour").alias("hour_start"), "topic", "reason", "field"))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("hour_start", "topic", "reason", "field").agg(F.count(F.lit(1)).alias("rows"))
