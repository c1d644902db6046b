"""Consumer-position queries over the commit log and the record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import offsets
from clickpulse.plans.tables import COMMITTED_OFFSETS, COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS, records, table
from clickpulse.streaming.presets import ALL_JOBS


def _bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range of every partition of the three topics."""
    bounds = None
    for name in (COURSE_RECORDS, USER_RECORDS, VIDEO_RECORDS):
        part = offsets.partition_bounds(records(spark, base_dir, name).select("topic", "partition", "offset"))
        bounds = part if bounds is None else bounds.unionByName(part)
    return bounds


def start_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each of the seven jobs resumes in every partition of its topic."""
    jobs = offsets.job_positions(spark, [(job.group_id, job.topic, job.reset) for job in ALL_JOBS])
    commits = table(spark, base_dir, COMMITTED_OFFSETS)
    return offsets.start_offsets(commits, _bounds(spark, base_dir), jobs)


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets left between every group's newest commit and the end of each partition."""
    commits = table(spark, base_dir, COMMITTED_OFFSETS)
    return offsets.consumer_lag(commits, _bounds(spark, base_dir))


def offset_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards."""
    return offsets.offset_rewinds(table(spark, base_dir, COMMITTED_OFFSETS))


# Reference SQL (DuckDB, tables registered as views under their names).

_BOUNDS_SQL = """
bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM (SELECT topic, "partition", "offset" FROM course_event_records
        UNION ALL SELECT topic, "partition", "offset" FROM user_event_records
        UNION ALL SELECT topic, "partition", "offset" FROM video_event_records)
  GROUP BY topic, "partition"
), newest AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM committed_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_time DESC, committed_offset DESC) = 1
)"""

CONSUMER_LAG_SQL = (
    "WITH"
    + _BOUNDS_SQL
    + """
SELECT n.group_id, n.topic, n."partition", n.committed_offset, b.end_offset,
       b.end_offset - n.committed_offset AS lag
FROM newest n JOIN bounds b ON n.topic = b.topic AND n."partition" = b."partition"
"""
)

START_OFFSETS_SQL = (
    "WITH"
    + _BOUNDS_SQL
    + """, jobs(group_id, topic, reset) AS (VALUES
  ('active-users-writer', 'events_by_user_id', 'latest'),
  ('active-users-in-course-writer', 'events_by_user_id_course_id', 'latest'),
  ('event-type-counter-writer', 'events_by_user_id_course_id', 'latest'),
  ('event-type-counter-in-course-writer', 'events_by_user_id_course_id', 'latest'),
  ('course-played-time-writer', 'video_events_by_user_id_course_id', 'latest'),
  ('cassandra-writer', 'events_by_user_id_course_id', 'earliest'),
  ('exporter', 'events_by_user_id_course_id', 'earliest'))
SELECT j.group_id, j.topic, b."partition",
       coalesce(n.committed_offset, CASE WHEN j.reset = 'earliest' THEN b.first_offset ELSE b.end_offset END) AS start_offset,
       n.committed_offset IS NOT NULL AS from_commit
FROM jobs j JOIN bounds b ON j.topic = b.topic
LEFT JOIN newest n ON n.group_id = j.group_id AND n.topic = j.topic AND n."partition" = b."partition"
"""
)

OFFSET_REWINDS_SQL = """
SELECT group_id, topic, "partition", commit_time, previous_offset, committed_offset,
       previous_offset - committed_offset AS rewound
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY commit_time, committed_offset) AS previous_offset
      FROM committed_offsets)
WHERE committed_offset < previous_offset
"""
