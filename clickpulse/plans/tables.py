"""Access to a folder of captured tables (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sources.records import read_records

COURSE_RECORDS = "course_event_records"
USER_RECORDS = "user_event_records"
VIDEO_RECORDS = "video_event_records"
COMMITTED_OFFSETS = "committed_offsets"
STORED_ACTIVE_USERS_IN_COURSE = "stored_active_users_in_course"
STORED_COURSE_PLAYED_TIME = "stored_course_played_time"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_records(spark, table_path(base_dir, name))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
