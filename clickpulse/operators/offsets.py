"""Consumer positions: newest commits, start offsets, lag and rewinds.

Each job reads one topic under its own consumer group.  On restart it resumes
every partition from the group's newest commit (the largest commit time,
ties going to the larger offset; a rewind to a lower offset counts) or, for a
partition the group never committed, from its reset policy: the earliest
offset or the next offset after the current end.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP_KEY = ("group_id", "topic", "partition")


def newest_commits(commits: DataFrame) -> DataFrame:
    """One row per (group_id, topic, partition): the offset of its newest commit."""
    newest = commits.groupBy(*GROUP_KEY).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed_offset")
    )
    return newest


def partition_bounds(records: DataFrame) -> DataFrame:
    """(topic, partition, first_offset, end_offset): end is the largest offset plus 1."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def job_positions(spark: SparkSession, jobs: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A small table of (group_id, topic, reset) from job settings."""
    schema = T.StructType(
        [
            T.StructField("group_id", T.StringType(), False),
            T.StructField("topic", T.StringType(), False),
            T.StructField("reset", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(list(jobs), schema)


def start_offsets(commits: DataFrame, bounds: DataFrame, jobs: DataFrame) -> DataFrame:
    """Start offset of every partition of each job's topic, from commits or the reset policy.

    ``jobs`` has (group_id, topic, reset) with reset 'earliest' or 'latest';
    ``bounds`` comes from :func:`partition_bounds` over the topics' records.
    Only partitions present in the records are listed.
    """
    partitions = jobs.join(bounds, "topic")
    committed = newest_commits(commits)
    joined = partitions.join(committed, list(GROUP_KEY), "left")
    fallback = F.when(F.col("reset") == "earliest", F.col("first_offset")).otherwise(F.col("end_offset"))
    return joined.select(
        "group_id",
        "topic",
        "partition",
        F.coalesce("committed_offset", fallback).alias("start_offset"),
        F.col("committed_offset").isNotNull().alias("from_commit"),
    )


def consumer_lag(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Offsets left between each group's newest commit and the end of the partition."""
    joined = newest_commits(commits).join(bounds, ["topic", "partition"])
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with how far."""
    order = Window.partitionBy(*GROUP_KEY).orderBy("commit_time", "committed_offset")
    with_previous = commits.withColumn("previous_offset", F.lag("committed_offset").over(order))
    rewinds = with_previous.where(F.col("committed_offset") < F.col("previous_offset"))
    return rewinds.select(
        "group_id",
        "topic",
        "partition",
        "commit_time",
        "previous_offset",
        "committed_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"),
    )


def from_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    ``starts`` has one row per partition of the topic (partition, start_offset),
    so its size is bounded by the topic's partition count.  The offsets become
    conditions of the scan, which skips the files' row groups before them.
    """
    found = starts.select("partition", "start_offset").collect()
    wanted = [(F.col("partition") == row["partition"]) & (F.col("offset") >= row["start_offset"]) for row in found]
    return records.where(reduce(or_, wanted, F.lit(False)))
