"""Hourly reports that are published once and never change.

An hour of event time closes on the arrival clock, a while after its end.  Events
that arrive before that moment belong to the report, all others are late; which of
the two an event is depends on its own two times alone, so neither how records are
split into micro-batches nor an event dated far ahead changes anything.

On-time events wait, condensed by learner, until their hour closes.  A micro-batch
publishes the hours that close between the newest arrival before it and its own, so
each hour is published by exactly one, also when that one is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.time import HOUR_US, duration_us, floor_timestamp
from clickpulse.operators import decode
from clickpulse.sinks.versioned import VersionedTable, held, path_exists
from clickpulse.streaming.jobs import JobCounts, JobPaths, _quarantine, _trigger, checked_records

KEYS = ("hour_start", "course_id")
PUBLISHED = "hour_start timestamp, course_id string, events bigint, learners bigint"
LATE = "hour_start timestamp, course_id string, user_id int, event_time timestamp, partition int, offset bigint, timestamp timestamp"


@dataclass(frozen=True)
class ReportPaths(JobPaths):
    """Where the report job keeps its tables besides those of every job."""

    @property
    def waiting(self) -> str:
        return f"{self.root}/waiting"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def clock(self) -> str:
        return f"{self.root}/clock"


def start_hourly_report(
    stream: DataFrame, paths: ReportPaths, delay: str = "30 minutes", available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Publish each course's events and learners per hour, ``delay`` after the hour's end.

    Micro-batches must come in the order of arrival.  A record that comes after a newer one
    has closed its hour counts as late.
    """
    spark = stream.sparkSession
    clock = VersionedTable(spark, paths.clock)
    first = clock.first_version(paths.checkpoint)
    after = F.unix_micros("hour_start") + F.lit(HOUR_US + duration_us(delay))

    def write(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        part = f"batch={version}"
        with held(checked_records(batch, decode.ALL_MEMBERS)) as checked:
            _quarantine(checked, f"{paths.quarantine}/{part}", JobCounts())
            earlier = clock.read(before=version)
            before = earlier.first()["now"] if earlier is not None else None
            arrived = checked.agg(F.max(F.unix_micros("timestamp"))).first()[0]
            now = max((time for time in (before, arrived) if time is not None), default=None)

            events = checked.where("reason is null").withColumn("hour_start", floor_timestamp("event_time", "1 hour"))
            closed = F.unix_micros("timestamp") >= after
            if before is not None:
                closed |= after <= before
            late = events.where(closed).select([name.split()[0] for name in LATE.split(", ")])
            late.write.mode("overwrite").parquet(f"{paths.late}/{part}")
            on_time = events.where(~closed).groupBy(*KEYS, "user_id").agg(F.count(F.lit(1)).alias("events"))
            on_time.write.mode("overwrite").parquet(f"{paths.waiting}/{part}")

        if now is not None:
            # Row groups are skipped by the hour, so published hours cost little to read past.
            waiting = spark.read.parquet(paths.waiting).where(F.col("batch") <= version)
            closing = waiting.where((after <= now) & (after > before if before is not None else F.lit(True)))
            report = closing.groupBy(*KEYS).agg(F.sum("events").alias("events"), F.count_distinct("user_id").alias("learners"))
            report.write.mode("overwrite").parquet(f"{paths.table}/{part}")
            clock.write(spark.range(1).select(F.lit(now).alias("now")), version)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_hourly_report(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    """What is published, with the number of events that came too late for each course and hour."""
    read = lambda path, schema: spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    late = read(paths.late, LATE).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("late_events"))
    joined = read(paths.table, PUBLISHED).join(late, list(KEYS), "full_outer")
    return joined.select(*KEYS, "events", "learners", "late_events").na.fill(0)
