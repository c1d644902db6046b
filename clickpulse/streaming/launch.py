"""Starting the platform's jobs by name.

::

    run = start(spark, "active_users", "hdfs:///jobs/active-users", available_now=False, keyspace="metrics")
    run.query.awaitTermination()

or from a shell::

    spark-submit clickpulse/streaming/launch.py active_users hdfs:///jobs/active-users --keyspace metrics

A job reads its preset topic from Kafka, or from a folder of captured records.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.decode import ALL_MEMBERS
from clickpulse.sinks.store import LatestValueStore, cassandra_sink
from clickpulse.sinks.versioned import path_exists
from clickpulse.sources.kafka import kafka_options, read_kafka_stream
from clickpulse.sources.records import read_record_stream
from clickpulse.streaming import archive, jobs, presets

METRICS = {
    presets.ACTIVE_USERS.name: jobs.ACTIVE_USERS,
    presets.ACTIVE_USERS_IN_COURSE.name: jobs.ACTIVE_USERS_IN_COURSE,
    presets.EVENT_TYPE_COUNT.name: jobs.EVENT_TYPE_COUNT,
    presets.EVENT_TYPE_COUNT_IN_COURSE.name: jobs.EVENT_TYPE_COUNT_IN_COURSE,
    presets.COURSE_PLAYED_TIME.name: jobs.COURSE_PLAYED_TIME,
}
EVENT_COLUMNS = ("course_id", "user_id", "session_id", "event_type", "event_time")


def table_columns(preset: presets.JobPreset) -> dict[str, str]:
    """Columns of the preset's Cassandra table and the job's columns that fill them."""
    if preset.name in METRICS:
        metric = METRICS[preset.name]
        names = [*(name for name, _ in metric.extra), *metric.keys, metric.value]
        return {name: name for name in names}
    return {"uuid": "event_id"} | {name: name for name in EVENT_COLUMNS}


def start_job(
    preset: presets.JobPreset,
    stream: DataFrame,
    root: str,
    available_now: bool = True,
    keyspace: str | None = None,
    sink: jobs.Sink | None = None,
    zone: str = "UTC",
    counts: jobs.JobCounts | None = None,
) -> StreamingQuery:
    """Start the preset's job on ``stream``, with its checkpoint and tables below ``root``.

    Results go to Parquet tables there, to the preset's table in a Cassandra
    ``keyspace``, or to a ``sink`` of your own.  The raw backup always writes text.
    The event log derives ids from message positions, so a replayed message replaces
    its row in a keyed table.  Event times are local times of ``zone``.
    """
    paths = jobs.JobPaths(root)
    common = {"available_now": available_now, "interval": preset.batch_interval, "counts": counts}
    if preset.name == presets.RAW_BACKUP.name:
        if keyspace or sink:
            raise ValueError("the raw backup writes text files only")
        return archive.start_raw_backup(stream, paths, **common)
    if keyspace:
        sink = cassandra_sink(keyspace, preset.table, **table_columns(preset))
    if preset.name == presets.EVENT_LOG.name:
        return jobs.start_event_log(stream, paths, stable_ids=True, sink=sink, zone=zone, **common)
    return jobs.start_windowed_metric(stream, METRICS[preset.name], paths, sink=sink, zone=zone, **common)[0]


@dataclass
class JobRun:
    """A started job and what it has read so far."""

    preset: presets.JobPreset
    query: StreamingQuery
    paths: jobs.JobPaths
    counts: jobs.JobCounts = field(default_factory=jobs.JobCounts)

    def stored(self, spark: SparkSession) -> int:
        """Rows in the job's own store."""
        if self.preset.name == presets.RAW_BACKUP.name:
            return archive.read_archive(spark, self.paths).count()
        if self.preset.name == presets.EVENT_LOG.name:
            return spark.read.parquet(self.paths.table).count() if path_exists(spark, self.paths.table) else 0
        newest = LatestValueStore(spark, self.paths.store, METRICS[self.preset.name].keys).read()
        return 0 if newest is None else newest.count()


def takes_checked_records(preset: presets.JobPreset) -> bool:
    """Whether the job needs its topic's records checked for all five members, as :func:`jobs.start_checks` does."""
    return preset.name == presets.EVENT_LOG.name or preset.name in METRICS and METRICS[preset.name].members == ALL_MEMBERS


def start(
    spark: SparkSession,
    job: str | presets.JobPreset,
    root: str,
    capture: str | None = None,
    checked: jobs.JobPaths | None = None,
    **options,
) -> JobRun:
    """Start a job by its name, or by a preset with other settings.

    It reads its topic from Kafka, where the group's start policy says, or all records
    captured in the folder or file ``capture``.  Jobs started together can share the table
    ``checked``, for which :func:`jobs.start_checks` has parsed the topic, with its time zone.
    A second start resumes behind what was read.  ``options`` are those of :func:`start_job`.
    """
    preset = presets.named(job) if isinstance(job, str) else job
    if checked:
        if not takes_checked_records(preset) or "zone" in options:
            raise ValueError(f"{preset.name} needs the topic itself")
        stream = jobs.read_checked_stream(spark, checked)
    elif capture:
        stream = read_record_stream(spark, capture)
    else:
        stream = read_kafka_stream(spark, kafka_options(preset.topic, starting=preset.reset, group_id=preset.group_id))
    counts = jobs.JobCounts()
    return JobRun(preset, start_job(preset, stream, root, counts=counts, **options), jobs.JobPaths(root), counts)


REPORT = (
    "job string, group_id string, topic string, start_policy string, target string, "
    "rows_read bigint, rows_rejected bigint, rows_stored bigint"
)


def report(spark: SparkSession, runs: Iterable[JobRun]) -> DataFrame:
    """One row per run: its settings, what it has read and rejected, and what its own store holds."""
    rows = []
    for run in runs:
        preset, counts = run.preset, run.counts
        settings = (f"{preset.name}_job", preset.group_id, preset.topic, preset.reset, preset.table)
        rows.append((*settings, counts.read, counts.rejected, run.stored(spark)))
    return spark.createDataFrame(rows, REPORT)


def main() -> None:
    parser = argparse.ArgumentParser(description="Start one of the platform's jobs.")
    parser.add_argument("job", choices=[preset.name for preset in presets.ALL_JOBS])
    parser.add_argument("root", help="folder for the job's checkpoint and tables")
    parser.add_argument("--capture", help="read captured records from here instead of Kafka")
    parser.add_argument("--keyspace", help="write results to this Cassandra keyspace")
    parser.add_argument("--zone", default="UTC", help="time zone of event times")
    parser.add_argument("--once", action="store_true", help="stop after what is there now")
    given = parser.parse_args()
    spark = SparkSession.builder.appName(f"clickpulse {given.job}").getOrCreate()
    run = start(spark, given.job, given.root, given.capture, available_now=given.once, keyspace=given.keyspace, zone=given.zone)
    run.query.awaitTermination()


if __name__ == "__main__":
    main()
