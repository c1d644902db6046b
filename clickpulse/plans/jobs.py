"""The seven jobs run over a captured topic, plus restarts and store merges.

Each ``*_job`` query replays a capture through the streaming job exactly as
it runs on Kafka (decode, quarantine, windows, upsert, checkpoint) into a
fresh folder under the session's checkpoint folder, and returns what the job
left in its output table.  ``*_resume`` queries first derive each partition's
start offset from the consumer group's commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import offsets
from clickpulse.plans.tables import (
    COMMITTED_OFFSETS,
    COURSE_RECORDS,
    STORED_ACTIVE_USERS_IN_COURSE,
    STORED_COURSE_PLAYED_TIME,
    USER_RECORDS,
    VIDEO_RECORDS,
    records,
    table,
    table_path,
)
from clickpulse.sinks.board import CourseBoard
from clickpulse.sinks.store import LatestValueStore
from clickpulse.sinks.versioned import VersionedTable, path_exists, run_folder, state_root
from clickpulse.sources.records import COURSE_TOPIC, USER_TOPIC, VIDEO_TOPIC, read_record_stream
from clickpulse.streaming import event_time as stream_event_time
from clickpulse.streaming import archive, feed, hourly, jobs, launch
from clickpulse.streaming.presets import ALL_JOBS, COURSE_PLAYED_TIME, EVENT_LOG, RAW_BACKUP, JobPreset


def _store_result(spark: SparkSession, paths: jobs.JobPaths, keys, columns: list[str], schema: str) -> DataFrame:
    stored = LatestValueStore(spark, paths.store, keys).read()
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.select(*columns)


def _run_metric(spark: SparkSession, base_dir: str, topic_table: str, metric: jobs.WindowedMetric, name: str) -> jobs.JobPaths:
    paths = jobs.JobPaths(run_folder(spark, name))
    stream = read_record_stream(spark, table_path(base_dir, topic_table))
    jobs.await_all(jobs.start_windowed_metric(stream, metric, paths))
    return paths


def active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users job over the user topic; the store after the whole capture."""
    paths = _run_metric(spark, base_dir, USER_RECORDS, jobs.ACTIVE_USERS, "active_users")
    return _store_result(
        spark, paths, ["partition"], ["tof", "partition", "user_count", "window_end"],
        "tof int, partition int, user_count bigint, window_end timestamp",
    )


def active_users_in_course_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users per course job; the store after the whole capture."""
    paths = _run_metric(spark, base_dir, COURSE_RECORDS, jobs.ACTIVE_USERS_IN_COURSE, "active_users_in_course")
    return _store_result(
        spark, paths, ["course_id", "partition"], ["course_id", "partition", "user_count", "window_end"],
        "course_id string, partition int, user_count bigint, window_end timestamp",
    )


def event_type_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event type counter job; the store after the whole capture."""
    paths = _run_metric(spark, base_dir, COURSE_RECORDS, jobs.EVENT_TYPE_COUNT, "event_type_count")
    return _store_result(
        spark, paths, ["event_type", "partition"], ["event_type", "partition", "event_count", "window_end"],
        "event_type string, partition int, event_count bigint, window_end timestamp",
    )


def event_type_count_in_course_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event type counter per course job; the store after the whole capture."""
    paths = _run_metric(spark, base_dir, COURSE_RECORDS, jobs.EVENT_TYPE_COUNT_IN_COURSE, "event_type_count_in_course")
    return _store_result(
        spark, paths, ["course_id", "event_type", "partition"],
        ["course_id", "event_type", "partition", "event_count", "window_end"],
        "course_id string, event_type string, partition int, event_count bigint, window_end timestamp",
    )


def _played_time_result(spark: SparkSession, paths: jobs.JobPaths) -> DataFrame:
    return _store_result(
        spark, paths, ["course_id", "partition"], ["course_id", "partition", "play_time", "window_end"],
        "course_id string, partition int, play_time bigint, window_end timestamp",
    )


def course_played_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Played time job over the video topic; the store after the whole capture."""
    paths = jobs.JobPaths(run_folder(spark, "course_played_time"))
    stream = read_record_stream(spark, table_path(base_dir, VIDEO_RECORDS))
    jobs.await_all(jobs.start_course_played_time(stream, paths))
    return _played_time_result(spark, paths)


def event_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event log job: every valid course-topic event typed, with an id, in the event table."""
    paths = jobs.JobPaths(run_folder(spark, "event_log"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    jobs.start_event_log(stream, paths).awaitTermination()
    return jobs.read_event_table(spark, paths).select(
        "event_id", "course_id", "user_id", "session_id", "event_type", "event_time"
    )


def raw_backup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw backup job: every course-topic record as a text line in its arrival batch folder."""
    paths = jobs.JobPaths(run_folder(spark, "raw_backup"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    archive.start_raw_backup(stream, paths).awaitTermination()
    return archive.read_archive(spark, paths)


def event_log_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event table rebuilt from the raw backup: archived lines read back, validated, typed and stored again."""
    backup = jobs.JobPaths(run_folder(spark, "event_log_restore/backup"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    archive.start_raw_backup(stream, backup).awaitTermination()
    paths = jobs.JobPaths(run_folder(spark, "event_log_restore/restored"))
    events = "event_id string, course_id string, user_id int, session_id string, event_type string, event_time timestamp"
    if not path_exists(spark, backup.table):
        return spark.createDataFrame([], events)
    archive.start_event_log_restore(spark, backup, paths).awaitTermination()
    return jobs.read_event_table(spark, paths).select(
        "event_id", "course_id", "user_id", "session_id", "event_type", "event_time"
    )


def hourly_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and learners per course and hour of event time, published once, and what came too late."""
    paths = hourly.ReportPaths(run_folder(spark, "hourly_report"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    hourly.start_hourly_report(stream, paths).awaitTermination()
    return hourly.read_hourly_report(spark, paths)


def topic_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the course topic feeds to the user topic and the video topic, keyed from the payload."""
    paths = jobs.JobPaths(run_folder(spark, "topic_feed"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    feed.start_topic_feed(stream, paths).awaitTermination()
    return feed.read_fed_topics(spark, paths)


TOPIC_RECORDS = {COURSE_TOPIC: COURSE_RECORDS, USER_TOPIC: USER_RECORDS, VIDEO_TOPIC: VIDEO_RECORDS}


def run_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven jobs started by name over the captured topics: what each read, rejected and stored.

    Four of them need the course topic's events, which are parsed and checked once for all.
    """
    root = run_folder(spark, "run_jobs")
    checked = jobs.JobPaths(f"{root}/checked")
    jobs.start_checks(read_record_stream(spark, table_path(base_dir, COURSE_RECORDS)), checked).awaitTermination()
    runs = [
        launch.start(
            spark, preset.name, f"{root}/{preset.name}", table_path(base_dir, TOPIC_RECORDS[preset.topic]),
            checked=checked if launch.takes_checked_records(preset) else None,
        )
        for preset in ALL_JOBS
    ]
    jobs.await_all([run.query for run in runs])
    return launch.report(spark, runs)


# Restarts ------------------------------------------------------------------


def resume_positions(spark: SparkSession, base_dir: str, preset: JobPreset, topic_table: str) -> DataFrame:
    """(partition, start_offset) where ``preset`` resumes in each partition of its topic."""
    commits = table(spark, base_dir, COMMITTED_OFFSETS)
    bounds = offsets.partition_bounds(
        records(spark, base_dir, topic_table).select("topic", "partition", "offset")
    )
    wanted = offsets.job_positions(spark, [(preset.group_id, preset.topic, preset.reset)])
    return offsets.start_offsets(commits, bounds, wanted).select("partition", "start_offset")


def event_log_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event log job restarted from its group's commits, with replay-stable ids."""
    starts = resume_positions(spark, base_dir, EVENT_LOG, COURSE_RECORDS)
    paths = jobs.JobPaths(run_folder(spark, "event_log_resume"))
    stream = offsets.from_positions(read_record_stream(spark, table_path(base_dir, COURSE_RECORDS)), starts)
    jobs.start_event_log(stream, paths, stable_ids=True).awaitTermination()
    return jobs.read_event_table(spark, paths).select(
        "partition", "offset", "event_id", "course_id", "user_id", "session_id", "event_type", "event_time"
    )


def raw_backup_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw backup job restarted from its group's commits: the lines it archives, with their positions."""
    starts = resume_positions(spark, base_dir, RAW_BACKUP, COURSE_RECORDS)
    paths = jobs.JobPaths(run_folder(spark, "raw_backup_resume"))
    stream = offsets.from_positions(read_record_stream(spark, table_path(base_dir, COURSE_RECORDS)), starts)
    archive.start_raw_backup(stream, paths, positions=True).awaitTermination()
    return archive.read_archive(spark, paths, positions=True)


def course_played_time_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The played-time job restarted from its group's commits (latest where none)."""
    starts = resume_positions(spark, base_dir, COURSE_PLAYED_TIME, VIDEO_RECORDS)
    paths = jobs.JobPaths(run_folder(spark, "course_played_time_resume"))
    stream = offsets.from_positions(read_record_stream(spark, table_path(base_dir, VIDEO_RECORDS)), starts)
    jobs.await_all(jobs.start_course_played_time(stream, paths))
    return _played_time_result(spark, paths)


# Store merges -----------------------------------------------------------------


def _merged(stored: DataFrame, latest: DataFrame, value: str) -> DataFrame:
    """Keys with new values take them (and their window_end); other stored keys stay."""
    keys = ["course_id", "partition"]
    kept = stored.join(latest.select(*keys), keys, "left_anti").select(
        *keys, F.col(value).cast("long").alias(value), F.lit(None).cast("timestamp").alias("window_end")
    )
    return latest.select(*keys, value, "window_end").unionByName(kept)


def _refreshed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = jobs.newest_values(records(spark, base_dir, COURSE_RECORDS), jobs.ACTIVE_USERS_IN_COURSE)
    return _merged(table(spark, base_dir, STORED_ACTIVE_USERS_IN_COURSE), latest, "user_count")


def _refreshed_played_time(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = jobs.newest_values(records(spark, base_dir, VIDEO_RECORDS), jobs.COURSE_PLAYED_TIME)
    return _merged(table(spark, base_dir, STORED_COURSE_PLAYED_TIME), latest, "play_time")


def _written(merged: DataFrame, name: str) -> DataFrame:
    version_table = VersionedTable(merged.sparkSession, f"{state_root(merged.sparkSession)}/{name}")
    version = version_table.next_version()
    version_table.write(merged, version)
    return version_table.read(version)


def active_users_in_course_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest active-users-per-course values merged into the stored table, written as a new version."""
    return _written(_refreshed_users(spark, base_dir), "active_users_in_course_upsert")


def course_played_time_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest played-time values merged into the stored table, written as a new version."""
    return _written(_refreshed_played_time(spark, base_dir), "course_played_time_upsert")


def course_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both stored metric tables refreshed, and one line per course published from them."""
    board = CourseBoard(spark, f"{state_root(spark)}/course_board")
    board.refresh(_refreshed_users(spark, base_dir), _refreshed_played_time(spark, base_dir))
    return board.lines()


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored played time against the job's new final values, key by key.

    The job's final values are those of each key's newest window, which only
    need the last minute of each key.
    """
    keys = ["course_id", "partition"]
    latest = jobs.newest_values(records(spark, base_dir, VIDEO_RECORDS), jobs.COURSE_PLAYED_TIME)
    stored = table(spark, base_dir, STORED_COURSE_PLAYED_TIME).select(
        *keys, F.col("play_time").cast("long").alias("stored_play_time"), F.lit(True).alias("_stored")
    )
    new = latest.select(*keys, F.col("play_time").alias("new_play_time"), F.lit(True).alias("_new"))
    joined = stored.join(new, keys, "full_outer")
    status = (
        F.when(F.col("_stored").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("kept"))
        .when(F.col("stored_play_time").eqNullSafe(F.col("new_play_time")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(*keys, "stored_play_time", "new_play_time", status.alias("status"))


# Event-time streams ---------------------------------------------------------


def event_type_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming event-time event counts; the result table after the whole capture."""
    paths = jobs.JobPaths(run_folder(spark, "event_type_count_stream"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    jobs.await_all(stream_event_time.start_event_type_count_stream(stream, paths))
    result = stream_event_time.read_result_table(spark, paths)
    if result is None:
        return spark.createDataFrame([], "window_end timestamp, event_type string, partition int, event_count bigint")
    return result.select("window_end", "event_type", "partition", "event_count")


def active_users_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming event-time active users per partition: windows emitted once closed."""
    paths = jobs.JobPaths(run_folder(spark, "active_users_stream"))
    stream = read_record_stream(spark, table_path(base_dir, USER_RECORDS))
    jobs.await_all(stream_event_time.start_active_users_stream(stream, paths))
    return spark.read.parquet(paths.table).select("window_end", "partition", "user_count")


def active_users_in_course_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming event-time active users per course and partition: windows emitted once closed."""
    paths = jobs.JobPaths(run_folder(spark, "active_users_in_course_stream"))
    stream = read_record_stream(spark, table_path(base_dir, COURSE_RECORDS))
    jobs.await_all(
        stream_event_time.start_active_users_stream(
            stream, paths, keys=("course_id", "partition"), members=("course_id", "user_id", "session_id", "event_type", "event_time")
        )
    )
    return spark.read.parquet(paths.table).select("window_end", "course_id", "partition", "user_count")


def course_played_time_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming event-time played time per course and partition: windows emitted once closed."""
    paths = jobs.JobPaths(run_folder(spark, "course_played_time_stream"))
    stream = read_record_stream(spark, table_path(base_dir, VIDEO_RECORDS))
    jobs.await_all(stream_event_time.start_course_played_time_stream(stream, paths))
    return spark.read.parquet(paths.table).select("window_end", "course_id", "partition", "play_time")
