"""Streaming metrics placed by event time.

* Event counts are additive, so each micro-batch's window counts are merged
  into a versioned result table (old + batch), one table per day of window
  end so a batch rewrites only the days it touches.  No state is kept in Spark and
  no lateness limit applies: a record hours late still lands in its windows,
  and after the whole input the table equals the batch result.  Each version
  is written under its batch id and built from the previous version, so a
  retried batch is applied once.
* Active users and played time are not additive.  Their events wait in one folder
  per micro-batch until the event-time watermark passes the end of a window, which
  is then worked out with all others that close and published once.  So an event is
  kept once, not for each window that holds it.  An event behind the watermark counts
  in its open windows only; the delay is a parameter and :func:`dropped_late_rows`
  counts such events.
  An event dated far ahead of its arrival would move the watermark past all
  that follow, so it goes to the quarantine instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.time import duration_us
from clickpulse.operators import decode
from clickpulse.operators.playback import VIEWER, course_played_time_by_event_time
from clickpulse.operators.windows import ONE_HOUR_EVERY_MINUTE, ONE_MINUTE_EVERY_10S, pane_micros, windowed_count, windowed_distinct
from clickpulse.sinks.versioned import VersionedTable
from clickpulse.streaming.jobs import JobPaths, _trigger, start_quarantine

EVENT_TIME_WATERMARK = "10 minutes"
#: How far an event's time may lie ahead of its arrival.
LARGEST_LEAD = "1 hour"


def _not_ahead() -> Column:
    return F.unix_micros("event_time") <= F.unix_micros("timestamp") + duration_us(LARGEST_LEAD)


#: Events behind the watermark in each micro-batch of a query, by the query's run.
_LATE_ROWS: dict[str, dict[int, int]] = {}


def dropped_late_rows(query: StreamingQuery) -> int:
    """Events that came too late for at least one of their windows since this process started the query."""
    return sum(_LATE_ROWS[query.runId].values())


def _start_quarantine(stream: DataFrame, members: Sequence[str], paths: JobPaths, available_now: bool, interval: str) -> StreamingQuery:
    """Append records that fail validation, and those dated too far ahead (reason ``ahead``), to the quarantine table."""
    checked = decode.check_events(stream, members, keep_text=True)
    reason = F.when(F.col("reason").isNull() & ~_not_ahead(), "ahead").otherwise(F.col("reason"))
    field = F.when(F.col("reason").isNull(), "event_time").otherwise(F.col("field"))
    bad = checked.select("partition", "offset", "timestamp", F.col("value_text").alias("value"), reason.alias("reason"), field.alias("field"))
    writer = bad.where("reason is not null").writeStream.format("parquet").option("path", paths.quarantine)
    writer = writer.option("checkpointLocation", paths.quarantine_checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def start_event_type_count_stream(
    stream: DataFrame,
    paths: JobPaths,
    keys: Sequence[str] = ("event_type", "partition"),
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Events per key over 1-hour event-time windows every minute, merged per batch.

    The result table is kept as one versioned table per day of window end,
    so a micro-batch rewrites only the days its records fall in, not the
    whole history.
    """
    spark = stream.sparkSession
    size, slide = ONE_HOUR_EVERY_MINUTE
    first = VersionedTable(spark, paths.table).first_version(paths.checkpoint, "day=*/v=*")
    tables: dict[int, VersionedTable] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        events = decode.decode_events(batch)
        delta = windowed_count(events, "event_time", list(keys), size, slide)
        delta = delta.withColumn("_day", F.floor(F.unix_seconds("window_end") / 86400).cast("long")).cache()
        try:
            # One small row per day the batch touches.
            days = sorted(row[0] for row in delta.select("_day").distinct().collect())
            for day in days:
                table = tables.setdefault(day, VersionedTable(spark, _day_path(paths, day)))
                part = delta.where(F.col("_day") == day).drop("_day")
                base = table.read(before=version)
                if base is not None:
                    part = base.unionByName(part).groupBy("window_end", *keys).agg(
                        F.sum("event_count").cast("long").alias("event_count")
                    )
                table.write(part, version)
                table.drop_superseded()
        finally:
            delta.unpersist()

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return [
        _trigger(writer, available_now, interval).start(),
        start_quarantine(stream, decode.ALL_MEMBERS, paths, available_now, interval),
    ]


_DAY_PREFIX = "day="


def _day_path(paths: JobPaths, day: int) -> str:
    return f"{paths.table}/{_DAY_PREFIX}{day}"


def read_result_table(spark: SparkSession, paths: JobPaths) -> DataFrame | None:
    """The newest version of every day of the result table, as one DataFrame."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(paths.table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    result = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(_DAY_PREFIX)):
            continue
        day = VersionedTable(spark, _day_path(paths, int(name[len(_DAY_PREFIX):]))).read()
        if day is not None:
            result = day if result is None else result.unionByName(day)
    return result


def _start_closing_windows(
    events: DataFrame,
    windows: Callable[[DataFrame], DataFrame],
    paths: JobPaths,
    watermark: str,
    available_now: bool,
    interval: str,
    size: str,
    slide: str,
) -> StreamingQuery:
    """Publish every window of ``events`` once, when the newest event time lies ``watermark`` past its end.

    ``windows`` gives the results, with their ``window_end``, of the events handed to it.
    """
    spark = events.sparkSession
    clock, waiting = VersionedTable(spark, f"{paths.root}/clock"), VersionedTable(spark, f"{paths.root}/waiting")
    first = clock.first_version(paths.checkpoint)
    size_us, slide_us = duration_us(size), duration_us(slide)
    newest_times: dict[int, int] = {}
    late_rows: dict[int, int] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        earlier = clock.read(before=version)
        before = earlier.first()["now"] if earlier is not None else 0
        pane, seen = pane_micros("event_time", slide), Observation()
        newest, late = F.max(F.unix_micros("event_time")), F.count_if(pane + slide_us <= before)
        batch = batch.observe(seen, newest.alias("newest"), late.alias("late"))
        waiting.write(batch.where(pane + size_us > before), version)
        late_rows[version] = seen.get["late"]
        newest_times[version] = seen.get["newest"] or 0
        now = max(before, newest_times[version] - duration_us(watermark))

        held = spark.read.parquet(*[waiting.version_path(number) for number in waiting.versions() if number <= version])
        start, end = F.timestamp_micros(F.lit(before - size_us)), F.timestamp_micros(F.lit(now))
        held = held.where(F.lit(now > before) & (F.col("event_time") > start) & (F.col("event_time") < end))
        closed = windows(held).where((F.unix_micros("window_end") > before) & (F.unix_micros("window_end") <= now))
        closed.write.mode("overwrite").parquet(f"{paths.table}/batch={version}")
        clock.write(spark.range(1).select(F.lit(now).alias("now")), version)

        # Even if this micro-batch is repeated, its windows start after these events.
        while min(newest_times) < version and newest_times[min(newest_times)] <= before - size_us:
            del newest_times[min(newest_times)]
        waiting.drop_superseded(len(newest_times))

    writer = events.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    query = _trigger(writer, available_now, interval).start()
    _LATE_ROWS[query.runId] = late_rows
    return query


def start_active_users_stream(
    stream: DataFrame,
    paths: JobPaths,
    keys: Sequence[str] = ("partition",),
    members: Sequence[str] = ("user_id", "event_time"),
    watermark: str = EVENT_TIME_WATERMARK,
    available_now: bool = True,
    interval: str = "10 seconds",
    size: str = ONE_MINUTE_EVERY_10S[0],
    slide: str = ONE_MINUTE_EVERY_10S[1],
) -> list[StreamingQuery]:
    """Exact distinct users per key over 1-minute event-time windows every 10 s."""
    valid = decode.valid_events(stream, members).where(_not_ahead()).select("event_time", *keys, "user_id")

    def windows(events: DataFrame) -> DataFrame:
        return windowed_distinct(events, "event_time", keys, "user_id", size, slide)

    return [
        _start_closing_windows(valid, windows, paths, watermark, available_now, interval, size, slide),
        _start_quarantine(stream, members, paths, available_now, interval),
    ]


def start_course_played_time_stream(
    stream: DataFrame,
    paths: JobPaths,
    keys: Sequence[str] = ("course_id", "partition"),
    watermark: str = EVENT_TIME_WATERMARK,
    available_now: bool = True,
    interval: str = "1 minute",
    size: str = ONE_HOUR_EVERY_MINUTE[0],
    slide: str = ONE_HOUR_EVERY_MINUTE[1],
) -> list[StreamingQuery]:
    """Seconds played per key over 1-hour event-time windows every minute."""
    video = decode.decode_video_events_timed(stream).where(_not_ahead())
    video = video.select("event_time", *VIEWER, "offset", "event_second", "event_type")

    def windows(events: DataFrame) -> DataFrame:
        return course_played_time_by_event_time(events, size, slide, keys)

    return [
        _start_closing_windows(video, windows, paths, watermark, available_now, interval, size, slide),
        _start_quarantine(stream, decode.VIDEO_MEMBERS, paths, available_now, interval),
    ]
