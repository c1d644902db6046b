"""The platform's metric jobs and event log on Structured Streaming.

Every job reads one topic as a stream (Kafka, or a folder of captures for
replay), decodes and validates it, sends failing records to a quarantine
table with their reason, and writes its output.  Progress lives in one
checkpoint per query, and every sink is idempotent per micro-batch, so a job
that is stopped or loses executors resumes without losing or recounting
records.

Metric jobs keep the rows of each key's newest slide-sized pane, which are all
that its newest window holds, and write the metric of those windows as a new
version of a latest-value table.  There is no watermark: records may arrive in
any order across partitions and batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.values import epoch_second, stable_event_id
from clickpulse.operators import decode
from clickpulse.operators.playback import PLAY, VIEWER
from clickpulse.operators.windows import duration_us
from clickpulse.sinks.versioned import KeyedTable, VersionedTable, checkpointed, held, same_keys

#: Takes the rows of a micro-batch and its number; a repeated number comes with the same rows.
Sink = Callable[[DataFrame, int], None]

#: Records checked for all five members, as :func:`checked_records` gives them.
CHECKED_SCHEMA = (
    "topic string, partition int, offset long, timestamp timestamp, course_id string, user_id int, session_id string, "
    "event_type string, event_time timestamp, reason string, field string, value_text string"
)


@dataclass(frozen=True)
class JobPaths:
    """Where one job keeps its checkpoints and tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/checkpoint-quarantine"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def panes(self) -> str:
        return f"{self.root}/panes"

    @property
    def table(self) -> str:
        return f"{self.root}/table"


class JobCounts:
    """Records that a job has read and rejected since it was started."""

    def __init__(self):
        self.read = self.rejected = 0

    def watched(self, rows: DataFrame, rejected: Column) -> tuple[DataFrame, Observation]:
        """``rows``, counted as they pass through the next action."""
        seen = Observation()
        return rows.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(rejected).alias("rejected")), seen

    def add(self, seen: Observation) -> None:
        self.read += seen.get["read"]
        self.rejected += seen.get["rejected"]


def checked_records(batch: DataFrame, members: Sequence[str], zone: str = "UTC") -> DataFrame:
    """The records of a micro-batch checked and typed, with what a job keeps of them and no more.

    Jobs hold these rows while they write several tables from them, so only a failing
    record carries its payload.
    """
    checked = decode.check_events(batch, members, keep_text=True, zone=zone)
    payload = F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value_text")
    return checked.select("topic", "partition", "offset", "timestamp", *members, "reason", "field", payload)


@contextmanager
def _checked(batch: DataFrame, members: Sequence[str], zone: str) -> Iterator[DataFrame]:
    """The checked records of a micro-batch, for several actions.

    Those of a topic that was checked before (:func:`start_checks`) are in files already.
    """
    if "reason" in batch.columns:
        yield batch
        return
    with held(checked_records(batch, members, zone)) as checked:
        yield checked


def start_checks(
    stream: DataFrame, paths: JobPaths, available_now: bool = True, interval: str = "10 seconds", zone: str = "UTC"
) -> StreamingQuery:
    """Check a topic's records for all five members once and append them, failing ones too, to the table at ``paths``.

    Jobs that need these members can read that table (:func:`read_checked_stream`) instead
    of the topic, so that several jobs do not parse the same payloads again.
    """
    writer = checked_records(stream, decode.ALL_MEMBERS, zone).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", paths.table).option("compression", "zstd").option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_checked_stream(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The records that :func:`start_checks` has checked, as a stream for the jobs."""
    return spark.readStream.schema(CHECKED_SCHEMA).parquet(paths.table)


def _quarantine(checked: DataFrame, path: str, counts: JobCounts) -> None:
    """Write the checked records that fail validation, with their reason, and count all."""
    failed = F.col("reason").isNotNull()
    checked, seen = counts.watched(checked, failed)
    bad = checked.where(failed).select("partition", "offset", "timestamp", F.col("value_text").alias("value"), "reason", "field")
    bad.write.mode("overwrite").parquet(path)
    counts.add(seen)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_quarantine(
    stream: DataFrame, members: Sequence[str], paths: JobPaths, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Append records failing validation, with reason and field, to the quarantine table."""
    bad = decode.invalid_events(stream, members)
    writer = (
        bad.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", paths.quarantine_checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def timeline_entry() -> Column:
    """One timeline entry as kept in state: (event_second, offset, is_play).

    A boolean instead of the event type keeps each state entry small.
    """
    return F.struct("event_second", "offset", (F.col("event_type") == PLAY).alias("is_play"))


def played_seconds(timeline: Column) -> Column:
    """Seconds played over an array of :func:`timeline_entry` structs.

    The array is sorted (by second, then offset) and each play entry adds the
    gap to the entry after it, all with higher-order functions in the JVM.
    """
    ordered = F.array_sort(timeline)
    count = F.size(ordered)
    current = F.slice(ordered, 1, F.greatest(count - 1, F.lit(0)))
    following = F.slice(ordered, 2, F.greatest(count - 1, F.lit(0)))
    gains = F.zip_with(
        current,
        following,
        lambda a, b: F.when(a["is_play"], b["event_second"] - a["event_second"]).otherwise(F.lit(0)),
    )
    return F.aggregate(gains, F.lit(0).cast("long"), lambda acc, g: acc + g.cast("long"))


@dataclass(frozen=True)
class WindowedMetric:
    """A sliding-window metric kept per key as its newest window's value.

    A key's newest window starts with the last slide-sized pane that has rows of
    the key, so it holds that pane's rows only.  ``condense`` reduces the rows of
    panes and can be applied again after more rows are added; ``total`` turns them
    into one value for each key.
    """

    members: Sequence[str]
    keys: Sequence[str]
    size: str
    slide: str
    value: str
    condense: Callable[[DataFrame, Sequence[str]], DataFrame]
    total: Callable[[DataFrame, Sequence[str]], DataFrame]
    extra: Sequence[tuple[str, int]] = ()  # constant columns written with each row


def _users(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, "_pane", "user_id").distinct()


def _rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counted = F.col("_rows") if "_rows" in rows.columns else F.lit(1)
    return rows.groupBy(*keys, "_pane").agg(F.sum(counted).alias("_rows"))


def _actions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*VIEWER, "_pane", "event_second", "offset", "event_type")


def _played(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    following = F.lead("event_second").over(Window.partitionBy(*VIEWER).orderBy("event_second", "offset"))
    gain = F.when(F.col("event_type") == PLAY, F.coalesce(following - F.col("event_second"), F.lit(0))).otherwise(0)
    return rows.withColumn("_gain", gain).groupBy(*keys, "_pane").agg(F.sum("_gain").cast("long").alias("play_time"))


def _user_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "_pane").agg(F.count("*").alias("user_count"))


def _event_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumnRenamed("_rows", "event_count")


ACTIVE_USERS = WindowedMetric(
    decode.USER_MEMBERS, ("partition",), "1 minute", "10 seconds", "user_count", _users, _user_count, (("tof", 1),)
)
ACTIVE_USERS_IN_COURSE = WindowedMetric(
    decode.ALL_MEMBERS, ("course_id", "partition"), "1 minute", "10 seconds", "user_count", _users, _user_count
)
EVENT_TYPE_COUNT = WindowedMetric(
    decode.ALL_MEMBERS, ("event_type", "partition"), "60 minutes", "1 minute", "event_count", _rows, _event_count
)
EVENT_TYPE_COUNT_IN_COURSE = WindowedMetric(
    decode.ALL_MEMBERS, ("course_id", "event_type", "partition"), "60 minutes", "1 minute", "event_count", _rows, _event_count
)
COURSE_PLAYED_TIME = WindowedMetric(
    decode.VIDEO_MEMBERS, ("course_id", "partition"), "60 minutes", "1 minute", "play_time", _actions, _played
)


def _newest_panes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows in the newest pane of their key."""
    newest = rows.groupBy(*keys).agg(F.max("_pane").alias("_newest"))
    return rows.join(newest, same_keys(rows, newest, keys) & (rows["_pane"] == newest["_newest"]), "left_semi")


def _pane_rows(valid: DataFrame, metric: WindowedMetric) -> DataFrame:
    """Valid events condensed by pane as the metric needs them."""
    if "event_time" in metric.members:
        valid = valid.withColumn("event_second", epoch_second(F.col("event_time")))
    pane = F.floor(F.unix_micros("timestamp") / duration_us(metric.slide)).cast("long")
    return metric.condense(valid.withColumn("_pane", pane), metric.keys)


def _window_values(panes: DataFrame, metric: WindowedMetric) -> DataFrame:
    """The value of every key's newest window, from the rows of its newest pane."""
    end = F.timestamp_micros(F.col("_pane") * duration_us(metric.slide) + duration_us(metric.size))
    extras = [F.lit(value).alias(name) for name, value in metric.extra]
    return metric.total(panes, metric.keys).select(*extras, *metric.keys, metric.value, end.alias("window_end"))


def newest_values(records: DataFrame, metric: WindowedMetric) -> DataFrame:
    """What the metric's job leaves in its store after reading all ``records``, as a batch plan."""
    rows = _pane_rows(decode.valid_events(records, metric.members), metric)
    return _window_values(_newest_panes(checkpointed(rows), metric.keys), metric)


def start_windowed_metric(
    stream: DataFrame,
    metric: WindowedMetric,
    paths: JobPaths,
    available_now: bool = True,
    interval: str = "10 seconds",
    sink: Sink | None = None,
    zone: str = "UTC",
    counts: JobCounts | None = None,
) -> list[StreamingQuery]:
    """Start a metric job: one query for the metric and its quarantine.

    Each micro-batch adds its rows to those of every key's newest pane: a newer
    pane replaces it, the same pane grows, an older one changes nothing.  So the
    result does not depend on how records are split into batches or in which order
    the partitions are read, and nothing is dropped for being late.

    The newest values of the keys that a micro-batch holds go to ``sink`` after it, by
    default to a latest-value table at ``paths.store``; other keys are not written again.  Event times are local times of ``zone``.
    ``counts`` adds up what is read and rejected.
    """
    spark = stream.sparkSession
    panes, store = KeyedTable(spark, paths.panes, metric.keys), KeyedTable(spark, paths.store, metric.keys)
    first = panes.changes.first_version(paths.checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        with _checked(batch, metric.members, zone) as checked:
            _quarantine(checked, f"{paths.quarantine}/batch={version}", counts or JobCounts())
            rows = _pane_rows(checked.where(F.col("reason").isNull()), metric)
            stored = panes.read(before=version)
            if stored is not None:
                own = rows.select(*metric.keys).distinct()
                stored = stored.join(own, same_keys(stored, own, metric.keys), "left_semi")
                rows = metric.condense(stored.unionByName(rows), metric.keys)
            changed = panes.write(_newest_panes(rows, metric.keys), version)
        (sink or store.write)(_window_values(changed, metric), version)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return [_trigger(writer, available_now, interval).start()]


def start_course_played_time(
    stream: DataFrame, paths: JobPaths, available_now: bool = True, interval: str = "10 seconds"
) -> list[StreamingQuery]:
    """The played-time job: seconds of video played in each course's newest window."""
    return start_windowed_metric(stream, COURSE_PLAYED_TIME, paths, available_now, interval)


def start_event_log(
    stream: DataFrame,
    paths: JobPaths,
    available_now: bool = True,
    interval: str = "10 seconds",
    stable_ids: bool = False,
    sink: Sink | None = None,
    zone: str = "UTC",
    counts: JobCounts | None = None,
) -> StreamingQuery:
    """Append every valid event, typed and with an id, to the event table.

    ``sink`` takes the events instead of the table at ``paths.table``.  Event times are
    local times of ``zone``.  ``counts`` adds up what is read and rejected.

    Each micro-batch becomes one folder with a number of its own, also under a new
    checkpoint, and is replaced if the batch is retried.  Ids are random UUIDs, or with ``stable_ids``
    derived from the message position so a replayed message keeps its id.
    """
    first = VersionedTable(stream.sparkSession, paths.table).first_version(paths.checkpoint)

    def append(events: DataFrame, number: int) -> None:
        events.write.mode("overwrite").parquet(f"{paths.table}/batch={number}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_id += first
        with _checked(batch, decode.ALL_MEMBERS, zone) as checked:
            valid = checked.where(F.col("reason").isNull())
            event_id = (
                stable_event_id(F.col("topic"), F.col("partition"), F.col("offset")) if stable_ids else F.expr("uuid()")
            )
            events = valid.select(
                "partition",
                "offset",
                event_id.alias("event_id"),
                "course_id",
                "user_id",
                "session_id",
                "event_type",
                "event_time",
            )
            (sink or append)(events, batch_id)
            _quarantine(checked, f"{paths.quarantine}/batch={batch_id}", counts or JobCounts())

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_event_table(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return spark.read.parquet(paths.table).drop("batch")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()
