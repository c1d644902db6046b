"""Feeding the user topic and the video topic from the course topic.

Each message goes, under a key made afresh from its payload, to the user topic if it
names a user and to the video topic if it is a video player's action.  Copies of a
message (same partition and offset) count once, also when they come in different
micro-batches: the positions already fed are kept, and a micro-batch reads only those
within its own range of offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import decode
from clickpulse.sinks.versioned import VersionedTable, held, path_exists
from clickpulse.sources.records import USER_TOPIC, VIDEO_TOPIC
from clickpulse.streaming.jobs import JobCounts, JobPaths, _quarantine, _trigger

PLAYER_ACTIONS = ("play_video", "pause_video", "seek_video", "stop_video")
FED = "topic string, key binary, value binary, source_partition int, source_offset bigint"
POSITION = ["partition", "offset"]

#: Takes a topic, the micro-batch's messages for it in order, and the micro-batch's number.
TopicSink = Callable[[str, DataFrame, int], None]


def fed_messages(checked: DataFrame) -> dict[str, DataFrame]:
    """Key and value of the checked messages for each topic, with their source position.

    Messages of one key lie in one Spark partition in the order of their arrival.
    """
    user = F.col("user_id").cast("string")
    player = F.col("reason").isNull() & F.col("event_type").isin(*PLAYER_ACTIONS)
    topics = {
        USER_TOPIC: (F.col("user_id").isNotNull(), user),
        VIDEO_TOPIC: (player, F.concat(user, F.lit(":"), F.col("course_id"))),
    }
    found = {}
    for topic, (wanted, key) in topics.items():
        rows = checked.where(wanted).withColumn("key", key.cast("binary")).repartition("key")
        found[topic] = rows.sortWithinPartitions("timestamp", *POSITION).select(
            "key", F.col("payload").alias("value"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")
        )
    return found


def _user_reason() -> tuple[Column, Column]:
    """Why a message names no valid user, and the member at fault; null if it does."""
    kind = F.col("user_id_kind")
    reason = F.when(~F.col("json_ok"), "bad_json").when(kind == "absent", "missing").when(kind == "other", "not_string")
    reason = F.when(F.col("user_id").isNull(), reason.otherwise("bad_value"))
    return reason, F.when(F.col("user_id").isNull() & F.col("json_ok"), "user_id")


def start_topic_feed(
    stream: DataFrame, paths: JobPaths, sink: TopicSink | None = None, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Publish the course topic's messages to both topics, each to a folder of its own or to ``sink``.

    Messages that feed neither topic go to the quarantine with their reason.
    """
    spark = stream.sparkSession
    positions = f"{paths.root}/positions"
    first = VersionedTable(spark, positions).first_version(paths.checkpoint)

    def write_folder(topic: str, rows: DataFrame, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{paths.table}/{topic}/batch={number}")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = first + batch_id
        batch = batch.dropDuplicates(POSITION).withColumn("payload", F.col("value"))
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        if low is not None and path_exists(spark, positions):
            fed = spark.read.schema("partition int, offset bigint, batch bigint").parquet(positions)
            fed = fed.where((F.col("batch") < number) & F.col("offset").between(low, high))
            batch = batch.join(fed, POSITION, "left_anti")
        with held(decode.check_events(batch, decode.VIDEO_MEMBERS, keep_text=True)) as checked:
            for topic, rows in fed_messages(checked).items():
                (sink or write_folder)(topic, rows, number)
            reason, field = _user_reason()
            failed = checked.select(*POSITION, "timestamp", "value_text", reason.alias("reason"), field.alias("field"))
            _quarantine(failed, f"{paths.quarantine}/batch={number}", JobCounts())
            # Written last: a micro-batch that is repeated finds none of its own positions here.
            checked.select(*POSITION).write.mode("overwrite").parquet(f"{positions}/batch={number}")

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_fed_topics(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """All messages that were published to folders, with their topic."""
    found = spark.createDataFrame([], FED)
    for topic in (USER_TOPIC, VIDEO_TOPIC):
        if path_exists(spark, f"{paths.table}/{topic}"):
            rows = spark.read.schema(FED.partition(", ")[2]).parquet(f"{paths.table}/{topic}")
            found = found.unionByName(rows.withColumn("topic", F.lit(topic)).select(found.columns))
    return found
