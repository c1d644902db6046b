"""How courses and videos are used: concurrency, completion, heat maps, funnels and dropout."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import HOUR_US
from clickpulse.operators import decode, levels, retention
from clickpulse.operators.funnel import funnel
from clickpulse.plans.tables import COURSE_RECORDS, VIDEO_RECORDS, records
from clickpulse.sinks.versioned import checkpointed, run_folder

LOG = logging.getLogger(__name__)


def peak_concurrent_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest number of learners playing at once, per course and (course null) over all courses."""
    return levels.peak_concurrent_viewers(decode.decode_video_events(records(spark, base_dir, VIDEO_RECORDS)))


def course_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners per course who opened a lesson, then played video, then submitted a quiz."""
    steps = {"opened": "open_lesson", "played": "play_video", "submitted": "submit_quiz"}
    return funnel(decode.decode_events(records(spark, base_dir, COURSE_RECORDS)), "course_id", "user_id", steps)


def video_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers per course and video, and how many of them ended with a stop or a pause."""
    rows = decode.decode_videos(records(spark, base_dir, VIDEO_RECORDS))
    last = rows.groupBy("course_id", "video_id", "user_id").agg(
        F.max_by("event_type", F.struct("event_second", "partition", "offset")).alias("event_type")
    )
    return last.groupBy("course_id", "video_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("event_type") == "stop_video").alias("stopped"),
        F.count_if(F.col("event_type") == "pause_video").alias("paused"),
    )


def video_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each stretch of every video was played."""
    rows = decode.decode_video_positions(records(spark, base_dir, VIDEO_RECORDS))
    played = levels.playing_intervals(rows, "video_id", "position")
    seconds = F.col("next_second") - F.col("event_second")
    covered = played.where((seconds > 0) & F.col("video_id").isNotNull() & F.col("position").isNotNull())
    covered = covered.select("course_id", "video_id", F.col("position").alias("start"), (F.col("position") + seconds).alias("end"))
    found = levels.stretches(covered, ("course_id", "video_id"))
    return found.withColumnRenamed("level", "plays")


def dropout_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk that a learner of a course stays away for the capture's last hour, and whether they returned.

    The model is stored and read back before it predicts; its quality goes to the log.
    """
    # Training and prediction read the events several times; they are decoded once.
    raw = records(spark, base_dir, COURSE_RECORDS)
    newest = raw.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if newest is None:
        return spark.createDataFrame([], "course_id string, user_id int, risk double, returned boolean")
    events = checkpointed(decode.decode_events(raw).select("course_id", "user_id", "timestamp"))
    moment = newest - HOUR_US
    model = retention.fit_dropout(events, moment)
    if model is not None:
        path = run_folder(spark, "dropout_model")
        model.save(path)
        model = PipelineModel.load(path)
    learners = retention.with_return(retention.activity(events, moment), events, moment)
    risks = checkpointed(retention.dropout_risk(learners, model).select("course_id", "user_id", "risk", "returned"))
    if not risks.isEmpty():
        LOG.info("dropout model: %s", retention.quality(risks))
    return risks
