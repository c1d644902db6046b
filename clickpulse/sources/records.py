"""Readers for captured topic records.

A captured record table has the Kafka source's own columns: ``key`` and
``value`` as BINARY, ``topic``, ``partition``, ``offset`` and the arrival
``timestamp``.  Every job reads this shape, from Parquet captures in batch,
from a folder of captures as a file stream, or live from Kafka
(:mod:`clickpulse.sources.kafka`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpulse.functions.payload import utf8_text

COURSE_TOPIC = "events_by_user_id_course_id"
USER_TOPIC = "events_by_user_id"
VIDEO_TOPIC = "video_events_by_user_id_course_id"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A captured record table (Parquet file or folder) as a batch DataFrame."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def _split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name filter) for a path that may name a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def read_record_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captured records as a streaming DataFrame.

    ``path`` is a folder that receives capture files, also inside
    sub-folders (each new file is picked up once), or a single capture file.
    This replays a capture through the same streaming plans that run on
    Kafka.
    """
    folder, name = _split_file_path(spark, path)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if name is None:
        reader = reader.option("recursiveFileLookup", "true")
    else:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def envelope(records: DataFrame) -> DataFrame:
    """The text envelope: key and value as UTF-8 text, position and arrival as data.

    Malformed UTF-8 becomes U+FFFD, a null key stays null and an empty value
    stays an empty string.  ``partition`` is the topic partition carried in
    the record, never Spark's own partitioning.
    """
    return records.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
