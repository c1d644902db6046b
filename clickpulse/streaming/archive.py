"""The raw archive: every record as a text line, and the way back to typed events.

The archive has one folder for each 10-second arrival batch.  Below it, every
micro-batch that saw records of that arrival batch has a folder of its own, which a
retry replaces.  A line is ``(key,value)``; it ends in a byte that UTF-8 text never
holds, so line breaks inside a record are kept.

The archive is restored with a stream over its files.  The stream's checkpoint knows
which files are stored, so a repeated restore adds only what was archived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.payload import utf8_text
from clickpulse.sinks.versioned import VersionedTable, path_exists
from clickpulse.streaming.jobs import JobCounts, JobPaths, _trigger, start_event_log

#: Ends an archived line: the byte FF, which UTF-8 text never holds, and a line break for human readers.
LINE_END = {"encoding": "ISO-8859-1", "lineSep": "ÿ\n"}


def archive_lines(records: DataFrame) -> DataFrame:
    """'(key,value)' lines with their 10-second arrival batch (epoch seconds of its end).

    Key and value are written unescaped as UTF-8 text; a null key is written
    as ``null``.
    """
    line = F.format_string("(%s,%s)", utf8_text("key"), F.coalesce(utf8_text("value"), F.lit("")))
    batch = (F.floor(F.unix_micros("timestamp") / 10_000_000) * 10 + 10).cast("long")
    return records.select("partition", "offset", line.alias("value"), batch.alias("batch"))


def start_raw_backup(
    stream: DataFrame,
    paths: JobPaths,
    available_now: bool = True,
    interval: str = "10 seconds",
    positions: bool = False,
    counts: JobCounts | None = None,
) -> StreamingQuery:
    """Archive every record unparsed as a text line, one folder per 10-second arrival batch.

    Each task writes a range of arrival batches with about as many lines as the others, so
    most of these get one file and only busy ones are spread over several.  With
    ``positions``, a line starts with its partition and offset, each before a tab.
    ``counts`` adds up what is read.
    """
    spark = stream.sparkSession
    # Only the first micro-batch after a restart can have been written before.
    modes = iter(["overwrite"] if path_exists(spark, paths.checkpoint) else [])
    first = VersionedTable(spark, paths.table).first_version(paths.checkpoint, "batch=*/load=*")

    def write(records: DataFrame, batch_id: int) -> None:
        lines = archive_lines(records).repartitionByRange(max(1, records.rdd.getNumPartitions()), "batch", "partition", "offset")
        # Finding the ranges reads the lines once more, so they are counted behind it.
        lines, seen = (counts or JobCounts()).watched(lines, F.lit(False))
        if positions:
            lines = lines.withColumn("value", F.concat_ws("\t", F.col("partition"), F.col("offset"), F.col("value")))
        lines = lines.select("value", "batch", F.lit(first + batch_id).alias("load"))
        # Overwriting replaces the folders of this load alone.
        writer = lines.write.mode(next(modes, "append")).option("partitionOverwriteMode", "dynamic").partitionBy("batch", "load")
        writer.options(**LINE_END).text(paths.table)
        if counts:
            counts.add(seen)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_archive(spark: SparkSession, paths: JobPaths, positions: bool = False) -> DataFrame:
    """The archive as (batch_end, line), after partition and offset if it was written with ``positions``."""
    lines = spark.read.options(**LINE_END).text(paths.table) if path_exists(spark, paths.table) else None
    # Spark finds the column of the folders only once there are some.
    if lines is None or "batch" not in lines.columns:
        lines = spark.createDataFrame([], "value string, batch long")
    end = F.timestamp_seconds("batch").alias("batch_end")
    if not positions:
        return lines.select(end, F.col("value").alias("line"))
    parts = F.split("value", "\t", 3)
    return lines.select(parts[0].cast("int").alias("partition"), parts[1].cast("long").alias("offset"), end, parts[2].alias("line"))


def archived_records(lines: DataFrame) -> DataFrame:
    """Records as far as their lines (column ``value``) tell: key and value, without position and arrival.

    The value follows the first comma, so a key must not hold one.
    """
    comma = F.instr("value", ",")
    return lines.select(
        F.substring("value", F.lit(2), comma - 2).alias("key"),
        F.substring("value", comma + 1, F.length("value") - comma - 1).alias("value"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )


def start_event_log_restore(
    spark: SparkSession, archive: JobPaths, paths: JobPaths, zone: str = "UTC", counts: JobCounts | None = None
) -> StreamingQuery:
    """Validate and type all lines of ``archive`` that ``paths`` does not hold yet and append them to its event table.

    Lines that fail validation go to its quarantine with their reason.
    """
    lines = spark.readStream.options(**LINE_END, recursiveFileLookup="true").text(archive.table)
    return start_event_log(archived_records(lines), paths, zone=zone, counts=counts)
