"""Live Kafka input.

Each job subscribes to one topic with its own consumer group and start
policy.  Spark's Kafka source tracks offsets in the query checkpoint rather
than in consumer-group commits, so a committed position from an older
consumer is handed over as explicit per-partition ``startingOffsets`` (see
:func:`clickpulse.operators.offsets.start_offsets`).

The Kafka connector jar must be on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``); nothing here imports it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

BOOTSTRAP_ENV = "KAFKA_BOOTSTRAP_SERVERS"


def kafka_options(
    topic: str,
    starting: str | Mapping[int, int] = "latest",
    bootstrap_servers: str | None = None,
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> dict[str, str]:
    """Reader options for one topic.

    ``starting`` is ``"earliest"``, ``"latest"`` or a mapping partition ->
    first offset to read (a resumed position).  The broker list comes from
    ``bootstrap_servers`` or the ``KAFKA_BOOTSTRAP_SERVERS`` environment variable.  Offsets that the
    broker no longer has stop the query; they are never skipped.
    """
    servers = bootstrap_servers or os.environ[BOOTSTRAP_ENV]
    if isinstance(starting, str):
        start = starting
    else:
        start = json.dumps({topic: {str(p): int(o) for p, o in sorted(starting.items())}})
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "includeHeaders": "false",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if group_id:
        # Names the consumer group in broker-side monitoring; positions still
        # live in the query checkpoint.
        options["kafka.group.id"] = group_id
    return options


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A Kafka topic as a streaming DataFrame with the captured-record columns."""
    return (
        spark.readStream.format("kafka")
        .options(**dict(options))
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def resume_options(starts: DataFrame, topic: str, **kwargs) -> dict[str, str]:
    """Reader options that resume ``topic`` at the given per-partition offsets.

    ``starts`` has (partition, start_offset), e.g. from
    :func:`clickpulse.operators.offsets.start_offsets`; it has one row per
    topic partition, so collecting it is bounded by the partition count.
    """
    positions = {int(row["partition"]): int(row["start_offset"]) for row in starts.select("partition", "start_offset").collect()}
    return kafka_options(topic, starting=positions, **kwargs)
