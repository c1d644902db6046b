"""Session settings for running the jobs at scale.

The plans rely on a few settings: the variant parser must keep the last of a
repeated JSON member, times are reported in UTC, and adaptive execution
re-plans joins and aggregations at run time (coalescing small shuffle
partitions, splitting skewed ones, and switching to broadcast joins only for
sides it has measured to be small).  :func:`cluster_settings` sizes the
shuffle for a given input so each task handles about one advisory partition.
"""

from __future__ import annotations

import math

from clickpulse.functions.payload import DUPLICATE_KEYS_CONF

ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for reading ``input_bytes`` of captured records on ``total_cores`` cores.

    Shuffle partitions start at one per advisory partition of input (at
    least two waves of tasks); adaptive execution merges them down where
    stages turn out smaller, so the count only needs to be large enough.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / ADVISORY_PARTITION_BYTES))
    return {
        DUPLICATE_KEYS_CONF: "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply(builder, settings: dict[str, str]):
    """Apply ``settings`` to a ``SparkSession.Builder`` and return it."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
