"""Dealing documents into shards of nearly equal bytes without splitting equal texts.

Karmarkar-Karp differencing: every group of equal texts starts as a partial
partition with its bytes in one of k parts.  The two partial partitions with
the largest spread are combined again and again, the heaviest part of one with
the lightest of the other, until one is left.  Tasks difference blocks of
groups into one partial partition each; those are differenced in turn, level by
level, so no task or driver ever holds more than a block.

Null and empty texts have no bytes and form one group; every row also counts one
byte for its separator.  Repeated rows are dealt as often as they occur.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, mapped, written

SHARDS = 8
#: Partial partitions that one task differences.
BLOCK = 50_000
#: Rows of one shard that one group numbers.
ROWS_PER_NUMBERING = 512


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row of k sums each) into one.

    Returns the target part of every row's parts, and the k resulting sums.
    """
    count, shards = parts.shape
    joined: list[tuple] = []  # for each combined node, the two below it and the part each part went to
    heap = []
    for row, sums in enumerate(parts.tolist()):
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        sums = [sums[i] for i in order]
        heap.append((sums[-1] - sums[0], row, sums, order))
    heapq.heapify(heap)
    # Each entry keeps its sums from large to small and which of its node's parts they are.
    while len(heap) > 1:
        _, a, high, of_a = heapq.heappop(heap)
        _, b, low, of_b = heapq.heappop(heap)
        sums = [x + y for x, y in zip(high, reversed(low))]
        node = count + len(joined)
        joined.append((a, of_a, b, of_b[::-1]))
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        sums = [sums[i] for i in order]
        heapq.heappush(heap, (sums[-1] - sums[0], node, sums, order))
    _, root, sums, order = heap[0]
    # Walk down from the root: where part p of a node ends up.
    target = np.empty((count + len(joined), shards), np.int32)
    target[root, order] = np.arange(shards)
    for node in range(count + len(joined) - 1, count - 1, -1):
        a, of_a, b, of_b = joined[node - count]
        target[a, of_a] = target[node]
        target[b, of_b] = target[node]
    return target[:count], np.array(sums, np.int64)


def _differenced(units: DataFrame, tasks: int) -> DataFrame:
    """One differencing level: ``unit`` and ``sums`` to ``block``, ``parts`` (target of each part) and the block's sums."""

    def run(batches):
        from pyspark import TaskContext

        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by("unit")
        sums = np.array(table["sums"].to_pylist(), np.int64)
        parts, total = difference(sums)
        block = TaskContext.get().partitionId()
        yield pa.table(
            {
                "unit": table["unit"],
                "block": pa.array(np.full(len(parts), block, np.int64)),
                "parts": pa.array(list(parts), pa.list_(pa.int32())),
                "sums": pa.array([total.tolist()] + [None] * (len(parts) - 1), pa.list_(pa.int64())),
            }
        )

    kind = units.schema["unit"].dataType.simpleString()
    schema = f"unit {kind}, block long, parts array<int>, sums array<long>"
    dealt = units.repartition(tasks, "unit") if tasks > 1 else units.coalesce(1)
    return written(mapped(dealt, run, schema), "partial-partitions")


def balanced_groups(groups: DataFrame, shards: int = SHARDS, block: int = BLOCK) -> DataFrame:
    """``unit``, ``size`` to ``unit``, ``shard``: unit sizes dealt into shards of nearly equal sums."""
    groups = written(groups, "groups")
    first = F.array(F.col("size"), *[F.lit(0).cast("long")] * (shards - 1))
    level = groups.select("unit", first.alias("sums"))
    count = groups.count()
    dealt = None
    while True:
        tasks = max(1, math.ceil(count / block))
        found = _differenced(level, tasks)
        step = found.select("unit", "block", "parts")
        if dealt is None:
            dealt = step.select("unit", "block", F.col("parts")[0].alias("part"))
        else:
            upper = step.select(F.col("unit").alias("block"), F.col("block").alias("_upper"), "parts")
            dealt = dealt.join(upper, "block").select("unit", F.col("_upper").alias("block"), F.col("parts")[F.col("part")].alias("part"))
        level = found.where("sums is not null").select(F.col("block").alias("unit"), "sums")
        count = level.count()
        if count <= 1:
            return dealt.select("unit", F.col("part").alias("shard"))


def numbered(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """``rows`` with ``name``: numbers from 0 without gaps in each ``group``, by small ranges of hashed ``order``."""
    buckets = max(1, rows.count() // ROWS_PER_NUMBERING)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    counts = counts.select(group, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order))
    placed = rows.withColumn("_place", place).join(counts, [group, "_bucket"])
    return placed.withColumn(name, F.col("_before") + F.col("_place") - 1).drop("_bucket", "_before", "_place")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; equal texts share a shard."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("unit"),
    )
    sized = written(sized, "sizes")
    groups = sized.groupBy("unit").agg(F.sum("size").alias("size"))
    dealt = written(sized.join(balanced_groups(groups, shards), "unit").drop("unit"), "dealt")
    return numbered(dealt, "shard", "doc_id", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document under the law of equal bytes."""
    placed = shard_documents(corpus_table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
