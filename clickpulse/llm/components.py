"""Connected components of an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import mapped, written

#: Edges that a task contracts at a time.
EDGES_PER_TASK = 200_000


def _contracted(edges: DataFrame) -> DataFrame:
    """Edges from each node to the smallest one that its task's edges connect it with: no more edges, same components."""

    def run(batches):
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        found = np.array([(x, root(x)) for x in parent], np.int64).reshape(-1, 2)
        found = found[found[:, 0] != found[:, 1]]
        yield pa.table([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return mapped(edges.select("a", "b"), run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (long ``a``, ``b``) but the smallest ones.

    Alternates between linking larger neighbours and all smaller ones to the
    smallest neighbour until every component is a star.  Only joins and
    aggregations touch a node's edges, so a node may have any number of them.
    """
    current, seen = written(_contracted(edges), "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        # A task that sees more edges contracts more of them, which saves turns.
        tasks = edges.sparkSession.sparkContext.defaultParallelism + state[0] // EDGES_PER_TASK
        current = written(_contracted(smaller.distinct().coalesce(tasks)), "edges")
