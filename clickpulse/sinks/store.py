"""Latest-value metric tables.

A metric table holds one row per key with the value of that key's newest
window.  An upsert replaces the keys present in the new rows and leaves every
other key as it was (keys are never deleted), which is how a key-value store
behaves under repeated inserts.  Rows carry ``window_end`` so stale keys are
visible.

:class:`LatestValueStore` keeps the table in Parquet; the
jobs can write to a Cassandra table instead (:func:`cassandra_sink`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sinks.versioned import KeyedTable, same_keys


def merge_latest(
    stored: DataFrame | None, new: DataFrame, keys: Sequence[str], order_col: str = "window_end"
) -> DataFrame:
    """Upsert ``new`` into ``stored``: per key, the row with the largest ``order_col``.

    On equal ``order_col`` the new row wins (a later value of the same window).
    Keys only in ``stored`` keep their row, null ``order_col`` included.
    """
    tagged_new = new.withColumn("_newer", F.lit(1))
    if stored is None:
        merged = tagged_new
    else:
        merged = stored.select(*new.columns).withColumn("_newer", F.lit(0)).unionByName(tagged_new)
    values = [c for c in new.columns if c not in keys]
    rank = F.struct(F.col(order_col), F.col("_newer"))
    best = merged.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


class LatestValueStore:
    """A latest-value table kept in Parquet, of which an upsert writes only the keys it has."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_col: str = "window_end"):
        self.table = KeyedTable(spark, path, keys)
        self.keys = list(keys)
        self.order_col = order_col

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Merge ``rows`` with their keys' values below ``version`` and write them as ``version``.

        Reusing a version number (a retried micro-batch) recomputes it from the
        same base, so the result does not depend on how often it ran.
        """
        base = self.table.read(before=version)
        if base is not None:
            base = base.join(rows, same_keys(base, rows, self.keys), "left_semi")
        merged = merge_latest(base, rows, self.keys, self.order_col)
        self.table.write(merged, version)

    def read(self) -> DataFrame | None:
        return self.table.read()


def cassandra_sink(keyspace: str, table: str, **columns: str) -> Callable[[DataFrame, int], None]:
    """A job's sink that upserts into a Cassandra table (the connector must be on the classpath).

    ``columns`` maps table columns to those of the job.  An insert replaces the row with
    the same key there, so a retried micro-batch changes nothing.
    """

    def write(rows: DataFrame, number: int) -> None:
        named = rows.select([rows[source].alias(target) for target, source in columns.items()])
        named.write.format("org.apache.spark.sql.cassandra").options(keyspace=keyspace, table=table).mode("append").save()

    return write
