"""Versioned Parquet tables and the shared state folder.

A versioned table is a folder of complete snapshots ``v=<number>``; a version
counts once Spark's commit marker ``_SUCCESS`` is in it, and readers take the
highest committed version.  Writing version ``n`` again replaces it, so a
retried micro-batch (which reuses its batch id as the version) cannot apply
twice.  Paths go through Hadoop's FileSystem API and may be on any
Hadoop-compatible store shared by the cluster.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local session, a folder in the user's
    home on Hadoop's default file system is registered as the checkpoint
    folder; on a cluster all executors share it.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fs, _ = _fs(spark, ".")
    home = f"{fs.getHomeDirectory()}/clickpulse-state"
    LOG.warning("spark.checkpoint.dir is not set; using %s", home)
    spark.sparkContext.setCheckpointDir(home)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of a job."""
    return f"{state_root(spark)}/{name}/run-{uuid.uuid4().hex}"


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a folder of its own, for several actions, and removed after them.

    A task reads a cached partition whole and unpacked, however much its split of the source holds.  Written rows are
    packed by column and read in splits of limited size, and only the columns that an action needs.
    """
    spark = df.sparkSession
    path = run_folder(spark, "held")
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, hpath = _fs(spark, path)
        fs.delete(hpath, True)


class VersionedTable:
    """Snapshots of one table, one sub-folder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:020d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_VERSION_PREFIX):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(_VERSION_PREFIX):]))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        """A committed version (default: the newest, or the newest below ``before``)."""
        if version is None:
            version = self.latest_version(before)
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as ``version``, replacing an unfinished or earlier attempt."""
        target = self.version_path(version)
        df.write.mode("overwrite").parquet(target)
        if version not in self._written:
            self._written.append(version)
        return target

    def drop_superseded(self, keep: int = 3) -> None:
        """Delete versions that this object wrote, but for the newest ``keep``."""
        for version in self._written[:-keep]:
            fs, hpath = _fs(self.spark, self.version_path(version))
            fs.delete(hpath, True)
        self._written = self._written[-keep:]

    def first_version(self, checkpoint: str, folders: str = "*") -> int:
        """The number that batch 0 of the query at ``checkpoint`` writes; ``folders`` is where the numbers are.

        It lies above all that the table holds when the checkpoint is new, and is
        kept in the checkpoint, so that a restarted query goes on counting.
        """
        kept = f"{checkpoint}/first-version"
        if not path_exists(self.spark, f"{kept}/_SUCCESS"):
            fs, hpath = _fs(self.spark, f"{self.path}/{folders}")
            names = [s.getPath().getName() for s in fs.globStatus(hpath) or []]
            numbers = [int(n.partition("=")[2]) for n in names if n.partition("=")[2].isdigit()]
            self.spark.range(1).select(F.lit(max(numbers, default=-1) + 1).cast("long").alias("first")).write.mode("overwrite").parquet(kept)
        return self.spark.read.parquet(kept).first()[0]

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition for equal keys, nulls included."""
    return reduce(and_, [left[key].eqNullSafe(right[key]) for key in keys])


class KeyedTable:
    """A table of which each version holds only the keys that changed, with all their rows.

    A key's rows are those of its newest version.  Every ``full_every`` versions all keys
    are written together, so that reading never needs more than so many versions, and
    what a version costs to write grows with its own keys.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], full_every: int = 16):
        self.changes, self.full = VersionedTable(spark, f"{path}/changes"), VersionedTable(spark, f"{path}/full")
        self.keys, self.full_every = list(keys), full_every

    def read(self, before: int | None = None) -> DataFrame | None:
        """All keys as of the newest version, or of the newest one below ``before``."""
        return self._read(self.full.latest_version(before), before)

    def _read(self, base: int | None, before: int | None) -> DataFrame | None:
        numbers = [n for n in self.changes.versions() if (base is None or n > base) and (before is None or n < before)]
        parts = [self.full.read(base)] if base is not None else []
        parts += [self.changes.read(number) for number in numbers]
        if len(parts) < 2:
            return parts[0] if parts else None
        rows = reduce(DataFrame.unionByName, [part.withColumn("_version", F.lit(n)) for n, part in enumerate(parts)])
        newest = rows.groupBy(*self.keys).agg(F.max("_version").alias("_newest"))
        current = same_keys(rows, newest, self.keys) & (rows["_version"] == newest["_newest"])
        return rows.join(newest, current, "left_semi").drop("_version")

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Write the changed keys with all their rows as ``version``; returns what was written."""
        self.changes.write(rows, version)
        if version % self.full_every == self.full_every - 1:
            # A repeated version must not be read from the copy that it replaces.
            self.full.write(self._read(self.full.latest_version(version), version + 1), version)
            self.full.drop_superseded()
            self.changes.drop_superseded(2 * self.full_every)
        return self.changes.read(version)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back.

    Used where one intermediate result feeds several branches of a plan:
    each branch would otherwise recompute it (column pruning makes the
    branches differ, so Spark cannot share their shuffles), and the written
    copy also cuts the lineage so a lost executor does not replay the whole
    plan.  The folder is :func:`state_root`, shared by the cluster.
    """
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)
