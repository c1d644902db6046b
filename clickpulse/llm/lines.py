"""Lines that many documents repeat, found with levelled sorted runs of line hashes.

Documents come in batches, those with the largest ids first.  A batch's lines are
merged against all runs written so far; those that no run holds are new, and make
the batch's own run, sorted by hash, with the document that keeps each line.  Once
a level has enough runs they are merged into one run of the next level, so that a
batch never meets many.  Runs are bucketed by hash: a merge shuffles the batch and
leaves the runs where they are.

A line is compared without white space at its ends and with A-Z as a-z.  Short
lines are never dropped.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, written
from clickpulse.sinks.versioned import run_folder

BLANKS = " \t\n\x0b\x0c\r"
#: Two independent 64-bit hashes of a line.
HASH = ["h1", "h2"]
#: Lines too frequent for one task are looked up in a broadcast table of fewer than this many.
MOST_FREQUENT = 50_000


class SortedRuns:
    """Distinct keys as runs that are bucketed and sorted by key; level ``n + 1`` holds merged runs of level ``n``."""

    def __init__(self, spark: SparkSession, keys: list[str], runs_per_level: int = 4):
        self.spark, self.keys, self.runs_per_level = spark, keys, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> str:
        name = f"run_{uuid.uuid4().hex}"
        dealt = rows.repartition(self.buckets, *self.keys)
        sorted_ = dealt.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
        sorted_.option("path", run_folder(self.spark, "corpus/line-runs")).saveAsTable(name)
        return name

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Write a run of the rows whose keys no run holds yet; ``batch`` has each key once."""
        for run in self.tables():
            batch = batch.join(run, self.keys, "left_anti")
        self.levels[0].append(self._write(batch))
        for depth, level in enumerate(self.levels):
            if len(level) < self.runs_per_level:
                break
            merged = self.spark.table(level[0])
            for name in level[1:]:
                merged = merged.union(self.spark.table(name))
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(merged))
            self._forget(depth)

    def _forget(self, depth: int) -> None:
        for name in self.levels[depth]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels[depth] = []

    def merged(self, name: str) -> DataFrame:
        """All runs as one written table; the runs leave the catalogue."""
        first, *others = self.tables()
        for run in others:
            first = first.union(run)
        whole = written(first, name)
        for depth in range(len(self.levels)):
            self._forget(depth)
        return whole


def line_key(line: Column) -> Column:
    """The line as it is compared."""
    inner = F.btrim(line, F.lit(BLANKS))
    # In ASCII text, lower() changes A-Z alone and is much faster.
    folded = F.translate(inner, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(inner) == F.char_length(inner), F.lower(inner)).otherwise(folded)


def _held_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every document's distinct long lines by hash, with their places in the document."""
    lines = docs.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("id", "mark", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    hashed = keys.select("id", "mark", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    return hashed.groupBy(*HASH, "id", "mark").agg(F.collect_list("place").alias("places"))


def _keepers(held: DataFrame, batches: int) -> DataFrame:
    """Each line's hash with the largest document id that holds it, batch by batch through sorted runs."""
    cuts = held.agg(F.percentile_approx("id", [n / batches for n in range(1, batches)], 1000)).first()[0] or []
    # Documents without an id come last.
    number = sum((F.coalesce(F.col("id") > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    runs = SortedRuns(held.sparkSession, HASH)
    for batch in range(len(set(cuts)), -1, -1):
        runs.add(held.where(number == batch).groupBy(*HASH).agg(F.max("id").alias("keeper")))
    return runs.merged("line-keepers")


def without_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20, batches: int = 8) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_lines`` before and ``n_dropped`` for every document.

    A line of at least ``min_chars`` characters that ``min_documents`` documents hold
    stays only in the one with the largest id, there as often as it stands in it.
    A null text is an empty one, and an empty text is one empty line.  Rows alike in id
    and text count as one document and lose the same lines.  A document without an id
    keeps a line only if no document with one holds it.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").alias("id"), text.alias("text"), F.xxhash64(text).alias("mark"))
    held = written(_held_lines(docs, min_chars), "held-lines")
    count = held.groupBy(*HASH).agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
    repeated = written(count.join(_keepers(held, batches), HASH), "repeated-lines")

    # A line in over a 50,000th of all places is one of fewer than 50,000 such lines.
    frequent = F.col("documents") > held.count() / MOST_FREQUENT
    known = held.join(F.broadcast(repeated.where(frequent)), HASH, "left")
    lost = known.where("documents is not null").unionByName(
        known.where("documents is null").drop("documents", "keeper").join(repeated.where(~frequent), HASH)
    )
    lost = lost.where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id", "mark").agg(F.flatten(F.collect_list("places")).alias("lost"))

    same = docs["id"].eqNullSafe(lost["id"]) & (docs["mark"] == lost["mark"])
    found = docs.join(lost, same, "left").select(docs["id"].alias("doc_id"), "text", "lost", F.split("text", "\n").alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    # Naming the lines in a one-element array splits the text once and not for every line.
    kept = F.transform(F.array("lines"), lambda lines: F.array_join(F.transform(left, lambda place: lines[place]), "\n"))[0]
    return found.select(
        "doc_id",
        F.when(F.col("lost").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to larger ids, and the SHA-256 of what is left."""
    found = without_repeated_lines(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
