"""Corpus tables and intermediate tables.

Intermediate results that several steps read are written once as Parquet to a
fresh folder under the session's shared checkpoint folder.  The written copy
cuts the lineage, so a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sinks.versioned import run_folder

#: Bits in which the members of a set of documents are marked: 4 MB.
MEMBER_BITS = 1 << 25


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    spark = df.sparkSession
    path = run_folder(spark, f"corpus/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def maybe_among(docs: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and text of the documents that may be in ``members``: all that are, and a few others.

    A hash of each member's doc_id sets one of ``MEMBER_BITS`` bits.  Every task gets the bits, whose size is fixed, so
    texts are left out where they are read and a join behind this need not deal all of them.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MEMBER_BITS))
    marked = members.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    marked = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", place.alias("place"))
    rows = rows.join(F.broadcast(marked), F.bitmap_bucket_number("place") == F.col("bucket"))
    position = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.where(F.getbit(byte, (position % 8).cast("int")) == 1).select("doc_id", "text")


def in_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``max_bytes`` in each; a longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        yield batch.slice(start)


def mapped(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions from an iterator of batches to tables or batches."""

    def run(batches):
        for out in function(batches):
            if isinstance(out, pa.Table):
                yield from out.combine_chunks().to_batches()
            else:
                yield out
        # Workers are used again: what Arrow holds in reserve would add to the next task's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
