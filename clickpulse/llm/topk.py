"""Exact nearest neighbours by inner product over a bit-sliced index.

Vectors are quantised to integers.  Rows are dealt into blocks, and in a block
every component becomes bitmaps, one for each binary digit.  A query's scores
are summed for all rows of a block at once with carry-save additions of these
bitmaps.  The best rows are then selected from the most significant digit of the
sums downward; rows that tie at the boundary are taken by id.

Vectors that are null or hold a null or non-finite component take no part.
Rows that share the query's id count as its own.  Missing components of shorter
vectors count as 0.  Quantised components beyond +-2**27 stop the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, written

LARGEST = 1 << 27
#: Queries whose sums are made together.
TOGETHER = 64


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up with 0."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    if len(out) and out.size and max(out.max(), -out.min()) > LARGEST:
        raise ValueError("components of these vectors are too large to be summed exactly; use a smaller scale")
    return out


class BitSlices:
    """A block of integer vectors as one bitmap for each component and binary digit."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.width = vectors.shape
        self.low = vectors.min(axis=0)
        raised = vectors - self.low
        self.digits = [int(top).bit_length() for top in raised.max(axis=0)]
        self.slices = [[self._bitmap((raised[:, j] >> b) & 1) for b in range(n)] for j, n in enumerate(self.digits)]
        self.all = self._bitmap(np.ones(self.rows, np.uint8))

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def sums(self, queries: np.ndarray) -> list[np.ndarray]:
        """Digits of each query's sums, least significant first; a sum is a score plus the query's own constant."""
        levels: list[list[np.ndarray]] = []

        def add(level: int, bitmap: np.ndarray) -> None:
            while True:
                while len(levels) <= level:
                    levels.append([])
                waiting = levels[level]
                if len(waiting) < 2:
                    waiting.append(bitmap)
                    return
                a, b = waiting
                half = a ^ b
                levels[level] = [half ^ bitmap]
                half &= bitmap
                a &= b
                half |= a
                level, bitmap = level + 1, half

        weight = np.abs(queries)
        negative = np.where(queries < 0, ~np.uint64(0), np.uint64(0))
        for j in range(self.width):
            if not self.digits[j]:
                continue
            masks = []
            for p in range(int(weight[:, j].max(initial=0)).bit_length()):
                bit = ((weight[:, j] >> p) & 1).astype(np.uint64)
                masks.append((p, (np.uint64(0) - bit)[:, None]))
            for b, bitmap in enumerate(self.slices[j]):
                # A negative weight counts what a component lacks to its largest value.
                signed = bitmap ^ negative[:, j, None]
                for p, mask in masks:
                    add(b + p, signed & mask)
        out, carry = [], None
        for waiting in levels:
            parts = waiting + ([carry] if carry is not None else [])
            if len(parts) == 3:
                a, b, c = parts
                out.append(a ^ b ^ c)
                carry = (a & b) | (c & (a ^ b))
            elif len(parts) == 2:
                out.append(parts[0] ^ parts[1])
                carry = parts[0] & parts[1]
            else:
                out.extend(parts or [np.zeros((len(queries), len(self.all)), np.uint64)])
                carry = None
        return out if carry is None else [*out, carry]

    def best(self, queries: np.ndarray, k: int, out_of: np.ndarray) -> list[np.ndarray]:
        """Positions of each query's ``k`` largest scores among the rows set in ``out_of``, first rows first in a tie."""
        sure, open_ = np.zeros_like(out_of), out_of.copy()
        for digit in reversed(self.sums(queries)):
            ones = open_ & digit
            count = np.bitwise_count(sure | ones).sum(axis=1)[:, None]
            # Over k rows so far: the best are among those with the digit.  Otherwise these are all in.
            over = count > k
            sure = np.where(over, sure, sure | ones)
            open_ = np.where(over, ones, open_ & ~digit)
        found = []
        for certain, tied in zip(sure, open_):
            rows = np.flatnonzero(np.unpackbits(certain.view(np.uint8), bitorder="little"))
            if len(rows) < k and tied.any():
                ties = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
                rows = np.concatenate([rows, ties[: k - len(rows)]])
            found.append(rows[:k])
        return found


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for vectors that take no part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for every row that ``queries`` selects.

    Returns query_id, rank (from 1), the found row's id and its score.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("x"), queries.alias("asked"))
    rows = written(rows.where("id is not null and x is not null"), "quantised")
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    # Blocks grow with the table up to what a task holds with ease; then their number does.
    blocks = -(-total // min(65536, max(2048, total // 512))) or 1
    chunks = -(-asked // min(4096, max(TOGETHER, asked // 64))) or 1

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return side.select("id", "x", F.pmod(F.xxhash64("id", F.lit(own)), F.lit(parts)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("id")
            ids, asking = left["id"].to_numpy(), right["id"].to_numpy()
            vectors, wanted = _matrix(left["x"]), _matrix(right["x"])
            width = min(vectors.shape[1], wanted.shape[1])
            vectors, wanted = vectors[:, :width], wanted[:, :width]
            index = BitSlices(vectors)
            for at in range(0, len(asking), TOGETHER):
                some = wanted[at : at + TOGETHER]
                out_of = np.repeat(index.all[None, :], len(some), axis=0)
                for n, query in enumerate(asking[at : at + TOGETHER]):
                    for own in range(*np.searchsorted(ids, [query, query + 1])):
                        out_of[n, own >> 6] &= ~(np.uint64(1) << np.uint64(own & 63))
                for n, found in enumerate(index.best(some, k, out_of)):
                    out += zip([asking[at + n]] * len(found), ids[found], vectors[found] @ some[n])
        columns = np.array(out, np.int64).reshape(-1, 3)
        return pa.table([pa.array(columns[:, c]) for c in range(3)], ["query_id", id_col, "score"])

    candidates = dealt(rows, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    questions = dealt(rows.where("asked"), "chunk", chunks, "block", blocks).groupBy("block", "chunk")
    found = candidates.cogroup(questions).applyInArrow(search, f"query_id long, `{id_col}` long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, by inner product of components in steps of 1/256."""
    return nearest(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
