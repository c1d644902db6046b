"""Hard negatives for contrastive training, found by the triangle inequality of angles.

Every vector's angles to a few reference directions are stored with it.  The angle
between two vectors is at least the difference of their angles to a reference and
at most their sum, which gives an interval for the cosine and, times both norms,
for the score.  Rows are dealt into blocks, and a block into windows of vectors
with similar directions.  Only windows whose interval, widened by what rounding can
change, reaches the scores that an anchor looks for are scored, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import mapped, written

#: Reference directions, and the rows that they are chosen from.
REFERENCES, SAMPLE = 8, 1000
#: Rows of a window, and anchors that are scored together.
WINDOW, TOGETHER = 128, 64
#: More than rounding changes in an angle.
SLACK = 1e-6

ROW = "id long, label long, x array<long>, norm double, angles array<double>"
TARGETS = "targets array<struct<positive_id: long, positive_score: long, low: long, high: long>>"


def _matrix(column: pa.Array | pa.ChunkedArray, kind=np.int64) -> np.ndarray:
    """Lists as the rows of a matrix, filled up with 0."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(lengths.max(initial=0))), kind)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _wide(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _directions(sample: list[list[int]]) -> np.ndarray:
    """Unit vectors of the sample that lie far from each other."""
    width = max(map(len, sample), default=0)
    vectors = np.array([row + [0] * (width - len(row)) for row in sample], float).reshape(len(sample), width)
    norms = np.linalg.norm(vectors, axis=1)
    vectors = vectors[norms > 0] / norms[norms > 0, None]
    chosen, nearest = [], np.zeros(len(vectors))
    while len(chosen) < min(REFERENCES, len(vectors)):
        chosen.append(vectors[int(np.argmin(nearest))])
        nearest = np.maximum(nearest, np.abs(vectors @ chosen[-1])) if len(chosen) > 1 else np.abs(vectors @ chosen[-1])
    return np.array(chosen).reshape(-1, width) if chosen else np.ones((1, 1))


class Block:
    """Rows in windows of similar direction."""

    def __init__(self, rows: pa.Table):
        angles = _matrix(rows["angles"], float)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))
        self.ids, self.labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors, norms, angles = _matrix(rows["x"])[order], rows["norm"].to_numpy()[order], angles[order]
        self.start = np.arange(0, len(order), WINDOW)
        self.least, self.most = (f.reduceat(angles, self.start) for f in (np.minimum, np.maximum))
        self.shortest, self.longest = (f.reduceat(norms, self.start) for f in (np.minimum, np.maximum))

    def score_bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that each anchor can have with a row of each window."""
        angles = angles[:, None, :]
        near = np.maximum(self.least - angles, angles - self.most).max(axis=2) - SLACK
        low, high = angles + self.least, angles + self.most
        far = np.where(high <= np.pi, high, np.where(low >= np.pi, 2 * np.pi - low, np.pi)).min(axis=2) + SLACK
        closest, furthest = np.cos(near.clip(0, np.pi)), np.cos(far.clip(0, np.pi))
        short, long = norms[:, None] * self.shortest, norms[:, None] * self.longest
        room = 1 + 1e-9 * long
        return np.minimum(furthest * short, furthest * long) - room, np.maximum(closest * short, closest * long) + room

    def scores(self, vectors: np.ndarray, norms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Integer scores of the anchors with the rows of the windows ``wanted`` for any of them; others stay 0."""
        largest = norms.max(initial=0) * self.longest.max(initial=0)
        if largest >= 2.0**55:
            raise ValueError("scores of these vectors may exceed 2**55; use a smaller scale")
        # Sums below 2**53 are exact in floating point, which is much faster.
        kind = float if largest < 2.0**52 else np.int64
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, own = _wide(vectors, width).astype(kind), _wide(self.vectors, width)
        out = np.zeros((len(vectors), len(own)), np.int64)
        for window in np.flatnonzero(wanted.any(axis=0)):
            rows = slice(self.start[window], self.start[window] + WINDOW)
            out[:, rows] = vectors @ own[rows].astype(kind).T
        return out


def _best(block: Block, anchors: pa.Table, k: int, same_label: bool) -> Iterator[tuple]:
    """The ``k`` best rows of the block for every target of every anchor."""
    vectors, angles, norms = _matrix(anchors["x"]), _matrix(anchors["angles"], float), anchors["norm"].to_numpy()
    targets = anchors["targets"].to_pylist()
    lowest, highest = block.score_bounds(angles, norms)
    low = np.array([min((t["low"] for t in own), default=1) for own in targets], float)
    high = np.array([max((t["high"] for t in own), default=0) for own in targets], float)
    wanted = (highest >= low[:, None]) & (lowest <= high[:, None])
    scores = block.scores(vectors, norms, wanted)
    reached = np.repeat(wanted, np.diff([*block.start, len(block.ids)]), axis=1)
    for n, (anchor, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
        open_ = np.flatnonzero(reached[n] & ((block.labels == label) == same_label) & (block.ids != anchor))
        own = scores[n, open_]
        for target in targets[n]:
            rows = np.flatnonzero((own >= target["low"]) & (own <= target["high"]))
            if len(rows) > k:
                rows = rows[own[rows] >= np.partition(own[rows], -k)[-k]]
            rows = rows[np.lexsort((block.ids[open_[rows]], -own[rows]))][:k]
            for row in rows:
                yield anchor, target["positive_id"], target["positive_score"], int(block.ids[open_[row]]), int(own[row])


def _search(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each anchor and target, of those with the same ``block`` and the anchor's label or another.

    A task reads a block's rows first and then passes the anchors through it, so it
    holds one block and a few anchors at a time.
    """
    columns = ["block", "part", "id", "label", "x", "norm", "angles", "targets"]
    blocks = rows.withColumn("part", F.lit(0)).withColumn("targets", F.lit(None).cast(TARGETS.partition(" ")[2]))
    both = blocks.select(columns).unionByName(anchors.withColumn("part", F.lit(1)).select(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        current, waiting, block = None, [], None
        for batch in batches:
            keys = np.stack([batch["block"].to_numpy(), batch["part"].to_numpy()])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                piece = pa.Table.from_batches([batch.slice(start, end - start)])
                if keys[0, start] != current:
                    current, waiting, block = keys[0, start], [], None
                if not keys[1, start]:
                    waiting.append(piece)
                    continue
                if waiting:
                    block, waiting = Block(pa.concat_tables(waiting)), []
                for at in range(0, piece.num_rows if block else 0, TOGETHER):
                    found = np.array(list(_best(block, piece.slice(at, TOGETHER), k, same_label)), np.int64).reshape(-1, 5)
                    yield pa.table([pa.array(column) for column in found.T], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    dealt = both.repartition("block").sortWithinPartitions("block", "part")
    found = mapped(dealt, run, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _indexed(rows: DataFrame) -> DataFrame:
    """Rows with their norms and their angles to the reference directions."""
    sample = rows.select("x").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    references = _directions([row["x"] for row in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["x"]).astype(float)
            norms = np.linalg.norm(vectors, axis=1)
            width = max(vectors.shape[1], references.shape[1])
            cosines = _wide(vectors, width) @ _wide(references, width).T / np.maximum(norms, 1)[:, None]
            angles = np.arccos(cosines.clip(-1, 1))
            lists = pa.ListArray.from_arrays(np.arange(len(angles) + 1, dtype=np.int32) * len(references), angles.ravel())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["x"], pa.array(norms), lists], ["id", "label", "x", "norm", "angles"])

    return written(mapped(rows, run, ROW), "vector-angles")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 65536,
) -> DataFrame:
    """Negatives for every anchor (a row that ``anchors`` selects) and each of its best positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components become
    floor(``scale`` * x), and a score is the inner product of such integers.  Positives
    are the ``positives`` other rows of the anchor's label with the highest scores.
    Negatives of a pair are the first ``negatives`` rows of other labels whose scores lie
    within ``band`` percent of the positive's; a positive with a negative score has none.
    Ties go to the smaller id.

    Rows without an id, label or vector and those with a null or non-finite component take
    no part.  Of rows with the same id the smallest by label and vector stands for all.
    Missing components of shorter vectors count as 0.  Other columns are ignored.  Scores
    that may exceed 2**55 stop the job.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), _quantised(F.col("embedding"), scale).alias("x"), anchors.alias("asked"))
    rows = rows.where("id is not null and label is not null and x is not null")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row"), F.bool_or("asked").alias("asked"))
    asked = written(rows.where("asked").select("id"), "anchors")
    index = _indexed(rows.select("id", "row.label", "row.x"))
    chosen = index.join(asked, "id", "left_semi")

    # Positives: a label's rows are dealt into as many blocks as they fill.
    labels = index.groupBy("label").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    all_scores = F.array(F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    of_label = index.join(labels, "label").withColumn("block", F.xxhash64("label", F.pmod(F.xxhash64("id"), "blocks")))
    asking = chosen.join(labels, "label").withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asking = asking.withColumn("block", F.xxhash64("label", "number")).withColumn("targets", all_scores)
    found = _search(of_label, asking, positives, same_label=True)

    # Negatives: all blocks, for the band of scores that each positive allows.
    low, high = F.expr(f"({band[0]} * score + 99) div 100"), F.expr(f"{band[1]} * score div 100")
    target = F.struct(F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    targets = found.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(target).alias("targets"))
    blocks = max(1, math.ceil(index.count() / block_rows))
    everywhere = chosen.join(written(targets, "score-bands"), "id").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = _search(index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), everywhere, negatives, same_label=False)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
