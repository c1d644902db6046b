"""Scoring texts with a context-tree-weighted byte model.

A text is its words in lower case (A-Z) with one blank between them, and an end
sign.  Every byte is eight binary decisions.  For each decision the model keeps a
Krichevsky-Trofimov estimate in every context of zero to ``DEPTH`` preceding
bytes, across blanks and words.  Context-tree weighting mixes the depths: a
context's own estimate and the mixture below it weigh by how well they would have
coded the training texts.  Contexts never seen leave the prediction to the
shorter ones.

Nothing is left out however large the corpus is.  Blocks of documents list their
distinct runs of ``DEPTH`` + 1 bytes, and these are dealt by the two bytes nearest
to the last one: a task then has whole branches of the tree, counts and weighs
them, and codes each distinct run once.  Only the contexts of no and one byte,
65,536 decisions at most, are put together on the driver.  The results return to
each block for its own runs.  Words, for the base score, are counted the same way
by their 64-bit hashes.

Null and empty texts are the end sign alone.  Repeated rows are scored, and
learned from, as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, in_slices, mapped, written
from clickpulse.llm.words import mix, words

DEPTH = 5
#: Text that shares one list of distinct runs.
BLOCK_BYTES = 16 << 20
#: Text whose runs are sorted at once.
PIECE = 2 << 20
#: Groups of branches, and as many of words, that are dealt to tasks.
PARTS = 512
END = b"\n"
#: Stands for the end sign among the hashes of words.
END_HASH = np.uint64(0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 6 on."""
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) - np.log(product)


def _coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weighed(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the training decisions in each context, and the weight of the context's own estimate.

    ``deeper`` is the log probability that the contexts one byte longer give; the longest have none.
    """
    alone = _coded(zeros, ones)
    if deeper is None:
        return alone, np.ones(len(alone))
    return np.logaddexp(alone, deeper) - np.log(2), 1 / (1 + np.exp(np.clip(deeper - alone, -50, 50)))


def plain(text: bytes | None) -> bytes:
    """The text as the model reads it."""
    return b" ".join((text or b"").lower().split()) + END


def runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte with the ``DEPTH`` before it, in pieces; end signs stand before a text.

    A run is one integer: the last byte is lowest, that before it highest, and so on
    to the farthest.  With each piece come the first run of each stretch and its text.
    """

    def packed(held, of):
        data = np.frombuffer(b"".join(held), np.uint8).astype(np.uint64)
        lengths = np.array([len(x) for x in held])
        start = np.cumsum(lengths) - lengths
        out = data.copy()
        for k in range(1, DEPTH + 1):
            out[k:] |= data[:-k] << np.uint64(8 * (DEPTH + 1 - k))
        inside = np.ones(len(data), bool)
        inside[start[:, None] + np.arange(DEPTH)] = False
        return out[inside], start - DEPTH * np.arange(len(held)), np.array(of)

    held, of, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            held.append(text[max(0, at - DEPTH) : at].rjust(DEPTH, END) + text[at : at + PIECE])
            of.append(number)
            size += len(held[-1])
            if size >= PIECE:
                yield packed(held, of)
                held, of, size = [], [], 0
    if held:
        yield packed(held, of)


class Tally:
    """Distinct keys in order, and the sum of each one's counts."""

    def __init__(self):
        self.held, self.size, self.least = [], 0, 1 << 20

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.held.append((keys, n))
        self.size += len(keys)
        if self.size > self.least:
            self.least = max(self.least, 2 * len(self.total()[0]))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.held) != 1:
            keys = np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in self.held]])
            n = np.concatenate([np.zeros(0, np.int64), *[n for _, n in self.held]])
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            self.held = [(keys[first], np.add.reduceat(n, first) if len(first) else n)]
            self.size = len(first)
        return self.held[0]


class Branches:
    """The parts of the context tree behind some pairs of nearest bytes.

    ``grams`` are distinct runs in order and ``n`` how often the training texts have each; 0 for those only to be coded.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.keys, self.n, self.up = {DEPTH: grams}, {DEPTH: n}, {}
        for d in range(DEPTH - 1, 0, -1):
            # The byte and the d bytes nearest to it.
            mask = np.uint64(((1 << 8 * d) - 1) << 8 * (DEPTH + 1 - d) | 255)
            self.keys[d], self.up[d + 1] = np.unique(self.keys[d + 1] & mask, return_inverse=True)
            self.n[d] = np.bincount(self.up[d + 1], self.n[d + 1], len(self.keys[d]))

    def _decisions(self, bit: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decision that each run's byte takes at ``bit``, first run of each decision, and the decisions' counts."""
        keys, n = self.keys[depth], self.n[depth]
        new = np.diff(keys >> np.uint64(8 - bit), prepend=~np.uint64(0)) != 0
        of = np.cumsum(new) - 1
        one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(float)
        ones = np.bincount(of, n * one)
        return of, np.flatnonzero(new), np.bincount(of, n) - ones, ones

    def _bottom_up(self, bit: int) -> Iterator[tuple]:
        """Depth, decisions, counts, weights and log probabilities from the longest contexts to those of two bytes."""
        below = None
        for d in range(DEPTH, 1, -1):
            of, first, zeros, ones = self._decisions(bit, d)
            deeper = None if below is None else np.bincount(of[self.up[d + 1][below[0]]], below[1], len(first))
            whole, weight = _weighed(zeros, ones, deeper)
            below = first, whole
            yield d, of, first, zeros, ones, weight, whole

    def tops(self) -> dict[str, np.ndarray]:
        """What the contexts of one byte need of these branches: for each decision its counts and log probability."""
        node, sums = [], []
        for bit in range(8):
            *_, (_, _, first, zeros, ones, _, whole) = self._bottom_up(bit)
            own = self.keys[2][first]
            place = (own >> np.uint64(8 * DEPTH) << np.uint64(8)) | ((own & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - bit))
            place, row = np.unique(place, return_inverse=True)
            node.append(place)
            sums.append(np.stack([np.bincount(row, x, len(place)) for x in (zeros, ones, whole)]))
        return dict(zip(("node", "zeros", "ones", "deeper"), (np.concatenate(node).astype(np.int64), *np.concatenate(sums, axis=1))))

    def log10(self, top: np.ndarray) -> np.ndarray:
        """Log probability of each run's last byte behind the others; ``top`` comes from ``crown``."""
        total = np.zeros(len(self.keys[DEPTH]))
        for bit in range(8):
            levels = list(self._bottom_up(bit))
            keys = self.keys[1]
            node = (keys & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - bit)
            one, rest, last = top[:, (keys >> np.uint64(8 * DEPTH)).astype(int), node.astype(int)]
            for d, of, _, zeros, ones, weight, _ in reversed(levels):
                up = self.up[d]
                seen = zeros + ones > 0
                weight, own = np.where(seen, weight, 0)[of], ((ones + 0.5) / (zeros + ones + 1))[of]
                one, rest, last = one[up] + rest[up] * weight * own, rest[up] * (1 - weight), np.where(seen[of], own, last[up])
            one = one + rest * last
            total += np.log10(np.where(self.keys[DEPTH] >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
        return total


def crown(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """The mixture of the contexts of no and one byte for every byte before and every decision.

    Three values each: the probability of a one so far, the weight left to longer contexts, and the last estimate.
    """
    counts = np.zeros((3, 256, 256))
    counts[:, node >> 8, node & 255] = zeros, ones, deeper
    whole, weight = _weighed(*counts.reshape(3, -1))
    all_zeros, all_ones = counts[:2].sum(axis=1)
    _, first = _weighed(all_zeros, all_ones, np.where(counts[:2].sum(axis=0) > 0, whole.reshape(256, 256), 0).sum(axis=0))
    first = np.where(all_zeros + all_ones > 0, first, 0)
    last = (all_ones + 0.5) / (all_zeros + all_ones + 1)
    seen = counts[:2].sum(axis=0) > 0
    weight = np.where(seen, weight.reshape(256, 256), 0)
    own = (counts[1] + 0.5) / (counts[:2].sum(axis=0) + 1)
    return np.stack([first * last + (1 - first) * weight * own, (1 - first) * (1 - weight), np.where(seen, own, last)])


def planes(values: np.ndarray) -> bytes:
    """Fixed-size values with all first bytes together, then all second ones and so on; this compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _keys(data: bytes) -> np.ndarray:
    """Keys in order from their differences."""
    return np.cumsum(from_planes(data, "<u8"), dtype=np.uint64)


def _dealt(part: np.ndarray, keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Part, keys and counts of each part."""
    order = np.argsort(part, kind="stable")
    parts, start = np.unique(part[order], return_index=True)
    for number, own in zip(parts.tolist(), np.split(order, start[1:])):
        yield number, planes(np.diff(keys[own], prepend=np.uint64(0))), planes(n[own])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end sign after each text's, and the first of each text."""
    found = words(texts, fold=True)
    return np.insert(found.hash, found.first[1:], END_HASH), found.first[:-1] + np.arange(len(texts))


def _listed(docs: DataFrame) -> DataFrame:
    """Blocks of documents: a row for each text, and the block's distinct runs and words by part with their training counts."""

    def run(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in in_slices(batches, "text", BLOCK_BYTES):
            texts = pa.array([plain(text) for text in batch["text"].to_pylist()], pa.binary())
            grams, tokens = Tally(), Tally()
            for train in (True, False):
                some = texts.filter(pc.equal(batch["train"], train))
                if len(some):
                    for found, tally in [*((x, grams) for x, _, _ in runs(some.to_pylist())), (_tokens(some)[0], tokens)]:
                        keys, n = np.unique(found, return_counts=True)
                        tally.add(keys, n * train)
            keys, n = grams.total()
            rows = list(_dealt((mix(keys >> np.uint64(8 * (DEPTH - 1))) % np.uint64(PARTS)).astype(int), keys, n))
            keys, n = tokens.total()
            rows += _dealt((keys % np.uint64(PARTS)).astype(int) + PARTS, keys, n)
            part, keys, n = zip(*rows)
            empty = pa.nulls(len(rows), batch["doc_id"].type), pa.nulls(len(rows), pa.bool_()), pa.nulls(len(rows), pa.binary())
            yield pa.table([pa.array([block] * len(rows)), pa.array(part, pa.int32()), pa.array(keys), pa.array(n), *empty], LISTED)
            rows = batch.num_rows
            empty = pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary()), pa.nulls(rows, pa.binary())
            yield pa.table([pa.array([block] * rows), *empty, batch["doc_id"], batch["train"], texts], LISTED)
            block += 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return mapped(docs, run, f"block long, part int, keys binary, n binary, doc_id {id_type}, train boolean, text binary")


LISTED = ["block", "part", "keys", "n", "doc_id", "train", "text"]
TOP = pa.struct([("node", pa.int64()), ("zeros", pa.float64()), ("ones", pa.float64()), ("deeper", pa.float64())])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The rows of each part, which come together."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["part"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each part's keys and counts over all blocks; of words their number too, of runs what shorter contexts need."""
    for part, rows in _by_part(batches):
        tally = Tally()
        for row in rows:
            tally.add(_keys(row["keys"]), from_planes(row["n"], "<i8"))
        keys, n = tally.total()
        top = []
        if part < PARTS:
            found = Branches(keys, n).tops()
            top = [dict(zip(found, values)) for values in zip(*(x.tolist() for x in found.values()))]
        columns = [part], [planes(np.diff(keys, prepend=np.uint64(0)))], [planes(n)], [int(n.sum())], [int((n > 0).sum())]
        types = pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()
        yield pa.table([*map(pa.array, columns, types), pa.array([top], pa.list_(TOP))], ["part", "keys", "n", "total", "distinct", "top"])


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) by a model of those that ``train`` selects.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score (single words,
    from smoothed counts) and score; both are log10 probabilities of the whole text.
    """
    chosen = docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("train"), F.col("text").cast("binary").alias("text"))
    listed = written(_listed(chosen), "blocks")
    lists = listed.where("part is not null").select("part", "block", "keys", "n")
    dealt = lists.repartition("part").sortWithinPartitions("part")
    schema = "part int, keys binary, n binary, total long, distinct long, top array<struct<node:long,zeros:double,ones:double,deeper:double>>"
    sums = written(mapped(dealt, _summed, schema), "contexts")
    tokens, distinct = sums.where(F.col("part") >= PARTS).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    # At most 256 decisions behind each of 256 bytes.
    tops = sums.select(F.inline("top")).groupBy("node").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "deeper")]).toArrow()
    top = docs.sparkSession.sparkContext.broadcast(crown(*(tops[name].to_numpy() for name in ("node", "zeros", "ones", "deeper"))))

    def rate(batches):
        for part, rows in _by_part(batches):
            whole = next(rows)
            keys, values = _keys(whole["keys"]), from_planes(whole["n"], "<i8")
            if part < PARTS:
                values = Branches(keys, values).log10(top.value)
            for row in rows:
                own = values[np.searchsorted(keys, _keys(row["keys"]))]
                yield pa.table([[row["block"]], pa.array([part], pa.int32()), [row["keys"]], [planes(own.astype("<f4" if part < PARTS else "<i8"))]], ["of_block", "part", "keys", "values"])

    # A part's sums come before its blocks.
    both = sums.select("part", F.lit(None).cast("long").alias("block"), "keys", "n").union(lists.withColumn("n", F.lit(None).cast("binary")))
    rated = mapped(both.repartition("part").sortWithinPartitions("part", F.asc_nulls_first("block")), rate, "of_block long, part int, keys binary, values binary")

    def lookup(lists: list[dict], kind: str) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.uint64), *[_keys(row["keys"]) for row in lists]])
        order = np.argsort(keys)
        return keys[order], np.concatenate([np.zeros(0, kind), *[from_planes(row["values"], kind) for row in lists]])[order]

    def total(texts: pa.Table, lists: pa.Table) -> pa.Table:
        lists = lists.to_pylist()
        keys, rates = lookup([row for row in lists if row["part"] < PARTS], "<f4")
        score = np.zeros(len(texts))
        for found, start, of in runs(texts["text"].to_pylist()):
            np.add.at(score, of, np.add.reduceat(rates[np.searchsorted(keys, found)].astype(float), start))
        keys, counts = lookup([row for row in lists if row["part"] >= PARTS], "<i8")
        found, start = _tokens(texts["text"].combine_chunks())
        seen = counts[np.searchsorted(keys, found)]
        base = np.add.reduceat(np.log10((seen + 0.5) / (tokens + 0.5 * (distinct + 1))), start)
        sizes, known = np.diff(np.append(start, len(found))), np.add.reduceat((seen > 0).astype(np.int64), start)
        return pa.table([texts["doc_id"], texts["train"], *map(pa.array, (sizes, known, np.full(len(texts), tokens), base, score))], SCORED)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = listed.where("part is null").select("block", "doc_id", "train", "text")
    schema = f"doc_id {id_type}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(rated.groupBy("of_block")).applyInArrow(total, schema)


SCORED = ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document's text, learned from four fifths of them."""
    found = score_texts(corpus_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return found.withColumn("held_out", ~F.col("train")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
