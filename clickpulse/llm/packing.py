"""Packing tokenised documents into fixed-length training sequences.

A document becomes its token ids and one end id.  Only documents longer than a
sequence are cut.  The pieces are placed by bounded-space best fit: a task
keeps a fixed number of open sequences, finds the one with the least
sufficient free space in a bitset keyed by free space, and, when it needs a
new one beyond the bound, closes the fullest.  Each task takes its pieces from
long to short and about as many as fill its open sequences, so hardly any
closes with room left.

Null and empty texts become one end id.  Repeated rows are packed as often as
they occur.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tables import corpus_table, in_slices, mapped, written
from clickpulse.llm.words import words

CAPACITY = 2048
OPEN_SEQUENCES = 8192
#: Words whose ids a worker remembers; beyond it only the first ones stay, most of which are frequent.
KNOWN_WORDS = 1_000_000
FIRST_WORDS = 500_000
#: New words that are encoded together.
WORDS_AT_ONCE = 10_000
#: Bytes of text whose words are looked up together.
TEXT_AT_ONCE = 1 << 20

_known: dict = {}


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The integers from each start on, ``count`` of them, one range behind the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


class WordIds:
    """Token ids of words, found by the words' 64-bit hashes.

    The vocabulary is in lower case, drops white space and never joins characters
    across it, so a text's ids are those of its words, and each distinct word is
    encoded once.  Points and commas behind a word are units of their own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keys, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is or belongs, and whether it is there."""
        at = np.searchsorted(self.keys, hashes)
        return at, np.append(self.keys, np.uint64(0))[at] == hashes if len(self.keys) else np.zeros(len(hashes), bool)

    def _add(self, hashes: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        """Remember new words; ``hashes`` are in order."""
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, hashes: np.ndarray, new: list[bytes]) -> None:
        """Encode words that are not known."""
        stems = [word.rstrip(b".,") for word in new]
        stems = [stem if stem[-1:].isalnum() else word for stem, word in zip(stems, new)]
        tails = [word[len(stem) :] for stem, word in zip(stems, new)]
        split = np.array([bool(tail) for tail in tails])
        parts = stems + [tail for tail in tails if tail]
        own, first = np.unique(words(pa.array(parts, pa.binary())).hash, return_index=True)
        missing = ~self._find(own)[1]
        count, ids = self._encoded(parts, first[missing])
        self._add(own[missing], count, ids)
        if split.any():
            both = words(pa.array([x for k in np.flatnonzero(split) for x in (stems[k], tails[k])], pa.binary())).hash
            at, _ = self._find(both)
            count = self.count[at]
            self._add(hashes[split], count.reshape(-1, 2).sum(axis=1), self.ids[ranges(self.start[at], count)])

    def _encoded(self, parts: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of the ``parts`` at ``places`` has, and the ids."""
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
        # An encoding takes far more memory than its ids, so few exist at a time.
        for low in range(0, len(places), WORDS_AT_ONCE):
            some = [parts[k].decode("utf-8", "replace") for k in places[low : low + WORDS_AT_ONCE]]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            counts.append(np.array([len(x) for x in found], np.int64))
            ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        return np.concatenate(counts), np.concatenate(ids)

    def forget(self) -> None:
        """Keep the ``FIRST_WORDS`` only."""
        if len(self.keys) > FIRST_WORDS:
            end = np.partition(self.start, FIRST_WORDS)[FIRST_WORDS]
            keep = self.start < end
            self.keys, self.start, self.count, self.ids = self.keys[keep], self.start[keep], self.count[keep], self.ids[:end].copy()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all UTF-8 texts one after another, and how many each has."""
        # Special tokens are matched before the case is folded.
        found = words(pa.array([text if b"<|" in text else text.lower() for text in texts], pa.large_binary()))
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        distinct, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
        new = ~self._find(distinct)[1]
        if new.any():
            data, first = found.data.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist())])
        at = self._find(distinct)[0][place]
        count = self.count[at]
        sizes = np.diff(np.append(0, np.cumsum(count))[found.first])
        return self.ids[ranges(self.start[at], count)], sizes


def word_ids(path: str) -> WordIds:
    """The worker's tokenizer for ``path`` with the words that it knows."""
    if path not in _known:
        _known[path] = WordIds(path)
    return _known[path]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``piece``, ``start``, ``length``, ``ids`` (32-bit little endian).

    ``tokenizer_file`` is read by the tasks and must exist on every executor.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches):
        known = word_ids(tokenizer_file)
        for batch in in_slices(batches, "text", TEXT_AT_ONCE):
            ids, sizes = known.encode([text or b"" for text in batch["text"].to_pylist()])
            ids = np.insert(ids, np.cumsum(sizes), 0)
            sizes += 1
            count = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = ranges(np.zeros(len(count), np.int64), count)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            # The pieces lie one after another.
            offsets = pa.py_buffer(np.append(0, 4 * np.cumsum(length)).astype(np.int32))
            yield pa.table(
                {
                    id_col: batch["id"].take(pa.array(row)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(piece * capacity),
                    "length": pa.array(length),
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, pa.py_buffer(ids)]),
                }
            )
        # The worker goes on to other work.
        known.forget()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return mapped(rows, pieces, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Best fit over a bounded number of open sequences of one capacity."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.sizes = 0  # bit f is set while an open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.sizes ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens and the offset there."""
        fitting = self.sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.sizes & -self.sizes).bit_length() - 1)
            free, sequence = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack(
    pieces: DataFrame, keys: Sequence[str], capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``keys`` tell pieces apart.

    ``length`` must lie between 1 and ``capacity``.  The number of tasks follows
    the tokens to pack, so a task's open sequences are about all it ever needs.
    """
    pieces = written(pieces, "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(tokens / (capacity * open_sequences)))
    names = pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def placed(batches):
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            found = [sequences.place(length) for length in batch["length"].to_pylist()]
            at = np.array(found, np.int64).reshape(-1, 2)
            yield pa.table([*batch.columns, pa.array(at[:, 0] + first), pa.array(at[:, 1])], [*names, "sequence_id", "offset"])

    ordered = pieces.repartition(tasks).sortWithinPartitions(F.desc("length"), *keys)
    return mapped(ordered, placed, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Packed pieces of ``docs`` (doc_id, text) with their token ids."""
    return pack(token_pieces(docs, tokenizer_file or default_tokenizer()), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(corpus_table(spark, folder, "documents"), default_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests, ["doc_id", "piece"])
