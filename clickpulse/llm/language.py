"""Language identification with interpolated Kneser-Ney character models.

One model of order five is fitted for each language, on letters in lower case
with everything else as one blank.  The probabilities of all languages lie side
by side in arrays sorted by the hash of the character sequence.  A text gets the
language with the lowest cross-entropy for each character; it is rejected when
that lies far above what the language's own texts have.

The models are fitted on at most ``sample`` labelled texts for each language,
chosen by a hash of their id; every text is then scored whole.  Null texts and
texts without a letter are ``und``, as is everything when nothing is labelled.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tables import corpus_table, in_slices, mapped

ORDER = 5
UNKNOWN = "und"
SAMPLE = 1500
#: Bits for a character in a packed sequence.
BITS = 12
#: Bytes of text, and characters, that are scored together.
TOGETHER = 1 << 20
#: A text is rejected when its cross-entropy (nats a character) lies this far above its language's mean.
MARGIN = 1.2
MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def letters() -> np.ndarray:
    """Code of every character: 0 for all but letters, which count in lower case."""
    codes = np.zeros(0x110000, np.uint16)
    for point in range(0x32000):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            codes[point] = low if low < 0x800 else 0x800 + low % 0x800
    return codes


def coded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts with blanks around each, and where each text starts."""
    gap = " " * (ORDER - 1)
    joined = gap + gap.join(texts) + gap
    codes = letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    sizes = np.array([len(text) for text in texts], np.int64) + ORDER - 1
    return codes, ORDER - 1 + np.cumsum(sizes) - sizes


def sequences(codes: np.ndarray) -> np.ndarray:
    """Each character with the ``ORDER - 1`` before it, packed into one integer."""
    count = len(codes) - ORDER + 1
    out = codes[:count].astype(np.uint64)
    for k in range(1, ORDER):
        out <<= np.uint64(BITS)
        out |= codes[k : k + count]
    return out


class SortedHashes:
    """Rows found by the hash of a packed sequence: a sorted array with a directory of its leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = keys * MIX
        order = np.argsort(hashes)
        self.hashes, self.values = np.append(hashes[order], ~np.uint64(0)), values[order]
        bits = max(8, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        starts = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(hashes[order], starts).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of every key, -1 where there is none."""
        hashes = keys * MIX
        at = self.starts[hashes >> self.shift]
        seen = self.hashes[at]
        later = np.flatnonzero(seen < hashes)
        at[seen > hashes] = -1
        while len(later):
            at[later] += 1
            seen, wanted = self.hashes[at[later]], hashes[later]
            at[later[seen > wanted]] = -1
            later = later[seen < wanted]
        at[at == len(self.values)] = -1
        return at


class Languages:
    """Kneser-Ney models of several languages over shared sequences."""

    def __init__(self, names: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are packed sequences with the index of their language and their count in it."""
        self.names = names
        levels = []
        for order in range(ORDER, 0, -1):
            grams, row = np.unique(keys, return_inverse=True)
            table = np.zeros((len(grams), len(names)))
            np.add.at(table, (row, language), counts)
            levels.append((order, grams, table))
            # The order below counts the distinct characters seen before a sequence.
            row, language = np.nonzero(table)
            keys, counts = grams[row] & np.uint64((1 << BITS * (order - 1)) - 1), np.ones(len(row))
        lower = np.full((1, len(names)), 1 / max(1, len(levels[-1][1])))
        below = SortedHashes(np.zeros(1, np.uint64), lower)
        self.grams, self.contexts = [], []
        for _, grams, table in reversed(levels):
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            contexts, row = np.unique(grams >> np.uint64(BITS), return_inverse=True)
            total = np.zeros((len(contexts), len(names)))
            kinds = np.zeros_like(total)
            np.add.at(total, row, table)
            np.add.at(kinds, row, table > 0)
            passed = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            shorter = grams & np.uint64((1 << BITS * len(self.grams)) - 1)
            lower = below.values[below.find(shorter)]
            share = np.maximum(table - discount, 0) / np.maximum(total[row], 1) + passed[row] * lower
            below = SortedHashes(grams, share)
            self.grams.append(below)
            self.contexts.append(SortedHashes(contexts, passed))
        for level in self.grams:
            level.values = np.log(level.values).astype(np.float32)
        for level in self.contexts:
            level.values = np.log(level.values).astype(np.float32)
        self.mean = np.zeros(len(names))

    def _log(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each sequence's last character in every language."""
        if not order:
            return np.full((len(keys), len(self.names)), -12, np.float32)
        level = self.grams[order - 1]
        at = level.find(keys)
        out = level.values[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            keys = keys[missing]
            context = self.contexts[order - 1].find(keys >> np.uint64(BITS))
            passed = np.where(context[:, None] < 0, 0, self.contexts[order - 1].values[context])
            out[missing] = passed + self._log(keys & np.uint64((1 << BITS * (order - 1)) - 1), order - 1)
        return out

    def entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of every text in every language, in nats a character, and the characters it rests on."""
        codes, starts = coded(texts)
        keys = sequences(codes)
        # A sequence belongs to the text of its last character; of a run of blanks the first counts.
        counted = np.flatnonzero(keys & np.uint64((1 << 2 * BITS) - 1))
        count, total = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.names)))
        for low in range(0, len(counted), TOGETHER):
            some = counted[low : low + TOGETHER]
            text = np.searchsorted(starts, some + ORDER - 1, "right") - 1
            logs = self._log(keys[some])
            count += np.bincount(text, minlength=len(texts))
            total += np.stack([np.bincount(text, logs[:, k], len(texts)) for k in range(len(self.names))], axis=1)
        return -total / np.maximum(count, 1)[:, None], count

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and rejection of every text."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, count = self.entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(-10 * (entropy - lowest[:, None])).sum(axis=1)
        # Short texts vary more.
        rejected = (count == 0) | (lowest > self.mean[best] + MARGIN + 4 / np.sqrt(np.maximum(count, 1)))
        return [self.names[k] if n else UNKNOWN for k, n in zip(best, count)], np.where(count > 0, score, 0), rejected


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Languages:
    """Models of the languages in ``labelled`` (doc_id, text, lang) from at most about ``sample`` texts of each."""
    labelled = labelled.where("text is not null and lang is not null")
    rows = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    names = sorted(rows)
    if not names:
        return Languages([], np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, sample / rows[name]))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    texts = labelled.where(chosen).select("text", "lang")

    def count(batches):
        for batch in in_slices(batches, "text", TOGETHER):
            language = np.array([names.index(x) for x in batch["lang"].to_pylist()])
            found = [np.zeros((0, 3), np.int64)]
            for k in np.unique(language):
                codes, _ = coded([t for t, own in zip(batch["text"].to_pylist(), language) if own == k])
                keys, counts = np.unique(sequences(codes), return_counts=True)
                keep = (keys & np.uint64((1 << 2 * BITS) - 1)) > 0
                found.append(np.stack([np.full(keep.sum(), k), keys[keep].view(np.int64), counts[keep]], axis=1))
            found = np.concatenate(found)
            yield pa.table([pa.array(found[:, c]) for c in range(3)], ["language", "key", "count"])

    counts = mapped(texts, count, "language long, key long, count long").groupBy("language", "key").agg(F.sum("count").alias("count")).toArrow()
    model = Languages(names, counts["language"].to_numpy(), counts["key"].to_numpy().view(np.uint64), counts["count"].to_numpy())
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in in_slices(batches, "text", TOGETHER):
            entropy, count = shared.value.entropy(batch["text"].to_pylist())
            own = np.array([names.index(x) for x in batch["lang"].to_pylist()])
            yield pa.table([pa.array(own), pa.array(entropy[np.arange(len(own)), own] * count), pa.array(count)], ["language", "nats", "count"])

    totals = mapped(texts, measure, "language long, nats double, count long").groupBy("language").agg(F.sum("nats"), F.sum("count")).collect()
    for language, nats, count in totals:
        model.mean[language] = nats / max(count, 1)
    return model


def identify(docs: DataFrame, model: Languages) -> DataFrame:
    """``docs`` (with a ``text`` column) with lang_pred, lang_score and lang_rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def predict(batches):
        for batch in in_slices(batches, "text", TOGETHER):
            found, score, rejected = shared.value.predict([text or "" for text in batch["text"].to_pylist()])
            yield pa.table([*batch.columns, pa.array(found, pa.string()), pa.array(score), pa.array(rejected)], [*names, "lang_pred", "lang_score", "lang_rejected"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_rejected", T.BooleanType())]
    return mapped(docs, predict, T.StructType([*docs.schema.fields, *added]))


def accepted(docs: DataFrame, model: Languages) -> DataFrame:
    """The ``docs`` whose text is in one of the model's languages, with their columns as they are.

    A model without languages, as labels are missing, rejects nothing.
    """
    if not model.names:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in in_slices(batches, "text", TOGETHER):
            _, _, rejected = shared.value.predict([text or "" for text in batch["text"].to_pylist()])
            yield batch.filter(pa.array(~rejected))

    return mapped(docs, keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = corpus_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit(docs.where("not held_out"))
    found = identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
