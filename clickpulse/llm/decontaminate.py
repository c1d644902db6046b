"""Finding benchmark items in training documents.

The items form a BM25 inverted index whose weights are shares of an item's best
possible score.  Every overlapping passage of every document is a query; block-max
WAND retrieves all items above a threshold and skips those that cannot reach it.
Common words can only give an item a bounded part of that.  So the other words'
weights are first summed for each passage and item, and only passages where some
item may still reach the threshold are searched.  An item found counts as leaked when most of its runs of five words
stand in the passage, and its answer, if it has one, stands there too.  Long items are
indexed in parts; once one is found, the runs of all are looked for in the whole text.

A task holds one shard of at most ``SHARD_ITEMS`` items; a larger benchmark takes
several passes over the documents.  Words are compared in lower case (A-Z).
Null and empty texts, of documents or items, match nothing, nor do items of fewer
words than a run, which stand in texts that have nothing to do with them.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.language import SortedHashes
from clickpulse.llm.tables import corpus_table, in_slices, mapped
from clickpulse.llm.words import words

SHARD_ITEMS = 20_000
STRIDE = 32
LONGEST = 256  # words of an item's part that one passage must be able to hold
THRESHOLD = 0.6
OVERLAP = 0.5
RUN = 5
BLOCK = 64
K1, B = 1.2, 0.75
CELLS = 1 << 20  # passages times items that are summed together


def _runs(hashes: list[int], length: int) -> set[tuple]:
    return set(zip(*(hashes[k:] for k in range(length))))


class ItemIndex:
    """BM25 postings of benchmark items in blocks with their largest weights."""

    def __init__(self, ids: list, texts: list[str], answers: list[str | None]):
        found = words(pa.array(texts, pa.string()), fold=True)
        whole = [found.hash[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:])]
        hashed = words(pa.array(answers, pa.string()), fold=True)
        self.answers = [hashed.hash[a:b].tolist() for a, b in zip(hashed.first[:-1], hashed.first[1:])]
        # Parts share the words of a run but one, so that every run is in a part.
        parts = [(k, a) for k, x in enumerate(whole) if len(x) >= RUN for a in range(0, max(1, len(x) - RUN + 1), LONGEST - RUN + 1)]
        self.whole, own = [k for k, _ in parts], [whole[k][a : a + LONGEST] for k, a in parts]
        self.ids, self.items = ids, own
        self.runs = [_runs(x, RUN) for x in own]
        self.parts = np.bincount(self.whole, minlength=len(ids)) if parts else np.zeros(len(ids), int)
        self.all_runs = [_runs(x, RUN) if n > 1 else set() for x, n in zip(whole, self.parts)]
        self.passage = STRIDE + min(LONGEST, max(map(len, own), default=1))
        postings: dict[int, list] = defaultdict(list)
        for item, sequence in enumerate(own):
            for term in set(sequence):
                postings[term].append((item, sequence.count(term)))
        average = sum(map(len, own)) / max(1, len(own))
        weights = {}
        best = np.zeros(len(own))
        for term, found_in in postings.items():
            rarity = np.log(1 + (len(own) - len(found_in) + 0.5) / (len(found_in) + 0.5))
            weights[term] = [rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(own[item]) / average)) for item, n in found_in]
            best[[item for item, _ in found_in]] += weights[term]
        terms = np.array(sorted(postings), np.uint64)
        self.postings = []
        for term in terms.tolist():
            items = [item for item, _ in postings[term]]
            shares = [w / best[item] for w, item in zip(weights[term], items)]
            blocks = range(0, len(items), BLOCK)
            self.postings.append((items, shares, [items[min(k + BLOCK, len(items)) - 1] for k in blocks], [max(shares[k : k + BLOCK]) for k in blocks]))
        self.most = np.array([max(p[3]) for p in self.postings] + [0.0])
        # Common words are those that together give no item more than two thirds of the threshold.
        common, telling = np.zeros(len(own)), np.ones(len(terms) + 1, bool)
        for term in sorted(range(len(terms)), key=lambda t: -len(self.postings[t][0])):
            items, shares, _, _ = self.postings[term]
            together = common[items] + shares
            if together.max() <= THRESHOLD * 2 / 3:
                common[items], telling[term] = together, False
        self.needed = THRESHOLD - common - 1e-9
        # Postings of the other words, one after the other.
        size = [len(p[0]) if own else 0 for p, own in zip(self.postings, telling)] + [0]
        self.size, self.at = np.array(size), np.cumsum([0, *size])[:-1]
        kept = [p for p, own in zip(self.postings, telling) if own]
        self.flat_items = np.array([x for p in kept for x in p[0]], np.int64)
        self.flat_shares = np.array([x for p in kept for x in p[1]])
        self.terms = SortedHashes(terms, np.zeros(len(terms)))
        self.order = np.argsort(terms * np.uint64(0x9E3779B97F4A7C15))

    def find_terms(self, hashes: np.ndarray) -> np.ndarray:
        """Index of every word's postings, -1 for words that no item has."""
        at = self.terms.find(hashes)
        return np.where(at < 0, -1, self.order[at]) if len(self.order) else at

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Every item that scores ``threshold`` or more for distinct ``terms``, by block-max WAND."""
        out = []
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (item, _, term) in enumerate(cursors):
                bound += self.most[term]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, following = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.items)
            for _, _, term in cursors[: pivot + 1]:
                _, _, lasts, maxima = self.postings[term]
                block = bisect.bisect_left(lasts, item)
                if block < len(lasts):
                    bound += maxima[block]
                    following = min(following, lasts[block] + 1)
            if bound >= threshold:
                following, score = item + 1, 0.0
                for _, at, term in cursors[: pivot + 1]:
                    items, shares, _, _ = self.postings[term]
                    at = bisect.bisect_left(items, item, at)
                    if at < len(items) and items[at] == item:
                        score += shares[at]
                if score >= threshold:
                    out.append((item, score))
            moved = []
            for cursor in cursors[: pivot + 1]:
                items = self.postings[cursor[2]][0]
                at = bisect.bisect_left(items, following, cursor[1])
                if at < len(items):
                    moved.append([items[at], at, cursor[2]])
            cursors = moved + cursors[pivot + 1 :]
        return out

    def _hopeful(self, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Passages in which some item can reach the threshold."""
        size = self.size[terms]
        out = []
        step = max(1, CELLS // max(1, len(self.items)))
        for low in range(0, len(start), step):
            some = slice(low, low + step)
            # All words of these passages, then all postings of the words.
            length = end[some] - start[some]
            passage = np.repeat(np.arange(len(length)), length)
            word = np.arange(len(passage)) + np.repeat(start[some] - np.cumsum(length) + length, length)
            full = size[word] > 0
            passage, word = passage[full], word[full]
            count = size[word]
            place = np.arange(count.sum()) + np.repeat(self.at[terms[word]] - np.cumsum(count) + count, count)
            cell = np.repeat(passage, count) * len(self.items) + self.flat_items[place]
            sums = np.bincount(cell, self.flat_shares[place], len(length) * len(self.items)).reshape(len(length), -1)
            out.append(low + np.flatnonzero((sums >= self.needed).any(axis=1)))
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def search(self, column: pa.Array) -> list[tuple]:
        """Text number, item, score, overlap and word place of the best passage for every leak."""
        found = words(column, fold=True)
        terms = self.find_terms(found.hash)
        passages = np.maximum(1, -(-(found.counts - self.passage) // STRIDE) + 1)
        text = np.repeat(np.arange(len(passages)), passages)
        start = found.first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
        end = np.minimum(start + self.passage, found.first[text + 1])
        # The best passage for each text and part, and the texts that hold the item's answer near a part.
        best: dict[tuple, tuple] = {}
        answered = set()
        for k in self._hopeful(terms, start, end):
            a, b = int(start[k]), int(end[k])
            own = np.unique(terms[a:b])
            own = own[own >= 0]
            for part, score in self.retrieve(own.tolist(), THRESHOLD):
                passage, item = found.hash[a:b].tolist(), self.whole[part]
                share = len(self.runs[part] & _runs(passage, RUN)) / len(self.runs[part])
                answer = self.answers[item]
                holds = not answer or tuple(answer) in _runs(passage, len(answer))
                if share < OVERLAP or not holds and self.parts[item] == 1:
                    continue
                if holds:
                    answered.add((int(text[k]), item))
                place = (int(text[k]), part)
                if (share, score) > best.get(place, (0, 0))[:2]:
                    best[place] = (share, score, a - int(found.first[text[k]]), b - int(found.first[text[k]]))
        leaked: dict[tuple, list] = defaultdict(list)
        for (number, part), values in best.items():
            leaked[number, self.whole[part]].append(values)
        out = []
        for (number, item), values in leaked.items():
            shares, scores, starts, ends = zip(*values)
            share = max(shares)
            if self.parts[item] > 1:
                inside = _runs(found.hash[found.first[number] : found.first[number + 1]].tolist(), RUN)
                share = len(self.all_runs[item] & inside) / len(self.all_runs[item])
            if (number, item) in answered and share >= OVERLAP:
                out.append((number, item, share, max(scores), min(starts), max(ends)))
        return out


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, score, overlap and the passage's words (start, end) for every item that a document holds.

    ``items`` has item_id, text and, if need be, answer.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    items = items.select("item_id", "text", answer.cast("string").alias("answer")).where(F.col("text").rlike(r"[^ \t-\r]"))
    shards = -(-items.count() // SHARD_ITEMS)
    doc_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, score double, overlap double, start long, end long"
    out = spark.createDataFrame([], schema)
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]))

        def run(batches, index=index):
            for batch in in_slices(batches, "text"):
                found = index.value.search(batch["text"])
                text, item, share, score, start, end = zip(*found) if found else [()] * 6
                ids = pa.array([index.value.ids[k] for k in item], pa.int64())
                yield pa.table([batch["doc_id"].take(pa.array(text, pa.int64())), ids, pa.array(score, pa.float64()), pa.array(share, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "score", "overlap", "start", "end"])

        found = mapped(docs.select("doc_id", "text"), run, schema)
        out = found if shard == 0 else out.union(found)
    return out


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
