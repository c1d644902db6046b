"""Removing passages that earlier documents hold already.

A passage is a window of consecutive words.  Comparing all windows of a corpus
would shuffle one row for each word, so phrases come first: every window has
one phrase of ten words with the smallest hash, and equal windows have the same.
Phrases confirmed to recur in several documents are compiled into Aho-Corasick
automata, one for each shard of documents, and every text of the shard is streamed
through it to locate all occurrences.  Only windows around an occurrence are then
compared with all others.

Documents with equal word sequences are decided at once and only the first is
searched.  Words are compared unchanged; white space between them does not
count.  Null texts have no words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, in_slices, mapped, written
from clickpulse.llm.words import joined, words

WINDOW = 50
PHRASE = 10
#: Bytes of text, on average, that share an automaton.
SHARD_BYTES = 1 << 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, n_words, n_bytes, digest of the word sequence, and the phrases that stand for its windows with a place of each."""
    steps = np.arange(window - PHRASE + 1)
    item = pa.struct([("phrase", pa.int64()), ("at", pa.int64())])

    def run(batches):
        for batch in in_slices(batches, "text"):
            found = words(batch["text"])
            phrase = found.hash
            if len(phrase) >= window:
                at, hashes = found.runs(PHRASE)
                phrase = np.full(len(found.hash) - PHRASE + 1, ~np.uint64(0))
                phrase[at] = hashes
                least = _smallest(phrase, window - PHRASE + 1)
                starts, _ = found.runs(window)
                bounds = np.searchsorted(starts, found.first)
            else:
                bounds = np.zeros(len(found.first), np.int64)
            chosen = [np.unique(least[starts[a:b]], return_index=True)[1] + a if a < b else np.zeros(0, np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            offsets = np.cumsum([0, *map(len, chosen)])
            at = np.zeros(0, np.int64)
            if offsets[-1]:
                at = starts[np.concatenate(chosen)]
                at += phrase[at[:, None] + steps].argmin(axis=1)
            place = at - np.repeat(found.first[:-1], np.diff(offsets))
            phrases = pa.StructArray.from_arrays([pa.array(phrase[at].view(np.int64)), pa.array(place)], fields=list(item))
            digests = [hashlib.sha256(b" ".join((text or b"").split())).hexdigest() for text in batch["text"].to_pylist()]
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            columns = [batch["doc_id"], pa.array(found.counts), size, pa.array(digests), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), phrases)]
            yield pa.table(columns, ["doc_id", "n_words", "n_bytes", "digest", "phrases"])

    return mapped(docs, run, "doc_id long, n_words long, n_bytes long, digest string, phrases array<struct<phrase:long,at:long>>")


def _located(text: list[bytes], automaton) -> np.ndarray:
    """First word of every occurrence of the automaton's phrases."""
    ends = np.cumsum([len(word) + 1 for word in text])  # where the blank after each word lies, as one stands in front
    found = [end for end, _ in automaton.iter((b" " + b" ".join(text) + b" ").decode("latin-1"))]
    return np.searchsorted(ends, found) - PHRASE + 1


def _windows(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Two hashes of each distinct window that holds a recurring phrase, and the text of each document with such windows.

    ``texts`` (shard, doc_id, text) are streamed through the automaton of their shard.  ``places`` (of_shard, of_doc, at)
    tell where to read each of its phrases; without a place, a document is a copy that is not searched.
    """

    def run(texts: pa.Table, places: pa.Table) -> pa.Table:
        import ahocorasick

        ids = texts["doc_id"].to_pylist()
        split = [(text or b"").split() for text in texts["text"].to_pylist()]
        of = dict(zip(ids, split))
        copies, automaton = set(), ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for doc, at in zip(places["of_doc"].to_pylist(), places["at"].to_pylist()):
            if at is None:
                copies.add(doc)
            else:
                automaton.add_word((b" " + b" ".join(of[doc][at : at + PHRASE]) + b" ").decode("latin-1"))
        rows, located = [], []
        if len(automaton):
            automaton.make_automaton()
            for row, own in enumerate(split):
                start = _located(own, automaton) if len(own) >= window and ids[row] not in copies else ()
                if len(start):
                    rows.append(row)
                    located.append(start)
        kept = texts.take(pa.array(rows, pa.int64())).combine_chunks()
        found = words(kept["text"].combine_chunks())
        near = np.zeros(len(found.hash) + 1, np.int64)
        for low, start in zip(found.first.tolist(), located):
            np.add.at(near, np.maximum(start + PHRASE - window, 0) + low, 1)
            np.add.at(near, start + 1 + low, -1)
        near = np.cumsum(near) > 0
        starts, one = found.runs(window)
        found.hash = joined(found.hash, found.hash)
        _, two = found.runs(window)
        keep = near[starts]
        starts, one, two = starts[keep], one[keep], two[keep]
        text = np.searchsorted(found.first, starts, "right") - 1
        # A window that a text repeats counts once.
        order = np.lexsort((one, text))
        text, one, two = text[order], one[order], two[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (one[1:] != one[:-1])
        names = ["doc_id", "one", "two", "text"]
        hashes = [pa.array(x[new].view(np.int64)) for x in (one, two)]
        windows = pa.table([kept["doc_id"].take(pa.array(text[new])), *hashes, pa.nulls(int(new.sum()), pa.binary())], names)
        none = pa.nulls(len(rows), pa.int64())
        return pa.concat_tables([windows, pa.table([kept["doc_id"], none, none, kept["text"]], names)])

    return texts.groupBy("shard").cogroup(places.groupBy("of_shard")).applyInArrow(run, "doc_id long, one long, two long, text binary")


def _removed(affected: DataFrame, window: int) -> DataFrame:
    """doc_id, n_removed, spans of removed words (end exclusive) and the words kept, joined by blanks."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in in_slices(batches, "text"):
            found = words(batch["text"])
            starts, hashes = found.runs(window)
            bounds = np.searchsorted(starts, found.first)
            count, spans, kept = [], [], []
            for text, (own, repeated) in enumerate(zip(batch["text"].to_pylist(), batch["repeated"])):
                own, low = own.split(), found.first[text]
                part = slice(bounds[text], bounds[text + 1])
                at = starts[part][np.isin(hashes[part].view(np.int64), repeated.values.to_numpy())] - low
                edge = np.zeros(len(own) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
                count.append(int(gone.sum()))
                spans.append([{"start": a, "end": b} for a, b in turns.tolist()])
                kept.append(b" ".join(word for word, out in zip(own, gone.tolist()) if not out))
            yield pa.table([batch["doc_id"], pa.array(count, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc_id", "n_removed", "spans", "kept"])

    return mapped(affected, run, "doc_id long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """What to remove from ``docs`` (doc_id, text).

    Returns every document with n_words, digest (of all its words, joined by
    blanks) and first (the smallest doc_id with the same words), and for each
    first document that repeats passages of smaller ones n_removed, spans and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = written(_phrases(texts, window), "phrases")
    same = known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("_rows")).where("_rows > 1")
    whole = known.drop("phrases").join(same.drop("_rows"), "digest", "left").withColumn("first", F.coalesce("first", "doc_id"))
    whole = written(whole, "word-sequences")

    size = known.agg(F.sum("n_bytes")).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(size // SHARD_BYTES + 1))
    later = whole.where("doc_id != first").select("doc_id")
    phrases = known.where(F.size("phrases") > 0).join(later, "doc_id", "left_anti").select("doc_id", F.inline("phrases"))
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    # Each shard reads a phrase in one of its own documents.
    places = phrases.join(recurring, "phrase").groupBy(shard.alias("of_shard"), "phrase").agg(F.min(F.struct("doc_id", "at")).alias("place"))
    places = places.select("of_shard", F.col("place.doc_id").alias("of_doc"), "place.at")
    copies = later.select(shard.alias("of_shard"), F.col("doc_id").alias("of_doc"), F.lit(None).cast("long").alias("at"))
    located = written(_windows(texts.select(shard.alias("shard"), "doc_id", "text"), places.union(copies), window), "windows")
    windows = located.where("one is not null").select("doc_id", "one", "two")

    earliest = windows.groupBy("one", "two").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("_last")).where("earliest < _last")
    repeated = windows.join(earliest.drop("_last"), ["one", "two"]).where("earliest < doc_id")
    repeated = repeated.groupBy("doc_id").agg(F.collect_list("one").alias("repeated"))
    affected = located.where("text is not null").select("doc_id", "text").join(repeated, "doc_id")
    return whole, written(_removed(affected, window), "removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    whole, removed = repeated_passages(corpus_table(spark, folder, "documents"))
    copy = (F.col("first") < F.col("doc_id")) & (F.col("n_words") >= WINDOW)
    changed = removed.select("doc_id", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )
