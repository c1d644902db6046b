"""Near-duplicate documents by tensored MinHash banding.

A document is the set of its distinct word shingles.  Two collections of eight
short band keys, of two minima each, are computed for every document; each pair
of one key from either collection is the key of a table.  So 32 minima give 64
tables of four, which miss a pair at a similarity of 0.8 about once in 2,000.

Documents with equal sets are represented by one of them.  Rows are sorted by
table key and a further band key, and each is compared with the next ones, which
settles small buckets.  In larger ones every row is also compared with a pivot,
the row whose buckets are the fullest: altered copies of one original agree with
it more than with each other, so the original becomes the pivot and links them.

Rows that the pivot leaves apart may still be linked with each other.  Two sets
differ in what exactly one of them has changed against the pivot, so a link to a
row that the pivot left apart takes a share of changes in common.  Only rows that
have one of their rarest changes in common are compared, so altered copies that
stay below the limit are not compared in pairs.  Every link is confirmed on the
full sets.

Documents that share a passage and little else also fill buckets.  So the shingles
of all documents in large buckets are counted: one that no other of them has can
be in no intersection, which bounds the similarity of two documents from above.
Most documents of such buckets are thereby known to have no partner there and
leave them, and other pairs below the limit are dropped before they are compared.

Texts with fewer words than a shingle are one shingle; null texts and texts
without words have none and are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import components
from clickpulse.llm.tables import corpus_table, in_slices, mapped, maybe_among, written
from clickpulse.llm.words import joined, mix, words

KEYS = 8
MINIMA = 2
NEIGHBOURS = 2

_random = np.random.default_rng(20)
_FLIPS = _random.integers(0, 1 << 63, 2 * KEYS * MINIMA).astype(np.uint64)
_FACTORS = _random.integers(0, 1 << 63, 2 * KEYS * MINIMA).astype(np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of every text."""
    found = words(column, fold=True)
    at, hashes = found.runs(length)
    bounds = np.searchsorted(at, found.first)
    out = []
    for text, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        if low < high:
            out.append(np.unique(hashes[low:high]))
        else:
            own = found.hash[found.first[text] : found.first[text + 1]]
            whole = np.full(min(1, len(own)), len(own), np.uint64)
            for k in range(len(own)):
                whole = joined(whole, own[k : k + 1])
            out.append(whole)
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Both collections of band keys, one after the other."""
    minima = np.array([((shingles ^ flip) * factor).min() for flip, factor in zip(_FLIPS, _FACTORS)])
    return joined(minima[::MINIMA], minima[1::MINIMA])


def set_hashes(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """A hash of each whole set."""
    return np.array([mix(s ^ _FLIPS[seed]).sum() for s in sets], np.uint64).view(np.int64)


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set and both collections of band keys."""

    def run(batches):
        for batch in in_slices(batches, "text"):
            sets = shingle_sets(batch["text"], length)
            none = np.zeros(2 * KEYS, np.uint64)
            keys = np.stack([band_keys(s) if len(s) else none for s in sets]).view(np.int64)
            lists = lambda k: pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * KEYS, pa.int32()), pa.array(np.ascontiguousarray(keys[:, k : k + KEYS]).ravel()))
            whole = [set_hashes(sets, seed) for seed in range(2)]
            yield pa.table(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, whole), lists(0), lists(KEYS)],
                ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"
    return mapped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, schema)


def table_rows(sketched: DataFrame) -> DataFrame:
    """A row for each document in each table: the bucket's key, a further band key to sort by, doc_id and n_shingles."""
    turned = lambda keys, place: F.element_at(keys, (F.col(place) + 1) % KEYS + 1).bitwiseAND(0x7FFFFFFF).cast("int")
    rows = sketched.select("doc_id", "n_shingles", "left", "right", F.posexplode("left").alias("i", "x"))
    rows = rows.select("doc_id", "n_shingles", "left", "i", "x", F.posexplode("right").alias("j", "y"))
    return rows.select(F.xxhash64("i", "j", "x", "y").alias("key"), turned("left", "i").alias("near"), "doc_id", "n_shingles")


def neighbours(rows: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that are neighbours in a table, once for each table; also the rows of large buckets.

    Such a row has its doc_id as ``a``, null as ``b`` and the bucket's ``key``, which is null for pairs.  So the table
    rows are sorted and dealt once.  Rows of a small bucket may be there too, but then not without the bucket's others.
    """

    def run(batches):
        key, doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            old, new = len(key), batch["key"].to_numpy()
            key, doc = np.append(key, new), np.append(doc, batch["doc_id"].to_numpy())
            pairs = []
            for gap in range(1, NEIGHBOURS + 1):
                at = np.arange(max(old, gap), len(key))
                at = at[(key[at] == key[at - gap]) & (doc[at] != doc[at - gap])]
                pairs.append(np.sort(np.stack([doc[at - gap], doc[at]], axis=1), axis=1))
            found = np.concatenate(pairs)
            yield pa.table([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.nulls(len(found), pa.int64())], names)

            sizes = np.diff(np.append(np.append(0, np.flatnonzero(new[1:] != new[:-1]) + 1), len(new)))
            large = sizes > NEIGHBOURS + 1
            # The first bucket may have begun before the batch and the last one may go on behind it.
            large[[0, -1]] = True
            large = np.repeat(large, sizes)
            yield pa.table([pa.array(doc[old:][large]), pa.nulls(int(large.sum()), pa.int64()), pa.array(new[large])], names)
            key, doc = key[-NEIGHBOURS:], doc[-NEIGHBOURS:]

    names = ["a", "b", "key"]
    ordered = rows.select("key", "near", "doc_id").repartitionByRange("key", "near", "doc_id").sortWithinPartitions("key", "near", "doc_id")
    return mapped(ordered, run, "a long, b long, key long")


def with_shared(members: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``members`` (doc_id, n_shingles, set_a) with ``shared`` instead of set_a: how many of its shingles any other member's set has too.

    Other documents may be counted as well, so ``shared`` may be larger than that.
    """

    def shingled(batches):
        for batch in in_slices(batches, "text"):
            sets = shingle_sets(batch["text"], length)
            hashes = np.repeat(set_hashes(sets, 0), [len(s) for s in sets])
            yield pa.table([pa.array(hashes), pa.array(np.concatenate(sets).view(np.int64))], ["set_a", "shingle"])

    # Texts stay where they are read; their sets' hashes tell copies from other holders.
    holders = mapped(maybe_among(docs, members).select("text"), shingled, "set_a long, shingle long")
    holders = holders.groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last"))
    own = holders.where("set_a = last").groupBy("set_a").agg(F.count("*").alias("own"))
    return members.join(own, "set_a", "left").select("doc_id", "n_shingles", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("shared"))


def weighed(rows: DataFrame) -> DataFrame:
    """Rows of buckets with the ``weight`` of each document: the sum of its buckets' sizes."""
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    sized = written(rows.join(sizes, "key"), "crowds")
    return sized.drop("size").join(sized.groupBy("doc_id").agg(F.sum("size").alias("weight")), "doc_id")


def within_reach(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that ``shared`` rules out; it says nothing of documents that it does not hold."""
    side = lambda name: shared.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"))
    known = F.col("shared_a").isNotNull() & F.col("shared_b").isNotNull()
    reach = _reach("n_a", "shared_a", "n_b", "shared_b", percent)
    return pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").where(~known | reach).select(pairs.columns)


def _reach(n: str, shared: str, other_n: str, other_shared: str, percent: int) -> Column:
    """Whether two sets are similar enough if they have as much in common as their shared shingles allow."""
    return (100 + percent) * F.least(shared, other_shared) >= percent * (F.col(n) + F.col(other_n))


def pivots(rows: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and the bucket's heaviest row as ``pivot``, for all other rows."""
    heaviest = rows.groupBy("key").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("pivot"))
    return rows.select("key", "doc_id").join(heaviest, "key").where("doc_id != pivot").select("doc_id", "pivot")


def changes(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """A row for each shingle that only one of document and pivot has, with ``n_changes`` of them in all.

    ``placed`` has doc_id, pivot and further columns, which are kept.
    """
    sets = sets.dropDuplicates(["doc_id"])
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = placed.join(side("doc_id"), "doc_id").join(side("pivot"), "pivot")
    kept = [*placed.columns]

    def run(batches):
        for batch in in_slices(batches, "of_doc_id", 1 << 20):
            pairs = zip(batch["of_doc_id"].to_pylist(), batch["of_pivot"].to_pylist())
            found = [np.setxor1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True) for x, y in pairs]
            sizes = np.array([len(x) for x in found])
            rows = pa.Table.from_batches([batch.select(kept)]).take(pa.array(np.repeat(np.arange(len(found)), sizes)))
            yield rows.append_column("n_changes", pa.array(np.repeat(sizes, sizes))).append_column("change", pa.array(np.concatenate(found)))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    return mapped(both, run, f"{fields}, n_changes long, change long")


def with_common_changes(changed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` in different components that may be similar though their pivot was not similar to both.

    ``changed`` has doc_id, pivot, n_shingles, n_pivot (the pivot's shingles), component, apart (whether that is not
    the pivot's), n_changes and change.  With ``spare`` = changes - q * shingles and q = (100 - percent) / (100 + percent),
    similar sets have at least half the sum of their spares in common, and a row apart has a spare above q * n_pivot.
    So the row with the smaller spare needs one of its rarest ``first`` changes in the other.

    ``changed`` may also have ``shared``, how many of the row's shingles others have at most.  Rows that cannot be
    similar by that, or by their sizes, do not meet.
    """
    whole, rest = 100 + percent, 100 - percent
    spare = whole * F.col("n_changes") - rest * F.col("n_shingles")
    least = F.greatest(2 * F.col("spare"), F.col("spare") + rest * F.col("n_pivot"))
    if "shared" not in changed.columns:
        changed = changed.withColumn("shared", F.col("n_shingles"))
    changed = changed.withColumn("spare", spare).withColumn("first", F.col("n_changes") - F.ceil(least / (2 * whole)) + 1)
    others = changed.where("apart").select("pivot", "change", F.col("doc_id").alias("other"), *[F.col(c).alias(f"_{c}") for c in ("component", "spare", "n_shingles", "shared", "n_changes")])
    holders = others.groupBy("pivot", "change").agg(F.count("*").alias("holders"))
    rank = F.row_number().over(Window.partitionBy("pivot", "doc_id").orderBy(F.coalesce("holders", F.lit(0)), "change"))
    rare = changed.join(holders, ["pivot", "change"], "left").withColumn("rank", rank)
    # A change that the row alone has leads nowhere.
    rare = rare.where("rank <= first").where(F.col("holders") > F.col("apart").cast("int"))
    # No more changes can be common than either row has.
    able = 2 * whole * F.least("n_changes", "_n_changes") >= F.col("spare") + F.col("_spare")
    able &= _reach("n_shingles", "shared", "_n_shingles", "_shared", percent)
    met = rare.join(others, ["pivot", "change"]).where(F.expr("component != _component and (spare, doc_id) < (_spare, other)") & able)
    pairs = met.groupBy("pivot", "doc_id", "other").agg(F.count("*").alias("common"), *[F.first(c).alias(c) for c in ("n_changes", "first", "spare", "_spare")])
    enough = 2 * whole * (F.col("common") + F.col("n_changes") - F.col("first")) >= F.col("spare") + F.col("_spare")
    return pairs.where(enough).select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def full_sets(members: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """doc_id and ``shingles``, the sorted hashes as bytes, of the documents in ``members``; a repeated id has a row for each."""
    texts = maybe_among(docs, members).join(members, "doc_id", "left_semi")

    def shingled(batches):
        for batch in in_slices(batches, "text"):
            yield pa.table([batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"], length)], pa.binary())], ["doc_id", "shingles"])

    return written(mapped(texts, shingled, "doc_id long, shingles binary"), "shingle-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets have a similarity of ``percent`` / 100 or more."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, length)

    def alike(batches):
        for batch in in_slices(batches, "of_a"):
            keep = []
            for x, y in zip(batch["of_a"].to_pylist(), batch["of_b"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                small, large = sorted((x, y), key=len)
                if 100 * len(small) < percent * len(large):
                    keep.append(False)
                    continue
                at = np.searchsorted(large, small)
                both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return mapped(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b"), alike, "a long, b long")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (whether that is its own)."""
    sketched = written(sketches(docs, length), "sketches")
    same = sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_rows"))
    same = same.where("_rows > 1").drop("_rows")
    sketched = sketched.join(same, ["set_a", "set_b"], "left").withColumn("first", F.coalesce("_first", "doc_id")).drop("_first", "set_b")
    sketched = written(sketched, "first-of-equals")
    met = written(neighbours(table_rows(sketched.where("n_shingles > 0 and doc_id = first"))), "neighbours")
    near = met.where("b is not null").groupBy("a", "b").agg(F.count("*").alias("tables"))
    crowded = met.where("key is not null").select("key", F.col("a").alias("doc_id"))
    large = crowded.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > NEIGHBOURS + 1)
    crowded = written(crowded.join(large.select("key"), "key"), "crowds")
    members = crowded.select("doc_id").distinct().join(sketched.select("doc_id", "n_shingles", "set_a"), "doc_id").distinct()
    shared = written(with_shared(written(members, "members"), docs, length), "shared")
    hopeful = shared.where(100 * F.col("shared") >= percent * F.col("n_shingles"))
    crowded = written(weighed(crowded.join(hopeful, "doc_id")), "crowds")
    led = written(pivots(crowded).groupBy("doc_id", "pivot").agg(F.count("*").alias("tables")), "pivots")
    repeated = led.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"), "tables")
    pairs = near.union(repeated)
    pairs = written(within_reach(pairs.groupBy("a", "b").agg(F.sum("tables").alias("tables")), shared, percent), "candidates")

    # Each document's likeliest partner first.  What these links connect needs no further proof.
    sides = pairs.union(pairs.select("b", "a", "tables"))
    likeliest = sides.groupBy("a").agg(F.max_by("b", F.struct("tables", -F.col("b"))).alias("b"))
    likeliest = written(likeliest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "likeliest")
    links = written(confirmed(likeliest, docs, length, percent), "links")
    known = components(links)
    group = lambda name: known.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))
    rest = pairs.join(likeliest, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
    rest = written(rest.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b"), "candidates")
    edges = lambda known: known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = components(edges(known).union(confirmed(rest, docs, length, percent)))

    # What a pivot has left apart may be linked with other rows of its buckets.
    sizes = hopeful.select("doc_id", "n_shingles").toDF("pivot", "n_pivot")
    placed = led.select("doc_id", "pivot").join(hopeful, "doc_id").join(sizes, "pivot")
    placed = placed.join(found.toDF("doc_id", "component"), "doc_id", "left").join(found.toDF("pivot", "_component"), "pivot", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id")).withColumn("apart", F.col("component") != F.coalesce("_component", "pivot"))
    placed = written(placed.drop("_component"), "placed")
    mixed = placed.groupBy("pivot").agg(F.count_if("apart").alias("apart"), F.count("*").alias("rows")).where("apart > 0 and rows > 1")
    placed = placed.join(mixed.select("pivot"), "pivot", "left_semi")
    sets = full_sets(placed.select("doc_id").union(placed.select("pivot")), docs, length)
    changed = written(changes(placed, sets), "changes")
    pairs = written(within_reach(with_common_changes(changed, percent), shared, percent), "candidates")
    found = components(edges(found).union(confirmed(pairs, docs, length, percent)))

    result = sketched.join(found, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(corpus_table(spark, folder, "documents"), length=4)
