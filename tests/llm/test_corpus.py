"""Corpus operators against plain models on small made-up rows, odd ones included."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import decontaminate, language, neardup, packing, pii, repeats, scoring, sharding, topk, warc
from clickpulse.llm.components import components
from clickpulse.llm.tables import maybe_among

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(seed=1, count=60):
    """Texts of invented words: plain ones, copies, near copies, shared passages, and null, empty and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = text(70)
    texts = [text(rng.randint(1, 200)) for _ in range(count)]
    texts += [texts[3], texts[3], texts[5].upper(), f"{text(40)}\n{shared} {text(30)}", f"{shared}\t{text(9)}", shared]
    base = text(150).split()
    for k in range(5):
        changed = list(base)
        changed[20 * k] = "changed"
        texts.append(" ".join(changed))
    texts += [None, None, "", " \n\t ", "one", "?!", "été naïve   Straße <|endoftext|> it's", "x" * 5000, text(6000)]
    return [(k, t, "en" if k % 3 else "de", None, None if t is None else len(t)) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCUMENTS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_pieces_are_the_tokenizers_ids_and_fill_sequences_without_gaps(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    found = packing.pack_documents(docs).toPandas()
    for row in made_up_documents():
        own = found[found.doc_id == row[0]].sort_values("piece")
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert (own.length[:-1] == 2048).all() and own.length.max() <= 2048
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 2048
    assert found.sequence_id.nunique() <= found.length.sum() / 2048 + 2
    assert packing.pack_documents(none).count() == 0


def test_a_full_set_of_open_sequences_closes_the_fullest():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 5, 4, 5)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 5)]


def test_equal_texts_share_one_of_nearly_equal_shards(docs, none):
    found = sharding.shard_documents(docs).toPandas().merge(docs.toPandas(), on="doc_id")
    assert (found["size"] == found.text.map(lambda t: len((t or "").encode()) + 1)).all()
    assert found.groupby(found.text.fillna("")).shard.nunique().max() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(none).count() == 0


def test_differencing_in_levels_balances(spark):
    groups = spark.range(500).select(F.col("id").cast("string").alias("unit"), (F.col("id") * 7919 % 997 + 1).alias("size"))
    dealt = sharding.balanced_groups(groups, 4, block=60).join(groups, "unit").groupBy("shard").agg(F.sum("size").alias("size"))
    sums = [row["size"] for row in dealt.collect()]
    assert len(sums) == 4 and max(sums) - min(sums) <= 20


def test_archived_records_are_found_by_url(spark, scratch):
    # Made-up pages: copies of a long payload, short ones, missing and malformed URLs.
    page = "<p>made up</p>" * 20
    rows = [(3, "http://www.example.com/a?b=1", page), (1, "http://example.org", page), (2, None, page), (4, "http://www.example.com/a?b=1", "short"), (5, "http://[bad", "short"), (6, "", None), (7, "https://m.example.com:81/ é", "é" * 60)]
    records = spark.createDataFrame([(i, u, None if t is None else bytearray(t.encode())) for i, u, t in rows], "record_id long, url string, payload binary")
    captures = warc.write_archive(warc.with_revisits(records), scratch)
    index = warc.build_index(captures, scratch)
    found = {int(r["record_id"]): r for r in warc.fetch(warc.locate(index, scratch, records), scratch).collect()}
    for i, _, text in rows:
        payload = (text or "").encode()
        assert found[i]["payload_digest"] == hashlib.sha256(payload).hexdigest() and found[i]["payload_bytes"] == len(payload)
        assert found[i]["refers_to"] == ("1" if i in (2, 3) else None)
        assert found[i]["payload"] == (None if i in (2, 3) else payload)
    same_url = spark.createDataFrame([("http://www.example.com/a?b=1", None), ("http://example.com/none", None)], "url string, record_id string")
    assert {r["record_id"] for r in warc.locate(index, scratch, same_url).collect()} == {"3", "4"}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(0, 0.3, 16).tolist() for _ in range(120)]
    vectors += [vectors[0]] * 9 + [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [0.0] * 16]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = topk.nearest(rows, F.col("vec_id") % 10 == 0).collect()
    whole = {k: np.floor(256 * np.array(v, float)).astype(int) for k, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()}
    whole = {k: x if len(x) else np.zeros(16, int) for k, x in whole.items()}
    expected = set()
    for k in (k for k in whole if k % 10 == 0):
        best = sorted((-int(whole[k] @ x), j) for j, x in whole.items() if j != k)[:5]
        expected |= {(k, n + 1, j, -score) for n, (score, j) in enumerate(best)}
    assert {tuple(row) for row in found} == expected


def test_components_that_cannot_be_summed_exactly_stop_the_search(spark):
    rows = spark.createDataFrame([(0, [1e7, 1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="smaller scale"):
        topk.nearest(rows, F.col("vec_id") == 0).collect()


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    class Watched:
        def __init__(self, own):
            self.own, self.sizes = own, []

        def encode_batch_fast(self, words, **options):
            self.sizes.append(len(words))
            return self.own.encode_batch_fast(words, **options)

    texts = [(text or "").encode() for _, text, *_ in made_up_documents()]
    whole = packing.WordIds(packing.default_tokenizer()).encode(texts)
    monkeypatch.setattr(packing, "WORDS_AT_ONCE", 7)
    known = packing.WordIds(packing.default_tokenizer())
    known.tokenizer = Watched(known.tokenizer)
    assert all((a == b).all() for a, b in zip(whole, known.encode(texts)))
    assert len(known.tokenizer.sizes) > 10 and max(known.tokenizer.sizes) == 7


def test_near_duplicates_equal_brute_force(docs, none):
    sets = {}
    for i, text, *_ in made_up_documents():
        own = (text or "").encode().lower().split()
        sets[i] = set(zip(*(own[k:] for k in range(5)))) if len(own) >= 5 else {tuple(own)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: r for r in neardup.near_duplicates(docs).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert neardup.near_duplicates(none).count() == 0


def test_copies_that_only_their_original_links_are_one_component(spark):
    # Made-up texts: two originals, and copies with four words changed that are less alike than the limit.
    rng = random.Random(5)
    rows = []
    for first in (0, 1000):
        original = [f"w{rng.randrange(10**6)}" for _ in range(203)]
        rows.append((first + 500, " ".join(original), None, None, None))
        for k in range(300):
            changed = list(original)
            for at in rng.sample(range(5, 198), 4):
                changed[at] = f"c{rng.randrange(10**6)}"
            rows.append((first + k, " ".join(changed), None, None, None))
    found = neardup.near_duplicates(spark.createDataFrame(rows, DOCUMENTS), length=4).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, i // 1000 * 1000) for i, *_ in rows}


def test_changes_against_a_pivot_lead_to_every_link_and_few_other_pairs(spark):
    # Made-up texts: copies of an absent original that are too unlike each other, some with altered copies of their own.
    rng = random.Random(6)
    original = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = []
    for k in range(160):
        changed = list(original if k < 100 else texts[rng.randrange(100)])
        for at in rng.sample(range(180), 6 if k < 100 else rng.randrange(1, 6)):
            changed[at : at + 1] = rng.choice([[], [f"c{rng.randrange(10**6)}"], [changed[at], "more"]])
        texts.append(changed)
    sets = [set(zip(*(text[k:] for k in range(4)))) for text in texts]
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    links = {(a, b) for a in range(1, 160) for b in range(a + 1, 160) if alike(a, b) and not (alike(0, a) and alike(0, b))}
    docs = spark.createDataFrame([(k, " ".join(text), None, None, None) for k, text in enumerate(texts)], DOCUMENTS)
    placed = [(k, 0, len(sets[k]), len(sets[0]), 0 if alike(0, k) else k, not alike(0, k)) for k in range(1, 160)]
    placed = spark.createDataFrame(placed, "doc_id long, pivot long, n_shingles long, n_pivot long, component long, apart boolean")
    changed = neardup.changes(placed, neardup.full_sets(docs.select("doc_id"), docs, 4))
    found = {tuple(row) for row in neardup.with_common_changes(changed, 80).collect()}
    assert len(links) > 20 and links <= found
    assert len(found) < 160 * 159 / 2 / 10


def test_changes_lead_only_to_sets_that_can_be_similar(spark):
    # Made-up rows: both differ from the pivot in the same ten shingles, but the second shares few shingles with anyone.
    rows = [(k, 0, 40, 40, shared, k, True, 10, change) for k, shared in ((1, 40), (2, 30), (3, 40)) for change in range(10)]
    changed = spark.createDataFrame(rows, "doc_id long, pivot long, n_shingles long, n_pivot long, shared long, component long, apart boolean, n_changes long, change long")
    assert [tuple(row) for row in neardup.with_common_changes(changed, 80).collect()] == [(1, 3)]


def test_one_pass_finds_neighbours_and_the_rows_of_large_buckets(spark):
    rows = [(7, k, k, 9) for k in range(50)] + [(key, 0, 100 + key, 9) for key in range(100, 200)]
    found = neardup.neighbours(spark.createDataFrame(rows, "key long, near int, doc_id long, n_shingles long")).collect()
    assert {(r["a"], r["b"]) for r in found if r["key"] is None} == {(k, k + gap) for k in range(50) for gap in (1, 2) if k + gap < 50}
    assert sorted(r["a"] for r in found if r["key"] == 7) == list(range(50))
    assert sum(r["key"] is not None for r in found) < 100


def test_documents_are_left_out_before_they_are_dealt(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"))
    found = {r["doc_id"] for r in maybe_among(docs, docs.where("doc_id % 10 = 0").select("doc_id")).collect()}
    assert found >= set(range(0, 5000, 10)) and len(found) < 600


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 50)]
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(16)).collect()
    assert {tuple(row) for row in found} == {(k, 100) for k in range(101, 161)} | {(k, 1) for k in range(2, 50)}


def test_benchmark_items_are_found_whole_and_not_by_single_words(spark, none):
    rows = made_up_documents(3)
    item = " ".join(rows[0][1].split()[:1] + rows[-1][1].split()[100:140])
    leaked = [(900, f"{rows[7][1]} {item.upper()}\n{rows[8][1]}", None, None, 0), (901, " ".join(sorted(item.split())), None, None, 0)]
    items = spark.createDataFrame([(1, item, "absent answer"), (2, item, item.split()[5]), (3, None, None), (4, " ", None)], "item_id long, text string, answer string")
    docs = spark.createDataFrame(rows[:40] + leaked, DOCUMENTS)
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, items).collect()] == [(900, 2)]
    assert decontaminate.leaks(none, items).count() == 0
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("length", [5, 200, 256, 257, 500, 1000, 2000])
def test_long_items_are_found_whole_and_by_more_than_half(spark, length):
    rng = random.Random(length)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    item, around = text(length), text(300)
    items = spark.createDataFrame([(7, " ".join(item), " ".join(item[-2:])), (8, "w1", None)], "item_id long, text string, answer string")
    docs = [around + item + around, around + item[: length // 3] + around, item[length // 4 :], text(2 * length)]
    found = decontaminate.leaks(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], "doc_id long, text string"), items).collect()
    # Of a short item less than its whole may hold none of its runs.
    assert {(r["doc_id"], r["item_id"]) for r in found} == ({(0, 7), (2, 7)} if length > 5 else {(0, 7)})
    assert all(r["overlap"] == 1 for r in found if r["doc_id"] == 0)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model)
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    assert found.where("lang_rejected").count() == 0
    odd = ["", "123 !?", "это совсем другой язык, которого модель не знает", "x"]
    names, score, rejected = model.predict(odd)
    assert names[:2] == ["und", "und"] and rejected[:3].tolist() == [True] * 3 and (score >= 0).all() and (score <= 1).all()


def test_no_labelled_text(none, docs):
    model = language.fit(none)
    assert {r["lang_pred"] for r in language.identify(docs, model).select("lang_pred").collect()} == {"und"}
    assert language.accepted(docs, model).count() == docs.count()


def test_scores_are_probabilities_of_the_whole_text(docs, none):
    train = F.col("doc_id") % 4 != 1
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, train).collect()}
    counts, tokens = {}, {}
    for i, text, *_ in made_up_documents():
        tokens[i] = (text or "").encode().lower().split() + [None]
        for token in tokens[i] if i % 4 != 1 else []:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert scoring.score_texts(none, train).count() == 0


class PlainContextTree:
    """Context-tree weighting by its definition, one binary decision after another."""

    def __init__(self, texts):
        self.counts = {}
        for text in texts:
            for context, node, bit in self.decisions(text):
                for d in range(scoring.DEPTH + 1):
                    self.counts.setdefault((context[len(context) - d :], node), [0, 0])[bit] += 1
        self.below = {}
        for context, node in self.counts:
            if context:
                self.below.setdefault((context[1:], node), []).append((context, node))

    @staticmethod
    def decisions(text):
        text = b"\n" * scoring.DEPTH + text
        for at in range(scoring.DEPTH, len(text)):
            bits = f"{text[at]:08b}"
            for k in range(8):
                yield text[at - scoring.DEPTH : at], bits[:k], int(bits[k])

    def weighed(self, state):
        """Probability of the training decisions by the state's own estimate, and by the longer contexts."""
        zeros, ones = self.counts[state]
        own = math.prod((k + 0.5) for k in range(zeros)) * math.prod((k + 0.5) for k in range(ones)) / math.factorial(zeros + ones)
        if len(state[0]) == scoring.DEPTH:
            return own, own
        return own, math.prod(sum(self.weighed(s)) / 2 for s in self.below[state])

    def one(self, context, node, depth=0):
        state = (context[len(context) - depth :], node)
        zeros, ones = self.counts[state]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if depth == scoring.DEPTH or (context[len(context) - depth - 1 :], node) not in self.counts:
            return estimate
        own, longer = self.weighed(state)
        return (own * estimate + longer * self.one(context, node, depth + 1)) / (own + longer)

    def log10(self, text):
        total = 0
        for context, node, bit in self.decisions(text):
            p = self.one(context, node) if (b"", node) in self.counts else 0.5
            total += math.log10(p if bit else 1 - p)
        return total


def test_scores_equal_a_plain_context_tree(spark):
    texts = ["the other then", "then the other", "The  cat\nthen", "other zebra", "Straße 7", "", None, "then other the", "the other then"]
    rows = spark.createDataFrame([(k, text, 5) for k, text in enumerate(texts)], "doc_id long, text string, block long")
    found = {r["doc_id"]: r["score"] for r in scoring.score_texts(rows.repartition(3), F.col("doc_id") < 4).collect()}
    model = PlainContextTree([scoring.plain(text.encode()) for text in texts[:4]])
    for k, text in enumerate(texts):
        assert found[k] == pytest.approx(model.log10(scoring.plain(text and text.encode())), rel=1e-5)
    assert found[0] == found[8] and found[7] != pytest.approx(found[0], abs=0.01)


def test_scores_of_texts_longer_than_a_piece(spark, monkeypatch):
    text = scoring.plain(" ".join(f"w{k % 97}" for k in range(3000)).encode())
    whole = np.concatenate([found for found, _, _ in scoring.runs([text, b"a\n"])])
    monkeypatch.setattr(scoring, "PIECE", 1000)
    pieces = list(scoring.runs([text, b"a\n"]))
    assert len(pieces) > 5 and (np.concatenate([found for found, _, _ in pieces]) == whole).all()
    assert {int(k) for _, _, of in pieces for k in of} == {0, 1}


def test_repeated_passages_equal_brute_force(docs, none):
    texts = {i: (text or "").encode().split() for i, text, *_ in made_up_documents()}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][k : k + 50]), i)
    whole, removed = repeats.repeated_passages(docs)
    found = {r["doc_id"]: r for r in removed.collect()}
    copies = {r["doc_id"] for r in whole.where("first < doc_id").collect()}
    for i, own in texts.items():
        gone = set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        if i in copies:
            assert len(gone) == (len(own) if len(own) >= 50 else 0)
        else:
            assert {k for s in (found[i]["spans"] if i in found else []) for k in range(s["start"], s["end"])} == gone
    assert [part.count() for part in repeats.repeated_passages(none)] == [0, 0]


def test_personal_data_by_pattern_and_model(spark, none):
    # Made-up personal data; the card numbers only pass the check digit.
    text = "é a.b@mail.example.com, 10.0.0.1 or 300.1.1.1; +1 (555) 555-0100 or 4111 1111 1111 1111 or 4111111111111112 v2.0"
    spans = {(kind, text[a:b]) for kind, a, b in pii.pattern_spans(text)}
    assert spans == {("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111")}
    assert pii.pattern_spans("@ @@ a@b a@b.c") == [("email", 9, 14)]
    assert pii.pattern_spans("0" * 5000 + ".1.1.1 and 256.0.0.0") == [("ip", 0, 5006)]
    rows = [(k, f"word {text} in {1900 + k} word", None, None, None) for k in range(30)] + [(98, None, None, None, None), (99, "9" * 50_000, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs, pii.fit(docs)).collect()}
    assert clean[98] is None and "@" not in clean[0] and "<email>" in clean[0] and "in 1900 word" in clean[0]
    assert pii.redact(none, pii.fit(none)).count() == 0


def test_every_address_of_a_list_is_looked_at():
    # Made-up addresses.
    text = "ann @ mail.example, bob @ mail.example, cy@mail.example, dee @ mail.example or me @ eve @ mail.example @"
    found = [text[groups[0][0] : groups[-1][1]] for groups in pii.runs(text)]
    assert found == ["ann @ mail.example", "bob @ mail.example", "cy@mail.example", "dee @ mail.example", "me @ eve", "eve @ mail.example"]


def test_spans_anywhere_in_a_very_long_run_are_found():
    model = pii.SpanModel()
    model.weights[1:, 0] = -1
    model.weights[3, 11] = 10  # cards by their check digit
    for before in range(395, 402):
        # A made-up card number that only passes the check digit.
        text = "7 " * before + "4111 1111 1111 1111" + " 7" * 20
        (groups,) = pii.runs(text)
        assert model.best(text, groups) == [("card", 2 * before, 2 * before + 19)]


def test_checksums_of_pieces(docs):
    found = packing.token_pieces(docs, packing.default_tokenizer()).select("ids", F.crc32("ids").alias("crc")).collect()
    assert all(zlib.crc32(row["ids"]) == row["crc"] for row in found)


def test_passages_are_located_by_the_automaton_alone(spark, monkeypatch):
    shared = " ".join(f"s{k}" for k in range(60))
    rows = [(1, f"a b {shared} c"), (2, f"{shared} d"), (3, " ".join(f"t{k}" for k in range(80)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = repeats.repeated_passages(docs)[1].collect()
    assert [(r["doc_id"], r["n_removed"]) for r in removed] == [(2, 60)]
    monkeypatch.setattr(repeats, "_located", lambda text, automaton: np.zeros(0, np.int64))
    assert repeats.repeated_passages(docs)[1].count() == 0
