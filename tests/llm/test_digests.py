"""Digests and places that the corpus queries report, against plain models over whole tables."""

import collections
import hashlib
import re
import zlib

import pytest
from test_corpus import DOCUMENTS, made_up_documents

from clickpulse.llm import packing, pii, repeats, sharding, warc

BLANKS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module", params=["made up", "odd"])
def folder(request, spark, odd_dir, tmp_path_factory):
    """A folder with documents: made-up ones with a clashing extra column, or given ones."""
    if request.param == "odd":
        return odd_dir
    path = str(tmp_path_factory.mktemp("documents"))
    # Made-up personal data; the card number only passes the check digit.
    data = ["a.b@c.de, x@y, @z.com b@c..d q@w.e_f", "1.2.3.4.5 and 1.2.3.256 or 001.2.3.4", "4111-1111 1111 1111 or 4111 1111 1111 1112 12", "+1 (555) 555-0100. +12 3"]
    rows = made_up_documents(8) + [(500 + k, f"{text} é {text}\n", "en", "s", 1) for k, text in enumerate(data)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' as first", "1 as id", "2 as kind", "3 as component")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def usual_spans(text):
    """Spans of the usual form of each kind."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_personal_data_digests(spark, folder, texts):
    rows = pii.personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = usual_spans(texts[row["doc_id"]])
        counts = collections.Counter(kind for kind, *_ in spans)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert tuple(row)[1:5] == tuple(counts[kind] for kind in ("email", "ip", "card", "phone"))
        assert row["base_sha256"] == sha256(",".join(listed))
        assert set(listed) <= set(row["spans"].split(","))


def test_digests_without_repeated_passages(spark, folder, texts):
    whole = {i: BLANKS.findall(text) for i, text in texts.items()}
    first = {}
    for i in sorted(whole):
        for k in range(len(whole[i]) - 49):
            first.setdefault(tuple(whole[i][k : k + 50]), i)
    found = {tuple(r) for r in repeats.documents_without_repeats(spark, folder).collect()}
    expected = set()
    for i, words in whole.items():
        gone = {k + n for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for n in range(50)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        expected.add((i, len(words), len(gone), sha256(kept)))
    assert found == expected


def test_shards_of_equal_bytes(spark, folder, texts):
    rows = sharding.sharded_documents(spark, folder).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)} and len(rows) == len(texts)
    shards, sizes = collections.defaultdict(list), collections.Counter()
    for row in rows:
        shards[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert set(shards) <= set(range(8)) and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    # Equal texts stay together, so the largest group may alone exceed an eighth.
    groups = collections.Counter()
    for text in texts.values():
        groups[text] += len(text.encode()) + 1
    assert max(sizes.values()) <= max(max(groups.values()), 1.01 * sum(sizes.values()) / 8)


def test_packed_pieces_follow_each_other(spark, folder, texts):
    pieces = collections.defaultdict(list)
    for row in packing.packed_documents(spark, folder).collect():
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    assert set(pieces) == set(texts)
    for own in pieces.values():
        own.sort()
        assert [piece for piece, *_ in own] == list(range(len(own)))
        assert all(start == 2048 * piece and (length == 2048 or piece == len(own) - 1) for piece, start, length in own)


def test_archived_pages_and_their_revisits(spark, odd_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = set()
    for i, payload in pages.items():
        again = len(payload) >= 100 and first[payload] != i
        expected.add((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None))
    assert {tuple(r) for r in warc.archived_pages(spark, odd_dir).collect()} == expected
