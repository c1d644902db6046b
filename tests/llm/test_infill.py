"""Fill-in-the-middle texts against a plain model on made-up documents."""

import hashlib
import random

from pyspark.sql import functions as F

from clickpulse.llm import infill

DOCUMENTS = "doc_id long, text string"


def made_up_rows():
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab <>PSM$\\\n\ré漢😀 ", k=rng.choice([1, 2, 9, 60, 1000, 2003]))) for _ in range(250)]
    texts += [None, "", "x", "has <P> in it", "<S", "<M>", "\r\n" * 700, "a\n" * 40000, "$1 \\1 {3}"]
    return list(enumerate(texts))


def plain_model(doc_id, text):
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    start, end = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h4 % 100 < 20:
        return n, "spm", start, end - start, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_a_plain_model_and_are_restored(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("n", F.lit("x")).withColumn("h1", F.lit(0))
    found = infill.fill_in_middle(docs).withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    assert {r["doc_id"]: (r["n"], r["form"], r["prefix_units"], r["middle_units"], r["output"]) for r in found} == {i: plain_model(i, t) for i, t in rows}
    assert {r["doc_id"]: r["restored"] for r in found} == {i: t or "" for i, t in rows}
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_query_returns_digests(spark, scratch):
    rows = made_up_rows()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(i, *plain_model(i, t)[:4], digest(plain_model(i, t)[4]), digest(t or "")) for i, t in rows}
    assert {tuple(r) for r in infill.infilled_documents(spark, scratch).collect()} == expected


def test_units_can_be_words(spark):
    rows = [(k, "some words of a text " * k) for k in range(1, 40)]
    found = infill.fill_in_middle(spark.createDataFrame(rows, DOCUMENTS), unit=r"(?:\S++\s*+)").collect()
    for row in found:
        assert row["n"] == 5 * row["doc_id"]
        if row["form"] == "psm":
            prefix, rest = row["output"][3:].split("<S>")
            assert len(prefix.split()) == row["prefix_units"] and len(rest.split("<M>")[1].split()) == row["middle_units"]


def test_rows_without_an_id_and_no_rows(spark):
    found = infill.fill_in_middle(spark.createDataFrame([(None, "some text"), (None, "some text")], DOCUMENTS)).collect()
    assert found[0] == found[1] and found[0]["n"] == 9
    assert infill.fill_in_middle(spark.createDataFrame([], DOCUMENTS)).count() == 0
