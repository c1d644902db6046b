"""The corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_tables(spark, folder, labelled=True):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("aeilnorstu", k=rng.randint(2, 8))) for _ in range(600)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean = {k: text(rng.randint(60, 200)) for k in range(1, 60)}
    item = text(40)
    changed = clean[5].split()
    changed[30] = "changed"
    others = {100: clean[4], 101: " ".join(changed), 102: f"{text(50)} {item} {text(50)}", 103: None, 104: "", 105: "12 34"}
    rows = [(k, t, "xx" if labelled and t else None, None, len(t or "")) for k, t in {**clean, **others}.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return set(clean)


@pytest.mark.parametrize("labelled", [True, False])
def test_copies_and_leaks_go_and_clean_documents_stay(spark, scratch, labelled):
    clean = made_up_tables(spark, scratch, labelled)
    kept = {row["doc_id"] for row in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    # Without labels no language is known, and texts without letters stay.
    assert clean <= kept and kept - clean <= (set() if labelled else {103, 104, 105})


def test_every_stage_returns_documents_but_the_last(spark, scratch):
    made_up_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        found = stage(spark, docs, scratch)
        assert found.count() == 0
        if number < len(corpus_pipeline.STAGES):
            assert found.schema.simpleString() == docs.schema.simpleString()
