"""Repeated lines against a plain model on made-up documents."""

import hashlib
import random

from pyspark.sql import functions as F

from clickpulse.llm import lines

BLANK = " \t\n\x0b\x0c\r"
DOCUMENTS = "doc_id long, text string"


def made_up_rows(seed=3, count=90):
    """Texts of short and long lines that occur in one, two or many documents, in other cases and with blanks around."""
    rng = random.Random(seed)
    common = [f"Line number {k} that some texts share é" for k in range(12)] + ["exactly twenty chars", "only nineteen chars"]
    rows = []
    for k in range(count):
        own = [rng.choice(common) for _ in range(rng.randint(0, 6))] + [f"text {k} has a line of its own here {n}" for n in range(2)]
        own = [rng.choice(["", " ", "\t "]) + (line.upper() if rng.random() < 0.2 and "é" not in line else line) + rng.choice(["", "\r", "  "]) for line in own]
        rng.shuffle(own)
        rows.append((k * 3, "\n".join(own)))
    twice = "this line is in two documents only"
    rows += [(1000, twice), (1001, f"{twice}\n{twice}"), (1002, None), (1003, ""), (1004, "\n\n"), (1005, common[0]), (1006, "É" * 30 + "\n" + "é" * 30)]
    return rows + [(1007 + k, f"a line with a no-break space\xa0\nÀ LINE OF SOME LENGTH\n{'x ' * 30000}") for k in range(3)]


def plain_model(rows):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANK).translate(fold)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    found = {}
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        found[doc_id] = (len(own), len(own) - len(kept), "\n".join(kept))
    return found


def test_repeated_lines_equal_a_plain_model(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5).withColumn("lines", F.lit(1)).withColumn("keeper", F.lit(2))
    found = lines.without_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found} == plain_model(rows)


def test_frequent_and_rare_lines_take_different_ways_to_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST_FREQUENT", 10)
    rows = made_up_rows(4)
    found = lines.without_repeated_lines(spark.createDataFrame(rows, DOCUMENTS), batches=3).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found} == plain_model(rows)


def test_query_returns_digests_of_what_is_left(spark, scratch):
    rows = made_up_rows(5)
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    found = lines.documents_without_repeated_lines(spark, scratch).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in found} == {(i, n, gone, digest(text)) for i, (n, gone, text) in plain_model(rows).items()}


def test_documents_without_an_id_repeated_rows_and_no_rows(spark):
    line = "one line that all of these hold"
    rows = [(None, line), (None, line), (1, line), (1, line), (2, line), (2, f"{line}\nmore")]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, DOCUMENTS))
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in found.collect())
    assert kept == [(0, ""), (0, ""), (1, ""), (1, ""), (2, line), (2, f"{line}\nmore")]
    assert lines.without_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_runs_hold_every_key_once_and_merge_by_level(spark):
    runs = lines.SortedRuns(spark, ["h1"], runs_per_level=2)
    for first in (0, 5, 3, 20, 0):
        runs.add(spark.range(first, first + 10).select(F.col("id").alias("h1"), F.lit(first).alias("batch")))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    found = {r["h1"]: r["batch"] for r in runs.merged("test-runs").collect()}
    assert found == {**{k: 20 for k in range(20, 30)}, **{k: 5 for k in range(10, 15)}, **{k: 0 for k in range(10)}}
