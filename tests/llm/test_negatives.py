"""Hard negatives against a plain model on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import negatives

VECTORS = "vec_id long, embedding array<double>, label int"


def made_up_rows(seed=1, count=700):
    """Clustered vectors with many ties, and null, short, empty and non-finite ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (12, 16))
    rows = [(k, (centres[k % 12] + rng.normal(0, 0.2, 16)).tolist(), int(rng.integers(0, 3))) for k in range(count)]
    rows += [(count + k, rows[20][1], k % 3) for k in range(60)]
    odd = [None, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [0.0] * 16, [], rows[0][1][:7]]
    rows += [(1000 + 20 * k, vector, 1) for k, vector in enumerate(odd)] + [(1200, rows[3][1], None), (None, rows[4][1], 1)]
    return rows


def plain_model(rows, every, positives=5, wanted=10):
    whole = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and None not in vector and np.isfinite(vector).all():
            whole[i] = (np.floor(256 * np.array([*vector, *[0.0] * (16 - len(vector))])).astype(int), label)
    found = set()
    for a in (i for i in whole if i % every == 0):
        scored = sorted((-int(whole[a][0] @ x), i) for i, (x, _) in whole.items() if i != a)
        for best, positive in [(s, i) for s, i in scored if whole[i][1] == whole[a][1]][:positives]:
            others = [(s, i) for s, i in scored if whole[i][1] != whole[a][1] and 30 * -best <= 100 * -s <= 90 * -best]
            found |= {(a, positive, n + 1, i, -best, -s) for n, (s, i) in enumerate(others[:wanted])}
    return found


@pytest.mark.parametrize("block_rows", [65536, 100])
def test_negatives_equal_a_plain_model(spark, block_rows):
    rows = made_up_rows()
    vectors = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit(1)).withColumn("block", F.lit("x"))
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
    expected = plain_model(rows, 20)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_repeated_ids_large_components_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [1.0, 0.1], 0), (2, [0.5, 0.0], 1), (2, [0.5, 0.0], 1)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    large = spark.createDataFrame([(0, [1e5, 0.0], 0), (1, [1e5, 1.0], 0), (2, [5e4, 3.0], 1)], VECTORS)
    assert [tuple(r)[3:] for r in negatives.hard_negatives(large, F.col("vec_id") == 0).collect()] == [(2, 25600000**2, 25600000 * 12800000)]
    with pytest.raises(Exception, match="smaller scale"):
        negatives.hard_negatives(spark.createDataFrame([(0, [1e9], 0), (1, [1e9], 0)], VECTORS), F.col("vec_id") == 0).collect()
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


def test_bounds_hold_for_every_row_of_a_window(spark):
    rows = spark.createDataFrame([(i, [int(256 * c) for c in v]) for i, v, _ in made_up_rows()[:700]], "id long, x array<long>")
    table = negatives._indexed(rows.select("id", F.lit(0).cast("long").alias("label"), "x")).toArrow()
    block = negatives.Block(table)
    vectors, norms = negatives._matrix(table["x"])[:50], table["norm"].to_numpy()[:50]
    low, high = block.score_bounds(negatives._matrix(table["angles"], float)[:50], norms)
    scores = vectors @ block.vectors.T
    window = np.arange(700) // negatives.WINDOW
    assert (low[:, window] <= scores).all() and (scores <= high[:, window]).all()
    assert (high < scores.max() / 2).any()
