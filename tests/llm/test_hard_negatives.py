"""Hard negatives against a full comparison of made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from cartwise.llm import hard_negatives


def compared_in_full(rows, is_anchor):
    """All (anchor, positive, rank, negative, scores), from every pair of rows."""
    ids = np.array([row[0] for row in rows])
    labels = np.array([row[2] for row in rows])
    whole = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 256).astype(np.int64)
    found = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        same = [k for k in order if labels[k] == labels[a] and k != a][:5]
        for p in same:
            window = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], rank + 1, ids[k], scores[p], scores[k]) for rank, k in enumerate(window[:5])}
    return found


def test_equals_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 24))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.standard_normal((700, 24)) * 0.6) / 8
    vectors[:80] = vectors[0]  # many copies of one vector
    vectors[80:84] = 0
    # One label holds a third of the rows; label 9 has one row, so its anchor has no positives.
    labels = np.where(rng.random(700) < 0.33, 0, rng.integers(0, 4, 700))
    labels[90] = 9
    rows = [(k, v.astype(np.float32).tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1010, [float("nan")] * 24, 1), (1020, [None] * 24, 1), (1030, rows[0][1], None), (None, rows[0][1], 1),
           (1040, [], 1), (1050, [float("inf")] * 24, 1), rows[7], rows[10]]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id long, embedding array<float>, label int, block string")
    expected = compared_in_full(rows, lambda k: k % 10 == 0)
    assert len(expected) > 200
    for sizes in ({}, {"rows_per_block": 100, "anchors_per_group": 20}):
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect()
        assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_scan_drops_rows_early_and_keeps_exact_scores():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.standard_normal((500, 64)) * 40)
    vectors[:, 0] *= 20
    block = hard_negatives.Block(np.arange(500), np.zeros(500), vectors)
    anchor = vectors[3]
    seen = []

    def wanted(lower, upper):
        seen.append(len(lower))
        return hard_negatives.highest(5)(lower, upper)

    rows, scores = block.scan(anchor, np.arange(500), wanted)
    exact = vectors @ anchor
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (scores == exact[rows]).all()
    assert seen[-1] < 250
