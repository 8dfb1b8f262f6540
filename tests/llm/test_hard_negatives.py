"""Hard negatives against a brute-force version, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantwatch.llm import hard_negatives, top_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def _expected(rows):
    known = {i: (np.floor(np.array(v) * 256).astype(object), label) for i, v, label, _ in rows
             if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor in [i for i in known if i % 10 == 0]:
        vector, label = known[anchor]
        scored = sorted((-int(vector @ v), i, other) for i, (v, other) in known.items() if i != anchor and len(v) == len(vector))
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scored if other != label and -50 * score <= -100 * s <= -95 * score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting[:3], 1)}
    return found


@pytest.mark.parametrize("vectors, anchors", [(8192, 1024), (40, 7)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, vectors, anchors):
    monkeypatch.setattr(hard_negatives, "VECTORS", vectors)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + random.normal(size=6) * 0.6).round(1).tolist(), int(random.integers(3)) if i % 3 else 0, "taken")
            for i in range(300)]
    rows += [(i, rows[i % 7][1], i % 3, "tie") for i in range(300, 330)]
    rows += [(400, None, 1, ""), (410, [], 1, ""), (420, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, ""), (430, [float("nan")] * 6, 1, ""),
             (440, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, ""), (450, [0.0] * 6, 1, ""), (460, [1.0, 2.0], 1, "short"),
             (461, [1.0, 1.9], 1, ""), (462, [1.0, 1.2], 2, ""), (470, [1e8, 1.0, 0.0, 0.0, 0.0, 0.0], 2, "large")]
    frame = spark.createDataFrame([*rows, rows[10], rows[11]], SCHEMA)
    assert set(map(tuple, hard_negatives.mine(frame, F.col("id") % 10 == 0).collect())) == _expected(rows)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_copied_blocks_are_not_broadcast(spark, capsys):
    rows = [(i, [float(i % 5), float(i % 3), 1.0], i % 2, "") for i in range(40)]
    hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [size" in plan and "BroadcastHashJoin [size" not in plan


def test_bounds_hold_for_every_score(spark):
    random = np.random.default_rng(4)
    block = hard_negatives.Block.__new__(hard_negatives.Block)
    block.whole = np.vstack([random.integers(-300, 300, (60, 8)), np.zeros((1, 8), int), np.full((2, 8), 7)])
    block.ids = np.arange(63)
    block.norms = np.sqrt((block.whole ** 2.0).sum(1))
    own = block.whole[:4] / block.norms[:4, None]
    with np.errstate(invalid="ignore"):
        block.angles = np.nan_to_num(np.arccos(np.clip(block.whole @ own.T / block.norms[:, None], -1, 1)), nan=np.pi / 2)
    low, high = hard_negatives.score_bounds(block, block)
    scores = block.whole @ block.whole.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < block.norms[:, None] * block.norms * 0.9).any()


def test_nearest_vectors_with_large_components_and_repeated_rows(spark):
    rows = [(i, [float(i % 5), float(i), 1.0], 0, "") for i in range(40)] + [(40, [1e8, -3.0, 2.0], 0, "")]
    frame = spark.createDataFrame([*rows, rows[10], rows[8], rows[20]], SCHEMA)
    whole = {i: np.floor(np.array(v) * 256).astype(object) for i, v, _, _ in rows}
    wanted = set()
    for query in range(0, 41, 10):
        scored = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    assert set(map(tuple, top_vectors.nearest(frame, F.col("id") % 10 == 0).collect())) == wanted
