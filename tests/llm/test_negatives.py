"""Hard negatives against a plain search in Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from opsframe.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain(rows, scale=256, every=100, positives=5, wanted=10, low=30, high=90):
    own = {}
    for id, vector, label, _ in rows:
        if id is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        key = (label, [math.floor(scale * float(np.float32(x))) for x in vector])
        own[id] = min(own.get(id, key), key)
    found = []
    for anchor in own:
        if anchor % every:
            continue
        label, vector = own[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other[1])), id, other[0]) for id, other in own.items() if id != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fits = [row for row in scored if row[2] != label and low * -score <= 100 * -row[0] <= high * -score]
            found += [(anchor, positive, rank, id, -score, -other) for rank, (other, id, _) in enumerate(fits[:wanted], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    vector = lambda size=9: [pick.uniform(-1, 1) for _ in range(size)]
    rows = [(id, vector(), pick.randrange(3), "x") for id in range(700)]
    rows += [(700 + k, rows[k % 4 * 100][1], k % 3, "copy") for k in range(60)]
    rows += [(None, vector(), 1, "x"), (800, vector(), None, "x"), (801, None, 1, "x"), (802, [0.5, None], 1, "x")]
    rows += [(803, [math.nan], 1, "x"), (804, [math.inf, 1.0], 1, "x"), (805, [], 1, "x"), (806, vector(4), 2, "short"), (900, vector(12), 0, "long")]
    return rows + rows[:5] + [(100, vector(), 2, "another row of an id")]


def test_equals_a_plain_search(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "QUERIES", 3)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(row) for row in negatives.hard_negatives(frame).collect()]
    assert sorted(found) == plain(rows) and len(found) > 200


def test_other_limits_and_an_empty_table(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(frame, scale=1000, anchor_every=250, positives=2, negatives=3, from_percent=10, to_percent=55)
    assert sorted(map(tuple, found.collect())) == plain(rows, 1000, 250, 2, 3, 10, 55)
    assert negatives.hard_negatives(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 100, 2**20, 2**27])
def test_scores_are_exact_at_every_size(size):
    pick = np.random.default_rng(4)
    left, right = pick.integers(-size, size, (7, 150), endpoint=True), pick.integers(-size, size, (11, 150), endpoint=True)
    expected = [[sum(a * b for a, b in zip(x, y)) for y in right.tolist()] for x in left.tolist()]
    assert negatives.exact_scores(left, right).tolist() == expected


def test_scores_beyond_63_bits_are_refused():
    with pytest.raises(OverflowError):
        negatives.exact_scores(np.full((1, 8), 1 << 31), np.full((1, 8), 1 << 31))
