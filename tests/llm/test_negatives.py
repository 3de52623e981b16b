import math
import random

import numpy as np
import pytest

from tidepool.llm import negatives

VECTOR = "vec_id long, embedding array<float>, label int, score string, v int"


def brute_force(rows, every):
    sound = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (v, label) in sound.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (w, other) in sound.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [(-s, i) for s, i, same in scores if not same and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, n, i, -p, s) for n, (s, i) in enumerate(inside[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 32768])
@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_negatives_equal_comparing_everything(table, monkeypatch, block, spread):
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", block * 4)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, spread) for x in centres[i % 4]], rng.randrange(4)) for i in range(700)]
    rows += [(i, [1.0, 0.5], 1) for i in range(700, 760)]
    rows += [(800, None, 1), (810, [1.0] * 6, None), (820, [1.0, None], 2), (830, [math.nan] * 6, 1), (840, [math.inf], 1),
             (None, [1.0] * 6, 1), (850, [], 3), rows[0]]
    df = table([(*r, "x", 1) for r in rows], VECTOR)
    got = negatives.mine(df, df["vec_id"] % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10)


def test_components_beyond_exact_doubles_and_no_rows(table):
    rows = [(i, [3e5 * (i + 1), 1.0 - i, 2e5], i % 2) for i in range(12)]
    df = table([(*r, "", 0) for r in rows], VECTOR)
    assert sorted(map(tuple, negatives.mine(df, df["vec_id"] < 3).collect())) == [r for r in brute_force(rows, 1) if r[0] < 3]
    empty = df.where("false")
    assert negatives.mine(empty, empty["vec_id"] == 0).collect() == []


def test_near_anchors_leave_most_candidates_alone():
    rng = np.random.default_rng(1)
    centre = rng.integers(-50, 50, 64)
    anchors = centre + rng.integers(-1, 2, (60, 64))
    candidates = rng.integers(-50, 50, (2000, 64))
    tree = negatives.spanning_tree(anchors.astype(float))
    window = [np.array([[-np.inf, np.inf]])] * 60
    scored = sum(len(found) for _, found, _ in negatives.rescored(
        anchors, candidates, tree, lambda at: np.ones(2000, bool), window, 5))
    assert scored < 60 * 2000 / 4
