import math
import random

import pytest

from tidepool.llm import search

VECTOR = "vec_id long, embedding array<float>, score string, i int"


def brute_force(rows, k, every):
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, v in sound.items():
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in sound.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [100, 8192])
@pytest.mark.parametrize("grid", [0.25, 1 / 4096])
def test_top_k_equals_comparing_everything(table, monkeypatch, block, grid):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(search, "QUERY_BLOCK", block // 10)
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 1) / grid) * grid for _ in range(6)]) for i in range(500)]
    rows += [(900, None), (910, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (920, [math.inf] * 6), (930, [math.nan] * 6), (None, [1.0] * 6),
             (940, [2.0, 1.0]), (950, [])]
    df = table([(i, v, "x", 1) for i, v in rows], VECTOR)
    got = search.top_k(df, df["vec_id"] % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 10)


def test_large_components_few_and_repeated_rows(table):
    rows = [(0, [3e6, 1.0]), (1, [2e7, -4.0]), (2, [-3e6, 5.0]), (1, [2e7, -4.0])]
    df = table([(i, v, "", 0) for i, v in rows], VECTOR)
    assert sorted(map(tuple, search.top_k(df, df["vec_id"] == 0).collect())) == brute_force(rows, 5, 3)
    empty = df.where("false")
    assert search.top_k(empty, empty["vec_id"] == 0).collect() == []
