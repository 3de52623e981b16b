from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm import mixing

DOC = "doc_id long, text string, source string, size string, bucket int, target string"


def mixed(df, **options):
    return mixing.mix(df, F.length("text"), **options).collect()


def expected_targets(sizes, weights, most=3.0):
    """Share by weight, cap, and share again what is left, until no source is above its cap."""
    target, rest, still = {}, float(sum(sizes.values())), set(sizes)
    while still:
        level = rest / sum(weights[s] for s in still)
        full = {s for s in still if level * weights[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in still}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
        still -= full
    return target


def test_sources_meet_their_targets(table):
    rows = [(i, "x" * (i * 7919 % 90 + 1), ("a", "b", "c", "d", None)[min(i % 7, 4)], "n", 1, "t") for i in range(6000)]
    rows += [(10_000 + i, "tiny", "b2", None, None, None) for i in range(5)]
    got = mixed(table(rows, DOC))
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken, target, copies = defaultdict(int), defaultdict(int), {}, defaultdict(set)
    for r in got:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        copies[s].add(r.copies)
        assert r.taken == r.copies * r.size <= 3 * r.size
    order = sorted((s for s in sizes if s), key=str) + [None]
    want = expected_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert target == pytest.approx(want)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 45, s
        assert max(copies[s]) - min(copies[s]) <= 1
    again = mixed(table(rows[::-1], DOC))
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)


def test_documents_of_higher_quality_come_first(table):
    rows = [(i, "xxxx", "a" if i < 4000 else "b", None, None, None) for i in range(5000)]
    half = lambda sizes: sizes.withColumn("weight", F.when(F.col("source") == "a", 1.0).otherwise(3.0))
    got = mixed(table(rows, DOC), quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0), weights=half)
    good = sum(r.copies for r in got if r.doc_id < 4000 and r.doc_id % 2 == 0)
    poor = sum(r.copies for r in got if r.doc_id < 4000 and r.doc_id % 2)
    assert good > 1.8 * poor > 0


def test_odd_rows(table):
    assert mixed(table([], DOC)) == []
    rows = [(1, None, None, None, None, None), (None, "", None, None, None, None), (2, "ab", "a", "", 0, ""),
            (2, "ab", "a", "", 0, "")]
    got = mixed(table(rows, DOC))
    assert len(got) == 4 and sum(r.taken for r in got) == 4
    nothing = mixed(table(rows[:2], DOC))
    assert [(r.taken, r.target) for r in nothing] == [(0, 0.0)] * 2
