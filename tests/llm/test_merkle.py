import random
from hashlib import sha256

import numpy as np
import pytest

from tidepool.llm import merkle

ROW = "doc_id long, source string, leaf string, found string, tree string, total int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(row):
    """(root, siblings of each leaf) of a tree in which three neighbours become one node."""
    proofs, at = [""] * len(row), list(range(len(row)))
    while len(row) > 1:
        for i, a in enumerate(at):
            proofs[i] += "".join(row[j] for j in range(a - a % 3, min(a - a % 3 + 3, len(row))) if j != a)
        at = [a // 3 for a in at]
        row = [digest(*row[i:i + 3]) for i in range(0, len(row), 3)]
    return row[0], proofs


def expected(rows):
    trees = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: climb([r[2] for r in trees[s]]) for s in names}
    root, above = climb([below[s][0] for s in names])
    out = []
    for s, tail in zip(names, above):
        out += [(r[0], r[2], below[s][0], root, digest(proof + tail), r[2] == r[3]) for r, proof in zip(trees[s], below[s][1])]
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [2, 3, 8])
def test_manifest_equals_plain_trees(table, levels):
    rng = random.Random(levels)
    sizes = {"a": 100, None: 28, "b": 1, "": 9, "é": 10, "Z": 3}
    rows = [(i, s, digest(str(i)), digest(str(i) if rng.random() < 0.5 else "changed"), "x", 0)
            for s, n in sizes.items() for i in rng.sample(range(1000), n)]
    rows += [rows[0], (None, "a", digest("n"), digest("n"), "x", 0), (None, "b", digest("m"), None, "x", 0)]
    got = [tuple(r) for r in merkle.verify(table(rows, ROW), levels).collect()]
    assert sorted((r[:5] + r[6:] for r in got), key=str) == expected(rows)
    assert all((r[5] == r[3]) == r[6] for r in got)


def test_one_row_and_no_rows(table):
    d = digest("x")
    assert [tuple(r) for r in merkle.verify(table([(1, "s", d, d, "", 1)], ROW)).collect()] == [(1, d, d, d, digest(""), d, True)]
    assert merkle.verify(table([], ROW)).collect() == []


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_fill_a_block_and_keep_lower_trees_together(levels):
    every = [merkle.address(levels, d, np.arange(3 ** d)) for d in range(levels)]
    assert sorted(np.concatenate(every)) == list(range((3 ** levels - 1) // 2))
    if levels > 1:
        upper = levels // 2
        size = (3 ** (levels - upper) - 1) // 2
        for i, top in enumerate(every[upper]):
            assert all(top <= a < top + size for d in range(upper, levels) for a in every[d][i * 3 ** (d - upper):(i + 1) * 3 ** (d - upper)])


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    df = spark.createDataFrame([(1, "ab", "c"), (1, "a", "bc"), (1, None, "é"), (None, "", "")], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.leaf_digest(*[df[c] for c in df.columns])).collect()]
    assert got == [digest("1:12:ab1:c"), digest("1:11:a2:bc"), digest("1:1-2:é"), digest("-0:0:")]
