import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import neardup
from tidepool.llm.words import shingles, words

DOC = "doc_id long, text string, component_id string, source string"


def brute_force(rows, percent=75):
    """Components by comparing every pair of full shingle sets."""
    sets = {}
    for doc_id, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(tokens[i:i + 5]) for i in range(max(len(tokens) - 4, 1))} if tokens else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if either and both and 100 * both >= percent * either:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def family(rng, size, copies):
    """A made-up text and versions of it with ever more words replaced."""
    base = [f"w{rng.randrange(5000)}" for _ in range(size)]
    for i in range(copies):
        text = list(base)
        for _ in range(rng.randrange(1 + size // 12)):
            text[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 1500])
def test_components_equal_comparing_all_pairs(spark, table, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    texts = [t for size, copies in ((60, 40), (200, 25), (12, 20), (5, 6), (400, 3)) for t in family(rng, size, copies)]
    texts += ["One two THREE", "one\ttwo  three", "one two", "", None, " \n", "É a b c d", "é a b c d"] + texts[:10]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    got = neardup.near_duplicates(table([(i, t, "x", None) for i, t in rows], DOC)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_null_ids_repeated_rows_and_empty_tables(table):
    rows = [(1, "a b c d e f", None, None)] * 2 + [(None, "a b c d e f", None, None), (3, "A b c d e f", None, None)]
    got = neardup.near_duplicates(table(rows, DOC)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (1, 1, True), (1, 1, True), (3, 1, False)]
    assert neardup.near_duplicates(table([], DOC)).collect() == []


def test_signature_agreement_estimates_similarity():
    rng = random.Random(1)
    base = [f"w{rng.randrange(9999)}" for _ in range(3000)]
    other = base[:2400] + [f"y{i}" for i in range(600)]
    w = next(words(pa.array([" ".join(base), " ".join(other)])))
    sets, offsets = shingles(w, 5)
    a, b = neardup.signatures(sets, offsets)
    true = len(np.intersect1d(sets[:offsets[1]], sets[offsets[1]:])) / len(np.unique(sets))
    assert abs((a == b).mean() - true) < 0.12


def test_memory_of_sketches_does_not_grow_with_the_batch():
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(300)) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in neardup._sketch(iter([batch]))) == 2000
        assert tracemalloc.get_traced_memory()[1] < 25_000_000
    finally:
        tracemalloc.stop()
