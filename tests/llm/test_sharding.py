import random
from collections import Counter, defaultdict
from zlib import crc32

from tidepool.llm import sharding

DOC = "doc_id long, text string, shard string, item int"


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(2)
    for _ in range(30):
        sizes = {i: rng.randrange(1, 60) for i in range(rng.randrange(1, 80))}
        free = []
        want = {}
        for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
            fits = [(f, b) for b, f in enumerate(free) if f >= size]
            if not fits:
                free.append(60)
                fits = [(60, len(free) - 1)]
            want[item] = min(fits)[1]
            free[min(fits)[1]] -= size
        assert sharding.best_fit_decreasing(sizes, 60) == want


def check(rows, got, shards):
    assert Counter((r.doc_id, r.text_crc32) for r in got) == Counter((i, crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_near_equal_and_keep_groups(table):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randrange(2000) + str(i % 4000)) for i in range(5000)]
    rows += [(10_000 + i, "the same text again " * 10) for i in range(300)]
    rows += [(20_000 + i, "far too many copies " * 20) for i in range(6000)]
    got = sharding.shard(table([(i, t, "s", 5) for i, t in rows], DOC), 8).collect()
    check(rows, got, 8)
    sizes, homes = Counter(), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert {crc32(b"far too many copies " * 20)} == {c for c, h in homes.items() if len(h) > 1}


def test_odd_rows(table):
    rows = [(1, None), (2, ""), (None, "é"), (3, "a"), (3, "a")]
    got = sharding.shard(table([(i, t, "", 0) for i, t in rows], DOC), 24).collect()
    check(rows, got, 24)
    assert sorted(r.size for r in got) == [8, 8, 9, 9, 10]
    assert sharding.shard(table([], DOC), 24).collect() == []
