import random

import numpy as np
import pytest

from tidepool.llm import contamination

DOC = "doc_id long, text string, item_id string, seed int"
ITEM = "item_id long, text string, doc_id int"


def words(rng, n):
    return [f"w{rng.randrange(10**5)}" for _ in range(n)]


def test_passages_with_replaced_words_are_found(table):
    rng = random.Random(8)
    items = [words(rng, n) for n in (40, 15, 60)]
    docs, want = [], set()
    for i in range(60):
        text = words(rng, rng.randrange(5, 300))
        if i % 3 == 0:
            item = i // 3 % 3
            passage = list(items[item])
            for at in range(i % 5 + 4, len(passage), 8):  # every eighth word is replaced
                passage[at] = "other"
            cut = rng.randrange(len(text))
            text[cut:cut] = passage
            want.add((i, item, cut))
        docs.append((i, ", ".join(text).upper(), "x", 3))
    docs += [(70, None, None, None), (71, "", None, None), (None, " ".join(items[0]), None, None),
             (72, " ".join(items[0]), None, None), (72, " ".join(items[0]), None, None)]
    found = contamination.contaminated(table(docs, DOC), table([(i, " ".join(t), 9) for i, t in enumerate(items)] + [
        (7, None, 9), (8, "short", 9)], ITEM)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d, i, _ in want} | {(72, 0)} and len(found) == len(want) + 1
    place = {(r.doc_id, r.item_id): r.start_word for r in found}
    assert all(place[d, i] - cut in range(9) for d, i, cut in want)


@pytest.mark.parametrize("shift", [-2, 0, 3])
def test_overlap_is_the_best_stretch(shift):
    rng = np.random.default_rng(abs(shift))
    for _ in range(50):
        doc, item = rng.integers(0, 2, 30), rng.integers(0, 2, 12)
        start, n, same = contamination.overlap(doc, item, shift)
        gains = [sum(1 if doc[i + shift] == item[i] else -2 for i in range(a, b))
                 for a in range(max(0, -shift), 12) for b in range(a, 12)]
        last = [sum(1 if doc[i + shift] == item[i] else -2 for i in range(a, 12)) for a in range(max(0, -shift), 12)]
        assert same - 2 * (n - same) == max(gains + last + [0])


def test_empty_tables(table):
    assert contamination.contaminated(table([], DOC), table([(1, "a b c", 1)], ITEM)).collect() == []
    assert contamination.contaminated(table([(1, "a b c", "", 1)], DOC), table([], ITEM)).collect() == []


def test_short_items_are_found_as_whole_copies(table):
    items = [(1, "one two three four five six"), (2, "four more plain words"), (3, "two words"), (4, "two words"), (5, "a b c d e f g")]
    docs = [(1, "zero one, two three four FIVE six seven"), (2, "one two three four five"), (3, "these are four more plain words"),
            (4, "only two words here"), (5, "a b c x e f g"), (6, "a b c d e f g")]
    got = contamination.contaminated(table([(*d, "", 1) for d in docs], DOC), table([(*i, 1) for i in items], ITEM)).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.words) for r in got) == [(1, 1, 1, 6), (3, 2, 2, 4), (6, 5, 0, 7)]
