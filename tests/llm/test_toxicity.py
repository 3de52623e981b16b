import random

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import toxicity

DOC = "doc_id long, text string, label string, score int"
LABEL = "doc_id long, toxic int"


def test_held_out_documents_are_told_apart(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    learned = labels.where("crc32(cast(doc_id as string)) % 4 != 2").select("doc_id", "toxic")
    got = toxicity.score(docs, learned).join(labels, "doc_id").where("crc32(cast(doc_id as string)) % 4 = 2").collect()
    right = [r.predicted == r.toxic for r in got]
    assert sum(right) >= 0.93 * len(right)
    clean = [r.predicted for r in got if r.toxic == 0]
    assert sum(clean) <= 0.03 * len(clean)


def test_pairs_of_terms_are_learned():
    """Made-up texts in which only both words together are toxic."""
    rng = random.Random(6)
    texts, labels = [], []
    for _ in range(600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(["insult"] * a + ["group"] * b + ["filler"]))
        labels.append(a and b)
    chosen = np.unique(np.concatenate([t for *_, t in toxicity.terms(pa.array(["insult group"]))]))
    machine = toxicity.Machine(chosen)
    machine.fit(*machine.features(pa.array(texts)), np.array(labels, float), shrink=0)
    one, other, both = machine.scores(*machine.features(pa.array(["an insult", "a group", "insult group"])), 3)
    assert both > 0.8 and max(one, other) < 0.2
    row, feature = machine.features(pa.array(["insult group"]))
    w, v = machine.weights[feature], machine.vectors[feature]
    pairs = sum(v[i] @ v[j] for i in range(len(v)) for j in range(i))
    assert machine.scores(row, feature, 1)[0] == pytest.approx(1 / (1 + np.exp(-(machine.bias + w.sum() + pairs))))


def filler(rng):
    """Made-up neutral words."""
    return " ".join(f"word{rng.randrange(400)}x" for _ in range(15))


def test_words_that_only_tell_something_together(table):
    """Made-up texts that are toxic if exactly one of two words is there, so that neither word tells anything alone."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join(["Alpha"] * a + ["Omega"] * b + [filler(rng)]), "", 1))
        labels.append((i, int(a != b)))
    got = {r.doc_id: r.score for r in toxicity.score(table(rows, DOC), table(labels[:800], LABEL)).collect()}
    toxic, clean = ([got[i] for i, label in labels[800:] if label == kind] for kind in (1, 0))
    assert np.mean([t > c for t in toxic for c in clean]) > 0.98


def test_a_rare_insult_raises_a_score(table):
    """A made-up insult in three labelled documents, all toxic, next to a common one."""
    rng = random.Random(5)
    words = ["rareinsult"] * 3 + ["insult"] * 60 + [""] * 537
    rows = [(i, f"{word} {filler(rng)}", "", 1) for i, word in enumerate(words)]
    rows += [(1000, "you rareinsult", "", 1), (1001, "you neighbour", "", 1)]
    labels = [(i, int(word != "")) for i, word in enumerate(words)]
    got = {r.doc_id: r.score for r in toxicity.score(table(rows, DOC), table(labels, LABEL)).collect()}
    assert got[1000] > 3 * got[1001]


def test_odd_rows(table):
    rows = [(1, "bad word", "", 1), (2, "good word", "", 1), (3, None, "", 1), (4, "", "", 1), (None, "bad", "", 1), (1, "bad word", "", 1)]
    labels = table([(1, 1), (2, 0), (3, None), (None, 1), (4, 7)], LABEL)
    got = toxicity.score(table(rows, DOC), labels).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(table([], DOC), labels).collect() == []
    unknown = toxicity.score(table(rows, DOC), table([], LABEL)).collect()
    assert all(r.predicted == 0 for r in unknown)
