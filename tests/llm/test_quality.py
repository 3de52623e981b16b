import math
import os
import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import quality

DOC = "doc_id long, text string, lang string, threshold string"


def brute_force(trusted, text, left_out=False):
    """Perplexity by the textbook formula, one word at a time; ``left_out`` takes one document's part off the counts."""
    cut = lambda t: list(zip(["<>", *t.lower().split()], [*t.lower().split(), "<>"]))
    pairs = Counter(p for t in trusted for p in cut(t))
    fronts, of = Counter(b for _, b in pairs), Counter(pairs.values())
    docs = Counter(p for t in trusted for p in {*cut(t), *(a for a, _ in cut(t))})
    part = lambda n, key: n * (docs[key] - 1) / docs[key] if left_out and n else n

    def discount(c):
        y, k = of[1] / (of[1] + 2 * of[2]), 1 if c <= 1 else 2 if c <= 2 else 3
        d = k - (k + 1) * y * of[k + 1] / of[k] if of[k] else k / 2
        return min(max(d, 0.1), k - 0.1)

    def p(a, b):
        single = (part(fronts[b], b) + 0.5) / (len(pairs) + 0.5 * (len(fronts) + 1))
        if not part(fronts[a], a):
            return single
        after = {g: c for g, c in pairs.items() if g[0] == a}
        n, held = part(pairs[a, b], (a, b)), sum(map(discount, after.values()))
        # the gain of a seen pair is relative to the chance that its second word has with all counts
        gain = max(n - discount(n), 0) / held * single / ((fronts[b] + 0.5) / (len(pairs) + 0.5 * (len(fronts) + 1))) if n else 0
        return held / sum(after.values()) * (single + gain)

    logs = [math.log(p(a, b)) for a, b in cut(text)]
    return math.exp(-sum(logs) / len(logs)) if text.split() else None


TRUSTED = ["the cat sat on the mat", "a cat and a rat sat", "the rat ate the mat", "was für ein süßer hut"]


@pytest.mark.parametrize("frequent", [0, 8, quality.FREQUENT])
def test_perplexity_equals_the_formula(table, frequent):
    texts = [*TRUSTED, "the hat", "zzz %%% $$$ qqq xxx", "ab", "", None, "a cat", "süß the the the"]
    docs = table([(i, t, "en", "x") for i, t in enumerate(texts)], DOC)
    got = {r.doc_id: r for r in quality.judge(docs, docs.where("doc_id < 4").select("doc_id"), frequent=frequent).collect()}
    for i, t in enumerate(texts):
        want = brute_force(TRUSTED, t or "", i < 4)
        assert got[i].perplexity == (want and pytest.approx(want, rel=1e-4)), t
    assert all(r.kept == (r.perplexity is None or r.perplexity <= r.threshold) for r in got.values())
    assert all(got[i].kept for i in range(4))


def test_parts_hold_each_pair_once():
    texts = pa.array([*TRUSTED, "", None, "the the the"])
    held = lambda part: [x for _, _, row, pair, n in quality.pairs(texts, part) for x in zip(row.tolist(), pair.tolist(), n.tolist())]
    parts = [held(part) for part in range(quality.PARTS)]
    assert sorted(x for part in parts for x in part) == held(None)
    assert sum(len(np.unique([pair >> 32 for _, pair, _ in part])) for part in parts) == len({pair >> 32 for _, pair, _ in held(None)})


def test_one_word_over_and_over_is_rejected(spark, sf01):
    """A made-up text of ordinary letters: a word of a trusted text, repeated."""
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    junk = docs.where("lang = 'en'").limit(1).selectExpr("-1L AS doc_id", "repeat('onering ', 200) AS text", "lang")
    judged = quality.judge(docs.select("doc_id", "text", "lang").union(junk), labels.where("quality = 1").select("doc_id"))
    assert [r.kept for r in judged.where("doc_id = -1").collect()] == [False]


def test_languages_without_trusted_text_and_empty_tables(table):
    docs = table([(1, "aaa bbb", "en", ""), (2, "xyzxyz", None, ""), (None, "qqqq", "en", ""), (1, "aaa bbb", "en", "")], DOC)
    got = quality.judge(docs, docs.where("doc_id = 1").select("doc_id")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, False), (1, True), (1, True), (2, True)]
    nothing = docs.where("false")
    assert quality.judge(nothing, nothing.select("doc_id")).collect() == []
    assert all(r.kept for r in quality.judge(docs, nothing.select("doc_id")).collect())


def test_junk_is_rejected_and_clean_text_stays(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    even = labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id")
    judged = quality.judge(docs, even).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    poor = [r.kept for r in judged if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(poor) <= 0.4 * len(poor)


def test_keeping_fluent_documents_equals_judging_them(table, spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.selectExpr("doc_id", "text", "lang", "n_chars AS kept")
    docs = docs.union(docs.limit(5)).union(docs.limit(1).selectExpr("null", "null", "null", "null"))
    good = labels.where("quality = 1").select("doc_id")
    judged = quality.judge(docs.drop("kept"), good)
    kept = quality.keep_fluent(docs, good)
    assert kept.columns == docs.columns
    key = lambda df: sorted((r.doc_id or -1, r.text or "") for r in df.collect())
    assert key(kept) == key(judged.where("kept")) and 0 < judged.where("not kept").count()


def test_trusted_documents_leave_pairs_of_their_own_out_of_the_join(table):
    model = quality.train(table([(t,) for t in TRUSTED], "text string"), frequent=0)
    left = lambda trusted: sum(len(gram) for part in range(quality.PARTS) for *_, (_, gram, _) in model.look_up(
        pa.array(TRUSTED), part, np.full(len(TRUSTED), trusted)))
    held = [{*zip(["<>", *t.split()], [*t.split(), "<>"]), *t.split(), "<>"} for t in TRUSTED]
    docs = Counter(x for h in held for x in h)
    assert left(False) == sum(map(len, held))
    assert left(True) == sum(docs[x] > 1 for h in held for x in h)


def test_documents_whose_ids_share_a_place_are_judged_alike(table, monkeypatch):
    docs = table([(i, t, "en", "x") for i, t in enumerate([*TRUSTED, "the hat", "a cat", "the rat sat"])], DOC)
    judge = lambda: sorted((r.doc_id, r.perplexity) for r in quality.judge(docs, docs.where("doc_id < 4").select("doc_id"), frequent=0).collect())
    apart = judge()
    monkeypatch.setattr(quality, "_place_of_id", lambda doc_id: F.lit(5).cast("long"))
    assert judge() == [(i, pytest.approx(p)) for i, p in apart]


def test_stored_word_pairs_take_less_disk_than_numbers_of_eight_bytes(table):
    """The texts are made up: words drawn at random."""
    drawn = random.Random(1)
    texts = [" ".join(f"w{drawn.randrange(500)}" for _ in range(2000)) for _ in range(40)]
    model = quality.train(table([(t,) for t in texts], "text string"), frequent=0)
    files = {urlparse(f).path for rare in model.rare for f in rare.inputFiles() if "/word_pairs" in f}
    distinct = {p for t in texts for p in zip(t.split(), t.split()[1:])}
    assert files and sum(map(os.path.getsize, files)) < 4 * len(distinct)
