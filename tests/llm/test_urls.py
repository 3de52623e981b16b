import random

from tidepool.llm import urls

PAGE = "page_id long, url string, key string, above int"
RULES = (("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/de/", "block"), ("com", "/fr/", "allow"))


def judged(table, addresses):
    rows = urls.judge(table([(i, u, "k", 1) for i, u in enumerate(addresses)], PAGE), RULES).collect()
    return {r.page_id: r for r in rows}


def test_parts_and_rules(table):
    cases = {
        "http://A.Bad.ORG/x/1?q=/y#z": ("a.bad.org", "/x/1", "bad.org/x/", "block"),
        "https://notbad.org/x/1": ("notbad.org", "/x/1", "org/", "allow"),
        "https://bad.org?x": ("bad.org", "", None, "allow"),
        "ÀB://É.com/FR/": ("É.com", "/FR/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://y://z/a": ("y:", "//z/a", None, "allow"),
        "": ("", "", None, "allow"),
    }
    got = judged(table, list(cases))
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == list(cases.values())
    assert judged(table, []) == {}


def test_templates_judge_what_no_rule_covers(table):
    # every /de/ page of the host is blocked by rule, and so is nearly all of its tree
    pages = [f"http://spam.com/de/{i}" for i in range(60)] + ["http://spam.com/en/7", "http://fine.com/en/7"]
    pages += [f"http://fine.com/fr/{i}" for i in range(60)]
    got = judged(table, pages)
    assert got[60].rule is None and got[60].template_rejected and got[60].verdict == "block"
    assert got[61].verdict == "allow"


def test_any_depth_is_judged_by_the_nearest_evidence(table):
    """Made-up addresses whose own branch holds no labelled one."""
    pages = [f"http://spam.com/de/{i}" for i in range(60)]
    pages += [f"http://spam.com/fr/a/b/c/d/{i}" for i in range(60)]
    got = judged(table, pages + ["http://spam.com/en/news/old/deep/er/7"])
    assert got[120].verdict == "allow"
    got = judged(table, pages[:60] + ["http://spam.com/en/7", "http://spam.com/en/news/7", "http://spam.com/" + "a/" * 300])
    assert [got[60 + i].verdict for i in range(3)] == ["block"] * 3


def plain_verdicts(counts, reject=0.8, strength=2.0):
    """Brute force: walk down from the host and keep the last branch that differs from the one above it."""
    overall = sum(b for _, b in counts.values()) / max(1, sum(n for n, _ in counts.values()))
    verdicts = {}
    for path in counts:
        best, share = (0, 0), None
        for depth in range(len(path) + 1):
            inside = [c for p, c in counts.items() if p[:depth] == path[:depth]]
            n, blocked = sum(c[0] for c in inside), sum(c[1] for c in inside)
            if n and (share is None or abs(blocked / n - share) > 2 * ((share * (1 - share) + 0.01) / n) ** 0.5):
                best = n, blocked
            share = blocked / n if n else share
        verdicts[path] = (best[1] + strength * overall) / (best[0] + strength) >= reject
    return verdicts


def test_verdicts_equal_brute_force(table):
    rng = random.Random(3)
    counts = {}
    for _ in range(120):
        path = tuple(rng.choice("abc") for _ in range(rng.randrange(6)))
        n = rng.choice((0, 0, 1, 5, 40))
        counts[path] = n, n if path[:1] == ("a",) and path[2:3] != ("b",) else rng.randrange(n + 1) // 4
    rows = [("one.com", "/".join(p), list(p), n, b) for p, (n, b) in counts.items()]
    nodes = table(rows, "host string, key string, segments array<string>, labelled long, blocked long")
    got = {r.key: r.rejected for r in urls._verdicts(nodes, 0.8, 2.0).collect()}
    expected = {"/".join(p): v for p, v in plain_verdicts(counts).items()}
    assert got == expected and len(set(got.values())) == 2


def test_many_values_become_a_wildcard(table):
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [f"http://one.com/de/{word(i)}" for i in range(100, 160)]
    nodes = table([("one.com", "k" + p, p.split("/")[3:]) for p in pages], "host string, key string, segments array<string>")
    wild = urls._generalised(nodes, 1).select("segments").distinct().collect()
    assert [r.segments for r in wild] == [["de", "*"]]
