import random
import re

from tidepool.llm import rules

DOC = "doc_id long, text string, lang string, n_words string, failed int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + n for i, r in enumerate(runs) if runs.count(r) > 1 for n in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def judged(table, rows, **options):
    df = table([(i, text, lang, "x", 1) for i, (text, lang) in enumerate(rows)], DOC)
    return [tuple(r) for r in rules.judge(df, **options).orderBy("doc_id", "n_words").collect()]


def test_counts_equal_a_plain_count(table):
    rng = random.Random(5)
    rows = [("".join(rng.choice(["a ", "b ", "ç\t", "#d ", "\n", "\n\n", "e\x0b", " ", "😀 "]) for _ in range(n)), "en")
            for n in [*range(40), 300, 3000] for _ in range(3)]
    rows += [(None, None), ("", "en"), (" \n ", "de"), ("one two three four five " * 4000, "fr")]
    got = judged(table, rows)
    for i, (text, _) in enumerate(rows):
        if text and len(text) > 50_000:
            assert got[i][1:6] == (20_000, 76_000, 0, 0, 20_000)
        else:
            assert got[i][1:6] == counts(text), repr(text)


def test_rules_name_what_a_text_breaks(table):
    prose = "the river is long and a bridge of stone leads over it to the town on the other bank"
    rows = [(prose, "en"), ("too short", "en"), (" ".join(f"#{w}" for w in prose.split()), "en"), (None, "en"),
            (prose.upper() + " AND IT IS NOT THE ONLY ONE THAT WAS BUILT THERE", "en"), (prose.upper(), "xx"), (prose.upper(), None),
            ("\n".join(f"- item{i} with{i} name{i}" for i in range(6)), "en")]
    failed = [set(r[6]) for r in judged(table, rows)]
    assert failed == [set(), {"few_words"}, {"symbols"}, {"few_words"}, {"stop_words"}, set(), set(), {"bullets"}]


def test_own_tables_of_rules_and_no_rows(table):
    limits = [rules.Rule("long", "n_words", most=3), rules.Rule("short", "n_words", least=2)]
    got = judged(table, [("a b c d", None), ("a b", None), ("a", None)], rules=limits, lang=None)
    assert [r[6] for r in got] == [["long"], [], ["short"]]
    assert judged(table, [("a", None)], rules=[])[0][6] == []
    assert judged(table, []) == []


def test_no_python_and_no_shuffle_in_the_plan(table, capsys):
    rules.judge(table([(1, "a", "en", "", 0)], DOC)).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
