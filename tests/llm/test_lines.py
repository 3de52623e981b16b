from tidepool.llm import lines

DOC = "doc_id long, text string, template string, lost int"


def cleaned(table, texts):
    got = lines.drop_recurring(table([(i, t, "t", 1) for i, t in texts], DOC)).collect()
    assert len(got) == len(texts)
    return {r.doc_id: (r.text, r.dropped_lines) for r in got}


def test_recurring_templates_keep_their_first_document(table):
    long = " ".join(f"{chr(97 + i % 26)}x{'y' * i}" for i in range(55))
    texts = [(i, f"own line {'abcdefghijklm'[i]}\nPage {i} of 20\n\nwritten by someone called {'n' * (i + 1)} for the daily news paper\nend") for i in range(13)]
    texts += [(50, f"é {long}"), (51, f"before\né {long}\nafter"), (52, "twice\ntwice\n")]
    got = cleaned(table, texts)
    assert got[0] == (texts[0][1], 0) and got[50] == (texts[13][1], 0)
    for i in range(1, 13):
        assert got[i] == (f"own line {'abcdefghijklm'[i]}\n\n", 3)
    assert got[51] == ("before\nafter", 1)
    assert got[52] == ("twice\ntwice\n", 0)


def test_passages_over_several_lines_are_dropped_from_the_second_document(table):
    """Made-up lines of 22, 13, 12, 26 and 17 words, and a last one too short to end a window from its front."""
    passage = "\n".join(" ".join("abcdefghijklmnopqrstuvwxyz"[i] * (k + 1) for i in range(n)) for k, n in enumerate([22, 13, 12, 26, 17, 3]))
    short = "\n".join(passage.split("\n")[:3])
    got = cleaned(table, [(1, f"one\n{passage}\nend"), (2, f"two\nfront\n{passage}\nback"), (3, f"three\n{short}\nlast"),
                          (4, "\n".join(["four", *reversed(passage.split("\n"))]))])
    assert got[1] == (f"one\n{passage}\nend", 0) and got[2] == ("two\nfront\nback", 6)
    assert got[3] == (f"three\n{short}\nlast", 0) and got[4][1] == 0


def test_one_varying_field_is_a_template_and_a_new_ending_is_not(table):
    """Made-up lines."""
    endings = ["nobody may enter the house", "the bridge was sold too early", "a fence is no wall at all"]
    texts = [(i, f"Posted by {'abcdefghijkl'[i] * 3} today\nThe court of appeal decided that {endings[i % 3]} {'mnopqrstuvwx'[i] * 2}")
             for i in range(12)]
    got = cleaned(table, texts)
    assert got[0] == (texts[0][1], 0)
    assert all(got[i] == (texts[i][1].split("\n")[1], 1) for i in range(1, 12))


def test_odd_rows(table):
    texts = [(1, None), (2, ""), (3, "\n \n"), (None, "same"), (4, "same")] + [(i, "other\r\nsame") for i in range(5, 20)]
    got = cleaned(table, texts)
    assert got[1] == (None, 0) and got[2] == ("", 0) and got[3] == ("\n \n", 0) and got[None] == ("same", 0)
    assert got[4] == ("same", 0) and got[5] == ("other\r\n", 1) and got[6] == ("", 2)
    assert cleaned(table, []) == {}
