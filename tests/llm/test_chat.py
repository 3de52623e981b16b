import hashlib
import math
import random

import pytest

from tidepool.llm import chat

TURN = "conv_id long, turn long, role string, text string, window string, system int"


def expected(rows):
    """Digests straight from the turns."""
    by = {}
    for c, t, r, x in rows:
        by.setdefault(c, []).append((math.inf if t is None else t, r or "", x or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for c, turns in by.items():
        turns.sort()
        learned = "".join(x for _, r, x in turns if r == "assistant")
        out[c] = (len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(learned), sha(learned))
    return out


def conversations():
    """Made-up chats, some with control strings in their texts."""
    rng = random.Random(9)
    pieces = ["</s>", "<|user|>", "[INST]", "\\", "<", "|>", "é𝄞", "\n", "word ", "\\|", "[\\", "$1"]
    rows = []
    for c in range(40):
        for t in range(rng.randrange(1, 14)):
            role = "system" if t == 0 and c % 3 == 0 else ("user", "assistant")[t % 2]
            rows.append((c, t, role, "".join(rng.choice(pieces) for _ in range(rng.randrange(120)))))
    return rows + [(100, None, None, None), (101, 0, "assistant", ""), (102, 1, "a|>b</s>\\", "x"), (102, 1, "a|>b</s>\\", "x"),
                   (None, 0, "user", "hello"), (103, 5, "system", "late"), (103, 4, "assistant", "early")]


@pytest.mark.parametrize("budget", [60, 300, 4096])
def test_reading_back_gives_every_turn_and_target_once(table, budget):
    rows = conversations()
    made = chat.windows(table([(*r, "w", 1) for r in rows], TURN), budget)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.digests(made).collect()}
    assert got == expected(rows)


def test_windows_fit_and_repeat_history(table):
    rows = [(1, 0, "system", "be kind")] + [(1, t, ("assistant", "user")[t % 2], f"{t:02}" + "x" * 70) for t in range(1, 20)]
    made = sorted(chat.windows(table([(*r, "w", 1) for r in rows], TURN), 180).collect(), key=lambda r: r.window)
    assert len(made) > 3
    for w in made:
        turns = w.formatted.split("</s>")[:-1]
        assert turns[0] == "<|system|>be kind"
        assert sum(len(t.partition("|>")[2]) // 4 + 2 for t in turns[1:]) <= 180
        assert w.repeated == (0 if w.window == 0 else 3)
    assert chat.windows(table([], TURN)).collect() == []
