"""Preference pairs against a plain version; all chat turns are made up for the test."""

import random

from ratingcast.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string, prompt string"


def plain(turns):
    sides = {}
    for side in ("chosen", "rejected"):
        by_number = {}
        for _, s, number, role, text, _ in turns:
            if s == side:
                key = (role is not None, role or "", text is not None, text or "")
                by_number[number] = min(by_number.get(number, (key, role, text)), (key, role, text))
        order = sorted(by_number, key=lambda n: (n is not None, n or 0))
        sides[side] = [by_number[n][1:] for n in order]
    common = 0
    for a, b in zip(*sides.values()):
        if a != b:
            break
        common += 1
    render = lambda t: f"<|{t[0] or ''}|>\n{t[1] or ''}<|end|>\n"
    prompt = "".join(map(render, sides["chosen"][:common]))
    rest = [[(render(t), t[0] == "assistant") for t in side[common:]] for side in sides.values()]
    return common, prompt, *rest


def test_pairs_match_plain_version(spark):
    rng = random.Random(6)
    rows = []
    for pair in range(60):
        length = rng.choice([0, 1, 3, 8, 200])
        base = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None])) for _ in range(length)]
        for side in ("chosen", "rejected")[: rng.choice([2, 2, 2, 1])]:
            for number, (role, text) in enumerate(base):
                if rng.random() < 0.03:
                    text = "other"
                for _ in range(rng.choice([1, 1, 1, 2])):
                    rows.append((pair, side, number if rng.random() < 0.99 else None, role, text, "x"))
    rows += [(None, "chosen", 1, "user", "no pair", "x"), (5000, "else", 1, "user", "no side", "x")]
    rng.shuffle(rows)
    got = format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()
    pairs = {r[0] for r in rows} - {None, 5000}
    assert {r.pair_id for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        found = r.prompt_turns, r.prompt, [tuple(s) for s in r.chosen], [tuple(s) for s in r.rejected]
        assert found == plain([t for t in rows if t[0] == r.pair_id]), r.pair_id


def test_no_turns(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
