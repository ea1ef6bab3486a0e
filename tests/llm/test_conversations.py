"""Conversation repair against trying every way to repair. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tickflow.llm.conversations import cheapest_repairs, repair, transcript_digests

LEGAL = re.compile("(s?(ua)+)?")


def every_repair(letters, roles=""):
    """All (cost, edits, speakers) that repair a signature, with no more than two turns added in one place."""
    for added in itertools.product("ua", repeat=2), itertools.product("ua", repeat=1), [()]:
        for new in added:
            start, cost, edits = roles + "".join(new), 3 * len(new), "I" * len(new)
            if not letters:
                if LEGAL.fullmatch(start):
                    yield cost, edits, start
                continue
            letter, rest = letters[0], letters[1:]
            choices = [(4, "D", "")]
            if letter != "-":
                cut = 3 if letter.isupper() else 0
                choices += [(cut + 3, "R", "u"), (cut + 3, "R", "a"), (cut, "K", letter.lower())]
            for price, edit, role in choices:
                if re.fullmatch("s?(ua)*u?", start + role):
                    for more, later, whole in every_repair(rest, start + role):
                        yield cost + price + more, edits + edit + later, whole


def test_repairs_equal_the_best_of_all():
    signatures = ["".join(s) for n in range(3) for s in itertools.product("suaxSUAX-", repeat=n)]
    draw = random.Random(4)
    signatures += ["".join(draw.choices("suaxSUAX-", k=draw.randrange(3, 6))) for _ in range(60)]
    best = {s: min(every_repair(s))[:2] for s in signatures}
    ordered = sorted(s[::-1] for s in signatures)
    for order in (ordered, draw.sample(ordered, len(ordered))):
        for backwards, found in zip(order, cheapest_repairs(order), strict=True):
            assert found == best[backwards[::-1]], backwards[::-1]


def faults(rows):
    """Letters and counts of one conversation's turns, worked out one by one."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, letters, count = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = {t for known, t, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return letters, (gaps, *count.values(), illegal), [row[2:] for row in rows]


def repaired(rows, audit):
    out, left = [], iter(rows)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        out.append((role, text))
    assert LEGAL.fullmatch("".join(role[0] for role, _ in out))
    return out


def test_whole_conversations(spark):
    draw = random.Random(8)
    texts = ["Hello.", "Yes!", "cut off", " \n", "", None, "Why? \t", "日本🙂", "é.", "x" * 200_000 + "."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    conversations = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 6))] for c in [None, *range(60)]}
    conversations[100] = [(0, "user", "Hi."), (1, "assistant", "Hi."), (1, "assistant", "Hi.")]
    rows = [(c, *turn, 1, "x") for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, letter string")
    report, result = repair(turns)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(result).collect()}
    after = {}
    for r in sorted(result.collect(), key=lambda r: r.place):
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found.keys() == conversations.keys()
    for c, given in conversations.items():
        letters, counts, ordered = faults(given)
        cost, audit = min(every_repair(letters))[:2]
        assert found[c] == (*counts, cost, audit)
        expected = repaired(ordered, audit)
        assert after.get(c, []) == expected
        text = "\n".join(f"{role}:{text}" for role, text in expected)
        assert digests.get(c) == (hashlib.sha256(text.encode()).hexdigest() if expected else None)


def test_long_conversation_and_none(spark):
    n = 20_000
    turns = spark.range(n).selectExpr("'c' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    report, result = repair(turns)
    assert [(r.cost, r.audit) for r in report.collect()] == [(0, "K" * n)] and result.count() == n
    report, result = repair(turns.limit(0))
    assert report.count() == result.count() == 0
