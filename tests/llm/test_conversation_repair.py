"""Conversation repair against trying every edit, and long conversations against a plain dynamic programme."""

import hashlib
import itertools
import random
import re

import pytest

from vantage.llm import conversation_repair as cr

# Made-up chat turns for the tests, with every fault.
RNG = random.Random(3)
TEXTS = ["Yes.", "Why not?", "so then", "", " \t\n", "Done! ", "Yes.", "half a"]


def row(conv, turn):
    return conv, turn, RNG.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), RNG.choice(TEXTS + [None]), "x"


ROWS = [row(c, RNG.choice([t, t, t, t + 1, None])) for c in [*range(60), None] for t in range(RNG.randint(1, 4))]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def apply(turns, found, edits):
    """The repaired turns and the cost, or None where the edits are not allowed."""
    out, cost, at = [], 0, 0
    for edit in edits:
        due = "assistant" if out and out[-1][0] == "user" else "user"
        if edit == "I":
            out.append((due, ""))
            cost += 2
            continue
        (role, text), fault = turns[at], found[at]
        at += 1
        if edit == "D":
            cost += 3
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += (fault == "truncated") + 2 * (edit == "R")
        out.append((due if edit == "R" else role, text))
    return (out, cost) if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)) else None


def cheapest(turns):
    found = faults(turns)
    ways = itertools.product(*([i + e for i in ("", "I", "II") for e in "KRD"] for _ in turns), ("", "I", "II"))
    tried = ((apply(turns, found, "".join(w)), "".join(w)) for w in ways)
    cost, audit = min((t[1], w) for t, w in tried if t)
    return cost, audit, apply(turns, found, audit)[0]


def conversations(rows):
    out = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] if r[3] is not None else " ")):
        out.setdefault(conv, []).append((turn, role or " ", " " if text is None else text))
    return out


def test_every_edit_was_tried(spark):
    df = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string, mark string").repartition(3)
    summary, repaired = cr.repair(df)
    digests = {r.conv_id: r.sha256 for r in cr.conversation_digests(repaired).collect()}
    got = {r.conv_id: r for r in summary.collect()}
    expected = conversations(ROWS)
    assert set(got) == set(expected)
    for conv, numbered in expected.items():
        turns = [t[1:] for t in numbered]
        numbers = {t[0] for t in numbered} - {None}
        cost, audit, out = cheapest(turns)
        found, initials = faults(turns), [r[0] for r, _ in turns]
        r = got[conv]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)


def test_long_conversation_spans_segments(spark, monkeypatch):
    monkeypatch.setattr(cr, "SEGMENT_TURNS", 7)
    turns = [(i, RNG.choice(["user", "assistant", "assistant"]), f"{i} {RNG.choice(TEXTS)}") for i in range(300)]
    df = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string").repartition(4)
    summary, repaired = cr.repair(df)
    ways = {"": (0, "")}  # by the last role kept: cost and edits
    better = lambda ways, end, way: ways.__setitem__(end, min(way, ways.get(end, way)))
    insert = lambda ways: [better(ways, "a" if end == "u" else "u", (c + 2, e + "I")) for _ in range(2) for end, (c, e) in list(ways.items())]
    found = faults([t[1:] for t in turns])
    for (_, role, _), fault in zip(turns, found):
        insert(ways)
        onward = {}
        for end, (c, e) in ways.items():
            due, more = "a" if end == "u" else "u", fault == "truncated"
            better(onward, end, (c + 3, e + "D"))
            better(onward, due, (c + 2 + more, e + "R"))
            if role[0] == due:
                better(onward, due, (c + more, e + "K"))
        ways = onward
    insert(ways)
    got = summary.first()
    assert (got.cost, got.audit) == min(w for end, w in ways.items() if end in ("", "a"))
    out = apply([t[1:] for t in turns], found, got.audit)[0]
    assert [(r.role, r.text) for r in repaired.orderBy("order").collect()] == out


@pytest.mark.parametrize("uses", [2, 5])
def test_compressed_sequences_expand_to_themselves(uses):
    sequences = [bytes(RNG.choices(range(3), k=RNG.randint(1, 40))) for _ in range(50)] + [bytes(31), b"\1"]
    short, rules = cr.compress(sequences, uses)
    expand = lambda s: [s] if s < cr.SYMBOLS else [x for part in rules[s - cr.SYMBOLS] for x in expand(part)]
    assert [bytes(x for s in seq for x in expand(s)) for seq in short] == sequences
    assert rules


def test_empty_table(spark):
    summary, repaired = cr.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == 0 and repaired.count() == 0
