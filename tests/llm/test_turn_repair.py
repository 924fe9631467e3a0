"""Turn repair against a search through all series of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from effortgrid.llm.turn_repair import audit_conversations, conversation_checksums, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
GOOD = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Try all series of edits in the order of their cost, then of the alphabet."""
    seen, faults = set(), []
    for _, role, text in turns:
        solid = (text or "").strip(SPACE)
        key = (role or "", text or "")
        faults.append("blank" if not solid else "duplicate" if key in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add(key)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and GOOD.fullmatch(roles):
            return faults, cost, audit, "\n".join(lines)
        if (at, roles[-2:], len(roles) > 1) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-2:], len(roles) > 1))
        for r, name in NAMES.items():
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + r, (*lines, f"{name}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                if role:
                    heapq.heappush(heap, (more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for r, name in NAMES.items():
                    heapq.heappush(heap, (more + 2, audit + "R", at + 1, roles + r, (*lines, f"{name}:{text}")))


def test_equals_search_through_all_edits(spark):
    # Made-up turns with every kind of fault.
    rng = random.Random(7)
    rows, conversations = [], {}
    for conv in range(400):
        texts = ["Yes.", "No!", "cut", "", " \t", "Why?", f"Line {conv}.", None]
        turns = [(k + (k > 3), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for k in range(rng.randrange(1, 8))]
        conversations[conv] = turns
        rows += [(conv, *t, "other column") for t in turns]
    long_one = [(k, "user" if k % 3 else "assistant", f"Turn {k}.") for k in range(3000)]
    conversations[1000] = long_one[:3]
    rows += [(1000, *t, None) for t in long_one[:3]] + [(None, *t, None) for t in long_one]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(df)
    got = {r.conv_id: r for r in audits.collect()}
    sums = {r.conv_id: r.sha256 for r in conversation_checksums(repaired_turns(df, audits)).collect()}
    assert set(got) == {*conversations, None}
    for conv, turns in conversations.items():
        faults, cost, audit, text = cheapest(turns)
        r = got[conv]
        assert (r.cost, r.audit) == (cost, audit), (turns, r, cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (1 if len(turns) > 4 else 0)
        initials = [(role or "")[:1] for _, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert sums.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    assert got[None].audit.count("I") + got[None].audit.count("R") == got[None].cost / 2


def test_unnumbered_turns_and_empty_table(spark):
    # Made-up turns; those without a number come first, and repeats of one number count once.
    df = spark.createDataFrame([(1, 5, "assistant", "B.", None), (1, None, "user", "A.", None), (1, 5, "assistant", "B.", None)], SCHEMA)
    row = audit_conversations(df).first()
    assert (row.gaps, row.duplicate, row.audit, row.roles) == (0, 1, "KKD", "ua")
    assert audit_conversations(df.where("false")).count() == 0
    assert conversation_checksums(repaired_turns(df.where("false"), audit_conversations(df.where("false")))).count() == 0
