"""Cheapest repairs against a search through all edit sequences.

All turns here are made up for the tests.
"""

import hashlib
import random
import re
from itertools import product

import pytest

from pricetrail.llm.conversation_repair import Edits, audited_conversations, conversation_audits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def search(turns):
    """The cheapest (cost, audit, repaired turns) with at most two inserts in a row."""
    found = faults(turns)
    options = []
    for (role, text), fault in zip(turns, found, strict=True):
        stays = 5 * (fault == "truncated")
        edits = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            edits += [(stays, "K", [(role, text)]), *[(1 + stays, "R", [(new, text)]) for new in ("user", "assistant")]]
        options.append(edits)
    empty = [(0, "", []), *[(5, "I", [(r, "")]) for r in ("user", "assistant")], (10, "II", [("user", ""), ("assistant", "")]), (10, "II", [("assistant", ""), ("user", "")])]
    steps = [empty]
    for edits in options:
        steps += [edits, empty]
    best = None
    for choice in product(*steps):
        cost = sum(c[0] for c in choice)
        if best and cost > best[0]:
            continue
        kept = [turn for c in choice for turn in c[2]]
        if re.fullmatch(r"(s?(ua)+)?", "".join((role or " ")[:1] for role, _ in kept)):
            way = (cost, "".join(c[1] for c in choice), kept)
            best = min(best, way, key=lambda w: w[:2]) if best else way
    return best


def test_equals_a_search_through_all_edits(spark):
    pick = random.Random(7)
    rows, expected = [], {}
    texts = ["Yes.", "No!", "and then", "  ", None, "Why?\n", "..", " "]
    for conv_id in range(150):
        roles = [pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]) for _ in range(pick.randint(1, 4))]
        turns = [(role, pick.choice(texts)) for role in roles]
        numbers = sorted(pick.sample(range(9), len(turns)))
        if pick.random() < 0.2:
            numbers[0] = None
        rows += [(conv_id, n, *turn, "aside") for n, turn in zip(numbers, turns, strict=True)]
        known = [n for n in numbers if n is not None]
        initials = [(role or " ")[0] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [faults(turns).count(name) for name in ("blank", "duplicate", "truncated")]
        cost, audit, kept = search(turns)
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        gaps = known[-1] - known[0] + 1 - len(known) if known else 0
        expected[conv_id] = (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    rows.append((None, 1, "user", "Lost.", ""))
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(i,) for i in range(151)], "conv_id long")
    expected[150] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for segment_turns in (4096, 2):  # in one piece, and put together from segments
        result = {r["conv_id"]: tuple(r)[1:] for r in audited_conversations(docs, every, segment_turns).collect()}
        assert result == expected


def test_long_conversation_with_copies(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"Line {i // 2}.", "") for i in range(3000)] + [(1, 5, "user", "Again.", "")] * 500
    docs = spark.createDataFrame(rows, SCHEMA)
    one, many = (conversation_audits(docs, size).collect() for size in (10_000, 64))
    assert one == many and len(one[0]["audit"]) >= 3500 and one[0]["duplicate"] >= 499
    left = repaired_turns(docs, conversation_audits(docs)).orderBy("position").collect()
    assert re.fullmatch("(ua)+", "".join(r["role"][0] for r in left))
    assert [r["position"] for r in left] == list(range(1, len(left) + 1))


def test_empty_table(spark):
    assert audited_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("same_hash", [False, True])
def test_edit_order_is_that_of_strings(monkeypatch, same_hash):
    if same_hash:  # every sequence collides
        monkeypatch.setattr("pricetrail.llm.conversation_repair.MODULUS", 1)
    pick, root = random.Random(3), Edits()
    nodes = [root]
    for _ in range(300):
        nodes.append(Edits(pick.choice(nodes[-40:]), pick.choice("DIK")))
    for _ in range(2000):
        one, two = pick.choice(nodes), pick.choice(nodes)
        assert (one < two) == (one.text() < two.text())
