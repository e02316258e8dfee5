"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random

from admitledger.llm import conversation_repair as repair


def cheapest(signature: str) -> tuple[str, int]:
    """Best-first search: the least cost, then the least audit, that leaves a well-formed conversation."""
    ready, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, made = heapq.heappop(ready)
        state = made[-1:] + ("" if made else "start")
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(signature) and state in ("start", "a"):
            return audit, cost
        following = "a" if state == "u" else "u"
        heapq.heappush(ready, (cost + 2, audit + "I", at, made + following))
        if at == len(signature):
            continue
        letter = signature[at]
        heapq.heappush(ready, (cost + 3, audit + "D", at + 1, made))
        if letter != "d":
            stays = cost + letter.isupper()
            heapq.heappush(ready, (stays + 2, audit + "R", at + 1, made + following))
            if letter.lower() == following or letter.lower() == "s" and not made:
                heapq.heappush(ready, (stays, audit + "K", at + 1, made + letter.lower()))


def test_audits_are_cheapest_and_first():
    random.seed(6)
    signatures = {"".join(random.choices("suaxSUAXd", k=random.randint(0, 7))) for _ in range(1500)}
    ordered = sorted(signatures, key=lambda s: s[::-1])
    assert [(s, *cheapest(s)) for s in ordered] == list(repair.audits(iter(ordered)))
    shuffled = random.sample(ordered, len(ordered))
    assert sorted(repair.audits(iter(shuffled))) == sorted((s, *cheapest(s)) for s in ordered)


def test_conversations(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello.", "x"), (1, 2, "assistant", "Hi!", "x"),
        (2, 5, "assistant", "Yes.", "x"), (2, 8, "assistant", "Yes.", "x"), (2, None, "user", "Is it", "x"),
        (3, None, None, None, None), (4, 1, "user", "One?", "x"), (4, 1, "user", "One?", "x"), (4, 2, "tool", "2.", "x"),
        (None, 1, "user", "No conversation.", "x")], "conv_id long, turn long, role string, text string, signature string")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    rows = {r.conv_id: r[1:] for r in repair.repair_conversations(turns, ids).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit, repaired
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello.\nassistant:Hi!"),
        2: (2, 0, 1, 1, 1, 4, "KKD", "user:Is it\nassistant:Yes."),
        3: (0, 1, 0, 0, 0, 3, "D", ""),
        4: (0, 0, 1, 0, 2, 5, "KDR", "user:One?\nassistant:2."),
        5: (0, 0, 0, 0, 0, 0, "", "")}
    assert repair.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations_share_their_end(spark):
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for c, n in ((1, 4001), (2, 4000)) for i in range(n)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: (r.cost, r.audit) for r in repair.repair_conversations(turns).collect()}
    assert found == {1: (2, "K" * 4000 + "KI"), 2: (0, "K" * 4000)}
