"""Cheapest repair of damaged conversations, so that turns of user and assistant alternate again.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn.
Turns can be kept (K, free), given to the user or the assistant (R, 2), deleted (D, 3) or inserted without text
(I, 2).  Blank and repeated turns must go, and a truncated turn that stays costs 1.  The repair is written as an
audit, one letter for each edit; of equally cheap ones the first in ASCII order is taken.

What a repair costs depends only on each turn's role and fault, so a conversation becomes a signature of one letter
per turn.  Signatures are stored by their common ends: a node stands for one ending, whatever conversations it ends.
Each node holds, for each state of the grammar, what the rest of the conversation costs and the first edit of its
audit, whose rest is that of a node further on.  Signatures are dealt out and sorted from their last letter, so each
ending is worked out once for all conversations and only one path of nodes is in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitledger.session import materialize, ship_package

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Roles by initial; any other role is "x" in a signature. Truncated turns have capitals, those that must go are "d".
ROLES = {"u": "user", "a": "assistant"}
#: States of the grammar: nothing yet, after the system's, the user's and the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next, and the state after it. The start allows the system's turn as well.
NEXT = (("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER))
COMPLETE = (START, ASSISTANT)
NEVER = 1 << 40

Node = tuple[tuple[int, str, int], ...]  # per state: cost to go, first edit, state after it


def _with_inserts(options: list[tuple[int, str, int]]) -> Node:
    """The cheaper of each state's option and an inserted turn before it."""
    out = list(options)
    # an insert leads to the user's or the assistant's state, and two in a row to where one began
    for state in (USER, ASSISTANT, START, SYSTEM):
        after = NEXT[state][1]
        follow = (out if state in (START, SYSTEM) else options)[after][0]
        out[state] = min(options[state], (INSERT + follow, "I", after))
    return tuple(out)


#: Nothing is left of the conversation.
END = _with_inserts([(0 if state in COMPLETE else NEVER, "", state) for state in range(4)])


def node_before(letter: str, rest: Node) -> Node:
    """The node of an ending that begins with ``letter`` and goes on as ``rest``."""
    options = []
    role, extra = letter.lower(), TRUNCATED if letter.isupper() else 0
    for state, (wanted, after) in enumerate(NEXT):
        choices = [(DELETE + rest[state][0], "D", state)]
        if letter != "d":
            choices.append((REROLE + extra + rest[after][0], "R", after))
            if role == wanted:
                choices.append((KEEP + extra + rest[after][0], "K", after))
            elif role == "s" and state == START:
                choices.append((KEEP + extra + rest[SYSTEM][0], "K", SYSTEM))
        options.append(min(choices))
    return _with_inserts(options)


def audits(signatures: Iterator[str]) -> Iterator[tuple[str, str, int]]:
    """(signature, audit, cost) of signatures in the order of their reversed text, or slower in any order."""
    path, before = [END], ""
    for signature in signatures:
        turned = signature[::-1]
        common = 0
        if turned.startswith(before):
            common = len(before)
        else:
            while common < len(turned) and turned[common] == before[common]:
                common += 1
        del path[common + 1:]
        for letter in turned[common:]:
            path.append(node_before(letter, path[-1]))
        before = turned
        edits, state, left = [], START, len(turned)
        while True:
            _, edit, state = path[left][state]
            if not edit:
                break
            edits.append(edit)
            left -= edit != "I"
        yield signature, "".join(edits), path[-1][START][0]


def describe(roles: list[str], texts: list[str]) -> tuple[str, int, int, int, int]:
    """Signature of a conversation and its numbers of blank, repeated, truncated and wrongly following turns."""
    seen, letters, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in zip(roles, texts):
        role = turn[0][:1] if turn[0][:1] in ("s", "u", "a") else "x"
        text = turn[1].rstrip(WHITE_SPACE)
        fault = ("blank" if not text else "duplicate" if turn in seen else
                 "truncated" if not text.endswith(SENTENCE_ENDS) else None)
        seen.add(turn)
        if fault:
            counts[fault] += 1
        letters.append(role if not fault else role.upper() if fault == "truncated" else "d")
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return "".join(letters), *counts.values(), illegal


def repaired(roles: list[str], texts: list[str], audit: str) -> str:
    """The conversation after the edits of ``audit``, a line "role:text" for each turn."""
    lines, state, at = [], START, 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else (roles[at], texts[at])
        at += edit != "I"
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            state = SYSTEM
        else:
            wanted, state = NEXT[state]
            role = role if edit == "K" else ROLES[wanted]
        lines.append(f"{role}:{text}")
    return "\n".join(lines)


def _conversations(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[str]]]:
    turns = batch["turns"]
    roles, texts = (turns.flatten().field(name).to_pylist() for name in ("role", "text"))
    bounds = turns.offsets.to_pylist()
    bounds = [b - bounds[0] for b in bounds]
    for a, b in zip(bounds, bounds[1:]):
        yield roles[a:b], texts[a:b]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired) of each conversation.

    Turns are taken by their number, nulls first, and equal numbers by role and text.  A null role or text counts as
    one space.  ``gaps`` is how many numbers are missing between the first and the last.  ``conversations`` may name
    further keys, whose conversations have no turn left: their numbers are 0 and their texts empty.  Turns without a
    key belong to no conversation and are left out.  A conversation is one row here, so it must fit in memory.
    """
    spark = turns.sparkSession
    ship_package(spark)
    blank = F.lit(" ")
    whole = turns.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"),
                                             F.coalesce(text, blank).alias("text")))).alias("turns"),
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"))
    if conversations is not None:
        keys = conversations.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct()
        whole = keys.join(whole, "id", "left").select(
            "id", F.coalesce("turns", F.array().cast(whole.schema["turns"].dataType)).alias("turns"),
            F.coalesce("gaps", F.lit(0)).alias("gaps"))

    kind = whole.schema["id"].dataType.simpleString()
    turns_kind = whole.schema["turns"].dataType.simpleString()
    faults = ["blank", "duplicate", "truncated", "illegal"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(*c) for c in _conversations(batch)]
            signature, *counts = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(signature, pa.string()), *(pa.array(c, pa.int64()) for c in counts)],
                [*batch.schema.names, "signature", *faults])

    signed = materialize(whole.mapInArrow(
        sign, f"id {kind}, turns {turns_kind}, gaps long, signature string, " + ", ".join(f"{f} long" for f in faults)),
        "conversation-repair")

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (s for batch in batches for s in batch["signature"].to_pylist())
        rows, size = [], 0
        for row in audits(waiting):
            rows.append(row)
            size += len(row[0])
            if size > 1_000_000 or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["signature", "audit", "cost"])
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["signature", "audit", "cost"])

    endings = signed.select("signature").distinct().withColumn("turned", F.reverse("signature"))
    costs = materialize(endings.repartitionByRange("turned").sortWithinPartitions("turned").select("signature").mapInArrow(
        work_out, "signature string, audit string, cost long"), "conversation-repair")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [repaired(*c, audit) for c, audit in zip(_conversations(batch), batch["audit"].to_pylist())]
            kept = [n for n in batch.schema.names if n != "turns"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), pa.array(texts, pa.string())], [*kept, "repaired"])

    out = signed.join(costs, "signature").select("id", "turns", "gaps", *faults, "cost", "audit").mapInArrow(
        apply, f"id {kind}, gaps long, " + ", ".join(f"{f} long" for f in faults) + ", cost long, audit string, repaired string")
    return out.withColumnRenamed("id", key)
