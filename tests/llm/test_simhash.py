"""SimHash groups against a plain comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from admitledger.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints():
    random.seed(2)
    texts = [None, "", " \t\n", "One", "Zwei  Wörter", "a b c", "A\x0bB\x0cC d", "x " * 500, "\x85 \xa0 　 !",
             *(" ".join(random.choices(["Der", "die", "das", "É", "日本"], k=n)) for n in range(1, 60))]
    assert [int(x) for x in simhash.simhashes(texts)] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowd", [2, 64])
def test_groups(spark, crowd):
    random.seed(3)
    words = [f"w{i}" for i in range(400)]
    base = random.choices(words, k=300)
    texts = []
    for _ in range(70):  # near copies of one text, which crowd at some meetings
        copy = list(base)
        copy[random.randrange(300)] = random.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(random.choices(words, k=50)) for _ in range(30)] + [None, "", " ", texts[0], texts[0].upper()]
    rows = [(i, t, "clash") for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame([*rows, (None, "no key", "x")], "doc_id long, text string, rep string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.simhash_groups(docs, crowd=crowd).collect()}
    want = plain_groups(prints)
    assert found == {i: (prints[i], want[i]) for i in prints}
    assert len({want[i] for i in range(1, 71)}) < 70
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_every_pair_within_two_bits_meets():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 2000), dtype=np.uint64)
    b = a ^ flips[0] ^ flips[1]
    met = np.zeros(2000, bool)
    for start in range(simhash.SEGMENTS):
        met[simhash.within_budget(a, b, np.full(2000, start))] = True
    assert met.all()
