"""Benchmark decontamination: find passages of test items in training documents.

The windows of all test items are hashed into a set that every task receives.  Each document's word
windows are looked up in it, hits are compared word by word, and the words under them are reported
as spans, by which documents or only the passages can be removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import free_name, read
from admitledger.llm.words import LETTERS_AND_DIGITS, blocks, find_words, window_hashes
from admitledger.session import ship_package

WINDOW_WORDS = 13
#: Characters of test items that one broadcast set is built from; more items make more sets.
SET_CHARS = 20_000_000

HITS = "n_words long, spans array<struct<first:int,stop:int>>, items array<string>"


def item_windows(items: list[tuple[str, str | None]], size: int) -> dict[int, dict[int, list[tuple[bytes, list[str]]]]]:
    """By window length and hash, the words of each window and the ids of the items that hold it."""
    found: dict[tuple[int, bytes, int], set[str]] = defaultdict(set)
    for item, text in items:
        words = find_words([text], LETTERS_AND_DIGITS, lower=True)
        n = min(size, len(words.start))
        for i, h in enumerate(window_hashes(words.hashes, n).tolist() if n else []):
            found[n, words.text(i, i + n), h].add(item)
    out: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for (n, words, h), ids in found.items():
        out[n][h].append((words, sorted(ids)))
    return {n: dict(x) for n, x in out.items()}


def scan(texts: list[str | None], sets: dict) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text its word count, the hit runs of words (end exclusive) and the items found."""
    hashes = {n: np.sort(np.fromiter(x, np.uint64, len(x))) for n, x in sets.items()}
    for part in blocks(texts):
        words = find_words(texts[part], LETTERS_AND_DIGITS, lower=True)
        own = words.hashes
        covered = np.zeros(len(own) + 1, np.int64)
        items = defaultdict(set)
        for n, known in hashes.items():
            rolled = window_hashes(own, n)
            if not len(rolled):
                continue
            at = np.minimum(np.searchsorted(known, rolled), len(known) - 1)
            for i in np.flatnonzero(known[at] == rolled).tolist():
                text = int(np.searchsorted(words.bounds, i, "right")) - 1
                if i + n > words.bounds[text + 1]:
                    continue
                for window, ids in sets[n][int(rolled[i])]:
                    if window == words.text(i, i + n):
                        covered[i] += 1
                        covered[i + n] -= 1
                        items[text].update(ids)
        hit = np.cumsum(covered) > 0
        for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0])))) if k in items else ()
            yield int(b - a), list(zip(edges[::2], edges[1::2])), sorted(items[k]) if k in items else []


def _finder(spark: SparkSession, items: list[tuple[str, str | None]], size: int):
    shared = spark.sparkContext.broadcast(item_windows(items, size))

    @F.pandas_udf(HITS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, [{"first": int(a), "stop": int(b)} for a, b in spans], items)
                for n, spans, items in scan(texts.tolist(), shared.value)]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "contamination",
                       item: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS,
                       set_chars: int = SET_CHARS) -> DataFrame:
    """Add a struct column ``into`` (which replaces a column of that name) to every row of ``docs``.

    It holds ``n_words``; ``spans``, runs of words (end exclusive) that also stand in a test item; ``n_hit``,
    the words in them; and ``items``, the ids of those items.  Words are runs of letters and digits,
    compared in lower case.  A window is ``size`` words, or all words of a shorter item.  Null and
    wordless texts have no hits; items without an id or words are ignored; repeated rows give equal results.

    Benchmarks beyond ``set_chars`` characters are looked up set by set, each over all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item).cast("string").alias("i"), F.col(item_text).alias("t")).dropna()
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    n_sets = total // set_chars + 1
    found = free_name(docs, "found")
    out = docs.withColumn(found, F.array())
    for k in range(n_sets):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n_sets)) == k) if n_sets > 1 else items
        hits = _finder(spark, [(r.i, r.t) for r in part.toLocalIterator()], size)(F.col(text))
        out = out.withColumn(found, F.array(hits) if n_sets == 1 else F.concat(F.col(found), F.array(hits)))
    return out.withColumn(into, _merged(F.col(found))).drop(found)


def _merged(found: Column) -> Column:
    """One result of those of all sets: runs are joined where they overlap or touch."""
    runs = F.array_sort(F.flatten(F.transform(found, lambda x: x["spans"])))
    empty = F.array().cast("array<struct<first:int,stop:int>>")

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["stop"], run["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= run["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(run)))

    spans = F.when(F.size(found) > 1, F.aggregate(runs, empty, add)).otherwise(runs)
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
    return F.struct(found[0]["n_words"].alias("n_words"), spans.alias("spans"), n_hit.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda x: x["items"])))).alias("items"))


def is_contaminated(found: Column) -> Column:
    """A twentieth or more of the document's words stand in test items."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, words in passages of the benchmark, and a digest of the items found."""
    found = find_contamination(read(spark, data_dir, "documents").select("doc_id", "text"),
                               read(spark, data_dir, "benchmark"))
    c = F.col("contamination")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
                        F.size(c["items"]).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", c["items"]), 256).alias("items_sha256"),
                        is_contaminated(c).alias("contaminated"))
