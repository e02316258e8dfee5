"""How five document filters work together: what each removes in every order, and whom it costs.

A document that passes through filters A to E ends the same way whatever their order, but which filter gets the
credit depends on it.  So each document becomes one 32-bit word, whose bit s says whether it survives the filters of
subset s.  Counting each bit position over all words gives the survivors of every subset, and every order and step
is a difference of two such counts.  The words are counted with carry-save adders: three words become a sum and a
carry, so whole columns of bits are added at once.

* A: fewer than 100 words; words are what lies between white space, and case matters.
* B: fewer than 80 % of the words are different ones.
* C: more than a tenth of the characters are capital letters A to Z.
* D: the text holds one of ``#$%&*|``.
* E: a document with a smaller key has the same text, anywhere in the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitledger.llm.tables import read
from admitledger.session import materialize, ship_package

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: Word of a document that fails the filters of a subset: bit s is set if s holds none of them.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate((either ^ c, words[3 * third:]))
        for word in words:
            counts += weight * ((word >> np.arange(32, dtype=np.uint32)) & np.uint32(1)).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _failed(text: Column) -> Column:
    """Subset of the filters A to D that a text fails, A in the lowest bit."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def subset_survivors(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     part: str = "lang") -> DataFrame:
    """(part, n, good, toxic) of each part: three arrays with the survivors of each of the 32 subsets.

    ``good`` counts documents whose ``quality`` label is 1, ``toxic`` those whose ``toxic`` label is 1; of several
    labels of one document the largest counts.  A null text is empty and a null part is the empty string.  A
    document without a key repeats nothing, and documents with equal keys don't repeat each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    seen = materialize(docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(whole.cast("binary"), 256)).alias("same"), _failed(whole).alias("failed")), "filter-audit")
    first = seen.groupBy("same").agg(F.min("id").alias("id")).where("id IS NOT NULL").withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    repeats = F.col("first").isNull() & F.col("id").isNotNull()
    rows = seen.join(first, ["same", "id"], "left").join(marks, "id", "left").select(
        "part", (F.col("failed") + F.when(repeats, SUBSETS // 2).otherwise(0)).alias("failed"),
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            code, words = parts.indices.to_numpy(), SURVIVAL[batch["failed"].to_numpy()]
            chosen = [np.ones(len(words), bool), *(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            out = [[positional_counts(words[rows & (code == i)]) for rows in chosen] for i in range(len(parts.dictionary))]
            flat = np.array(out, np.int64).reshape(-1, 3, SUBSETS)
            n = len(flat)
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(np.repeat(np.arange(n), SUBSETS))),
                 pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), n)),
                 *(pa.array(flat[:, i].ravel()) for i in range(3))], ["part", "subset", "n", "good", "toxic"])

    counts = rows.mapInArrow(count, "part string, subset int, n long, good long, toxic long")
    counts = counts.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    by_subset = F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic")))
    return counts.groupBy("part").agg(by_subset.alias("s")).select("part", "s.n", "s.good", "s.toxic")


def filter_orders(survivors: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the result of :func:`subset_survivors`.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant`` ones fail its filter but
    went earlier; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the removed ones with
    those labels.  ``shapley`` is what the filter removes summed over all orders.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = survivors.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def subset(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    steps = steps.withColumn("letter", F.col("filter_order").substr(F.col("step"), F.lit(1))).withColumns({
        "before": subset(F.col("filter_order").substr(F.lit(1), F.col("step") - 1)), "own": subset(F.col("letter"))})
    all_filters = SUBSETS - 1

    def lost(counts: str, before: Column) -> Column:
        return F.get(counts, before) - F.get(counts, before + F.col("own"))

    removed = lost("n", F.col("before"))
    return steps.select(
        "part", "filter_order", "step", F.get("n", F.col("before") + F.col("own")).alias("kept"), removed.alias("removed"),
        (lost("n", F.lit(0)) - removed).alias("redundant"), lost("n", all_filters - F.col("own")).alias("unique_fails"),
        lost("good", F.col("before")).alias("good_lost"), lost("toxic", F.col("before")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "letter")).alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from the documents of each language, in every order."""
    return filter_orders(subset_survivors(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
