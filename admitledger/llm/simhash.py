"""Groups of documents whose 64-bit SimHash fingerprints differ in two bits or fewer, directly or through others.

The 64 bits are cut into nine segments laid in a ring.  If two fingerprints differ in no more than two bits in all,
then the ring has a start from which every chain of consecutive segments stays within its share of the two bits: a
chain of l segments differs in at most 2 l / 9 (Qin and Xiao, Pigeonring, 2018).  The first four segments of that
chain must then be equal, so fingerprints meet by those 28 bits, one meeting for each start.  The longer chains prune
what meets before all bits are compared.

Fingerprints that crowd at one meeting would need as many comparisons as the square of their number.  They are linked
through their neighbours instead: two fingerprints differ in at most two bits exactly if some value lies within one
bit of both, and no value has more than 65 such neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import read
from admitledger.llm.words import BETWEEN_SPACES, blocks, find_words
from admitledger.operators.graph import connected_components
from admitledger.session import materialize, ship_package

SHINGLE_WORDS = 3
SEED = 42
DIFFERING_BITS = 2
SEGMENTS = 9
#: Bit at which each segment begins, and the end of the last.
EDGES = [round(i * 64 / SEGMENTS) for i in range(SEGMENTS + 1)]
#: Segments of the longest chain whose share is less than one bit.
EQUAL_SEGMENTS = (SEGMENTS - 1) // DIFFERING_BITS
#: Fingerprints at one meeting that are compared with each other; more are linked through their neighbours.
CROWD = 64


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of three words, in order, and where each text's hashes begin (with the end of the last)."""
    words = find_words(texts, BETWEEN_SPACES, lower=True)
    # every word is followed by white space, of which one character stays and becomes a space
    inside = BETWEEN_SPACES[words.data]
    stays = inside.copy()
    stays[words.end] = True
    joined = np.where(inside, words.data, 32).astype(np.uint8)[stays].tobytes()
    end = np.cumsum(words.end - words.start + 1) - 1
    start = end - (words.end - words.start)
    # a text's last words start no run, except the first word of a text that is shorter than a run
    n = words.counts()
    runs = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(runs)))
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    last = np.minimum(first + SHINGLE_WORDS, np.repeat(words.bounds[1:], runs)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(start[first].tolist(), end[last].tolist())]
    return np.array(hashes, np.uint64), bounds


def simhashes(texts: list[str | None]) -> np.ndarray:
    """Fingerprint of each text: the bits that are set in more than half of its hashes; 0 without words."""
    out = [np.empty(0, np.uint64)]
    for part in blocks(texts):
        hashes, bounds = shingle_hashes(texts[part])
        some = np.flatnonzero(np.diff(bounds))
        found = np.zeros(len(bounds) - 1, np.uint64)
        if len(some):
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, bounds[some], axis=0, dtype=np.int64)
            most = np.packbits(2 * ones > np.diff(bounds)[some][:, None], axis=1, bitorder="little")
            found[some] = most.view("<u8").ravel()
        out.append(found)
    return np.concatenate(out)


def _turned(value: Column, by: int) -> Column:
    return F.shiftrightunsigned(value, by).bitwiseOR(F.shiftleft(value, 64 - by)) if by else value


def meetings(fingerprint: Column) -> Column:
    """For each start in the ring, its number and the bits of the segments that must be equal, as one integer."""
    out = []
    for start, edge in enumerate(EDGES[:-1]):
        bits = (EDGES[(start + EQUAL_SEGMENTS) % SEGMENTS] - edge) % 64
        out.append(_turned(fingerprint, edge).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(start << 40))
    return F.array(*out)


def within_budget(a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Places where ``a`` and ``b`` differ in two bits or fewer and no chain from ``start`` exceeds its share."""
    edges = np.array(EDGES[:-1], np.uint64)[start]
    apart = a ^ b
    apart = (apart >> edges) | (apart << ((np.uint64(64) - edges) % np.uint64(64)))
    left = np.arange(len(a))
    for length in range(EQUAL_SEGMENTS + 1, SEGMENTS + 1):
        bits = np.array([(EDGES[(s + length) % SEGMENTS] - EDGES[s]) % 64 or 64 for s in range(SEGMENTS)], np.uint64)
        chain = apart[left] & (~np.uint64(0) >> (np.uint64(64) - bits[start[left]]))
        left = left[np.bitwise_count(chain) <= DIFFERING_BITS * length // SEGMENTS]
    return left


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each meeting."""
    for batch in batches:
        met, lists = batch["meeting"].to_numpy(), batch["met"]
        at = np.repeat(np.arange(len(met)), np.diff(lists.offsets.to_numpy()))
        members = lists.flatten()
        value, rep = members.field("fingerprint").to_numpy().view(np.uint64), members.field("rep").to_numpy()
        pairs = []
        for step in range(1, CROWD):
            one = np.flatnonzero(at[:-step] == at[step:])
            if not len(one):
                break
            near = one[within_budget(value[one], value[one + step], met[at[one]] >> 40)]
            pairs.append((rep[near], rep[near + step]))
        src, dst = (np.concatenate(x) for x in zip(*pairs)) if pairs else (rep[:0], rep[:0])
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """(key, fingerprint, component_id) of each document; ``component_id`` is the smallest key that links lead to.

    Shingles are runs of three lower-cased words, repeats included; a shorter text is one shingle.  Texts without
    words, null ones too, have fingerprint 0.  Keys are integers; rows without one are left out, and rows with equal
    keys are fingerprinted each.  At most ``crowd`` fingerprints, 64 or fewer, are compared at one meeting.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series(simhashes(texts.tolist()).view(np.int64))

    signed = materialize(docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), sign(text).alias("fingerprint")), "simhash")
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("id").alias("rep")), "simhash")
    rows = distinct.select("fingerprint", "rep", F.explode(meetings(F.col("fingerprint"))).alias("meeting"))
    busy = rows.groupBy("meeting").agg(F.count("*").alias("n")).where("n > 1")
    rows = materialize(rows.join(busy, "meeting"), "simhash")
    compared = rows.where(F.col("n") <= crowd).groupBy("meeting").agg(
        F.collect_list(F.struct("fingerprint", "rep")).alias("met")).mapInArrow(_compare, "src long, dst long")
    one_bit = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    neighbours = rows.where(F.col("n") > crowd).select("fingerprint", "rep").distinct().select(
        "rep", F.explode(F.transform(one_bit, lambda bit: bit.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    crowded = neighbours.groupBy("value").agg(F.min("rep").alias("src"), F.collect_list("rep").alias("reps")).where(
        F.size("reps") > 1).select("src", F.explode("reps").alias("dst")).where("src != dst")
    groups = connected_components(compared.union(crowded))
    named = distinct.join(groups, F.col("rep") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return signed.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return simhash_groups(read(spark, data_dir, "documents"))
