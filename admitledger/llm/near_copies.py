"""Near copies: pairs of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands, whose number and length follow from the recall wanted at the
threshold.  Documents that agree in a band are candidates; every pair of candidates is compared on its
full shingle sets.  Documents with the same set are compared once, as one text.

Linked documents can be as many as the square of a group's size, so links are counted where they are
found and only as many leave a task as it takes to hold its groups together.  Candidates that hang
together are dealt into cells of bounded size, and each pair of cells is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import read
from admitledger.llm.words import LETTERS_AND_DIGITS, blocks, find_words, scramble, shingles
from admitledger.operators.graph import connected_components
from admitledger.session import materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
#: Documents and shingles that one cell of candidates holds on average, at most.
CELL_DOCUMENTS = 256
CELL_SHINGLES = 400_000


def banding(similarity: float, recall: float, most_hashes: int = 160) -> tuple[int, int]:
    """Number of bands and hashes in each: the longest bands that find pairs at ``similarity`` with ``recall``."""
    best = (1, 1)
    for rows in range(1, 17):
        hit = similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit < 1 else 1
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> list[np.ndarray]:
    """One hash for each band of a set's minimum hashes; none for an empty set."""
    seeds = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, dtype=np.uint64)
    out = []
    for s in sets:
        if not len(s):
            out.append(np.empty(0, np.int64))
            continue
        least = np.full(len(seeds), ~np.uint64(0))
        for part in np.array_split(s, len(s) // 1024 + 1):
            mixed = (part[None, :] ^ seeds[:, None]) * np.uint64(0x9E3779B97F4A7C15)
            least = np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(1))
        folded = np.zeros(bands, np.uint64)
        for column in least.reshape(bands, rows).T:
            folded = scramble(folded ^ column)
        out.append(folded.view(np.int64))
    return out


def set_id(shingle_set: np.ndarray) -> str:
    """Name of a set by its size and two sums over its hashes."""
    sums = [int(scramble(shingle_set ^ np.uint64(k)).sum(dtype=np.uint64)) for k in (1, 2)]
    return f"{len(shingle_set)}-{sums[0]:x}-{sums[1]:x}"


def shingle_sets(texts: list[str | None]) -> Iterator[list[np.ndarray]]:
    for part in blocks(texts):
        yield shingles(find_words(texts[part], LETTERS_AND_DIGITS, lower=True), SHINGLE_WORDS)


def common_shingles(a: list[np.ndarray], b: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all sets of ``a`` with all of ``b``."""
    sizes_a, sizes_b = [len(x) for x in a], [len(x) for x in b]
    values, at = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    split = sum(sizes_a)
    seen = np.zeros((2, len(values)), bool)
    seen[0, at[:split]] = True
    seen[1, at[split:]] = True
    place = np.cumsum(seen.all(0)) - 1
    in_both = seen.all(0)[at]
    row_a, row_b = np.repeat(np.arange(len(a)), sizes_a), np.repeat(np.arange(len(b)), sizes_b)
    sides = []
    for rows, places, used in ((row_a, at[:split], in_both[:split]), (row_b, at[split:], in_both[split:])):
        rows, places = rows[used], place[places[used]]
        order = np.argsort(places, kind="stable")
        sides.append((rows[order], places[order]))
    total = np.zeros((len(a), len(b)), np.float32)
    for begin in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        dense = []
        for (rows, places), n in zip(sides, (len(a), len(b))):
            x, y = np.searchsorted(places, (begin, begin + columns))
            part = np.zeros((n, columns), np.float32)
            part[rows[x:y], places[x:y] - begin] = 1
            dense.append(part)
        total += dense[0] @ dense[1].T
    return total


def linked(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether each set of ``a`` is as similar as ``similarity`` to each of ``b``."""
    common = common_shingles(a, b).astype(np.float64)
    either = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :] - common
    return common >= similarity * either - 1e-9


def spanning(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that hold together what the symmetric matrix ``links`` connects."""
    left = np.ones(len(links), bool)
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root], ready = False, [root]
        while ready:
            here = ready.pop()
            for other in np.flatnonzero(links[here] & left).tolist():
                left[other] = False
                ready.append(other)
                yield root, other


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                recall: float = RECALL, cell_documents: int = CELL_DOCUMENTS, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """(key, class_id, copy_of, n_links) of each document.

    ``copy_of`` is the smallest key with the same shingles, ``class_id`` the smallest key that links lead
    to, and ``n_links`` the number of other documents that are as similar as ``similarity``, copies
    included.  Keys are integers; rows without one are left out, and rows with equal keys count as one
    document with one of their texts.  A text of fewer than five words has one shingle.  Texts
    without words, null ones too, are copies of each other and near to nothing else.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows = banding(similarity, recall)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where(
        "id IS NOT NULL")

    @F.pandas_udf("set_id string, size long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for sets in shingle_sets(texts.tolist()):
            for s, bands_of in zip(sets, signatures(sets, bands, rows)):
                out.append((set_id(s), len(s), bands_of))
        return pd.DataFrame(out, columns=["set_id", "size", "bands"])

    signed = materialize(docs.select("id", sign("text").alias("s")).select("id", "s.*"), "near-copies")
    one_each = signed.groupBy("id").agg(F.min("set_id").alias("set_id"))
    sets = materialize(one_each.groupBy("set_id").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "near-copies")

    # candidates: each document hangs on the smallest one of each of its bands
    in_bands = signed.join(sets.select(F.col("rep").alias("id"), "set_id"), ["id", "set_id"]).select(
        "id", F.posexplode("bands").alias("band", "value"))
    tops = in_bands.groupBy("band", "value").agg(F.min("id").alias("top"), F.count("*").alias("n")).where("n > 1")
    hanging = in_bands.join(tops, ["band", "value"]).where("id != top").select(F.col("id").alias("src"), F.col("top").alias("dst"))
    groups = connected_components(hanging).select(F.col("node").alias("id"), F.col("component").alias("candidates"))
    sized = groups.join(sets.select(F.col("rep").alias("id"), "set_id", "copies"), "id").withColumn(
        "size", F.split("set_id", "-")[0].cast("long"))
    sizes = sized.groupBy("candidates").agg(F.greatest(
        F.ceil(F.count("*") / cell_documents), F.ceil(F.sum("size") / cell_shingles)).cast("int").alias("cells"))
    cells = materialize(sized.join(sizes, "candidates").select(
        "id", "set_id", "copies", "candidates", "cells", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int").alias("cell")), "near-copies")

    # a document of cell i meets those of every cell j in the task of (i, j), i <= j
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    meetings = docs.join(cells, "id").select("*", other.alias("other")).select(
        "id", "set_id", "copies", "text", "cell", "candidates", F.least("cell", "other").alias("i"), F.greatest("cell", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        sets = [s for part in shingle_sets(group["text"].to_pylist()) for s in part]
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        # of rows with one key, the one that the key stands for
        rows = {key: k for k, (key, name, s) in enumerate(zip(group["id"].to_pylist(), group["set_id"].to_pylist(), sets))
                if name == set_id(s)}
        group, sets = group.take(list(rows.values())), [sets[k] for k in rows.values()]
        ids, cell = group["id"].to_numpy(), group["cell"].to_numpy()
        a, b = np.flatnonzero(cell == i), np.flatnonzero(cell == j)
        links = np.zeros((len(ids), len(ids)), bool)
        if len(a) and len(b):
            links[np.ix_(a, b)] = linked([sets[k] for k in a], [sets[k] for k in b], similarity)
        links |= links.T
        np.fill_diagonal(links, False)
        # in the task of one cell with itself a link is between two of its own, else between the two cells
        pairs = [(int(ids[x]), int(ids[y])) for x, y in spanning(links)]
        copies = group["copies"].to_numpy()
        n = links @ copies.astype(np.float64)
        some = np.flatnonzero(n)
        return pa.table({"id": pa.array([*ids[some].tolist(), *(y for _, y in pairs)], pa.int64()),
                         "to": pa.array([None] * len(some) + [x for x, _ in pairs], pa.int64()),
                         "n": pa.array([*n[some].astype(int).tolist(), *[0] * len(pairs)], pa.int64())})

    found = materialize(meetings.groupBy("candidates", "i", "j").applyInArrow(
        compare, "id long, to long, n long"), "near-copies")
    classes = connected_components(found.where("to IS NOT NULL"), "id", "to")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    of_sets = sets.join(classes, F.col("rep") == F.col("node"), "left").join(counts, F.col("rep") == F.col("id"), "left").select(
        "set_id", "rep", F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return one_each.join(of_sets, "set_id").select(F.col("id").alias(key), "class_id", F.col("rep").alias("copy_of"), "n_links")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies(read(spark, data_dir, "documents"))
