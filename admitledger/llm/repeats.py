"""Removal of passages that repeat word for word, by fixed-block anchors.

Every document is cut into blocks of ten words, which are indexed.  Every run of ten words, at any
offset, is looked up in the index.  A repeated window of twenty words covers a whole block of its first
occurrence, so windows without a hit are new and only those around hits need an exact comparison: their
hashes are exchanged to learn which occurred earlier, and adjacent ones join to maximal repeats.

Documents are handled in chunks of neighbouring ids.  What chunks tell each other is packed: one row for
each chunk and slot of the hash space holds the sorted hashes, and first lookups need three bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import read
from admitledger.llm.words import BETWEEN_SPACES, blocks, find_words, windows
from admitledger.session import ship_package

WINDOW_WORDS = 20
CHUNK_CHARS = 2_000_000
#: Characters of text whose hashes one slot takes up.
SLOT_CHARS = 6_000_000

PACKED = "slot int, chunk int, indexed boolean, hashes binary"
FOUND = "chunk int, slot int, hashes binary"


def small(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Slot and 24 bits of each hash; enough to rule out nearly all windows that are new."""
    return (hashes % np.uint64(n_slots)) << np.uint64(24) | hashes >> np.uint64(40)


def by_slot(keys: np.ndarray, n_slots: int, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of each slot that has any; ``slots`` must ascend."""
    cuts = np.flatnonzero(np.diff(slots, prepend=-1, append=n_slots))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(slots[a]), keys[a:b]


def three_bytes(keys: np.ndarray) -> bytes:
    """The low 24 bits of sorted keys, byte place by byte place, which compresses well."""
    return keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def from_three_bytes(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(3, -1).astype(np.uint32)
    return planes[0] | planes[1] << np.uint32(8) | planes[2] << np.uint32(16)


def anchors(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and of the blocks among them."""
    runs, indexed = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for part in blocks(texts):
        words = find_words(texts[part], BETWEEN_SPACES)
        first, hashes = windows(words, size)
        place = first - np.repeat(words.bounds[:-1], words.counts())[first] if len(first) else first
        runs.append(hashes)
        indexed.append(hashes[place % size == 0])
    return np.concatenate(runs), np.concatenate(indexed)


def earlier_in_chunk(hashes: np.ndarray) -> np.ndarray:
    """Whether the same hash stands further left."""
    _, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    return first[at] < np.arange(len(hashes))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def all_windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the texts; place among all words and hash of each window."""
    counts, first, hashes, before = [], [], [], 0
    for part in blocks(texts):
        words = find_words(texts[part], BETWEEN_SPACES)
        f, h = windows(words, size)
        counts.append(words.counts())
        first.append(f + before)
        hashes.append(h)
        before += len(words.start)
    return np.concatenate(counts), np.concatenate(first), np.concatenate(hashes)


def near_hits(first: np.ndarray, hit_places: np.ndarray, n_words: int, reach: int) -> np.ndarray:
    """Windows, by their first words, with a hit that starts within the next ``reach`` words."""
    hits = np.zeros(n_words + 1, np.int64)
    hits[hit_places + 1] = 1
    hits = np.cumsum(hits)
    return hits[np.minimum(first + reach + 1, n_words)] > hits[first]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS,
                   chunk_chars: int = CHUNK_CHARS, slot_chars: int = SLOT_CHARS) -> DataFrame:
    """(key, n_words, n_removed, kept): each document without the words of repeated windows.

    A window is ``size`` consecutive words of one document; it is repeated if the same words also start
    earlier: in a document of a smaller integer key, or further left.  Words stand between white space and
    ``kept`` joins them by single spaces.  Null, empty and shorter texts lose nothing.  Rows with equal
    keys are taken in the order of their texts, rows without a key before all others.
    Other columns are left out; join the result by key.
    """
    ship_package(docs.sparkSession)
    block = size // 2
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_chunks, n_slots = int(chars // chunk_chars) + 1, int(chars // slot_chars) + 1
    cuts = np.unique(docs.approxQuantile("key", [i / n_chunks for i in range(1, n_chunks)], 0.1 / n_chunks)
                     if n_chunks > 1 else [])

    @F.pandas_udf("int")
    def chunk_of(keys: pd.Series) -> pd.Series:
        places = np.searchsorted(cuts, keys.fillna(0).to_numpy(), "right")
        return pd.Series(np.where(keys.isna(), -1, places).astype("int32"))

    placed = docs.withColumn("chunk", chunk_of("key"))

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for chunk, rows in frame.groupby("chunk"):
                out = []
                for indexed, hashes in enumerate(anchors(rows.text.tolist(), block)):
                    keys = np.unique(small(hashes, n_slots))
                    slots = (keys >> np.uint64(24)).astype(np.int64)
                    out += [(slot, chunk, bool(indexed), three_bytes(k)) for slot, k in by_slot(keys, n_slots, slots)]
                yield pd.DataFrame(out, columns=["slot", "chunk", "indexed", "hashes"])

    def match(group: pa.Table) -> pa.Table:
        """Tell the chunks which of their runs also stand in others, on either side in an indexed block."""
        parts = [from_three_bytes(x) for x in group["hashes"].to_pylist()]
        n = [len(p) for p in parts]
        keys = np.concatenate(parts).astype(np.int64)
        chunk, indexed = np.repeat(group["chunk"].to_numpy(), n), np.repeat(group["indexed"].to_numpy(), n)
        in_index = np.zeros(1 << 24, bool)
        in_index[keys[indexed]] = True
        ok = in_index[keys] & ~indexed
        pairs = np.unique((chunk[ok].astype(np.int64) + 1) << 24 | keys[ok])
        chunks_with = np.bincount(pairs & 0xFFFFFF, minlength=1 << 24)
        pairs = pairs[chunks_with[pairs & 0xFFFFFF] > 1]
        owner = (pairs >> 24) - 1
        cuts = np.flatnonzero(np.diff(owner, prepend=-2, append=1 << 40))
        return pa.table({"chunk": pa.array(owner[cuts[:-1]], pa.int32()),
                         "slot": pa.array(np.full(len(cuts) - 1, group["slot"][0].as_py()), pa.int32()),
                         "hashes": pa.array([three_bytes(pairs[a:b] & 0xFFFFFF) for a, b in zip(cuts[:-1], cuts[1:])],
                                            pa.binary())})

    def extend(rows: pa.Table, found: pa.Table) -> pa.Table:
        """Exact hashes of the windows around the runs that were found elsewhere."""
        texts = rows["text"].to_pylist()
        out = []
        if len(texts) and len(found):
            known = np.sort(np.concatenate([from_three_bytes(h).astype(np.uint64) | np.uint64(s) << np.uint64(24) for s, h in zip(
                found["slot"].to_pylist(), found["hashes"].to_pylist())]))
            counts, first, runs = all_windows(texts, block)
            hits = first[is_in(small(runs, n_slots), known)]
            _, first, hashes = all_windows(texts, size)
            wanted = np.unique(hashes[near_hits(first, hits, int(counts.sum()), size - block)])
            slots = (wanted % np.uint64(n_slots)).astype(np.int64)
            order = np.argsort(slots, kind="stable")
            chunk = rows["chunk"][0].as_py()
            out = [(slot, chunk, True, h.tobytes()) for slot, h in by_slot(wanted[order], n_slots, slots[order])]
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(
            (pa.int32(), pa.int32(), pa.bool_(), pa.binary()))], names=["slot", "chunk", "indexed", "hashes"])

    def not_first(group: pa.Table) -> pa.Table:
        """Tell each chunk which of its windows also stand in an earlier chunk."""
        group = group.sort_by("chunk")
        parts = [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        ends = np.cumsum([len(p) for p in parts])
        later = earlier_in_chunk(np.concatenate(parts))
        kept = [p[m].tobytes() for p, m in zip(parts, np.split(later, ends[:-1]))]
        return pa.table({"chunk": group["chunk"], "slot": group["slot"], "hashes": pa.array(kept, pa.binary())})

    def strip(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("text", "ascending")])
        texts = rows["text"].to_pylist()
        known = np.sort(np.frombuffer(b"".join(found["hashes"].to_pylist()), np.uint64))
        kept, removed, counts = [], [], np.zeros(0, np.int64)
        if texts:
            counts, first, hashes = all_windows(texts, size)
            repeated = first[is_in(hashes, known) | earlier_in_chunk(hashes)]
            cover = np.zeros(int(counts.sum()) + 1, np.int64)
            np.add.at(cover, repeated, 1)
            np.add.at(cover, repeated + size, -1)
            covered = np.cumsum(cover)[:-1] > 0
            before = 0
            for part in blocks(texts):
                words = find_words(texts[part], BETWEEN_SPACES)
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    gone = covered[before + a:before + b]
                    removed.append(int(gone.sum()))
                    # words side by side that stay are cut out at once, unless other white space parts them
                    stay = np.flatnonzero(~gone) + a
                    kept.append(b" ".join([words.data[s:e].tobytes() for s, e in zip(
                        words.start[stay].tolist(), words.end[stay].tolist())]).decode("utf-8", "surrogatepass"))
                before += len(words.start)
        return pa.table({"key": rows["key"], "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    hits = placed.select("chunk", "text").mapInPandas(look_up, PACKED).groupBy("slot").applyInArrow(match, FOUND)
    chunks = placed.groupBy("chunk")
    near = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(extend, PACKED)
    known = near.groupBy("slot").applyInArrow(not_first, FOUND)
    out = chunks.cogroup(known.groupBy("chunk")).applyInArrow(strip, "key long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
