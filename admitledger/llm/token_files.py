"""Token ids in compact binary form, and back.

Ids are replaced by their rank in the corpus, most frequent first, and each rank is written in as few
bytes as it needs.  The byte counts, two bits for each id, stand apart in control bytes, so a table of
the 256 control bytes gives the lengths of four ids at a time and whole blocks decode without a loop.

A corpus is a Parquet table of blocks (``blocks``: the documents' ids and token counts, control bytes,
data bytes) and one of ranks (``ranks``: token id by rank).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import read
from admitledger.llm.tokens import BLOCK_CHARS, encoder
from admitledger.llm.words import blocks as text_blocks
from admitledger.session import discard, materialize, run_folder, ship_package

END_ID = 2
LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3).astype(np.uint8) + 1


def encode(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned numbers below 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return np.bitwise_or.reduce(control, 1).astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of a block."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.concatenate((np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)))
    out = raw[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= raw[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _plain(ids: bytes, sizes: np.ndarray) -> np.ndarray:
    """Ids as the encoder wrote them, in two bytes each for small vocabularies, else in four."""
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * int(np.sum(sizes)) else "<u4")


def _token_counts(blocks: DataFrame) -> DataFrame:
    """(token, n) over blocks of ids."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for frame in frames:
            for ids, sizes in zip(frame.ids, frame.sizes):
                n = np.bincount(_plain(ids, sizes), minlength=len(total))
                n[:len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    return blocks.select("ids", "sizes").mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> str:
    """Write the ids of all documents, in ascending order of ``key``, to a new folder ``path``.

    The order holds through the files of ``blocks`` by name and through the rows of each.

    The end id closes each document; null and empty texts have it alone.  Rows without a key come first,
    and equal keys stay side by side.  Ranks are counted over all documents; their number is that of the
    vocabulary.  Nothing else of a document is written, so its other columns may have any names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # rows with equal keys, or without one, are dealt out by their text
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("spread"))

    def tokenise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = 0
        for frame in frames:
            texts = frame.text.tolist()
            for part in text_blocks(texts, BLOCK_CHARS):
                ids, bounds = encoder(tokenizer).encode_closed(texts[part], end_id)
                sizes = np.diff(bounds)
                keys = [None if pd.isna(k) else int(k) for k in frame.key.iloc[part]]
                yield pd.DataFrame({"before": [before], "keys": [keys], "sizes": [sizes],
                                    "ids": [ids.tobytes()]})
                before += len(ids)

    ordered = docs.repartitionByRange("key", "spread").sortWithinPartitions("key", "spread").select("key", "text")
    plain = materialize(ordered.mapInPandas(tokenise, "before long, keys array<long>, sizes array<int>, ids binary").withColumn(
        "shard", F.spark_partition_id()), "token-files", compression="zstd")
    counts = _token_counts(plain).collect()
    by_rank = [r.token for r in sorted(counts, key=lambda r: (-r.n, r.token))]
    spark.createDataFrame(pd.DataFrame({"rank": range(len(by_rank)), "token": by_rank}), "rank int, token long").coalesce(
        1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(rank_of)

    @F.pandas_udf("control binary, data binary")
    def coded(ids: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([encode(shared.value[_plain(x, n)]) for x, n in zip(ids, sizes)], columns=["control", "data"])

    # files are numbered by range, so their names are in the order of the documents
    in_order = plain.repartitionByRange("shard", "before").sortWithinPartitions("shard", "before")
    in_order.select("shard", "before", "keys", "sizes", coded("ids", "sizes").alias("c")).select(
        "shard", "before", "keys", "sizes", "c.*").write.option("compression", "zstd").parquet(f"{path}/blocks")
    discard(plain)
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, token_ids) of each document; start counts the ids of all documents before it."""
    ship_package(spark)
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    tokens = spark.sparkContext.broadcast(np.array([r.token for r in ranks], "<u4"))
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row for each task that wrote
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts, total = {}, 0
    for r in shards.orderBy("shard").collect():
        starts[r.shard] = total
        total += r.n

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                ids = tokens.value[decode(b.control, b.data, int(np.sum(b.sizes)))]
                ends = np.cumsum(b.sizes, dtype=np.int64)
                yield pd.DataFrame({"key": pd.array(b.keys, "Int64"), "start": starts[b.shard] + b.before + ends - b.sizes,
                                    "n_tokens": b.sizes, "token_ids": [x.tobytes() for x in np.split(ids, ends[:-1])]})

    return blocks.mapInPandas(run, "key long, start long, n_tokens long, token_ids binary")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids and read them back: where each document lies, and a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = write_tokens(read(spark, data_dir, "documents"), run_folder(spark, "token-files"), tokenizer)
    return read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                           F.crc32("token_ids").alias("ids_crc32"))
