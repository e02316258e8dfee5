"""Packing of tokenised documents into training sequences of several context sizes.

A document longer than the longest window is cut into full windows; what is left goes to the shortest
tier that holds it.  Each tier is packed from the longest down: a window takes one of its own pieces and
fills its gap with pieces of shorter tiers, cut to fit.  Sequences of one size are dealt into steps of
equal token counts, so that every training step costs the same.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import free_name, read
from admitledger.llm.tokens import BLOCK_CHARS, encoder
from admitledger.llm.words import blocks
from admitledger.session import ship_package

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 16_384
END_ID = 1
#: Tokens that a task gathers before it packs them.
GATHER_TOKENS = 1_000_000

PIECES = ("start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, "
          "window int, step_id long")

Piece = tuple[int, int, int]  # document, first token, length


class Packer:
    """Packs pieces tier by tier; keeps what does not fill a window for the next call."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers))
        self.waiting: dict[int, deque[Piece]] = {t: deque() for t in self.tiers}
        self.tokens = 0

    def add(self, doc: int, length: int) -> Iterator[tuple[int, list[Piece]]]:
        """Take in a document; its full windows of the longest tier are ready at once."""
        top = self.tiers[-1]
        for start in range(0, length - top + 1, top):
            yield top, [(doc, start, top)]
        if length % top:
            self._wait((doc, length - length % top, length % top))

    def _wait(self, piece: Piece, first: bool = False) -> None:
        queue = self.waiting[next(t for t in self.tiers if piece[2] <= t)]
        (queue.appendleft if first else queue.append)(piece)
        self.tokens += piece[2]

    def _take(self, tier: int, most: int) -> Piece | None:
        """A piece of at most ``most`` tokens from the longest filled tier up to ``tier``; the rest waits on."""
        for t in reversed([t for t in self.tiers if t <= tier]):
            if self.waiting[t]:
                doc, start, length = self.waiting[t].popleft()
                self.tokens -= length
                if length > most:
                    self._wait((doc, start + most, length - most), first=True)
                return doc, start, min(length, most)
        return None

    def windows(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Full windows, longest tier first; at the end also one window that may stay short."""
        for tier in reversed(self.tiers):
            while self.waiting[tier] and self.tokens >= tier:
                pieces, gap = [], tier
                while gap:
                    # its own piece first, then shorter ones, then its own again
                    own = not pieces or not any(self.waiting[t] for t in self.tiers if t < tier)
                    shorter = [t for t in self.tiers if t < tier and self.waiting[t]]
                    piece = self._take(tier if own or not shorter else shorter[-1], gap)
                    if piece is None:
                        break
                    pieces.append(piece)
                    gap -= piece[2]
                if gap:  # only longer tiers have tokens left
                    for piece in reversed(pieces):
                        self._wait(piece, first=True)
                    break
                yield tier, pieces
        if last and self.tokens:
            pieces = []
            while piece := self._take(self.tiers[-1], self.tiers[-1]):
                pieces.append(piece)
            yield self.tiers[-1], pieces


def pack(docs: DataFrame, tokenizer: str, text: str = "text", tiers: tuple[int, ...] = TIERS,
         end_id: int = END_ID, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: the columns of ``docs`` but the text, and where the piece lies.

    ``start`` and ``length`` count the document's tokens; ``token_ids`` are little-endian unsigned 32-bit
    ids; ``offset`` is the place in sequence ``sequence_id``, whose size is ``window``; sequences of one
    ``step_id`` have the same size and ``step_tokens`` tokens together, but for each task's last steps.
    Columns of ``docs`` with these names are replaced.  Null and empty texts hold the end id alone.

    Every task packs its own documents, so nothing is shuffled; all windows are full but the last of a task.
    """
    ship_package(docs.sparkSession)
    replaced = {x.split()[0] for x in PIECES.split(", ")} | {text.lower()}
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in replaced])
    source = free_name(docs, "text_to_pack")
    given = docs.select(F.col(text).alias(source), *[f"`{c}`" for c in kept.columns])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [PIECES])
    arrow_new = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
                           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                           ("window", pa.int32()), ("step_id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 36
        packer = Packer(tiers)
        ids: dict[int, np.ndarray] = {}
        # other columns of the documents that have tokens left, and their numbers in ascending order
        rows: list[pa.RecordBatch] = []
        numbers: list[int] = []
        made, n, columns = dict.fromkeys(tiers, 0), 0, None

        def written(windows: list[tuple[int, list[Piece]]]) -> Iterator[pa.RecordBatch]:
            nonlocal n, rows, numbers
            out, of = [], []
            for window, pieces in windows:
                step = task | made[window] // max(1, step_tokens // window) * len(tiers) + tiers.index(window)
                made[window] += 1
                offset = 0
                for doc, start, length in pieces:
                    token_ids = ids[doc][start:start + length].astype("<u4").tobytes()
                    out.append((start, length, token_ids, len(ids[doc]), task | n, offset, window, step))
                    of.append(doc)
                    offset += length
                n += 1
            table = pa.Table.from_batches(rows, columns)
            if out:
                old = table.take(np.searchsorted(numbers, of).astype(np.int64))
                made_of = [pa.array(c, f.type) for c, f in zip(zip(*out), arrow_new)]
                yield from pa.Table.from_arrays([*old.columns, *made_of], names=[*old.column_names, *arrow_new.names]
                                                ).combine_chunks().to_batches()
            alive = sorted({p[0] for queue in packer.waiting.values() for p in queue})
            rows, numbers = table.take(np.searchsorted(numbers, alive).astype(np.int64)).combine_chunks().to_batches(), alive
            left = {doc: ids[doc].copy() for doc in alive}
            ids.clear()
            ids.update(left)

        seen, ready, size = 0, [], 0
        for batch in batches:
            texts = batch.column(source).to_pylist()
            others = batch.drop_columns([source])
            columns = others.schema
            for part in blocks(texts, BLOCK_CHARS):
                tokens, bounds = encoder(tokenizer).encode_closed(texts[part], end_id)
                rows.append(others.slice(part.start, part.stop - part.start))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    ids[seen] = tokens[a:b]
                    numbers.append(seen)
                    ready += packer.add(seen, b - a)
                    seen += 1
                size += len(tokens)
                if size >= GATHER_TOKENS:
                    yield from written(ready + list(packer.windows()))
                    ready, size = [], 0
        if columns is not None:
            yield from written(ready + list(packer.windows()) + list(packer.windows(last=True)))

    return given.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed, with a checksum in place of the ids of each piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read(spark, data_dir, "documents").select("doc_id", "text"), path)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_id")
