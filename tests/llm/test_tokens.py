"""Token ids, packing and token files against the tokenizer itself, on rows made up for the test."""

from __future__ import annotations

import glob
import itertools
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from admitledger.llm import packing, token_files
from admitledger.llm.tokens import PieceEncoder

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
random.seed(9)
PARTS = ["the", "Étude", "don't", "ÖL,", "日本", "者", "x²", "3.14", "a_b", "<b>", "(ok)", "'s", "İ", "Σας", "Å", "b́.", "--", "<|endoftext|>", "🙂"]
GAPS = [" ", " ", " ", "  ", "\n", " \n", "\t", "\u0085 ", "  ", "　 ", "  ", "\x1c ", ""]
TEXTS = ["".join(random.choice(PARTS[:n]) + random.choice(GAPS) for _ in range(random.randint(0, 40))) for n in (17, 19) for _ in range(300)]
#: ids, texts and columns whose names clash with what the operators add
ROWS = [(i, t, "x", i % 3) for i, t in enumerate(TEXTS)] + [
    (700, None, None, None), (701, "", "x", 1), (702, "word " * 6000, "long", 1), (703, "a", "same", 1), (703, "b", "same", 2),
    (None, "no key", "x", 1), (None, None, "x", 1)]
SCHEMA = "doc_id long, text string, text_to_pack string, start int"


def ids_of(name: str, texts, end_id: int) -> list[list[int]]:
    tokenizer = PieceEncoder(f"{TOKENIZERS}/{name}").tokenizer
    return [[*e.ids, end_id] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, monkeypatch):
    marks = ["a", "B", " ", "  ", "\n", "'s", "'", "1", "é", "́", "!", "<|endoftext|>", "中", "\x1c", "\xa0", "İ", "x.y"]
    texts = TEXTS + ["".join(random.choice(marks) for _ in range(random.randrange(20))) for _ in range(3000)]
    encoder = PieceEncoder(f"{TOKENIZERS}/{name}")
    want = [x[:-1] for x in ids_of(name, texts, 0)]
    assert [x.tolist() for x in encoder.encode(texts)] == want
    assert [x.tolist() for x in encoder.encode(texts)] == want  # now from the table
    monkeypatch.setattr("admitledger.llm.tokens.MOST_IDS", 5)
    assert [x.tolist() for t in texts for x in encoder.encode([t, None])] == [x for y in want for x in (y, [])]
    assert encoder.encode([]) == []


def test_new_words_go_straight_to_the_model():
    class Watched:
        """The tokenizer, noting the texts that it has to take apart."""

        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, []

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.texts += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    # words made up for the test, all different
    words = ["".join(random.choice("aeioubdklmnrstÉéñß") for _ in range(12)) for _ in range(500)]
    text = " ".join(words) + " × 12"
    encoder = PieceEncoder(f"{TOKENIZERS}/byte_bpe_50k.json")
    encoder.tokenizer = watched = Watched(encoder.tokenizer)
    assert encoder.encode([text])[0].tolist() == watched.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted("".join(watched.texts).split("<|endoftext|>")) == ["", " 12", " ×"]


@pytest.mark.parametrize("gather", [200, packing.GATHER_TOKENS])
def test_packing_holds_every_id_once(spark, gather, monkeypatch):
    monkeypatch.setattr(packing, "GATHER_TOKENS", gather)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    rows = packing.pack(docs, f"{TOKENIZERS}/word_bpe_49k.json").collect()
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces.setdefault((r.doc_id, r.text_to_pack, r.doc_tokens), []).append((r.start, ids))
        sequences.setdefault((r.sequence_id, r.window), []).append((r.offset, r.length))
    found = [(key[0], [x for _, ids in sorted(p) for x in ids]) for key, p in pieces.items() if key[0] is not None and key[0] != 703]
    want = [(r[0], ids) for r, ids in zip(ROWS, ids_of("word_bpe_49k.json", [r[1] for r in ROWS], 1)) if r[0] not in (None, 703)]
    assert sorted(found) == sorted(want)
    assert sum(r.length for r in rows) == sum(map(len, ids_of("word_bpe_49k.json", [r[1] for r in ROWS], 1)))
    short = 0
    for (_, window), parts in sequences.items():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(parts)] and ends[-1] <= window <= 2048
        short += ends[-1] < window
    assert short <= 3  # the last window of each task
    assert packing.pack(docs.limit(0), f"{TOKENIZERS}/word_bpe_49k.json").count() == 0


def test_numbers_survive_coding():
    numbers = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1, 7], np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.decode(*token_files.encode(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_are_in_document_order(spark, tmp_path):
    tokenizer = f"{TOKENIZERS}/byte_bpe_50k.json"
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files in spite of few rows
    path = token_files.write_tokens(docs, str(tmp_path / "a"), tokenizer)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = sorted((-1 if r[0] is None else r[0], ids) for r, ids in zip(ROWS, ids_of("byte_bpe_50k.json", [r[1] for r in ROWS], 2)))
    assert sorted((-1 if r.key is None else r.key, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows) == want
    assert [-1 if r.key is None else r.key for r in rows] == [key for key, _ in want]
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    files = sorted(glob.glob(f"{path}/blocks/*.parquet"))
    stored = [key for f in files for keys in pq.read_table(f)["keys"].to_pylist() for key in keys]
    assert len(files) > 1 and [-1 if key is None else key for key in stored] == [key for key, _ in want]
    assert token_files.read_tokens(spark, token_files.write_tokens(docs.limit(0), str(tmp_path / "b"), tokenizer)).count() == 0
