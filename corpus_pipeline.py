"""Cleaning and packing of a document corpus, stage by stage.

Each stage is a function of the session, the documents that the stage before kept, and the folder of the
corpus tables.  All but the last return documents with the columns they came with, whatever their names.

Null and empty texts are documents without words.  They are scored like any other, they are copies of each
other, hold neither test items nor personal data, and are packed as an end mark alone.  Repeated rows are
copies; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.decontaminate import find_contamination, is_contaminated
from admitledger.llm.disclosure import find_personal_data, masked
from admitledger.llm.near_copies import near_copies
from admitledger.llm.packing import pack
from admitledger.llm.quality import score_quality
from admitledger.llm.tables import free_name, read
from admitledger.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, takes for good ones."""
    score = free_name(docs, "quality_score")
    return score_quality(docs, read(spark, sf_dir, "labels"), into=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id from each class of near copies; documents without an id stay."""
    classes = near_copies(docs)
    dropped = classes.where("class_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    passages = free_name(docs, "contamination")
    found = find_contamination(docs, read(spark, sf_dir, "benchmark"), into=passages)
    return found.where(~is_contaminated(F.col(passages))).drop(passages)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that give it away masked, and lengths to match."""
    spans = free_name(docs, "personal")
    found = find_personal_data(docs, into=spans)
    return found.withColumn("text", masked(F.col("text"), F.col(spans))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids, placed in training sequences."""
    return pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stage's result written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
