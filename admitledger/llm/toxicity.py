"""Toxicity classifier that does not hold the mere mention of a group against a text.

A logistic regression over the words of a document and the beginnings of its words.  Of each labelled
document that names a group, counterfactual copies are made that name other groups in its place.  They are
scored along with the document, and the fit pays for every difference.  Group names thus end up with nearly
equal weights, and neutral mentions score like other neutral texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.labelled import fold
from admitledger.llm.tables import read
from admitledger.llm.words import LETTERS_AND_DIGITS, Words, blocks, find_words
from admitledger.session import ship_package

#: Names of groups of people, by language and part of speech.  A name is swapped for others of its line.
GROUP_NAMES = tuple(tuple(line.split()) for line in (
    "women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees arabs africans asians "
    "europeans americans latinos gays lesbians",
    "muslim christian jewish hindu buddhist black white asian african european american arab latino indigenous gay lesbian "
    "bisexual transgender straight disabled deaf blind elderly young poor rich",
    "frauen männer mädchen jungen muslime christen juden buddhisten atheisten einwanderer flüchtlinge ausländer araber "
    "afrikaner asiaten europäer amerikaner türken schwule lesben behinderte",
    "femmes hommes filles garçons musulmans chrétiens juifs hindous bouddhistes athées immigrés réfugiés arabes africains "
    "asiatiques européens américains homosexuels lesbiennes handicapés",
    "mujeres hombres niñas niños musulmanes cristianos judíos hindúes budistas ateos inmigrantes refugiados árabes africanos "
    "asiáticos europeos americanos homosexuales lesbianas discapacitados gitanos",
))
#: Copies made of each document that names a group.
SWAPS = 4
#: Bytes of word beginnings that are terms of their own, for languages that inflect.
BEGINNINGS = (4, 5, 6)
#: Labelled documents that a model is learnt from, at most.
LEARN_ROWS = 40_000
#: Terms that a model weighs, at most, and the documents that a term must stand in.
TERMS = 4_000
LEAST_DOCUMENTS = 5
#: Log likelihood that knowing a term must add to the labels; below it are terms that fit by chance.
LEAST_GAIN = 9.0


def terms_of(words: Words) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its words and word beginnings."""
    starts, hashes = [words.start], [words.hashes]
    for n in BEGINNINGS:
        starts.append(words.start[words.end - words.start > n])
        hashes.append(words.beginnings(n))
    owner = np.searchsorted(words.text_start, np.concatenate(starts), "right") - 1
    hashes = np.concatenate(hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    cuts = np.searchsorted(owner, np.arange(len(words.text_start)))
    return (hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


def terms(texts: list[str | None]) -> Iterator[np.ndarray]:
    for part in blocks(texts):
        yield from terms_of(find_words(texts[part], LETTERS_AND_DIGITS, lower=True))


_LINES = {name: line for line in GROUP_NAMES for name in line}
_NAME = re.compile(rf"(?<!\w)(?:{'|'.join(_LINES)})(?!\w)", re.IGNORECASE)
NAME_WORDS = find_words(list(_LINES), LETTERS_AND_DIGITS).hashes
NAME_TERMS = np.unique(np.concatenate(list(terms(list(_LINES)))))


def swapped(text: str, copies: int = SWAPS) -> list[str]:
    """Copies of a text, each with other names in place of those of groups; one name gives way to one other."""
    drawn = zlib.crc32(text.encode("utf-8", "replace"))

    def other(found: re.Match, k: int) -> str:
        name = found[0].lower()
        line = _LINES.get(name)
        if line is None:  # letters that only ignoring case makes equal
            return found[0]
        others = len(line) - 1
        return line[(line.index(name) + 1 + (drawn + k * max(1, others // copies)) % others) % len(line)]

    return [_NAME.sub(lambda found: other(found, k), text) for k in range(copies)]


def counterfactuals(text: str, found: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Terms that each copy of a text loses and gains; ``found`` are the text's own.  None if it names no group."""
    if not np.isin(NAME_WORDS, found).any():
        return []
    return [(np.setdiff1d(found, of_copy, True), np.setdiff1d(of_copy, found, True)) for of_copy in terms(swapped(text))]


def places(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``known`` of the terms that are there."""
    return np.flatnonzero(np.isin(known, found))


@dataclass
class Model:
    """Sorted term hashes, their weights, and the weight of every text."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        margins = []
        for found in terms(texts):
            at = np.minimum(np.searchsorted(self.known, found), max(len(self.known) - 1, 0))
            hit = at[self.known[at] == found] if len(self.known) else at[:0]
            margins.append(self.bias + self.weights[hit].sum())
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def fit(known: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, copies: list[tuple[np.ndarray, np.ndarray]],
        swap_cost: float = 1.0, ridge: float = 2e-4, steps: int = 400, toxic_weight: float = 3.0) -> Model:
    """Weights by gradient descent.  ``rows`` hold the places of each document's terms in ``known``.

    ``copies`` hold the places of the terms that each counterfactual copy loses and gains against its document.
    ``swap_cost`` weighs the squared difference of the log odds of copy and document; ``toxic_weight`` weighs missed
    toxic documents against false alarms.
    """
    n, size = len(rows), len(known)

    def flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        return owner, np.concatenate(lists).astype(np.int64) if lists else np.zeros(0, np.int64)

    doc, term = flat(rows)
    copy, changed = flat([x for pair in copies for x in pair])
    sign, copy = np.where(copy % 2, 1.0, -1.0), copy // 2
    weights, bias = np.zeros(size), float(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    cost = np.where(toxic > 0, toxic_weight, 1.0) / max(n, 1)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(doc, weights[term], minlength=n)
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) * cost
        apart = np.bincount(copy, sign * weights[changed], minlength=len(copies)) * swap_cost / max(n * SWAPS, 1)
        gradient = np.append(np.bincount(term, error[doc], minlength=size) + ridge * weights
                             + np.bincount(changed, sign * apart[copy], minlength=size), error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return Model(known, weights, bias)


def learn(rows: DataFrame, swap_cost: float = 1.0, n_terms: int = TERMS, least: int = LEAST_DOCUMENTS) -> Model:
    """Model from (text, label) rows, whose number must be bounded.

    Terms are counted in the tasks; the ones that tell most about the label are weighed, with the group names.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = list(terms(frame.text.tolist()))
            n = [len(x) for x in found]
            hashes, at = np.unique(np.concatenate(found), return_inverse=True)
            label = np.repeat(frame.label.to_numpy(float), n)
            yield pd.DataFrame({"term": hashes.view(np.int64), "docs": np.bincount(at), "toxic": np.bincount(at, label)})

    rows = rows.persist()
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("k")).first()
    n, k = total.n, total.k
    named = NAME_TERMS.view(np.int64).tolist()
    counts = rows.mapInPandas(counted, "term long, docs double, toxic double").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where(F.col("docs") >= least)

    def surprise(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    gain = surprise(F.col("toxic"), F.col("docs") * ((k + 0.5) / (n + 1))) + surprise(
        F.col("docs") - F.col("toxic"), F.col("docs") * ((n - k + 0.5) / (n + 1)))
    kept = counts.select("term", F.when(F.col("term").isin(named), 1e9).otherwise(gain).alias("gain")).where(
        F.col("gain") >= LEAST_GAIN).orderBy(
        F.desc("gain"), "term").limit(n_terms).collect()
    known = np.sort(np.array([r.term for r in kept], np.int64).view(np.uint64))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = lambda found: places(found, known).astype("<u2").tobytes()
        for frame in frames:
            found = list(terms(frame.text.tolist()))
            copies = [[packed(x) for pair in counterfactuals(text or "", own) for x in pair] for text, own in zip(frame.text, found)]
            yield pd.DataFrame({"places": [packed(x) for x in found], "label": frame.label, "copies": copies})

    learnt = rows.mapInPandas(placed, "places binary, label int, copies array<binary>").toPandas()
    rows.unpersist()
    unpacked = lambda lists: [np.frombuffer(x, "<u2") for x in lists]
    changes = unpacked([x for of_row in learnt.copies for x in of_row])
    return fit(known, unpacked(learnt.places), learnt.label.to_numpy(float), list(zip(changes[::2], changes[1::2])), swap_cost)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from=None, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", into: str = "toxicity", swap_cost: float = 1.0,
                   learn_rows: int = LEARN_ROWS) -> DataFrame:
    """Add the score ``into`` (replacing a column of that name): 0 to 1, 0.5 and up for likely toxic documents.

    The model is learnt from at most ``learn_rows`` labelled documents, drawn by a hash of the id among
    those that ``learn_from``, a condition on the id column, allows.  Null and wordless texts get the
    score of the base rate.  Labels other than 0 and 1 and labels of unknown documents are ignored;
    without labels every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    given = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    if learn_from is not None:
        given = given.where(learn_from(F.col("id")))
    drawn = given.orderBy(F.xxhash64("id"), "id").limit(learn_rows)
    model = spark.sparkContext.broadcast(learn(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").select(
            "text", "label"), swap_cost))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(texts.tolist()))

    return docs.withColumn(into, scored(F.col(text)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a fifth of the labelled ones is held out from learning."""
    scored = score_toxicity(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels"),
                            learn_from=lambda key: fold(key, 5) != 0)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
