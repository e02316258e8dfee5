"""Quality classifier: a regularised quadratic discriminant over statistics of a document's text.

Each class, good and bad, is a normal distribution of transformed statistics.  Its covariance is shrunk
towards the pooled one and that towards its diagonal, so it can be inverted however few labels there are.
A document's score compares the two log densities, whose Mahalanobis distances come from Cholesky
factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.labelled import fold
from admitledger.llm.tables import read
from admitledger.llm.words import BETWEEN_SPACES, blocks, find_words, scramble
from admitledger.session import ship_package

STATISTICS = ("words", "word_length", "word_spread", "upper", "digits", "marks", "symbols", "bars", "exclamations",
              "capital_words", "marked_words", "repeated_words", "line_words", "repeated_lines")

_CLASSES = np.zeros(256, np.uint8)
for _value, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?", "#$%&*+/<=>@[\\]^_`{}~", "|", "!",
                                 " \t\n\r\v\f"), 1):
    _CLASSES[[ord(c) for c in _chars]] = _value


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Angle of a share: spreads out shares near 0 and 1; smoothed, as short texts say little."""
    return np.arcsin(np.sqrt((part + 0.05) / (whole + 1)))


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of transformed ``STATISTICS`` for each text; finite for every text, null and empty ones too."""
    out = []
    for part in blocks(texts):
        words = find_words(texts[part], BETWEEN_SPACES)
        n_texts = len(words.text_start) - 1
        edges = words.text_start
        kinds = _CLASSES[words.data]

        def per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(mask)))[edges]).astype(float)

        def per_word(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values)))[words.bounds]).astype(float)

        upper, digits, marks, symbols, bars, shouts = (per_text(kinds == k) for k in range(1, 7))
        ink = per_text(kinds != 7)
        n = words.counts().astype(float)
        length = (words.end - words.start).astype(float)
        mean = per_word(length) / np.maximum(n, 1)
        spread = np.sqrt(np.maximum(per_word(length ** 2) / np.maximum(n, 1) - mean ** 2, 0))
        capitals = np.concatenate(([0], np.cumsum(kinds == 1)))
        odd = np.concatenate(([0], np.cumsum((kinds >= 4) & (kinds <= 6))))
        shouted = (capitals[words.end] - capitals[words.start]) * 2 > length
        marked = odd[words.end] > odd[words.start]
        owner = np.repeat(np.arange(n_texts), words.counts())
        _, one_each = np.unique(words.hashes ^ scramble(owner.astype(np.uint64)), return_index=True)
        distinct = np.bincount(owner[one_each], minlength=n_texts).astype(float)
        lines = [(t or "").split("\n") for t in texts[part]]
        n_lines = np.array([len(x) for x in lines], float)
        own_lines = np.array([len(set(x)) for x in lines], float)
        out.append(np.column_stack((
            np.log1p(n), np.log1p(mean), np.log1p(spread), _share(upper, ink), _share(digits, ink), _share(marks, ink),
            _share(symbols, ink), _share(bars, ink), _share(shouts, ink), _share(per_word(shouted), n),
            _share(per_word(marked), n), _share(n - distinct, n) / np.log(n + 10), np.log1p(n / n_lines),
            _share(n_lines - own_lines, n_lines))))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


@dataclass
class Discriminant:
    """Per class, 0 and 1: prior, mean, inverse Cholesky factor and log determinant of the covariance."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher where class 1 is likelier, 0.5 where both are equally likely.

        The log ratio is taken per statistic, so that clear cases still differ from each other.
        """
        log_density = [np.log(p) - d / 2 - (((x - m) @ w.T) ** 2).sum(1) / 2
                       for p, m, w, d in zip(self.prior, self.mean, self.whiten, self.log_det)]
        ratio = np.clip((log_density[1] - log_density[0]) / x.shape[1], -500, 500)
        return 1 / (1 + np.exp(-ratio))


def fit(count: np.ndarray, total: np.ndarray, product: np.ndarray, shrink: float = 0.1) -> Discriminant:
    """Discriminant from each class's row count, sums and sums of products of the statistics.

    A class without rows has the other's distribution; without any rows all scores are 0.5.
    """
    p = total.shape[1]
    n = count.sum()
    centre = total.sum(0) / max(n, 1)
    mean = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centre)
    own = [q / max(c, 1) - np.outer(m, m) * (c > 0) for q, c, m in zip(product, count, mean)]
    pooled = sum(c * s for c, s in zip(count, own)) / max(n, 1)
    pooled = (1 - shrink) * pooled + shrink * np.diag(np.diag(pooled)) + 1e-4 * np.eye(p)
    factors = []
    for c, s in zip(count, own):
        weight = c / (c + p / shrink)
        factors.append(np.linalg.cholesky(weight * s + (1 - weight) * pooled + 1e-6 * np.eye(p)))
    return Discriminant((count + 1) / (n + 2), mean, np.array([np.linalg.inv(f) for f in factors]),
                        np.array([2 * np.log(np.diag(f)).sum() for f in factors]))


def learn(rows: DataFrame, label: str, values: str, shrink: float = 0.1) -> Discriminant:
    """Fit over all rows: tasks sum up their rows, so only sums travel, whatever the number of rows."""
    p = len(STATISTICS)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, p + 1, p + 1))
        for frame in frames:
            x = np.column_stack((np.ones(len(frame)), np.array(frame["x"].tolist()).reshape(-1, p)))
            for k in (0, 1):
                total[k] += x[frame["y"] == k].T @ x[frame["y"] == k]
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    given = rows.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("y"), F.col(values).alias("x"))
    cells = np.zeros((2, p + 1, p + 1))
    for r in given.mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("v")).collect():
        cells.flat[r.cell] = r.v
    return fit(cells[:, 0, 0], cells[:, 0, 1:], cells[:, 1:, 1:], shrink)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from=None, key: str = "doc_id", text: str = "text",
                  label: str = "quality", into: str = "quality_score", shrink: float = 0.1) -> DataFrame:
    """Add the score ``into`` (replacing a column of that name): 0 to 1, 0.5 and up for likely good documents.

    ``learn_from``, a condition on the id column, picks the labelled rows to learn from; default all.
    Every text has a score, null and empty ones that of a text without words.  Labels other than 0 and 1
    and labels of unknown documents are ignored; without labels every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(texts.tolist())))

    given = labels.select(F.col(key).alias("id"), F.col(label).alias("label")).where("label in (0, 1)")
    if learn_from is not None:
        given = given.where(learn_from(F.col("id")))
    # measured before the join, so that statistics are shuffled and not texts
    known = docs.select(F.col(key).alias("id"), measured(F.col(text)).alias("x")).join(given, "id")
    model = spark.sparkContext.broadcast(learn(known, "label", "x", shrink))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(statistics(texts.tolist())))

    return docs.withColumn(into, scored(F.col(text)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a third of the labelled ones is held out from learning."""
    scored = score_quality(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels"),
                           learn_from=lambda key: fold(key, 3) != 1)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
