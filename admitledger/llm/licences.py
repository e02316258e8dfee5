"""Licence notices in documents, by paragraph.

A logistic regression over word n-grams tells licence families and ordinary text apart.  It learns from
licence texts, whole and in lines, from notices made of each licence's names in common phrasings, from ordinary
sentences with the same words and from lines of the corpus itself.  A part of each is kept aside to set how sure the
model must be.  A prediction is confirmed by comparing the paragraph with the family's names and texts.

Few word runs speak for a licence.  The fitted weights tell which words a paragraph must hold one of to be taken for
a notice at all, and only those paragraphs are scored.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.licence_texts import TEXTS
from admitledger.llm.tables import read
from admitledger.session import materialize

#: Names and telling passages of each licence family; "unknown" is everything else.
FAMILIES = {
    "apache": ("apache license version 2 0", "apache license", "apache 2 0 license", "apache software license", "apache 2 0"),
    "mit": ("mit license", "the mit license mit"),
    "gpl": ("gnu general public license version 3", "gnu general public license", "gnu gpl", "gpl version 2 or later"),
    "lgpl": ("gnu lesser general public license version 3", "gnu lesser general public license", "gnu lgpl"),
    "agpl": ("gnu affero general public license version 3", "gnu affero general public license", "gnu agpl"),
    "bsd": ("bsd license", "3 clause bsd license", "bsd 2 clause license", "bsd 3 clause", "bsd 2 clause"),
    "mpl": ("mozilla public license version 2 0", "mozilla public license", "mpl 2 0"),
    "cc-by": ("cc by 4 0", "creative commons attribution 4 0 international license", "creative commons attribution license"),
    "cc-by-sa": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "cc-by-nc": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "isc": ("isc license", "the isc license"),
    "epl": ("eclipse public license", "eclipse public license 2 0", "epl 2 0"),
    "cc0": ("cc0 1 0 universal", "cc0 public domain dedication", "cc0 1 0"),
    "unlicense": ("the unlicense", "unlicense"),
    "proprietary": ("all rights reserved", "copyright all rights reserved no part may be reproduced without permission"),
}
#: Other spellings of "license" in those names.
SPELLINGS = ("licence", "lizenz")
PHRASES = (
    "{}", "licensed under the {}", "licensed under {}", "released under the {}", "this work is licensed under the {}",
    "this work is licensed under a {}", "distributed under the terms of the {}", "see the {} for details",
    "this file is made available under the {}", "published under {} by the authors", "copyright 2020 the authors {}",
    "released under {}", "distributed under the terms of {}", "lizenziert unter der {}", "veröffentlicht unter der {}",
)
#: Ordinary sentences with the words of notices in them.
ORDINARY = (
    "a driving license is needed to rent a car", "the restaurant has a license to sell wine", "the museum is open to the public",
    "copyright law protects books and music", "we ask permission before we publish a photo", "he was licensed as a pilot in may",
    "the general spoke to the public about the work", "licensed under", "the license of the shop was not renewed this year",
    "see version 2 for details", "the authors of this work live by the sea", "under the terms of the treaty the border stays",
    "this warranty covers parts for two years", "the commons debated the attribution of costs",
    "the company pays a yearly fee for its software license", "the school bought a license of the program for each computer",
    "the price of the software went up again", "he wrote down the license plate of the car", "apache riders crossed the plain at night",
    "the eclipse was seen by the public", "the software is used in every office", "the notice on the door was required by law",
    "the conditions of the loan were agreed in writing", "er hat die lizenz verloren", "they use this form to apply for a permit",
)
#: Phrasings and ordinary sentences that are not learnt from, to set how sure the model must be.
PHRASES_ASIDE = (
    "you may use this code under the {}", "{} applies to all files in this folder", "the project uses the {}",
    "code and documents are covered by the {}", "dieses werk steht unter der {}",
)
ORDINARY_ASIDE = (
    "she lost her driving licence on the way to work", "the bar waits for its license from the city", "a fishing license costs ten euros",
    "the pilot has to renew the license every two years", "the software license fee rose again last year",
    "copyright is a subject of the second lecture", "the court ruled on the copyright of the song",
    "the heirs hold the copyright in the letters", "permission is hereby asked to leave the table early",
    "he gave us permission to copy the recipe", "all seats are reserved for members", "the rights of the tenants are reserved in the contract",
    "the general public was not admitted", "the foundation published its report under a new name",
    "the commons are open to all who live in the village", "redistribution of land and use of water were debated",
    "the apache helicopter landed near the road", "version 2 of the plan was released under pressure",
    "the university mit has a famous laboratory", "er kam mit seiner lizenz zum angeln an den see",
    "die lizenz des vereins wurde nicht verlängert", "under the license plate he found a key",
    "the doctor was licensed in three states", "the terms of the loan were distributed to the public",
)
#: Paragraphs with one of these are reported even if their family is unknown.
CUES = ("licen", "lizen", "copyright", "rights reserved", "permission is hereby", "redistribution and use", "cc by", "cc-by", "gpl",
        "creative commons")
#: Names that notices without a cue go by.  "MIT" is left out, as it is a common German word.
SHORT_NAMES = ("apache", "mozilla", "mpl", "bsd", "cc0", "public domain")
#: Lines of the corpus that the class of ordinary text is learnt from and calibrated on, at most.
ORDINARY_ROWS = 2_000
#: Words in a line of a licence text, as files wrap them.
LINE_WORDS = 12
FEATURES = 1 << 15
CONFIRMED = 0.6


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))


def grams(of: Column, most: int = 3) -> Column:
    """Distinct runs of one to ``most`` words, joined by spaces."""
    return F.array_distinct(F.concat(*[_runs(of, n) for n in range(1, most + 1)]))


def _runs(of: Column, n: int) -> Column:
    """Runs of ``n`` words, each made from a shorter run and the next word, so in time linear in the words."""
    if n == 1:
        return of
    many = F.greatest(F.size(of) - (n - 1), F.lit(0))
    return F.zip_with(F.slice(_runs(of, n - 1), 1, many), F.slice(of, n, many), lambda a, b: F.concat(a, F.lit(" "), b))


def names_of(family: str) -> list[str]:
    """Names and passages of the family, in all spellings."""
    names = FAMILIES[family]
    return list(dict.fromkeys([*names, *[n.replace("license", x) for x in SPELLINGS for n in names]]))


def names_one_of(text: Column, cues: tuple[str, ...]) -> Column:
    lowered = F.lower(text)
    return reduce(Column.__or__, [F.contains(lowered, F.lit(c)) for c in cues])


def lines_of(family: str) -> list[str]:
    """The family's texts by paragraph, and cut into lines that begin at every third word."""
    out = []
    for paragraph in TEXTS.get(family, "").strip().splitlines():
        of = paragraph.split()
        out += [paragraph, *[" ".join(of[at:at + LINE_WORDS]) for at in range(0, max(1, len(of) - LINE_WORDS // 2), LINE_WORDS // 4)]]
    return out


def ordinary_lines(lines: DataFrame, most: int = ORDINARY_ROWS) -> DataFrame:
    """At most ``most`` different lines without a cue or licence text, drawn from all ``paragraph_text`` by their hashes alone."""
    plain = lines.where(F.length("paragraph_text").between(20, 2_000)).select("paragraph_text", F.xxhash64("paragraph_text").alias("h"))
    drawn = plain.groupBy(F.pmod("h", F.lit(most)).alias("of")).agg(F.min("h").alias("h"))
    chosen = plain.join(F.broadcast(drawn), "h", "left_semi").groupBy("h").agg(F.first("paragraph_text").alias("paragraph_text"))
    own = threes(words(F.col("paragraph_text")))
    texts = threes(words(F.lit("\n".join(TEXTS.values()))))
    return materialize(chosen, "licences").where(
        ~names_one_of(F.col("paragraph_text"), CUES + SHORT_NAMES) & (F.size(F.array_intersect(own, texts)) < CONFIRMED * F.size(own)))


def train(ordinary: DataFrame) -> tuple[PipelineModel, float, list[str]]:
    """Model over column ``grams``, the probability that a notice must have, and words of which it holds one.

    ``ordinary`` holds a bounded number of paragraphs (``paragraph_text``) without licences.  Every fifth of
    them is not learnt from, nor are the phrasings and sentences kept aside; the bound is set on all of these.
    """
    spark = ordinary.sparkSession
    names = list(FAMILIES)
    made = [(float(k), phrase.format(name), aside) for k, f in enumerate(names) for name in names_of(f)
            for phrases, aside in ((PHRASES, False), (PHRASES_ASIDE, True)) for phrase in phrases]
    made += [(float(k), x, n % 5 == 3) for k, f in enumerate(names) for n, x in enumerate(lines_of(f))]
    made += [(float(len(names)), x, False) for x in ORDINARY for _ in range(5)]
    made += [(float(len(names)), x, True) for x in ORDINARY_ASIDE]
    ordinary = ordinary.select(F.lit(float(len(names))).alias("label"), "paragraph_text",
                               (F.pmod(F.xxhash64("paragraph_text"), F.lit(5)) == 0).alias("aside"))
    rows = spark.createDataFrame(made, "label double, paragraph_text string, aside boolean").union(ordinary)
    rows = rows.withColumn("grams", grams(words(F.col("paragraph_text")))).coalesce(8).persist()
    # only runs of words met in learning count, so long paragraphs gather no chance likeness
    counted = CountVectorizer(vocabSize=FEATURES, minDF=2, binary=True, inputCol="grams", outputCol="features").fit(rows.where("NOT aside"))
    regression = LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=0.5, maxIter=25)
    model = PipelineModel([counted, regression.fit(counted.transform(rows.where("NOT aside")))])
    chances = vector_to_array("probability")
    licensed, best = F.slice(chances, 1, len(names)), F.array_max(F.slice(chances, 1, len(names)))
    scored = model.transform(rows.where("aside")).select(
        1 - F.element_at(chances, -1), F.array_position(licensed, best) - 1 == F.col("label"),
        F.col("label") < len(names), F.col("paragraph_text").isin(*ORDINARY_ASIDE)).collect()
    least = bound([(p, right) for p, right, notice, _ in scored if notice], [p for p, _, _, alike in scored if alike],
                  [p for p, _, notice, alike in scored if not notice and not alike])
    common = rows.where(F.col("label") == len(names)).select(F.explode(words(F.col("paragraph_text"))).alias("w")).groupBy("w").count()
    needed = telling_words(counted.vocabulary, model.stages[1].coefficientMatrix.toArray(), model.stages[1].interceptVector.toArray(),
                           least, dict(common.collect()))
    rows.unpersist()
    return model, least, needed


def telling_words(vocabulary: list[str], weights: np.ndarray, intercepts: np.ndarray, least: float, common: dict[str, int]) -> list[str]:
    """Words such that a text without any of them cannot reach the probability ``least`` of being a notice.

    The last class is ordinary text.  A word run raises the odds of a notice by its largest gain over that class at
    most.  Runs whose rarest word is most common in ordinary text are passed over as long as all of them together
    leave the odds below the bound; of every other run its rarest word is needed.
    """
    gain = np.maximum((weights[:-1] - weights[-1]).max(0), 0)
    rarest = {g: min(vocabulary[g].split(), key=lambda w: (common.get(w, 0), w)) for g in np.flatnonzero(gain).tolist()}
    room = np.log(least / (1 - least)) - np.log(np.exp(intercepts[:-1] - intercepts[-1]).sum())
    if room <= 0:
        raise ValueError("the model takes texts without any known word for notices")
    for g in sorted(rarest, key=lambda g: (-common.get(rarest[g], 0), gain[g])):
        room -= gain[g]
        if room <= 0:
            break
        del rarest[g]
    return sorted(set(rarest.values()))


def bound(notices: list[tuple[float, bool]], *ordinary: list[float]) -> float:
    """The probability, a half at least, from which on the fewest predictions are wrong.

    Notices come with whether their family is right.  They and each list of ordinary text weigh the same,
    however long they are.
    """
    chances = sorted({0.5, 1.0, *[p for p in [*sum(ordinary, []), *[p for p, _ in notices]] if p > 0.5]})

    def wrong(least: float) -> float:
        missed = sum(not right or p < least for p, right in notices) / max(len(notices), 1)
        return missed + sum(sum(p >= least for p in kind) / max(len(kind), 1) for kind in ordinary)

    return min([0.5, *[(a + b) / 2 for a, b in zip(chances, chances[1:])]], key=wrong)


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per paragraph that may hold a licence notice, with the columns of ``docs`` but the text.

    Every line is a paragraph.  Returned are those taken for a notice, and those with one of ``CUES``.  Added are
    ``paragraph``, its line number from 0; ``paragraph_text``; the likeliest ``family``, or "unknown" where it is not
    sure enough that this is a notice; that ``probability``; ``overlap``, the larger of the share of one of the
    family's names that stands in the paragraph and the share of the paragraph that stands in one of its texts, by
    runs of three words; and ``confirmed``.  Columns of ``docs`` with these names are replaced.  Null and empty texts
    have no rows; repeated lines have one row each.
    """
    new = {"paragraph", "paragraph_text", "family", "probability", "overlap", "confirmed"}
    given = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in new | {text.lower()}])
    lines = docs.select(F.struct(*[f"`{c}`" for c in given.columns]).alias("given") if given.columns else F.lit(0).alias("given"),
                        F.posexplode(F.split(text, "\n")).alias("paragraph", "paragraph_text"))
    model, least, needed = train(ordinary_lines(lines))
    names = list(FAMILIES)
    # few lines are left here; writing them down keeps their words from being sought again for every run of words
    found = materialize(lines.withColumn("words", words(F.col("paragraph_text"))).where(
        F.arrays_overlap("words", F.array(*map(F.lit, needed))) | (names_one_of(F.col("paragraph_text"), CUES) & (F.size("words") > 0))), "licences")
    scored = model.transform(found.withColumn("grams", grams(F.col("words"))))
    chances = vector_to_array("probability")
    surest = F.array_max(F.arrays_zip(F.slice(chances, 1, len(names)).alias("p"), F.array(*map(F.lit, names)).alias("family")))
    scored = scored.select("given", "paragraph", "paragraph_text", "words", surest["family"].alias("likeliest"),
                           (1 - F.element_at(chances, -1)).alias("chance"))
    notice = F.col("chance") >= least
    scored = scored.where(notice | names_one_of(F.col("paragraph_text"), CUES))
    templates = docs.sparkSession.createDataFrame(
        [(f, names_of(f), TEXTS.get(f, "").strip().splitlines()) for f in names], "likeliest string, names array<string>, texts array<string>").select(
        "likeliest", F.transform("names", lambda n: threes(words(n))).alias("names"), F.transform("texts", lambda t: threes(words(t))).alias("texts"))
    own = threes(F.col("words"))

    def share(part: Column, whole: Column) -> Column:
        return F.size(F.array_intersect(part, whole)) / F.size(part)

    overlap = F.greatest(F.array_max(F.transform("names", lambda n: share(n, grams(F.col("words"))))), F.array_max(F.transform("texts", lambda t: share(own, t))))
    family = F.when(notice, F.col("likeliest")).otherwise("unknown")
    overlap = F.when(notice, F.coalesce(overlap, F.lit(0.0))).otherwise(0.0)
    return scored.join(F.broadcast(templates), "likeliest").select(
        *[F.col("given")[c].alias(c) for c in given.columns], "paragraph", "paragraph_text", family.alias("family"),
        F.col("chance").alias("probability"), overlap.alias("overlap"), (overlap >= CONFIRMED).alias("confirmed"))


def threes(of: Column) -> Column:
    """Distinct runs of three words; a shorter text is one run."""
    return F.array_distinct(F.when(F.size(of) < 3, F.array(F.array_join(of, " "))).otherwise(_runs(of, 3)))


def licence_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return find_licences(read(spark, data_dir, "documents").select("doc_id", "text"))
