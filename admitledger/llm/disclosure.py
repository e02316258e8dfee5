r"""Personal data and the words that give it away.

Addresses and numbers are found by pattern and checked.  Around each, the words nearby are counted: in
how many documents of the corpus a word stands, and in how many of those it stands near the same
address.  From that follows how much of the information needed to name the address the word already
gives.  Words beyond a threshold are masked as well, so that a masked address cannot be told from its
company.

Everything is a DataFrame expression.  Patterns use possessive repeats, and begin only where a match
can begin, so the time they take is in proportion to the text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.llm.tables import free_name, read
from admitledger.session import materialize

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"\p{L}{2,}+"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"

KINDS = ("email", "ip", "card", "phone", "term")
#: Characters on either side of an address whose words count as its company.
NEAR_CHARS = 80
#: Different surroundings of a word near an address from which on its counts are taken as they are.
ENOUGH_SURROUNDINGS = 3
#: Documents that are assumed for each surrounding short of that, with the address as rare as in the corpus.
PRIOR_DOCS = 0.25
#: Share of an address's information that a word may give.
DISCLOSURE = 0.9

SPANS = "array<struct<start:bigint,stop:bigint,value:string>>"
#: Items of a list that is built up one by one before they are set aside, so that adding one copies few others.
FEW = 128
#: Code points in each piece of a text that is cut up, so that reaching a place does not mean walking there.
PIECE = 4_096


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_pieces(text: Column) -> Column:
    last = F.floor(F.length(text) / PIECE).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * PIECE + 1, F.lit(PIECE)))


def between(pieces: Column, start: Column, stop: Column) -> Column:
    """The text of :func:`in_pieces` from code point ``start`` to ``stop``."""
    first = F.floor(start / PIECE).cast("int")
    around = F.slice(pieces, first + 1, F.floor(stop / PIECE).cast("int") - first + 1)
    return F.substring(F.array_join(around, ""), (start - first * PIECE + 1).cast("int"), (stop - start).cast("int"))


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost matches that do not overlap, with their places in code points."""
    pattern = F.lit(pattern)
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        stop = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"), x["match"].alias("value"))
        full = F.size(done["few"]) >= FEW
        few = F.when(x["match"].isNull(), done["few"]).when(full, F.array(span)).otherwise(F.concat(done["few"], F.array(span)))
        many = F.when(full & x["match"].isNotNull(), F.concat(done["many"], F.array(done["few"]))).otherwise(done["many"])
        return F.struct(stop.cast("long").alias("at"), few.alias("few"), many.alias("many"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("few"), F.array().cast(f"array<{SPANS}>").alias("many"))
    return F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("match")), none, add,
                       lambda done: F.flatten(F.concat(done["many"], F.array(done["few"]))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


def personal_data(text: Column) -> Column:
    """Array of (kind, start, stop, value) of the four patterns, by kind and place; kind is its place in ``KINDS``."""
    has_digits = text.rlike("[0-9]")
    rules = (
        (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        (IP, has_digits & text.contains("."), lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        (CARD, has_digits, _is_card),
        (PHONE, text.contains("+"), lambda v: F.length(_digits(v)).between(9, 15)),
    )

    def found(kind: int, pattern: str, likely: Column, valid) -> Column:
        checked = F.filter(matches(text, pattern), lambda s: valid(s["value"]))
        spans = F.transform(checked, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                        s["stop"].alias("stop"), s["value"].alias("value")))
        return F.when(likely, spans).otherwise(F.array().cast("array<struct<kind:int,start:bigint,stop:bigint,value:string>>"))

    return F.concat(*[found(kind, *rule) for kind, rule in enumerate(rules)])


def company(rows: DataFrame) -> DataFrame:
    """(row, entity, around, term): the words near each personal item of (row, text, spans).

    What stands inside another item is part of that item and no word.
    """
    size = F.length("text").cast("long")

    def around(text: Column) -> Column:
        def sides(s: Column) -> Column:
            left, right = F.greatest(s["start"] - NEAR_CHARS, F.lit(0).cast("long")), F.least(s["stop"] + NEAR_CHARS, size)
            return F.array(*[F.struct(F.lower(s["value"]).alias("entity"), between(text, start, stop).alias("near"),
                                      cut_left.alias("cut_left"), cut_right.alias("cut_right")) for start, stop, cut_left, cut_right in (
                (left, s["start"], left > 0, F.lit(False)), (s["stop"], right, F.lit(False), right < size))])
        return F.flatten(F.transform("spans", sides))

    # only what stands near an item leaves the row, never the text itself
    sides = rows.where(F.size("spans") > 0).select("row", F.inline(given(in_pieces(blanked(F.col("text"), F.col("spans"))), around)))
    words = sides.select("row", "entity", "cut_left", "cut_right", F.length("near").alias("n"),
                         F.xxhash64("near").alias("around"), F.explode(matches(F.col("near"), WORD)).alias("w"))
    whole = ~(F.col("cut_left") & (F.col("w.start") == 0)) & ~(F.col("cut_right") & (F.col("w.stop") == F.col("n")))
    return words.where(whole).select("row", "entity", "around", F.lower("w.value").alias("term"))


def words_outside(text: Column, spans: Column) -> Column:
    """The words that stand outside the personal items, each spelling once."""
    return F.array_distinct(F.regexp_extract_all(blanked(text, spans), F.lit(WORD), F.lit(0)))


def disclosing_terms(docs: DataFrame, near: DataFrame, prior: float = PRIOR_DOCS,
                     threshold: float = DISCLOSURE) -> DataFrame:
    """(entity, term) where the term gives ``threshold`` or more of the bits that name the entity.

    The bits are -log2 of the share of documents near the entity; a term leaves -log2 of the share of its
    own documents in which it stands near the entity.  Where the two were seen together in few surroundings,
    that share is drawn towards the one in all documents, as if ``prior`` documents more had been seen for
    each that is lacking.  So a word met once says less than one met often, but entities of a single document
    have terms too.  Copies of a passage are one surrounding.
    """
    together = near.groupBy("entity", "term", "row").agg(F.min("around").alias("a"), F.max("around").alias("b"))
    pairs = together.groupBy("entity", "term", "a", "b").agg(F.count("*").alias("n")).groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.count("*").alias("surroundings"))
    pairs = materialize(pairs, "disclosure")
    entities = near.select("entity", "row").distinct().groupBy("entity").agg(F.count("*").alias("entity_docs"))
    words = docs.select(F.explode(F.array_distinct(F.transform(words_outside(F.col("text"), F.col("spans")), F.lower))).alias("term"))
    terms = words.groupBy("term").agg(F.count("*").alias("term_docs"))
    total = docs.agg(F.count("*").alias("n"))
    share = F.col("entity_docs") / F.col("n")
    # a surrounding weighs as many documents as there are copies of it
    more = prior * F.greatest(ENOUGH_SURROUNDINGS - F.col("surroundings"), F.lit(0)) * F.col("together") / F.col("surroundings")
    left = -F.log2((F.col("together") + more * share) / (F.greatest("term_docs", "together") + more))
    return pairs.join(entities, "entity").join(terms, "term").join(F.broadcast(total)).where(
        (share < 1) & (1 + left / F.log2(share) >= threshold)).select("entity", "term")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "personal",
                       prior: float = PRIOR_DOCS, threshold: float = DISCLOSURE) -> DataFrame:
    """Add the array ``into`` (replacing a column of that name) of (kind, start, stop, value) by kind and place.

    Kinds are places in ``KINDS``; places in the text are code points, the end exclusive.  A term that gives
    an address away is found wherever it stands, in documents without the address too.  Null and empty texts
    hold nothing.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # terms follow from the text alone; the key parts copies of a text among tasks
    same = F.concat(F.md5(whole), F.coalesce(F.col(key).cast("string"), F.lit("")))
    own, source, listed = (free_name(docs, n) for n in ("same_text", "whole_text", "telling_words"))
    rows = docs.select(same.alias("same"), whole.alias("text"), personal_data(whole).alias("spans"))
    near = materialize(company(rows.withColumn("row", F.monotonically_increasing_id())), "disclosure")
    telling = materialize(disclosing_terms(rows, near, prior, threshold).select("term").distinct(), "disclosure")
    words = rows.select("same", F.explode(words_outside(F.col("text"), F.col("spans"))).alias("word"))
    terms = words.join(telling, F.lower("word") == F.col("term"), "left_semi").groupBy(F.col("same").alias(own)).agg(
        F.array_sort(F.collect_set("word")).alias(listed))
    found = docs.withColumns({own: same, source: whole}).withColumn(into, personal_data(F.col(source))).join(terms, own, "left")
    return found.withColumn(into, F.when(F.col(listed).isNull(), F.col(into)).otherwise(F.concat(
        into, occurrences(blanked(F.col(source), F.col(into)), F.col(listed))))).drop(own, source, listed)


def occurrences(text: Column, words: Column) -> Column:
    """Array of (kind, start, stop, value) of each place where one of the words stands as a whole."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    return F.transform(matches(text, pattern), lambda s: F.struct(
        F.lit(KINDS.index("term")).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), F.lower(s["value"]).alias("value")))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Spans that overlap are replaced as one, from the first start to the last stop, under whichever of their
    kinds comes first in ``KINDS``.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    return _replaced(text, spans, lambda s: names[s["kind"]])


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all else keeps its place."""
    return _replaced(text, spans, lambda s: F.repeat(F.lit(" "), (s["stop"] - s["start"]).cast("int")))


def _replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with each union of overlapping spans replaced by what ``by`` makes of it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def union(start: Column, stop: Column, kind: Column, parts: Column, whole: Column) -> Column:
        return F.named_struct(F.lit("start"), start, F.lit("stop"), stop, F.lit("kind"), kind, F.lit("parts"), parts, F.lit("whole"), whole)

    def add(pieces: Column, last: Column, s: Column) -> Column:
        gap = between(pieces, last["stop"], s["start"])
        full, following = F.size(last["parts"]) >= FEW, F.array(by(last), gap)
        return F.when(s["start"] >= last["stop"], union(
            s["start"], s["stop"], s["kind"], F.when(full, following).otherwise(F.concat(last["parts"], following)),
            F.when(full, F.concat(last["whole"], F.array(F.array_join(last["parts"], "")))).otherwise(last["whole"]))).otherwise(union(
                last["start"], F.greatest(last["stop"], s["stop"]), F.least(last["kind"], s["kind"]), last["parts"], last["whole"]))

    # the union before the first span is empty and of no kind
    none = F.lit(0).cast("long")
    first = union(none, none, F.lit(None).cast("int"), *[F.array().cast("array<string>")] * 2)
    return F.when(F.size(spans) > 0, given(in_pieces(text), lambda pieces: F.aggregate(ordered, first, lambda last, s: add(pieces, last, s), lambda last: F.concat(
        F.array_join(last["whole"], ""), F.array_join(last["parts"], ""), by(last), F.substring(text, (last["stop"] + 1).cast("int"), F.length(text)))))).otherwise(text)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, all spans as text, and a digest of those found by pattern."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("personal", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")

    return found.select("doc_id", *[count(k) for k in range(4)],
                        F.sha2(listed(F.filter("personal", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))
