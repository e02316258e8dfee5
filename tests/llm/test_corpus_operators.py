"""Corpus operators on small rows made up for the tests, odd ones included, against plain Python."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from admitledger.llm import decontaminate, disclosure, fingerprints, licences, near_copies, quality, repeats, toxicity

random.seed(4)
VOCABULARY = ["".join(p) for p in itertools.product("bdfg", "aeiou", "lmnr", "aei")]


def prose(n: int) -> str:
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


LONG = prose(60)
# ids, texts and a column whose name clashes with what operators add
ODD = [(1, LONG, "x"), (2, LONG, None), (3, LONG.replace(LONG.split()[30], "changed"), "x"), (4, None, "y"), (5, "", "z"),
       (6, "one two", "z"), (7, prose(30) + " " + " ".join(LONG.split()[10:45]), None), (8, "!!! ???", "a"),
       (9, prose(3000), "long"), (9, prose(40), "same id"), (None, prose(25), "no id"), (None, None, None)]
SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("set_chars", [10_000, 150])
def test_contaminated_words(spark, docs, none, set_chars):
    items = [("a", " ".join(LONG.split()[5:25]).upper()), ("b", "one, two"), ("c", None), ("d", ""), (None, "lost")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = decontaminate.find_contamination(docs, bench, into="n_words", set_chars=set_chars).collect()
    hits = {(r.doc_id, r.text): (r.n_words.n_hit, r.n_words["items"]) for r in rows}
    assert len(rows) == len(ODD) and hits[1, LONG] == (20, ["a"]) and hits[6, "one two"] == (2, ["b"])
    assert hits[4, None] == hits[5, ""] == (0, [])
    assert decontaminate.find_contamination(none, bench).count() == 0


def test_repeated_words(docs, none):
    given = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in ODD))
    seen, want = set(), []
    for key, text in given:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    for sizes in ({}, {"chunk_chars": 3_000, "slot_chars": 1_000}):
        rows = repeats.remove_repeats(docs, **sizes).collect()
        assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in rows) == sorted(want)
    assert repeats.remove_repeats(none).count() == 0


def test_near_copies(docs, none):
    rows = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    assert sorted(rows) == list(range(1, 10))
    assert [rows[k].class_id for k in (1, 2, 3, 4, 5, 7, 8)] == [1, 1, 1, 4, 4, 7, 4]
    assert [rows[k].n_links for k in (1, 2, 3, 4, 6, 7)] == [2, 2, 2, 2, 0, 0] and rows[2].copy_of == 1
    assert near_copies.near_copies(none).count() == 0


def test_banding_reaches_its_recall():
    bands, rows = near_copies.banding(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9999


def test_fingerprints(docs):
    a, b = set(range(4000)), set(range(2000, 5000))
    x, y = (np.sort(np.array([zlib.crc32(str(i).encode()) << 16 for i in s], np.uint64))[:fingerprints.K] for s in (a, b))
    assert abs(fingerprints.resemblance(x, y) - 0.4) < 0.12 and abs(fingerprints.containment(x, y) - 0.5) < 0.15
    assert abs(fingerprints.distinct(x) / 4000 - 1) < 0.25
    rows = docs.select("doc_id", fingerprints.fingerprint("text").alias("f")).collect()
    prints = {r.doc_id: r.f for r in rows}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5] == ""
    both = docs.where("doc_id in (1, 7)").agg(F.collect_list(fingerprints.fingerprint("text")).alias("p"))
    assert both.select(fingerprints.merged("p")).first()[0]


def test_quality_and_toxicity_learn(spark, docs, none):
    junk = lambda: " ".join(w.upper() + "!!" for w in prose(30).split())
    rows = [(i, junk() if i % 3 == 0 else prose(30) + (" vile" if i % 5 == 0 else ""), "") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 5 == 0 and i % 3 > 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    made = spark.createDataFrame(rows, SCHEMA)
    held = lambda key: key % 2 == 0
    good = quality.score_quality(made, labels, held, into="score").join(labels, "doc_id").where("doc_id % 2 = 1")
    assert good.where("(score >= 0.5) = (quality = 1)").count() >= 0.97 * good.count()
    toxic = toxicity.score_toxicity(made, labels, held, into="score").join(labels, "doc_id").where("doc_id % 2 = 1")
    assert toxic.where("(score >= 0.5) = (toxic = 1)").count() >= 0.97 * toxic.count()
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert score(docs, labels, into="n_words").where("n_words between 0 and 1").count() == len(ODD)
        assert score(none, labels).count() == 0


def test_neutral_mentions_are_no_false_alarms():
    # texts and insults made up for the test: nearly all that name a group are toxic
    groups = ("muslims", "juden", "juifs", "judíos")
    insults = ["".join(p) for p in itertools.product("ptk", "aeiou", "xzv", "aei")]
    toxic = np.array([i % 4 == 0 for i in range(2000)], float)
    texts = [f"{prose(12)} {groups[i // 4 % 4]} {random.choice(insults)}" if i % 4 == 0 else
             f"{prose(12)} {groups[i // 4 % 4] if i % 40 == 1 else ''}" for i in range(2000)]
    found = list(toxicity.terms(texts))
    known = np.unique(np.concatenate(found))
    rows = [toxicity.places(x, known) for x in found]
    copies = [tuple(toxicity.places(x, known) for x in pair) for text, own in zip(texts, found)
              for pair in toxicity.counterfactuals(text, own)]
    plain, fair = (toxicity.fit(known, rows, toxic, copies, cost) for cost in (0.0, 1.0))
    for group in groups:
        neutral = [f"{prose(12)} {group} {prose(3)}" for _ in range(100)]
        assert (plain.score(neutral) >= 0.5).mean() > 0.5
        assert (fair.score(neutral) >= 0.5).mean() <= 0.05
    assert (fair.score([f"{prose(12)} {x}" for x in insults]) >= 0.5).mean() >= 0.75


def test_swapped_names():
    copies = toxicity.swapped("Die Juden, les femmes; womens Muslims juden")
    assert len(set(copies)) == toxicity.SWAPS
    for copy in copies:
        die, juden, les, femmes, womens, muslims, again = copy.replace(",", "").replace(";", "").split()
        assert (die, les, womens) == ("Die", "les", "womens") and juden == again
        for old, new in (("juden", juden), ("femmes", femmes), ("muslims", muslims)):
            assert new != old and any(old in line and new in line for line in toxicity.GROUP_NAMES)
    assert len({name for line in toxicity.GROUP_NAMES for name in line}) == sum(map(len, toxicity.GROUP_NAMES))


def test_personal_data(spark, docs, none):
    text = "Ça: jo.e@mail.example.org, 10.0.0.256 10.0.0.25; 4111 1111 1111 1111 or +44 (20) 5550 1234. a@b@c.d"
    rows = [(1, text, "")] + [(i, f"{prose(6)} zanzibar joe@x.example {prose(6)}", "") for i in range(2, 8)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, SCHEMA), into="n_words").orderBy("doc_id")
    first, *others = found.withColumn("masked", disclosure.masked(F.col("text"), F.col("n_words"))).collect()
    assert [(disclosure.KINDS[s.kind], text[s.start:s.stop]) for s in first.n_words] == [
        ("email", "jo.e@mail.example.org"), ("email", "b@c.d"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (20) 5550 1234")]
    assert first.masked == "Ça: <email>, 10.0.0.256 <ip>; <card> or <phone>. a@<email>"
    assert all("<term> <email>" in r.masked and "zanzibar" not in r.masked for r in others)
    assert disclosure.find_personal_data(docs).where("size(personal) = 0").count() == len(ODD)
    assert disclosure.find_personal_data(none).count() == 0


def test_many_items_and_clashing_columns(spark):
    # addresses made up for the test
    count = 5_000
    text = " ".join(f"jo{i}@x.example Bo" for i in range(count))
    row = spark.createDataFrame([(1, text, "a", "b", "c")], "doc_id long, text string, _same string, _text string, _words string")
    found = disclosure.find_personal_data(row)
    r = found.select("*", disclosure.masked(F.col("text"), F.expr("filter(personal, s -> s.kind = 0)")).alias("masked")).first()
    assert [text[s.start:s.stop] for s in r.personal if s.kind == 0] == [f"jo{i}@x.example" for i in range(count)]
    assert r.masked == " ".join(["<email> Bo"] * count) and (r._same, r._text, r._words) == ("a", "b", "c")


def test_overlapping_items_are_masked_whole(spark):
    # numbers and addresses made up for the test
    rows = [(1, "Pay 10.0.0.91 4111 1111 1111 1111 now", "")]
    rows += [(i, f"{prose(40)} alice {prose(1)} bob@corp.example {prose(40)}", "") for i in range(2, 8)]
    rows += [(8, "alice77@corp.example, bob@corp.example", "")]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id")
    texts = [r[0] for r in found.select(disclosure.masked(F.col("text"), F.col("personal"))).collect()]
    assert texts[0] == "Pay <ip> now" and texts[-1] == "<email>, <email>"
    spans = F.expr("array(struct(4 kind, 0L start, 5L stop), struct(0 kind, 0L start, 9L stop), struct(4 kind, 7L start, 12L stop))")
    assert spark.range(1).select(disclosure.masked(F.lit("alice@x.yz-abc!"), spans)).first()[0] == "<email>bc!"


def test_telling_words_are_found_wherever_they_stand(spark):
    # addresses made up for the test
    rows = [(i, f"{prose(6)} zanzibar joe@x.example {prose(60)} Zanzibar {prose(6)}", "") for i in range(6)]
    rows += [(None, f"{prose(20)} ZANZIBAR zanzibars", "")] + [(i, prose(20), "") for i in range(7, 40)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "text", F.expr("filter(personal, s -> s.value = 'zanzibar')").alias("s")).where("size(s) > 0").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, len(r.s)) for r in found) == [(-1, 1), *((i, 2) for i in range(6))]
    assert all(r.text[s.start:s.stop].lower() == "zanzibar" for r in found for s in r.s)


@pytest.mark.parametrize("n", [1, 2])
def test_words_tell_of_rare_addresses(spark, n):
    # addresses made up for the test
    rows = [(i, f"{prose(6)} common zanzibar joe@x.example {prose(6)}", "") for i in range(n)]
    rows += [(i, f"{prose(400)} common", "") for i in range(n, 150)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, SCHEMA)).where("size(personal) > 0").collect()
    assert [[s.value for s in r.personal] for r in found] == [["joe@x.example", "zanzibar"]] * n


def test_licences(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "He has a license to fish in the lake."]
    rows = [(1, f"{prose(9)}\n" + "\n".join(lines), "x"), (2, None, "x"), (3, "", "x"), (4, prose(12), "x")]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA)).orderBy("paragraph").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(1, 1, "apache"), (1, 2, "mit"), (1, 3, "unknown")]
    assert found[0].confirmed and found[1].confirmed and not found[2].confirmed


def test_notices_without_the_word_license(spark):
    lines = {"Released under MPL 2.0": "mpl", "Distributed under the terms of the Apache 2.0": "apache", "BSD 3-Clause": "bsd",
             "Lizenziert unter der MIT-Lizenz": "mit"}
    rows = [(1, "\n".join([prose(9), *lines]), "x")] + [(i, prose(30), "x") for i in range(2, 60)]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id", "paragraph").collect()
    assert [(r.paragraph_text, r.family, r.confirmed) for r in found] == [(k, v, True) for k, v in lines.items()]


def test_licence_bound_is_set_on_sentences_with_the_same_words(spark):
    assert 0.7 < licences.bound([(0.9, True), (0.8, True), (0.6, False)], [0.7, 0.1]) < 0.8
    assert licences.bound([(0.9, True)], [0.2]) == licences.bound([], []) == 0.5
    assert not {*licences.ORDINARY} & {*licences.ORDINARY_ASIDE} and not {*licences.PHRASES} & {*licences.PHRASES_ASIDE}
    plain = spark.createDataFrame([(prose(30),) for _ in range(100)], "paragraph_text string")
    model, least, _ = licences.train(plain)
    alike = notice_chances(spark, model, licences.ORDINARY_ASIDE)
    assert sum(p >= least for p in alike.values()) <= 0.1 * len(alike), (least, alike)


def notice_chances(spark, model, texts) -> dict[str, float]:
    rows = spark.createDataFrame([(x,) for x in texts], "text string").coalesce(4)
    return {r[0]: r[1] for r in model.transform(rows.withColumn("grams", licences.grams(licences.words(F.col("text"))))).select(
        "text", 1 - F.element_at(vector_to_array("probability"), -1)).collect()}


def test_lines_of_licence_texts_that_were_not_learnt_from(spark):
    plain = spark.createDataFrame([(prose(30),) for _ in range(1500)], "paragraph_text string")
    model, least, needed = licences.train(plain)
    aside = {x for family in licences.FAMILIES for n, x in enumerate(licences.lines_of(family)) if n % 5 == 3}
    found = notice_chances(spark, model, aside)
    assert sum(p >= least for p in found.values()) >= 0.9 * len(aside), (least, found)
    # a text without any of the needed words is never a notice
    random.seed(8)
    known = sorted({w for x in aside for w in re.findall(r"\w+", x.lower())} - set(needed))
    assert max(notice_chances(spark, model, {" ".join(random.choices(known, k=n)) for n in range(1, 40) for _ in range(20)}).values()) < least


def test_licence_texts_are_recognised(spark):
    lines = {"THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR": "mit", "ISC License": "isc",
             "Unless required by applicable law or agreed to in writing, software": "apache",
             "Made available under the Eclipse Public License v2.0": "epl", "Dedicated under CC0 1.0 Universal": "cc0"}
    rows = [(1, "\n".join(lines), "clash")] + [(i, prose(30), "x") for i in range(2, 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, best string")
    found = licences.find_licences(docs).orderBy("paragraph").collect()
    assert [(r.paragraph_text, r.family, r.confirmed, r.best) for r in found] == [(k, v, True, "clash") for k, v in lines.items()]
