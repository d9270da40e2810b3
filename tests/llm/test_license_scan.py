"""Licence phrases against a plain search, and changed notices. The texts are made up."""

import random
import re

from eventstrata.llm.license_notices import NOTICES, PHRASES
from eventstrata.llm.license_scan import scan_licenses

MIT = NOTICES[1][1]


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text):
    own = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["under the", "MIT", "License", "license,", "apache", "version", "2", "2.0", "cc", "BY-NC", "by", "nc", "é", "\n", "the", "K"]
    texts = [None, "", "mit", "under the MIT-license", "CC BY-NC CC BY-NC cc by nc"] + [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)]
    rows = [(i % 490, t, "other") for i, t in enumerate(texts)] + [(None, texts[4], "")] * 2
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, Text string")).collect()
    plain = lambda rows: sorted(rows, key=repr)
    assert plain((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == plain((i, *expected(t)) for i, t, _ in rows)
    assert all(set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} and 0 <= r.score <= 1 for r in got)


def test_changed_notices_are_found(spark):
    own = MIT.split()
    texts = {
        1: MIT,
        2: "Before. " + " ".join(own[:20] + ["and", "also"] + own[20:]) + " After.",  # two words added
        3: " ".join(own[:30] + own[33:]),  # three words left out
        4: " ".join(own[:25]),  # less than half
        5: " ".join(w for pair in zip(own, ["other"] * len(own)) for w in pair),  # no three words in a row
        6: "You may use this without restriction. Permission is hereby granted.",
    }
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in got.items()} == {1: "mit", 2: "mit", 3: "mit", 4: "", 5: "", 6: ""}
    assert got[1].score == 1 > got[3].score > 0.8 and got[1].n_base == 0


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
