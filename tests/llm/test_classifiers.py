"""Held-out accuracy of the text classifiers on small corpora made up for the tests, and their behaviour on odd rows."""

import random

import pytest

from edgewise.llm import language, quality, toxicity

# Made-up words; those in RUDE play the part of insults.
PLAIN = ["river", "stone", "walks", "green", "over", "paper", "light", "seven", "music", "under", "table", "cloud"]
RUDE = ["blorpface", "snarkhead", "grubwit"]
ODD_ROWS = [(None, "x"), (1, None), (2, ""), (2, " \n\t "), (3, "?!?! 12"), (3, "?!?! 12"), (4, "word " * 200_000)]


def prose(rng, words=PLAIN, n=120):
    return " ".join(rng.choice(words) + rng.choice(["", "", "", "", ".", ","]) for _ in range(n))


def odd(spark):
    return spark.createDataFrame([(i, t, 0.5) for i, t in ODD_ROWS], "doc_id long, text string, score double")


def test_toxicity_finds_documents_and_sentences(spark):
    rng = random.Random(3)

    def document(toxic):
        text = prose(rng)
        return text + f". You are a {rng.choice(RUDE)}{rng.choice(['', 's', 'ling'])} indeed. " + prose(rng) if toxic else text + ". " + prose(rng)

    train = [(document(i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    model = toxicity.train(spark.createDataFrame(train + [(None, 0), ("no label", None)], "text string, toxic int"))
    tests = [(i, document(i % 3 == 0)) for i in range(90)]
    got = toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 3 == 0) for r in got)
    assert all(len(r["sentences"]) == 1 and any(w in r["sentences"][0] for w in RUDE) for r in got if r["doc_id"] % 3 == 0)
    rows = toxicity.score(odd(spark), model).collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.score(odd(spark).limit(0), model).count() == 0
    never = toxicity.train(spark.createDataFrame([("calm words", 0)], "text string, toxic int"))
    assert max(r["score"] for r in toxicity.score(odd(spark), never).collect()) < 0.7


def test_language_in_two_steps(spark):
    rng = random.Random(4)
    words = {"en": "the and with house water under which", "de": "und nicht der haus wasser unter welche", "es": "que los casa agua bajo cual pero", "fr": "les des maison eau sous quelle mais"}
    rows = [(prose(rng, words[c].split(), 40), c) for c in words for _ in range(40)]
    model = language.train(spark.createDataFrame(rows + [("unknown", None)], "text string, lang string"))
    assert model.families == ["germanic", "romance"] and set(model.pairs) == {("de", "en"), ("es", "fr")}
    tests = [(i, prose(rng, words[c].split(), 12)) for i, c in enumerate(["en", "de", "es", "fr"] * 10)]
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [got[i] for i in range(40)] == ["en", "de", "es", "fr"] * 10
    odd_rows = [(r["doc_id"], r["lang_pred"], r["score"]) for r in language.predict(odd(spark), model).collect()]
    assert len(odd_rows) == len(ODD_ROWS)
    assert sum(r[1:] == ("und", 0.0) for r in odd_rows) == 5
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.predict(odd(spark), nothing).collect()} == {"und"}


def test_quality_learns_from_positives_and_unlabelled(spark):
    rng = random.Random(5)
    good = lambda: prose(rng, n=rng.randrange(60, 300))
    bad = lambda: " ".join(w + "$$$" for w in prose(rng, n=100).split()) if rng.random() < 0.5 else "spam " * rng.randrange(50, 200)
    trusted = spark.createDataFrame([(good(),) for _ in range(600)], "text string")
    web = spark.createDataFrame([(good() if i % 10 < 7 else bad(),) for i in range(1200)], "text string")
    model = quality.train(trusted, web)
    assert model.prior == pytest.approx(0.7, abs=0.2)
    tests = [(i, bad() if i % 2 else good()) for i in range(200)]
    got = quality.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    right = sum((r["score"] >= 0.3) == (r["doc_id"] % 2 == 0) for r in got)
    assert right >= 190
    rows = quality.score(odd(spark), model).collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.score(odd(spark), quality.train(trusted.limit(0), web)).first()["score"] == 0.5
