"""Personal data against plain patterns, and on texts made up for these tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from edgewise.llm import personal, queries
from edgewise.llm.boosting import boost, threshold

_PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _plain(text):
    found = []
    for kind, pattern in enumerate(_PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            ok = [True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and _luhn(digits), 10 <= len(digits) <= 15]
            if ok[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "é", "1", "25", "192.168.1.7", "4111111111111111", "+1 (743) 555-3824", "x@y.org", "00000255", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
        assert personal.strict_spans(text) == _plain(text), text


def test_long_texts_of_one_kind_take_linear_time():
    for text in ["1" * 300_000, "a" * 300_000, "1." * 150_000, "1 " * 100_000, "+1" * 100_000, "a@" * 100_000]:
        personal.strict_spans(text)
        assert sum(1 for _ in personal.proposals(text)) < 40 * len(text)


def test_numbers_between_dots_and_other_signs_are_no_address():
    # Made-up dates and numbers with three dots, some of whose parts hold a space, dash or bracket.
    for text in ["open 3.5-7.5.2019", "1.2.3.4-29", "call +1.2.(3).4567 8", "12. 5. 7. 2019"]:
        spans = list(personal.proposals(text))
        assert spans and all(np.isfinite(personal._features(text, span)).all() for span in spans), text


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 10, (4000, 3)).astype(float)
    y = ((x[:, 0] > 4) != (x[:, 1] > 6)).astype(float)
    trees = boost(x[:3000], y[:3000])
    assert ((trees(x[3000:]) > 0) == y[3000:]).mean() > 0.98
    assert threshold(np.array([1.0, 2, 3, 4]), np.array([0, 0, 1, 1]), 0.9) == 2.5
    assert threshold(np.array([1.0, 1, 2]), np.array([1, 0, 0]), 0.9) == np.inf


def _card(rng):
    digits = "4" + "".join(str(rng.randrange(10)) for _ in range(14))
    return next(digits + str(d) for d in range(10) if _luhn(digits + str(d)))


def test_model_separates_numbers_that_stand_side_by_side(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 8)))
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows, planted, true = [], {}, {}
    for i in range(600):
        words = [word() for _ in range(20)]
        if i % 3:
            true[i] = {[phone(), _card(rng), f"{word()}@{word()}.com", "10.20.30.%d" % rng.randrange(256)][i % 4]}
            words[rng.randrange(20)] = min(true[i])
        if i % 7 == 0:
            words[5] = f"version {rng.randrange(9)}.{rng.randrange(9)} of {rng.randrange(1000, 9999)}"
        if i % 50 == 0:
            pair = phone(), _card(rng)
            words[10] = " ".join(pair)
            planted[i] = pair
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "nothing here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r, strict = got[doc_id], _plain(text or "")
        listed = [f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in strict]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in personal.KINDS] == [sum(k == i for _, k, _ in strict) for i in range(4)]
        spans = [s for s in r["spans"].split(",") if s]
        assert set(listed) <= set(spans)
        texts = {text[int(a) : int(b)] for _, a, b in (s.split(":") for s in spans)}
        assert set(planted.get(doc_id, ())) <= texts <= true.get(doc_id, set()) | set(planted.get(doc_id, ()))


def test_redaction_and_corpora_without_personal_data(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org or 1.2.3.4 now"), (2, None), (3, "plain")], "id long, text string")
    model = personal.train(docs.where("id > 1"), id_col="id")
    assert model == {}
    found = personal.find(docs, model, id_col="id").join(docs, "id")
    got = dict(found.select("id", personal.redacted(F.col("text"), F.col("spans"))).collect())
    assert got == {1: "mail [email] or [ip] now", 2: None, 3: "plain"}
