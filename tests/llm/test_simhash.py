import random

import xxhash
from pyspark.sql import functions as F

from edgewise.llm import simhash


def plain_fingerprint(text):
    """The definition, bit by bit."""
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text) if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(x):
    return x - 2**64 if x >> 63 else x


def components(prints, distance):
    """Smallest id reachable over pairs that are close enough, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints_and_components_match_definition(spark):
    rng = random.Random(1)
    base = [rng.choice(["the", "Of", "é", "x y", "rain", "stone", "\x1cb", "ÀB"]) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "two words", "a a a a a", " ".join(base), " ".join(base), " ".join(base[:-1])]
    texts += [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 40)]
    texts += [" ".join(rng.sample(base, 30)) for _ in range(20)]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: signed(f) for i, f in want.items()}
    assert {i: r["component_id"] for i, r in got.items()} == components(want, 2)


def test_links_join_dense_and_sparse_neighbourhoods(spark):
    """Values packed around a few centres, so some posting lists are long, and scattered ones."""
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for centre in list(values)[:3]:
        near = centre
        for _ in range(120):
            near ^= (1 << rng.randrange(64)) | (1 << rng.randrange(16))
            values.add(near)
    for distance in (0, 1, 2):
        prints = {signed(v): v for v in values}
        df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
        links = simhash.fingerprint_links(df, distance).collect()
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            root[max(find(a), find(b))] = min(find(a), find(b))
        assert {p: find(p) for p in prints} == components(prints, distance)


def test_keeps_one_of_each_group_and_survives_odd_tables(spark):
    rows = [(3, "same text here now", "a"), (1, "same text here now", "b"), (2, "another thing altogether said", None), (2, "another thing altogether said", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 2]
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0
    lost = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id long, text string")
    assert simhash.near_duplicates(lost).count() == 2
    assert simhash.keep_one_of_each(lost).count() == 2
