"""The manifest against a tree built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from edgewise.llm import merkle, queries


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(digests):
    """Top of the tree, and the digests beside each leaf's way up, level by level."""
    beside = [[] for _ in digests]
    members = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, merged = [], []
        for i in range(0, len(digests), 3):
            run = digests[i : i + 3]
            for j, inside in enumerate(members[i : i + 3]):
                for leaf in inside:
                    beside[leaf].append((run[:j], run[j + 1 :]))
            up.append(_h(*run))
            merged.append([leaf for inside in members[i : i + 3] for leaf in inside])
        digests, members = up, merged
    return digests[0], beside


def _expected(rows, fields):
    """By row: leaf, group top, root and the steps of the proof."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], _h(*map(_field, fields(row))), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[:2])]) for g in names]
    root, above = _tree([top for top, _ in trees])
    out = []
    for name, (top, beside), upper in zip(names, trees, above):
        for (key, leaf, row), steps in zip(sorted(groups[name], key=lambda x: x[:2]), beside):
            out.append((key, leaf, top, root, steps + upper))
    return out


@pytest.mark.parametrize("sizes", [[1], [4, 1], [700, 82, 81, 10]])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    names = [None, "é", "z", "a"]
    rows = [(1000 * g + i, names[g], f"text {i % 5}" if i % 7 else None) for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, tree string, row string")  # names that the operator uses itself
    docs = docs.withColumn("leaf", merkle.row_digest(*(F.col(c) for c in ("id", "tree", "row"))))
    manifest = merkle.build(docs, digest="leaf", key="id", group="tree")
    got = merkle.prove(manifest).select("id", "leaf", "top", merkle.folded(F.col("leaf"), F.col("proof")).alias("root"), "proof").collect()
    found = {(r["id"], r["leaf"], r["top"], r["root"], tuple((s["before"], s["after"]) for s in r["proof"])) for r in got}
    want = {(k, leaf, top, root, tuple(("".join(a), "".join(b)) for a, b in steps)) for k, leaf, top, root, steps in _expected(rows, lambda r: r)}
    assert len(got) == len(rows) and found == want and {r["root"] for r in got} == {manifest.root}


def test_many_groups_and_repeated_rows(spark):
    rows = [(i % 400, f"host {i % 100}", "same") for i in range(800)]
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("leaf", merkle.row_digest(F.col("id"), F.col("source"), F.col("text")))
    proofs = merkle.prove(merkle.build(docs, digest="leaf", key="id", group="source"))
    got = sorted((r["id"], r["leaf"], r["top"], r["root"]) for r in proofs.select("id", "leaf", "top", merkle.folded(F.col("leaf"), F.col("proof")).alias("root")).collect())
    assert got == sorted(x[:4] for x in _expected(rows, lambda r: r))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, source string, leaf string")
    manifest = merkle.build(docs, digest="leaf", key="id", group="source")
    assert manifest.root is None and merkle.prove(manifest).count() == 0


def test_query_finds_documents_that_lost_their_line_breaks(spark, tmp_path):
    rows = [(i, f"s{i % 3}" if i % 11 else None, "en", 5, f"a\nb{i}" if i % 4 else (None if i % 8 else "ab")) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    import zlib

    want = {k: (leaf, top, root, _h(*("".join(a + b) for a, b in steps))) for k, leaf, top, root, steps in _expected(rows, lambda r: r)}
    for doc_id, _, _, _, text in rows:
        r = got[doc_id]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == want[doc_id]
        changed = zlib.crc32(str(doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert r["verified"] == (not changed) == (r["folded_root"] == r["root"])
