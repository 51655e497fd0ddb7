import collections
import random
import re
import zlib

from pyspark.sql import functions as F

from edgewise.llm import rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    marked = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(marked)


def odd_texts(rng):
    alphabet = ["the", "The", "é x", "sun|", "<b>", "a", "漢字", "\n", "\n", "\t", " \n \n", "same line\n", "x y z"]
    return [None, "", " ", "\n\n", "one", "a a a a a a"] + [" ".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 120))) for _ in range(60)]


def test_counts_match_definition(spark):
    texts = odd_texts(random.Random(6)) + ["word " * 600_000]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, host int")
    got = {r["doc_id"]: r for r in rules.apply_rules(docs).collect()}
    for i, t in enumerate(texts):
        want = plain_counts(t)
        assert tuple(got[i][1:6]) == want, t and t[:200]
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert got[i]["base_failed"] == failed and got[i]["kept"] == (not failed)
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_boilerplate_depletes_documents_of_its_host_only(spark):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    menu = text(60)
    rows = [(i, "h1", menu.upper() + " \n" + text(100)) for i in range(30)]
    rows += [(100 + i, "h1", menu + "\n" + text(10)) for i in range(5)]
    rows += [(200 + i, "h2", menu + "\n" + text(10)) for i in range(5)]
    rows += [(300 + i, "h1", "A line of a copied text\n" + "copied text goes here now. " + "x".join(map(str, range(50))).replace("x", " ")) for i in range(60)]
    got = {r["doc_id"]: r["kept"] for r in rules.apply_rules(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {i: not 100 <= i < 200 for i, _, _ in rows}


def test_boilerplate_lines_leave_the_texts(spark):
    own = lambda i: f"First words of text {i}\n"
    rows = [(i % 7 or None, "h1", f"{own(i)}Home  | About\n\nlast {i}\nhome | ABOUT") for i in range(30)]
    rows += [(99, "h2", "Home | About\nelsewhere"), (100, "h1", None), (101, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = [tuple(r) for r in rules.without_boilerplate(docs).collect()]
    want = [(d, h, f"{own(i)}\nlast {i}\n" if i < 30 else t) for i, (d, h, t) in enumerate(rows)]
    assert collections.Counter(got) == collections.Counter(want)
    assert {r["removed_words"] for r in rules.apply_rules(docs.where("source = 'h1' and text is not null")).collect()} == {6}


def test_either_limit_makes_a_line_boilerplate(spark):
    shared = {"small": (8, 8), "large": (25, 1000), "rare": (8, 1000), "tiny": (4, 4)}
    rows = [(h, f"text {i} of {h}" + "\nAll rights reserved" * (i < n)) for h, (n, total) in shared.items() for i in range(total)]
    docs = spark.createDataFrame(rows, "source string, text string")
    left = collections.Counter(r["source"] for r in rules.without_boilerplate(docs).collect() if "reserved" in r["text"])
    assert left == {"rare": 8, "tiny": 4}


def test_shards_hold_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", f"text {i}") for i in range(1003)] + [(5000, None, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = sharding.interleaved_shards(docs).collect()
    by_shard = collections.defaultdict(list)
    for r in got:
        by_shard[r["shard"]].append(r)
    sizes = [len(x) for x in by_shard.values()]
    assert set(by_shard) == set(range(8)) and sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(r["slot"] for r in x) == list(range(len(x))) for x in by_shard.values())
    source, text = {i: s for i, s, _ in rows}, {i: (t or "").encode() for i, _, t in rows}
    assert all((r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 1, zlib.crc32(text[r["doc_id"]])) for r in got)
    total = collections.Counter(source.values())
    for x in by_shard.values():
        mixture = collections.Counter(source[r["doc_id"]] for r in x)
        assert all(abs(mixture[s] - total[s] / 8) <= 2 for s in total)
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0
    assert sorted((r["shard"], r["slot"]) for r in sharding.interleaved_shards(docs.limit(3)).collect())[0][1] == 0


def test_written_shards_hold_whole_rows_in_order(spark, tmp_path):
    rows = [(i % 50 or None, f"s{i % 3}", f"text {i}", [i, i + 1]) for i in range(400)] + 2 * [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, marks array<int>")
    written = sharding.write_shards(docs, str(tmp_path / "shards"), shards=5)
    assert collections.Counter(map(str, written.select(docs.columns).collect())) == collections.Counter(map(str, docs.collect()))
    folders = sorted((tmp_path / "shards").glob("shard=*"))
    assert len(folders) == 5
    for folder in folders:
        slots = [r["slot"] for f in sorted(folder.glob("*.parquet")) for r in spark.read.parquet(str(f)).collect()]
        assert slots == list(range(len(slots))) and len(slots) in (80, 81)


def test_shards_of_files_of_repeated_rows_and_of_clashing_columns(spark, tmp_path):
    rows = [(i, "s", f"text {i}", "own") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, text string, shard string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    written = sharding.write_shards(docs, str(tmp_path / "a"), shards=4)
    assert sorted(r["shard"] for r in written.collect()) == sorted(list(range(4)) * 10)
    twice = docs.withColumn("slot", F.explode(F.array(F.lit(1), F.lit(2))))  # every line of the files gives two rows
    assert collections.Counter(r["doc_id"] for r in sharding.write_shards(twice, str(tmp_path / "b"), shards=4).collect()) == {i: 2 for i in range(40)}
