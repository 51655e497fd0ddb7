import datetime as dt

from edgewise.llm.url_filters import filter_captures, validity_intervals


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


ENTRIES = [  # a made-up list
    ("Bad.example", "spam", day(10), True), ("bad.example", "spam", day(10), True), ("bad.example", "spam", day(40), False), ("bad.example", "spam", day(300), True),
    ("shop.example/deals/", "adult", day(0), True), ("bad.example", "malware", day(20), True), ("bad.example", "malware", day(20), False),
    ("never.example", "spam", day(5), False), (None, "spam", day(5), True), ("x.example", None, None, True), ("x.example", "spam", day(1), None),
]


def test_captures_against_the_list_of_their_day(spark):
    entries = spark.createDataFrame(ENTRIES, "entry string, category string, day date, listed boolean")
    asked = {
        ("http://bad.example/", 9): [], ("http://bad.example/", 10): ["spam"], ("https://a.b.BAD.example:80/x?y", 39): ["malware", "spam"],
        ("http://bad.example", 40): ["malware"], ("http://bad.example#f", 310): ["malware", "spam"], ("http://notbad.example/", 30): [],
        ("http://shop.example/deals/today", 3): ["adult"], ("http://shop.example/dealsx", 3): [], ("http://shop.example/a/deals", 3): [],
        ("http://never.example/", 50): [], ("no address", 30): [], ("", 30): [], (None, 30): [], ("http://bad.example/" + "a/" * 20_000, 15): ["spam"],
    }
    rows = [(url, dt.datetime.combine(day(n), dt.time(23, 59)), "kept") for url, n in asked] * 2 + [("http://bad.example/", None, "kept")]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, category string")
    got = filter_captures(captures, entries).collect()
    assert len(got) == len(rows) and {r["category"] for r in got} == {"kept"}
    for r in got:
        want = asked[(r["url"], (r["fetched_at"].date() - day(0)).days)] if r["fetched_at"] else []
        assert (r["categories"], r["blocked"]) == (want, bool(want)), r
    assert filter_captures(captures.limit(0), entries).count() == 0
    assert not any(r["blocked"] for r in filter_captures(captures, entries.limit(0)).collect())


def test_intervals_join_repeated_additions(spark):
    rows = [("a", "c", day(n), n not in (4, 6)) for n in (1, 2, 4, 6, 7)]
    got = validity_intervals(spark.createDataFrame(rows, "entry string, category string, day date, listed boolean")).collect()
    assert sorted((r["valid_from"], r["valid_until"]) for r in got) == [(day(1), day(4)), (day(7), None)][:2]
