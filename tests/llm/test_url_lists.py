"""List entries hold from their date to the next one for the same place."""

from datetime import datetime

from thoraxkit.llm.url_lists import judge_captures


def _day(number):
    return datetime(2026, 1, number)


ENTRIES = [
    ("Bad.example", _day(5), "block"),
    ("bad.example", _day(10), "remove"),
    ("bad.example", _day(20), "block"),
    ("https://bad.example/fine/", _day(6), "allow"),
    ("news.example/ads", _day(1), "block"),
    ("news.example/ads", _day(1), "allow"),
    (None, _day(1), "block"),
]
CAPTURES = [
    (1, "http://bad.example/x", 4, False),
    (2, "http://bad.example/x", 5, True),
    (3, "http://user@www.BAD.example:8080/x?q=bad", 9, True),
    (4, "http://bad.example", 10, False),
    (5, "http://bad.example/", 25, True),
    (6, "http://bad.example/fine/page#top", 25, False),
    (7, "http://bad.example/finer", 25, True),
    (8, "http://notbad.example/", 25, False),
    (9, "http://news.example/ads/1.html", 2, False),
    (10, "http://news.example/ads", 2, True),
    (11, "http://news.example/", 2, False),
    (12, None, 2, False),
    (13, "", 2, False),
    (14, "no url", 2, False),
    (16, "http://bad.example/fine/" + "a/" * 40_000, 25, False),
    (17, "http://bad.example/" + "a/" * 40_000, 25, True),
]


def test_captures_are_judged_at_their_time(spark):
    entries = spark.createDataFrame(ENTRIES, "pattern string, listed_at timestamp, verdict string")
    rows = [(i, url, _day(day), "x") for i, url, day, _ in CAPTURES] + [(15, "http://bad.example/", None, "x")] * 2
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, place string")
    got = judge_captures(captures, entries).collect()
    assert sorted((r.page_id, r.blocked) for r in got) == sorted([*((i, blocked) for i, _, _, blocked in CAPTURES), (15, False), (15, False)])
    by_id = {r.page_id: r for r in got}
    assert (by_id[2].listed_from, by_id[2].listed_until, by_id[5].listed_until) == (_day(5), _day(10), None)
    assert judge_captures(captures.limit(0), entries).count() == 0
    assert not any(r.blocked for r in judge_captures(captures, entries.limit(0)).collect())
