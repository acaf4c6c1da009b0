import datetime as dt

from pyspark.sql import functions as F

from hybridrec.llm.url_filter import filter_urls


def day(text):
    return dt.datetime.fromisoformat(text)


def test_captures_meet_the_entries_of_their_time(spark):
    # made-up hosts and list entries
    entries = [("bad.example", "2023-01-10", "add", "spam"), ("BAD.example ", "2023-03-01", "remove", None), ("bad.example", "2024-06-15", "add", "malware"),
               ("ok.example/ads", "2023-01-01", "add", "ads"), ("tie.example", "2023-01-01", "add", "x"), ("tie.example", "2023-01-01", "remove", "y"),
               ("sub.bad.example", "2023-02-01", "add", "adult"), (None, "2023-01-01", "add", "z"), ("", "2023-01-01", "add", "z"), ("void.example", None, "add", "z")]
    captures = [
        (1, "http://bad.example/page", "2023-01-09", None, None), (2, "http://bad.example/page", "2023-01-10", "bad.example", "spam"),
        (3, "https://user@WWW.Bad.example:8080/x?q=1", "2023-02-28", "bad.example", "spam"), (4, "http://bad.example", "2023-03-01", None, None),
        (5, "http://bad.example/a#b", "2025-01-01", "bad.example", "malware"), (6, "http://sub.bad.example/", "2023-02-02", "sub.bad.example", "adult"),
        (7, "http://notbad.example/", "2023-02-02", None, None), (8, "http://ok.example/ads/1.gif", "2023-05-05", "ok.example/ads", "ads"),
        (9, "http://ok.example/adsense", "2023-05-05", None, None), (10, "http://tie.example/", "2023-05-05", None, None),
        (11, None, "2023-05-05", None, None), (12, "no url", "2023-05-05", None, None), (13, "http://bad.example/", None, None, None),
        (2, "http://bad.example/page", "2023-01-10", "bad.example", "spam")]
    listed = spark.createDataFrame([(t, d and day(d), a, c) for t, d, a, c in entries], "target string, listed_at timestamp, action string, category string")
    asked = spark.createDataFrame([(i, u, d and day(d), "own") for i, u, d, _, _ in captures], "page_id long, url string, fetched_at timestamp, category string")
    got = filter_urls(asked, listed).select("page_id", "blocked_by", "category", "blocked").collect()
    assert sorted(map(tuple, got)) == sorted((i, b, c, b is not None) for i, _, _, b, c in captures)
    assert filter_urls(asked, listed.limit(0)).where("blocked").count() == 0
    assert filter_urls(asked.limit(0), listed).count() == 0


def test_an_entry_for_a_top_level_domain_covers_all_its_hosts(spark):
    captures = spark.createDataFrame([(f"http://site{i}.{'com' if i % 3 else 'org'}/page", "2026-03-05") for i in range(300)], "url string, fetched_at string")
    entries = spark.createDataFrame([("com", "2026-01-01", "add", "all")], "target string, listed_at string, action string, category string")
    found = filter_urls(captures.withColumn("fetched_at", F.to_timestamp("fetched_at")), entries.withColumn("listed_at", F.to_timestamp("listed_at")))
    rows = found.collect()
    assert len(rows) == 300 and all(r.blocked == (".com/" in r.url) for r in rows)
