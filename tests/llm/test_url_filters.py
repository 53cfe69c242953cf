"""Address filtering against a plain reading of the rules, and what mined rules add."""

from __future__ import annotations

import re

from headway.llm.url_filters import RULES, judge_addresses, mine_rules

PAGES = "page_id long, url string, html string, host string, path int, rule string, tokens string"
LISTED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
          ("www.example.org", "/fr/bad", "block")]
URLS = [None, "", "no address", "http://", "HTTP://A.Example.NET/en/1?x=://b.org/fr/", "http://example.net", "http://example.net/EN/", "http://x.net?q#/en/",
        "ftp://badexample.com/de/1", "ftp://example.com/de/#f", "ftp://a.b.example.com/de/", "https://org/fr/", "https://www.example.org/fr/bad",
        "https://www.example.org/fr/good\nmore", "x://É.org/fr/", "//a.net/", "a://..net/", "https://" + "a." * 20_000 + "net/" + "p" * 100_000]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in LISTED if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "", "", 1, "", "") for i, u in enumerate(urls)], PAGES)


def test_listed_rules_decide_first(spark):
    rules = spark.createDataFrame(LISTED, RULES)
    got = {r["page_id"]: r for r in judge_addresses(pages(spark, [*URLS, *URLS]), rules).collect()}
    assert len(got) == 2 * len(URLS)
    for i, url in enumerate([*URLS, *URLS]):
        host, path, rule, verdict = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert verdict is None or got[i]["verdict"] == verdict, url


def test_mined_rules_judge_the_rest(spark):
    rules = spark.createDataFrame([("spam.example", "/", "block"), ("news.example", "/", "allow")], RULES)
    urls = [f"http://{host}.example/{kind}/{i}" for i in range(40) for host, kind in (("spam", "win"), ("news", "read"), ("other", "win"), ("other", "read"))]
    got = judge_addresses(pages(spark, urls), rules).where("host = 'other.example'")
    assert {(r["path"].split("/")[1], r["verdict"], r["rule"]) for r in got.collect()} == {("win", "block", None), ("read", "allow", None)}
    assert judge_addresses(pages(spark, ["http://other.example/win"]), rules).first()["verdict"] == "allow"
    assert judge_addresses(pages(spark, []), rules).count() == 0


def test_support_and_confidence_of_mined_rules(spark):
    rows = [(["a", "b"], "block")] * 6 + [(["a", "c"], "block")] * 2 + [(["a", "c"], "allow")] * 8 + [(["d"], "allow")] + [(["b"], None)] * 50
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), least_support=0.2, least_confidence=0.7)
    got = {(tuple(sorted(r["tokens"])), r["verdict"]): (round(r["confidence"], 3), round(r["support"], 3)) for r in found.collect()}
    assert got == {(("b",), "block"): (1.0, 0.353), (("a", "b"), "block"): (1.0, 0.353), (("c",), "allow"): (0.8, 0.471), (("a", "c"), "allow"): (0.8, 0.471)}
