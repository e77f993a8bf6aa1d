"""Url rules against a plain loop over all of them."""

from __future__ import annotations

import random
import re

import pytest

from incident_analytics.llm import url_rules

# Made-up rules; the last four are none.
RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.net", "/en/a", "block"),
    ("example.net", "", "allow"),
    ("a.example.net", "", "block"),
    ("b.net", "/en/x/y", "allow"),
    ("b.net", "/en/x/y", "block"),
    ("", "/only", "block"),
    ("net", None, "block"),
    (None, "/", "block"),
    ("net", "/", "maybe"),
    ("com", "/", None),
]


def plain(url):
    lower = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s)
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h + p), len(h), v == "block", lower(h) + p, v)
        for h, p, v in RULES
        if h is not None and p is not None and v in ("allow", "block")
        if (host == lower(h) or host.endswith("." + lower(h))) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("broadcast_rules", [100, 0])
def test_same_as_trying_every_rule(spark, monkeypatch, broadcast_rules):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", broadcast_rules)
    rng = random.Random(3)
    hosts = ["net", "example.net", "A.EXAMPLE.net", "x.a.example.net", "myexample.net", "b.net", "b.net:80", "É.net", "", ".net", "net.", "com"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/en/ab/c", "/en/x/y", "/en/x/yz/", "//en/", "/en/\n/a", "/EN/", "/only"]
    urls = [rng.choice(["http://", "https://", "x", "//", "a://b://"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/en/", "#/en/"]) for _ in range(600)]
    urls += [None, "", "://", "http://" + "a." * 3000 + "net" + "/en" * 3000]
    rows = [(i, u, "x", 1) for i, u in enumerate(urls)] + [(5, urls[5], "x", 1)] * 40 + [(None, "http://net/", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rank int").repartition(4)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in url_rules.judged(pages, rules).collect()]
    assert sorted(got, key=str) == sorted([(r[0], *plain(r[1])) for r in rows], key=str)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://A.net/x?y")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judged(pages, rules, default="block").collect()] == [(1, "a.net", "/x", None, "block")]
    assert url_rules.judged(pages.limit(0), rules).collect() == []
