"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import random
import re

from barwise.llm.url_rules import judge_urls

RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
    ("example.com/*/print", "block"), ("ads*.example.net", "block"), ("a+b.com/x.y", "block"), ("*.net/fr", "allow"), ("*/fr/9", "block"),
    ("example.org/es/", "block"), (None, "block"), ("net", None),
]


def plain(url: str | None) -> tuple:
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in RULES:
        if rule is None or verdict is None:
            continue
        rule_host, slash, rule_path = rule.partition("/")
        host_pattern = re.escape(rule_host).replace(r"\*", "[^/]*")
        path_pattern = re.escape(slash + rule_path).replace(r"\*", ".*")
        if re.fullmatch(rf"(?s)(.*\.)?{host_pattern}", host) and re.match(f"(?s){path_pattern}", path):
            fits.append((len(rule), len(rule_host), verdict, rule))
    return host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow"))


def test_verdicts_match_a_loop_over_all_rules(spark):
    draw = random.Random(5)
    hosts = ["example.org", "WWW.Example.org", "badexample.org", "x.example.com", "ads7.example.net", "a+b.com", "aab.com", "org", "example.org:80"]
    paths = ["", "/", "/es/1", "/es", "/en/12", "/en/2", "/fr/9", "/de/?x=/fr/", "/a/print", "/de/#/es/", "/x.y", "/xzy", "/fr\n/9"]
    urls = [f"{draw.choice(['http', 'https', ''])}://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme/es/", "://", "http://é.org/ü", urls[0], "http://example.org/" + "a" * 200_000]
    pages = spark.createDataFrame([(i % 390, u, "a", "b") for i, u in enumerate(urls)], "page_id long, url string, token string, row string")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    expected = sorted(((i % 390, *plain(u)) for i, u in enumerate(urls)), key=repr)
    assert sorted((tuple(r) for r in judged.collect()), key=repr) == expected


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, default="block").collect()] == [(1, "a.b", "/c", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
