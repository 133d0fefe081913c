"""Web address rules against a test of every rule on every address. All addresses are made up."""

from __future__ import annotations

import random

from tests.oracle import assert_same_rows
from tweetlens.llm import url_rules

RULES = "host string, path string, verdict string"


def test_language_rules_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(url_rules.judged_pages(spark, folder), folder, url_rules.LANGUAGE_VERDICTS_SQL)


def test_nested_rules_match_a_test_of_all_rules(spark):
    rng = random.Random(2)
    hosts = [".".join(rng.choices(["a", "b", "com"], k=rng.randint(1, 4))) for _ in range(40)]
    paths = ["".join(rng.choices(["/", "x", "xé", "y/"], k=rng.randint(0, 4))) for _ in range(40)]
    rules = {(rng.choice(hosts), "/" + rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(60)}
    pages = [(i, f"http://{rng.choice(hosts)}/{rng.choice(paths)}?q") for i in range(500)]
    # One address on a third of all rows, and one key shared by many hosts.
    pages += [(i, "http://a.com/x") for i in range(500, 750)] + [(i, f"http://h{i}.com/") for i in range(750, 1000)]

    def longest(url):
        host, _, path = url.removeprefix("http://").removesuffix("?q").partition("/")
        fit = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
               if ("." + host).endswith("." + h) and ("/" + path).startswith(p)]
        return max(fit)[2:] if fit else (None, "unknown")

    found = url_rules.judged(spark.createDataFrame(pages, "page_id long, url string"),
                             spark.createDataFrame([(*k, v) for k, v in rules.items()], RULES), "unknown")
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {i: longest(u) for i, u in pages}


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "p"), (2, "", "p"), (3, "no address", "p"), (4, "HTTP://WWW.Com", "p"), (4, "HTTP://WWW.Com", "p"),
                                   (5, "x://a.com/" + "z" * 100_000, "p"), (6, "x://com:80/", "p")], "page_id long, url string, path string")
    rules = spark.createDataFrame([("COM", "/", "block"), ("com", "/", "allow"), (None, "/", "block"), ("com", None, "block")], RULES)
    found = sorted((r.page_id, r.host, r.rule, r.verdict) for r in url_rules.judged(pages, rules).fillna("-", ["rule"]).collect())
    assert found == [(1, "", "-", "allow"), (2, "", "-", "allow"), (3, "", "-", "allow"), (4, "www.com", "-", "allow"),
                     (4, "www.com", "-", "allow"), (5, "a.com", "com/", "block"), (6, "com:80", "-", "allow")]
    assert url_rules.judged(pages, rules.limit(0)).where("rule IS NULL").count() == 7
    assert url_rules.judged(pages.limit(0), rules).count() == 0
