"""Verdicts on URLs, compared with trying every rule."""

import random

import pytest

from barlake.llm import url_filter


def brute_force(rules, host, path):
    fitting = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fitting.append((rule_host.count("."), len(slash + rest), verdict == "block", rule, verdict))
    return max(fitting)[3:] if fitting else (None, None)


def test_trie_finds_what_trying_every_rule_finds():
    pick = random.Random(3)
    name = lambda parts, most: [pick.choice(parts) for _ in range(pick.randrange(1, most))]
    for _ in range(60):
        rules = [(pick.choice(["allow", "block"]), ".".join(name("ab", 4)) + pick.choice(["", "/"])
                  + "/".join(name(["", "x", "xy", "x"], 4)) if pick.random() < 0.8 else "a") for _ in range(12)]
        trie = url_filter.RuleTrie(rules)
        for _ in range(60):
            host, path = ".".join(name("ab", 5)), pick.choice(["", "/"])
            path += path and "/".join(name(["x", "xy", "", "xyz"], 5))
            assert trie.match(host, path) == brute_force(rules, host, path), (rules, host, path)


def test_odd_urls(spark):
    urls = [None, "", "example.org/es/", "https://EXAMPLE.org/es/A?x=/es/", "http://a.example.org", "ftp://example.org#/es/",
            "://notexample.org/es/", "http://example.org.evil.net/es/", "http://example.org:80/es/",
            "http://x\n://example.org/es/", "http://" + "a." * 20_000 + "example.org/es/" + "b/" * 20_000,
            "http://BÜCHER.example.org/es/"]
    pages = spark.createDataFrame([(k, u, "taken") for k, u in enumerate(urls)] + [(3, urls[3], None)],
                                  "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, [("block", "example.org/es/"), ("allow", "example.org")], otherwise="block")
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = found.collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(urls) + 1
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(10)] == [
        ("", "", None, "block"), ("", "", None, "block"), ("", "", None, "block"),
        ("example.org", "/es/A", "example.org/es/", "block"), ("a.example.org", "", "example.org", "allow"),
        ("example.org", "", "example.org", "allow"), ("notexample.org", "/es/", None, "block"),
        ("example.org.evil.net", "/es/", None, "block"), ("example.org:80", "/es/", None, "block"),
        ("x\n:", "//example.org/es/", None, "block")]
    assert got[10].rule == "example.org/es/" and got[11].host == "bÜcher.example.org"
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0


def test_a_rule_with_both_verdicts_blocks():
    for rules in ([("allow", "a.b/"), ("block", "a.b/")], [("block", "a.b/"), ("allow", "A.b/")]):
        assert url_filter.RuleTrie(rules).match("a.b", "/")[1] == "block"
    with pytest.raises(ValueError):
        url_filter.RuleTrie([("maybe", "a.b/")])
