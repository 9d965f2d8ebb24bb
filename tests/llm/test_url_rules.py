"""URL rules against a search through all rules, on made-up addresses."""

import random

from tripmart.llm.url_rules import judge_urls


def plain(url, rules):
    head, found, rest = (url or "").partition("://")
    rest = rest.split("?")[0].split("#")[0] if found else ""
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = slash + path
    fits = [
        (len(h + p), len(h), h + p, v)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    rng = random.Random(2)
    names = ["a", "b", "com", "x-y", "com0", "é"]
    paths = ["", "/", "/d", "/de", "/de/", "/de/x", "/é", "/\U0010ffff"]
    rules = {
        (".".join(rng.choices(names, k=rng.randint(1, 3))), p): rng.choice(["allow", "block"])
        for p in paths
        for _ in range(6)
    }
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [None, "", "a.com/de/", "http://", "://", "http://A.com", "http://a.com?x=://b/de", "x\n://a.com/d\ne#f"]
    urls += ["http://a.com.", "http://a..com/de", "HTTP://a.COM:80/de/"]
    for _ in range(400):
        host = ".".join(rng.choices([*names, "Com"], k=rng.randint(1, 5)))
        urls.append(f"http://{host}{rng.choice(paths)}{rng.choice(['', 'e/', '?q=/', '#x', '/é'])}")
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate([*urls, *urls[:5]])], "page_id long, url string, verdict string")
    table = spark.createDataFrame([*rules, (None, "/", "block"), (*rules[0][:2], "allow")], "rule_host string, rule_path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, table, shards=3).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate([*urls, *urls[:5]])}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    rules = spark.createDataFrame([], "rule_host string, rule_path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "a.b", "/c", None, "allow")]
