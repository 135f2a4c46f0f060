"""Addresses are judged as by trying every rule on every address."""

import re

from corpus import by_id, rng

from clickpaths.llm import url_rules
from clickpaths.llm.url_rules import judge_urls, site_rule, word_rule

SCHEMA = "page_id bigint, url string, host string"


def pages(spark, urls):
    return spark.createDataFrame([(i, url, "taken") for i, url in enumerate(urls)], SCHEMA)


def plain_verdict(url, sites, words):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for site, verdict in sites.items():
        name, slash, rest = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fitting.append((-len(site), site, verdict))
    for word in words:
        if word in re.findall("[a-z0-9]+", (host + path).lower()):
            fitting.append((0, f"word {word}", "block"))
    return (host, path, *min(fitting, default=(0, None, "allow"))[1:])


def test_equals_trying_every_rule(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RULES_PER_PASS", 5)
    random = rng()
    names = ["com", "net", "a", "news", "spam-farm", "Example", "café", "x1"]
    piece = lambda: random.choice(["/", "/en/", "/en", "/EN/", "/english/", "/a b", "?q=/en/", "#spam", ".", "/spam", "/.spam/x"])
    host = lambda: ".".join(random.choice(names) for _ in range(random.randint(1, 3)))
    urls = ["http://" + host() + "".join(piece() for _ in range(random.randint(0, 3))) for _ in range(1500)]
    urls += [None, "", "example.com/en/", "://", "http://", "a://b://com/", "http://com\n/en/", "https://com" + "/en" * 50_000]
    sites = {f"{host().lower()}{random.choice(['', '/', '/en', '/en/', '/a'])}": random.choice(["allow", "block"]) for _ in range(25)}
    words = ["spam", "english"]
    rules = [site_rule(verdict, site) for site, verdict in sites.items()] + [word_rule("block", word) for word in words]
    found = by_id(judge_urls(pages(spark, urls), rules), "page_id")
    for i, url in enumerate(urls):
        assert tuple(found[i])[1:] == plain_verdict(url, sites, words), url


def test_rules_are_filed_under_their_rarest_token(spark):
    addresses = pages(spark, []).selectExpr("host", "url path").union(
        spark.createDataFrame([("shop.example.com", "/en/"), ("example.com", "/de/"), ("other.com", "/en/")], "host string, path string"))
    filed = url_rules.file_rules(addresses, [site_rule("block", "shop.example.com/en/"), site_rule("block", "com/"), site_rule("allow", "com/en")])
    assert {token: [rule.name for rule in rules] for token, rules in filed.items()} == {
        "shop": ["shop.example.com/en/"], "com": ["com/", "com/en"]}


def test_no_rules_and_no_rows(spark):
    assert [row.verdict for row in judge_urls(pages(spark, ["http://a.com/", None]), [], "block").collect()] == ["block"] * 2
    assert judge_urls(pages(spark, ["x"]).limit(0), [site_rule("allow", "com/")]).count() == 0
