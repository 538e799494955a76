import random

from tests.llm.helpers import empty
from tidemark.llm.url_filter import Rule, judge_urls

RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
]
PAGES = "page_id long, url string"


def test_the_longest_rule_decides(spark):
    urls = {
        "https://Shop.Example.COM/en/1": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.www.example.com/en/?q=/x": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
    }
    out = judge_urls(spark.createDataFrame(list(enumerate(urls)), PAGES), RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in out} == urls


def test_trees_learn_from_labelled_urls(spark):
    rng = random.Random(5)

    def url(bad):
        name = "".join(rng.choice("abcdefgh") for _ in range(6))
        tail = f"win-{rng.randrange(10**9)}?a=1&b=2&c={rng.randrange(10**6)}" if bad else "garden/bridge"
        return f"http://{name}.org/{tail}"

    labelled = [(url(i % 2), "block" if i % 2 else "allow") for i in range(300)]
    held = [(i, url(i % 2)) for i in range(100)]
    out = judge_urls(
        spark.createDataFrame(held, PAGES), RULES, spark.createDataFrame(labelled, "url string, verdict string")
    ).collect()
    assert all(r.rule is None and 0 <= r.blocked_probability <= 1 for r in out)
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in out) >= 97


def test_odd_rows(spark):
    rows = [(1, None), (None, "no scheme"), (2, ""), (3, "http://"), (3, "http://"), (4, "http://x.com?a/b"), (5, "http://" + "y" * 50_000)]
    rows += [(10 + i, f"http://a{i}.com/") for i in range(5)] + [(20 + i, f"http://a{i}.net/es/") for i in range(5)]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], PAGES + ", Verdict string")
    out = judge_urls(pages, RULES).collect()
    assert len(out) == len(rows)
    assert all(r.verdict in ("allow", "block") for r in out)
    assert [(r.host, r.path) for r in out if r.page_id in (None, 1, 2)] == [("", "")] * 3
    assert judge_urls(empty(spark, PAGES), RULES).count() == 0
