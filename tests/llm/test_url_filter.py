import random

from arealens.llm.url_filter import judged_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/spam/1": "block", "com/news/": "allow"}


def judged(spark, urls, rules=RULES):
    rows = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    return [r for _, r in sorted((r.page_id, r) for r in rows)]


def test_rules_and_parts_of_urls(spark):
    cases = {  # url: host, path, rule, verdict
        "http://WWW.Example.ORG/es/a?x=/": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "https://example.org": ("example.org", "", None, "allow"), "x://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://a.org/b://c.com/spam/1": ("a.org", "/b://c.com/spam/1", "org/", "allow"), "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://com#/spam/1": ("com", "", None, "allow"),
        "http://com/spam/12": ("com", "/spam/12", "com/spam/1", "block"), "http://a\nb.com/news/": ("a\nb.com", "/news/", "com/news/", "allow")}
    for row, want in zip(judged(spark, cases), cases.values()):
        assert (row.host, row.path, row.rule, row.verdict) == want


def test_templates_carry_labels_to_pages_without_a_rule(spark):
    draw = random.Random(11)
    urls = [f"http://site.com/{part}/{draw.randrange(10, 99999)}/{draw.choice('ab')}" for part in ["spam", "news", "blog"] * 400]
    rows = judged(spark, urls, {"com/spam/1": "block", "com/spam/2": "block", "com/news/": "allow", "com/blog/7": "allow"})
    free = [r for r in rows if r.rule is None]
    assert len(free) > 500 and all(r.verdict == ("block" if "/spam/" in r.path else "allow") for r in free)
    assert {r.template for r in free if "/spam/" in r.path} == {"/spam/*/*"}


def test_templates_differ_at_any_depth(spark):
    draw = random.Random(12)
    top = "a/b/c/d/e/f"
    urls = [f"http://site.com/{top}/{part}/{draw.randrange(10, 99999)}/x/y" for part in ["spam", "news"] * 300] + ["http://site.com/a"]
    rows = judged(spark, urls, {f"com/{top}/spam/1": "block", f"com/{top}/spam/2": "block", f"com/{top}/news/1": "allow", f"com/{top}/news/2": "allow"})
    free = [r for r in rows if r.rule is None]
    assert len(rows) == len(urls) and len(free) > 300
    assert all(r.verdict == ("block" if "/spam/" in r.path else "allow") for r in free)
    assert {r.template for r in rows} == {f"/{top}/spam/*", f"/{top}/news/*", "/a"}


def test_verdicts_do_not_depend_on_depth(spark):
    """The same two blocked examples say the same of their neighbours, however long the common path."""
    shares = set()
    for top in ("a", "a/b/c/d/e/f"):
        rows = judged(spark, [f"http://site.com/{top}/{i}" for i in range(100)], {f"com/{top}/1": "block", f"com/{top}/22": "block"})
        shares |= {(r.share, r.verdict) for r in rows if r.rule is None}
    assert len(shares) == 1


def test_branches_merge_with_those_of_the_same_share(spark):
    """Two sections are all bad, two all good and one half and half, which is also the share of all together."""
    urls = [f"http://site.com/{part}/{mark}{i}" for part in ("junk", "spam", "half", "blog", "news") for i in range(60) for mark in "xyz"]
    rules = {"com/junk/x": "block", "com/spam/x": "block", "com/half/x": "block", "com/half/y": "allow", "com/blog/x": "allow", "com/news/x": "allow"}
    free = [r for r in judged(spark, urls, rules) if r.rule is None]
    verdicts = {(r.path.split("/")[1], r.template, r.verdict) for r in free}
    assert verdicts == {("junk", "/junk|spam/*", "block"), ("spam", "/junk|spam/*", "block"), ("half", "/half/*", "allow"),
                        ("blog", "/blog|news/*", "allow"), ("news", "/blog|news/*", "allow")}


def test_segments_that_look_like_templates(spark):
    urls = [f"http://site.com/{part}/{i}" for part in ("*", "a|b", "a", "b") for i in range(50)]
    rows = judged(spark, urls, {"com/*/": "block", "com/a|b/": "block", "com/a/": "allow", "com/b/": "allow"})
    assert {(r.path.split("/")[1], r.template) for r in rows} == {("*", "/*/*"), ("a|b", "/*/*"), ("a", "/a|b/*"), ("b", "/a|b/*")}


def test_no_pages(spark):
    assert judged(spark, []) == []
