"""URL rules against trying every rule on every URL, on URLs made up for the tests."""

import random
import re

from cinemetric.llm import url_filter
from cinemetric.llm.url_filter import judge_urls, site_rule, word_rule


def test_index_loses_no_rule(spark):
    rng = random.Random(9)
    hosts = ["пример", "example.org", "a.example.org", "EXAMPLE.org", "école.fr", "spam-site.com", "notorg", "x.net", ""]
    paths = ["", "/", "/es/", "/ES/a", "/esx", "/Été/1", "/~/", "/a b", "/en/12?q", "/en/123", "/#top"]
    urls = ["http://" + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "x", "/é"]) for _ in range(400)] + [None, "", "no scheme"]
    rules = (*url_filter.SITES, site_rule("пример/", "block"), site_rule("école.fr/Été/", "block"), site_rule("x.net/~/", "block"),
             site_rule("/~", "block"), site_rule("example.org/en/12", "allow"), word_rule("spam"))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, token string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    for r in found:
        fitting = [rule for rule in rules if re.search(rule.pattern, r.host + r.path)]
        best = max(fitting, key=lambda rule: (rule.rank, rule.name), default=None)
        assert (r.matched, r.verdict) == ((best.name, best.verdict) if best else (None, "allow")), r.url
    assert {"пример/", "example.org/en/12", "école.fr/Été/", "/~"} <= {r.matched for r in found}
    assert judge_urls(pages.where("false"), rules).isEmpty()
