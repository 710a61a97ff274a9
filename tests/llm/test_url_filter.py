"""URL verdicts: rules against a plain version, templates of made-up sites."""

import re

from labelflow.llm.url_filter import RULES, judge_urls

#: Made-up addresses with odd forms.
ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/de/x", "https://example.net/en/",
       "https://example.net/en", "https://a.b.example.net?x=/en/", "ftp://badexample.net/en/1",
       "http://x.org/fr/1#/de/", "http://x.org/FR/1", "a://b://net/", "http://net", "http://net/",
       "http://é.org//fr/", "http://h.com/" + "a/" * 3000, "http://a.net/x\ny/z"]


def plain_rule(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [rule for _, rule in RULES
               if ("." + host).endswith("." + rule.split("/", 1)[0])
               and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, max(fitting, key=len, default=None)


def test_rules_equal_plain_version(spark):
    rows = list(enumerate(ODD)) + [(None, ODD[4])]
    found = judge_urls(spark, spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(found) == len(rows)
    verdicts = {rule: verdict for verdict, rule in RULES}
    for r in found:
        assert (r.host, r.path, r.rule) == plain_rule(ODD[4 if r.page_id is None else r.page_id])
        assert r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_templates_carry_verdicts_to_other_pages(spark):
    rules = [("block", "a.com/ads/1"), ("allow", "a.com/news/1"), ("allow", "b.com/")]
    urls = [f"http://a.com/{part}/{n}" for part in ("ads", "news", "blog") for n in range(100, 200, 3)]
    urls += [f"http://b.com/blog/{n}" for n in range(20)] + ["http://c.com/ads/7"]
    urls += [f"http://a.com/ads/{n}" for n in range(200, 220)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r for r in judge_urls(spark, table, rules).collect()}
    assert found["http://a.com/ads/200"].template == "/ads/*"
    assert found["http://a.com/ads/200"].rule is None
    assert found["http://a.com/ads/200"].verdict == "block"
    assert found["http://a.com/news/100"].verdict == found["http://a.com/blog/100"].verdict == "allow"


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, rule string, host int")
    assert judge_urls(spark, none).count() == 0
