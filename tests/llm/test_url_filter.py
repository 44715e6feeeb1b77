"""Parsing, rules and templates on hand-made urls."""

from pyspark.sql import functions as F

from jamlens.llm.url_filter import filter_urls


def judge(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    return {r["page_id"]: r for r in filter_urls(pages, **options).collect()}


def test_rules_and_parsing(spark):
    cases = [
        (None, "", "", None, "allow"), ("no scheme/de/", "", "", None, "allow"), ("", "", "", None, "allow"),
        ("http://A.Example.COM/de/x?q=/fr/", "a.example.com", "/de/x", "example.com/de/", "block"),
        ("http://example.com?u=http://b.net/", "example.com", "", None, "allow"),
        ("https://example.net/en/1#/de/", "example.net", "/en/1", "example.net/en/", "allow"),
        ("https://m.example.net/fr/1", "m.example.net", "/fr/1", "net/", "block"), ("https://net", "net", "", None, "allow"),
        ("ftp://notnet/", "notnet", "/", None, "allow"), ("x://example.org/fr/\ny", "example.org", "/fr/\ny", "org/fr/", "allow"),
        ("https://ÄB.net/", "Äb.net", "/", "net/", "block")]
    got = judge(spark, [c[0] for c in cases])
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(len(cases))] == [c[1:] for c in cases]


def test_templates_carry_labels_to_unlabelled_pages(spark):
    """Made-up site: one section is mostly unwanted, two are fine; every third page has no label."""
    urls = [f"http://site.test/{section}/{n}" for section in ("ads", "news", "help") for n in range(60)]
    label = F.when(F.col("page_id") % 3 != 0, F.col("url").contains("/ads/"))
    got = judge(spark, urls, unwanted=label)
    assert {(r["template"], r["verdict"]) for r in got.values()} == {("/~2/*", "block"), ("/~0/*", "allow")}


def test_small_sections_of_a_large_host(spark):
    """Made-up site: two sections with under 1 % of the pages each, one of them blocked by a rule."""
    urls = [f"http://site.test/{section}/{n}" for section, pages in (("en", 3000), ("de", 27), ("es", 24)) for n in range(pages)]
    got = judge(spark, urls, rules=(("site.test", "/de/", "block"),))
    assert {r["path"][:4] for r in got.values() if r["verdict"] == "block"} == {"/de/"}


def test_deep_sections(spark):
    """Made-up site whose unwanted section lies five segments deep; every third page has no label."""
    urls = [f"http://site.test/a/b/c/d/{section}/{n}" for section in ("ads", "news") for n in range(60)]
    got = judge(spark, urls, unwanted=F.when(F.col("page_id") % 3 != 0, F.col("url").contains("/ads/")))
    assert all((r["verdict"] == "block") == ("/ads/" in r["path"]) for r in got.values())


def test_empty_table(spark):
    assert judge(spark, []) == {}
