import pytest

from shoplytics.llm import url_filter

URLS = {
    "http://A.example.COM/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/x?y=/z#f": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
    "https://my.www.example.com/en/": ("my.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://shop.net/es/1": ("shop.net", "/es/1", "net/es/", "block"),
    "http://shop.net/ES/1": ("shop.net", "/ES/1", None, None),
    "http://example.com": ("example.com", "", None, None),
    "http://example.com?q=/en/": ("example.com", "", None, None),
    "x://y://z.com/": ("y:", "//z.com/", None, None),
    "http://ÀB.org/": ("Àb.org", "/", None, None),
    "no-scheme.com/": ("", "", None, None),
    "http://": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS label")


def test_hosts_paths_and_rules(spark):
    found = sorted(url_filter.judge(pages(spark, [*URLS, *URLS])).collect())
    assert len(found) == 2 * len(URLS)
    for row, (host, path, rule, verdict) in zip(found, [*URLS.values()] * 2):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or row.verdict) and row.verdict in ("allow", "block")


def test_trees_learn_from_ruled_urls(spark):
    rules = {"good.com/": "allow", "bad.com/": "block"}
    labelled = [f"http://good.com/a{i % 7}/page" for i in range(150)]
    labelled += [f"http://bad.com/{i * 7919}?id={i}&ref={i}&sid={i * 31}" for i in range(150)]
    new = ["http://new.com/about/page", "http://new.com/77129?id=4&ref=9&sid=8812"]
    rows = url_filter.judge(pages(spark, [*labelled, *new]), rules).where("rule IS NULL").orderBy("page_id").collect()
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_suffixes_without_labels_are_judged_by_the_rest_of_the_url(spark):
    rules = {"com/": "allow", "net/es/": "block"}
    labelled = [f"http://a{i}.com/en/{i}" for i in range(200)] + [f"http://a{i}.net/es/{i}" for i in range(60)]
    copies = ["http://a1.net/es/1"] * 2_000
    new = [f"http://a{i}.org/en/{i}" for i in range(40)]
    found = url_filter.judge(pages(spark, [*labelled, *copies, *new]), rules).where("host LIKE '%.org'").collect()
    assert len(found) == 40 and {row.verdict for row in found} == {"allow"}


@pytest.mark.parametrize("urls,verdict", [(["http://a.org/"], "allow"), (["http://a.org/", "http://a.net/es/"], "block")])
def test_labels_of_one_kind_or_none(spark, urls, verdict):
    assert url_filter.judge(pages(spark, urls)).where("page_id = 0").first().verdict == verdict


def test_empty_table(spark):
    assert url_filter.judge(pages(spark, ["a"]).limit(0)).count() == 0
