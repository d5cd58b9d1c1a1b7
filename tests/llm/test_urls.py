"""Verdicts on URLs by rules and by the model."""

from hexcast.llm.labelled_urls import LABELLED_URLS
from hexcast.llm.url_filter import UrlModel, judge_urls, split_url

RULES = {"net/": "block", "a.net/en/": "allow", "a.net/en/x": "block", "b.org/": "allow"}


def test_parts_and_rules(spark):
    rows = [("http://A.Net/en/1?q=/", "a.net", "/en/1", "a.net/en/", "allow"), ("https://www.a.net/en/x#y", "www.a.net", "/en/x", "a.net/en/x", "block"),
            ("ftp://anet/en/", "anet", "/en/", None, None), ("http://a.net", "a.net", "", None, None), ("//a.net/", "", "", None, None),
            ("http://c.net/EN", "c.net", "/EN", "net/", "block"), (None, "", "", None, None), ("", "", "", None, None),
            ("http://É.b.org/é", "É.b.org", "/é", "b.org/", "allow"), ("http://b.org?x://y/", "b.org", "", None, None),
            ("http://b.org/" + "long/" * 50_000, "b.org", "/" + "long/" * 50_000, "b.org/", "allow")]
    pages = spark.createDataFrame([(i, row[0], "x") for i, row in enumerate(rows * 2)], "page_id long, url string, host string")
    got = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule) for row in got] == [row[1:4] for row in rows * 2]
    assert all(row.verdict == want[4] if want[4] else row.verdict in ("allow", "block") for row, want in zip(got, rows * 2))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_the_model_judges_urls_that_it_has_not_seen():
    right = 0
    for fold in range(8):
        model = UrlModel(row for at, row in enumerate(LABELLED_URLS) if at % 8 != fold)
        right += sum((model.score(*split_url(url.encode())) >= 0.5) == blocked for url, blocked in LABELLED_URLS[fold::8])
    assert right > 0.7 * len(LABELLED_URLS)


def test_without_labelled_urls_all_score_alike():
    assert UrlModel([]).score(b"a.net", b"/") == 0.5
