"""Host and path rules, and decisions that follow redirects, on made-up pages."""

import pytest

from buyline.llm.urls import judge_pages

RULES = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/es/", "block"), ("twice.io", "/", "block"), ("twice.io", "/", "allow"), (None, "/", "block"), ("", "/", "block")]


@pytest.fixture
def judge(spark):
    def run(pages, redirects=None):
        table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string").repartition(3)
        known = redirects and spark.createDataFrame(redirects, "from_url string, to_url string")
        rows = judge_pages(table, spark.createDataFrame(RULES, "host string, path string, verdict string"), known).collect()
        return {r.page_id: r for r in rows}

    return run


def test_longest_rule_of_host_and_path(judge):
    cases = {
        "http://x.com/": ("x.com", "/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "HTTPS://M.BAD.com/en/a?b=/es/": ("m.bad.com", "/en/a", "bad.com/en/", "block"),
        "https://a.www.bad.com/en/": ("a.www.bad.com", "/en/", "www.bad.com/en/", "allow"),
        "https://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://net/es/#t": ("net", "/es/", "net/es/", "block"),
        "https://x.net/ES/": ("x.net", "/ES/", None, "allow"),
        "q://a.net?u=p://b.net/es/": ("a.net", "", None, "allow"),
        "twice.io/": ("", "", None, "allow"),
        "//twice.io/": ("", "", None, "allow"),
        "s://twice.io/": ("twice.io", "/", "twice.io/", "allow"),
        "s://ÀB.net:80/es/\n": ("Àb.net:80", "/es/\n", None, "allow"),
        "": ("", "", None, "allow"),
        "s://" + "a." * 30_000 + "net/es/": ("a." * 30_000 + "net", "/es/", "net/es/", "block"),
    }
    got = judge([*((u, None) for u in cases), (None, None)])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [*cases.values(), ("", "", None, "allow")]


def test_blocks_follow_links_but_allows_stand(judge):
    def canonical(to):
        return f"<html><head><LINK href='{to}' rel=canonical><link rel='canonical' href='http://later.org/'></head>"

    pages = [
        ("http://a.org/1#top", canonical("http://b.org/2")),
        ("http://b.org/2", '<meta http-equiv="refresh" content="0; URL=//C.org/x/3?k=1&amp;l=2">'),
        ("http://c.org/x/3?k=1&l=2", canonical("http://gone.net/es/")),  # blocked, though never fetched
        ("http://good.com/", canonical("http://gone.net/es/")),
        ("http://d.org/x/1", canonical("2")), ("http://d.org/x/2", canonical("/y")), ("http://d.org/y", canonical("?p")), ("http://d.org/y?p", "<link rel=canonical href="),
        ("http://e.org/", None), ("http://e.org", None),
    ]
    verdicts = [r.verdict for _, r in sorted(judge(pages).items())]
    assert verdicts == ["allow"] * 10  # an explicit allow in the group shields the others
    pages[3] = ("http://good.com/", None)
    got = judge(pages, [("http://d.org/y?p", "http://m.bad.com/en/"), ("http://e.org/#a", "http://z.net/es/q"), (None, "http://z.net/es/q"), ("http://e.org/", "")])
    assert [r.verdict for _, r in sorted(got.items())] == ["block"] * 3 + ["allow"] + ["block"] * 6


def test_many_pages_of_one_target(judge):
    hub = '<link rel="canonical" href="http://hub.net/es/">'
    got = judge([(f"http://p{i}.org/", hub) for i in range(3000)] + [("http://p1.org/", None)] * 50 + [("http://free.org/", None)])
    assert sum(r.verdict == "block" for r in got.values()) == 3050
    assert judge([]) == {}
