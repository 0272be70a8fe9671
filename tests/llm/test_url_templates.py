from mrrlens.llm.url_templates import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
PAGES = "page_id long, url string, host string"


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], PAGES)
    found = judge_urls(rows, RULES, **options).collect()
    assert len(found) == len(urls)
    return [tuple(r)[1:] for r in sorted(found, key=lambda r: r.page_id)]


def test_rules_and_parts(spark):
    got = judged(spark, [
        "https://Blog.Example.com/en/1?x=/#y", "http://www.example.com/en/", "https://example.com/EN/1",
        "http://notexample.com/en/a", "http://a.net/es/://b", "http://a.net?/es/", None, "no url", "", "x://",
        "http://com/é"])
    assert [(h, p, r, v) for h, p, r, _, v in got] == [
        ("blog.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("example.com", "/EN/1", "com/", "allow"),
        ("notexample.com", "/en/a", "com/", "allow"), ("a.net", "/es/://b", "net/es/", "block"),
        ("a.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("com", "/é", "com/", "allow")]


def test_templates_take_their_labels(spark):
    """Pages of a template with only bad labels are blocked, other templates are not."""
    urls = [f"http://x.net/{'es' if i % 3 else 'ES'}/item{i}/list" for i in range(60)]
    urls += [f"http://x.net/de/{i}" for i in range(30)]
    got = judged(spark, urls, min_share=0.4)
    assert {t for _, _, _, t, _ in got} == {"/es/*/list", "/*/*/list", "/*/*"}
    assert {v for _, _, r, t, v in got if t.startswith("/es")} == {"block"}
    assert {v for _, _, r, t, v in got if r is None} == {"allow"}


def test_small_hosts_are_judged_like_large_ones(spark):
    """Blocked languages do not take others along because these have few pages."""
    for n in (1, 20):
        urls = [f"http://x.net/{lang}/{lang}{i}" for lang, k in (("es", 4 * n), ("de", 2 * n)) for i in range(k)]
        got = judged(spark, urls)
        assert {v for h, p, *_, v in got if p.startswith("/de/")} == {"allow"}
        assert {v for h, p, *_, v in got if not p.startswith("/de/")} == {"block"}
        assert {t for *_, t, _ in got} == {"/es/*", "/de/*"}


def test_no_rows(spark):
    assert judged(spark, []) == []
