from lakeshore.llm.url_filter import filter_urls

URLS = [
    ("https://Blog.Example.NET/en/1?x=/fr/", "blog.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://a.example.net/fr/2#top", "a.example.net", "/fr/2", "net/", "block"),
    ("http://notexample.com/de/9", "notexample.com", "/de/9", None, "allow"),
    ("http://x.example.com/de/9", "x.example.com", "/de/9", "example.com/de/", "block"),
    ("ftp://w.org/fr/", "w.org", "/fr/", "org/fr/", "allow"),
    ("http://É.ORG?q=://a/b", "É.org", "", None, "allow"),
    ("http://u@h:80//a//b#c?d", "u@h:80", "//a//b", None, "allow"),
    ("no scheme/fr/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("x://", "", "", None, "allow"), ("http://line\nbreak.org/fr/a\nb", "line\nbreak.org", "/fr/a\nb", "org/fr/", "allow"),
]


def test_hosts_paths_and_rules(spark):
    rows = [(i, u[0], "h", "r") for i, u in enumerate(URLS)] + [(0, URLS[0][0], "h", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = filter_urls(pages).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(i, *u[1:]) for i, u in enumerate(URLS)] + [(0, *URLS[0][1:])], key=str)


def test_templates_are_blocked_by_their_labelled_pages(spark):
    rows = [(f"http://h.org/{section}/{'junk' if i < 30 else 'else'}-{i}/page",) for section in ("ads", "news") for i in range(60)]
    rows += [(f"http://h.org/tag/{word}",) for word in ("".join(chr(97 + int(d)) for d in str(i)) for i in range(1000, 1200))]
    pages = spark.createDataFrame(rows, "url string").selectExpr("row_number() over (order by url) as page_id", "url")
    rules = {f"h.org/ads/junk-{i}/": "block" for i in range(30)} | {f"h.org/news/junk-{i}/": "allow" for i in range(30)}
    got = {(r["path"].split("/")[1], r["rule"] is None, r["verdict"], r["template"]) for r in filter_urls(pages, rules).collect()}
    assert got == {("ads", False, "block", "/ads/*/page"), ("ads", True, "block", "/ads/*/page"),
                   ("news", False, "allow", "/news/*/page"), ("news", True, "allow", "/news/*/page"), ("tag", True, "allow", "/tag/*")}


def test_templates_without_labels_learn_from_other_hosts(spark):
    rows = [(f"http://{host}{i}.org/{section}/{n}",) for host in "ab" for i in range(6) for section in ("ads", "news") for n in range(5)]
    rules = {f"a{i}.org/{section}/": verdict for i in range(6) for section, verdict in (("ads", "block"), ("news", "allow"))}
    pages = spark.createDataFrame(rows, "url string").selectExpr("1L as page_id", "url")
    got = {(r["host"][0], r["path"].split("/")[1], r["verdict"]) for r in filter_urls(pages, rules).collect()}
    assert got == {(host, *x) for host in "ab" for x in (("ads", "block"), ("news", "allow"))}


def test_a_small_blocked_section_does_not_block_its_neighbours(spark):
    names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(100, 500)]
    rows = [(f"http://h.com/{name}/x",) for name in names] + [("http://h.com/de/x",)] * 7
    pages = spark.createDataFrame(rows, "url string").selectExpr("1L as page_id", "url")
    got = {(r["path"] == "/de/x", r["verdict"], r["template"]) for r in filter_urls(pages, {"h.com/de/": "block"}).collect()}
    assert got == {(True, "block", "/de/x"), (False, "allow", "/*/x")}


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
