"""URL rules and lists against a plain version, and exactness of the cascade."""

from citeweave.llm.url_filter import build_cascade, filter_urls, page_verdicts

RULES = [("allow", "example.net/en/"), ("block", "net/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = [
    "http://a.Example.NET/en/1?x=/de/", "http://example.net/en", "http://example.net/en/", "http://x.example.net/fr/",
    "http://anet/en/", "http://net/", "https://b.example.com/de/x", "https://example.com/DE/x", "ftp://a.org/fr/#a",
    "http://a.org/", "http://a.org", "http://my-casino.example.org/en/", "http://casinos.example.org/", "no url", "", None,
    "x://y://z/", "http://" + "a." * 3000 + "net/" + "p" * 50_000, "http:///en/",
]


def _judge(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
        host, slash, path = rest[:end].partition("/")
        host, path = host.lower(), slash + path
    fits = [
        (len(rule), rule, action) for action, rule in RULES for h, _, p in [rule.partition("/")]
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p)
    ]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if "casino" in host.replace("-", ".").split(".") else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x")], "page_id long, url string, host string")
    found = page_verdicts(spark, pages).collect()
    assert len(found) == len(URLS) + 1
    for row in found:
        assert tuple(row)[1:] == _judge(URLS[row.page_id])
    assert page_verdicts(spark, pages.where("false")).count() == 0


def test_own_list_of_hosts(spark):
    pages = spark.createDataFrame([(1, "http://a.b/"), (2, "http://c.b/")], "page_id long, url string")
    rules = spark.createDataFrame([], "rule string, action string")
    hosts = spark.createDataFrame([("c.b",), (None,)], "key string")
    assert [r.verdict for r in filter_urls(pages, rules, hosts).orderBy("page_id").collect()] == ["allow", "block"]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
    listed = universe.where("xxhash64(key) % 40 = 0")
    cascade = build_cascade(listed, universe)
    assert len(cascade.levels) > 2
    inside = universe.where(cascade.has(universe["key"]))
    assert inside.count() == listed.count() and inside.exceptAll(listed).count() == 0
