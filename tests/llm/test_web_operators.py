"""URL filter, HTML extraction and revisit resolution on made-up pages and captures."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

from pyspark.sql import functions as F

from grainmart.llm import html_text, queries, revisits, url_filter
from grainmart.llm.url_filter import Rule
from grainmart.llm.url_terms import VOCABULARY

RULES = [Rule("org", "/", "allow"), Rule("news.org", "/ads/", "block"), Rule("shop.com", "/de", "block")]


def test_hosts_rules_and_terms(spark):
    cases = [
        # url, host, path, rule, terms
        ("https://WWW.News.org/ads/1?x=/y", "www.news.org", "/ads/1", "news.org/ads/", ["ads"]),
        ("http://news.org/ADS/1", "news.org", "/ADS/1", "org/", ["ads"]),
        ("http://fakenews.org/ads/", "fakenews.org", "/ads/", "org/", ["ads"]),
        ("ftp://shop.com/design#top", "shop.com", "/design", "shop.com/de", []),
        ("http://shop.com?de", "shop.com", "", None, []),
        ("//news.org/ads/", "", "", None, ["ads"]),
        ("http://a.net/http://news.org/ads/", "a.net", "/http://news.org/ads/", None, ["ads"]),
        ("http://free-bets.net/winter/casinos", "free-bets.net", "/winter/casinos", None, ["bets", "casinos"]),
        ("http://CASINO.net/", "casino.net", "/", None, ["casino"]),
        ("", "", "", None, []), (None, "", "", None, []),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    host, path = url_filter.host_and_path(F.col("url"))
    rule = url_filter.longest_rule(host, path, RULES)
    found = url_filter.terms(F.col("url"))
    rows = df.select("url", host.alias("h"), path.alias("p"), rule.alias("r"), found.alias("t")).collect()
    assert [(r.url, r.h, r.p, r.r and r.r.rule, r.t) for r in rows] == cases
    heavy = df.where(url_filter.weight(found) >= 1).collect()
    assert {r.url for r in heavy} == {"http://free-bets.net/winter/casinos", "http://CASINO.net/"}
    assert df.where("false").select(found, rule).count() == 0
    assert df.select(url_filter.terms(F.col("url"), {}).alias("t")).where("size(t) > 0").count() == 0


def test_unwanted_urls_in_all_languages(spark):
    # Made-up addresses.
    unwanted = ["http://sexkontakte-heute.de/", "http://a.fr/femmes-nues/1", "http://a.es/chicas_desnudas", "http://nude-adult.com/",
                "http://sportwetten.a.de/", "http://machines-a-sous.fr/", "http://a.es/apuestas/hoy", "http://slot-jackpot.com/",
                "http://potenzmittel.a.de/", "http://a.fr/acheter-cannabis", "http://a.es/comprar-marihuana", "http://canadianpharmacy.com/",
                "http://a.de/kredit-ohne-schufa", "http://a.fr/argent-facile", "http://dinerofacil.es/", "http://a.com/buy_followers", "http://casinos.com/",
                "http://a.de/raubkopien", "http://a.fr/film-streaming-gratuit", "http://a.es/peliculas-gratis", "http://a.com/keygen.exe"]
    harmless = ["http://adult-education.org/", "http://essex.ac.uk/sex-ratio", "http://wetter.de/", "http://a.fr/paris/sport", "http://stadt.de/apotheke",
                "http://a.es/farmacia", "http://a.org/torrent/linux.iso", "http://free-software.org/", "http://a.com/analysis/cocktails",
                "http://a.com/track/free-bird", "http://a.com/free/adult-education", "http://a.com/slot/slots-overview", "http://a.com/blog/spam-filter",
                "http://a.com/ford/escort", "http://a.com/poker/pirate-story"]
    df = spark.createDataFrame([(u,) for u in unwanted + harmless], "url string")
    assert [r.url for r in df.where(url_filter.weight(url_filter.terms(F.col("url"))) >= 1).collect()] == unwanted


def test_url_weights_by_brute_force(spark):
    """Random URLs, made up from terms and other words, against a search of every spelling with a regular expression."""
    rng = random.Random(9)
    some = rng.sample(sorted(VOCABULARY), 60) + ["slot", "slots", "bet", "ads", "track"]
    parts = some + ["winter", "a1", "é", "übung", "essex"]
    urls = ["http://" + "".join(rng.choice(parts) + rng.choice(["-", "/", ".", "_", "", "?"]) for _ in range(rng.randint(1, 6))) for _ in range(400)]

    def expected(url):
        found = {term for spelling, term in VOCABULARY.items() if re.search(rf"(?<![^\W_]){re.escape(spelling)}(?![^\W_])", url.lower())}
        return max((sum(t.weight for t in found if t.subject == subject) for subject in {t.subject for t in found}), default=0)

    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.w for r in df.select("url", url_filter.weight(url_filter.terms(F.col("url"))).alias("w")).collect()}
    assert got == {u: expected(u) for u in urls} and len(set(got.values())) > 3


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x = "<p>no</p>"</script></head><body class="home">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href='/b>c'>More</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><article class="no-sidebar"><h1>A &amp; B</h1><p>First   <b>bo</b>ld
line<br>goes&nbsp;on.<p>Caf&eacute; &#8364;5 &lt;now&gt;<div class="ad">Buy!<div>now</div></div><ul><li>One point</li></ul>
<form>Name <input name=x></form><p>Last words here.</p></article><div id="comments"><p>Nice text!</p></div><aside>See also</aside>
<!-- <p>old</p> --><footer>&copy; Me</footer></body></html>"""
TEXT = "A & B\n\nFirst bold line goes on.\n\nCafé €5 <now>\n\nOne point\n\nLast words here."


def test_main_text(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "plain words only"), (5, "<nav>Menu</nav>"), (6, PAGE[:PAGE.index("Last")]), (7, "<p>a<" + "p" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    costs = html_text.learn_costs(pages)
    assert costs["body"] > 5 > costs["p"] and costs["article"] == 0
    got = {r.page_id: r.text for r in pages.select("page_id", html_text.extract(F.col("html"), costs).alias("text")).collect()}
    assert got[1] == TEXT
    assert (got[2], got[3], got[4], got[5]) == ("", "", "plain words only", "")
    assert got[6] == TEXT.removesuffix("\n\nLast words here.")
    assert got[7].startswith("a")
    assert html_text.main_text("<p class=notice>Old browser<p>One two<p>three <b>four", costs) == "One two\n\nthree four"
    assert html_text.main_text("<p>One two three four</p><div class=share><p>five six", costs).startswith("One two three four")
    unlabelled = html_text.learn_costs(pages.where("page_id = 4"))
    assert "First bold" in pages.where("page_id = 1").select(html_text.extract(F.col("html"), unlabelled)).first()[0]
    assert pages.where("false").select(html_text.extract(F.col("html"), costs)).count() == 0


def test_main_text_keeps_short_entries():
    costs = {"article": 0.0, "p": 0.1, "body": 10.0, "a": 10.0}  # as learned from pages whose articles have only paragraphs
    words = ["Milk", "Eggs", "Flour", "Salt"]
    items = "<ul>" + "".join(f"<li>{w}</li>" for w in words) + "</ul>"
    table = "<table>" + "".join(f"<tr><td>{i}</td><td>{i * i}</td></tr>" for i in range(200)) + "</table>"
    cells = [str(x) for i in range(200) for x in (i, i * i)]
    before, after = "What to buy for the cake this week", "Mix all of it and bake for an hour"
    for start, end in (("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div><div>", "</div></div>"), ("", ""), ("<article><div>", "")):
        page = f"<html><body><nav>Home</nav>{start}{{}}{end}<footer>Imprint</footer></body></html>"
        for content, blocks in ((f"<p>{before}</p>{items}", [before, *words]), (f"{items}<p>{after}</p>", [*words, after]),
                                (f"<div>{before}</div>{table}<div>{after}</div>", [before, *cells, after]), (items, words)):
            assert html_text.main_text(page.format(content), costs).split("\n\n") == blocks, (start, content[:40])
    rest = "<div><a>Other</a> <a>pages</a></div>"
    assert html_text.main_text(f"<body>{rest}<div><p>{before}</p>{items}</div>{rest}</body>", costs).split("\n\n") == [before, *words]


def test_broken_markup_takes_linear_time():
    for page in ("<a " * 350_000, "a <b '" + "a <b " * 200_000, "</" * 500_000, "<a '\"" * 200_000, "<!" * 500_000, "<p \"'>" * 150_000):
        start = time.perf_counter()
        list(html_text.tokens(page))
        assert time.perf_counter() - start < 5, page[:10]  # a search that starts again from each place would take hours
    assert list(html_text.tokens("a <b 'x' <i>c</i> <p title='>'>d")) == [
        ("", "a ", ""), ("b", "", " 'x' <i"), ("", "c", ""), ("i", "/", ""), ("", " ", ""), ("p", "", " title='>'"), ("", "d", "")]


def test_sections_whose_names_begin_like_asides_stay():
    keep = ["notice-period", "related-work", "header-files", "menu-of-the-day", "no-sidebar", "share-price"]
    drop = ["notice", "cookie-notice", "ad_slot", "site-header", "related links", "main-menu", "Social-Share-Buttons"]
    for name, stays in [*((n, True) for n in keep), *((n, False) for n in drop)]:
        for attribute in (f'class="{name}"', f"id='{name}'"):
            page = f"<article><p>One two three four five</p><div {attribute}><p>six seven</p></div><p>eight nine ten eleven</p></article>"
            assert ("six seven" in html_text.main_text(page, {"article": 0.0, "p": 0.1, "div": 0.1})) == stays, attribute


def test_odd_headers_and_ports(spark):
    rows = [("http://x.org:80/", "http://x.org/"), ("https://x.org:80/", "https://x.org:80/"), ("https://X.org:443?q", "https://x.org/?q"),
            ("http://x.org:443/", "http://x.org:443/"), ("ftp://x.org:/a", "ftp://x.org/a"), ("http://x.org:8080", "http://x.org:8080/")]
    got = spark.createDataFrame(rows, "url string, expected string").select(revisits.canonical_url(F.col("url")), "expected").collect()
    assert all(a == b for a, b in got)
    # A map from Spark can't hold one name twice, but it can hold names that differ only in case.
    headers = [({"Set-Cookie": "a", "set-cookie": "b", "ETag": "e"}, {"set-cookie": "a, b", "etag": "e"}), (None, {}), ({"A": None}, {"a": None})]
    got = spark.createDataFrame([(h,) for h, _ in headers], "h map<string,string>").select(revisits.lower_names(F.col("h"))).collect()
    assert [r[0] for r in got] == [e for _, e in headers]


def test_revisits(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    a, b = {"ETag": '"a"', "Content-Type": "text/html", "X-Id": "1"}, {"etag": '"b"', "Last-Modified": "monday"}
    rows = [
        # id, url, time, status, headers, body
        (1, "http://x.org/p", at(1, 1), 200, a, "first"),
        (2, "HTTP://X.org:80/p#frag", at(1, 2), 304, {"ETAG": '"a"', "Date": "later", "X-Id": "2"}, None),
        (3, "http://x.org/p", at(1, 3), 200, b, "second"),
        (4, "http://x.org/p", at(5), 304, {"ETag": '"b"'}, None),
        (5, "http://x.org/p", at(6), 304, {"ETag": '"a"'}, None),
        (6, "http://x.org/p", at(6), 304, {"ETag": '"b"', "Last-Modified": "tuesday"}, None),
        (7, "http://x.org/p", at(6), 304, None, None),
        (8, "http://x.org/p", at(1, 1), 304, {"ETag": '"a"'}, None),   # not earlier than the response
        (9, "http://x.org/q", at(9), 304, {"ETag": '"a"'}, None),
        (10, None, at(9), 304, None, None), (11, "http://x.org/p", None, 304, None, None), (12, "http://x.org/p", at(7), 404, None, None),
        (13, "http://x.org/p", at(8), None, None, "?"),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures.withColumn("note", F.lit("n"))).collect()}
    assert {i: (r.resolution, r.resolved_from, r.body) for i, r in got.items()} == {
        1: ("full", None, "first"), 2: ("resolved", 1, "first"), 3: ("full", None, "second"), 4: ("resolved", 3, "second"),
        5: ("other validators", None, None), 6: ("other validators", None, None), 7: ("other validators", None, None),
        8: ("no earlier response", None, None), 9: ("no earlier response", None, None), 10: ("not resolvable", None, None),
        11: ("not resolvable", None, None), 12: ("not resolvable", None, None), 13: ("not resolvable", None, "?")}
    assert got[2].headers == {"etag": '"a"', "content-type": "text/html", "x-id": "1", "date": "later"}
    assert got[1].note == "n"
    assert revisits.resolve_revisits(captures.where("false")).count() == 0


def test_page_queries_return_every_page(spark, sf001):
    pages = queries.table(spark, sf001, "pages").count()
    assert queries.judged_urls(spark, sf001).count() == queries.page_texts(spark, sf001).count() == pages
