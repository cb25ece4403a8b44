"""Operators on web pages and archive records, on small made-up rows."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tradeflow.llm.main_text import Page, fit_main_text_model, main_text
from tradeflow.llm.revisits import resolve_revisits
from tradeflow.llm.url_filter import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>My site</header><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div>{open}<h1>Big &amp; small</h1><p>First part  of the story,\n which is long "
        "enough.<div class='ad'>Buy now!</div><p>Second <b>bold</b> part of the text.<br>With a break.{close}<aside>Related: other "
        "things.</aside><form><input><button>Send</button></form><section id='comments'><p>I liked it very much, thanks!</p></section>"
        "<footer>2020</footer></body></html>")


def test_main_text(spark):
    pages = [(1, PAGE.format(open="<article>", close="</article>")), (2, PAGE.format(open="<div class='content'>", close="</div>")),
             (3, None), (4, ""), (5, "<"), (6, "<nav><a>x</a></nav>")]
    df = spark.createDataFrame(pages, "page_id int, html string")
    got = {r.page_id: r.text for r in df.select("page_id", main_text(spark, F.col("html"), fit_main_text_model(df)).alias("text")).collect()}
    story = "Big & small\n\nFirst part of the story, which is long enough.\n\nSecond bold part of the text. With a break."
    assert got == {1: story, 2: story, 3: "", 4: "", 5: got[5], 6: ""}


@pytest.mark.parametrize("left_out", ["</head>", "</head><body>"])
def test_head_without_end_tag(left_out):
    texts = lambda html: [text for _, _, text in Page(html).pieces]
    page = PAGE.format(open="<article>", close="</article>")
    assert texts(page.replace(left_out, "")) == texts(page) != []
    assert texts("<head><title>T</title>\n<noscript><img src=x>No</noscript>Plain text") == ["Plain text"]


def test_url_verdicts(spark):
    urls = ["https://A.example.NET/en/1?x", "http://example.net/de/1", "http://b.example.com/de/", "http://b.example.com/en/7",
            "http://notexample.net/en/", "http://x.org/fr/a", "http://net", "no url", None, "http://cheap-pills.example.com/en/1"]
    urls += [f"http://cheap-pills.example.com/en/{i}" for i in range(9)] + [f"http://b.example.com/en/{i}" for i in range(9)]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert len(got) == len(urls)
    assert [got[i] for i in range(10)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/1", "net/", "block"),
        ("b.example.com", "/de/", "example.com/de/", "block"), ("b.example.com", "/en/7", None, "allow"),
        ("notexample.net", "/en/", "net/", "block"), ("x.org", "/fr/a", "org/fr/", "allow"), ("net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("cheap-pills.example.com", "/en/1", None, "block")]
    assert judge_urls(df.where("false"), RULES).count() == 0


def test_revisits(spark):
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    full = lambda i, url, hour, tag, body, status=200: (i, "response", url, at(hour), status, {"ETag": tag, "X": "1", "date": "old"}, body, body)
    visit = lambda i, url, hour, headers, digest=None: (i, "revisit", url, hour and at(hour), 304, headers, digest, None)
    records = [full(1, "http://www.A.com/x/#top", 1, "a", "one"), full(2, "https://a.com/x", 3, "b", "two"), full(3, "https://a.com/x", 4, "c", "no", 404),
               visit(10, "http://a.com:80/x", 2, {"etag": 'W/a', "Date": "new", "x": "9"}), visit(11, "http://a.com/x", 5, {"etag": "b"}),
               visit(12, "http://a.com/x", 5, {"etag": "a"}), visit(13, "http://a.com/x", 1, {"etag": "a"}), visit(14, "http://b.com/", 5, {}),
               visit(15, "http://a.com/x", 5, None, "two"), visit(16, "http://a.com/x", 5, None), visit(17, None, 5, {}), visit(18, "http://a.com/x", None, {})]
    schema = ("record_id long, kind string, url string, captured_at timestamp, status int, headers map<string,string>, "
              "payload_digest string, body string")
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(records, schema)).collect()}
    assert {i: (r.outcome, r.base_id, r.body) for i, r in got.items()} == {
        10: ("resolved", 1, "one"), 11: ("resolved", 2, "two"), 12: ("changed", 2, None), 13: ("missing", None, None),
        14: ("missing", None, None), 15: ("resolved", 2, "two"), 16: ("unconfirmed", 2, None), 17: ("missing", None, None),
        18: ("missing", None, None)}
    assert got[10].headers == {"X": "1", "etag": "W/a", "Date": "new"}


def test_elements_that_close_themselves():
    texts = lambda html: "".join(text for _, _, text in Page(html).pieces)
    story = "<article><p>One <b>two</b></p><p>three</p></article>"
    for drawing in ("<svg/>", "<svg><path d='x'/><title/>not shown</svg>", "<math/>", "<svg viewBox='0'><g><use/></g></svg>"):
        assert texts(drawing + story) == texts(f"<p>{drawing}</p>{story}") == texts(story)
    # Elsewhere the slash means nothing, so the article stays inside the element.
    page = Page("<div/>" + story)
    assert [page.nodes[i].tag for i in (1, 2)] == ["div", "article"] and page.nodes[2].parent is page.nodes[1]


@pytest.mark.parametrize("html", ["<div>" * 100_000 + "x", "<b>" * 50_000 + "<p>x</p>y</i>" * 20_000, "<a>" * 50_000 + "text </p>" * 20_000])
def test_deeply_nested_pages_take_little_time(html):
    start = time.process_time()
    assert Page(html).pieces
    assert time.process_time() - start < 20
