"""Markup that saved pages may hold: long comments, quoted signs, nested elements."""

import random

import pytest

from rentlens.operators import extract as X
from rentlens.functions import decode_entities
from pyspark.sql import functions as F
from tests.brute_force_html import parse_posts

POST = (
    '<li class="result-row"><a href="/i.jpg">{price}</a><time class="result-date" datetime="2021-03-04 10:00"></time>'
    '<a href="/1.html" class="result-title hdrlnk">{title}</a><span class="result-hood">{hood}</span>{more}</li>'
)


def _post(price="$1000", title="t", hood=" (A)", more=""):
    return POST.format(price=price, title=title, hood=hood, more=more)


# Made-up pages; the expected values are (neighborhood, title, price) of each post.
CASES = {
    "long comment": ("<!--" + "x-" * 100_000 + "-->" + _post(), [(" (A)", "t", "$1000")]),
    "many tags": (_post(more="<b>x</b>" * 20_000), [(" (A)", "t", "$1000")]),
    "comment in script": ('<script>var s="<!--";</script>' + _post(), [(" (A)", "t", "$1000")]),
    "inner list": (_post(title="u").replace("<span", "<ul><li>new</li></ul><span"), [(" (A)", "u", "$1000")]),
    "list in a list": (
        _post(title="u").replace("<span", "<ul><li>a<ol><li>b</li><li>c</ol></li></ul><span") + _post(), [(" (A)", "u", "$1000"), (" (A)", "t", "$1000")]
    ),
    "list in a list in the result list": (
        "<ul>" + _post(title="u", more="<ul><li>a<ul><li>b</ul>c</ul>") + "<li>x</li>" + _post().replace("</li>", "") + _post(title="v") + "</ul><p>end",
        [(" (A)", "u", "$1000"), (" (A)", "t", "$1000"), (" (A)", "v", "$1000")],
    ),
    "spans nested twice": (_post(hood=" (<span>A<span>B</span></span> C)", more="<span>x</span>"), [(" (AB C)", "t", "$1000")]),
    "spans nested deep": (_post(hood=" (" + "<span>" * 9 + "A" + "</span>" * 9 + " C)"), [(" (A C)", "t", "$1000")]),
    "no semicolon": (_post(title="A &amp B &ampx; &#39; &#39 &notit; &#150; &nosuch"), [(" (A)", "A & B &x; ' ' ¬it; – &nosuch", "$1000")]),
    "other case": (_post().replace("result-row", "Result-Row"), []),
    "class inside a value": ('<li title=" class=result-row">x</li>', []),
    "inner span": (_post(hood=" (<span>A</span> B)"), [(" (A B)", "t", "$1000")]),
    "quoted sign": (_post().replace('<a href="/i.jpg">', '<a title="1 > 0" href="/i.jpg">'), [(" (A)", "t", "$1000")]),
    "bare signs": (_post(title="rent < 1000 > ok"), [(" (A)", "rent < 1000 > ok", "$1000")]),
    "references": (_post(title="caf&eacute; &mdash; &#38;lt; &#x00000000041;"), [(" (A)", "café — &lt; A", "$1000")]),
}


@pytest.mark.parametrize("case", CASES)
def test_markup(spark, case):
    page, want = CASES[case]
    pages = spark.createDataFrame([(1, "rooms", "r", None, page)], "page_id long, category string, region string, scrape_date date, html string")
    rows = X.post_fields(X.explode_posts(pages)).select("hood_text", "title_text", "price_text").collect()
    assert [tuple(r) for r in rows] == want


def test_references_in_links(spark):
    link = "/1?a=1&amp;copy=2&copy=3&lt=4&reg"
    row = spark.range(1).select(decode_entities(F.lit(link), in_attribute=True).alias("x")).first()
    assert row.x == "/1?a=1&copy=2&copy=3&lt=4®"


def test_nesting_agrees_with_the_parser(spark):
    """Well-formed posts with random nested lists and spans, against the brute-force parser."""
    rng = random.Random(4)

    def nest(depth):
        kinds = ["<span>{}</span>", "<b>{}</b>", "{}"] + ["<ul><li>{}</li><li>y</li></ul>", "<ol>{}</ol>"] * (depth > 0)
        inner = "".join(nest(depth - 1) for _ in range(rng.randint(0, 2))) if depth else "x"
        return rng.choice(kinds).format(inner)

    pages = []
    for i in range(60):
        posts = [_post(title=str(k), hood=f" ({nest(3).replace('li', 'i').replace('ul', 'u').replace('ol', 'u')})", more=nest(4)) for k in range(3)]
        pages.append((i, "rooms", "r", None, "<ul>" + "<li>other</li>".join(posts) + "</ul>"))
    df = spark.createDataFrame(pages, "page_id long, category string, region string, scrape_date date, html string")
    got = X.post_fields(X.explode_posts(df)).orderBy("page_id", "pos").select("hood_text", "title_text", "price_text").collect()
    want = [(p["hood_text"], p["title_text"], p["price_text"]) for page in pages for p in parse_posts(page[4])]
    assert [tuple(r) for r in got] == want


def test_unknown_references_stay(spark):
    row = spark.range(1).select(decode_entities(F.lit("a &nosuch; &#0; & b")).alias("x")).first()
    assert row.x == "a &nosuch; � & b"
