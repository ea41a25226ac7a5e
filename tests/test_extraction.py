"""Spark extraction against the brute-force parser, plus hand-written pages."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rentlens.plans import pages as P
from rentlens.schema import PARSED_COLUMNS, RAW_POST_COLUMNS
from tests.compare import _norm
from tests.brute_force_html import classify_pages


def _expected(tables_dir):
    table = pq.read_table(os.path.join(tables_dir, "result_pages.parquet")).to_pylist()
    return classify_pages(table)


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _want(rows, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_raw_posts_match_parser(spark, test_data_root, which):
    d = os.path.join(test_data_root, which)
    want = _expected(d)
    got = _rows(P.extract_raw_posts(spark, d), RAW_POST_COLUMNS)
    assert got == _want(want, RAW_POST_COLUMNS)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parsed_and_quarantined_match_parser(spark, test_data_root, scratch, which):
    d = os.path.join(test_data_root, which)
    want = _expected(d)
    got = _rows(P.parse_result_pages(spark, d), PARSED_COLUMNS)
    assert got == _want([r for r in want if r["reason"] is None], PARSED_COLUMNS)
    q = P.quarantine_rejected_posts(spark, d, os.path.join(scratch, "q"))
    cols = RAW_POST_COLUMNS + ["reason"]
    assert _rows(q, cols) == _want([r for r in want if r["reason"] is not None], cols)


# Page markup below is made up for the test.
PAGE = """<html><body><ul>
<!-- <li class="result-row"><a>$1</a></li> -->
<script>var t = '<li class="result-row"><a href="x">$5</a></li>';</script>
<li class="result-row" data-pid="1">
 <a href="https://l.example/1" class="result-image"><span>$950</span></a>
 <time class="result-date" datetime="2020-04-08 13:05">Apr 8</time>
 <a href="https://l.example/1" class="result-title hdrlnk">2 bd &amp; roof deck</a>
 <span class="result-hood"> (Harlem (West) )</span>
</li>
<li data-pid='2' class='x result-row'>
 <a class='result-image' href='https://l.example/2'> $1,200 </a>
 <time datetime='2020-04-09 10:00' class='result-date'>Apr 9</time>
 <a class='result-title hdrlnk' href='https://l.example/2'>Studio</a>
 <span class='result-hood'> (Astoria)</span>
</li>
<li class="result-row">
 <a href="https://l.example/3"> $1150 </a>
 <time class="result-date" datetime="2020-04-10 09:30">x</time>
 <a href="https://l.example/3" class="result-title hdrlnk featured">Room</a>
 <span class="result-hood"> ()</span>
</li>
<li class="result-row">
 <a href="https://l.example/4">$-50</a>
 <time class="result-date" datetime="2020-04-10 09:30">x</time>
 <a href="https://l.example/4" class="result-title hdrlnk">Room</a>
 <span class="result-hood">&nbsp;(Bay)</span>
</li>
<li class="result-row">
 <a href="https://l.example/5">$1000</a>
 <time class="result-date" datetime="posted recently">x</time>
 <a href="https://l.example/5" class="result-title hdrlnk">Room</a>
 <span class="result-hood"> (Bay)</span>
</li>
<li class="result-row">
 <a href="https://l.example/6">$1000</a>
 <time class="result-date" datetime="2020-04-11 08:00">x</time>
 <a href="https://l.example/6" class="result-title hdrlnk">Room</a>
 <span class="result-hood"> (Bay) </span>
</li>
<li class="result-row"><a href="https://l.example/7">$990</a>
 <span class="result-hood"> (Bay)</span></li>
</ul></body></html>"""


def _page_df(spark, html, page_id=7):
    return spark.createDataFrame(
        [(page_id, "rooms", "eastport", dt.date(2020, 4, 9), html)],
        "page_id bigint, category string, region string, scrape_date date, html string",
    )


def test_hand_written_page(spark):
    from rentlens.operators import extract as X

    c = X.classified_posts(_page_df(spark, PAGE)).orderBy("pos").collect()
    assert [r["reason"] for r in c] == [
        None, "bad_price", "no_title", "below_floor", "bad_time", None, "last_row",
    ]
    first = c[0]
    assert first["post_price"] == 950
    assert first["neighborhood"] == "Harlem West "
    assert first["post_title_text"] == "2 bd & roof deck"
    assert first["post_datetime"] == dt.datetime(2020, 4, 8, 13, 5)
    assert first["id"] == "https://l.example/1_2020_04_09"
    assert c[1]["price_text"] == " $1,200 "
    assert c[2]["hood_text"] == " ()"
    assert c[3]["neighborhood"] == "Bay"
    assert c[5]["neighborhood"] == "Bay "


@pytest.mark.parametrize("n_posts,expected", [(0, 0), (1, 0), (3, 2)])
def test_last_post_is_never_read(spark, n_posts, expected):
    # Made-up posts for the test.
    post = (
        '<li class="result-row"><a href="u{i}">$1000</a>'
        '<time class="result-date" datetime="2020-04-08 10:00"></time>'
        '<a href="u{i}" class="result-title hdrlnk">t</a><span class="result-hood"> (A)</span></li>'
    )
    html = "<ul>" + "".join(post.format(i=i) for i in range(n_posts)) + "</ul>"
    assert P.parse_pages(_page_df(spark, html)).count() == expected


def test_repeated_delivery_counts_once(spark):
    pages = _page_df(spark, PAGE).unionByName(_page_df(spark, PAGE))
    assert P.parse_pages(pages).count() == 2
