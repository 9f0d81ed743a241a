"""Main text of made-up and landed pages."""

import html
import re

import pytest

from postlytics.llm.main_text import blocks, extract_main_text


@pytest.mark.parametrize("page, lines", [
    ("", []), ("plain &amp; simple", ["plain & simple"]), ("<p>a<p>b <b>c</b>\n d<br>e", ["a", "b c d e"]),
    ("<nav><p>x</nav><article><h1>T</h1>one<div class='ad'>y</div>two<!-- <p>no --></article><footer>z</footer>", ["T", "one", "two"]),
    ("<p title='a>b'>shown</p><script>var t='</p>';</script><style>p{}</style>&copy; &#233;&nbsp;x", ["shown", "© é x"]),
    ("<ul><li>1<li>2</ul><div id=comments><p>no</div><div class='adventure'>yes</div>", ["1", "2", "yes"]),
    ("<article><p>cut &am", ["cut &am"]), ("a < b <", ["a < b <"]), ("<section class='post-comments'><div>no</div></section><p>end", ["end"]),
    ("<span class='share'>no</span><p>yes <em>very</em>", ["yes very"]),
    ("<body class='single has-sidebar'><article class='post comments-open'>a<p class='share-price'>b<p id='social-history'>c", ["a", "b", "c"]),
    ("<body class='sidebar'><main id='share'>a</main><div class='site-header'>x</div><div class='ad-slot-2'>y</div>", ["a"]),
    ("a <svg/> b <svg width='1'/>c<svg><text>no</text></svg> d", ["a b c d"]),
    ("<p it's>one<p>it's two<p>three", ["one", "it's two", "three"]),
    ("<p>see <a title=\"x>this</a> <a href=\"y\">page</a>", ["see this page"]),
    ("<header>no</header><article><header class='entry-header'><h1>T</h1></header>so <math><mi>x</mi></math> is</article>", ["T", "so x is"])])
def test_blocks(page, lines):
    assert [line for _, line, _ in blocks(page)] == lines


def test_the_frame_of_a_site_is_cut(spark):
    """Made-up site without telling elements: only what repeats over its pages gives the frame away."""
    pages = [(i, f"http://a.example/{i}", f"<div class=top>Welcome to us</div><div class=text>story {i}</div>") for i in range(12)]
    pages += [(50, "http://b.example/", "<div class=top>Welcome to us</div>"), (51, None, None), (52, "", "")]
    pages += [(60 + i, f"http://c.example/{i}", "<article><p>copied") for i in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"story {i}" for i in range(12)}, 50: "Welcome to us", 51: "", 52: "", **{60 + i: "copied" for i in range(12)}}


def test_copies_are_no_frame(spark):
    """Made-up sites of which most or all pages are copies of one."""
    copy = "<div class=top>Welcome</div><div class=text>copied story</div>"
    pages = [(i, f"http://a.example/{i}", copy) for i in range(6)] + [(10 + i, f"http://b.example/{i}", copy) for i in range(40)]
    pages += [(60 + i, f"http://b.example/new/{i}", f"<div class=top>Welcome</div><div class=text>story {i}</div>") for i in range(8)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "Welcome\ncopied story" for i in range(6)}, **{10 + i: "copied story" for i in range(40)}, **{60 + i: f"story {i}" for i in range(8)}}


def test_an_article_element_does_not_decide_alone(spark):
    """Made-up site with its stories beside a teaser card, and a line that all cards repeat."""
    pages = [(i, f"http://a.example/{i}", f"<div class=top>Welcome</div><div class=text>story {i}</div><article><h2>next {i}</h2><p>Read on</article>")
             for i in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}\nnext {i}" for i in range(12)}


def test_landed_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)</article>", row.html or "", re.S)
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split(r"</?(?:p|h1)>", article[1])] if article else []
        assert got[row.page_id] == "\n".join(filter(None, lines))
