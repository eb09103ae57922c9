from __future__ import annotations

import pytest

from retailhouse.llm.main_text import extract_pages, main_text

LONG = "This is a sentence of the article that is long enough to matter. " * 3
ARTICLE = f"<h1>A &amp; B</h1><p>{LONG}<p>Short.<p>two\n  <b>wo</b>rds<br>here</p><p>{LONG}</p>"
TEXT = "\n\n".join(["A & B", LONG.strip(), "Short.", "two words here", LONG.strip()])
AROUND = ("<html><head><title>T</title><style>p{}</style><script>var a='</p><p>no</p>';</script></head><body>"
          "<header><p>Site name and slogan</p></header><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
          "<div class='cookie-notice'><p>{long}</p></div>{main}<div id=comments><div><p>{long}</p></div><p>me too</p></div>"
          "<aside>{long}</aside><form><p>Name</p><input></form><footer>&copy; me</footer></body></html>")


@pytest.mark.parametrize("element", ["<article>{}</article>", "<main>{}</main>", "<div class='post'>{}</div>"])
def test_only_the_article_stays(element):
    page = AROUND.replace("{main}", element.format(ARTICLE)).replace("{long}", LONG)
    assert main_text(page) == TEXT


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("plain words", "plain words"), ("<p>a &lt; b", "a < b"), ("<p>1 < 2 and <b", "1 < 2 and <b"),
    ("<!-- <p>x</p> -->", ""), ("<script>endless", ""), ("<nav>menu</nav>", ""), ("<p></p><p> </p>", ""),
    ("<nav><a>never closed</a><article><p>text</p></article>", "text")])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<article><p class=share>Share<p>The next one</p><p>Last</p></article>", "The next one\n\nLast"),
    ("<article><div><span><div class=share>Share</span></div></div><p>The next one</p></article>", "The next one"),
    ("<article><ul><li class=share>Share<li>The next one</ul></article>", "The next one"),
    ("<article><section><p class=share>Share</section><p>The next one</p></article>", "The next one"),
    ("<article><h2 id='social-history'>A</h2><section id='related-work'><p>B</p></section></article>", "A\n\nB"),
    ("<div class='content with-sidebar'><p>Text</p></div>", "Text"), ("<div class=widget><p>All there is</p></div>", "All there is"),
    ("<article><figure><figcaption>A cat</figcaption></figure><p>x = <math><mi>y</mi></math></p></article>", "A cat\n\nx = y"),
    ("<article><p>Text</p></article><div id=comments><article class=comment-body><p>Me too</p></article></div>", "Text")])
def test_skipped_parts_end_where_they_should(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    # the article is all that surges, also when it lies in several sections with short lines between them
    (f"<div><section><p>{LONG}</section><section><ul><li>One<li>Two</ul></section><section><p>{LONG * 2}</section></div><div>Ad</div>",
     [LONG, "One", "Two", LONG * 2]),
    # inside an article, an id names a topic and links in a row are a menu
    (f"<article><p>{LONG}</p><div id=search><p>How search works in trees</p></div></article>", [LONG, "How search works in trees"]),
    (f"<main><div><p><a>Home</a></p><p><a>News</a></p><p><a>Sport</a></p></div><p>{LONG}</p><p>See <a>this</a></p></main>",
     [LONG, "See this"]),
    (f"<div class=ad>{LONG}</div><article><p>Short</p></article>", ["Short"])])
def test_text_is_chosen_by_its_distribution(page, text):
    assert main_text(page) == "\n\n".join(t.strip() for t in text)


def test_deep_nesting_takes_one_pass():
    assert main_text("<div class=widget>" * 20_000 + "<p>deep" + "</div>" * 20_000) == "deep"


def test_one_row_per_page(spark):
    rows = [(1, "u", "<p>x</p>", 5), (2, None, None, 5), (2, None, None, 5), (3, "v", "<p>" * 50_000 + "deep", 5)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, "x", 1), (2, "", 0), (2, "", 0), (3, "deep", 4)]
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
