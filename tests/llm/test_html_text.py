"""Main text of pages written for the test."""

import time

import pytest

from shoptally.llm.html_text import extract_text, main_text

LONG = "This is the first of the paragraphs that make up the article, and it is as long as they are in most of them."
PAGE = f"""<!DOCTYPE html><html><head><title>Title of it</title><style>p > a {{}}</style><script>var t = "</p><p>";</script></head>
<body><header class=top><p>Site &amp; name of the day</p></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<!-- <p>{LONG}</p> --><div class="ad-box">{LONG}</div>
<div id="content"><h1>A short  headline</h1><p title="a > b">{LONG}<p>Fish &amp; chips,&nbsp;caf&eacute;<br>twice.</p>
<table><tr><td>7 kg</td></tr></table><p>{LONG}</p></div>
<div><a href="/1">Some other article of the site, with a title that is long enough to be one of the blocks</a></div>
<form><p>{LONG}</p></form><aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section>
<div role='contentinfo'>{LONG}</div><footer>&copy; {LONG}</footer>"""


def test_main_text():
    assert main_text(PAGE).split("\n\n") == ["A short headline", LONG, "Fish & chips, café twice.", "7 kg", LONG]
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<article><p>zz*** qq&&& " + "xx " * 90 + "</p></article>").startswith("zz*** qq&&& xx")
    assert len(main_text("<p>" * 3000 + "<div>" * 3000 + LONG)) == len(LONG)


@pytest.mark.parametrize("page", [
    f"<html><head><title>x</title><meta charset=utf-8><body><p>{LONG}</p>",
    f"<p>{LONG[:50]}<svg/>{LONG[50:]}</p>",
    f"<div class='page has-sidebar'><p>{LONG}</p><div class=sidebar>{LONG}</div></div>",
    f"<div class='sidebar-layout'><nav>{LONG}</nav><p>{LONG}</p></div>",
    f"<ul><li class=share>Share this<li>{LONG}</ul>",
    f"<a name=top><p>{LONG}</p>",
    f"<p><a href=/x>{LONG}<p>{LONG}",
    f"<p title=don't>{LONG}</p>",
    f"<p title=\"a>{LONG}</p>",
    f"<SCRIPT>if (a < b) '</p>'</Script >{LONG}<style>p",
    f"<select><option>One<option>Two</select><noscript><p>{LONG}</p></noscript><p>{LONG}",
    f"<table><tr class=ad><td>{LONG}<td>x<tr><td>{LONG}</table>",
    f"<!-- {LONG} --><!-- open > {LONG}",
])
def test_broken_pages_keep_their_article(page):
    assert main_text(page) == LONG


@pytest.mark.parametrize("piece", ["<div>", "<li>", "<a ", "<a href='", "<p title=\"", "<!--", "<script>", "<ul><li><div>",
                                   "</div>", "<table><tr><td>", "<a b=\"> ", "<b x='\" y=\"'>", "&amp", "<title>"])
def test_broken_pages_take_no_longer(piece):
    start = time.process_time()
    main_text(LONG + piece * 100_000)
    assert time.process_time() - start < 10


def test_rows_and_columns_stay(spark):
    rows = [(1, "u", PAGE, "old"), (1, "u", PAGE, "old"), (None, None, None, None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted(((r.page_id or 0, r.url or "", r.n_chars) for r in got)) == [(0, "", 0)] + [(1, "u", len(main_text(PAGE)))] * 2
