"""Main text of made-up web pages."""

import pytest

from keyedflow.llm.main_text import extract_main_text, main_text

LONG = "A paragraph with a fair amount of running text, as articles have, in whole sentences."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'>{body}</body></html>"


@pytest.mark.parametrize("around", [
    "<nav><a href='/'>Home</a></nav>", "<header><p>The Daily Page</p></header>", f"<footer><p>{LONG}</p></footer>",
    f"<aside><p>{LONG}</p></aside>", f"<div class='cookie-notice'>{LONG}</div>", f"<div class=ad>{LONG}</div>",
    "<form><label>Name</label><input></form>", "<script>var t = '</p><p>no</p>';</script>",
    f"<section id=comments><article><p>{LONG}</p></article></section>",
    "<div><a href=a>One</a></div><div><a href=b>Two</a></div><div><a href=c>Three</a></div>"])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_only_the_article_is_kept(around, holder):
    article = f"<{holder}><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p>End.</p></{holder}>"
    expected = f"Title {LONG} Short. {LONG} End."
    assert main_text(page(around + article)) == expected
    assert main_text(page(article + around)) == expected


def test_white_space_references_and_broken_markup():
    assert main_text("<article><p>a &lt;b&gt;\n\t &eacute;<br>c<b>d</b>e<p>f<!-- no --></article>") == "a <b> é cde f"
    assert main_text("<p>text</p><a href='cut") == "text"
    assert main_text("no markup  at all") == "no markup at all"


def test_long_and_repetitive_pages():
    assert len(main_text("<article>" + "<p>word " * 100_000)) == 499_999
    for part in ("<!--", "<a ", "<script>", "<div>"):
        assert main_text("<p>text</p>" + part * 50_000) == "text"


def test_odd_rows(spark):
    schema = "page_id int, url string, html string, text int"
    rows = [(1, "u", "<p>x</p>", 1), (1, "u", "<p>x</p>", 1), (2, None, None, None), (None, "v", "", 2)]
    got = extract_main_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "x"), (1, "u", "x"), (2, None, ""), (None, "v", "")]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
