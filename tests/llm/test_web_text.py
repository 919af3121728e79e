"""Main text of made-up pages in several templates, where the article is known."""

import pytest

from basketlab.llm.web_text import extract_text, main_text

PROSE = [
    "The harbour was quiet when the last boat came in, and nobody asked where it had been.",
    "By noon the market had sold out of bread & cheese, so the bakers lit their ovens again.",
    "It rained for three days; on the fourth the river stood at the second step of the mill.",
]
ARTICLE = "\n\n".join(["A quiet harbour", *PROSE])
BODY = "<h1>A quiet\n harbour</h1>" + "".join(f"<p>{x.replace('&', '&amp;')}</p>" for x in PROSE)
LONG = "I read this twice and must say that the whole story never mentions the lighthouse at all. " * 9
MENU = "<ul><li><a href=/>Home</a><li><a href='/a?b=1'>About us</a></ul>"

TEMPLATES = {
    "article": f"<header><h1>The Daily Tide</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>&copy; 2024 Tide</footer>",
    "main": f"<div id=top class=site-header>The Daily Tide{MENU}</div><main>{BODY}</main><aside>Our paper is free to read for all.</aside>",
    "classes": f"<div class='nav-bar'>{MENU}</div><div class='post post-17'>{BODY}</div><div class='sidebar'><p>{PROSE[0]}</p></div>",
    "comments": f"<article>{BODY}<section id=comments><p>{LONG}</p></section></article>",
    "comments beside": f"<div class=story>{BODY}</div><div class='comment-list'><div class=comment><p>{LONG}</div></div>",
    "adverts inside": BODY.join(["<div class=content><div class='ad'>Buy two boats, pay one.</div>", "<div class='newsletter-box'>Subscribe now</div></div>"]),
    "own header": f"<article><header><h1>A quiet harbour</h1><span>By Ann Example</span></header>{BODY.split('</h1>')[1]}<footer>Filed under boats</footer></article>",
    "page in a form": f"<form id=aspnetForm>{MENU}<div class=body>{BODY}</div></form>",
    "search and notice": f"<form><label>Search the archive</label><input name=q></form><div role=alert>We use small files.</div><div class='cookie-notice'><p>{LONG}</p></div><div>{BODY}</div>",
    "layout class": f"<div class='page has-sidebar'><div class=text>{BODY}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}</table>",
    "headline outside": f"<div class=page><h1>A quiet harbour</h1><div class=entry>{BODY.split('</h1>')[1]}</div></div>",
    "scripts": f"<script>document.write('<p>x</p>')</script><style>p {{}}</style><article>{BODY}<script>var a = 1 < 2;</script></article>",
    "open tags": "<article><h1>A quiet harbour</h1>" + "".join(f"<p><b>{x}<br>" for x in PROSE),
    "flat": BODY,
}


@pytest.mark.parametrize("name", TEMPLATES)
def test_article_of_one_page(name):
    page = f"<!DOCTYPE html><html><head><title>Tide</title></head><body>{TEMPLATES[name]}</body></html>"
    assert main_text(page, None) == ARTICLE


def test_lists_tables_and_white_space_stay():
    page = "<article><p>One&nbsp;two\t three<br>four</p><ul><li>five<li>six &lt;b&gt;</ul><pre>a\n  b</pre><table><tr><td>7<td>8</table></article>"
    assert main_text(page, None) == "One two three four\n\nfive\n\nsix <b>\n\na b\n\n7\n\n8"


@pytest.mark.parametrize("page", [None, "", " \n", "<p", "<nav>Home</nav>", "<script>x", "<!-- x", f"<footer>{PROSE[0]}</footer>"])
def test_pages_without_main_text(page):
    assert main_text(page, "article") == ""


def test_long_and_broken_pages_take_linear_time():
    for part in ("<div>", "<b></i>", "<a href='", "<", "<p>a", "<!--", "<ul><li>", "<title>", "<td></td>", "<p class=' = "):
        main_text(part * 100_000, "article")


def test_pages_of_a_host_agree(spark):
    usual = f"<div class=story>{BODY}</div><div class=voices><p>Well said.</p></div>"
    misleading = f"<div class=story><p>A short report.</p></div><div class=voices><p>{LONG}</p></div>"
    rows = [(i, f"https://tide.example.org/{i}", usual, "x", None) for i in range(5)]
    rows += [(5, "http://user@TIDE.example.org:80/5?x", misleading, "x", None), (6, "https://other.example.org", misleading, "x", None)]
    rows += [(7, None, usual, "x", None), (8, "https://tide.example.org/8", None, "x", None), (8, "https://tide.example.org/8", None, "x", None), (9, "odd", "<p>Alone.</p>", "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, path string")
    found = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    assert found == [(i, ARTICLE) for i in range(5)] + [(5, "A short report."), (6, LONG.strip()), (7, ARTICLE), (8, ""), (8, ""), (9, "Alone.")]
    assert extract_text(pages.limit(0)).count() == 0
