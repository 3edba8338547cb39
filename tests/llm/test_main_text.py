"""Main text of web pages. All pages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from incimart.llm import main_text

NOTHING = frozenset()

PAGES = {
    "<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
    "<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Four &copy; &am</article><footer>F</footer>": "A & B\n\nOne two three\n\nFour © &am",
    "<header>Site</header><main><header><h1>T</h1></header><p>x<span class=ad>ad<i>y</i></span>z</p><section id=comments><p>c</p></section></main>": "T\n\nx z",
    "<div class='cookie-notice'>C</div><aside>S</aside><p>a<p>b</div>c<!-- open": "a\n\nb\n\nc",
    "<form><h1>T</h1><p>whole page in a form<input value=v></form>": "T\n\nwhole page in a form",
    "<p>text</p><form><p>name</p><textarea>t</textarea></form>": "text",
    "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>1<td>2</table>": "a\n\nb\n\nc\n\n1\n\n2",
    "<p>a</p><![if x]><p hidden>h</p><p style='display: none'>h</p><p>1 < 2</p>": "a\n\n1 < 2",
    "<article class='post has-comments'><p>kept</p></article><article class='comment'><p>reader</p></article>": "kept",
    "plain": "plain", "": "", "<nav>only a menu</nav>": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_text_of_a_page(html):
    assert main_text.page_text(html, NOTHING, NOTHING) == PAGES[html]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")


def test_repeated_branches_of_a_site_go(spark):
    # The slogan has no telling markup, but stands on every page; single pages of other sites keep theirs.
    def page(i, host):
        return (i, f"https://{host}/{i}", f"<div class=c{i}><div class=q>Slogan</div><div class=w><p>Story {i}</p></div></div>", "old", "h")

    found = {r.page_id: r for r in main_text.add_main_text(pages(spark, [page(i, "A.example") for i in range(40)] + [page(99, "b.example")])).collect()}
    assert all(found[i].text == f"Story {i}" for i in range(40)) and found[99].text == "Slogan\n\nStory 99"
    assert found[0].host == "h"


def test_importance_matches_entropy_by_hand(spark):
    # Eight pages: one text on all of them, and another that each page has for itself; the layout never changes.
    rows = [("h", 1, True, 5), ("h", 1, False, 7)] * 8 + [("h", 2, True, 5)] * 8 + [("h", 2, False, i) for i in range(8)]
    signs = spark.createDataFrame(rows, "host string, path long, is_layout boolean, sign long")
    found = {r.path: (r.pages, round(r.importance, 6)) for r in main_text.element_importance(signs).collect()}
    assert found == {1: (8, 0.0), 2: (8, 0.9)}


def test_copies_of_an_article_stay(spark):
    rows = [(i, "http://a.example/x", "<nav>m</nav><article><p>Same story</p></article>", None, None) for i in range(30)]
    assert {r.text for r in main_text.add_main_text(pages(spark, rows)).collect()} == {"Same story"}


def test_odd_pages(spark):
    long = "<p>" + "word " * 200_000 + "</p>"
    rows = [(1, None, None, None, None), (2, "no host", "<p>a</p>", None, None), (2, "no host", "<p>a</p>", None, None), (None, "http://h/", long, None, None)]
    found = main_text.add_main_text(pages(spark, rows))
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    assert sorted((r.page_id or 0, r.n) for r in found.select("page_id", F.length("text").alias("n")).collect()) == [(0, 999_999), (1, 0), (2, 1), (2, 1)]
    assert main_text.add_main_text(pages(spark, [])).count() == 0
