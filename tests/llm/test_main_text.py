"""Main text of web pages that the tests make up, with the text that each must give."""

from __future__ import annotations

import time

import pytest

from shoplens.llm import queries
from shoplens.llm.main_text import extract, main_text

PAGES = "page_id long, url string, html string, text int, host string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; two  words", "no markup & two words"),
        ("<article><h1>A&eacute;</h1><p>one<b>two</b>\n three<br>four<p>five</article>", "Aé onetwo three four five"),
        ("<body><header>Site</header><nav><a>x</a></nav><main><header><h1>Title</h1>by me</header><p>Text</p><aside>more</aside></main><footer>f</footer>", "Title Text"),
        ("<div class='site-header'>a</div><div class=\"post has-comments\"><p>b</p></div><section id=comments><article>c</article></section>", "b"),
        ("<title>t</title><style>p{}</style><script>var x='</p><p>no';</script><p>yes<!-- <p>no --></p><form>f<p>g</p></form>", "yes"),
        ("<ul><li><a href='/'>Home</a><li><a href='/b'>B</a></ul><p>See <a>this</a></p>", "See this"),
        ("<table><tr><td>1<td>2<tr><td>3</table>a < b", "1 2 3 a < b"),
        ("<p title='a > b'>kept</p></div></section>end", "kept end"),
    ],
)
def test_page(page, text):
    assert main_text(page or "", set()) == text


@pytest.mark.parametrize("text", ["<a ", "<b>", "<p><b>", "</x>", '<a "', "<!--", "<script>", "<td><b>"])
def test_broken_markup_takes_time_in_proportion(text):
    start = time.time()
    main_text(text * 100_000 + "<p>" * 1000, set())
    assert time.time() - start < 20


def test_template_texts_go_and_copies_stay(spark):
    """Nothing but its place in the template tells the invitation from the article."""
    page = "<div><h2>Join us</h2><p>Read every story first.</p></div><div><p>{}</p>{}</div>"
    rows = [(i, f"https://a.org/{i}", page.format(f"Story {i} is told here at some length.", "<p>It ends.</p>" * (i % 3)), 0, "") for i in range(9)]
    # One story on many pages of a host is no template, nor is a host of few pages.
    rows += [(20 + i, f"http://b.org/{i}", "<div><p>The same story again, word for word.</p></div>", 0, "") for i in range(9)]
    rows += [(40 + i, f"http://c.org:80/{i}", page.format(f"Story {i}.", ""), 0, "") for i in range(2)]
    rows += [(50, None, "<p>Nowhere", 0, ""), (51, "a.org", "<p>No host", 0, ""), (52, "http://a.org/x", None, 0, ""), (53, "http://a.org/y", "", 0, "")] + rows[:2]
    found = extract(spark.createDataFrame(rows, PAGES).repartition(3)).collect()
    expected = [(i, f"https://a.org/{i}", " ".join([f"Story {i} is told here at some length.", *["It ends."] * (i % 3)])) for i in [*range(9), 0, 1]]
    expected += [(20 + i, f"http://b.org/{i}", "The same story again, word for word.") for i in range(9)]
    expected += [(40 + i, f"http://c.org:80/{i}", f"Join us Read every story first. Story {i}.") for i in range(2)]
    expected += [(50, None, "Nowhere"), (51, "a.org", "No host"), (52, "http://a.org/x", ""), (53, "http://a.org/y", "")]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_query_counts_characters(spark, tmp_path):
    rows = [(1, "http://a.org", "<article>é 😀&nbsp;x</article>", 0, "")]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], PAGES).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert queries.page_texts(spark, str(tmp_path)).collect() == [(1, "http://a.org", "é 😀 x", 5)]
    assert queries.page_texts(spark, f"{tmp_path}/none").columns == ["page_id", "url", "text", "n_chars"]
    assert queries.page_texts(spark, f"{tmp_path}/none").count() == 0
