"""Main-text extraction and wrapper inference on pages made up for the test."""

from __future__ import annotations

import pytest

from tripscope.llm.html_text import align, extract_text, fold_repeats, main_text, read_page, template_texts

ARTICLE = """<!doctype html><html class="no-js"><head><title>T</title><style>p{}</style></head><body>
<header>Site</header><nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><script>var t="</p>"; if (a<b) c();</script><!-- <p>no</p> -->
<main><article><header><h1>Fish &amp; chips</h1></header><p>One&nbsp;two
 <b>three</b>,<br>four &#8364;5 &lt;6<p>a < b</p><div class="ad">Buy</div><form>Name <input name=n></form>
<ul><li>x</li><li>y</li></ul></article><section id="comments"><p>First!</p></section></main>
<aside>Related</aside><footer>&copy; 2024</footer></body></html>"""


def page(words: str) -> str:
    return f"<html><body><div>Always here</div><div>{words}</div></body></html>"


def test_extract_text(spark):
    rows = [(1, "http://A.example/1", ARTICLE), (2, None, None), (3, "x", ""), (4, "http://b.example", "just text"),
            (None, "http://b.example", "<p>open <b>tags"), (6, "http://a.example/2", "<nav>menu only</nav>")]
    rows += [(10 + i, "https://t.example/p", page(f"text {i}")) for i in range(4)]
    rows += [(20 + i, "https://copies.example/p", page("same")) for i in range(4)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in extract_text(pages.repartition(3)).collect()}
    assert len(got) == len(rows)
    assert got[1].text.split("\n\n") == ["Fish & chips", "One two three, four €5 <6", "a < b", "x", "y"]
    assert [got[i].text for i in (2, 3, 4, None, 6)] == ["", "", "just text", "open tags", ""]
    assert all(got[10 + i].text == f"text {i}" for i in range(4))  # the host's template text goes
    assert all(got[20 + i].text == "Always here\n\nsame" for i in range(4))  # nothing tells text from template
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert extract_text(pages.where("false")).collect() == []


def test_wrappers_have_repeats_options_and_slots():
    first = fold_repeats(read_page("<ul><li>a</li><li>b</li><li>c</li></ul><p>Same</p>")[0])
    second = fold_repeats(read_page("<ul><li>d</li><li>e</li></ul><hr><p>Same</p><p><i>New</i></p>")[0])
    wrapper = align(first, second)
    assert " ".join(t.key + "?" * t.optional for t in wrapper) == "ul (li # /li)+ /ul hr? p # /p p? i? #? /i? /p?"
    assert [t.key for t in wrapper if t.slot] == ["(li # /li)+"]
    assert [set(t.texts) for t in wrapper if t.key == "#"] == [{"Same"}, {"New"}]


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<div class="no-sidebar"><article>{}</article></div>',
    '<article class="post comments-open">{}</article>', '<form id="page">{}</form>', '<main><div class="with-share">{}</div></main>'])
def test_names_and_forms_around_the_article_do_not_remove_it(around):
    body = '<h1>Title</h1><p>The article itself.</p><div class="ad">Buy</div>'
    comments = '<section class="comments"><article class="comment-body">' + "I disagree. " * 20 + "</article></section>"
    assert main_text(f"<body>{around.format(body + comments)}</body>") == "Title\n\nThe article itself."


def test_each_article_of_a_list_stays():
    posts = "".join(f'<article class="post comments-open"><p>Post {i}</p></article>' for i in range(5))
    assert main_text(posts).split("\n\n") == [f"Post {i}" for i in range(5)]


def test_template_texts_leave_marked_articles_too(spark):
    notice = '<div class="box">Read this in <a href="/app">our app</a></div>'
    rows = [(i, "https://n.example/p", f"<article><h1>Title {i}</h1>{notice}<p>Text {i}</p></article>") for i in range(4)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i}\n\nText {i}" for i in range(4)}


def test_empty_and_odd_pages_do_not_hide_the_template(spark):
    rows = [(i, "https://e.example/p", page(f"text {i}")) for i in range(9)]
    rows += [(20, "https://e.example/p", None), (21, "https://e.example/p", ""), (22, "https://e.example/p", "<p>Gone</p>")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert {r.page_id: r.text for r in got} == {**{i: f"text {i}" for i in range(9)}, 20: "", 21: "", 22: "Gone"}


def test_places_with_many_texts_keep_the_frequent_ones():
    wrapper = read_page("<p>Always</p>")[0]
    for i in range(9000):
        wrapper = align(wrapper, read_page(f"<p>{'Always' if i % 4 else i}</p>")[0])
    assert template_texts(wrapper, 9001) == ["Always"]
    assert all(len(t.texts) <= 2000 for t in wrapper)


def test_subheadings_that_articles_share_stay(spark):
    rows = [(i, f"http://h.example/{i}", f"<article><h1>Story {i}</h1><h2>Summary</h2><p>It was {i}.</p><p>Sign up today!</p>"
             f"<h2>Details</h2><table><tr><th>Year</th></tr><tr><td>{1900 + i}</td></tr></table><h3>More</h3></article>") for i in range(4)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n\n") for r in got} == {
        i: [f"Story {i}", "Summary", f"It was {i}.", "Details", "Year", f"{1900 + i}"] for i in range(4)}
