from __future__ import annotations

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from capscope.llm import html_text
from capscope.llm.html_text import main_text, minimum_cut

# A made-up page with every kind of boilerplate around an article.
PAGE = """<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Site | Tides</title>
<style>p{margin:0}</style><script>var t="</p><p>not text</p>";</script></head><body class="has-sidebar">
<header><a href="/">The Site</a></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this long sentence look like a real paragraph of text.</div>
<div id="main"><article class="post"><header class="entry-header"><h1>Tides &amp; moons</h1></header>
<p>The <b>sea</b> rises\n  twice a&nbsp;day.<br>So it falls, too &mdash; &#8220;always&#8221;.
<p>Short.</p><div class="ad">Buy cheap boats now, buy them today, buy them here!</div>
<ul><li>spring tides</li><li>neap tides</li></ul><p hidden>secret</p>
<form><label>Your mail</label><input name=x><button>Send</button></form>
<p>if a &lt; b then c</p></article>
<section class="comments"><article class="comment"><p>First! What a long and interesting article this was, thank you.</p></article></section>
<aside><p>Related: ten other long articles that you may like to read this week.</p></aside></div>
<footer>&copy; The Site</footer></body></html>"""


def test_article_without_boilerplate():
    assert main_text(PAGE).split("\n\n") == [
        "Tides & moons", "The sea rises twice a day. So it falls, too — “always”.", "Short.", "spring tides", "neap tides",
        "if a < b then c"]


def test_pages_without_an_article_element():
    words = "many words that tell a story about the sea and its tides "
    page = f"<body><div class=menu><a href=x>Home</a></div><div><p>{words * 3}</p><p>Yes.</p><p>{words * 4}</p></div><div id=footer>bye</div>"
    assert main_text(page) == f"{(words * 3).strip()}\n\nYes.\n\n{(words * 4).strip()}"


@pytest.mark.parametrize("wrapper", [
    'div class="overflow-hidden"', 'div class="has-sidebar"', 'div class="layout no-comments"', "form action=/", 'div class="widget"',
    'div data-state="hidden"', 'div id=page-header'])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_articles_in_wrappers_that_look_like_boilerplate(wrapper, inner):
    # A made-up story between a menu and comments.
    story = ["The sea rises twice a day, and sailors know the hours by heart. " * 3, "So it falls, too, and leaves the boats on the sand. " * 4]
    page = (f"<body><{wrapper}><nav><a href=/>Home</a></nav><{inner}>{''.join(f'<p>{p}</p>' for p in story)}</{inner}>"
            f"<div class=comments><p>{'I have never seen the sea myself, but I liked this. ' * 20}</p></div></{wrapper.split()[0]}></body>")
    assert main_text(page) == "\n\n".join(p.strip() for p in story)


def test_headings_sections_and_link_lists_of_an_article_stay():
    # A made-up article whose ids come from its titles.
    page = """<nav><a href=/>Home</a></nav><article><h1 id="search">Search</h1><p>How search works.</p>
<h2 id="social-history">Social history</h2><p>It began long ago.</p>
<section id="related-work"><h2 id="related">Related work</h2><p>Others did so, too.</p><ul><li><a href=1>A first paper</a></li><li><a href=2>A second</a></li></ul></section>
<section id="comments" class="comments"><p>First! What a long and interesting article this was, thank you.</p></section></article>"""
    assert main_text(page).split("\n\n") == ["Search", "How search works.", "Social history", "It began long ago.", "Related work",
                                             "Others did so, too.", "A first paper", "A second"]


def test_long_comments_and_hidden_parts_stay_out():
    talk = "I have never seen the sea myself, but I liked this. " * 40
    story = "The sea rises twice a day, and sailors know the hours by heart. " * 5
    for outside in ("div class=comments", "div hidden", "div style='display: none'", "aside"):
        assert main_text(f"<div><p>{story}</p></div><{outside}><p>{talk}</p></{outside.split()[0]}>") == story.strip()


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<html></html>") == main_text("<!-- open") == ""
    assert main_text("<article><p>a < b") == "a < b"
    began = time.time()
    assert len(main_text("<article>" + "<p>tide</p>" * 50_000)) == 6 * 50_000 - 2
    assert len(main_text("<div>" * 30_000 + "text " * 300)) > 1000
    assert main_text("<" * 20_000 + "a='" * 5_000) is not None
    assert time.time() - began < 20


def test_minimum_cut_equals_brute_force():
    pick = random.Random(6)
    for _ in range(200):
        n = pick.randrange(1, 9)
        scores = [pick.uniform(-2, 2) for _ in range(n)]
        ties = {p: pick.uniform(0, 2) for p in itertools.combinations(range(n), 2) if pick.random() < 0.5}

        def cost(labels):
            return (sum(max(0, s) if not x else max(0, -s) for s, x in zip(scores, labels))
                    + sum(w for (i, j), w in ties.items() if labels[i] != labels[j]))
        best = min(cost(x) for x in itertools.product((True, False), repeat=n))
        assert abs(cost(minimum_cut(scores, ties)) - best) < 1e-6


def test_column_form(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (2, None)], "page_id long, html string")
    got = [r[0] for r in pages.orderBy("page_id").select(html_text.extract(F.col("html"))).collect()]
    assert got == [main_text(PAGE), "", ""]
