"""Extraction from small made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from replyscope.llm.page_text import extract_pages, main_text, minimum_cut


def test_cut_costs_no_more_than_any_labelling():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 8)
        evidence = [rng.choice([-3, -1, -0.5, 0.25, 1, 2]) * rng.random() for _ in range(n)]
        links = [(a, b, rng.random() * 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            against = sum(abs(e) for e, label in zip(evidence, labels) if label != (e > 0))
            return against + sum(c for a, b, c in links if labels[a] != labels[b])

        best = min(cost(labels) for labels in itertools.product([False, True], repeat=n))
        assert cost(minimum_cut(evidence, links)) == pytest.approx(best)


LONG = "This sentence is long enough to be taken for a part of the article, as it goes on and on. "
PAGES = [
    (None, ""),
    ("", ""),
    ("   just\n a&nbsp;few words &amp; more " + LONG, "just a few words & more " + LONG.strip()),
    (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
        '<nav><ul><li><a href="/a">a</a></li></ul></nav><!-- x --><div class="ad">Buy this now, it is very cheap.</div>'
        "<article><h1>Head &lt;1&gt;</h1><p><b>Lead.<br><p>Short.</p><p>In<i>line</i> &amp; AT&ampT</p></article>"
        "<footer>&copy; site</footer></body></html>",
        "Head <1> Lead. Short. Inline & AT&T",
    ),
    (
        f"<body><div id='header'><a href=x>Home</a></div><div class=content><h2>Title</h2><p>{LONG}</p><p>Yes.</p>"
        f"<form>Your name <input name=n></form><p>{LONG}</p></div><div class='comments'><p>{LONG}</p></div>"
        f"<div class='side-bar sidebar'><p>{LONG}</p></div><div role='alert' class='cookie-notice'>{LONG}</div></body>",
        f"Title {LONG}Yes. {LONG.strip()}",
    ),
    ("<article><p>cut off in the mid", "cut off in the mid"),
    ("<nav><a href=x>only</a> <a href=y>links</a></nav>", ""),
]


def test_made_up_pages():
    for html, text in PAGES:
        assert main_text(html) == text


def test_articles_survive_names_of_the_layout():
    page = f"<p>{LONG}</p>"
    for wrapper in (
        '<div style="overflow:hidden">', '<div data-note="hidden id=sidebar">', '<div class="content-sidebar-wrap">',
        '<form id="page-form">', '</div><head><body class="has-sidebar cookies-not-set">',
    ):
        for inner in ("article", "main", 'article class="post tag-search"'):
            assert main_text(f"{wrapper}<{inner}>{page}</{inner.split()[0]}>") == LONG.strip(), (wrapper, inner)
    assert main_text(f'<div style="overflow:hidden">{page}</div>') == LONG.strip()
    for wrapper in ("<div hidden>", "<div HIDDEN=''>", "<div aria-hidden=true>", "<aside>", '<div class="related-posts">'):
        assert main_text(f"{wrapper}<article>{page}</article>") == "", wrapper


def test_unread_elements_without_an_end_tag_do_not_hide_the_page():
    for empty in ('<svg viewBox="0 0 1 1"/>', "<svg/>", "<button>", "<object data=x>"):
        assert main_text(f"{empty}<article>{empty}<p>{LONG}</p></article>") == LONG.strip(), empty
    icons = '<svg class="a" /><p>Between.</p><svg><text>drawn</text></svg>'
    assert main_text(f"<article>{icons}<p>{LONG}</p></article>") == f"Between. {LONG.strip()}"
    assert main_text(f"<article><p>{LONG}</p><script>var unread;") == LONG.strip()


def test_large_pages_take_time_in_proportion():
    body = "<div>" * 20_000 + "<p>word word.</p>" * 20_000 + "<b>x" * 20_000 + '<a "' * 2000 + "</i>" * 20_000
    assert main_text(f"<article>{body}</article>").startswith("word word. word word.")


def test_table_with_odd_rows(spark):
    rows = [(1, "u", None, "clash"), (2, None, PAGES[3][0], "x"), (2, None, PAGES[3][0], "x"), (None, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.url or "", r.text, r.n_chars) for r in extract_pages(pages).collect())
    text = PAGES[3][1]
    assert got == [(0, "v", "", 0), (1, "u", "", 0), (2, "", text, len(text)), (2, "", text, len(text))]
    assert extract_pages(pages.limit(0)).count() == 0
