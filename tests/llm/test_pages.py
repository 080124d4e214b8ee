"""Main text of made-up web pages, and the cut against all labellings."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from panelkit.llm.main_text import extract_main_text, main_text, minimum_cut

TITLE, FIRST, SECOND = "A title", "The first paragraph of the article is here.", "The second one follows it."
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = '<nav><a href="/">Home</a> <a href="/b">Blog</a></nav>'


@pytest.mark.parametrize("page", [
    '<article data-title="The hidden cost of food">{}</article>', '<div class="prose hidden md:block">{}</div>',
    '<article title="hidden = true">{}</article>', '<form action="/page.aspx"><input type="hidden" name="state">{}</form>',
    '<form><div id="page"><div>{}</div></div></form>'])
def test_ordinary_wrappers_keep_the_article(page):
    assert main_text(f"<body>{MENU}{page.format(BODY)}<footer>© us</footer></body>") == f"{TITLE}\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize("attributes", ["hidden", 'aria-hidden="true"', "style='color:red; display: none'", "hidden=''"])
def test_what_is_not_shown_stays_out(attributes):
    assert main_text(f"<article>{BODY}<p {attributes}>{FIRST} {SECOND}</p></article>") == f"{TITLE}\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize("name", ["related-work", "social-history", "search"])
def test_chapters_with_doubtful_names_stay(name):
    chapter = "Earlier studies looked at the same question with other means, and most of them came to results that differ from ours. " * 2
    links = "<ul>" + "".join(f'<li><a href="/{i}">Another story number {i}</a></li>' for i in range(9)) + "</ul>"
    text = main_text(f'<article>{BODY}<section id="{name}"><h2>Before</h2><p>{chapter}</p></section>'
                     f'<div class="related">{links}</div></article>')
    assert text == f"{TITLE}\n\n{FIRST}\n\n{SECOND}\n\nBefore\n\n{chapter.strip()}"


def test_lists_of_sources_stay_and_rights_go():
    sources = '<h2>References</h2><ol><li><a href="/1">A book about it</a></li><li><a href="/2">Another book</a></li></ol>'
    page = f"{MENU}<article>{BODY}{sources}</article><div>Copyright 2020 Some Company. All rights reserved.</div>"
    assert main_text(page) == f"{TITLE}\n\n{FIRST}\n\n{SECOND}\n\nReferences\n\nA book about it\n\nAnother book"


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(1, 8)
        leaning = [float(rng.randint(-6, 6)) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), float(rng.randint(1, 4))) for _ in range(rng.randint(0, 12))] if n > 1 else []

        def cost(labels) -> float:
            return (sum(max(x, 0) if kept else max(-x, 0) for x, kept in zip(leaning, labels))
                    + sum(w for i, j, w in edges if labels[i] != labels[j]))

        assert cost(minimum_cut(leaning, edges)) == min(map(cost, itertools.product([True, False], repeat=n)))


def test_a_very_long_page_takes_seconds():
    page = "<article>" + f'<p>{FIRST}</p><div class="ad">Buy this now, it is good to own.</div>' * 40_000 + "</article>"
    start = time.monotonic()
    text = main_text(page)
    assert text.count(FIRST) == 40_000 and "Buy" not in text and time.monotonic() - start < 60


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", f"<article>{BODY}é&amp;😀</article>", "clash"), (2, None, None, None), (3, "", "", ""), (3, "", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    text = f"{TITLE}\n\n{FIRST}\n\n{SECOND}\n\né&😀"
    assert found == [(1, "u", text, len(text)), (2, None, "", 0), (3, "", "", 0), (3, "", "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []
