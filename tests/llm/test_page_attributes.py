"""Attributes that must not hide an article, and those that do."""

from __future__ import annotations

import random

import pytest

from linewise.llm.main_text import main_text, minimum_cut

TEXT = "The long article tells what happened in the town on that day."


@pytest.mark.parametrize(
    "page",
    [
        '<body><div style="overflow:hidden"><article><p>{}</p></article></div>',
        '<body><div aria-hidden="false" data-class="ad"><p>{}</p></div>',
        '<body class="right-sidebar"><div><p>{}</p></div>',
        '<body><div class="wrapper right-sidebar"><p>{}</p></div>',
        '<body><div class="has-sidebar"><p>{}</p></div>',
        '<body><div class="sidebar-layout"><article><p>{}</p></article></div>',
        '<body><div id="overlay"><main><p>{}</p></main></div>',
    ],
)
def test_loose_attributes_keep_the_article(page):
    assert main_text(page.format(TEXT)) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        "<div hidden><article><p>{}</p></article></div>",
        '<div aria-hidden="true"><p>{}</p></div>',
        '<div class="right-sidebar"><p>{}</p></div>',
        '<div id="comments"><article><p>{}</p></article></div>',
        "<nav><article><p>{}</p></article></nav>",
    ],
)
def test_boilerplate_stays_out(page):
    assert main_text(page.format(TEXT)) == ""


@pytest.mark.parametrize(
    "header",
    [
        '<header class="entry-header"><h1>{}</h1></header>',
        '<div class="post-header"><h1>{}</h1></div>',
        '<div class="header"><h2>{}</h2></div>',
        '<header class="article-header__top"><div><h1>{}</h1></div></header>',
    ],
)
def test_headlines_stay_with_their_article(header):
    page = f'<body><header class="site-header"><h1>Site</h1></header><article>{header}<p>{TEXT}</p></article>'
    assert main_text(page.format("The headline")) == f"The headline\n{TEXT}"


def test_long_pages_get_the_cheapest_labels():
    """A made-up chain of 6,000 blocks against the best labels found step by step."""
    pick = random.Random(3)
    leans = [pick.uniform(-3, 3) for _ in range(6000)]
    cost = {(i, i + 1): pick.uniform(0, 3) for i in range(len(leans) - 1)}
    labels = minimum_cut(leans, cost)
    found = sum(abs(x) for x, content in zip(leans, labels, strict=True) if content != (x > 0))
    found += sum(c for (i, j), c in cost.items() if labels[i] != labels[j])
    best = [max(leans[0], 0.0), max(-leans[0], 0.0)]  # as boilerplate, as content
    for (_, i), c in cost.items():
        x, (no, yes) = leans[i], best
        best = [min(no, yes + c) + max(x, 0.0), min(yes, no + c) + max(-x, 0.0)]
    assert found == pytest.approx(min(best))
