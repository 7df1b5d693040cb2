"""Main text of pages in layouts that the model has not seen, and its message passing against enumeration.
All pages are made up for the test."""

import itertools
import math
import random
import re
from collections import Counter

import pytest

from sparkwell.llm import html_extraction

LONG = "The council met on Tuesday and approved the new bridge by a narrow vote of five to four."


@pytest.fixture(scope="module")
def model():
    return html_extraction.fit_content_model()


@pytest.mark.parametrize("page,text", [
    (f"<body><div>{LONG}</div></body>", LONG),
    (f"<div><div><div>{LONG}</div></div></div>", LONG),
    (f"<body><div>{LONG}<br><br>Then it rained.</div>", f"{LONG} Then it rained."),
    (f"<table><tr><td>{LONG}</td></tr></table>", LONG),
    (f"<body>{LONG}</body>", LONG), (LONG, LONG), ("<p>Hello", "Hello"),
    (f'<nav><a href="/">Home</a></nav><div class="share-price"><p>{LONG}</p><p>Up 3%.</p></div>', f"{LONG}\nUp 3%."),
    (f'<article><p>{LONG}</p><ul><li><a href="/a">A source</a></li></ul><table><tr><td><a href="/b">A table</a></td></tr></table></article>',
     f"{LONG}\nA source\nA table"),
], ids=["div", "nested", "breaks", "cell", "body", "plain", "short", "name", "links"])
def test_ordinary_pages_keep_their_text(model, page, text):
    assert model.main_text(page) == text


# An element marked with an underscore before its tag is not main text.
HELD_OUT = [
    f"<_div class='masthead'>My town</_div><div id='story'><h3>A vote</h3><div>{LONG}</div><div>It was late.</div></div><_footer>Printed in town.</_footer>",
    f"<_ul><li><a href='/'>Start</a></li><li><a href='/b'>Back</a></li></_ul><p>{LONG}</p><pre>five to four</pre><_div class='related-links'><a href='/x'>More on bridges</a></_div>",
    f"<_header><a href='/'>Home</a></_header><main><section><p>{LONG}</p></section><_div class='newsletter signup'><p>Hear from us each week, for free, and stop when you like.</p></_div></main>",
    f"<table><tr><_td><a href='/1'>One</a> <a href='/2'>Two</a></_td><td><h1>Bridge</h1>{LONG}</td></tr></table><_div id='copyright'>All rights are reserved, also abroad.</_div>",
    f"<div class='layout'><_aside>Eat at Joe's, open every day until ten in the evening.</_aside><div class='column'>{LONG}<div>More on Friday.</div></div></div><_div class='comments'><p>About time, I have waited for this bridge for twenty years!</p></_div>",
]


def test_words_of_unseen_layouts(model):
    right = found = wanted = 0
    for page in HELD_OUT:
        got = Counter(model.main_text(page.replace("<_", "<").replace("</_", "</")).split())
        kept = html_extraction.parse(re.sub(r"<_(\w+)", r"<\1 data-skip", page).replace("</_", "</"))
        own = Counter(" ".join(text for node, text in kept.blocks if not kept.nodes[node].skipped).split())
        right, found, wanted = right + (got & own).total(), found + got.total(), wanted + own.total()
    assert right / found >= 0.95 and right / wanted >= 0.95


def test_marginals_match_enumeration():
    rng = random.Random(1)
    for size in (1, 2, 5, 7):
        parents = [-1] + [rng.randrange(v) for v in range(1, size)]
        features = [tuple(rng.uniform(-1, 1) for _ in range(3)) for _ in range(size)]
        pairs = tuple(tuple(rng.uniform(-2, 2) for _ in range(2)) for _ in range(2))
        weights = tuple(rng.uniform(-2, 2) for _ in range(3))
        total, likely = 0.0, [0.0] * size
        for labels in itertools.product((0, 1), repeat=size):
            energy = sum(y * sum(w * x for w, x in zip(weights, f)) for y, f in zip(labels, features))
            weight = math.exp(energy + sum(pairs[labels[parents[v]]][labels[v]] for v in range(1, size)))
            total += weight
            likely = [p + weight * y for p, y in zip(likely, labels)]
        found, _ = html_extraction.ContentModel(weights, pairs).marginals(parents, features)
        assert found == pytest.approx([p / total for p in likely])
