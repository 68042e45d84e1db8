"""Main text of small pages made up for the tests, and exact chances compared with trying all states."""

from __future__ import annotations

import itertools
import random

import pytest

from flowlens.llm.page_text import Page, extract_text, learn, look, main_text, marginals, marked, potentials

STORY = (
    "<h1>Over the hills</h1><p>The road goes up for an hour, and then the valley lies open before you, green and wide."
    "<p>Nobody lives there.<p>In spring the river takes the bridge, so <a href=x>ask first</a> whether the way is free at all."
)
TEXT = (
    "Over the hills\n\nThe road goes up for an hour, and then the valley lies open before you, green and wide.\n\n"
    "Nobody lives there.\n\nIn spring the river takes the bridge, so ask first whether the way is free at all."
)
FIT = potentials({})


@pytest.mark.parametrize(
    "html",
    [
        f"<html><body><nav><a>Home</a></nav><article>{STORY}</article><footer>Since 1999</footer></body></html>",
        f"<header><h1>The Site</h1></header><main>{STORY}<div class='Comments-list'><p>{'So true! ' * 40}</div></main>",
        f"<article>{STORY}<aside>{STORY}</aside><form>Mail: <input></form><script>'</p>' + x</script></article>",
        f"<div id=cookieNotice>We use cookies.</div><article class=has-sidebar>{STORY}</article><div>{STORY}</div>",
        f"<div id=menu>{STORY}</div><div>{STORY}</div><div class='ad'>Buy now.</div>",
        f"<div><ul><li><a>News</a><li><a>Sport</a><li><a>Shop</a></ul></div><div>{STORY}</div><div>Since 1999</div>",
        f"<body class=sidebar-left><style>p {{}}</style><!-- <p>old --><article>{STORY}",
    ],
)
def test_main_text(html):
    assert main_text(html, FIT) == TEXT


def test_blocks_white_space_and_references():
    html = "<article>a &amp; b&nbsp;&lt;c&#62;\n\t d<br>e<b>f</b>g<div>h<p>i</div>j<ul><li>k<li>l</ul>&quot;5 < 6&quot; &copy"
    assert main_text(html, FIT) == 'a & b <c> d efg\n\nh\n\ni\n\nj\n\nk\n\nl\n\n"5 < 6" ©'


def test_chances_equal_those_of_all_states():
    html = "<div><p>One two three four five.<p>Six</div><nav>menu</nav>A few more words here <a>link</a>"
    nodes = Page(html).nodes
    sums = [0.0] * len(nodes)
    whole = 0.0
    for states in itertools.product(range(3), repeat=len(nodes) - 1):
        states = (0, *states)
        p = 1.0
        for node, place, s in zip(nodes[1:], marked(nodes)[1:], states[1:]):
            p *= FIT.below[states[node.parent]][s] * FIT.place[place][s]
            p *= FIT.look[look(nodes, node)][s] if node.text else 1.0
        whole += p
        sums = [a + p * (s == 2) for a, s in zip(sums, states)]
    assert marginals(nodes, FIT)[1:] == pytest.approx([s / whole for s in sums[1:]], abs=1e-6)


def test_broken_markup_is_read():
    rng = random.Random(2)
    parts = ["<", ">", "<![", "<!", "<![CDATA[", "]]>", "<!--", "-->", "<?x", "</", "<p", "<a href='", '"', "&#", "&#x110000;", "&", "<div>",
             "</div>", "</article>", "<article>", "<script>", "</script", "<title>", "x", " ", "1", "=", "/>", "<li>", "<td>", "\x00"]
    for _ in range(3000):
        main_text("".join(rng.choices(parts, k=rng.randint(1, 25))), FIT)
    for tail in ("<p class='a", "<!-- x", "</arti", "<![if x]><!", "<?php"):
        assert main_text("<article>text" + tail, FIT) == "text"
    assert main_text("<article>" + "<div>" * 5000 + "deep" + "</p></b>" * 5000, FIT) == "deep"


def test_odd_rows(spark):
    long = "<article>" + "".join(f"<p>Line {i}.</p>" for i in range(20_000))
    rows = [(1, "u", None), (2, None, ""), (3, "u", long), (4, "u", "<nav>x</nav>"), (5, "u", f"<main>{STORY}"), (5, "u", f"<main>{STORY}"), (None, "u", "<article>a")]
    pages = spark.createDataFrame([(*r, "t", 1) for r in rows], "page_id long, url string, html string, text string, n int")
    found = sorted(map(tuple, extract_text(pages, learn(pages)).collect()), key=str)
    lines = "\n\n".join(f"Line {i}." for i in range(20_000))
    assert found == sorted(
        [(1, "u", ""), (2, None, ""), (3, "u", lines), (4, "u", ""), (5, "u", TEXT), (5, "u", TEXT), (None, "u", "a")], key=str
    )
    assert extract_text(pages.limit(0), learn(pages.limit(0))).count() == 0
