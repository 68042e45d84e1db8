"""Extract the main text of web pages with a tree-structured graphical model.

Elements and texts of a page are the nodes of a tree.  Each is in one of three
states: frame (it holds both the article and other things), other, or content.
Potentials say how likely a state is below its parent's and how well it fits
what the node shows: whether it stands in an element marked as the article or as
something else, and how long and how much linked its text is.  Messages passed up
and down the tree give every text's exact chance to be content, in time
proportional to the page.

The potentials are counted on pages whose authors marked the article, with
``<article>`` or ``<main>``.  Nodes of pages without such marks are judged by
their texts and by their surroundings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import pieces

FRAME, OTHER, CONTENT = range(3)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header html iframe legend li main menu nav noscript object ol optgroup option p pre
    script search section select style summary svg table tbody td template textarea tfoot th thead title tr ul""".split()
)
#: Elements that hold no article text.
OTHER_TAGS = frozenset(
    """aside button dialog footer form header iframe menu nav noscript object script search select style svg template
    textarea title""".split()
)
#: Words in class, id or role of elements that hold no article text.
OTHER_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo promoted promotion recommended related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: With one of these words, a class says what the page has elsewhere.
ELSEWHERE = frozenset(["has", "no", "with", "without"])
#: Elements that end an open one of the same kind, up to the container.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Pages that the model knows before it sees any others, so that every kind of text has a count.
EXAMPLES = (
    """<nav><ul><li><a>Home</a><li><a>News and more</a></ul></nav><div class=ad>Buy two of them today.</div>
    <main><h1>On bridges</h1><p>Short.<p>Stone bridges last for a very long time if someone looks after them, and many of
    those that the old towns built are still in daily use. Others fell.<p>They carry <a>carts</a> and people alike, all
    year round.</main><aside>Read next: <a>ten towers you should see</a></aside><footer>All rights reserved.</footer>""",
    """<header>The Daily Page</header><div><p>You are here, on page three.</div><article><h2>Rain</h2><p>It rained all day, and it will rain again tomorrow.</p>
    <ul><li>North: heavy rain<li>South: some rain, more at night</ul></article><div class=comments><p>First!<p>I like
    rain, it makes the garden grow.</div><form>Your name <button>Send</button></form><div>Printed on paper.</div>""",
)
#: Added to every count: small for marks, which authors seldom set wrongly, larger for the looks of texts.
MARK_START, TEXT_START = 0.001, 1.0
#: The least share of children whose state differs from that of a parent in the article.
LEAST_CHANGE = 0.01
SIZES = (3, 10, 30)


class Node(NamedTuple):
    parent: int
    tag: str
    place: str  # "article", "main", "other" or "" after the nearest mark above; "other" covers all below it
    text: str
    linked: float


def to_end(parse: Callable[..., int]) -> Callable[..., int]:
    """A parsing step that takes markup without an end as lasting to the end of the page."""

    def step(self: HTMLParser, i: int, *more: int) -> int:
        k = parse(self, i, *more)
        return k if k >= 0 else len(self.rawdata)

    return step


class Page(HTMLParser):
    """The tree of a page's blocks and texts, parents before children."""

    parse_starttag = to_end(HTMLParser.parse_starttag)
    parse_endtag = to_end(HTMLParser.parse_endtag)
    parse_comment = to_end(HTMLParser.parse_comment)
    parse_pi = to_end(HTMLParser.parse_pi)
    parse_html_declaration = to_end(HTMLParser.parse_html_declaration)
    parse_marked_section = HTMLParser.parse_bogus_comment  # sections like "<![if" mean nothing in a page

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "html", "", "", 0.0)]
        self.open = [0]
        self.links = 0
        self.run: list[str] = []
        self.link_chars = 0
        self.feed(html)
        self.close()
        self.end_run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            at = self.open[-1]
            self.nodes.append(Node(at, "", self.nodes[at].place, text, min(1.0, self.link_chars / len(text))))
        self.run, self.link_chars = [], 0

    def shut(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is met first."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        elif tag in ("br", "img", "wbr"):
            self.run.append(" " if tag == "br" else "")
        elif tag == "hr":
            self.end_run()
        if tag not in BLOCKS or tag == "html":
            return
        self.end_run()
        self.links = 0
        if self.nodes[self.open[-1]].tag == "p":
            self.open.pop()
        if tag in SIBLINGS:
            self.shut(*SIBLINGS[tag])
        parent = self.open[-1]
        self.nodes.append(Node(parent, tag, place_of(tag, dict(attrs), self.nodes[parent].place), "", 0.0))
        self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "<div/>" opens a div

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCKS and tag not in ("html", "body"):
            self.end_run()
            self.shut({tag}, set())

    def handle_data(self, data: str) -> None:
        self.run.append(data)
        if self.links:
            self.link_chars += len(data)


def place_of(tag: str, attrs: dict[str, str | None], above: str) -> str:
    """Where an element stands, by its own marks or else by those above it."""
    if above == "other" or tag == "body":
        return above
    role = attrs.get("role") or ""
    named = " ".join(filter(None, (attrs.get("class"), attrs.get("id"), role)))
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower()))
    if tag in OTHER_TAGS or "hidden" in attrs or words & OTHER_WORDS and not words & ELSEWHERE:
        return "other"
    if "article" in (tag, role) or above == "article":
        return "article"
    return "main" if "main" in (tag, role) else above


def marked(nodes: list[Node]) -> list[str]:
    """Per node: ``in`` or ``beside`` the marked article, ``other``, or nothing if the page marks no article."""
    places = {node.place for node in nodes}
    article = next((p for p in ("article", "main") if p in places), None)
    inside = {article: "in", "other": "other", "article": "in"}
    return [inside.get(node.place, "beside" if article else "") for node in nodes]


def look(nodes: list[Node], node: Node) -> str:
    """What kind of text a node is: its size, how much of it is linked, and whether a block of its own holds it."""
    size = sum(node.text.count(" ") + 1 > n for n in SIZES)
    linked = 0 if node.linked < 0.2 else 1 if node.linked < 0.8 else 2
    holder = nodes[node.parent].tag
    kind = "p" if holder in ("p", "pre", "blockquote") else "h" if holder[:1] == "h" and holder[1:].isdigit() else "-"
    return f"{size}{linked}{kind}"


LOOKS = [f"{size}{linked}{kind}" for size in range(len(SIZES) + 1) for linked in range(3) for kind in "ph-"]


def learnt_from(nodes: list[Node]) -> Iterator[tuple[str, int]]:
    """(what is counted, state) for every node of a page that marks its article; nothing for other pages."""
    places = marked(nodes)
    if "in" not in places:
        return
    states = [CONTENT if p == "in" else OTHER for p in places]
    for i in range(len(nodes) - 1, 0, -1):
        if states[i] != OTHER and states[nodes[i].parent] == OTHER:
            states[nodes[i].parent] = FRAME
    for node, place, state in zip(nodes, places, states):
        if node.parent >= 0:
            yield f"under {states[node.parent]}", state
        yield f"place {place}", state
        if node.text:
            yield f"look {look(nodes, node)}", state


class Potentials(NamedTuple):
    """Chances of states below a parent's state, and of what nodes show given their state."""

    below: list[list[float]]
    place: dict[str, list[float]]
    look: dict[str, list[float]]


def potentials(counts: dict[tuple[str, int], int]) -> Potentials:
    """Potentials from the counts of :func:`learnt_from`, with those of the examples added."""
    total = Counter(counts) + Counter(x for html in EXAMPLES for x in learnt_from(Page(html).nodes))

    def shares(kind: str, values: list[str], start: float) -> dict[str, list[float]]:
        sums = [sum(total[f"{kind} {v}", s] + start for v in values) for s in range(3)]
        return {v: [(total[f"{kind} {v}", s] + start) / sums[s] for s in range(3)] for v in values}

    looks = shares("look", LOOKS, TEXT_START)
    even = 1 / len(LOOKS)
    below = []
    for parent in (FRAME, OTHER, CONTENT):
        able = {FRAME: (FRAME, OTHER, CONTENT), OTHER: (OTHER,), CONTENT: (OTHER, CONTENT)}[parent]
        row = [total[f"under {parent}", s] + TEXT_START if s in able else 0.0 for s in range(3)]
        below.append([max(n / sum(row), LEAST_CHANGE) if n else 0.0 for n in row])
    return Potentials(
        below,
        shares("place", ["in", "beside", "other"], MARK_START) | {"": [1.0] * 3},
        # no look is so rare in a state that one text could settle the matter
        {v: [0.0, 0.9 * p[OTHER] + 0.1 * even, 0.9 * p[CONTENT] + 0.1 * even] for v, p in looks.items()},
    )


def marginals(nodes: list[Node], fit: Potentials) -> list[float]:
    """The chance of every node to be content, by messages up and down the tree."""
    below = fit.below
    own = []
    for node, place in zip(nodes, marked(nodes)):
        seen = fit.place[place]
        own.append([a * b for a, b in zip(seen, fit.look[look(nodes, node)])] if node.text else list(seen))
    own[0] = [1.0, 1e-9, 1e-9]  # the page itself is a frame
    up = [[1.0] * 3] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        f, o, c = own[i]
        message = [row[0] * f + row[1] * o + row[2] * c for row in below]
        top = max(message)
        up[i] = message = [m / top for m in message]
        held = own[nodes[i].parent]
        held[0], held[1], held[2] = held[0] * message[0], held[1] * message[1], held[2] * message[2]
        top = max(held)
        held[0], held[1], held[2] = held[0] / top, held[1] / top, held[2] / top
    # own[i] now holds everything seen at and below i; going down adds the rest of the page
    whole = sum(own[0])
    belief = [[x / whole for x in own[0]]]
    for i in range(1, len(nodes)):
        rest = [b / u if u else 0.0 for b, u in zip(belief[nodes[i].parent], up[i])]
        states = [own[i][s] * sum(rest[p] * below[p][s] for p in range(3)) for s in range(3)]
        whole = sum(states)
        belief.append([x / whole for x in states])
    return [b[CONTENT] for b in belief]


def main_text(html: str, fit: Potentials) -> str:
    """The texts of a page that are more likely content than not, in page order."""
    nodes = Page(html).nodes
    return "\n\n".join(node.text for node, p in zip(nodes, marginals(nodes, fit)) if node.text and p > 0.5)


def learn(pages: DataFrame) -> Potentials:
    """Potentials counted on all rows of ``pages`` whose ``html`` marks its article.

    The driver gets the sums only, one for every thing that is counted.
    """
    ship_by_value()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter(x for piece in pieces(batches, "html") for html in piece["html"] for x in learnt_from(Page(html.as_py()).nodes))
        names, states = zip(*total) if total else ((), ())
        arrays = [pa.array(names, pa.string()), pa.array(states, pa.int32()), pa.array(list(total.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["name", "state", "n"])

    rows = pages.where("html IS NOT NULL").select("html").mapInArrow(count, "name string, state int, n long")
    return potentials({(r.name, r.state): r.n for r in rows.groupBy("name", "state").agg(F.sum("n").alias("n")).collect()})


def extract_text(pages: DataFrame, fit: Potentials) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``, read from its ``html``.

    Blocks of text are joined by an empty line, white space within them is
    one space, and character references are decoded.  Null or empty pages, and
    pages without content, have an empty text.  Repeated rows stay, other columns
    are ignored.
    """
    ship_by_value()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [main_text(html.as_py() or "", fit) for html in piece["html"]]
            yield pa.RecordBatch.from_arrays([piece["page_id"], piece["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters, by a model learnt from the same pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages, learn(pages)).withColumn("n_chars", F.length("text").cast("long"))
