"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that either belongs to the main text or
does not. A node's own markup and text speak for one of the two, and each parent
speaks for its children and they for it, as in a hidden Markov model on the page's
tree. Messages passed upward from the leaves and back downward (the sum-product
algorithm) give each node its exact marginal probability, and blocks of nodes that
are more likely main text than not are returned.

All probabilities are counts from labelled pages: half of their weight has the
corpus itself, as far as its markup says what is main text, and half a set of example
layouts, since a corpus from a few sites does not show every kind of frame.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that a model is trained on at most, chosen by a hash of their markup.
MAX_LABELLED = 4_000

#: Elements that start a block of their own. All others are part of the text around them.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset header footer nav aside form menu dialog button".split()
)
# No part gives back what it has read, and what is left open ends with the page, so long broken markup takes linear time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*+(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    # A head may lack its closing tag. If a block comes first, its elements are read one by one.
    rf"|<head\b[^<>]*+>[^<]*+(?:<(?!/?head\b|(?:{'|'.join(sorted(BLOCKS))})\b)[^<]*+)*+</head\s*>"
    r"|<title\b[^<>]*+>[^<]*+(?:<(?![a-z/!])[^<]*+)*+"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements made for what surrounds a text.
FRAME_TAGS = frozenset("header footer nav aside form menu dialog button fieldset".split())
#: Words in class, id and role names that tell a frame or a main text.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie disqus footer form header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
TEXT_WORDS = frozenset("article body content entry main post story text".split())
#: Frame words that also name subjects, as in ``share-price``, and words that only tell where or how a frame stands.
ORDINARY_WORDS = frozenset("form menu notice search share social".split())
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons container field group icon icons inner item items left link links list outer "
    "panel right row section top wrap wrapper".split()
)
_ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


class Node:
    """A block element: its place in the tree, what its markup says, and its text."""

    __slots__ = ("parent", "tag", "names", "length", "linked", "last")

    def __init__(self, parent: int, tag: str, names: frozenset[str]):
        self.parent, self.tag, self.names = parent, tag, names
        self.length = self.linked = 0
        self.last = ""


def name_words(value: str) -> Iterator[str]:
    """The words of class, id or role names.

    An ordinary word is left out where the rest of its name says that it is a subject.
    """
    for name in value.split():
        words = {word.lower() for word in _WORD.findall(name)}
        yield from words if words <= FRAME_WORDS | LAYOUT_WORDS else words - ORDINARY_WORDS


class TreeModel(NamedTuple):
    """Log odds of each observation, and P(main text) of each kind of element below its parent.

    ``below`` has the probability below a frame and below main text.
    """

    evidence: dict[str, float]
    below: dict[str, tuple[float, float]]


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its text blocks with their element.

    Character references are decoded and white space becomes single blanks. Closing
    tags may be missing: a new block ends an open paragraph, and a new list item,
    row or cell ends the one before.
    """
    nodes = [Node(-1, "", frozenset())]
    blocks: list[tuple[int, str]] = []
    path, links = [0], 0
    pending: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((path[-1], text))
            node = nodes[path[-1]]
            node.length += len(text)
            node.last = text[-1]

    for token in _TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text is not None:
            pending.append(text)
            if links:
                nodes[path[-1]].linked += len(text.strip())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token["close"] else 1
        elif tag in ("br", "hr"):
            pending.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        links = 0
        if token["close"]:
            at = next((k for k in range(len(path) - 1, 0, -1) if nodes[path[k]].tag == tag), 0)
            if at:
                del path[at:]
            continue
        if nodes[path[-1]].tag == "p":
            path.pop()
        if tag in _ENDS_BEFORE:
            for k in range(len(path) - 1, 0, -1):
                if nodes[path[k]].tag in _SCOPES[tag]:
                    break
                if nodes[path[k]].tag in _ENDS_BEFORE[tag]:
                    del path[k:]
                    break
        attributes = token["attributes"]
        names = frozenset()
        if attributes:
            found = _NAMES.findall(attributes)
            names = frozenset(w for _, a, b, c in found for w in name_words(a or b or c))
            if any(name.lower() == "hidden" for name, *_ in found):
                names |= {"modal"}
        nodes.append(Node(path[-1], tag, names))
        path.append(len(nodes) - 1)
    flush()
    return nodes, blocks


def kind(node: Node) -> str:
    """The kind of element that decides how a node follows its parent."""
    if node.tag in FRAME_TAGS:
        return "frame"
    if node.tag in ("article", "main"):
        return "text"
    return "heading" if node.tag[:1] == "h" and node.tag[1:].isdigit() else node.tag


def observations(node: Node) -> list[str]:
    """What a node's names and own text say about it."""
    seen = []
    if node.names & FRAME_WORDS:
        seen.append("named frame")
    elif node.names & TEXT_WORDS:
        seen.append("named text")
    if node.length:
        seen.append(f"length {min(node.length.bit_length(), 9)}")
        seen.append(f"linked {min(4 * node.linked // node.length, 4)}")
        seen.append("sentence" if node.last in ".!?…" else "no sentence")
    return seen


def marginals(nodes: list[Node], model: TreeModel) -> list[float]:
    """P(main text) of each node, given all observations of its page."""
    evidence, below = model
    count = len(nodes)
    follow = [below.get(kind(node), below[""]) for node in nodes]
    # Upward: what a node's subtree says about it, as a ratio of text to frame.
    up = [exp(max(-30.0, min(30.0, sum(evidence.get(o, 0.0) for o in observations(n))))) for n in nodes]
    message = [1.0] * count
    for k in range(count - 1, 0, -1):
        ratio, (rise, stay) = up[k], follow[k]
        message[k] = (stay * ratio + 1 - stay) / (rise * ratio + 1 - rise)
        parent = nodes[k].parent
        up[parent] = max(1e-30, min(1e30, up[parent] * message[k]))
    # Downward: the same for all that is not below the node.
    result = [0.0] * count
    for k in range(1, count):
        above = result[nodes[k].parent]
        odds, (rise, stay) = above / max(1 - above, 1e-30) / message[k], follow[k]
        prior = (stay * odds + rise) / ((1 - stay) * odds + 1 - rise)
        ratio = min(prior * up[k], 1e30)
        result[k] = ratio / (1 + ratio)
    return result


def main_text(page: str, model: TreeModel) -> str:
    """The blocks of a page that are more likely main text than not, a line each."""
    nodes, blocks = parse(page)
    likely = marginals(nodes, model)
    return "\n".join(text for node, text in blocks if likely[node] > 0.5)


def semantic_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes are main text by the page's own markup; None if it does not say.

    Main text is what stands in an element made or named as ``article`` or ``main``,
    and in none that is made or named for something else.
    """
    inside = [False] * len(nodes)
    for k, node in enumerate(nodes[1:], 1):
        frame = node.tag in FRAME_TAGS or node.names & FRAME_WORDS
        inside[k] = not frame and (inside[node.parent] or bool({"article", "main"} & {node.tag, *node.names}))
    return inside if any(inside) else None


def example_layouts() -> Iterator[str]:
    """Pages with every kind of frame around and inside a main text, made by a rule."""
    sentence, short = "Some words of a text. " * 8, "A short one."
    links = "<ul><li><a href='#'>One</a><li><a href='#'>Two more</a></ul>"
    inner = [f"<p>{short}</p>", links, f"<h3>Title</h3><p>{sentence}</p>", f"<div>{sentence}</div>", "<p><a href='#'>More of it</a></p>", short]
    kinds = [(tag, "") for tag in sorted(FRAME_TAGS)] + [("div", f" class='{word}'") for word in sorted(FRAME_WORDS)]
    frames = [f"<{tag}{name}>{inner[k % len(inner)]}</{tag}>" for k, (tag, name) in enumerate(kinds)]
    items = f"<ul><li>{short}</li><li>{sentence}</li></ul>"
    table = f"<table><tr><th>Name</th><td>{short}</td></tr></table>"
    quote = f"<blockquote><p>{sentence}</p></blockquote>"
    mains = [("article", ""), ("main", ""), ("div", " class='article'"), ("div", " id='main'")]
    for k, frame in enumerate(frames):
        tag, name = mains[k % len(mains)]
        text = f"<h1>A title</h1><p>{sentence}</p><p>{short}</p><p>No stop</p>" + (items, table, quote, f"<div><p>{sentence}</p></div>")[k % 4]
        before, after = frames[(k + 7) % len(frames)], "".join(frames[(k + m) % len(frames)] for m in (13, 23, 31))
        yield f"<body>{before}<div><{tag}{name}>{text}{frame}</{tag}>{after}</div></body>"


def _counted(pages: Iterable[str]) -> Counter:
    """How often nodes of either side have each observation and each kind of parent."""
    seen: Counter = Counter()
    for page in pages:
        nodes, _ = parse(page)
        labels = semantic_labels(nodes)
        for k, node in enumerate(nodes[1:] if labels else [], 1):
            for child in (kind(node), ""):
                seen[f"{'text' if labels[node.parent] else 'frame'} > {child}", labels[k]] += 1
            seen["nodes", labels[k]] += 1
            seen.update((o, labels[k]) for o in observations(node))
    return seen


def train(pages: DataFrame, html_col: str = "html", max_labelled: int = MAX_LABELLED) -> TreeModel:
    """Learn from pages whose markup tells their main text, and from the example layouts.

    At most ``max_labelled`` different pages are used, spread evenly by a hash of their
    markup. Without any labelled page the model knows the example layouts only.
    """
    known = pages.select(F.col(html_col).alias("page"), F.xxhash64(html_col).alias("order")).where("page is not null")
    # Only hashes are sorted; the pages stay where they are until the last one chosen is known.
    last = known.select("order").distinct().orderBy("order").limit(max_labelled).agg(F.max("order")).first()[0]
    chosen = known.where(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).select("page")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = _counted(page for batch in batches for page in batch["page"])
        yield pd.DataFrame([(what, bool(side), n) for (what, side), n in seen.items()], columns=["what", "is_text", "n"])

    counts = chosen.mapInPandas(count, "what string, is_text boolean, n long")
    rows = counts.groupBy("what", "is_text").agg(F.sum("n").alias("n")).collect()
    corpus = Counter({(row["what"], row["is_text"]): row["n"] for row in rows})
    sources = [c for c in (corpus, _counted(example_layouts())) if c]

    def rate(what: str, side: bool) -> float:
        return sum((c[what, side] + 0.5) / (c["nodes", side] + 1) for c in sources) / len(sources)

    def share(parent: str, child: str) -> float:
        what = f"{parent} > {child}"
        text, frame = (sum(c[what, side] / (c["nodes", True] + c["nodes", False]) for c in sources) for side in (True, False))
        return (text + 1e-5) / (text + frame + 2e-5)

    known = {what for c in sources for what, _ in c}
    # What is observed of one node is not independent, so each observation counts half.
    evidence = {what: log(rate(what, True) / rate(what, False)) / 2 for what in known if " > " not in what and what != "nodes"}
    children = {what.partition(" > ")[2] for what in known if " > " in what}
    return TreeModel(evidence, {child: (share("frame", child), share("text", child)) for child in children})


def extract(
    pages: DataFrame, model: TreeModel, id_col: str = "page_id", html_col: str = "html", url_col: str = "url"
) -> DataFrame:
    """Extract the main text of every page.

    Returns one row for each row of ``pages``: ``id_col, url_col`` and ``text``, with
    one line for each block in page order. The text is empty if the page is null,
    empty or has no main text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def read(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, shared.value) if page else "")

    return pages.select(id_col, url_col, read(html_col).alias("text"))
