"""Main text of web pages, by a tree-structured graphical model over each page's elements.

Every block element and every stretch of text within one is a node that is either content or not. What a node looks
like (its tag, the words in its class and id, a text's length, links and punctuation) speaks for one or the other; a
potential between parent and child says how content goes on or ends along the tree. Messages passed from the leaves to
the root and back give each node's exact probability, and texts that are more likely content are kept in page order.

The potentials are learned from labelled pages. Pages that mark their article with ``<article>`` or ``<main>`` label
themselves: what lies inside is content, except for elements that are navigation, notices, comments and the like. What
is learned from them carries over to pages without such marks. Only a fixed number of counts leaves each task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.text import chunks

# Comments, elements whose content is no text, and tags. An unclosed element of the second kind runs to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*+)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>|<[!?][^>]*+>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")

# Element kinds; elements not named here are inline and only part of their block's text.
KINDS = ("text", "page", "region", "article", "aside", "heading", "paragraph", "list", "table")
_KIND = {tag: k for k, tags in enumerate((
    "", "html body", "div section figure fieldset details center", "article main",
    "nav header footer aside form dialog menu button head title address", "h1 h2 h3 h4 h5 h6",
    "p blockquote pre figcaption", "ul ol li dl dt dd", "table thead tbody tfoot tr td th caption")) for tag in tags.split()}
# Words in class, id and role that name a part of a page which isn't the article, and words that name the article.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus "
    "footer form gdpr header login menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_PARTS = frozenset("article body content entry main post story text".split())
# Elements that a start tag closes when they are still open directly above it.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

# Feature values per node: kind, whether its names suit an article, and for texts length, share of links and end.
SIZES = (len(KINDS), 2, 6, 4, 3)
LABELS = 2
# Share of a label's nodes added to each count, as labelled pages don't show everything that an article may hold.
PRIOR = 0.01
# Log-potentials of what the labels rule out by definition (content in navigation, comments and the like, or an
# article interrupted by anything else), and of an article element that isn't content.
NEVER, HARDLY = -1e6, -1e3


def parse(page: str) -> tuple[list[tuple], list[str]]:
    """Nodes (parent, depth, features, label) in page order, and the text of each text node.

    The label is 1 inside an article's own text and 0 elsewhere; pages without an article element have label 0 only.
    """
    nodes, texts = [(-1, 0, (1, 0, 0, 0, 0), 0)], []
    stack = [("", 0, 0, False)]  # tag, node, label, other part
    open_tags: dict[str, int] = {}
    run, linked, in_link, at = [], 0, False, 0

    def flush() -> None:
        nonlocal linked
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            run.clear()
            if text:
                size, (_, parent, label, _) = len(text), stack[-1]
                links = min(3, int(3 * linked / size) if linked < size else 3)
                nodes.append((parent, len(stack), (0, 0, min(5, size.bit_length() // 2), links,
                                                   1 if text[-1] in ".!?:;\"”»…" else 2), label))
                texts.append(text)
            linked = 0

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            run.append(page[at:mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        closing, tag, rest = mark[2], mark[3], mark[4]
        if tag is None:
            continue
        tag = tag.lower()
        kind = _KIND.get(tag)
        if kind is None:
            if tag in ("br", "hr", "img", "input"):
                run.append(" ")
            elif tag == "a":
                in_link = not closing
            continue
        flush()
        if closing:
            if open_tags.get(tag):
                while True:
                    name = stack.pop()[0]
                    open_tags[name] -= 1
                    if name == tag:
                        break
            continue
        closes = _CLOSES.get(tag, {"p"})
        while stack[-1][0] in closes:
            open_tags[stack.pop()[0]] -= 1
        part = 0
        if rest and kind not in (1, 3):  # a body or an article isn't a comment because its class says "comments-open"
            words = {w for groups in _NAMES.findall(rest) for w in _LETTERS.findall("".join(groups).lower())}
            kind, part = (4, 0) if words & OTHER_PARTS else (kind, int(bool(words & ARTICLE_PARTS)))
        _, parent, label, other = stack[-1]
        other = other or kind == 4
        label = int((label or kind == 3) and not other)
        nodes.append((parent, len(stack), (kind, part, 0, 0, 0), label))
        stack.append((tag, len(nodes) - 1, label, other))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    run.append(page[at:])
    flush()
    return nodes, texts


def _forest(pages: list[str]) -> tuple[np.ndarray, ...]:
    """Nodes of several pages as arrays: parent, depth, features, label, page; and their texts."""
    parsed, base = [parse(p) for p in pages], 0
    parent, depth, features, label, page, texts = [], [], [], [], [], []
    for k, (nodes, found) in enumerate(parsed):
        up, deep, looks, labels = zip(*nodes)
        parent += [-1 if p < 0 else p + base for p in up]
        depth += deep
        features += looks
        label += labels
        page += [k] * len(nodes)
        texts += found
        base += len(nodes)
    return np.array(parent), np.array(depth), np.array(features).reshape(-1, len(SIZES)), np.array(label), np.array(page), texts


def count(pages: list[str]) -> np.ndarray:
    """Counts over the labelled pages: each feature's values by label, then child labels by parent label."""
    parent, _, features, label, page, _ = _forest(pages)
    marked = np.isin(page, page[label == 1])
    out = [np.bincount(features[marked, k] * LABELS + label[marked], minlength=n * LABELS) for k, n in enumerate(SIZES)]
    child = marked & (parent >= 0)
    return np.concatenate([*out, np.bincount(label[parent[child]] * LABELS + label[child], minlength=LABELS ** 2)])


def potentials(counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Log-potentials of feature values and of (parent label, child label), from counts."""
    tables = [t.reshape(-1, LABELS) + 0.5 for t in np.split(counts, np.cumsum([n * LABELS for n in SIZES]))]
    looks = [np.log(t / t.sum(axis=0) + PRIOR) for t in tables[:-1]]
    looks[0][KINDS.index("aside"), 1], looks[0][KINDS.index("article"), 0] = NEVER, HARDLY
    links = np.log(tables[-1] / tables[-1].sum(axis=1, keepdims=True))
    links[1, 0] = NEVER
    return looks, links


def _through(belief: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Sum-product step: log of the sum over the label on the side of ``belief`` of exp(belief + links)."""
    return np.logaddexp(belief[:, :1] + links[..., 0, :], belief[:, 1:] + links[..., 1, :])


def marginals(parent: np.ndarray, depth: np.ndarray, own: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Each node's probability of label 1, by messages up and then down the trees, one level at a time.

    ``own`` has each node's log-potentials, ``links`` those between its parent's label and its own.
    """
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
    up, sent = own.copy(), np.zeros_like(own)
    for level in reversed(levels):
        sent[level] = _through(up[level], links[level].transpose(0, 2, 1))
        np.add.at(up, parent[level], sent[level])
    full = up
    for level in levels:
        above = full[parent[level]] - sent[level]
        full[level] += _through(above - above.max(axis=1, keepdims=True), links[level])
    return 1 / (1 + np.exp(np.clip(full[:, 0] - full[:, 1], -500, 500)))


def extract(pages: list[str], looks: list[np.ndarray], links: np.ndarray) -> list[str]:
    """The main text of each page."""
    parent, depth, features, _, page, texts = _forest(pages)
    own = sum(table[features[:, k]] for k, table in enumerate(looks))
    text = np.flatnonzero(features[:, 0] == 0)
    # A text is what its block is; other parts of the page may stand anywhere, and nothing within them is content.
    other = features[:, 0] == KINDS.index("aside")
    case = np.select([other, features[:, 0] == 0, other[parent]], [3, 2, 1], 0)
    between = np.stack([links, links + [[0, NEVER], [0, 0]], [[0, NEVER], [NEVER, 0]], np.zeros((2, 2))])[case]
    content = marginals(parent, depth, own, between)[text] > 0.5
    out = [[] for _ in pages]
    for k in np.flatnonzero(content).tolist():
        out[page[text[k]]].append(texts[k])
    return [" ".join(blocks) for blocks in out]


def train(pages: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Potentials from all pages (``html``) that label themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count(p.column("html").to_pylist()) for p in chunks(batches, "html"))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"slot": np.arange(len(total)), "n": total})

    rows = (pages.select("html").where("html is not null").mapInArrow(run, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(sum(SIZES) * LABELS + LABELS ** 2)
    for slot, n in rows:
        counts[slot] = n
    return potentials(counts)


def main_texts(pages: DataFrame, model: tuple[list[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page (``page_id``, ``url``, ``html``); by default trained on them.

    White space within a block becomes one space and blocks are joined by one space. A null or empty page, or one
    without content, has an empty text.
    """
    looks, links = model or train(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = extract([p or "" for p in part.column("html").to_pylist()], looks, links)
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
