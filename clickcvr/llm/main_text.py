"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text.  Simple clues (element names, class and id
words, the share of link text, length) give each block a score; its size is
the cost of labelling the block against the clues, and becomes a terminal
capacity.  Blocks next to each other, and more so blocks in one container,
should get the same label, which adds smoothness edges.  The minimum cut
separates content from boilerplate at the least total cost.

A NULL or empty page has an empty text.  Unclosed elements, stray end tags and
truncated pages are read as far as they go.  Repeated rows are repeated in the
result, and a page without an id keeps its text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
                  r"|<[!?][^>]*>", re.S)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_QUOTED = re.compile(r"""=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])", re.I)
_HIDING = re.compile(r"""\baria-hidden\s*=\s*["']?true\b|\bstyle\s*=[^>]*\bdisplay\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no text of the page.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas",
          "select", "textarea", "button", "title"}
# Those among them in which tags are plain text, so that only their own end tag ends them.
RAW = {"script", "style", "textarea", "title"}
# Elements that stay inside a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Blocks that hold no other blocks: the next block ends them.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "br", "hr", "input", "pre", "dt", "dd"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "header", "menu", "dialog"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disclaimer", "footer", "form", "header", "login",
    "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "reply", "search", "share", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# A class that says how a page is laid out around such a part, like "has-sidebar" or "ad-free".
LAYOUT_WORDS = {"free", "has", "hide", "is", "no", "not", "show", "with", "without"}

AGAINST, FOR = 6.0, 3.0
NEXT, SAME_PARENT = 0.3, 0.7


def clues(attrs: str) -> set[str]:
    """Words of the class, id and role names, without those of names that describe a layout."""
    words = set()
    for value in _HINT.findall(attrs):
        for name in value.strip("\"'").split():
            parts = {w.lower() for w in _WORD.findall(name)}
            if not parts & LAYOUT_WORDS:
                words |= parts
    return words


def is_hidden(attrs: str) -> bool:
    """Whether an element is hidden by an attribute of its own, not by a word in some value."""
    return bool(_HIDING.search(attrs) or _HIDDEN.search(_QUOTED.sub("", attrs)))


class Box:
    """An open element: what its clues say about the text inside."""

    __slots__ = ("tag", "against", "inside", "form", "size")

    def __init__(self, tag: str, attrs: str, parent: Box | None):
        words = clues(attrs) if attrs else set()
        content = tag in CONTENT_TAGS or bool(words & CONTENT_WORDS)
        self.tag = tag
        self.size = 0
        self.inside = content or (parent is not None and parent.inside)
        # An article inside a wrapper that is named after its sidebar is still an article.
        own = parent is None or tag in CONTENT_TAGS
        self.against = 0.0 if own else parent.against
        self.form = self if tag == "form" else None if own else parent.form
        bad = tag in BOILERPLATE_TAGS and not (tag == "header" and parent and parent.inside)
        if bad or words & BOILERPLATE_WORDS or (attrs and is_hidden(attrs)):
            self.against += AGAINST

    def score(self, page_size: int) -> float:
        """A form around most of the page's text is a wrapper, and says nothing about it."""
        against = self.against + (AGAINST if self.form and 2 * self.form.size <= page_size else 0)
        return (FOR if self.inside else 0.0) - against


def _end_of(tag: str, page: str, at: int) -> int | None:
    """Position after the next end tag of ``tag``."""
    close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
    return close.end() if close else None


def silent_ends(page: str) -> dict[int, int]:
    """Where silent elements end, by the position after their start tags.

    An end tag belongs to the last open element of its name, so elements that
    are never closed have no entry.  A self-closed ``svg`` ends at once.
    """
    ends, opened, at = {}, {}, 0
    while m := _TAG.search(page, at):
        at, tag = m.end(), (m[2] or "").lower()
        if tag in RAW and not m[1]:
            at = _end_of(tag, page, at) or len(page)
        elif tag in SILENT:
            if m[1]:
                if opened.get(tag):
                    ends[opened[tag].pop()] = at
            elif tag == "svg" and m[3].endswith("/"):
                ends[at] = at
            else:
                opened.setdefault(tag, []).append(at)
    return ends


def blocks_of(page: str) -> list[tuple[str, float, int]]:
    """Text, score and container number of every block, in page order."""
    root = Box("", "", None)
    stack, leaf = [root], None
    out, parts, linked, in_link = [], [], 0, False

    def flush():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            length, box = len(text), leaf or stack[-1]
            if box.form:
                box.form.size += length
            out.append((text, box, min(2.0, length / 200) - 4.0 * min(1.0, linked / length),
                        id(stack[-1])))
        parts.clear()
        linked = 0

    at, end = 0, len(page)
    ends = None
    keep = []  # closed containers stay alive, so that their ids stay unique
    while at < end:
        m = _TAG.search(page, at)
        piece = page[at:m.start()] if m else page[at:]
        if piece:
            parts.append(piece)
            if in_link:
                linked += len(piece)
        if not m:
            break
        at = m.end()
        tag = m[2]
        if not tag:
            continue
        tag, closing = tag.lower(), m[1]
        if tag in SILENT:
            if not closing:
                if tag in RAW:
                    at = _end_of(tag, page, at) or end
                elif tag == "head":
                    at = _end_of(tag, page, at) or at
                else:
                    ends = silent_ends(page) if ends is None else ends
                    at = ends.get(at, at)
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing
        elif tag == "br":
            parts.append(" ")
        else:
            flush()
            leaf, in_link = None, False
            if tag in LEAVES:
                if not closing and m[3]:
                    leaf = Box(tag, m[3], stack[-1])
            elif not closing:
                if not m[3].endswith("/"):
                    stack.append(Box(tag, m[3], stack[-1]))
            elif any(b.tag == tag for b in stack):
                while True:
                    keep.append(stack.pop())
                    if keep[-1].tag == tag:
                        break
    flush()
    size = sum(len(text) for text, *_ in out)
    return [(text, box.score(size) + own, parent) for text, box, own, parent in out]


def min_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the content side of the minimum cut.

    A positive score is the cost of labelling the node boilerplate, a negative
    one that of labelling it content; an edge costs its weight if its ends get
    different labels.  A node whose score outweighs all its edges is settled
    at once and its edges move to the neighbours' scores, which doesn't change
    the minimum; the flow decides the others.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    score, label = list(scores), [None] * len(scores)
    todo = deque(range(len(scores)))
    while todo:
        i = todo.popleft()
        if label[i] is None and abs(score[i]) >= sum(near[i].values()):
            label[i] = score[i] > 0
            for j, w in near[i].items():
                del near[j][i]
                score[j] += w if label[i] else -w
                todo.append(j)
            near[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest}
        room[source], room[sink] = {}, {}
        for i in rest:
            room[source][i], room[i][source] = max(score[i], 0.0), 0.0
            room[i][sink], room[sink][i] = max(-score[i], 0.0), 0.0
        while True:
            came = {source: source}
            queue = deque([source])
            while queue and sink not in came:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-9 and b not in came:
                        came[b] = a
                        queue.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
        for i in rest:
            label[i] = i in came
    return label


def main_text(page: str) -> str:
    """The content blocks of a page, joined by spaces."""
    blocks = blocks_of(page)
    edges, last = [], {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    kept = min_cut([b[1] for b in blocks], edges)
    return " ".join(b[0] for b, keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    # Ids travel as text, as pandas would round whole numbers beside a NULL.
    return pages.select(
        F.col("page_id").cast("string").alias("page_id"), "url",
        F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        run, "page_id string, url string, text string, n_chars long").withColumn(
        "page_id", F.col("page_id").cast("long"))
