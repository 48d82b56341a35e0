"""Main text of web pages from flat text blocks.

A page is cut into text blocks at block-level tags. A block is described by its
word count and link density, those of its neighbours, and whether an enclosing
element is an article or is named as page furniture. A decision tree fitted on
the small table below tells main text from the rest.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# words, link density, previous words, previous link density, next words, next
# link density, inside an article, inside page furniture -> main text
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 0 1 0
1 1.0 1 1.0 1 1.0 0 1 0
2 1.0 3 1.0 9 0.0 0 1 0
8 0.0 1 1.0 12 0.0 0 1 0
12 0.0 1 1.0 9 0.0 0 1 0
40 0.0 2 1.0 60 0.0 0 1 0
14 0.0 30 0.0 0 0.0 0 1 0
25 0.1 80 0.0 0 0.0 0 1 0
9 0.2 90 0.0 22 0.0 1 1 0
30 0.0 12 0.1 28 0.0 1 1 0
6 0.0 40 0.0 3 0.5 1 1 0
3 0.9 70 0.0 3 0.9 1 0 0
4 1.0 55 0.0 4 1.0 1 0 0
6 1.0 6 1.0 6 1.0 1 0 0
9 0.0 8 0.0 70 0.0 1 0 1
12 0.0 0 0.0 90 0.0 1 0 1
7 0.0 1 1.0 6 0.0 1 0 1
4 0.0 3 1.0 20 0.0 1 0 1
11 0.1 2 1.0 9 0.0 1 0 1
6 0.0 5 0.9 0 0.0 1 0 1
60 0.0 50 0.0 4 1.0 1 0 1
35 0.0 4 1.0 5 1.0 1 0 1
10 0.0 3 1.0 2 1.0 1 0 1
50 0.0 40 0.0 0 0.0 1 0 1
13 0.0 90 0.0 0 0.0 1 0 1
3 0.0 60 0.0 0 0.0 1 0 1
22 0.0 9 0.0 1 0.9 1 0 1
80 0.0 12 0.0 60 0.0 1 0 1
120 0.1 60 0.0 45 0.0 1 0 1
45 0.3 90 0.0 2 0.0 1 0 1
1 0.0 60 0.0 70 0.0 1 0 1
2 0.0 35 0.0 1 0.0 1 0 1
3 0.0 1 0.0 14 0.0 1 0 1
5 0.0 90 0.0 10 0.0 1 0 1
2 1.0 2 1.0 2 1.0 0 0 0
5 0.9 4 1.0 3 1.0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0
6 0.0 3 1.0 5 0.8 0 0 0
7 0.0 40 0.0 2 1.0 0 0 0
5 0.0 0 0.0 1 1.0 0 0 0
8 0.1 6 1.0 0 0.0 0 0 0
30 0.0 10 0.0 50 0.0 0 0 1
60 0.0 30 0.0 40 0.0 0 0 1
90 0.1 4 0.0 70 0.0 0 0 1
25 0.0 60 0.0 5 0.2 0 0 1
45 0.2 3 1.0 50 0.0 0 0 1
18 0.0 45 0.0 33 0.0 0 0 1
70 0.0 40 0.0 0 0.0 0 0 1
55 0.0 2 1.0 3 1.0 0 0 1
3 0.0 0 0.0 0 0.0 0 0 1
2 0.0 0 0.0 0 0.0 0 0 1
1 0.0 0 0.0 0 0.0 0 0 1
12 0.0 0 0.0 0 0.0 0 0 1
3 1.0 0 0.0 0 0.0 0 0 0
60 0.0 20 0.0 30 0.0 0 1 0
80 0.0 5 0.0 70 0.0 1 1 0
45 0.9 40 0.0 30 0.0 1 0 1
20 1.0 40 0.0 30 0.0 1 0 1
12 1.0 25 0.0 60 0.0 1 0 1
60 1.0 0 0.0 0 0.0 1 0 1
9 1.0 30 0.0 45 0.0 1 0 1
30 0.0 20 1.0 40 0.0 1 0 1
40 0.0 12 1.0 0 0.0 1 0 1
25 0.0 60 1.0 3 0.0 1 0 1
6 0.0 15 1.0 30 0.0 1 0 1
50 1.0 20 0.0 60 0.0 0 0 0
"""

FURNITURE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select", "fieldset"}
FURNITURE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "discussion",
    "disclaimer", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "recommended", "related", "replies", "reply", "responses", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that say little inside an article, where a search or a notice may be its subject.
ONLY_OUTSIDE = {"alert", "banner", "dialog", "disclaimer", "discussion", "header", "masthead", "menu", "notice", "search"}
# A class, id or role of just such a word marks what an element holds as text, whatever else it is called.
TEXT_NAMES = {"article", "content", "entry", "main", "post", "story"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = FURNITURE_TAGS | {"article", "body", "div", "header", "main", "ol", "section", "table", "ul"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>|<[a-z/!?][^>]*\Z", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[a-z]+")


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A binary decision tree by Gini impurity: a share, or (feature, limit, low, high)."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return float(share)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < limit
            cost = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or cost < best[0] - 1e-12:
                best = cost, feature, limit, low
    if best is None:
        return float(share)
    _, feature, limit, low = best
    return feature, float(limit), fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


def block_tree(table: str = LABELLED_BLOCKS):
    rows = np.array([line.split() for line in table.strip().splitlines()], dtype=float)
    return fit_tree(rows[:, :-1], rows[:, -1])


def is_main(tree, block: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if block[feature] < limit else high
    return tree >= 0.5


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """Flat blocks: text, words, link density, inside an article, inside furniture."""
    blocks, parts = [], []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    in_link, end = False, 0

    def add(text: str) -> None:
        if text:
            parts.append((text, in_link))

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
            if text:
                words = text.count(" ") + 1
                linked = len(html.unescape(" ".join(t for t, link in parts if link)).split())
                blocks.append((text, words, min(1.0, linked / words), *open_tags[-1][1:]))
            parts.clear()

    for m in MARKUP.finditer(page):
        add(page[end:m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag == "br":
            add(" ")
        if tag in INLINE_TAGS or tag == "br":
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
            if depth:
                del open_tags[depth:]
                in_link = False
        elif not m[4].endswith("/"):
            _, article, furniture = open_tags[-1]
            names = {name for found in NAMED.findall(m[4]) for name in "".join(found).lower().split()}
            parts_of_names = {part for name in names for part in NAME_PARTS.findall(name)}
            article = article or tag in ("article", "main")
            furniture = furniture or tag in FURNITURE_TAGS or tag == "header" and not article
            telling = FURNITURE_NAMES - ONLY_OUTSIDE if article else FURNITURE_NAMES
            furniture = furniture or (tag not in ("article", "main", "body") and not names & TEXT_NAMES
                                      and bool(parts_of_names & telling))
            open_tags.append((tag, article, furniture))
    add(page[end:])
    close()
    return blocks


def main_text(page: str, tree) -> str:
    """The blocks that the tree takes for main text, joined by line feeds."""
    blocks = text_blocks(page)
    around = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    return "\n".join(b[0] for i, b in enumerate(blocks)
                     if is_main(tree, (b[1], b[2], *around[i], *around[i + 2], b[3], b[4])))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    ``pages`` has the columns page_id, url and html; others are ignored. A null or
    empty page, and one without main text, gives an empty text. Repeated rows
    give repeated results.
    """
    tree = block_tree()

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
