"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is read as a flat row of text blocks. Each block is described by its own and its
neighbours' word counts and link densities, and by the page parts that surround it. A
decision tree, trained on a table of labelled blocks, tells content from everything else.

Classes and ids say what an element is. Comments, adverts and notices are no content however
long they are, and so are sidebars and widgets that are plainly named so. Compound names are
weaker evidence, since layouts name their wrappers after sidebars and widgets too. Such a name
counts by how much of the page's unlinked text it covers: a sidebar has little of it, a
wrapper around the article nearly all. Headers hold either the site's name or a headline; what
follows the header tells them apart.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|title|template|noscript|textarea|select|option|svg|iframe|object)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
OTHER_PARTS = frozenset("nav footer aside form dialog button menu".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
OTHER_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|comment-?list|comments?|replies|respond|disqus|nav\w*|menu|"
    r"breadcrumbs?|header|masthead|footer|side-?bar|complementary|contentinfo|related|recommended|share|sharing|social|subscribe|newsletter|"
    r"login|signup|search|popup|modal|overlay|pagination|pager|widget)(?![a-z])",
    re.I,
)
#: Parts that are never content, whatever else the name says.
FIRM_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|comment-?list|comments?|replies|respond|disqus)(?![a-z])", re.I
)
#: States of a page that themes put on its wrapper.
STATES = re.compile(r"comments?[-_](?:\w+[-_])?(?:open|closed|enabled|disabled|on|off)\b", re.I)
HEADER_NAMES = frozenset({"header", "masthead"})

FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after", "in_other_part", "in_article", "in_header", "name_cover")

#: Labelled blocks made up for training: the features above up to in_article, then 1 for content.
LABELLED_BLOCKS = (
    # Headline, short and long paragraphs of an article
    (7, 0.0, 3, 0.0, 60, 0.0, 0, 1, 1), (60, 0.0, 7, 0.0, 45, 0.1, 0, 1, 1), (2, 0.0, 45, 0.0, 80, 0.0, 0, 1, 1),
    (80, 0.1, 2, 0.0, 1, 0.0, 0, 1, 1), (1, 0.0, 80, 0.0, 9, 1.0, 0, 1, 1), (12, 0.5, 30, 0.0, 25, 0.0, 0, 1, 1),
    (5, 1.0, 40, 0.0, 30, 0.0, 0, 1, 1), (1, 0.0, 2, 0.0, 6, 0.0, 0, 1, 1), (25, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    # Linked paragraphs and lists of sources in an article
    (5, 1.0, 40, 0.0, 3, 0.0, 0, 1, 1), (4, 1.0, 3, 1.0, 4, 1.0, 0, 1, 1), (12, 0.8, 30, 0.0, 0, 0.0, 0, 1, 1),
    # Text of pages without an article element
    (45, 0.0, 6, 0.0, 50, 0.0, 0, 0, 1), (50, 0.1, 45, 0.0, 30, 0.0, 0, 0, 1), (30, 0.2, 50, 0.1, 4, 1.0, 0, 0, 1),
    (6, 0.0, 4, 1.0, 45, 0.0, 0, 0, 1), (9, 0.0, 60, 0.0, 50, 0.0, 0, 0, 1), (20, 0.0, 3, 1.0, 25, 0.0, 0, 0, 1),
    (8, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (16, 0.0, 0, 0.0, 3, 1.0, 0, 0, 1),
    # Link lists and lone links outside an article
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 20, 0.0, 0, 0, 0),
    (12, 0.9, 10, 1.0, 11, 1.0, 0, 0, 0), (15, 0.6, 40, 0.0, 3, 1.0, 0, 0, 0), (4, 0.8, 30, 0.0, 0, 0.0, 0, 0, 0),
    (1, 1.0, 0, 0.0, 60, 0.0, 0, 0, 0), (2, 1.0, 1, 1.0, 80, 0.0, 0, 0, 0), (3, 0.7, 2, 1.0, 45, 0.1, 0, 0, 0),
    # Menus, adverts, notices, forms, footers and comments
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 8, 0.0, 1, 0, 0), (8, 0.0, 2, 1.0, 7, 0.0, 1, 0, 0),
    (35, 0.0, 2, 1.0, 7, 0.0, 1, 0, 0), (14, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0), (50, 0.0, 14, 0.0, 40, 0.0, 1, 0, 0),
    (40, 0.1, 50, 0.0, 3, 0.0, 1, 1, 0), (6, 0.0, 30, 0.0, 45, 0.0, 1, 1, 0), (3, 1.0, 40, 0.0, 5, 1.0, 1, 1, 0),
    (25, 0.0, 25, 0.0, 25, 0.0, 1, 0, 0), (90, 0.0, 80, 0.0, 70, 0.0, 1, 1, 0), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1, 0),
)

#: Labelled blocks of headers, in the same form; the block after is the first one behind the header.
LABELLED_HEADERS = (
    # Headlines and bylines
    (7, 0.0, 0, 0.0, 60, 0.0, 0, 0, 1), (9, 0.0, 2, 1.0, 40, 0.1, 0, 0, 1), (4, 0.0, 7, 0.0, 60, 0.0, 0, 0, 1), (1, 0.0, 1, 1.0, 30, 0.0, 0, 0, 1),
    # Names and mottos of sites
    (2, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0), (7, 0.0, 2, 0.0, 8, 0.0, 0, 0, 0), (3, 0.0, 0, 0.0, 12, 0.0, 0, 0, 0), (9, 0.0, 1, 1.0, 1, 0.0, 0, 0, 0),
    (2, 1.0, 0, 0.0, 60, 0.0, 0, 0, 0), (1, 1.0, 1, 1.0, 9, 0.0, 0, 0, 0), (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0),
)


def training_table() -> np.ndarray:
    """All labelled blocks, each also as it looks where a name instead of an element marks the part."""
    rows = []
    for *features, other, article, label in LABELLED_BLOCKS:
        rows.append((*features, other, article, 0, 1.0, label))
        if other or label:
            rows.append((*features, 0, article, 0, 0.5 if other else 0.7, label))
    rows += [(*features, 1, 1.0, label) for *features, label in LABELLED_HEADERS]
    return np.array(rows, float)


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A binary tree of (feature, limit, up to the limit, above it) with least Gini impurity."""
    if len(set(labels.tolist())) == 1:
        return bool(labels[0])
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            sides = (labels[rows[:, feature] <= limit], labels[rows[:, feature] > limit])
            splits.append((sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), feature, float(limit)))
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = min(splits)
    low = rows[:, feature] <= limit
    return feature, limit, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def is_content(tree: tuple | bool, block: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return tree


def text_blocks(page: str | None) -> list[tuple[str, int, int, bool, bool, int, frozenset[str]]]:
    """(text, words, linked words, in another page part, in an article, number of its header or 0, names of other parts) of each text block."""
    page, blocks = page or "", []
    texts: list[str] = []
    parts: list[tuple[str, bool, int, frozenset[str]]] = []
    linked, in_link, position = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            in_article = any(part[0] in ("article", "main") for part in parts)
            names = frozenset().union(*(part[3] for part in parts))
            header = next((part[2] for part in parts if part[2]), 0)
            blocks.append((text, len(text.split()), linked, any(part[1] for part in parts), in_article, header, names))
        texts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            texts.append(text)
            linked += len(text.split()) if in_link else 0

    for mark in MARKUP.finditer(page):
        add(page[position : mark.start()])
        position = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["close"]
        if not tag or tag in INLINE:
            continue
        close_block()
        if tag in VOID or tag in OPEN_ENDED or tag in ("html", "body"):
            continue
        if not mark["close"]:
            names = _other_names(tag, mark["attributes"])
            in_article = any(part[0] == "article" for part in parts)
            is_header = not in_article and (tag == "header" or not names.isdisjoint(HEADER_NAMES))
            other = tag in OTHER_PARTS or bool(names) and _is_other(mark["attributes"])
            parts.append((tag, other, position if is_header else 0, names - HEADER_NAMES))
        elif any(tag == part[0] for part in parts):
            while parts.pop()[0] != tag:
                pass
            in_link = False
    add(page[position:])
    close_block()
    return blocks


def _names(attributes: str) -> str:
    """An element's classes, id and role, without those that name what it has or lacks."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes))
    return STATES.sub("", re.sub(r"\b(?:has|no|with|without)-[\w-]+", "", names))


def _is_other(attributes: str) -> bool:
    """Whether a name says for certain that the element is no content."""
    names = _names(attributes)
    plain = (OTHER_NAMES.fullmatch(name) for name in names.split() if name.lower() not in HEADER_NAMES)
    return bool(FIRM_NAMES.search(names)) or any(plain)


def _other_names(tag: str, attributes: str) -> frozenset[str]:
    """Words in an element's class, id and role that usually name something else than content."""
    if "=" not in attributes or tag == "main" or re.fullmatch("h[1-6]", tag):
        return frozenset()
    names = _names(attributes)
    return frozenset(name.lower() for name in OTHER_NAMES.findall(names)) if names else frozenset()


def described_blocks(page: str | None) -> Iterator[tuple[str, tuple[float, ...]]]:
    """Each text block of a page with its features."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((words, min(1.0, linked / words)) for _, words, linked, *_ in blocks), (0, 0.0)]
    covered: Counter[str] = Counter()
    for _, words, linked, *_, names in blocks:
        covered.update(dict.fromkeys(names, max(0, words - linked)))
    total = max(1, sum(max(0, words - linked) for _, words, linked, *_ in blocks))
    after = list(range(1, len(blocks) + 1))
    for n in range(len(blocks) - 2, -1, -1):
        if blocks[n][5] and blocks[n][5] == blocks[n + 1][5]:
            after[n] = after[n + 1]
    for n, (text, _, _, other, article, header, names) in enumerate(blocks):
        cover = min((covered[name] / total for name in names), default=1.0)
        yield text, (*sizes[n + 1], *sizes[n], *sizes[after[n] + 1], other, article, header > 0, cover)


def content_reader() -> Callable[[str | None], str]:
    """A function from a page to its main text, one line for each block of content."""
    table = training_table()
    tree = train_tree(table[:, :-1], table[:, -1])

    def read(page: str | None) -> str:
        return "\n".join(text for text, features in described_blocks(page) if is_content(tree, features))

    return read


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the main text of each, from the whole page.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by a line break. Null and empty pages, and pages without content,
    give an empty text. Broken markup is read as far as it goes. Repeated rows are repeated.

    Replaces ``html_column`` by ``text``; another column of that name is lost.
    """

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = content_reader()
        for batch in batches:
            yield batch.map(read, na_action=None)

    return pages.withColumn("text", of_batch(F.col(html_column).cast("string"))).drop(html_column if html_column != "text" else "")
