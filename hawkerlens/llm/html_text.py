"""Main text of web pages from flat text blocks.

A page is cut into blocks of text between block-level tags. A small decision
tree, trained on the labelled blocks below, tells article text from the rest by
each block's word count and link density, those of its neighbours, whether the
tags around it say article or page furniture, and how much other text there is
beside an element that is named like furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<svg(?=[\s/>])(?:\"[^\"<]*\"|'[^'<]*'|[^>\"'/]|/(?!>))*+/>"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|select)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"<]*\"|'[^'<]*'|[^>])*+)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HREF = re.compile(r"(?:^|[\s\"'/])href\s*=", re.I)
# Thai, Lao, Burmese and Khmer letters, kana and Han characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_NAME_PARTS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

# Tags that do not interrupt a line of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# Elements that hold page furniture, and those that hold the article.
FURNITURE_TAGS = frozenset("head nav header footer aside menu dialog button".split())
ARTICLE_TAGS = frozenset("article main".split())
# Words in class, id and role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promoted promotion related replies "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Elements without content, and paragraphs, which end where the next block starts.
_UNNESTED_TAGS = frozenset("area base col embed hr input link meta p param source track".split())

FURNITURE, NEUTRAL, ARTICLE = -1, 0, 1

# Blocks labelled by hand: markup, share of text beside the named element around
# it, words and link density of the block, of the one before and of the one
# after, and whether it is article text.
LABELLED_BLOCKS = (
    # Article markup: headings, short and long paragraphs, also with some links.
    (ARTICLE, 0.0, 9, 0.0, 12, 0.0, 80, 0.0, True), (ARTICLE, 0.0, 1, 0.0, 9, 0.0, 60, 0.0, True),
    (ARTICLE, 0.0, 85, 0.02, 9, 0.0, 40, 0.0, True), (ARTICLE, 0.0, 3, 0.0, 0, 0.0, 10, 0.3, True),
    (ARTICLE, 0.0, 42, 0.1, 85, 0.0, 7, 0.0, True), (ARTICLE, 0.0, 14, 0.5, 60, 0.0, 33, 0.0, True),
    (ARTICLE, 0.0, 240, 0.0, 1, 1.0, 8, 0.4, True), (ARTICLE, 0.0, 6, 0.0, 1, 1.0, 0, 0.0, True),
    (ARTICLE, 0.0, 4, 0.0, 1, 1.0, 18, 0.0, True), (ARTICLE, 0.1, 3, 0.0, 1, 1.0, 2, 1.0, True),
    (ARTICLE, 0.2, 20, 0.6, 9, 0.5, 6, 0.8, True),
    # Lists of short items, such as ingredients or cells of a table.
    (ARTICLE, 0.0, 3, 0.0, 4, 0.0, 3, 0.0, True), (ARTICLE, 0.0, 9, 0.0, 5, 0.0, 1, 0.0, True),
    (ARTICLE, 0.0, 1, 0.0, 9, 0.0, 3, 0.0, True), (ARTICLE, 0.0, 7, 0.0, 12, 0.0, 6, 0.0, True),
    (ARTICLE, 0.0, 2, 0.0, 3, 0.0, 0, 0.0, True), (ARTICLE, 0.0, 6, 0.1, 4, 0.5, 2, 1.0, True),
    (ARTICLE, 0.0, 8, 0.0, 6, 0.0, 5, 0.2, True), (ARTICLE, 0.2, 4, 0.0, 7, 0.0, 2, 0.0, True),
    # Blocks of links inside it lead elsewhere: adverts, other articles, tags.
    (ARTICLE, 0.0, 5, 1.0, 70, 0.0, 54, 0.0, False), (ARTICLE, 0.0, 2, 1.0, 31, 0.1, 0, 0.0, False),
    (ARTICLE, 0.0, 2, 1.0, 2, 1.0, 3, 1.0, False), (ARTICLE, 0.0, 1, 1.0, 4, 0.6, 1, 1.0, False),
    (ARTICLE, 0.1, 9, 0.9, 2, 1.0, 30, 0.7, False), (ARTICLE, 0.0, 24, 1.0, 66, 0.0, 48, 0.0, False),
    # Furniture markup: menus, adverts, notices, comments, footers.
    (FURNITURE, 0.0, 1, 1.0, 0, 0.0, 1, 1.0, False), (FURNITURE, 0.0, 1, 1.0, 1, 1.0, 1, 1.0, False),
    (FURNITURE, 0.0, 2, 1.0, 1, 1.0, 14, 0.0, False), (FURNITURE, 0.0, 12, 0.0, 1, 1.0, 9, 0.0, False),
    (FURNITURE, 0.0, 64, 0.0, 30, 0.0, 25, 0.0, False), (FURNITURE, 0.0, 9, 0.4, 52, 0.0, 0, 0.0, False),
    (FURNITURE, 0.0, 28, 0.1, 77, 0.0, 31, 0.0, False), (FURNITURE, 0.0, 120, 0.0, 4, 0.0, 90, 0.0, False),
    (FURNITURE, 0.0, 5, 0.0, 3, 0.0, 80, 0.0, False), (FURNITURE, 0.0, 17, 0.0, 110, 0.0, 2, 1.0, False),
    # No telling markup: long text with few links is the article.
    (NEUTRAL, 0.0, 70, 0.0, 8, 0.0, 55, 0.0, True), (NEUTRAL, 0.0, 55, 0.05, 70, 0.0, 90, 0.0, True),
    (NEUTRAL, 0.0, 33, 0.1, 2, 1.0, 48, 0.0, True), (NEUTRAL, 0.0, 26, 0.0, 60, 0.0, 3, 1.0, True),
    (NEUTRAL, 0.0, 130, 0.2, 5, 0.0, 4, 0.0, True), (NEUTRAL, 0.0, 19, 0.0, 44, 0.0, 61, 0.0, True),
    (NEUTRAL, 0.0, 38, 0.0, 1, 1.0, 2, 1.0, True), (NEUTRAL, 0.0, 22, 0.0, 0, 0.0, 0, 0.0, True),
    (NEUTRAL, 0.0, 60, 0.5, 50, 0.0, 41, 0.0, True), (NEUTRAL, 0.1, 24, 0.5, 33, 0.0, 4, 0.0, True),
    # So are its first and last paragraph, with a menu before or after them.
    (NEUTRAL, 0.0, 24, 0.0, 22, 0.0, 1, 1.0, True), (NEUTRAL, 0.0, 57, 0.0, 40, 0.0, 1, 1.0, True),
    (NEUTRAL, 0.0, 95, 0.0, 1, 1.0, 1, 1.0, True), (ARTICLE, 0.0, 31, 0.0, 44, 0.0, 1, 1.0, True),
    (NEUTRAL, 0.0, 46, 0.0, 2, 1.0, 3, 0.0, True), (NEUTRAL, 0.0, 18, 0.1, 35, 0.0, 1, 1.0, True),
    # Short blocks belong to it beside long text: headings, one-line paragraphs.
    (NEUTRAL, 0.0, 6, 0.0, 1, 1.0, 72, 0.0, True), (NEUTRAL, 0.0, 8, 0.0, 57, 0.0, 64, 0.0, True),
    (NEUTRAL, 0.0, 3, 0.0, 48, 0.0, 35, 0.0, True), (NEUTRAL, 0.0, 1, 0.0, 66, 0.0, 29, 0.0, True),
    (NEUTRAL, 0.0, 10, 0.0, 41, 0.1, 12, 0.0, True), (NEUTRAL, 0.0, 7, 0.0, 3, 1.0, 41, 0.0, True),
    (NEUTRAL, 0.0, 9, 0.0, 37, 0.0, 7, 0.0, True),
    # So do short lines on a page that has nothing else.
    (NEUTRAL, 0.0, 2, 0.0, 0, 0.0, 3, 0.0, True), (NEUTRAL, 0.0, 3, 0.0, 2, 0.0, 0, 0.0, True),
    (NEUTRAL, 0.0, 5, 0.0, 0, 0.0, 0, 0.0, True),
    # Links and short lines among short lines do not.
    (NEUTRAL, 0.0, 1, 1.0, 0, 0.0, 1, 1.0, False), (NEUTRAL, 0.0, 2, 1.0, 1, 1.0, 2, 1.0, False),
    (NEUTRAL, 0.0, 3, 1.0, 2, 1.0, 64, 0.0, False), (NEUTRAL, 0.0, 30, 0.9, 2, 1.0, 20, 0.8, False),
    (NEUTRAL, 0.0, 45, 0.8, 70, 0.0, 5, 0.5, False), (NEUTRAL, 0.0, 12, 0.7, 50, 0.0, 44, 0.0, False),
    (NEUTRAL, 0.0, 4, 0.0, 1, 1.0, 1, 1.0, False), (NEUTRAL, 0.0, 5, 0.0, 2, 0.5, 6, 0.2, False),
    (NEUTRAL, 0.0, 7, 0.0, 9, 0.6, 0, 0.0, False), (NEUTRAL, 0.0, 3, 0.0, 4, 0.0, 2, 1.0, False),
    (NEUTRAL, 0.0, 8, 0.2, 3, 1.0, 5, 0.0, False), (NEUTRAL, 0.0, 6, 0.6, 80, 0.0, 1, 1.0, False),
    # Inside an element named like furniture, beside the article: comments, notices.
    (ARTICLE, 0.6, 12, 0.0, 4, 0.0, 3, 1.0, False), (ARTICLE, 0.4, 75, 0.0, 5, 0.0, 40, 0.0, False),
    (NEUTRAL, 0.95, 31, 0.0, 66, 0.0, 58, 0.0, False), (NEUTRAL, 0.7, 90, 0.0, 3, 0.5, 45, 0.0, False),
    (NEUTRAL, 0.4, 48, 0.0, 52, 0.0, 70, 0.0, False), (ARTICLE, 0.9, 6, 0.0, 80, 0.0, 64, 0.0, False),
    (ARTICLE, 0.98, 27, 0.1, 44, 0.0, 39, 0.0, False), (NEUTRAL, 0.5, 7, 0.0, 60, 0.0, 55, 0.0, False),
    # The same when hardly any text is left beside it: the name tells of the layout.
    (ARTICLE, 0.1, 12, 0.0, 4, 0.0, 3, 1.0, True), (ARTICLE, 0.2, 75, 0.0, 5, 0.0, 40, 0.0, True),
    (NEUTRAL, 0.05, 31, 0.0, 66, 0.0, 58, 0.0, True), (NEUTRAL, 0.2, 90, 0.0, 3, 0.5, 45, 0.0, True),
    (NEUTRAL, 0.2, 48, 0.0, 52, 0.0, 70, 0.0, True), (NEUTRAL, 0.1, 7, 0.0, 60, 0.0, 55, 0.0, True),
    (NEUTRAL, 0.1, 2, 1.0, 1, 1.0, 2, 1.0, False), (NEUTRAL, 0.2, 4, 0.0, 1, 1.0, 1, 1.0, False),
)


def _length(text: str) -> int:
    """Words of a text; where none are marked by spaces, two characters count as one."""
    return len(text.split()) + (0 if text.isascii() else len(_UNSPACED.findall(text)) // 2)


@dataclass
class Block:
    """One line of text with its markup, the named element around it, and the parts in links."""

    markup: int
    element: int
    parts: list[str] = field(default_factory=list)
    link_parts: list[str] = field(default_factory=list)

    def finish(self) -> tuple[str, int, int, int, int]:
        text = " ".join("".join(self.parts).split())
        words = _length(text)
        return text, words, min(words, sum(map(_length, self.link_parts))), self.markup, self.element


def _markup_of(tag: str, attributes: str) -> tuple[int, bool]:
    """What an element's tag and role say about its text, and whether it is only named like furniture."""
    if tag in FURNITURE_TAGS:
        return FURNITURE, False
    if tag == "form":
        # Some sites put the whole page into one form.
        return NEUTRAL, True
    found, named = ARTICLE if tag in ARTICLE_TAGS else NEUTRAL, False
    for match in _NAMES.finditer(attributes) if tag not in ("html", "body") else ():
        is_role = match[0].lower().startswith("role")
        for name in next(filter(None, match.groups()), "").split():
            parts = _NAME_PARTS.findall(_CAMEL.sub(" ", name).lower())
            # Names like "has-sidebar" describe the layout, not the element.
            if parts and parts[0] not in ("has", "no", "with", "without") and FURNITURE_NAMES.intersection(parts):
                if is_role:
                    return FURNITURE, False
                named = True
            if is_role and name.lower() in ARTICLE_TAGS:
                found = ARTICLE
    return found, named and found != ARTICLE


def _shares_beside(blocks: list[tuple[str, int, int, int, int]], parents: list[int]) -> list[float]:
    """For every named element, the share of the text that is beside it, not in it.

    Text beside it is that of the page and of the named elements around it, but
    not that of its named siblings. Links and furniture do not count. An
    element that wraps the whole page has 0, whatever its name.
    """
    own = [0] * len(parents)
    for _, words, links, markup, element in blocks:
        own[element] += words - links if markup != FURNITURE else 0
    inside, beside = own[:], [0] * len(parents)
    for k in range(len(parents) - 1, 0, -1):
        inside[parents[k]] += inside[k]
    for k in range(1, len(parents)):
        beside[k] = beside[parents[k]] + own[parents[k]]
    return [b / (b + i) if b else 0.0 for b, i in zip(beside, inside)]


def _without_asides(blocks: list[tuple[str, int, int, int, int]], parents: list[int],
                        forms: set[int]) -> list[tuple[str, int, int, int, int]]:
    """The blocks, with those in elements named like furniture marked as such if they stand beside the article.

    Such an element holds none of the text marked as article. A form may hold
    some of it, if it stands inside the article, but not all.
    """
    article = [0] * len(parents)
    for _, words, _, markup, element in blocks:
        article[element] += words if markup == ARTICLE else 0
    for k in range(len(parents) - 1, 0, -1):
        article[parents[k]] += article[k]
    aside = [False] * len(parents)
    for k in range(1, len(parents)):
        aside[k] = aside[parents[k]] or article[0] > article[k] and (k in forms or not article[k])
    return [(*block[:3], FURNITURE if aside[block[4]] else block[3], block[4]) for block in blocks]


def text_blocks(page: str) -> list[tuple[str, int, float, int, float]]:
    """Non-empty blocks in page order: text, words, link density, markup and share beside.

    Character references are decoded and white space becomes single blanks.
    The innermost element that says furniture or article decides the markup,
    except that nothing inside furniture is article. The share beside is that of
    the innermost element named like furniture, 0 without one.
    """
    blocks: list[tuple[str, int, int, int, int]] = []
    around: list[tuple[str, int, int]] = []
    parents, forms = [0], set()
    still_open: Counter[str] = Counter()
    markup, element, in_link, end = NEUTRAL, 0, False, 0
    block = Block(markup, element)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            block.parts.append(text)
            if in_link:
                block.link_parts.append(text)

    for token in _TOKEN.finditer(page):
        add(page[end:token.start()])
        end = token.end()
        if not token["tag"]:
            continue
        tag, closing = token["tag"].lower(), bool(token["end"])
        if tag in INLINE_TAGS:
            if tag == "a":
                in_link = not closing and bool(_HREF.search(token["attributes"]))
            if tag == "br":
                block.parts.append(" ")
            continue
        blocks.append(block.finish())
        in_link = in_link and not closing
        own, named = (NEUTRAL, False) if closing else _markup_of(tag, token["attributes"])
        inside = FURNITURE if FURNITURE in (markup, own) else own or markup, element
        if named:
            parents.append(element)
            inside = inside[0], len(parents) - 1
            if tag == "form":
                forms.add(inside[1])
        if closing and still_open[tag]:
            while True:
                name, markup, element = around.pop()
                still_open[name] -= 1
                if name == tag:
                    break
        elif not closing and tag not in _UNNESTED_TAGS:
            around.append((tag, markup, element))
            still_open[tag] += 1
            markup, element = inside
        block = Block(markup, element) if closing else Block(*inside)
    add(page[end:])
    blocks.append(block.finish())
    if len(parents) > 1:
        blocks = _without_asides(blocks, parents, forms)
    shares = _shares_beside(blocks, parents)
    return [(text, words, links / words, markup, shares[element]) for text, words, links, markup, element in blocks if text]


Tree = tuple | bool


def grow_tree(rows: np.ndarray, wanted: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree: (feature, threshold, tree up to it, tree above it) or a verdict.

    Splits where the Gini impurity falls most, half way between two values.
    """
    share = wanted.mean()
    if depth == 0 or share in (0.0, 1.0):
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(rows) - 1e-9, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(side.sum() * wanted[side].mean() * (1 - wanted[side].mean()) for side in (low, ~low))
            if impurity < best[0]:
                best = (impurity, (feature, float(threshold), low))
    if best[1] is None:
        return bool(share >= 0.5)
    feature, threshold, low = best[1]
    return feature, threshold, grow_tree(rows[low], wanted[low], depth - 1), grow_tree(rows[~low], wanted[~low], depth - 1)


def train_tree() -> Tree:
    """The tree for ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1] > 0)


def _decide(tree: Tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(page: str | None, tree: Tree) -> str:
    """The article's blocks, joined by an empty line; '' for a NULL or empty page."""
    blocks = text_blocks(page) if page else []
    edge = ("", 0, 0.0, NEUTRAL, 0.0)
    kept = (here[0] for before, here, after in zip([edge, *blocks], blocks, [*blocks[1:], edge])
            if _decide(tree, (here[3], here[4], here[1], here[2], before[1], before[2], after[1], after[2])))
    return "\n\n".join(kept)


def extract_text(page: str = "html") -> Column:
    """Column with the main text of a whole page."""
    tree = train_tree()
    column = F.pandas_udf(lambda pages: pages.map(lambda p: main_text(p, tree)).astype(object), "string")
    return column(F.coalesce(F.col(page), F.lit("")))
