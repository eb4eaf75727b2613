"""Main text of web pages: flat text blocks judged by a decision tree.

A page is cut into blocks at its block-level tags.  Each block has its number
of words and share of linked words, those of its neighbours, and what kind of
page region its markup names.  A small decision tree, trained here on labelled
example blocks, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Tags that don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is no text of the page.  Raw text without an end tag runs to the end of the page.
_RAW = "script|style|title|textarea|iframe"
_UNSEEN = frozenset("noscript template select svg object".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset("nav header footer aside form menu dialog button".split())
_CONTENT = (
    r"ads?|adverts?|advertisement|sponsored|promo|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related"
    r"|comments?|replies|reply|login|signup"
)
#: Classes of content beside the article; an ``article`` in it is a comment or a teaser.
_BESIDE = re.compile(rf"(?:^|[\s_-])(?:{_CONTENT})(?:$|[\s_-])", re.I)
_ONLY_BESIDE = re.compile(rf"(?:^|\s)(?:{_CONTENT})(?:$|\s)", re.I)
#: Classes of page regions, which a wrapper around the article may have too.
_REGION = re.compile(r"(?:^|[\s_-])(?:banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer)(?:$|[\s_-])", re.I)
#: Names that tell what a page has, lacks or is about, or a state, not what an element is.
_LAYOUT = re.compile(
    r"(?<!\S)(?:\S*[_-])?(?:has|with|without|no)[_-]\S*|(?<!\S)(?:category|tag|topic)[_-]\S*"
    r"|(?<!\S)\S*[_-](?:open|opened|closed|enabled|disabled|active|on|off)(?!\S)",
    re.I,
)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    rf"|<({_RAW})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_aside")


def _unseen(tags: list[re.Match]) -> dict[int, int]:
    """Places in ``tags`` where an unseen element starts, with that of its end tag; one without an end tag is empty."""
    begun: dict[str, list[int]] = {tag: [] for tag in _UNSEEN}
    out = {}
    for i, found in enumerate(tags):
        tag = (found[3] or "").lower()
        if tag not in _UNSEEN:
            continue
        if not found[2]:
            if tag != "svg" or not found[4].endswith("/"):
                begun[tag].append(i)
        elif begun[tag]:
            out[begun[tag].pop()] = i
    return out


def _page_forms(tags: list[re.Match]) -> set[int]:
    """Places in ``tags`` of forms that hold the page's article or heading."""
    out, holds = set(), False
    for i in range(len(tags) - 1, -1, -1):
        tag = (tags[i][3] or "").lower()
        if tag == "form":
            if holds and not tags[i][2]:
                out.add(i)
            holds = False
        elif tag in _MAIN or tag == "h1":
            holds = True
    return out


class Block(NamedTuple):
    text: str
    words: int
    links: float
    in_article: bool
    in_aside: bool


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order.

    The innermost element that names a region decides it: ``article`` and
    ``main``, or navigation, forms, adverts and the like by tag or by class.  A
    ``header`` within an article belongs to it.  An article within an aside is
    part of the aside, unless only the class of a wrapper around it names a page
    region.  A form around the whole page is no region.
    """
    page = page or ""
    out: list[Block] = []
    parts: list[str] = []
    words = linked = 0
    link = 0
    stack: list[tuple[str, str]] = []

    def end_block() -> None:
        nonlocal words, linked
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            region = stack[-1][1] if stack else ""
            out.append(Block(text, words, min(1.0, linked / words) if words else 0.0, region == "main", region in ("aside", "wrapper")))
        parts.clear()
        words = linked = 0

    def add(text: str) -> None:
        nonlocal words, linked
        if text:
            text = html.unescape(text)
            n = len(text.split())
            parts.append(text)
            words, linked = words + n, linked + n * (link > 0)

    at = 0
    tags = list(_MARKUP.finditer(page))
    unseen, page_forms, upto = _unseen(tags), _page_forms(tags), -1
    for i, found in enumerate(tags):
        if i <= upto:
            continue
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or found[1] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                link = 0 if found[2] else 1
            continue
        end_block()
        if i in unseen:
            upto = unseen[i]
            at = tags[upto].end()
        if found[1] or tag in _VOID or tag in _UNSEEN:
            continue
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in ("p", "dt", "dd", "tr", "td", "th", "option"):  # often left open
            if tag == "li":  # a new item ends the one before it in its list
                before = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ("li", "ul", "ol", "menu")), None)
                if before is not None and stack[before][0] == "li":
                    del stack[before:]
            region = stack[-1][1] if stack else ""
            names = _LAYOUT.sub("", " ".join(a or b or c for a, b, c in _LABEL.findall(found[4] or "")))
            if tag in _MAIN:
                region = "aside" if region == "aside" or _ONLY_BESIDE.search(names) else "main"
            elif i in page_forms or tag in ("html", "head", "body"):
                pass
            elif tag in _ASIDE and not (tag == "header" and region == "main") or _BESIDE.search(names):
                region = "aside"
            elif _REGION.search(names):
                region = "wrapper" if region in ("", "wrapper") else "aside"
            stack.append((tag, region))
    add(page[at:])
    end_block()
    return out


def features(found: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block; there is nothing before the first and after the last."""
    own = np.array([(b.words, b.links) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    region = np.array([(b.in_article, b.in_aside) for b in found], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)], region])


def examples(n: int, seed: int = 5) -> np.ndarray:
    """Labelled blocks of n made-up pages for training: ``FEATURES``, then 1 for main text.

    Half of the pages mark their article, and half their menus and footers.
    Paragraphs of any length may close an article.  A marked one may be a single
    short block, and have short or linked paragraphs anywhere.  Adverts, notices and comments
    are marked and as long as paragraphs.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        in_article, marked = rng.random() < 0.5, rng.random() < 0.5
        page: list[tuple[Block, int]] = []

        def put(low: int, high: int, links: float, main: bool = False, aside: bool = False) -> None:
            page.append((Block("", rng.randint(low, high), links, main and in_article, aside), int(main)))

        def asides() -> None:
            for _ in range(rng.choice((0, 0, 1, 3))):
                put(*rng.choice(((1, 12), (12, 50), (50, 200), (50, 200), (200, 2000))), rng.choice((0, 0, 0.1, 0.5, 1)), aside=True)

        for _ in range(rng.randrange(8)):
            put(1, 4, 1, aside=marked)
        asides()
        short = ((1, 3), (1, 12)) if in_article else ()
        linked = (0.5, 1) if in_article else ()
        if not in_article or rng.random() < 0.8:
            put(2, 12, 0, main=True)
        for _ in range(rng.randrange(10)):
            put(*rng.choice(((3, 12), (12, 50), (50, 200), (200, 2000), *short)), rng.choice((0, 0, 0.05, 0.2, *linked)), main=True)
            if rng.random() < 0.1:
                asides()
        put(*rng.choice(((12, 50), (50, 200), (200, 2000), *short)), rng.choice((0, 0, 0.1, *linked)), main=True)
        asides()
        for _ in range(rng.randrange(5)):
            put(2, 11, rng.choice((0.8, 1)), aside=marked)
        for _ in range(rng.randrange(3)):
            put(2, 9, rng.choice((0, 0.5, 1)), aside=marked)
        rows.append(np.column_stack([features([block for block, _ in page]), [label for _, label in page]]))
    return np.vstack(rows)


def grow(rows: np.ndarray, depth: int = 4):
    """A decision tree by Gini impurity: (feature, cutoff, at most, above), or the share of main text."""
    share = float(rows[:, -1].mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for cutoff in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cutoff
            impurity = sum(part.sum() * p * (1 - p) for part in (low, ~low) for p in [rows[part, -1].mean()])
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(cutoff), low)
    if best is None:
        return share
    _, feature, cutoff, low = best
    return feature, cutoff, grow(rows[low], depth - 1), grow(rows[~low], depth - 1)


def judge(tree, rows: np.ndarray) -> np.ndarray:
    """Which rows the tree takes for main text."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree >= 0.5)
    feature, cutoff, low, high = tree
    return np.where(rows[:, feature] <= cutoff, judge(low, rows), judge(high, rows))


@cache
def default_tree():
    return grow(examples(400), depth=8)


def main_text(page: str | None, tree=None) -> str:
    """The article's blocks, one on each line."""
    found = blocks(page)
    kept = judge(tree or default_tree(), features(found))
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


def extract_main_text(pages: DataFrame, carry: list[str], source: str = "html", tree=None) -> DataFrame:
    """The columns of ``carry`` and the main ``text`` of each page.

    White space within a block is one space, and character references are
    decoded.  A null or empty page, or one without an article, has an empty text.
    ``tree`` comes from ``grow``.
    """
    tree = tree or default_tree()
    carry = [c for c in carry if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [main_text(x.as_py(), tree) for x in part.column("_page")]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), pa.array(texts, pa.string())], [*carry, "text"])

    schema = T.StructType([pages.schema[c] for c in carry] + [T.StructField("text", T.StringType())])
    return pages.select(*carry, pages[source].alias("_page")).mapInArrow(run, schema)
