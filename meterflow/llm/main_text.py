"""The main text of web pages, without menus, notices, adverts, forms and comments.

A page is read as a flat row of text blocks. Each is described by its number
of words and link density, by those of the blocks before and after it, and by
the kind of element that holds it. A decision tree tells the main text from
the rest. It is grown from a small labelled table: blocks of the made-up page
layouts below.

A null, empty or blank page has the main text ''. Pages don't depend on each
other, so repeated rows and ties need no rule, and an empty table gives an
empty table. Blocks are never shortened, however long a page is.
"""

from __future__ import annotations

import html as markup
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from .batches import append_columns

#: Elements whose contents are not text of the page.
UNSHOWN = "script style noscript template textarea title iframe svg canvas object select button"
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element of these ends when the next one of its name begins.
NEXT_ENDS = frozenset("p li dt dd td th tr".split())
VOID = frozenset(["hr"])

#: Element names, and words of class, id and role, that tell what an element holds.
MAIN_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav aside footer form dialog menu header".split())
MAIN_WORDS = frozenset("article articlebody content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related search share sharing sidebar "
    "signup social sponsor sponsored subscribe teaser toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies reply respond responses".split())

_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <({"|".join(UNSHOWN.split())})\b[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*+>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)> | </?[a-z][^>]*+(?:>|\Z) | <[!?][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

MAIN, UNKNOWN, OTHER, COMMENT = 1, 0, -1, -2


def kind_of(tag: str, attributes: str, inside: int) -> int:
    """What an element holds; `inside` is the kind of the element around it."""
    if inside == COMMENT:
        return COMMENT
    words = set(_WORD.findall(" ".join(_NAMES.findall(attributes)).lower())) if "=" in attributes else set()
    if tag not in ("html", "body"):
        if words & COMMENT_WORDS:
            return COMMENT
        main, other = bool(words & MAIN_WORDS), bool(words & OTHER_WORDS)
        if other and not main:
            return OTHER
        if tag in MAIN_TAGS or main and not other and tag not in OTHER_TAGS:
            return MAIN
        if tag in OTHER_TAGS and not (tag == "header" and inside == MAIN):
            return OTHER
    return inside


def text_blocks(page: str) -> list[tuple[str, int, int, int, bool]]:
    """The page's blocks in order: text, words, words in links, kind of the element around it, whether a heading."""
    blocks, open_elements, opened = [], [], Counter()  # of open elements, (tag, kind); how many of each tag
    shown, linked, in_link, heading, kind, at = [], 0, False, False, UNKNOWN, 0

    def end_block():
        nonlocal shown, linked
        words = "".join(shown).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), kind, heading))
        shown, linked = [], 0

    def show(text):
        nonlocal linked
        text = markup.unescape(text) if "&" in text else text
        shown.append(text)
        linked += len(text.split()) if in_link else 0

    for found in _TAG.finditer(page):
        if found.start() > at:
            show(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            shown.append(" ")
        elif tag in BLOCKS:
            end_block()
            in_link = False
            if found[2]:
                closed = None if opened[tag] else tag
                while closed != tag:
                    closed = open_elements.pop()[0]
                    opened[closed] -= 1
            elif tag not in VOID:
                last = open_elements[-1][0] if open_elements else None
                if last == "p" or last == tag and tag in NEXT_ENDS:
                    opened[open_elements.pop()[0]] -= 1
                inside = open_elements[-1][1] if open_elements else UNKNOWN
                open_elements.append((tag, kind_of(tag, found[4], inside)))
                opened[tag] += 1
            kind = open_elements[-1][1] if open_elements else UNKNOWN
            heading = tag in HEADINGS and not found[2]
    show(page[at:])
    end_block()
    return blocks


def features(blocks: list[tuple[str, int, int, int, bool]]) -> np.ndarray:
    """Per block: kind, heading, then words and link density of the block before, itself and the one after."""
    table = np.array([(kind, heading, words, linked / words) for _, words, linked, kind, heading in blocks], float).reshape(-1, 4)
    around = np.pad(table[:, 2:], ((1, 1), (0, 0)))
    return np.hstack([table[:, :2], around[:-2], around[1:-1], around[2:]])


# The labelled table. [+n] stands for a block of about n words that is main text, [-n] for one that isn't.
_MENU = "<ul><li><a>[-1]</a><li><a>[-2]</a><li><a>[-1]</a></ul>"
LAYOUTS = (
    f"<nav>{_MENU}</nav><div class=ad>[-9]</div><article><h1>[+8]</h1><p>[+60]<p>[+1]<p>[+2]<p>[+30]</article><footer>[-8]</footer>",
    f"<header>[-3]{_MENU}</header><main><h1>[+6]</h1><p>[+5]</p><h2>[+3]</h2><p>[+45]</p><ul><li>[+4]<li>[+9]</ul></main><aside>[-30]<a>[-6]</a></aside>",
    f"<div id=nav>{_MENU}</div><div id=content><h1>[+7]</h1><p>[+80]</p><p>[+12]</p><div class=share><a>[-1]</a> <a>[-1]</a></div></div><div id=footer>[-25]</div>",
    "<article><header><h1>[+5]</h1><p>[+4]</p></header><p>[+50]</p><aside class=promo>[-40]</aside><p>[+3]</p></article>"
    "<section id=comments><h3>[-2]</h3><div>[-50]</div><div>[-4]</div><article><p>[-70]</p></article></section>",
    "<div class=cookie-notice><p>[-35]</p></div><div><h1>[+7]</h1><p>[+70]</p><p>[+40]</p><p>[+6]</p><p>[+55]</p></div><div><a>[-3]</a> <a>[-4]</a></div><div>[-5]</div>",
    "<div><a>[-2]</a></div><div><a>[-1]</a></div><div>[-3]</div><h1>[+9]</h1><div>[+90]</div><div>[+65]</div><div>[+20]</div><div>[+50]</div><p><a>[-4]</a></p><p>[-6]</p>",
    f"<table><tr><td>{_MENU}<td><p>[+75]</p><p>[+40]</p><p>[+38]</p><tr><td><a>[-2]</a><td>[-4]</table>",
    "<form><p>[-12]</p><div>[-2]</div></form><article><p>[+9]</p><p>[+2]</p><p>[+14]</p></article><div class=newsletter><h3>[-4]</h3><p>[-22]</p></div>",
    "<form><div class=article-body><p>[+40]</p><p>[+8]</p><p>[+33]</p></div><div class=sidebar><h4>[-2]</h4><p>[-45]</p><p><a>[-5]</a></p></div></form>",
    "<article><h1>[+4]</h1><p>[+3]</p></article><footer><p>[-60]</p><p>[-20]</p></footer><div class=related><h3>[-2]</h3><p><a>[-7]</a></p><p>[-28]</p></div>",
    "<article><p>[+25] <a>[+3]</a> [+9]</p><p><a>[+6]</a></p><p>[+18]</p><div><a>[-1]</a> <a>[-1]</a> <a>[-2]</a></div></article>",
    f"<nav>{_MENU}</nav><main><p>[+3]</p><p>[+16]</p></main>",
    "<article><h2>[+3]</h2><p>[+2]</p></article>",
    "<nav><a>[-2]</a></nav><article><p>[+7]</p></article>",
    f"{_MENU}<p>[+50]</p><p>[+35]</p>",
    "<p>[+45]</p>",
)


def labelled_blocks(copies: int = 12, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of all layouts, each drawn `copies` times with other lengths."""
    draw, x, y = random.Random(seed), [], []
    for layout in LAYOUTS * copies:
        page = re.sub(r"\[([+-])(\d+)\]", lambda m: " ".join([m[1]] * max(1, round(int(m[2]) * draw.uniform(0.5, 1.6)))), layout)
        blocks = text_blocks(page)
        x.append(features(blocks))
        y += [text[0] == "+" for text, *_ in blocks]
    return np.vstack(x), np.array(y)


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 8):
    """A decision tree: (feature, bound, tree up to the bound, tree above it), or a leaf's share of positive rows."""
    share = float(y.mean()) if len(y) else 0.0
    best = (2 * share * (1 - share) * len(y) - 1e-9, None, None)
    if depth and len(y) >= 2 * least:
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature], kind="stable")
            value, hits = x[order, feature], np.cumsum(y[order])
            n = np.arange(1, len(y))
            left, right = hits[:-1], hits[-1] - hits[:-1]
            impurity = 2 * (left * (1 - left / n) + right * (1 - right / (len(y) - n)))
            impurity[(np.diff(value) == 0) | (n < least) | (len(y) - n < least)] = np.inf
            at = int(np.argmin(impurity))
            best = min(best, (impurity[at], feature, (value[at] + value[at + 1]) / 2), key=lambda b: b[0])
    _, feature, bound = best
    if feature is None:
        return share
    low = x[:, feature] <= bound
    return feature, bound, grow(x[low], y[low], depth - 1, least), grow(x[~low], y[~low], depth - 1, least)


def judge(tree, x: np.ndarray) -> np.ndarray:
    """The share of positive rows in the leaf that each row falls into."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, bound, low, high = tree
    return np.where(x[:, feature] <= bound, judge(low, x), judge(high, x))


def extract(df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each page: its blocks in page order, one a line."""
    tree = grow(*labelled_blocks())

    def make():
        def main_texts(pages: list[str | None]) -> list[list[str]]:
            blocks = [text_blocks(p or "") for p in pages]
            kept = judge(tree, np.vstack([features(b) for b in blocks])) >= 0.5
            ends = np.cumsum([len(b) for b in blocks])
            return [["\n".join(b[0] for b, k in zip(own, kept[end - len(own):end]) if k) for own, end in zip(blocks, ends)]]
        return main_texts

    return append_columns(df, html, [StructField(into, StringType())], make)
