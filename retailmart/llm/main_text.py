"""The main text of web pages by line-block distribution.

Markup is stripped to lines, one per block of the page.  The text lengths of
each few lines are summed in a sliding window; the sum surges where running
text begins and dives where it ends, and the lines between the two are kept.

Parts that are never article text (menus, page headers and footers, sidebars,
notices, adverts, forms, scripts, styles, comments) become stretches of empty
lines, so that they force a dive.  Where a page marks its article, text outside
counts as empty too; elsewhere text inside links does.  A surge needs as much
text as a short paragraph has, or the most that the page offers.  Shorter text, such as a heading, is kept too if
only furniture stands between it and kept text.

End tags that HTML lets a page leave out are supplied where the next tag ends
the element.

Whole pages are read.  A NULL or empty page, or one with only furniture, gives
the empty string.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines whose lengths are summed.
LINES = 3
#: Text length in a window from which unmarked text surges.
SURGE = 80

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose content is text for machines.
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object", "math"}
#: Elements that hold no article text, wherever they stand.
_FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "label", "fieldset"}
#: Names that say the same in an element's class, id, role or label.
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar footer header masthead comment comments disqus replies respond cookie cookies consent notice alert"
    " popup modal newsletter subscribe subscription share sharing social related recommended login signup search widget"
    " contentinfo complementary dialog pagination pager".split()
)
#: Names of reader comments, which may be marked as articles.
_COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
#: Parts of longer names that leave the meaning of the others as it is.
_FILLERS = set(
    "area bar block body bottom box button buttons container content form group icons inner item items left links list main"
    " message outer page panel policy post posts primary right secondary section side site slot this thread top unit us wrap"
    " wrapper".split()
)
_NAME_PARTS = re.compile(r"[^\W\d_]+")
#: Elements that lay out a page; a form around them is the page itself.
_LAYOUT = re.compile(r"<(?:article|main|nav|header|footer|h1)\b|</form\b", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
_ARTICLE = {"article", "main"}
_CELLS = {"td", "th"}
_ROW_GROUPS = {"thead", "tbody", "tfoot"}
#: Elements that may stand between a list item and the next tag that ends it.
_IN_ITEM = _INLINE | {"address", "div", "p"}
#: Elements whose end tag may be left out -> the start tags that end them.
_ENDED_BY = {
    frozenset({"p"}): {
        "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
        "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
        "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
    },
    frozenset({"li"}): {"li"}, frozenset({"dd", "dt"}): {"dd", "dt"},
    frozenset({"option"}): {"option", "optgroup"}, frozenset({"optgroup"}): {"optgroup"},
    frozenset(_CELLS): _CELLS | {"tr"} | _ROW_GROUPS, frozenset({"tr"}): {"tr"} | _ROW_GROUPS, frozenset(_ROW_GROUPS): _ROW_GROUPS,
}
#: Start tag -> the groups of elements that it ends.
_ENDS = {tag: [e for e, by in _ENDED_BY.items() if tag in by] for tag in set().union(*_ENDED_BY.values())}
#: Elements that keep a tag inside from ending what is open around them.
_SCOPES = {"button", "caption", "table", "select"}


def _says(name: str, furniture: set[str]) -> bool:
    """Whether a name such as ``site-footer`` consists of furniture words and
    fillers alone; ``has-sidebar`` and ``related-work`` do not."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return not furniture.isdisjoint(parts) and all(p in _FURNITURE_NAMES or p in _FILLERS for p in parts)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = _COMMENTS if tag == "article" else _FURNITURE_NAMES
    return tag != "article" and bool(_HIDDEN.search(attributes)) or any(
        _says(name, names) for kind, a, b, c in _NAMES.findall(attributes)
        for name in ([a or b or c] if kind.lower() == "aria-label" else (a or b or c).split()))


def _ended(tag: str, open_tags: list[str]) -> int:
    """How many of ``open_tags`` are left when ``tag`` starts."""
    left = len(open_tags)
    for ended in _ENDS.get(tag, ()):
        if ended.isdisjoint(open_tags):
            continue
        for i in range(left - 1, -1, -1):
            if open_tags[i] in ended:
                left = i
                break
            if open_tags[i] in _SCOPES or "p" in ended and open_tags[i] in _CELLS or (
                    ended & {"li", "dd"} and open_tags[i] not in _IN_ITEM):
                break
    return left


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """(text, length outside links, whether inside the article) of each block in
    page order; furniture is ``LINES`` empty lines."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0
    open_tags: list[str] = []
    furniture = 0  # depth of the outermost furniture element, 0 outside
    links = articles = 0

    def close_to(left: int) -> None:
        nonlocal links, articles, furniture
        while len(open_tags) > left:
            closed = open_tags.pop()
            links -= closed == "a"
            articles -= closed in _ARTICLE
        if left < furniture:
            furniture = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), articles > 0))
        parts.clear()
        linked = 0

    at, end = 0, page.rfind(">") + 1
    while match := _TAG.search(page, at, end):
        if not furniture and match.start() > at:
            parts.append(page[at:match.start()])
            linked += links and match.start() - at
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE and not furniture:
            end_line()
        if match[1]:
            if tag in open_tags:
                close_to(len(open_tags) - 1 - open_tags[::-1].index(tag))
            continue
        close_to(_ended(tag, open_tags))
        if tag in ("svg", "math") and match[3].endswith("/"):
            continue
        if tag in _RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            end = max(end, at)
            continue
        if tag in _VOID or match[3].endswith("/") and tag not in _ARTICLE | {"a", "p", "div"}:
            continue
        open_tags.append(tag)
        links += tag == "a"
        articles += tag in _ARTICLE
        if tag == "form" and not furniture and (inner := _LAYOUT.search(page, at)) and inner[0][1] != "/":
            continue
        if not furniture and _is_furniture(tag, match[3], articles > 0):
            end_line()
            lines.extend([("", 0, False)] * LINES)
            furniture = len(open_tags)
    if not furniture:
        parts.append(page[at:])
        end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of one page."""
    lines = page_lines(page) if page else []
    marked = any(inside and text for text, _, inside in lines)
    lengths = [(len(text) if inside else 0) if marked else plain for text, plain, inside in lines]
    windows = [sum(lengths[i:i + LINES]) for i in range(len(lengths))]
    surge = max(1, min(SURGE, max(windows, default=0)))
    runs: list[list[int]] = []  # first and last line, with text in every window between
    for i, length in enumerate(lengths):
        if length and runs and i - runs[-1][1] <= LINES:
            runs[-1][1] = i
        elif length:
            runs.append([i, i])
    kept = [max(windows[first:last + 1]) >= surge for first, last in runs]
    joined = [not any(text for text, _, _ in lines[a[1] + 1:b[0]]) for a, b in zip(runs, runs[1:])]
    for i, near in enumerate(joined):
        kept[i + 1] |= near and kept[i]
    for i in reversed(range(len(joined))):
        kept[i] |= joined[i] and kept[i + 1]
    return " ".join(
        text for (first, last), keep in zip(runs, kept) if keep
        for text, _, inside in lines[first:last + 1] if text and (inside or not marked))


def extract_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``name``, which is
    replaced if there is one."""

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(name, text("html"))
