"""Extract the main text of web pages by the distribution of text over their lines.

Stripping the markup leaves one line for each block of text (a paragraph, a
heading, a table cell) and a blank one where a container begins or ends.  The
lengths of a few neighbouring lines are summed in a sliding window.  Where the
sums surge the main text begins, where they dive to nothing it ends, and all lines
between are kept, short ones too.

Markup helps where it is clear.  Parts that call themselves page furniture - by
their element, role, class or id - leave no lines.  Text in links has no length,
except in an element that declares the page's article; where there is one, only
its lines have a length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorspark.llm.workers import map_batches

#: Lines whose lengths are summed.
WINDOW = 3
#: Characters in a window that make a surge, or half of the page's greatest sum if that is less.
SURGE = 160

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)                                              # a comment; an open one takes all that follows
    |<(script|style|title|textarea|iframe|noframes)\b[^>]*>(?:.*?</\1\s*>|.*)  # elements that hold no markup
    |<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>               # a tag, its quoted attributes whole
    |</?[a-z][^>]*>?|<[!?][^>]*>?                                      # a tag with an open quote, a declaration""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

CONTAINERS = frozenset("article body center div dl fieldset figure main ol section table ul".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd details dt figcaption h1 h2 h3 h4 h5 h6 header hgroup hr li p pre summary tbody td"
    " tfoot th thead tr aside footer form nav".split()
)
#: Their end tags may be left out; the next block ends them.
OPEN_ENDED = frozenset("dd dt li p td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words that begin or end the class or id of menus, headers, footers, sidebars, notices, adverts, forms and comments.
FURNITURE_WORDS = (
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs colophon comment comments consent"
    " cookie cookies copyright disqus dropdown footer form gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice notices notification overlay pager pagination popup promo related replies reply respond share"
    " sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets"
).split()
NAMED = re.compile(rf"(?:{'|'.join(FURNITURE_WORDS)})(?:[-_].*)?|.*[-_](?:{'|'.join(FURNITURE_WORDS)})")
#: Names that only say what the page has, and the headers of articles.
NOT_NAMED = re.compile(r"(?:category|format|has|hide|is|no|not|show|tag|type|with|without)[-_].*|(?:article|content|entry|post|story|title)[-_]?header")


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element calls itself a part of the page around the article."""
    if name in ("html", "body", "main"):
        return False
    if name in FURNITURE_ELEMENTS and not (in_article and name == "header"):
        return True
    for key, *values in ATTRIBUTE.findall(attributes) if attributes and not attributes.isspace() else ():
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "style" and "display:none" in value.replace(" ", "")):
            return True
        if key == "role" and value in FURNITURE_ROLES:
            return True
        if key in ("class", "id"):
            for word in value.split():
                if NAMED.fullmatch(word) and not NOT_NAMED.fullmatch(word) and not (in_article and word.endswith("header")):
                    return True
    return False


def page_parts(html: str) -> list[tuple[str, str, str, bool, int]]:
    """The page as (text before a tag, tag name, attributes, whether it ends an element, place of its end tag)."""
    parts, at = [], 0
    waiting: dict[str, list[int]] = defaultdict(list)
    ends: dict[int, int] = {}
    for found in MARKUP.finditer(html):
        text, at = html[at : found.start()], found.end()
        name, closing = (found[3] or "").lower(), bool(found[2])
        if name and closing:
            if waiting[name]:
                ends[waiting[name].pop()] = len(parts)
        elif name and name not in VOID and not found[4].endswith("/"):
            waiting[name].append(len(parts))
        parts.append((text, name, found[4] or "", closing))
    parts.append((html[at:], "", "", False))
    return [(*part, ends.get(i, 0)) for i, part in enumerate(parts)]


def text_lines(html: str) -> tuple[list[str], list[int]]:
    """The page's lines and their lengths, as the module says; blank lines are empty."""
    parts = page_parts(html)
    lines, lengths, line = [], [], []
    articles, links, plain, hidden_to, in_paragraph = 0, 0, 0, -1, False
    inside: list[bool] = []

    def end_line(blank: int = 0) -> None:
        nonlocal plain
        text = " ".join("".join(line).split())
        if text:
            lines.append(text)
            lengths.append(len(text) if articles else plain)
            inside.append(articles > 0)
        for _ in range(blank):
            lines.append("")
            lengths.append(0)
            inside.append(False)
        line.clear()
        plain = 0

    for i, (text, name, attributes, closing, end) in enumerate(parts):
        if i > hidden_to and not in_paragraph and text:
            text = unescape(text) if "&" in text else text
            line.append(text)
            if not links:
                plain += len(text.strip())
        if i <= hidden_to or not name:
            continue
        if in_paragraph and name in BLOCKS:
            in_paragraph = False
        if not closing and is_furniture(name, attributes, articles > 0):
            if name in BLOCKS:
                end_line()
            if end:
                hidden_to = end
            elif name in OPEN_ENDED:
                in_paragraph = True
            continue
        if name == "br":
            line.append(" ")
        elif name == "a":
            links = max(0, links - 1) if closing else int(end > 0)
        elif name in ("article", "main"):
            end_line(WINDOW if articles == closing else 0)
            articles = max(0, articles - 1) if closing else articles + (end > 0 or name == "article")
        elif name in BLOCKS:
            end_line(int(name in CONTAINERS and not articles))
    end_line()
    if any(inside):
        lengths = [n if own else 0 for n, own in zip(lengths, inside)]
    return lines, lengths


def between_surge_and_dive(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """First and last line of every stretch of main text."""
    if not any(lengths):
        return
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))  # each line with those just before it
    surge = min(SURGE, sums.max() / 2)
    full = np.flatnonzero(np.diff(sums > 0, prepend=False, append=False)).reshape(-1, 2)
    for start, dive in full:
        if sums[start:dive].max() >= surge:
            yield int(start), int(dive) - WINDOW + 1


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, joined by single spaces."""
    lines, lengths = text_lines(html or "")
    return " ".join(text for start, end in between_surge_and_dive(lengths) for text in lines[start:end] if text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, with its number of characters.

    ``pages`` needs page_id, url and html; other columns are ignored.  Returns
    page_id, url, text and n_chars for each row, repeated ones too.  A page that is
    null, empty or all furniture has an empty text.  Character references are
    decoded, and white space in a block becomes one space.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(text) for text in texts], pa.int64()),
            })

    return map_batches(pages.select("page_id", "url", "html"), extracted, "page_id bigint, url string, text string, n_chars bigint")
