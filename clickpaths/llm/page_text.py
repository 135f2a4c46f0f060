"""The main text of web pages, by composite text density.

Each element of a page is weighed by its characters per tag, less for text that
sits in links. An element's density sum adds up its children; the article is the
subtree where that sum is largest, widened to the ancestors that are denser than
the page body as a whole.

Elements that are not part of an article (menus, adverts, forms, comments and the like)
are left out first, whatever their size. A tag or role settles that, and so does a class
or id that begins with such a word ("comment-list"), unless nothing would be left. Names
that end with one ("site-footer") and forms are left out unless the densest part of the
page lies within them, since whole articles are wrapped in forms too.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import DataFrame

from clickpaths.llm.frames import map_texts

MARKUP = re.compile(r"""(?P<comment><!--)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
                    r"""(?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>|<[!?/][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# A start tag that ends an open element of its group, unless one of the containers lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

LEFT_OUT_TAGS = frozenset("nav footer aside svg button select dialog menu head object canvas audio video".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer menu nav
    navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar social sponsor sponsored subscribe
    toolbar""".split())
COMMENT_NAMES = frozenset("comment comments disqus".split())
# "has-sidebar" describes what an element holds, not what it is.
HOLDING = frozenset("has with no without".split())
ARTICLE_TAGS = frozenset(("article", "main"))


class Standing(IntEnum):
    """How surely an element by its own description is not part of an article."""
    PART = 0
    LIKELY_CLUTTER = 1
    NAMED_CLUTTER = 2
    LEFT_OUT = 3


@dataclass
class Element:
    """An element of the page, with totals of its whole subtree."""
    tag: str
    parent: int
    left_out: bool
    linked: bool
    in_article: bool = False
    standing: Standing = Standing.PART
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    last: int = 0


@dataclass
class Page:
    """Elements in page order, and texts as (element, text, starts a new block)."""
    elements: list[Element] = field(default_factory=list)
    texts: list[tuple[int, str, bool]] = field(default_factory=list)


def standing_of(tag: str, attributes: str, in_article: bool) -> Standing:
    """What an element's tag, role, class and id say about it."""
    if tag in LEFT_OUT_TAGS or tag == "header" and not in_article:
        return Standing.LEFT_OUT
    least = Standing.LIKELY_CLUTTER if tag == "form" else Standing.PART
    if not attributes or tag in ("html", "body", "main"):
        return least
    values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
    if ("hidden" in values or values.get("aria-hidden", "").lower() == "true" or values.get("role", "").lower() in LEFT_OUT_ROLES
            or "display:none" in values.get("style", "").lower().replace(" ", "")):
        return Standing.LEFT_OUT
    names = LEFT_OUT_NAMES if in_article else LEFT_OUT_NAMES | {"header"}
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = [word.lower() for word in NAME_WORD.findall(name)] or [""]
        if words[0] in COMMENT_NAMES:
            return Standing.LEFT_OUT
        if words[0] in names:
            least = Standing.NAMED_CLUTTER
        elif words[-1] in names | COMMENT_NAMES and words[-2] not in HOLDING:
            least = max(least, Standing.LIKELY_CLUTTER)
    return least


def parse(source: str) -> Page:
    """The page as a tree. Unclosed and misplaced tags are mended as browsers do
    for paragraphs, list items, table cells and drawings."""
    page = Page([Element("html", 0, False, False)])
    elements, opened, at, new_block = page.elements, [0], 0, True

    def add_text(text: str) -> None:
        nonlocal new_block
        if text:
            page.texts.append((opened[-1], html.unescape(text) if "&" in text else text, new_block))
            new_block = False

    def close(tags: set[str], within: set[str] | frozenset = frozenset()) -> bool:
        for depth in range(len(opened) - 1, 0, -1):
            tag = elements[opened[depth]].tag
            if tag in tags:
                for number in opened[depth:]:
                    elements[number].last = len(elements)
                del opened[depth:]
                return True
            if tag in within:
                break
        return False

    complete = source.rfind(">") + 1
    last_svg_end = max(source.rfind("</svg"), source.rfind("</SVG"))
    while match := MARKUP.search(source, at, complete):
        add_text(source[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if match["comment"]:
            end = source.find("-->", at)
            at = end + 3 if end >= 0 else len(source)
        if not tag:
            continue
        if tag in BLOCKS:
            new_block = True
        if match["end"]:
            close({tag})
        elif tag == "br":
            add_text(" ")
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID and not (tag == "svg" and (match["attributes"].endswith("/") or last_svg_end < at)):
            # A block cannot lie in a drawing, so one that is still open has no end tag.
            while tag in BLOCKS and elements[opened[-1]].left_out and close({"svg"}, {"foreignobject"}):
                pass
            if tag in BLOCKS and tag not in CLOSES:
                close({"p"}, {"button", "td", "th", "table"})
            elif tag in CLOSES:
                close(*CLOSES[tag])
            above = elements[opened[-1]]
            standing = Standing.LEFT_OUT if above.left_out else standing_of(tag, match["attributes"], above.in_article)
            elements.append(Element(tag, opened[-1], standing == Standing.LEFT_OUT, above.linked or tag == "a",
                                    above.in_article or tag in ARTICLE_TAGS, standing))
            opened.append(len(elements) - 1)
    add_text(source[at:].partition("<!--")[0])
    for number in opened:
        elements[number].last = len(elements)
    return page


def leave_out(page: Page, clutter: set[int]) -> None:
    """Leaves out the elements in `clutter` with all below them."""
    for number, element in enumerate(page.elements):
        element.left_out = element.standing == Standing.LEFT_OUT or number in clutter or page.elements[element.parent].left_out


def leave_out_named(page: Page) -> set[int]:
    """Leaves out the elements named as clutter and returns them. Where that would take
    every article, or all text of a page without one, the outermost that hold it stay."""
    elements = page.elements
    named = {number for number, element in enumerate(elements) if element.standing == Standing.NAMED_CLUTTER}
    articles = [n for n, e in enumerate(elements) if e.tag in ARTICLE_TAGS and e.standing < Standing.LEFT_OUT]
    parts = articles or [n for n, text, _ in page.texts if not elements[n].linked and elements[n].standing < Standing.LEFT_OUT and text.strip()]
    while named:
        leave_out(page, named)
        if not parts or any(not elements[number].left_out for number in parts):
            break
        holds_part = lambda number: bisect_left(parts, number) < bisect_left(parts, elements[number].last)
        named = {number for number in named if elements[elements[number].parent].left_out or not holds_part(number)}
    leave_out(page, named)
    return named


def leave_out_clutter(page: Page) -> None:
    """Leaves out all that by its description is not part of the article."""
    elements = page.elements
    named = leave_out_named(page)
    likely = {number for number, element in enumerate(elements) if element.standing == Standing.LIKELY_CLUTTER and not element.left_out}
    if likely:
        weigh(page)
        article = next((n for n, e in enumerate(elements) if e.tag in ARTICLE_TAGS and not e.left_out), 0)
        densest = max(range(article, elements[article].last), key=lambda number: elements[number].density_sum)
        leave_out(page, named | {number for number in likely if not number <= densest < elements[number].last})


def weigh(page: Page) -> None:
    """Fills in the totals, densities and density sums of all elements."""
    elements = page.elements
    for element in elements:
        element.chars = element.link_chars = element.tags = element.link_tags = 0
        element.density = element.density_sum = 0.0
    for number, text, _ in page.texts:
        element = elements[number]
        if not element.left_out:
            size = len(text.strip())
            element.chars += size
            element.link_chars += size * element.linked
    for element in reversed(elements[1:]):
        if not element.left_out:
            above = elements[element.parent]
            above.chars += element.chars
            above.link_chars += element.link_chars
            above.tags += element.tags + 1
            above.link_tags += element.link_tags + element.linked
    whole = elements[0]
    page_links = whole.link_chars / max(1, whole.chars)
    for element in elements:
        if element.chars and not element.left_out:
            chars, links, tags = element.chars, element.link_chars, max(1, element.tags)
            crowd = math.log(chars / max(1, chars - links) * links + page_links * chars + math.e)
            unlinked = chars / max(1, links) * tags / max(1, element.link_tags)
            element.density = chars / tags * math.log(unlinked + 1) / math.log(crowd + math.e - 1)
    for element in elements[1:]:
        elements[element.parent].density_sum += element.density


def main_text(source: str) -> str:
    """The blocks of the article, each with single spaces, joined by blank lines."""
    page = parse(source)
    leave_out_clutter(page)
    weigh(page)
    elements = page.elements
    best = max(range(len(elements)), key=lambda i: elements[i].density_sum)
    body = next((e for e in elements if e.tag == "body"), elements[0])
    chosen, number = best, best
    while number:
        element = elements[number]
        if element.tag in ARTICLE_TAGS or element.tag not in ("html", "body") and element.density > body.density:
            chosen = number
        number = element.parent
    blocks: list[list[str]] = []
    pending = True
    for number, text, new_block in page.texts:
        pending |= new_block
        if chosen <= number < elements[chosen].last and not elements[number].left_out:
            if pending:
                blocks.append([])
            blocks[-1].append(text)
            pending = False
    return "\n\n".join(text for text in (" ".join("".join(block).split()) for block in blocks) if text)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per page: `doc_id` (the page's id), `text` and `n_chars`, its code
    points. A null or empty page, or one without an article, has an empty text.
    Repeated rows each get their own row; other columns are not read."""
    return map_texts(pages, id_column, html_column, lambda source: ((text := main_text(source)), len(text)),
                     "text string, n_chars bigint")
