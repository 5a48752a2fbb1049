"""One HTML page as tokens, and as text blocks with their place in the page.

The reader tolerates unclosed and misnested tags. A block is the text between
two block-level tags or line breaks; inline tags do not split it. Every block
carries its path of element labels (tag and first class), whether it stands in
an article, how much of it is link text, and whether its markup names furniture.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
NUMBERED = re.compile(r"[^-_]*[0-9][^-_]*")  # parts of a name such as post-123, which differ from page to page
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
SPACE = re.compile(r"[\x20\x09-\x0D]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                             "header hr main menu nav ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold article text.
OUTSIDE_TAGS = frozenset("aside button dialog footer form head menu nav object select".split())
#: Parts of class names, ids and roles that mark page furniture and reader comments.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
OUTSIDE_HEADER = frozenset(("header", "masthead"))


@dataclass
class Block:
    path: str
    text: str
    linked: int       # characters of link text
    in_article: bool
    named: bool = False  # its own markup names it furniture


@dataclass
class Element:
    tag: str
    path: str
    outside: bool     # page furniture, never article text
    in_header: bool
    in_article: bool
    in_link: bool


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names = [n for found in NAMED.findall(attributes) for n in "".join(found).lower().split()] if "=" in attributes else []
    parts = {part for name in names for part in re.split(r"[-_]+", name)}
    in_article = parent.in_article or tag in ("article", "main") or "main" in names
    return Element(tag, f"{parent.path}/{tag}{'.' + NUMBERED.sub('#', names[0]) if names else ''}",
                   parent.outside or tag in OUTSIDE_TAGS or not parts.isdisjoint(OUTSIDE_NAMES),
                   parent.in_header or tag == "header" or not parts.isdisjoint(OUTSIDE_HEADER),
                   in_article, parent.in_link or tag == "a")


def read_blocks(page: str, with_named: bool = False) -> list[Block]:
    """The page's text blocks in order, with or without furniture that its own markup names."""
    stack = [Element("", "", False, False, False, False)]
    blocks: list[Block] = []
    # Named furniture inside a line of text is a block of its own and does not split the line.
    parts: tuple[list[str], list[str]] = ([], [])
    linked = [0, 0]

    def end_block(at: Element) -> None:
        for named in (False, True):
            if parts[named]:
                text = SPACE.sub(" ", html.unescape("".join(parts[named]))).strip(" ")
                if text:
                    blocks.append(Block(at.path, text, linked[named], at.in_article, named))
                parts[named].clear()
                linked[named] = 0

    owner = stack[0]
    for token in TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        at = stack[-1]
        if text is not None:
            header_ok = not at.in_header or (at.in_article and any(e.tag in HEADINGS for e in stack))
            named = at.outside or not header_ok
            if with_named or not named:
                parts[named].append(text)
                linked[named] += len(text) * at.in_link
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_block(owner)
        if token["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in CLOSES_PARAGRAPH:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == "p":
                        del stack[i:]
                        break
                    if stack[i].tag not in INLINE:
                        break
            stack.append(_opened(tag, token["attributes"], stack[-1]))
        if tag not in INLINE:
            owner = stack[-1]
    end_block(owner)
    return blocks
