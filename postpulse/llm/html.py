"""Main text of web pages by composite text density.

For each block element the density is its characters per tag, adjusted by how
much of them stands in links. The element whose children's densities sum to
most holds the article; other elements at least as dense as the sparsest one on
the way from the body to it belong to it too. Elements whose names mark them as
parts around an article are left out, unless the article stands in them.
"""

from __future__ import annotations

import html as references
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.DOTALL)
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that never hold an article's text.
LEFT_OUT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "template", "dialog", "menu", "object"}
#: Words in class, id or role that mark parts around an article.
AROUND = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
          "contentinfo", "cookie", "cookies", "consent", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
          "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
#: Words that go with those in an id; other ids, such as ``related-work``, are places that links lead to.
WITH_AROUND = {"area", "articles", "bar", "block", "box", "container", "content", "form", "left", "links", "list", "main", "posts",
               "right", "section", "top", "widget", "wrap", "wrapper"}
#: Elements that hold others and so can be a part around an article; headings, paragraphs and inline elements are text.
CONTAINERS = {"center", "details", "div", "dl", "ol", "section", "table", "ul"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new one of the same kind ends.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}


@dataclass(eq=False)
class Block:
    """A block element with its texts and blocks in page order."""

    tag: str
    parent: Block | None = None
    left_out: bool = False
    names: set[str] = field(default_factory=set)
    parts: list[str | Block] = field(default_factory=list)
    tags: int = 1
    chars: int = 0
    link_tags: int = 0
    link_chars: int = 0
    density: float = 0.0
    sum: float = 0.0

    def blocks(self) -> list[Block]:
        return [p for p in self.parts if isinstance(p, Block)]


def is_left_out(tag: str, inside: Block) -> bool:
    """Whether an element of this kind is left out with all it holds."""
    if tag == "header":
        while inside and inside.tag not in ("article", "main"):
            inside = inside.parent
        return inside is None
    return tag in LEFT_OUT


def names_around(tag: str, attributes: str) -> set[str]:
    """The names in class, id and role that mark an element as a part around an article."""
    found = set()
    for m in NAMES.finditer(attributes) if tag in CONTAINERS else ():
        for name in (m[2] or m[3] or m[4] or "").lower().split():
            words = set(re.findall("[a-z]+", name))
            # A section is named after its heading, unless it holds what readers say.
            marks = m[1].lower() != "id" or (words <= AROUND | WITH_AROUND and (tag != "section" or "comments" in words))
            if marks and AROUND & words:
                found.add(name)
    return found


def parse(page: str) -> Block:
    """The page's block elements. Inline tags are counted and leave their text to the block around them."""
    root = now = Block("html")
    links, at = 0, 0

    def add(text: str) -> None:
        if text and not now.left_out:
            now.parts.append(text)
            size = len(text) if not text.isspace() else 0
            now.chars += size
            now.link_chars += size if links else 0

    while m := TAG.search(page, at):
        add(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
                now.link_tags += not closing
            now.tags += not closing
            if tag in ("br", "wbr", "img"):
                add(" " if tag == "br" else "")
        elif tag in VOID:
            now.parts.append(Block(tag, now))
        elif closing:
            block = now
            while block is not root and block.tag != tag:
                block = block.parent
            if block is not root:
                now, links = block.parent, 0
        else:
            ended = ENDED_BY_NEXT.get(tag, set()) | {"p"}
            block = now
            while block is not root and block.tag in ended:
                block = block.parent
            now, links = block, 0
            inner = Block(tag, now, now.left_out or is_left_out(tag, now), names_around(tag, m[3]))
            now.parts.append(inner)
            now = inner
    add(CUT_OFF_TAG.sub("", page[at:]))
    return root


def in_order(root: Block) -> list[Block]:
    """All blocks that are not left out, each before those it holds."""
    found, open_ = [], [root]
    while open_:
        block = open_.pop()
        if not block.left_out:
            found.append(block)
            open_ += reversed(block.blocks())
    return found


def above(block: Block) -> Iterator[Block]:
    """The blocks that hold this one, the innermost first."""
    while block := block.parent:
        yield block


def measure(blocks: list[Block]) -> None:
    """Set the densities; the list holds the outermost block first."""
    for block in reversed(blocks):
        for inner in block.blocks():
            if not inner.left_out:
                for name in ("tags", "chars", "link_tags", "link_chars"):
                    setattr(block, name, getattr(block, name) + getattr(inner, name))
    whole = blocks[0]
    for block in reversed(blocks):
        if block.chars:
            plain = max(1, block.chars - block.link_chars)
            base = block.chars * block.link_chars / plain + whole.link_chars * block.chars / whole.chars + math.e ** math.e
            spread = block.chars / max(1, block.link_chars) * block.tags / max(1, block.link_tags)
            block.density = block.chars / block.tags * math.log(1 + spread) / math.log(math.log(base))
        block.sum = sum(inner.density for inner in block.blocks()) or block.density


def leave_out_by_name(root: Block) -> None:
    """Leave out the elements named as parts around an article, except those that hold it.

    The article is the densest subtree, sought in <article> and <main> if the
    page has them. Readers' comments can outweigh it, so it is not sought in
    elements named as such first of all, like ``comment-list``, unless an
    <article> or <main> without a name of this kind stands in them.
    """
    blocks = in_order(root)
    named = [b for b in blocks if b.names and b.tag not in ("body", "html", "article", "main")]
    if not named:
        return
    inside, around = set(), set()
    for block in blocks:
        if block.tag in ("article", "main") and not block.names:
            around.update(above(block))
            inside.add(block)
        elif block.parent in inside:
            inside.add(block)
    for block in named:
        block.left_out = block not in around and any(name.startswith("comment") for name in block.names)
    sought = in_order(root)
    counts = [(b.tags, b.chars, b.link_tags, b.link_chars) for b in sought]
    measure(sought)
    best = max([b for b in sought if b in inside and b.chars] or sought, key=lambda b: b.sum)
    for block, own in zip(sought, counts):
        block.tags, block.chars, block.link_tags, block.link_chars = own
    holding = {best, *above(best)}
    for block in named:
        block.left_out = block not in holding


def article(blocks: list[Block]) -> Block:
    """The smallest element that holds the densest subtree and all others that are dense enough."""
    best = max(blocks, key=lambda b: b.sum)
    path = [best, *above(best)]
    threshold = min(b.density for b in path)
    held = set(path)
    for block in blocks:
        if block.chars and block.density >= threshold and block.density > 0:
            while block not in held:
                block = block.parent
            held &= set(path[path.index(block):])
    return next(b for b in path if b in held)


def texts(block: Block) -> list[str]:
    """The block's lines of text, each with single spaces."""
    lines, line, open_ = [], [], [iter(block.parts)]
    while open_:
        part = next(open_[-1], None)
        if isinstance(part, str):
            line.append(part)
            continue
        lines.append(" ".join(references.unescape("".join(line)).split()))
        line = []
        if part is None:
            open_.pop()
        elif not part.left_out:
            open_.append(iter(part.parts))
    return [text for text in lines if text]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none."""
    root = parse(page or "")
    leave_out_by_name(root)
    blocks = in_order(root)
    measure(blocks)
    return "\n\n".join(texts(article(blocks))) if blocks[0].chars else ""


def extracted(html: str) -> Column:
    """Column with the main text of each page; null counts as an empty page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)
