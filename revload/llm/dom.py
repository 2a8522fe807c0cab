"""Web pages as trees of block elements and text blocks, with features for each."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
SILENT = {"script", "style", "noscript", "template", "head", "title", "select", "option", "textarea", "button", "svg", "iframe", "object"}
#: What can stand in a head; anything else ends one that is still open.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: A start tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Words in tag names, classes, ids and roles that tell what an element is for.
TOKENS = [
    {"article", "content", "main", "post", "entry", "story", "text", "body", "prose"},
    {"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "toolbar", "tabs"},
    {"header", "masthead", "footer", "copyright", "banner", "contentinfo", "topbar", "bottom", "legal"},
    {"aside", "sidebar", "side", "widget", "related", "recommended", "complementary", "rail", "trending"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion"},
    {"comment", "comments", "reply", "replies", "disqus", "discussion", "respond"},
    {"form", "login", "signup", "subscribe", "newsletter", "search", "share", "social"},
    {"cookie", "cookies", "notice", "consent", "gdpr", "popup", "modal", "alert", "disclaimer", "dialog"},
]
#: Own tokens, tokens of any ancestor, then size, links, sentences, density, depth, place and siblings.
WIDTH = 2 * len(TOKENS) + 13
_SPLIT = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Node:
    """An element, or a piece of text (``text`` is set) inside one.

    Inline elements belong to the text around them, except those whose attributes say that they are
    something else, such as an advert. Pieces with the same ``block`` make one text block.
    """

    __slots__ = ("tag", "parent", "children", "depth", "own", "above", "text", "block", "open", "chars", "linked", "ends", "tags", "blocks")

    def __init__(self, tag: str, parent: Node | None, words: str = "") -> None:
        self.tag, self.parent, self.children, self.text, self.block, self.open = tag, parent, [], None, 0, 0
        self.depth = parent.depth + 1 if parent else 0
        found = set(_SPLIT.findall(words.lower()))
        self.own = tuple(bool(found & group) for group in TOKENS)
        self.above = tuple(map(max, parent.above, self.own)) if parent else self.own
        self.chars = self.linked = self.ends = self.blocks = 0
        self.tags = 1


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("page", None)
        self.at, self.silent, self.links, self.parts, self.linked = self.root, [], 0, [], 0
        self.block, self.last = 0, None  # number of the text block, and its last piece so far
        self.inline: list[tuple[str, Node | None]] = []  # open inline elements, with a node if they have one

    def finish_piece(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts))
        if self.last is None:
            text = text.lstrip(" ")
        if text == " ":
            self.last.text = self.last.text.rstrip(" ") + " "
        elif text:
            leaf = Node("#text", self.at)
            leaf.text, leaf.block, leaf.chars = text, self.block, len(text)
            leaf.linked, leaf.ends, leaf.blocks = min(self.linked, len(text)), sum(map(text.count, ".!?。؟")), 1
            self.at.children.append(leaf)
            self.last = leaf
        self.parts, self.linked = [], 0

    def finish_block(self) -> None:
        self.finish_piece()
        if self.last:
            self.last.text = self.last.text.rstrip(" ")
            self.last.chars = len(self.last.text)
            self.block, self.last = self.block + 1, None

    def enter(self, tag: str, words: str) -> Node:
        node = Node(tag, self.at, words)
        node.open = len(self.inline)
        self.at.children.append(node)
        self.at = node
        return node

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (self.silent == ["head"] and tag not in IN_HEAD) or (tag == "body" and self.silent[:1] == ["head"] and "template" not in self.silent):
            self.silent = []
        if self.silent:
            if tag not in VOID:
                self.silent.append(tag)
            return
        words = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag in INLINE:
            self.at.tags += 1
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            if tag not in VOID:
                foreign = any(set(_SPLIT.findall(words.lower())) & group for group in TOKENS[1:])
                if foreign:
                    self.finish_piece()
                self.inline.append((tag, self.enter(tag, words) if foreign else None))
            return
        self.finish_block()
        if tag in VOID:
            return
        if tag in SILENT:
            self.silent.append(tag)
            return
        if self.at.tag == "p" or self.at.tag in ENDS.get(tag, ()):
            del self.inline[self.at.open:]
            self.at = self.at.parent
        self.enter(tag, f"{tag} {words}")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag):]
                return
            if "template" in self.silent:
                return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a" and not self.silent))
            places = [k for k, (name, _) in enumerate(self.inline) if name == tag]
            if places and not self.silent:
                self.leave_inline(places[-1])
            return
        node = self.at
        while node and node.tag != tag:
            node = node.parent
        if node and node.parent:
            self.silent = []  # left open inside the element that ends here
            self.finish_block()
            del self.inline[node.open:]
            self.at, self.links = node.parent, 0

    def leave_inline(self, place: int) -> None:
        """Close the open inline element at ``place`` and those inside it."""
        nodes = [node for _, node in self.inline[place:] if node]
        if nodes and self.at in nodes:
            self.finish_piece()
            self.at = nodes[0].parent
        del self.inline[place:]

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def parse_page(html: str) -> list[Node]:
    """The nodes of a page in page order, parents before their children."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.finish_block()
    order, todo = [], [builder.root]
    while todo:
        order.append(node := todo.pop())
        todo.extend(reversed(node.children))
    for node in reversed(order[1:]):
        for name in ("chars", "linked", "ends", "tags", "blocks"):
            setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    return order


def features(nodes: list[Node]) -> np.ndarray:
    """A row of ``WIDTH`` numbers for each node of a page."""
    total, rows = max(1, nodes[0].chars), np.zeros((len(nodes), WIDTH))
    before = 0
    for row, node in zip(rows, nodes):
        parent = node.parent or node
        chars, siblings = max(1, node.chars), max(1, len(parent.children))
        row[:] = (*node.own, *node.above, np.log1p(node.chars), node.linked / chars, 100 * node.ends / chars,
                  np.log(chars / node.tags), np.log1p(node.blocks), node.depth, node.chars / total, before / total,
                  np.log(siblings), node.chars / max(1, parent.chars), np.log1p(parent.chars / siblings),
                  parent.linked / max(1, parent.chars), node.tag == "li" or parent.tag == "li")
        before += node.chars if node.text else 0
    return rows
