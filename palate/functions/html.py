"""Lenient HTML trees and the extraction rules for stored review-site pages.

Pages are parsed with the standard library's ``html.parser``: tag and attribute names
are lower-cased, character references are decoded, an element left open ends where
its parent ends, and a tag cut off at the very end of the page is ignored.  These are
plain Python helpers used inside Arrow-batched Spark tasks.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

SITE_ROOT = "https://beer-reviews.example"

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}

# Numbers as shown in summary blocks: sign, digits, optional fraction (no thousands separator).
PLAIN_NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
STAT_NAMES = ["beer_avg", "num_beers", "num_place_reviews", "num_place_ratings", "place_avg"]
REVIEW_END = "★"


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def _node(self, tag, attrs):
        seen = {}
        for k, v in attrs:
            seen.setdefault(k, v if v is not None else "")
        node = Node(tag, seen, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._node(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._node(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# A tag cut off at the end; a `<` that no letter, `/` or `!` follows is plain text.
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^>]*\Z")


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(_CUT_TAG.sub("", html))
        builder.close()
    return builder.root


def walk(node: Node):
    """Descendant elements in document order (pre-order)."""
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def text_of(node: Node) -> str:
    out = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            out.append(n)
        else:
            stack.extend(reversed(n.children))
    return "".join(out)


def collapse(text: str) -> str:
    return " ".join(text.split())


def find_all(node: Node, tag: str, cls: str | None = None) -> list[Node]:
    return [n for n in walk(node) if n.tag == tag and (cls is None or cls in n.classes())]


def first(node: Node, tag: str, cls: str | None = None, with_href: bool = False):
    for n in walk(node):
        if n.tag == tag and (cls is None or cls in n.classes()) and (not with_href or "href" in n.attrs):
            return n
    return None


def _own(node: Node, tag: str) -> list[Node]:
    """Descendants named `tag` that do not sit inside a nested table."""
    out = []
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        n = stack.pop()
        if n.tag == tag:
            out.append(n)
        if n.tag != "table":
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))
    return out


def table_rows(table: Node) -> list[Node]:
    return _own(table, "tr")


def row_cells(row: Node) -> list[Node]:
    return _own(row, "td")


def inside(node: Node, tag: str, cls: str) -> bool:
    p = node.parent
    while p is not None:
        if p.tag == tag and cls in p.classes():
            return True
        p = p.parent
    return False


def absolute(href: str | None, root: str = SITE_ROOT) -> str | None:
    return None if href is None else root + href


# ------------------------------------------------------------------ extraction rules

def elements(tree: Node, tag: str, cls: str) -> list[dict]:
    return [{"pos": i, "text": collapse(text_of(n))} for i, n in enumerate(find_all(tree, tag, cls))]


def location_links(tree: Node, root: str = SITE_ROOT) -> list[dict]:
    """US location anchors inside break blocks; the last one per link text wins."""
    last = {}
    for a in walk(tree):
        if a.tag != "a" or "href" not in a.attrs or not inside(a, "div", "break"):
            continue
        href = a.attrs["href"]
        if "directory" in href and "US" in href:
            last[collapse(text_of(a))] = absolute(href, root)
    return [{"location": k, "url": v} for k, v in last.items()]


def category_link(tree: Node, root: str = SITE_ROOT):
    outer = first(tree, "table")
    inner = first(outer, "table") if outer is not None else None
    a = first(inner, "a", with_href=True) if inner is not None else None
    if a is None:
        return None
    words = text_of(a).split()
    return {"url": absolute(a.attrs["href"], root), "category": words[0] if words else None}


def listing(tree: Node, root: str = SITE_ROOT) -> list[dict]:
    table = first(tree, "table")
    if table is None:
        return []
    rows = table_rows(table)[:-1]
    out = []
    for i in range(3, len(rows), 2):
        a = first(rows[i], "a", with_href=True)
        if a is None:
            continue
        address = None
        if i + 1 < len(rows):
            cell = first(rows[i + 1], "td", "hr_bottom_dark")
            if cell is not None:
                address = collapse(text_of(cell))
        out.append({"pos": i, "name": text_of(a), "url": absolute(a.attrs["href"], root),
                    "address": address})
    return out


def next_page(tree: Node, root: str = SITE_ROOT):
    table = first(tree, "table")
    if table is None:
        return None
    rows = table_rows(table)
    if len(rows) < 2:
        return None
    anchors = [n for n in walk(rows[1]) if n.tag == "a" and "href" in n.attrs]
    return absolute(anchors[-2].attrs["href"], root) if len(anchors) >= 2 else None


RECORD_FIELDS = ["beer_name", "beer_style", "abv", "avg_rating", "num_ratings", "bros"]


def table_records(tree: Node, root: str = SITE_ROOT) -> list[dict]:
    table = first(tree, "table")
    if table is None:
        return []
    out = []
    for i, row in enumerate(table_rows(table)):
        if i < 3:
            continue
        a = first(row, "a", with_href=True)
        if a is None:
            continue
        cells = row_cells(row)
        rec = {"pos": i, "url": absolute(a.attrs["href"], root)}
        for j, name in enumerate(RECORD_FIELDS):
            rec[name] = text_of(cells[j]).strip() if j < len(cells) else None
        out.append(rec)
    return out


def numeric_stats(tree: Node) -> dict:
    values = []
    for n in walk(tree):
        if n.tag == "span" and inside(n, "div", "break"):
            t = text_of(n).strip()
            if PLAIN_NUMBER.match(t):
                values.append(float(t))
    return {name: (values[i] if i < len(values) else None) for i, name in enumerate(STAT_NAMES)}


def headline_score(tree: Node):
    block = first(tree, "div", "break")
    span = first(block, "span") if block is not None else None
    return None if span is None else text_of(span).strip()


def _pieces(node: Node):
    """Text pieces and line breaks below `node`, in document order."""
    stack = list(reversed(node.children))
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            yield n
        elif n.tag == "br":
            yield None
        else:
            stack.extend(reversed(n.children))


def review_blocks(tree: Node) -> list[dict]:
    out = []
    for i, block in enumerate(find_all(tree, "div", "user-comment")):
        score = first(block, "span", "BAscore_norm")
        segments, current = [], []
        for piece in _pieces(block):
            if piece is None:
                segments.append("".join(current))
                current = []
            else:
                current.append(piece)
        segments.append("".join(current))
        aspect = segments[1].strip() if len(segments) >= 2 else None
        body = None
        if len(segments) >= 3:
            body = "\n".join(segments[2:]).split(REVIEW_END, 1)[0].strip()
        out.append({"pos": i, "score_text": None if score is None else text_of(score).strip(),
                    "aspect_line": aspect, "body": body})
    return out


PAGE_PARTS = {
    "n_comments": lambda tree, root: len(find_all(tree, "div", "user-comment")),
    "links": location_links,
    "category": category_link,
    "listing": listing,
    "next_url": next_page,
    "records": table_records,
    "stats": lambda tree, root: numeric_stats(tree),
    "headline": lambda tree, root: headline_score(tree),
    "reviews": lambda tree, root: review_blocks(tree),
}


def page_facts(html: str | None, root: str = SITE_ROOT, parts: list[str] | None = None) -> dict:
    """The wanted `PAGE_PARTS` of one page (all by default) from a single parse."""
    tree = parse(html)
    return {part: PAGE_PARTS[part](tree, root) for part in parts or PAGE_PARTS}
