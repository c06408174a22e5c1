"""Main text of web pages by the consensus of each host.

Pages of one host share a template.  Each page names the container that holds most of its
readable text, as a path of tags and classes without numbers.  The pages of a host vote,
weighted by that text, and every page is then read again inside the winning path.  A page
without that path, or with parts of its article around it, is read inside its own container.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.operators.joins import broadcast_if_small
from palate.sources.tables import read_table

MAIN_SHARE = 0.8  # the main container holds this share of the text at least
WRAPPER_SHARE = 0.9  # and a wrapper named like an aside this share of what stands in sentences

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?][^>]*>|<[a-z/!?][^>]*\Z""",
    re.I | re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS_ONLY = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_ARTICLE_TAGS = ("article", "main")
# Blocks that an article is written in; other text without the end of a sentence is page furniture.
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th caption figcaption".split())
_SENTENCE_END = re.compile(r"[.!?…。！？؟।](?:\W|\Z)")
# Elements beside the article, by tag and by a word of their class, id or role.  Such words
# also name wrappers of the whole layout ("has-sidebar"), and a form can span the page.
_ASIDE_TAGS = frozenset("head nav footer aside button select dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion recommended related "
    "replies share sharing sidebar social sponsor sponsored subscribe widget".split())
# Words that join such a name to describe an aside, as in "related-posts".
_ASIDE_PARTS = frozenset("area bar block box button buttons container inner item items link links list post posts section slot unit wrap wrapper".split())
# Names of asides that can hold more text than a short article.
_NEVER_WRAPPERS = frozenset("comment comments consent cookie cookies disqus replies".split())


class _Element:
    __slots__ = ("tag", "parent", "path", "aside", "named", "linked", "in_article", "holds_article", "size", "prose")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.parent, self.size, self.prose, self.holds_article = tag, parent, 0, 0, False
        classes = " ".join("".join(m) for m in _CLASS_ONLY.findall(attributes)) if "class" in attributes.lower() else ""
        names = sorted({re.sub(r"\d+", "", name) for name in classes.split()} - {""})
        self.path = (parent.path + "/" if parent else "") + ".".join([tag, *names])
        self.in_article = bool(parent) and (parent.in_article or parent.tag in _ARTICLE_TAGS)
        given = [name for m in _CLASS.findall(attributes) for name in "".join(m).lower().split()] if "=" in attributes else []
        words = set()
        for name in given:
            parts = set(re.split(r"[^a-z]+", name)) - {""}
            if not self.in_article or parts <= _ASIDE_NAMES | _ASIDE_PARTS:  # an article can have a part named "social-history"
                words |= parts
        page_header = tag == "header" and not re.search(r"\b(?:article|main)\b", parent.path if parent else "")
        self.aside = bool(parent and parent.aside) or tag in _ASIDE_TAGS or page_header
        self.named = {"form"} if tag == "form" else set() if tag in ("html", "body", *_ARTICLE_TAGS) else words & _ASIDE_NAMES
        self.linked = tag == "a" or bool(parent and parent.linked and tag in _INLINE)


def _mark_asides(elements: list[_Element], chunks: list[tuple[_Element, str]]) -> None:
    """Settles which elements with a listed name are asides, and not wrappers of the article.

    A wrapper holds an article or main element (small ones, such as teasers, do not count
    beside a larger one) or, on pages without one outside such names, most of the text and nearly all sentences."""
    for element, text in chunks:
        element.size += len(text.strip())
        element.prose += len(text.strip()) if _SENTENCE_END.search(text) else 0
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.prose += element.prose
    articles = [e for e in elements if e.tag in _ARTICLE_TAGS and e.size and not e.aside]
    largest, any_free = max((e.size for e in articles), default=0), False
    for article in articles:
        holder, free = article.parent, True
        while holder:
            free = free and not holder.named
            holder.holds_article |= 2 * article.size >= largest
            holder = holder.parent
        any_free |= free
    for element in elements[1:]:
        most = (not any_free and element.named.isdisjoint(_NEVER_WRAPPERS) and 2 * element.size > elements[0].size
                and element.prose >= WRAPPER_SHARE * elements[0].prose)
        element.aside |= element.parent.aside or bool(element.named) and not element.holds_article and not most


def read_blocks(html: str) -> tuple[list[_Element], list[tuple[_Element, str, bool]]]:
    """All elements of a page in order, and its readable blocks of text with the element
    each stands in and whether it looks like page furniture."""
    root = _Element("", "", None)
    elements, parts, current, chunks, at = [root], [], root, [], 0

    def close_block():
        if chunks:
            holder = current
            while holder.tag in _INLINE:
                holder = holder.parent
            parts.append((holder, chunks.copy()))
            chunks.clear()

    for match in _TOKEN.finditer(html):
        if not current.aside and at < match.start():
            chunks.append((current, html[at:match.start()]))
        at = match.end()
        end, tag, attributes = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            chunks.append((current, " "))
        elif tag in _INLINE and tag != "a" and not _CLASS.search(attributes):
            continue
        elif end:
            holder = current
            while holder.parent and holder.tag != tag:
                holder = holder.parent
            if holder.parent:
                if tag not in _INLINE:
                    close_block()
                current = holder.parent
        else:
            if tag not in _INLINE:
                close_block()
                holder = current
                while holder.tag in _INLINE:
                    holder = holder.parent
                if holder.tag == "p" or holder.tag == tag == "li":
                    holder = holder.parent
                current = holder
            if tag not in _VOID:
                current = _Element(tag, attributes or "", current)
                elements.append(current)
    if not current.aside:
        chunks.append((current, html[at:]))
    close_block()

    _mark_asides(elements, [chunk for _, block in parts for chunk in block])
    blocks = []
    for holder, block in parts:
        read = [(element, text) for element, text in block if not element.aside]
        if text := " ".join(unescape("".join(text for _, text in read)).split()):
            linked = sum(len(text.strip()) for element, text in read if element.linked)
            blocks.append((holder, text, 2 * linked > len(text) or holder.tag not in _PROSE_TAGS and not _SENTENCE_END.search(text)))
    return elements, blocks


def main_path(elements: list[_Element], blocks: list[tuple[_Element, str, bool]]) -> tuple[str | None, int]:
    """The path of the container of the main text, and how much text it holds.

    The search goes down while one child holds most of the text and all the rest is page
    furniture, and ends at an article or main element."""
    for element in elements:
        element.size = 0
    prose = dict.fromkeys(elements, 0)
    for holder, text, furniture in blocks:
        holder.size += len(text)
        prose[holder] += not furniture
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        prose[element.parent] += prose[element]
    best = elements[0]
    if not best.size:
        return None, 0
    for element in elements[1:]:
        if (element.parent is best and best.tag not in _ARTICLE_TAGS and element.tag != "p"
                and element.size >= MAIN_SHARE * elements[0].size and prose[element] == prose[best]):
            best = element
    return best.path, best.size


def text_inside(blocks: list[tuple[_Element, str, bool]], path: str) -> str:
    """The blocks inside elements of a path, in page order, joined by spaces."""
    return " ".join(text for holder, text, _ in blocks if holder.path == path or holder.path.startswith(path + "/"))


def _vote_batches(batches):
    for batch in batches:
        votes = [main_path(*read_blocks((html or b"").decode("utf-8", "replace"))) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array([v[0] for v in votes], pa.string()), pa.array([v[1] for v in votes], pa.int64())],
            ["host", "path", "size"])


def _extract_batches(batches):
    for batch in batches:
        texts = []
        for html, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist()):
            elements, blocks = read_blocks((html or b"").decode("utf-8", "replace"))
            own, size = main_path(elements, blocks)
            text = text_inside(blocks, path) if path is not None else ""
            thin = 2 * len(text) < size and not _SENTENCE_END.search(text)  # such as a link to read more
            if own is not None and (thin or path.startswith(own + "/")):
                text = text_inside(blocks, own)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page: `page_id, url, text, n_chars`.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space.  Null and empty pages give an empty text; pages without
    a url vote together; repeated rows are extracted each.  No other columns are read.
    """
    url = F.col(url_col)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), url.cast("string").alias("url"), host.alias("host"),
                          F.col(html_col).cast("binary").alias("html"))
    votes = source.select("host", "html").mapInArrow(_vote_batches, "host string, path string, size long").where("path is not null")
    totals = votes.groupBy("host", "path").agg(F.sum("size").alias("size"))
    winners = stored(totals.groupBy("host").agg(F.max(F.struct("size", "path")).alias("top")).select("host", "top.path"), "host-paths")
    return (source.join(broadcast_if_small(winners), "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_extract_batches, "page_id long, url string, text string, n_chars long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, folder, "pages"))
