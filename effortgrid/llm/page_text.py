"""Main text of web pages by wrapper induction.

Pages of one host share a template.  All different pages of a host are dealt into
small groups and aligned there by simple tree matching: blocks that carry the same
text belong to the template, slots whose text varies hold content.  What a set
share of the host's pages with such a block agrees on is removed from every page,
inside articles too.  Near copies of a page count once, so that the text they
share is not taken for a template.

Tags and names (article, nav, sidebar, comments ...) are hints.  An element named
as a side part stays if it holds an article or too much of the page's text, and an
article bounds the content only where a host has no other page to compare with.
Readers' comments go whatever their size, unless the article or a main heading is inside.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path
from .html_tree import BLOCKS, RAW, Node, is_article, is_comment, matched_children, measure, parse, plain

GROUP_PAGES = 8
# Percentage of the pages with a block at some place that must agree on its text.
TEMPLATE_SHARE = 70
# Two pages that agree on this percentage of their text are near copies.
COPY_SHARE = 90
# A part with less than one in so many characters of the page is small.
SMALL_PART = 3
# So many pages must agree on a text inside an article before it counts as template: two may quote the same words.
ARTICLE_PAGES = 3

SILENT_TAGS = RAW | frozenset("head object audio video canvas select button".split())
SIDE_TAGS = frozenset("nav footer aside dialog menu".split())
KEPT_TAGS = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())


def _names(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])")


HEADER_NAMES = _names("banner|header|masthead")
# Parts that are no content inside an article either.
ADDED_NAMES = _names(r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|newsletter|subscribe|signup|login|hidden")
SIDE_NAMES = _names(
    "nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|side|widget|notice|alert|search|share|sharing|social|related|recommended|"
    "contentinfo|complementary|pagination|pager|copyright|legal"
)


def _has_heading(node: Node) -> bool:
    return node.tag == "h1" or any(_has_heading(n) for n in node.children)


def _is_side(node: Node, page_size: int, in_article: bool, compared: bool) -> bool:
    """Whether ``node`` is no content by its name, its size and its links; ``compared``: the host's template is known."""
    if node.tag in SILENT_TAGS:
        return True
    if node.tag not in ("html", "body", "main") and not node.has_article and is_comment(node) and not _has_heading(node):
        return True
    if node.tag in KEPT_TAGS or node.has_article or is_article(node):
        return False
    if node.tag in SIDE_TAGS:
        return True
    linked = 2 * node.links > node.size
    small = SMALL_PART * node.size < page_size
    if node.tag == "form" or ADDED_NAMES.search(node.marks):
        return small
    if node.tag == "header" or HEADER_NAMES.search(node.marks):
        # Of a known template only what varies is left, such as a title.
        return small and not in_article and not compared
    return bool(node.marks) and SIDE_NAMES.search(node.marks) is not None and (linked or (small and not in_article))


def _articles(root: Node) -> list[Node]:
    """The outermost article or main elements."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if is_article(node):
            found.append(node)
        elif node.has_article:
            stack.extend(reversed(node.children))
    return found


def outline(page: str) -> list[int]:
    """Depth, size, place and key of every block of ``page``, one after the other."""
    return [x for depth, node in measure(parse(page)) for x in (depth, node.size, node.place, node.key)]


class Block(Node):
    """A block of an :func:`outline`; blocks at the same place have the same tag."""

    def __init__(self, size: int, place: int, key: int):
        super().__init__(str(place))
        self.size, self.place, self.key = size, place, key
        self.texts = {(place, key)} if size else set()  # of this block and those below


def _tree(blocks: np.ndarray) -> tuple[Block, set[int]]:
    """The tree of an :func:`outline` and all its places."""
    around: list[Block] = []
    places = set()
    for depth, size, place, key in blocks.reshape(-1, 4).tolist():
        node = Block(size, place, key)
        del around[depth:]
        if around:
            around[-1].children.append(node)
        for outer in around:
            outer.texts |= node.texts
        around.append(node)
        places.add(place)
    return around[0], places


def _agreeing(a: Block, b: Block) -> tuple[set[tuple[int, int]], int]:
    """Places and keys of the aligned blocks with the same text, and the size of that text."""
    same, size, stack = set(), 0, [(a, b)]
    while stack:
        x, y = stack.pop()
        if x.key == y.key:
            size += x.size
            same |= x.texts
        elif not x.texts.isdisjoint(y.texts):
            stack.extend(matched_children(x, y))
    return same, size


def count_agreeing(outlines: list[np.ndarray]) -> list[tuple[int, int | None, int]]:
    """(place, key, pages): pages that agree with another one on a block, and with no key those that have the place."""
    pages: list[tuple[Block, set[int], set[tuple[int, int]]]] = []
    for tree, places in map(_tree, outlines):
        found = [_agreeing(tree, other) for other, *_ in pages]
        if any(100 * size >= COPY_SHARE * max(tree.size, other.size) for (_, size), (other, *_) in zip(found, pages, strict=True)):
            continue
        for (same, _), (*_, known) in zip(found, pages, strict=True):
            known |= same
        pages.append((tree, places, set().union(*(same for same, _ in found))))
    if len(pages) < 2:
        return []
    counts: dict[tuple[int, int | None], int] = {}
    for _, places, same in pages:
        for at in same | {(place, None) for place in places}:
            counts[at] = counts.get(at, 0) + 1
    return [(place, key, n) for (place, key), n in counts.items()]


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of every host of ``pages`` (host, html) with two or more different pages.

    Returns host, the keys of its blocks (``template``) and those that fewer than ``ARTICLE_PAGES`` pages agree on (``unsure``).
    """

    def read(batches):
        for batch in batches:
            blocks = [outline(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array([b[3] for b in blocks], pa.int64()), pa.array(blocks, pa.list_(pa.int64()))], names=["host", "page", "blocks"])

    spark = pages.sparkSession
    read_pages = pages.where("html != ''").select("host", "html").mapInArrow(read, "host string, page long, blocks array<long>")
    outlines = materialize(read_pages.groupBy("host", "page").agg(F.first("blocks").alias("blocks")), run_path(spark, "page_outlines"))
    sizes = outlines.groupBy("host").agg(F.count("*").alias("n")).where("n > 1").select("host", F.ceil(F.col("n") / GROUP_PAGES).alias("n_groups"))
    dealt = outlines.join(sizes, "host").withColumn("part", F.concat_ws(" ", F.pmod(F.xxhash64("page"), "n_groups"), "host"))

    def align(group: pd.DataFrame) -> pd.DataFrame:
        rows = count_agreeing(group.sort_values("page").blocks.tolist())
        return pd.DataFrame({"host": group.host.iloc[0], "place": pd.array([r[0] for r in rows], "Int64"), "key": pd.array([r[1] for r in rows], "Int64"), "n": pd.array([r[2] for r in rows], "Int64")})

    # One column names host and group, so that a large host's groups are dealt to many tasks.
    counts = dealt.groupBy("part").applyInPandas(align, "host string, place long, key long, n long").groupBy("host", "place", "key").agg(F.sum("n").alias("n"))
    # The row without a key has the pages with the place.
    per_place = counts.groupBy("host", "place").agg(F.max(F.when(F.col("key").isNull(), F.col("n"))).alias("n_pages"), F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("found"))
    common = F.filter("found", lambda x: x["n"] * 100 >= F.col("n_pages") * TEMPLATE_SHARE)
    keys = per_place.select("host", common.alias("common")).groupBy("host").agg(F.flatten(F.collect_list("common")).alias("common"))
    return keys.select("host", F.col("common.key").alias("template"), F.filter("common", lambda x: x["n"] < ARTICLE_PAGES)["key"].alias("unsure"))


def main_text(page: str, template: frozenset[int] | None = None, unsure: frozenset[int] = frozenset()) -> str:
    """Content blocks of ``page`` in order, joined by an empty line; without a ``template`` articles bound the content.

    Blocks of the template that are ``unsure`` stay inside articles.
    """
    root = parse(page)
    measure(root)
    articles = _articles(root)
    compared = template is not None
    bounded = not compared and SMALL_PART * sum(n.size for n in articles) >= root.size
    blocks: list[str] = []
    words: list[str] = []

    def end_block():
        if text := plain("".join(words)):
            blocks.append(text)
        words.clear()

    # Closing a block ends it too, hence the None markers.
    stack: list[tuple[Node | None, bool]] = [(n, False) for n in reversed(articles if bounded and articles else [root])]
    while stack:
        node, in_article = stack.pop()
        if node is None:
            end_block()
            continue
        if not node.tag:
            words.append(node.text)
            continue
        is_block = node.tag in BLOCKS
        repeated = compared and node.key in template and node.tag not in ("html", "body") and not ((in_article or is_article(node)) and node.key in unsure)
        if repeated or _is_side(node, root.size, in_article, compared):
            if is_block:
                end_block()
            continue
        if node.tag == "br":
            words.append(" ")
        if is_block:
            end_block()
            stack.append((None, False))
        in_article = in_article or is_article(node)
        stack.extend((n, in_article) for n in reversed(node.children))
    end_block()
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by an empty line.
    All different pages of a host give its template; a host with a single page has none.
    NULL or empty pages, and pages without content, give an empty text.  Rows without a
    URL form a host of their own.  Returns page_id, url, text and n_chars.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def extract(batches):
        known: dict[str, tuple[frozenset[int], ...]] = {}
        for batch in batches:
            texts = []
            for page, name, template, unsure in zip(batch["html"], batch["host"], batch["template"], batch["unsure"], strict=True):
                if (key := name.as_py()) not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[key] = (frozenset(template.as_py()), frozenset(unsure.as_py())) if template.is_valid else ()
                texts.append(main_text(page.as_py(), *known[key]))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # Stored, so that Spark knows how small the templates are and leaves the pages where they lie.
    templates = materialize(host_templates(rows), run_path(pages.sparkSession, "host_templates"))
    found = rows.join(templates, "host", "left").select("page_id", "url", "html", "host", "template", "unsure")
    return found.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
