"""A small tolerant HTML reader: pages as trees of elements and texts, and their alignment."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that an opening tag of the key closes when they are still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(eq=False)
class Node:
    """An element (``tag``) or a text (``tag`` empty)."""

    tag: str
    marks: str = ""  # class, id and role values
    text: str = ""
    children: list[Node] = field(default_factory=list)
    # Set by measure(): characters of text and those inside links, whether an article is below, and for
    # blocks the hashes of the blocks around (place) and of place and text (key).
    size = links = place = key = 0
    has_article = False

    def own_key(self) -> tuple[str, str]:
        return self.tag, self.marks


def parse(page: str) -> Node:
    """Read ``page``; unclosed and stray tags are repaired as browsers do in the common cases."""
    root = Node("html")
    open_nodes, at = [root], 0
    while m := _TAG.search(page, at):
        if m.start() > at:
            open_nodes[-1].children.append(Node("", text=page[at : m.start()]))
        at = m.end()
        closing, tag = m[1], (m[2] or "").lower()
        if not tag:
            continue
        if closing:
            depth = next((k for k in range(len(open_nodes) - 1, 0, -1) if open_nodes[k].tag == tag), 0)
            # A stray inline end tag does not close the blocks around it.
            if depth and (tag in BLOCKS or not any(n.tag in BLOCKS for n in open_nodes[depth + 1 :])):
                del open_nodes[depth:]
            continue
        marks = " ".join(a or b or c for a, b, c in _MARKS.findall(m[3])) if m[3] else ""
        if tag in BLOCKS:
            closes = _CLOSES.get(tag, set())
            for k in range(len(open_nodes) - 1, 0, -1):
                name = open_nodes[k].tag
                if name == "p" or name in closes:
                    del open_nodes[k:]
                elif name in BLOCKS:
                    break
        node = Node(tag, marks.lower())
        open_nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            node.text = page[at : end.start()] if end else page[at:]
            at = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            open_nodes.append(node)
    if at < len(page):
        open_nodes[-1].children.append(Node("", text=page[at:]))
    return root


def plain(text: str) -> str:
    """Character references decoded, white space as single spaces."""
    return " ".join(html.unescape(text).split())


_COMMENTS = re.compile(r"(?:^|\s)(?:(?:reader|user|post|article|page)[_-])?(?:comments?|replies|disqus|respond)(?:$|[\s_-](?!open|closed|on|off|enabled))")


def is_comment(node: Node) -> bool:
    """Whether ``node`` is named as readers' comments, or one of them."""
    return bool(node.marks) and _COMMENTS.search(node.marks) is not None


def is_article(node: Node) -> bool:
    named = node.tag in ("article", "main") or (bool(node.marks) and not {"article", "main"}.isdisjoint(node.marks.split()))
    return named and (node.tag == "main" or not is_comment(node))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=20000)
def _place(around: int, tag: str, marks: str) -> int:
    return _hash(f"{around} {tag} {marks}")


def measure(root: Node) -> list[tuple[int, Node]]:
    """Set sizes, places and keys below ``root``; returns its blocks in order, each with the number of blocks around it."""
    nodes, stack = [], [(root, 0, 0)]
    while stack:
        node, depth, place = stack.pop()
        nodes.append((depth, node))
        if node.tag in BLOCKS:
            place = node.place = _place(place, node.tag, node.marks)
            depth += 1
        if node.tag not in RAW:
            stack.extend((n, depth, place) for n in reversed(node.children))
    said: dict[int, str] = {}
    for _, node in reversed(nodes):
        if not node.tag:
            text = " ".join(node.text.split())
            node.size = len(text)
        elif node.tag in RAW:
            text = ""
        else:
            text = "".join([said.pop(id(n)) for n in node.children])
            node.size = sum([n.size for n in node.children])
            node.links = node.size if node.tag == "a" else sum([n.links for n in node.children])
            node.has_article = any([n.has_article or is_article(n) for n in node.children])
            if node.tag in BLOCKS:
                node.key = _hash(f"{node.place} {text}")
                text = f" {node.key} " if text else ""
        said[id(node)] = text
    return [(depth, node) for depth, node in nodes if node.tag in BLOCKS]


def matched_children(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching of two nodes' children: the in-order pairing that matches most nodes."""
    left = [n for n in a.children if n.tag or n.text.strip()]
    right = [n for n in b.children if n.tag or n.text.strip()]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            same = 1 + min(len(left[i].children), len(right[j].children)) if left[i].own_key() == right[j].own_key() else 0
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + same if same else 0)
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if left[i].own_key() == right[j].own_key() and best[i][j] == best[i + 1][j + 1] + 1 + min(len(left[i].children), len(right[j].children)):
            pairs.append((left[i], right[j]))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs
