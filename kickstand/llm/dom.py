"""Parse HTML into a tree of block nodes, each with its text and a role inferred from the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash

# Text kinds.
PROSE, HEADLINE, LINK = 0, 1, 2

# Roles inferred from markup. FURNITURE is boilerplate; SUSPECT is boilerplate unless it wraps the article.
PLAIN, ARTICLE, MAIN, HEADER, SUSPECT, FURNITURE = range(6)

# HTML tags, ARIA roles and common class name keywords, grouped by how extraction treats them.
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
_LIST_AND_TABLE_TAGS = set("dl ol table td tr ul".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _LIST_AND_TABLE_TAGS | _PARAGRAPH_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Matches comments, non-content elements, tags and declarations. Unterminated markup extends to the end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    |(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class BlockNode:
    """A container element, or any block with a class or id. Plain paragraphs are direct text of the enclosing node.

    ``style`` lists the signatures of direct child blocks. ``key`` identifies a node across pages with the same layout.
    """

    tag: str
    signature: str
    role: int
    parent: BlockNode | None
    in_article: bool
    children: list[BlockNode] = field(default_factory=list)
    style: list[str] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    key: int = 0


class Paragraph(NamedTuple):
    """A node's direct text between two block boundaries. ``key`` hashes the node key and whitespace-normalized text."""

    box: BlockNode | None
    text: str

    @property
    def key(self) -> int:
        return hash_text(f"{self.box.key}:{' '.join(self.text.split())}")


class Page:
    """A parsed HTML page. ``boxes`` lists the nodes not marked as boilerplate, parents first.

    Parsing accepts any input: unmatched end tags are ignored, and unclosed elements end with their parent.
    If ``use_markup`` is false, every node has the ``PLAIN`` role.
    """

    def __init__(self, html: str, use_markup: bool = True) -> None:
        self._use_markup = use_markup
        self.boxes = [BlockNode("body", "body", PLAIN, None, False)]
        self._open = [("", self.boxes[0])]
        self._open_tags: Counter[str] = Counter()
        self._in_link = False
        self._pieces: list[tuple[BlockNode | None, str]] = []
        leading_text, *tokens = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for tag, attributes, text in zip(tokens[1::4], tokens[2::4], tokens[3::4]):
            if tag:
                self._add_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._drop_furniture()

    def paragraphs(self, nodes: set[BlockNode]) -> list[Paragraph]:
        return [run for run in self._runs if run.box in nodes]

    def text(self, nodes: set[BlockNode], exclude: Collection[Paragraph] = ()) -> str:
        """Return the direct text of ``nodes`` in document order, with whitespace collapsed."""
        runs = (
            run
            for run in self._runs
            if run.box is None or (run.box in nodes and run not in exclude)
        )
        return " ".join("".join(run.text for run in runs).split())

    @cached_property
    def _runs(self) -> list[Paragraph]:
        """All paragraphs and the separators between them. Separators have no node."""
        return [
            Paragraph(node, "".join(text for _, text in run))
            for node, run in groupby(self._pieces, itemgetter(0))
        ]

    def _add_text(self, text: str) -> None:
        node, text = self._open[-1][1], unescape(text)
        self._pieces.append((node, text))
        if stripped := text.strip():
            is_headline = self._open_tags.get("h1") or self._open_tags.get("h2")
            node.texts.append(
                (
                    HEADLINE if is_headline else LINK if self._in_link else PROSE,
                    stripped,
                )
            )

    def _add_tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if name in _BLOCK_TAGS or name in _BREAK_TAGS:
            self._pieces.append((None, " "))
        if name == "a" or (name != tag and name in _BLOCK_TAGS):
            self._in_link = name == tag and "href" in attributes.lower()
        if name != tag:
            while self._open_tags.get(name) and self._close() != name:
                pass
        elif (
            name not in _IGNORED_TAGS
            and name not in _BREAK_TAGS
            and (name in _BLOCK_TAGS or not attributes.endswith("/"))
        ):
            self._start(name, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        node = self._open[-1][1]
        signature, role = (
            _classify_element(tag, attributes)
            if node.role != FURNITURE
            else (tag, PLAIN)
        )
        if not self._use_markup or (role == SUSPECT and self._open_tags.get("pre")):
            role = PLAIN
        if is_block:
            node.style.append(signature)
        is_layout = (
            tag in _CONTAINER_TAGS
            or (tag in _LIST_AND_TABLE_TAGS and not node.in_article)
            or (is_block and signature != tag)
        )
        if (is_layout or role != PLAIN) and node.role != FURNITURE:
            node = BlockNode(
                tag, signature, role, node, node.in_article or role in (ARTICLE, MAIN)
            )
            node.parent.children.append(node)
            self.boxes.append(node)
        elif not is_block and not self._open_tags.get(tag):
            return
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _drop_furniture(self) -> None:
        """Prune boilerplate subtrees and assign keys to the remaining nodes."""
        text_lengths = sum_subtrees(
            self.boxes, lambda node: sum(len(text) for _, text in node.texts)
        )
        main_or_h1_counts = sum_subtrees(
            self.boxes,
            lambda node: node.role == MAIN or "h1" in (node.tag, *node.style),
        )

        def should_keep(node: BlockNode) -> bool:
            if node.role == SUSPECT or (node.role == HEADER and not node.in_article):
                return (
                    main_or_h1_counts[node] > 0
                    and 2 * text_lengths[node] > text_lengths[self.boxes[0]]
                )
            return node.role != FURNITURE

        self.boxes = self.boxes[:1]
        for node in self.boxes:
            node.children = list(filter(should_keep, node.children))
            signature_counts = Counter(child.signature for child in node.children)
            layout_hash = hash_text(
                " ".join(child.signature for child in node.children)
            )
            for position, child in enumerate(node.children):
                # Siblings with the same signature can only be distinguished by position, and only within one layout.
                suffix = (
                    f"{layout_hash} {position}"
                    if signature_counts[child.signature] > 1
                    else ""
                )
                child.key = hash_text(f"{node.key} {child.signature} {suffix}")
            self.boxes += node.children


def sum_subtrees(
    nodes: list[BlockNode], value_fn: Callable[[BlockNode], float]
) -> dict[BlockNode, float]:
    """Sum ``value_fn`` over each node and its descendants. ``nodes`` must list parents before children."""
    totals = {node: value_fn(node) for node in nodes}
    for node in reversed(nodes[1:]):
        totals[node.parent] += totals[node]
    return totals


def with_descendants(roots: list[BlockNode]) -> list[BlockNode]:
    nodes = list(roots)
    for node in nodes:
        nodes += node.children
    return nodes


def is_paragraph(node: BlockNode) -> bool:
    return node.tag in _PARAGRAPH_TAGS


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's signature (its tag plus class and id tokens) and its role."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", class_and_id)}
    # Short numbers in a class distinguish layout columns. Other numbers are usually post or comment ids.
    numbers = re.findall(r"(?<!\d)\d\d?(?!\d)", attrs.get("class", ""))
    signature = ".".join([tag, *sorted(words), *numbers])
    aria_role = attrs.get("role", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return signature, FURNITURE
    if "main" in (tag, aria_role):
        return signature, MAIN
    if tag == "form" or (
        words & _BOILERPLATE_KEYWORDS and not re.fullmatch(r"h\d", tag)
    ):
        return signature, SUSPECT
    if "article" in (tag, aria_role):
        return signature, ARTICLE
    is_header = "header" in (tag, *words) and not words & {
        "article",
        "entry",
        "post",
        "story",
    }
    return signature, HEADER if is_header else PLAIN
