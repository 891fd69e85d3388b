"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree of block nodes. A node's importance is how much its presentation
and content vary between pages, both measured by entropy: templates repeat, articles do not. For each page,
extraction selects the subtree that holds most of the information and prunes its low-importance nodes.
A plain paragraph that most pages repeat in a block becomes a leaf of the tree, scored by its own entropy.

Entropy cannot distinguish reader comments from an article, and a host may have a single page. Nodes that the
markup identifies as boilerplate are therefore given no importance from the start, and neither is link text.
``<article>`` and ``<main>`` select the subtree only if no site tree scores them, or the tree barely varies.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import dropwhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm import dom
from kickstand.llm.dom import BlockNode, Page, Paragraph, sum_subtrees
from kickstand.llm.texts import slice_by_bytes, to_utf8_bytes
from kickstand.llm.urls import extract_host
from kickstand.operators.skew import salted_join
from kickstand.sources.scratch import stored

# The fraction of a node's importance that comes from its text and descendants; the rest comes from its styles.
_ATTENUATION = 0.9

# A subtree with this fraction of its parent's information is selected over its siblings.
_DOMINANT_SHARE = 0.8

# Minimum number of siblings with the same signature to treat them as paragraphs of one text.
_MIN_PARAGRAPHS = 3

# Shorter phrases, such as subheadings, recur in articles without being part of the template.
_MIN_NOTICE_WORDS = 3

# Pages that differ by fewer characters than a short sentence are duplicates, and give the tree no signal.
_MIN_INFORMATION = 20

# A feature is a style, a paragraph, or a text of one of the kinds in ``dom``, weighted by its length.
_STYLE, _PARAGRAPH = -1, -2
_FEATURE_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(["box", "parent", "kind", "feature", "length"], pa.int64())
)
_SCORE_FIELDS = ("importance", "content", "information")
_SCORE_DTYPE = np.dtype(
    [("box", "<i8"), *((name, "<f4") for name in _SCORE_FIELDS), ("headline", "?")]
)
_SITE_TREE_SCHEMA = """host string, box long, parent long, pages long,
    importance double, content double, information double, headline boolean"""


class NodeScore(NamedTuple):
    """Scores for a node in a site tree.

    ``importance`` scores its whole subtree and ``content`` its own text, both from 0 to 1.
    ``information`` counts the characters of its own text per page, each weighted by its importance.
    """

    importance: float
    content: float
    information: float
    headline: bool


def build_site_trees(
    pages_df: DataFrame,
    min_pages: int = 3,
    min_page_fraction: float = 0.01,
    use_markup: bool = True,
) -> DataFrame:
    """Merge each page's ``html`` into a tree per ``url`` host, returning one row per node with its ``NodeScore``.

    The nodes are blocks, plus paragraphs that appear on more than half of the pages containing their block.
    A node is part of a site's layout if it is on at least ``min_pages`` pages and ``min_page_fraction`` of
    the site's pages. Other nodes are scored per page. This bounds tree size by the mean page size, however
    many pages a host has, and all upstream aggregation is partitioned by node and text.
    """
    feature_schema = (
        "host string, box long, parent long, kind long, feature long, length long"
    )
    html_df = pages_df.select(
        extract_host("url").alias("host"), to_utf8_bytes("html").alias("html")
    ).filter(F.col("host") != "")
    features_df = html_df.mapInArrow(partial(_features, use_markup), feature_schema)
    frequency, kind = F.col("count"), F.col("kind")
    is_node = kind.isin(_STYLE, _PARAGRAPH)

    def build_entropy_aggs(name: str, condition: Column) -> list[Column]:
        weight = F.when(condition, frequency * F.col("length")).otherwise(0)
        return [
            F.sum(weight).alias(name),
            F.sum(weight * F.log(frequency)).alias(f"{name}_spread"),
        ]

    def discount_by_entropy(name: str) -> Column:
        # A feature on n of a node's m pages has entropy log(n) / log(m), and is weighted by 1 - entropy.
        return F.col(name) - F.col(f"{name}_spread") / F.log("pages")

    nodes_df = stored(
        features_df.groupBy(features_df.columns)
        .count()
        .groupBy("host", "box", "parent")
        .agg(
            *build_entropy_aggs("pages", is_node),
            *build_entropy_aggs("text", kind.isin(dom.PROSE, dom.HEADLINE)),
            *build_entropy_aggs("headlines", kind == dom.HEADLINE),
            F.sum(F.when(~is_node, frequency * F.col("length")).otherwise(0)).alias(
                "characters"
            ),
            F.max(kind == _PARAGRAPH).alias("is_paragraph"),
        )
        .filter(F.col("pages") >= max(min_pages, 2)),
        "site-boxes",
    )
    page_counts_df = stored(
        nodes_df.filter(F.col("parent").isNull()).select(
            "host", F.col("pages").alias("site_pages")
        ),
        "sites",
    )
    return (
        salted_join(nodes_df, page_counts_df, "host")
        .filter(F.col("pages") >= min_page_fraction * F.col("site_pages"))
        .select(
            "host",
            "box",
            "parent",
            "pages",
            "characters",
            "is_paragraph",
            (discount_by_entropy("pages") / F.col("pages")).alias("presentation"),
            discount_by_entropy("text").alias("novel_characters"),
            (2 * discount_by_entropy("headlines") > F.col("headlines")).alias(
                "headline"
            ),
        )
        .groupBy("host")
        .applyInArrow(_score_site, _SITE_TREE_SCHEMA)
    )


def extract_main_text(
    pages_df: DataFrame,
    trees: DataFrame | None = None,
    threshold: float = 0.35,
    use_markup: bool = True,
) -> DataFrame:
    """Add each page's main ``text``, using ``trees`` or, if omitted, running ``build_site_trees`` on the input.

    A subtree is pruned if none of its nodes reaches ``threshold`` times the importance of the best node, so a
    site whose pages are all alike keeps its text. Character references are decoded, and blocks are joined
    by single spaces. Null or empty ``html`` gives an empty text, and a page without a host is scored on its
    own. All rows are preserved, including duplicates, and an existing ``text`` column is replaced. Pages are
    shuffled only if the trees are too large to broadcast, in which case large hosts are salted.
    """
    trees = (
        build_site_trees(pages_df, use_markup=use_markup) if trees is None else trees
    )
    site_scores_df = stored(
        trees.groupBy("host").applyInArrow(
            _serialize_site_scores, "host string, ratings binary"
        ),
        "site-ratings",
    )

    def extract_batch_texts(
        html_array: pa.Array, serialized_scores: pa.Array
    ) -> pa.Array:
        encoded_scores = serialized_scores.fill_null(b"").dictionary_encode()
        site_scores = [
            _deserialize_site_scores(payload)
            for payload in encoded_scores.dictionary.to_pylist()
        ]
        pages = (
            Page(html.as_py().decode("utf-8", "replace"), use_markup)
            for html in html_array
        )
        texts = (
            _extract_page_text(page, site_scores[site_index], threshold)
            for page, site_index in zip(pages, encoded_scores.indices.to_pylist())
        )
        return pa.array(texts, pa.string(), size=len(html_array))

    joined_df = salted_join(
        pages_df.select(extract_host("url").alias("host"), F.struct("*").alias("row")),
        site_scores_df,
        "host",
        "left",
    )
    text_col = F.arrow_udf(extract_batch_texts, "string")(
        to_utf8_bytes("row.html"), "ratings"
    )
    return joined_df.select(
        F.col("row").withField("text", text_col).alias("row")
    ).select("row.*")


def _features(
    use_markup: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit feature rows for each node of each page: one for its style and one per distinct text and paragraph."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            rows = []
            for host, html in zip(
                batch["host"][row_slice].to_pylist(),
                batch["html"][row_slice].to_pylist(),
            ):
                page = Page(html.decode("utf-8", "replace"), use_markup)
                leaves = {
                    (paragraph.key, paragraph.box.key)
                    for paragraph in page.paragraphs(set(page.boxes))
                    if _meets_notice_length(paragraph)
                }
                rows += [
                    (host, key, parent, _PARAGRAPH, 0, 1) for key, parent in leaves
                ]
                for node in page.boxes:
                    group_key = (host, node.key, node.parent and node.parent.key)
                    rows.append(
                        (*group_key, _STYLE, dom.hash_text(" ".join(node.style)), 1)
                    )
                    rows += [
                        (*group_key, kind, dom.hash_text(text), len(text))
                        for kind, text in set(node.texts)
                    ]
            yield pa.record_batch(list(zip(*rows)), _FEATURE_SCHEMA)


def _meets_notice_length(paragraph: Paragraph) -> bool:
    """Check if a paragraph has enough words to be a notice, or enough characters in a script without spaces."""
    text = paragraph.text.strip()
    return len(text) >= _MIN_INFORMATION or len(text.split()) >= _MIN_NOTICE_WORDS


def _score_site(site: pa.Table) -> pa.Table:
    """Compute importance bottom-up, weighting each node's own text and its children by character count."""
    children_by_parent = defaultdict(list)
    for node in site.sort_by("box").to_pylist():
        children_by_parent[node["parent"]].append(node)
    nodes = list(children_by_parent[None])
    for node in nodes:
        children = children_by_parent[node["box"]]
        children[:] = [
            child
            for child in children
            if not child["is_paragraph"] or 2 * child["pages"] > node["pages"]
        ]
        nodes += children
    for node in reversed(nodes):
        children = children_by_parent[node["box"]]
        node["branch_characters"] = node["characters"] + sum(
            child["branch_characters"] for child in children
        )
        subtree_score = node["novel_characters"] + sum(
            child["importance"] * child["branch_characters"] for child in children
        )
        subtree_score /= max(node["branch_characters"], 1)
        node["importance"] = round(
            (1 - _ATTENUATION) * node["presentation"] + _ATTENUATION * subtree_score, 6
        )
        node["content"] = round(
            node["novel_characters"] / max(node["characters"], 1), 6
        )
        node["information"] = round(node["novel_characters"] / node["pages"], 3)
        for child in children:
            if child["is_paragraph"]:
                child["importance"] = child["content"] = round(
                    1 - math.log(child["pages"], node["pages"]), 6
                )
    score_fields = [pa.field(name, pa.float64()) for name in _SCORE_FIELDS]
    passthrough_fields = [
        site.field(name) for name in ("host", "box", "parent", "pages", "headline")
    ]
    return pa.Table.from_pylist(nodes, pa.schema(passthrough_fields + score_fields))


def _serialize_site_scores(site: pa.Table) -> pa.Table:
    """Serialize a site's scores into one binary value that is cheap to join onto each of its pages."""
    scores = np.rec.fromarrays(
        [site[name].to_numpy() for name in _SCORE_DTYPE.names], dtype=_SCORE_DTYPE
    )
    return pa.table({"host": site["host"][:1], "ratings": [scores.tobytes()]})


def _deserialize_site_scores(payload: bytes) -> dict[int, NodeScore]:
    return {
        key: NodeScore(*values)
        for key, *values in np.frombuffer(payload, _SCORE_DTYPE).tolist()
    }


def _extract_page_text(page: Page, site: dict[int, NodeScore], threshold: float) -> str:
    scores = {
        node: site.get(node.key) or _score_standalone_node(node) for node in page.boxes
    }
    for node in _find_duplicated_content(page, scores, threshold):
        scores[node] = _score_standalone_node(node)
    use_semantic_tags = (
        sum(site[node.key].information for node in page.boxes if node.key in site)
        < _MIN_INFORMATION
    )
    subtree_roots = _find_main_subtrees(page, site, scores, use_semantic_tags)
    subtree_nodes = dom.with_descendants(subtree_roots)
    min_score = threshold * max(
        (scores[node].content for node in subtree_nodes if node.texts), default=0
    )
    # A parent's importance may come from its children, so its own text is filtered by its content score.
    content_nodes = {
        node
        for node in subtree_nodes
        if (scores[node].content if node.children else scores[node].importance)
        >= min_score
    }
    content_nodes |= {
        node
        for node in subtree_roots
        if node.in_article and (use_semantic_tags or node.key not in site)
    }
    return page.text(
        content_nodes,
        _find_template_paragraphs(page.paragraphs(content_nodes), site, threshold),
    )


def _find_template_paragraphs(
    paragraphs: list[Paragraph], site: dict[int, NodeScore], threshold: float
) -> set[Paragraph]:
    """Return the paragraphs that belong to the site's template.

    If repeated paragraphs make up most of the text, they may be an article duplicated across the site. In that
    case, return only those that appear on every page of a node whose text otherwise varies.
    """
    repeated = [
        paragraph
        for paragraph in paragraphs
        if (score := site.get(paragraph.key)) and score.content < threshold
    ]
    if 2 * sum(len(paragraph.text) for paragraph in repeated) > sum(
        len(paragraph.text) for paragraph in paragraphs
    ):
        return {
            paragraph
            for paragraph in repeated
            if not site[paragraph.key].content
            and site[paragraph.box.key].content >= threshold
        }
    return set(repeated)


def _find_duplicated_content(
    page: Page, scores: dict[BlockNode, NodeScore], threshold: float
) -> Iterator[BlockNode]:
    """Yield the nodes of same-signature sibling subtrees that hold most of a page's prose but score as template.

    An article duplicated across a site may be the only one with its paragraph count, so no other article
    shares its paragraphs' positions in the tree.
    """
    prose_lengths = sum_subtrees(
        page.boxes,
        lambda node: sum(len(text) for kind, text in node.texts if kind == dom.PROSE),
    )
    sibling_groups = defaultdict(list)
    for node in page.boxes:
        sibling_groups[node.parent, node.signature].append(node)
    for siblings in sibling_groups.values():
        if (
            len(siblings) >= _MIN_PARAGRAPHS
            and 2 * sum(map(prose_lengths.get, siblings)) > prose_lengths[page.boxes[0]]
        ):
            if all(
                scores[node].importance < threshold
                for node in dom.with_descendants(siblings)
                if node.texts
            ):
                yield from dom.with_descendants(siblings)


def _find_main_subtrees(
    page: Page,
    site: dict[int, NodeScore],
    scores: dict[BlockNode, NodeScore],
    use_semantic_tags: bool,
) -> list[BlockNode]:
    """Find the main content roots by descending into the most informative child without losing the headline.

    An article or main node guides the descent only if ``use_semantic_tags`` is set or it is not in the site tree.
    """
    roles = {
        node: node.role if use_semantic_tags or node.key not in site else dom.PLAIN
        for node in page.boxes
    }
    information = sum_subtrees(page.boxes, lambda node: scores[node].information)
    headline_counts = sum_subtrees(page.boxes, lambda node: scores[node].headline)
    semantic_tag_counts = sum_subtrees(
        page.boxes, lambda node: roles[node] in (dom.ARTICLE, dom.MAIN)
    )
    node = page.boxes[0]
    while node.children and roles[node] != dom.ARTICLE:
        candidates = [child for child in node.children if semantic_tag_counts[child]]
        best = max(candidates or node.children, key=information.get)
        if candidates:
            is_dominant = information[best] >= _DOMINANT_SHARE * sum(
                map(information.get, candidates)
            )
        else:
            # The largest subtree is also dominant if it holds all headlines and has no sibling of the same class.
            same_class_children = [
                child
                for child in node.children
                if child.signature == best.signature != best.tag
            ]
            is_sole_headline_subtree = (
                0 < headline_counts[best] == headline_counts[node]
                and len(same_class_children) < 2
            )
            min_information = (
                scores[node].information
                if is_sole_headline_subtree
                else _DOMINANT_SHARE * information[node]
            )
            is_dominant = (
                best.key in site
                and not dom.is_paragraph(best)
                and information[best] > min_information
            )
        if not is_dominant:
            return candidates or [node]
        if (
            headline_counts[node]
            and not headline_counts[best]
            and (node.parent or not candidates)
        ):
            up_to_best = node.children[: node.children.index(best) + 1]
            from_headline = list(
                dropwhile(lambda child: not headline_counts[child], up_to_best)
            )
            return [node] if scores[node].headline else from_headline or [node]
        node = best
    return [node]


def _score_standalone_node(node: BlockNode) -> NodeScore:
    """Score a node without site statistics, treating all of its non-link text as novel."""
    information = sum(len(text) for kind, text in node.texts if kind != dom.LINK)
    content_score = information / max(sum(len(text) for _, text in node.texts), 1)
    return NodeScore(
        content_score,
        content_score,
        information,
        any(kind == dom.HEADLINE for kind, _ in node.texts),
    )
