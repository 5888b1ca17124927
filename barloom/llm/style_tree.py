"""Main text extraction (boilerplate removal) for web pages, using site style trees.

The pages of a host are merged into one tree whose nodes are the paths of their layout elements. A node has high
presentation importance if its children vary across pages, and high content importance if its text blocks do;
both are entropies over the node's pages. Template nodes score low on both. Importance is propagated up each
page's own tree, and subtrees that score far below the page's main content node are pruned.

Entropy can't distinguish rotating ads or reader comments from an article, and gives no signal on a single-page
site. Importance is therefore weighted by a prior derived from the node's markup, and by its share of non-link text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.markup import PageNode, ParsedPage, fingerprint
from barloom.llm.runtime import Batches, map_batches, slice_batches, stored, text_of
from barloom.operators.skew import lookup_join

HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Fraction of a node's importance that comes from its presentation; the rest comes from its content.
PRESENTATION_WEIGHT = 0.1

NODE_FIELDS = {
    **dict.fromkeys(("number", "parent", "n_chars"), pa.int32()),
    **dict.fromkeys(("path", "style"), pa.int64()),
    **dict.fromkeys(("weight", "unlinked"), pa.float64()),
    "blocks": pa.map_(pa.int64(), pa.int32()),
}
OUTLINE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "site": pa.int64(),
        "branches": pa.list_(pa.struct(NODE_FIELDS)),
    }
)

# Tags, and words in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright footer header hidden masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Words indicating that a name describes an element's state, as in "has-sidebar", rather than its role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Weight of text outside a page's article element, and the share of text the element must hold for it to apply.
OUTSIDE_WEIGHT, ARTICLE_SHARE = 0.25, 0.25


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Text blocks are joined with newlines in document order. The text is empty if the html is null or has no main
    content. Pages whose url has no host are treated as one site. Duplicate rows are preserved in the output, but
    identical pages count only once in their site's style tree.

    Args:
        min_importance: Minimum importance needed to keep a node, relative to the page's main content node.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATTERN, 1))
    pages = pages.select(
        "page_id", "url", F.xxhash64(host).alias("site"), text_of("html")
    )
    pages = pages.withColumn("page", F.xxhash64("site", "html"))
    outlines = map_batches(
        pages.select("page", "site", "html"),
        _build_outline_batches,
        from_arrow_schema(OUTLINE_SCHEMA),
    )
    nodes = stored(outlines.dropDuplicates(["page"])).select(
        "page", "site", F.inline("branches")
    )

    # Nodes that appear on only one page default to the maximum importance.
    importance = F.expr(
        f"coalesce({PRESENTATION_WEIGHT} * presentation + {1 - PRESENTATION_WEIGHT} * content, 1)"
    )
    scored_node = F.struct(
        "number",
        "parent",
        "n_chars",
        "weight",
        (importance * F.col("unlinked")).alias("importance"),
    )
    joined_nodes = lookup_join(
        nodes.drop("blocks"),
        build_site_style_trees(nodes.dropna(subset="style")),
        ["site", "path"],
    )

    def prune_trees(batches: Batches) -> Batches:
        for batch in batches:
            content_ids = [
                select_content_nodes(tree.as_py(), min_importance)
                for tree in batch["tree"]
            ]
            yield pa.record_batch(
                {
                    "page": batch["page"],
                    "kept": pa.array(content_ids, pa.list_(pa.int32())),
                }
            )

    def extract_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            texts = map(
                ParsedPage.text_of,
                map(ParsedPage, batch["html"].to_pylist()),
                batch["kept"].to_pylist(),
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    trees = joined_nodes.groupBy("page").agg(
        F.sort_array(F.collect_list(scored_node)).alias("tree")
    )
    annotated_pages = lookup_join(
        pages,
        map_batches(trees, prune_trees, "page bigint, kept array<int>"),
        ["page"],
        "inner",
    )
    return map_batches(
        annotated_pages,
        extract_texts,
        pages.select("page_id", "url", F.col("html").alias("text")).schema,
    )


def build_site_style_trees(nodes: DataFrame) -> DataFrame:
    """Compute the ``presentation`` and ``content`` importance, from 0 to 1, of each node shared by multiple pages.

    Presentation importance is the entropy of the node's styles, with its page count as the log base. Content
    importance is 1 minus the length-weighted mean entropy of its blocks' distribution over those pages. Its
    log base is the page count plus one, so that a few pages aren't conclusive evidence of a template.
    """
    node_key = ["site", "path"]
    styles = nodes.groupBy(*node_key, "style").count().groupBy(node_key)
    styles = styles.agg(
        F.sum("count").alias("n_pages"), F.expr("sum(count * ln(count)) AS order")
    ).where("n_pages > 1")
    blocks = nodes.select(*node_key, F.explode("blocks").alias("block", "n_chars"))
    blocks = blocks.groupBy(*node_key, "block", "n_chars").count()
    entropy = blocks.groupBy(node_key).agg(
        F.expr("sum(n_chars * count * ln(count)) / sum(n_chars * count) AS spread")
    )
    return styles.join(entropy, node_key, "left").selectExpr(
        *node_key,
        "round(1 - order / n_pages / ln(n_pages), 9) AS presentation",
        "round(1 - coalesce(spread, 0) / ln(n_pages + 1), 9) AS content",
    )


def build_outline(page: ParsedPage) -> list[dict]:
    """Return one record per page node, with the hashes and lengths of its blocks in place of their text.

    When nodes share a path, the first represents them all in the site style tree; the others have a null ``style``.
    """
    weights = _content_priors(page)
    blocks_by_path = {node.path: {} for node in page.branches}
    for node, text in page.blocks:
        blocks_by_path[node.path][fingerprint(text)] = len(text)
    node_ids = {node: node_id for node_id, node in enumerate(page.branches)}
    return [
        {
            "number": node_id,
            "parent": node_ids.get(node.parent),
            "path": node.path,
            "n_chars": node.n_chars,
            "weight": weights[node],
            "unlinked": (
                1.0
                if _is_article(node)
                else 1 - node.n_link_chars / max(node.n_chars, 1)
            ),
            "style": (
                fingerprint(" ".join(node.style))
                if node.path in blocks_by_path
                else None
            ),
            "blocks": list(blocks_by_path.pop(node.path, {}).items()),
        }
        for node, node_id in node_ids.items()
    ]


def select_content_nodes(tree: Sequence[Mapping], min_importance: float) -> list[int]:
    """Return the ids of nodes whose own text is kept, given :func:`build_outline` records with an ``importance``."""
    scores = [node["weight"] * node["importance"] for node in tree]

    # A node's composite importance is the mean score of its subtree, weighted by text length.
    weighted_sums = Counter()
    subtree_chars = Counter()
    for node_id, node in reversed(list(enumerate(tree))):
        weighted_sums[node_id] += scores[node_id] * node["n_chars"]
        subtree_chars[node_id] += node["n_chars"]
        weighted_sums[node["parent"]] += weighted_sums[node_id]
        subtree_chars[node["parent"]] += subtree_chars[node_id]

    main_node = max(
        tree,
        key=lambda node: (
            node["n_chars"] and node["weight"],
            node["importance"] * node["n_chars"],
        ),
    )
    node_id, threshold, retained = (
        main_node["number"],
        min_importance * scores[main_node["number"]],
        {None},
    )
    while node_id is not None:
        retained.add(node_id)
        node_id = tree[node_id]["parent"]
    for node_id, node in enumerate(tree):
        if (
            node["parent"] in retained
            and weighted_sums[node_id] >= threshold * subtree_chars[node_id]
        ):
            retained.add(node_id)
    return [
        node_id
        for node_id in sorted(retained - {None})
        if tree[node_id]["n_chars"] and scores[node_id] >= threshold > 0
    ]


def _build_outline_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        outlines = [
            build_outline(ParsedPage(html)) for html in batch["html"].to_pylist()
        ]
        yield pa.record_batch([batch["page"], batch["site"], outlines], OUTLINE_SCHEMA)


def _is_article(node: PageNode) -> bool:
    return (
        node.tag in ("article", "main")
        or ("main",) in node.names
        or ("article",) in node.names
    )


@lru_cache(maxsize=4096)
def _boilerplate_roles(tag: str, names: tuple[tuple[str, ...], ...]) -> frozenset[str]:
    """Return the boilerplate roles, if any, indicated by an element's markup."""
    words = {word for name in names if MODIFIER_WORDS.isdisjoint(name) for word in name}
    return BOILERPLATE_WORDS & words | BOILERPLATE_TAGS & {tag}


def _content_priors(page: ParsedPage) -> dict[PageNode | None, float]:
    """Estimate how likely each node is to contain main text, based on the markup alone."""
    article_counts, main_counts = Counter(), Counter()
    for node in reversed(page.branches):
        article_counts[node.parent] += article_counts[node] + _is_article(node)
        main_counts[node.parent] += main_counts[node] + (node.tag == "main")

    weights, in_article = {None: 1.0}, {None: False}
    for node in page.branches:
        in_article[node] = in_article[node.parent] or _is_article(node)
        # An article's own header contains its title, and some sites wrap the whole page in a form. Any
        # ancestor of the main element is a wrapper rather than boilerplate, regardless of its name.
        exempt_roles = (
            {"header"}
            if in_article[node]
            else {"form"} if article_counts[node] else set()
        )
        is_boilerplate = (
            _boilerplate_roles(node.tag, node.names) - exempt_roles
            and not main_counts[node]
        )
        weights[node] = 0.0 if is_boilerplate else weights[node.parent]

    text_lengths = Counter()
    for node in page.branches:
        text_lengths[in_article[node]] += weights[node] * (
            node.n_chars - node.n_link_chars
        )
    outside_weight = (
        OUTSIDE_WEIGHT
        if text_lengths[True] > ARTICLE_SHARE * text_lengths.total()
        else 1.0
    )
    return {
        node: weight if in_article[node] else weight * outside_weight
        for node, weight in weights.items()
    }
