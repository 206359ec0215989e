"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, KDD 2003).

The DOMs of a host's pages are merged into one tree. A node's id is a hash of its host and its path from the root,
so merging is a grouped count with map-side combining, and no task ever holds a whole site. Template boilerplate
has low importance; content that varies between pages has high importance.
"""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from txnsentry.errors import require_columns
from txnsentry.llm.html_outline import PROSE_TAGS, Outline, parse_outline
from txnsentry.llm.page_pruning import NodeImportance, prune_page
from txnsentry.llm.rows import (
    lookup_join,
    select_aliased,
    checkpoint_and_release,
    unused_column_name,
    text_bytes,
)
from txnsentry.llm.url_rules import url_host

THRESHOLD = 0.55

# A page's feature at one node: either a layout of child elements (n_chars = 0) or a text block.
_FEATURE_TYPE = pa.struct(
    {"node": pa.int64(), "digest": pa.int64(), "n_chars": pa.int32()}
)


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``. A higher ``threshold`` removes more content.

    Null or empty HTML and boilerplate-only pages give empty text. Each page whose ``url`` has no host is treated as its
    own site. Pages with the same text count once in the tree, but all rows are returned. Other columns are preserved,
    except that an existing ``text`` is overwritten. Pages are never truncated, and empty input gives an empty result.
    """
    require_columns(pages_df.columns, ["url", "html"])
    key = _page_key()
    page_features_df = _extract_page_features(pages_df)
    page_nodes_df = page_features_df.select(
        *key, explode(array_distinct("features.node")).alias("node")
    )
    scored_df = page_nodes_df.join(
        checkpoint_and_release(_compute_node_importance(page_features_df)), "node"
    )
    page_scores_df = scored_df.groupBy(*key).agg(
        collect_set(struct("node", *NodeImportance._fields)).alias("nodes")
    )

    @arrow_udf("string")
    def prune_pages(
        sites: pa.Array, html_batch: pa.Array, node_scores: pa.Array
    ) -> pa.Array:
        texts = []
        for site, html, nodes in zip(sites.to_pylist(), html_batch, node_scores):
            page = _parse_page(html)
            importance_by_node = {
                node.pop("node"): NodeImportance(**node) for node in nodes.as_py()
            }
            texts.append(
                prune_page(
                    page,
                    [importance_by_node[node] for node in _node_ids(page, site)],
                    threshold,
                )
            )
        return pa.array(texts, pa.string())

    tree_col = unused_column_name(pages_df, "tree")
    enriched_df = lookup_join(
        pages_df, key, checkpoint_and_release(page_scores_df), tree_col
    )
    text = prune_pages(key["site"], text_bytes("html"), col(tree_col)["nodes"])
    return enriched_df.withColumn("text", text).drop(tree_col, "html")


def build_site_style_tree(pages_df: DataFrame) -> DataFrame:
    """Build each host's style tree, with ``n_pages`` and ``presentation`` and ``content`` importance per ``node``."""
    require_columns(pages_df.columns, ["url", "html"])
    return _compute_node_importance(_extract_page_features(pages_df))


def _page_key() -> dict[str, Column]:
    host = url_host(col("url"))
    digest = xxhash64(text_bytes("html"))
    return {
        "site": shiftrightunsigned(
            when(host != "", xxhash64(host)).otherwise(digest), 1
        ),
        "page": digest,
    }


def _extract_page_features(pages_df: DataFrame) -> DataFrame:
    """Extract each page's features. The text is omitted because reparsing a page is cheaper than storing it."""

    @arrow_udf("array<struct<node: bigint, digest: bigint, n_chars: int>>")
    def extract_features(sites: pa.Array, html_batch: pa.Array) -> pa.Array:
        features = [
            _extract_node_features(_parse_page(html), site)
            for site, html in zip(sites.to_pylist(), html_batch)
        ]
        return pa.array(features, pa.list_(_FEATURE_TYPE))

    key = _page_key()
    return checkpoint_and_release(
        select_aliased(
            pages_df,
            key | {"features": extract_features(key["site"], text_bytes("html"))},
        )
    )


def _compute_node_importance(page_features_df: DataFrame) -> DataFrame:
    """Compute presentation and content importance from entropies whose log base is the node's page count.

    Presentation importance is the entropy of the node's layouts. A text that appears on n pages has entropy log n, and
    content importance is one minus the mean of that entropy, weighted by character count.
    """
    features_df = (
        page_features_df.select("features").distinct().select(inline("features"))
    )
    counts_df = features_df.groupBy("node", "digest", "n_chars").agg(
        count("*").alias("n")
    )
    node_stats_df = counts_df.groupBy("node").agg(
        expr("sum(n) FILTER (WHERE n_chars = 0) AS n_pages"),
        expr("sum(n * ln(n)) FILTER (WHERE n_chars = 0) AS layout_spread"),
        expr("try_divide(sum(n * n_chars * ln(n)), sum(n * n_chars)) AS text_spread"),
    )
    return node_stats_df.selectExpr(
        "node",
        "n_pages",
        "round(1 - coalesce(try_divide(layout_spread / n_pages, ln(n_pages)), 0), 9) AS presentation",
        "round(1 - coalesce(try_divide(text_spread, ln(n_pages)), 0), 9) AS content",
    )


def _parse_page(html: pa.BinaryScalar) -> Outline:
    return parse_outline(html.as_py().decode(errors="replace"))


def _node_ids(page: Outline, site: int) -> list[int]:
    """Return the style tree node id of each element.

    Sibling paragraphs or list items with the same signature share an id; such containers are distinguished by position.
    """
    ids = [site] * len(page.elements)
    for parent_idx, element in enumerate(page.elements):
        if not element.children:
            continue
        signature_counts = Counter(
            page.elements[child].signature for child in element.children
        )
        seen_counts = Counter()
        for child in element.children:
            path_segment = page.elements[child].signature
            if (
                signature_counts[path_segment] > 1
                and page.elements[child].tag not in PROSE_TAGS
            ):
                seen_counts[path_segment] += 1
                path_segment = f"{path_segment} {seen_counts[path_segment]}/{signature_counts[path_segment]}"
            ids[child] = _hash(path_segment, ids[parent_idx])
    return ids


def _extract_node_features(page: Outline, site: int) -> list[tuple[int, int, int]]:
    """Return one layout feature per node, plus one feature for each of its distinct text blocks."""
    ids = _node_ids(page, site)
    layouts: dict[int, list[str]] = {}
    for node, element in zip(ids, page.elements):
        layouts.setdefault(node, []).extend(
            page.elements[child].signature for child in element.children
        )
    layout_features = {
        (node, _hash(" ".join(sig for sig, _ in groupby(signatures))), 0)
        for node, signatures in layouts.items()
    }
    return sorted(
        layout_features
        | {
            (ids[element_idx], _hash(text), len(text))
            for element_idx, text in page.blocks
        }
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
