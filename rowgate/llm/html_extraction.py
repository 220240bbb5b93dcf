"""Extract the main text of web pages using a site style tree.

The layouts of all pages from a host are merged into one tree by aggregating on each region's path.
A node's presentation importance reflects how much the styles of its children vary across pages,
and its content importance how much its text varies. Both are measured by entropy. Low-importance
branches are treated as the site template and pruned from each page. See Yi, Liu and Li,
"Eliminating Noisy Information in Web Pages for Data Mining" (2003).

Entropy cannot distinguish user comments from the article, and gives no signal for single-page
hosts. By default, regions that the markup identifies as boilerplate therefore also get zero
importance.
"""

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowgate.llm.batches import make_text_udf
from rowgate.llm.frames import (
    partition_salted_join,
    unique_column_name,
    with_lookup_struct,
)
from rowgate.llm.page_layout import PageLayout
from rowgate.llm.urls import url_host
from rowgate.workspace import materialize

# Weight of the descendants in the importance of a single-style node. Decays with more styles.
ATTENUATION = 0.9
_MIN_NON_LINK_RATIO = 0.5

_REGIONS_TYPE = "array<struct<node:long,parent:int,furniture:boolean,main:boolean,has_text:boolean>>"
_OUTLINE_TYPE = (
    f"struct<page:long,layout:long,regions:{_REGIONS_TYPE},styles:array<struct<node:long,style:long>>,"
    "blocks:array<struct<node:long,block:long,chars:long,link_chars:long>>>"
)
_CONTENT_TYPE = "struct<layout:long,blocks:array<struct<node:long,text:string>>>"


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Add or replace `text` on `(url, html)` rows with the content blocks, joined by blank lines.

    min_importance: threshold for keeping a branch, as a fraction of the importance of the page's
        most informative region.
    trust_markup: whether to use tags, classes and roles that mark main content or boilerplate.

    Null html yields empty text. Pages without a host are treated as one site. Pages are
    deduplicated before building the tree so that a repeated article is not mistaken for a
    template. Each duplicate still gets its text.
    """
    udf_args = F.make_valid_utf8("html"), F.make_valid_utf8(url_host("url"))
    outlines = pages.select(
        _make_page_udf(_build_outline, _OUTLINE_TYPE)(*udf_args).alias("outline")
    )
    outlines = materialize(
        outlines.select("outline.*").dropDuplicates(["page"]), "outlines"
    )
    content_nodes = _select_content_nodes(
        outlines, _build_style_tree(outlines), min_importance, trust_markup
    )

    # Re-parsing the pages is cheaper than materializing and shuffling their text.
    content_col, lookup_col = (
        unique_column_name(pages, name) for name in ("_content", "_verdict")
    )
    parsed = pages.withColumn(
        content_col, _make_page_udf(_content, _CONTENT_TYPE)(*udf_args)
    )
    joined = with_lookup_struct(
        parsed,
        lookup_col,
        content_nodes,
        {"layout": F.col(content_col)["layout"]},
        like=outlines,
    )
    blocks = F.filter(
        F.col(content_col)["blocks"],
        lambda block: F.array_contains(F.col(lookup_col)["nodes"], block["node"]),
    )
    return joined.withColumn("text", F.array_join(blocks["text"], "\n\n")).drop(
        content_col, lookup_col
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return each node's style count, presentation and content importance, and text statistics."""
    uses = F.col("uses")
    styles = outlines.select(F.inline("styles")).groupBy("node", "style")
    style_stats = (
        styles.agg(F.count("*").alias("uses"))
        .groupBy("node")
        .agg(
            F.sum(uses).alias("pages"),
            F.count("*").alias("styles"),
            (F.log(F.sum(uses)) - F.sum(uses * F.log(uses)) / F.sum(uses)).alias(
                "style_entropy"
            ),
        )
    )
    # A block shared by n pages has entropy log(n) across pages.
    blocks = outlines.select(F.inline("blocks")).groupBy("node", "block")
    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    content_stats = (
        blocks.agg(F.log(F.count("*")).alias("entropy"), *char_sums)
        .groupBy("node")
        .agg(
            F.sum(F.col("chars") * F.exp(-F.col("entropy"))).alias("new_chars"),
            *char_sums,
        )
    )
    # Both importance scores range from 0 (all pages identical) to 1 (all pages distinct).
    n_pages, chars = F.col("pages"), F.col("chars")
    content_score = F.when(
        n_pages > 1, (n_pages * F.col("new_chars") / chars - 1) / (n_pages - 1)
    ).otherwise(1)
    presentation_score = F.when(
        n_pages > 1, F.col("style_entropy") / F.log(n_pages)
    ).otherwise(1)
    return style_stats.join(content_stats, "node", "left").select(
        "node",
        "styles",
        F.round(presentation_score, 9).alias("presentation"),
        F.round(content_score, 9).alias("content"),
        (1 - F.col("link_chars") / chars).alias("unlinked"),
        (chars / n_pages).alias("chars"),
    )


def _select_content_nodes(
    outlines: DataFrame, tree: DataFrame, min_importance: float, trust_markup: bool
) -> DataFrame:
    """Join each distinct `layout` to the style tree and return the `nodes` whose text is kept."""

    @F.arrow_udf("array<long>")
    def prune(layouts: pa.Array) -> pa.Array:
        content_nodes = [
            _prune(layout, min_importance, trust_markup)
            for layout in layouts.to_pylist()
        ]
        return pa.array(content_nodes, pa.list_(pa.int64()))

    layouts = outlines.select("layout", "regions").dropDuplicates(["layout"])
    regions = layouts.select("layout", F.posexplode("regions")).select(
        "layout", "pos", "col.*"
    )
    scored = partition_salted_join(regions, tree, ["node"])
    region = F.struct("pos", *scored.drop("layout", "pos").columns)
    by_layout = scored.groupBy("layout").agg(
        F.sort_array(F.collect_list(region)).alias("regions")
    )
    return by_layout.select("layout", prune("regions").alias("nodes"))


def _prune(regions: list[dict], min_importance: float, trust_markup: bool) -> list[int]:
    """Return a layout's nodes with important text, excluding those in low-importance branches."""
    text_regions = [region for region in regions if region["has_text"]]
    has_main = trust_markup and any(
        region["main"] and not region["furniture"] for region in regions
    )
    if trust_markup:
        non_boilerplate = (region for region in text_regions if not region["furniture"])
        text_regions = [
            region for region in non_boilerplate if region["main"] == has_main
        ]
    # If the declared main content mostly repeats, the pages are near duplicates and no template
    # can be inferred.
    total_chars = sum(region["chars"] for region in text_regions)
    if (
        not total_chars
        or has_main
        and sum(map(_weighted_text_length, text_regions)) < min_importance * total_chars
    ):
        return [region["node"] for region in text_regions]

    top_region = max(text_regions, key=_weighted_text_length)
    threshold = min_importance * _text_importance(top_region)
    keep_mask = [
        importance >= threshold
        for importance in _branch_importances(regions, text_regions)
    ]
    pos = top_region["pos"]
    while pos >= 0:
        keep_mask[pos], pos = True, regions[pos]["parent"]
    for region in regions[1:]:
        keep_mask[region["pos"]] &= keep_mask[region["parent"]]
    important = (
        region for region in text_regions if _text_importance(region) >= threshold
    )
    low_link_density = (
        region for region in important if region["unlinked"] >= _MIN_NON_LINK_RATIO
    )
    return [region["node"] for region in low_link_density if keep_mask[region["pos"]]]


def _branch_importances(regions: list[dict], text_regions: list[dict]) -> list[float]:
    """Score nodes bottom-up, combining presentation with length-weighted subtree importance."""
    chars, weighted_sums, importances = ([0.0] * len(regions) for _ in range(3))
    for region in text_regions:
        chars[region["pos"]] = region["chars"]
        weighted_sums[region["pos"]] = (
            region["chars"] * region["content"] * region["unlinked"]
        )
    for region in reversed(regions[1:]):
        pos, parent = region["pos"], region["parent"]
        if chars[pos]:
            importances[pos] = _composite_importance(
                region, weighted_sums[pos] / chars[pos]
            )
            chars[parent] += chars[pos]
            weighted_sums[parent] += chars[pos] * importances[pos]
    return importances


def _composite_importance(node: dict, subtree_importance: float) -> float:
    subtree_weight = ATTENUATION ** node["styles"]
    return (1 - subtree_weight) * node[
        "presentation"
    ] + subtree_weight * subtree_importance


def _text_importance(node: dict) -> float:
    """Return the importance of a node's own text. Link text is navigational, so it scores zero."""
    return _composite_importance(node, node["content"]) * node["unlinked"]


def _weighted_text_length(node: dict) -> float:
    return node["chars"] * _text_importance(node)


def _make_page_udf(
    func: Callable[..., tuple], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of a page layout and its node ids as a UDF over html and host columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(pages: pa.Array, hosts: pa.Array) -> pa.Array:
        layouts = (PageLayout(page or "") for page in pages.to_pylist())
        page_hosts = zip(layouts, hosts.to_pylist(), strict=True)
        return pa.array(
            [func(page, _compute_node_ids(page, host)) for page, host in page_hosts],
            arrow_type,
        )

    return make_text_udf(process_batch, return_type)


def _compute_node_ids(page: PageLayout, host: str) -> list[int]:
    """Hash each region's path from the host. Same-label siblings are distinguished by position."""
    nodes = [_digest(host)] * len(page.regions)
    for parent, region in enumerate(page.regions):
        if region.children:
            labels = [page.regions[child].label for child in region.children]
            label_counts = Counter(labels)
            seen = dict.fromkeys(labels, 0)
            for child, label in zip(region.children, labels, strict=True):
                seen[label] += 1
                nodes[child] = _digest(
                    f"{nodes[parent]} {label} {seen[label]}/{label_counts[label]}"
                )
    return nodes


def _describe_regions(page: PageLayout, nodes: list[int]) -> list[tuple]:
    text_regions = {block.region for block in page.blocks}
    return [
        (nodes[pos], region.parent, region.furniture, region.main, pos in text_regions)
        for pos, region in enumerate(page.regions)
    ]


def _build_outline(page: PageLayout, nodes: list[int]) -> tuple:
    """Summarise a page without its text. A node's style is the sequence of its children's labels."""
    regions = _describe_regions(page, nodes)
    styles = [
        (
            node,
            _digest("/".join(page.regions[child].label for child in region.children)),
        )
        for node, region in zip(nodes, page.regions, strict=True)
    ]
    blocks = [
        (nodes[pos], _digest(text), len(text), link_chars)
        for pos, text, link_chars in page.blocks
    ]
    layout_id = _digest(repr(regions))
    return (
        _digest(repr((layout_id, blocks))),
        layout_id,
        regions,
        styles,
        list(dict.fromkeys(blocks)),
    )


def _content(page: PageLayout, nodes: list[int]) -> tuple:
    blocks = [(nodes[block.region], block.text) for block in page.blocks]
    return _digest(repr(_describe_regions(page, nodes))), blocks


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
