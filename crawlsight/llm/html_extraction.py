"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of all pages on a host are merged by grouping their nodes by path. A node's importance
grows with how much it varies across pages, both in *presentation* (its sequence of children) and in
*content* (its text blocks). Both scores are entropies computed with Spark aggregations, so no task
holds an entire site. Branches that score far below the best node on their page are then pruned.

Entropy cannot detect ads and comments that differ on every page, or any boilerplate on a
single-page site. Importance is therefore scaled by a markup prior, which is zero for nodes labelled
as boilerplate and reduced for nodes with high link density or outside a marked article.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsight.llm import arrays
from crawlsight.llm.frames import salted_lookup, stored
from crawlsight.llm.page_outline import Node, Outline

# Decay factor applied to the weight of a node's children, once per distinct style of the node.
_ATTENUATION = 0.9
_OUTSIDE_ARTICLE_WEIGHT = 0.001
_BATCH_BYTES = 2 << 20


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    A branch is pruned if its importance is below ``threshold`` times that of the best node on its
    page. Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines.

    Null or empty pages yield empty text. A page whose URL has no host is treated as its own site.
    Duplicate rows are preserved, but duplicate pages count only once in the style tree. Other
    columns are ignored, and empty input yields an empty DataFrame.
    """
    host = F.lower(
        F.regexp_extract("url", r"^(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    site = F.coalesce(F.nullif(host, F.lit("")), F.xxhash64(html).cast("string"))
    pages = pages.select(
        "page_id", "url", site.alias("site"), html.cast("binary").alias("html")
    )
    pages = pages.withColumn("page", F.xxhash64("site", "html"))

    nodes = pages.select("page", "site", "html").mapInArrow(
        _extract_nodes, "page long, path long, style long, blocks array<long>"
    )
    nodes = stored(nodes.distinct())
    scored = salted_lookup(
        nodes.select("page", "path"), _build_style_tree(nodes), ["path"], "page"
    )
    importance = F.struct("path", "presentation", "content", "n_styles")
    trees = scored.groupBy("page").agg(F.collect_list(importance).alias("tree"))

    # HTML dominates the shuffle size, and zstd compresses it far better than Spark's shuffle codec.
    @F.arrow_udf("binary")
    def compress(markup: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            (compressor.compress(page.as_py()) for page in markup), pa.binary()
        )

    @F.arrow_udf("string")
    def extract_text(
        sites: pa.Array, compressed_html: pa.Array, trees: pa.Array
    ) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        texts = []
        for site, page, tree in zip(sites, compressed_html, trees):
            outline = Outline(
                site.as_py(),
                decompressor.decompress(page.as_py()).decode(errors="replace"),
            )
            path_stats = {node["path"] % 2**64: node for node in tree.as_py() or ()}
            texts.append(_prune_boilerplate(outline, path_stats, threshold).encode())
        return pa.array(texts, pa.string())

    compressed = pages.select(
        "page_id", "url", "site", "page", compress("html").alias("packed")
    )
    return salted_lookup(compressed, stored(trees), ["page"], "page_id", "left").select(
        "page_id", "url", extract_text("site", "packed", "tree").alias("text")
    )


def _extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per node of each page, with hashes of its style and distinct text blocks."""
    for batch in batches:
        for rows in arrays.text_slices(batch["html"], _BATCH_BYTES):
            records, blocks = [], []
            for page, site, markup in zip(*batch[rows].to_pydict().values()):
                outline = Outline(site, markup.decode(errors="replace"))
                block_hashes = {node: set() for node in outline.nodes}
                for node, text in outline.blocks:
                    block_hashes[node].add(_hash(text) - 2**63)
                records += [
                    (page % 2**64, node.path, _hash(">".join(node.style)))
                    for node in block_hashes
                ]
                blocks += map(sorted, block_hashes.values())
            page, path, style = np.array(records, np.uint64).view(np.int64).T
            blocks = pa.array(blocks, pa.list_(pa.int64()))
            yield pa.record_batch(
                {"page": page, "path": path, "style": style, "blocks": blocks}
            )


def _build_style_tree(nodes: DataFrame) -> DataFrame:
    """Compute importance scores in [0, 1] for each node path that occurs on multiple pages.

    Logarithms use base ``n_pages + 1``, which smooths the scores of paths seen on only a few pages.
    """
    features = nodes.select(
        "path", F.posexplode(F.array_prepend("blocks", F.col("style")))
    )
    counts = features.groupBy(
        "path", (F.col("pos") == 0).alias("is_style"), "col"
    ).count()
    n, is_style = F.col("count"), F.col("is_style")
    n_pages = F.sum(F.when(is_style, n))
    base = F.log(n_pages + 1)
    return (
        counts.groupBy("path")
        .agg(
            n_pages.alias("n_pages"),
            F.count_if(is_style).alias("n_styles"),
            (1 - F.sum(F.when(is_style, n * F.log(n))) / n_pages / base).alias(
                "presentation"
            ),
            (1 - F.coalesce(F.avg(F.when(~is_style, F.log(n))), F.lit(0)) / base).alias(
                "content"
            ),
        )
        .where("n_pages > 1")
    )


def _prune_boilerplate(
    outline: Outline, path_stats: Mapping[int, dict], threshold: float
) -> str:
    """Prune low-importance branches and return the remaining text blocks, joined with newlines."""
    priors = _markup_priors(outline)
    defaults = {"presentation": 1, "content": 1, "n_styles": 1}
    node_score = {}
    subtree_score = {}
    weighted_sum = Counter()
    size = Counter()
    for node in reversed(outline.nodes):
        stats = path_stats.get(node.path, defaults)
        decay = math.pow(_ATTENUATION, stats["n_styles"])
        presentation = (1 - decay) * stats["presentation"]
        node_score[node] = priors[node] * (presentation + decay * stats["content"])
        n_characters = node.n_characters * bool(priors[node])
        weighted_sum[node] += node_score[node] * n_characters
        size[node] += n_characters
        subtree_score[node] = presentation + decay * weighted_sum[node] / max(
            size[node], 1
        )
        weighted_sum[node.parent] += subtree_score[node] * size[node]
        size[node.parent] += size[node]

    best = max(
        outline.nodes, key=lambda node: node_score[node] * math.sqrt(node.n_characters)
    )
    cutoff = threshold * node_score[best]
    retained = {None}
    while best:
        retained.add(best)
        best = best.parent
    for node in outline.nodes:
        if node.parent in retained and subtree_score[node] >= cutoff:
            retained.add(node)
    return "\n".join(
        text
        for node, text in outline.blocks
        if node in retained and node_score[node] > cutoff
    )


def _markup_priors(outline: Outline) -> dict[Node, float]:
    """Compute a prior weight in [0, 1] for each node's own text, based on markup alone."""
    size, headline_nodes = Counter(), set()
    for node in reversed(outline.nodes):
        size[node] += node.n_characters
        size[node.parent] += size[node]
        if node.has_headline or node in headline_nodes:
            headline_nodes |= {node, node.parent}
    boilerplate = set()
    for node in outline.nodes:
        wraps_page = node in headline_nodes and 2 * size[node] > size[None]
        if (
            node.is_furniture
            or node.parent in boilerplate
            or (node.is_suspect and not wraps_page)
        ):
            boilerplate.add(node)
    has_article = any(
        node.in_article and node not in boilerplate for node, _ in outline.blocks
    )
    return {
        node: (node not in boilerplate)
        * (_OUTSIDE_ARTICLE_WEIGHT if has_article and not node.in_article else 1)
        * max(
            1 - node.n_linked / max(node.n_characters, 1),
            node.has_headline and node.in_article,
        )
        for node in outline.nodes
    }


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())
