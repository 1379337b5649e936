"""Exact self-join of documents on the Jaccard similarity of their word shingles.

This is a metric-space join: pivots partition the documents into Voronoi regions, documents near a
boundary are replicated across it, and regions are split recursively until they are small. Spark
splits regions that are too large for one task, and each task continues splitting locally; see
:mod:`voronoi`.

Pivots cannot partition unrelated texts, which are all equidistant, so the initial regions come from
prefix filtering. Two linked sets must share a shingle from the rarest fifth of each, so each region
is a connected component over those shingles. This step loses no links and replicates no documents.

Pivots cannot separate near-duplicates of one text either. Documents close to a pivot form its
*core*, whose links follow from the triangle inequality without pairwise comparison. Unless links
are counted, a core also absorbs any document a task finds connected to it. The rest of the region
is joined in tiles of bounded size. Tasks emit only groups and counts, never the matching pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.llm import blocks, voronoi
from crawlsight.llm.frames import (
    filter_by_row_keys,
    get_shuffle_partitions,
    row_key,
    salted_lookup,
    stored,
)
from crawlsight.llm.jaccard_tasks import ISOLATED, MAX_SPLITS, JoinTasks
from crawlsight.llm.shingles import shingle_sets
from crawlsight.operators.graphs import connected_components

REGION_SHINGLES = 1_000_000

_SHRINK_RATIO = 0.8
# Fixed cost per row. A row's load is max(shingle count, text bytes / 8) plus this overhead.
_ROW_OVERHEAD = 50
_PROFILE_SCHEMA = "n_shingles long, rare array<long>, n_rarest long, text string"
_MEMBER_SCHEMA = (
    "node long, text string, load long, copies long, region long, marks long, core long"
)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    count_links: bool = True,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Two rows are linked if their shingle sets (see :func:`shingles.shingle_sets`) have a Jaccard
    similarity of at least ``threshold``. A component is identified by its smallest ``doc_id``. In
    large groups, counting links takes more comparisons than finding components alone.

    Null texts and texts without words have no links. Repeated rows are linked like any other
    duplicates. A row with a null id is included but is ignored when choosing the component id.
    Other columns are ignored, and empty input yields an empty DataFrame. ``region_shingles`` limits
    the size of a task and does not affect the result.
    """
    result = _similarity_join(
        JoinTasks(threshold, n_words, count_links, region_shingles), docs
    )
    return result.select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Deduplicate to exactly one full row per component, keeping the smallest ``doc_id``."""
    result = _similarity_join(
        JoinTasks(threshold, n_words, False, REGION_SHINGLES), docs
    )
    return filter_by_row_keys(
        docs, result.where(F.col("key") == F.col("keeper")).select("key")
    )


def _similarity_join(tasks: JoinTasks, docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and canonical key (``keeper``)."""
    profiles = stored(
        _build_profiles(tasks, docs).withColumn("node", F.monotonically_increasing_id())
    )
    is_candidate = F.col("digest").isNotNull()
    # Collapse rows with identical shingle sets into a single node before the join.
    nodes = stored(
        profiles.where(is_candidate)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            _min_key().alias("key"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "rare", "n_rarest", "text")
            ),
        )
    )
    members = _split_oversized_regions(tasks, _assign_initial_regions(tasks, nodes))
    links = stored(_tile_links(tasks, members).unionByName(_core_links(members)))
    resolved = salted_lookup(
        profiles.where(is_candidate).select("key", "n_shingles", "digest", "node"),
        _resolve_components(nodes, links),
        ["digest"],
        "node",
    )
    singletons = profiles.where(~is_candidate).withColumns(
        {"keeper": F.col("key"), "n_links": F.lit(0)}
    )
    columns = ["key", "n_shingles", "keeper", "n_links"]
    return resolved.select(columns).union(singletons.select(columns))


def _build_profiles(tasks: JoinTasks, docs: DataFrame) -> DataFrame:
    keyed = docs.select(row_key().alias("key"), F.col("text").cast("string"))
    profiles = blocks.BlockedCorpus(keyed.select("key.*", "text")).map_with_counts(
        lambda block: shingle_sets(block["text"], tasks.n_words).values,
        tasks.profile_block,
        f"doc_id long, hash long, digest binary, {_PROFILE_SCHEMA}",
    )
    return profiles.withColumn("key", F.struct("doc_id", "hash")).drop("doc_id", "hash")


def _assign_initial_regions(tasks: JoinTasks, nodes: DataFrame) -> DataFrame:
    """Assign a ``region`` to nodes connected by shared rare shingles, and drop all other nodes."""
    postings = nodes.select(
        "node", "n_rarest", F.posexplode("rare").alias("place", "shingle")
    )
    connects_nodes = (F.count("*") > 1) & F.bool_or(F.col("place") < F.col("n_rarest"))
    targets = postings.groupBy("shingle").agg(
        F.when(connects_nodes, F.min("node")).alias("target")
    )
    edges = salted_lookup(postings, targets.dropna(), ["shingle"], "node")
    regions = connected_components(edges.withColumnRenamed("node", "source"))
    size = F.greatest("n_shingles", F.ceil(F.octet_length("text") / 8))
    return nodes.join(regions, "node").select(
        "node",
        "text",
        (size + _ROW_OVERHEAD).alias("load"),
        "copies",
        F.col("component").alias("region"),
        F.lit(0).cast("long").alias("marks"),
        F.when(F.col("n_rarest") == 0, ISOLATED).otherwise(-1).alias("core"),
    )


def _split_oversized_regions(tasks: JoinTasks, members: DataFrame) -> DataFrame:
    """Repeatedly split regions that are too large for one task, until they stop shrinking."""
    finished, size_limits = [], None
    for depth in range(MAX_SPLITS + 1):
        members = stored(members)
        n_chunks = F.ceil(F.sum("load") / tasks.region_shingles).alias("n_chunks")
        sizes = members.groupBy("region").agg(n_chunks)
        oversized = sizes.where((F.col("n_chunks") > 1) & F.lit(depth < MAX_SPLITS))
        if size_limits is not None:
            oversized = oversized.join(size_limits, "region").where(
                "n_chunks <= most_chunks"
            )
        oversized = stored(oversized.select("region", "n_chunks"))
        if oversized.isEmpty():
            break
        with_sizes = stored(
            salted_lookup(members, oversized, ["region"], "node", "left")
        )
        finished.append(with_sizes.where(F.col("n_chunks").isNull()).drop("n_chunks"))
        members = _split_by_pivots(
            tasks, with_sizes.where(F.col("n_chunks").isNotNull()), depth
        )
        part = F.explode(F.sequence(F.lit(0), F.lit(voronoi.N_PIVOTS))).alias("part")
        size_limits = oversized.select("*", part).select(
            _subregion_id(), (F.col("n_chunks") * _SHRINK_RATIO).alias("most_chunks")
        )
    return reduce(DataFrame.unionByName, finished, members)


def _split_by_pivots(tasks: JoinTasks, members: DataFrame, depth: int) -> DataFrame:
    """Sample pivots for each region and assign its members to subregions, chunk by chunk."""
    sample_key = F.xxhash64("node", F.lit(depth))
    pivots = (
        members.groupBy(
            "region", "n_chunks", F.pmod(sample_key, F.lit(voronoi.N_PIVOTS))
        )
        .agg(
            F.min_by(F.struct("node", "text"), sample_key).alias("pivot"),
            F.min(sample_key).alias("lot"),
        )
        .select(
            "region", _explode_range(F.col("n_chunks")).alias("chunk"), "pivot.*", "lot"
        )
    )
    members = members.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("n_chunks")))
    left, right = (
        df.repartition(get_shuffle_partitions(df), "region", "chunk").groupBy(
            "region", "chunk"
        )
        for df in (members, stored(pivots))
    )
    assigned = left.cogroup(right).applyInArrow(
        lambda chunk, pivot_sample: tasks.split_chunk(
            chunk, pivot_sample.sort_by("lot"), depth
        ),
        f"{_MEMBER_SCHEMA}, part int",
    )
    return assigned.withColumn("region", _subregion_id()).drop("part")


def _tile_links(tasks: JoinTasks, members: DataFrame) -> DataFrame:
    """Self-join each region in tiles (chunk pairs), skipping tiles within its largest core."""
    in_core = F.col("core") >= 0
    cores = members.groupBy("region", "core").agg(F.sum("load").alias("load"))
    main_core = F.max(F.when(in_core, F.struct("load", "core")))
    core_load = F.coalesce(main_core["load"], F.lit(0))
    layouts = cores.groupBy("region").agg(
        main_core["core"].alias("main_core"),
        F.ceil(core_load / tasks.region_shingles).alias("n_inner"),
        F.ceil((F.sum("load") - core_load) / tasks.region_shingles).alias("n_outer"),
    )
    is_inner = F.col("core").eqNullSafe(F.col("main_core"))
    row_hash = F.xxhash64("node", "region")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    chunk = F.when(is_inner, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    tiles = (
        salted_lookup(members, layouts, ["region"], "node")
        .withColumn("chunk", chunk)
        .withColumn(
            "other",
            _explode_range(F.when(is_inner, n_outer).otherwise(n_outer + n_inner)),
        )
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .select(
            "region", "low", "high", "chunk", "node", "text", "copies", "marks", "core"
        )
    )
    return (
        tiles.repartition(get_shuffle_partitions(tiles), "region", "low", "high")
        .groupBy("region", "low", "high")
        .applyInArrow(
            lambda tile: tasks.join_tile(tile), "node long, target long, n_links long"
        )
    )


def _core_links(members: DataFrame) -> DataFrame:
    """Link each core member to its pivot and count its links to all other members of the core."""
    core_members = members.where(
        F.col("core").between(0, ISOLATED - 1) & (F.col("marks") == 0)
    )
    totals = core_members.groupBy("core").agg(F.sum("copies").alias("total"))
    return salted_lookup(core_members, totals, ["core"], "node").select(
        "node",
        F.col("core").alias("target"),
        (F.col("total") - F.col("copies")).alias("n_links"),
    )


def _resolve_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``digest`` to its component's canonical key (``keeper``) and per-row ``n_links``."""
    components = connected_components(links.withColumnRenamed("node", "source"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = stored(
        nodes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "key",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    canonical_keys = labelled.groupBy("component").agg(_min_key().alias("keeper"))
    resolved = salted_lookup(labelled, canonical_keys, ["component"], "digest")
    return resolved.select("digest", "keeper", "n_links")


def _min_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _subregion_id() -> Column:
    return F.xxhash64("region", "part").alias("region")


def _explode_range(count: Column) -> Column:
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))
