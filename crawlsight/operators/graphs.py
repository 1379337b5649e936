"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to scratch space. This truncates the lineage, limits recomputation
after an executor failure to one iteration, and gives Spark plain scans to join, so it can split
skewed partitions.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crawlsight.functions.aggregates import total
from crawlsight.sources.scratch import cached, materialize

_JUMPS_PER_PASS = 3
_EDGES_PER_PARTITION = 2_000_000


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    The input has one row per node, parents included; a root's parent is null. Any other columns
    are inherited from the root. All results are null for a node on or below a cycle.

    Uses pointer jumping. Each pass quadruples the distance covered, so a chain of a million nodes
    takes ten passes. Only unresolved nodes are advanced.
    """
    parent = F.col("parent")
    inherited_cols = [name for name in forest.columns if name not in ("node", "parent")]
    frontier = materialize(
        forest.select(
            "node",
            F.coalesce(parent, "node").alias("root"),
            parent.isNotNull().cast("bigint").alias("depth"),
            parent.isNull().alias("arrived"),
            *inherited_cols,
        )
    )
    resolved = []
    n_unresolved = frontier.where("NOT arrived").count()
    while n_unresolved:
        paths = reduce(DataFrame.unionByName, resolved, frontier)
        resolved.append(frontier.where("arrived"))
        frontier = materialize(
            reduce(
                _jump_pointers, [paths] * _JUMPS_PER_PASS, frontier.where("NOT arrived")
            )
        )
        n_prev_unresolved = n_unresolved
        n_unresolved = frontier.where("NOT arrived").count()
        # Each pass resolves the node nearest its root, so no progress means the rest have no root.
        if n_unresolved == n_prev_unresolved:
            break
    result_cols = ["root", "depth", *inherited_cols]
    return reduce(DataFrame.unionByName, resolved, frontier).select(
        "node",
        *(F.when(F.col("arrived"), F.col(name)).alias(name) for name in result_cols),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``source``, ``target``) with its ``component``.

    A component's ID is its smallest node. Each pass links every node to its smallest neighbour and
    contracts each resulting tree to one node, which at least halves the graph every two passes.
    """
    endpoints = F.array("source", "target")
    edges = materialize(edges.select("source", "target").distinct())
    labels = edges.select(F.explode(endpoints).alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    links = edges.where(F.col("source") != F.col("target"))
    while not links.isEmpty():
        neighbours = links.select(
            F.explode(endpoints).alias("node"), F.array_min(endpoints).alias("lower")
        )
        smaller_neighbour = F.when(F.col("lower") < F.col("node"), F.col("lower"))
        roots = find_roots(
            neighbours.groupBy("node").agg(F.min(smaller_neighbour).alias("parent"))
        )
        labels = _replace_with_roots(labels, "component", roots)
        contracted = _replace_with_roots(
            _replace_with_roots(links, "source", roots), "target", roots
        )
        links = materialize(
            contracted.where(F.col("source") != F.col("target")).distinct()
        )
    return labels.select("node", "component")


def page_rank(
    edges: DataFrame, iterations: int, damping: float, edges_per_salt: int = 50_000
) -> DataFrame:
    """Compute PageRank ``score`` per ``node`` from edges (``source``, ``target``, ``weight``).

    Edges must be distinct. A row with a null source only declares its target as a node. Scores
    start uniform and always sum to 1; a dangling node distributes its score across all nodes.

    The edges are partitioned once and cached, so an iteration shuffles only scores. The edges of a
    high-degree node are salted, and its score is replicated to each salt.
    """
    edges = materialize(edges)
    nodes = materialize(_index_nodes(edges, edges_per_salt))
    n_nodes = max(nodes.count(), 1)
    sources = nodes.select(F.col("node").alias("source"), "id", "outflow", "n_salts")
    targets = nodes.select("node", "id", "n_salts").toDF(
        "target", "target_id", "target_salts"
    )
    links = (
        edges.join(sources, "source")
        .join(targets, "target")
        .select(
            "id",
            F.pmod(F.xxhash64("target_id"), F.col("n_salts")).alias("salt"),
            "target_id",
            "target_salts",
            (damping * F.col("weight") / F.col("outflow")).alias("share"),
        )
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    # A score is the incoming contributions plus a uniform term that makes the scores sum to 1.
    inflow = nodes.select("id", "n_salts", F.lit(0.0).alias("inflow")).limit(0)
    score = F.lit(1 / n_nodes)
    with cached(_repartition_links(links, edges.count())) as cached_links:
        for _ in range(0 if cached_links.isEmpty() else iterations):
            observation = Observation()
            inflow = materialize(
                cached_links.join(
                    inflow.select("id", all_salts, "inflow"), ["id", "salt"], "left"
                )
                .groupBy("target_id", "target_salts")
                .agg(F.sum(score * F.col("share")))
                .toDF("id", "n_salts", "inflow")
                .observe(observation, total("inflow").alias("inflow"))
            )
            uniform_term = (1 - observation.get["inflow"]) / n_nodes
            score = F.coalesce("inflow", F.lit(0.0)) + uniform_term
    return nodes.join(inflow, "id", "left").select("node", score.alias("score"))


def _jump_pointers(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each node's path with the path of the ancestor it currently points to."""
    pointers = nodes.select(
        "node", F.col("root").alias("via"), F.col("depth").alias("depth_so_far")
    )
    extended = pointers.join(paths.withColumnRenamed("node", "via"), "via")
    depth = F.col("depth_so_far") + F.col("depth")
    return extended.withColumn("depth", depth).select(nodes.columns)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots."""
    root_lookup = roots.select(F.col("node").alias(column), "root")
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _repartition_links(links: DataFrame, n_links: int) -> DataFrame:
    """Partition links for joins on ``id`` and ``salt``. Spark does not resize cached partitions."""
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(n_links / _EDGES_PER_PARTITION))
    return links.repartition(n_partitions, "id", "salt").sortWithinPartitions(
        "id", "salt"
    )


def _index_nodes(edges: DataFrame, edges_per_salt: int) -> DataFrame:
    """Return each ``node`` with a compact ``id``, its total outgoing weight and its ``n_salts``."""
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outflow"),
            (F.floor(F.count("weight") / edges_per_salt) + 1).alias("n_salts"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
