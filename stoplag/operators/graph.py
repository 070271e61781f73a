"""Graph algorithms as iterative joins, checkpointed so executor loss repeats only one iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stoplag.operators.joins import lookup_join
from stoplag.sources.storage import SharedPath, new_shared_path
from stoplag.sources.tables import materialize, store


class IterationCheckpointer:
    """Checkpoints each iteration of an algorithm, retaining only the latest."""

    def __init__(self) -> None:
        self._latest: SharedPath | None = None

    def store(self, df: DataFrame, is_pending: Column) -> tuple[DataFrame, int]:
        """Replace the last checkpoint with ``df``; return it and its ``is_pending`` row count."""
        observation = Observation()
        folder = new_shared_path(df.sparkSession, "pass")
        checkpoint = store(
            df.observe(observation, F.count_if(is_pending).alias("unfinished")), folder
        )
        if self._latest:
            self._latest.remove()
        self._latest = SharedPath(df.sparkSession, folder)
        return checkpoint, observation.get["unfinished"]


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` and ``depth``; both are null if it leads to a cycle.

    ``nodes`` has one row per ``node``, whose ``parent`` is another node or null. Pointer jumping
    replaces each node's ancestor with that ancestor's own, so a path of n edges takes about log2(n)
    iterations. Once an iteration resolves no new nodes, all remaining nodes lead to cycles.
    """
    is_root = F.col("parent").isNull()
    paths = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("arrived"),
    )
    checkpointer = IterationCheckpointer()
    prev_n_unresolved = None
    while True:
        paths, n_unresolved = checkpointer.store(
            _jump_pointers(paths), ~F.col("arrived")
        )
        if n_unresolved in (0, prev_n_unresolved):
            break
        prev_n_unresolved = n_unresolved
    return paths.select(
        "node",
        F.when(F.col("arrived"), F.col("ancestor")).alias("root"),
        F.when(F.col("arrived"), F.col("depth").cast("int")).alias("depth"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "arrived").alias("onward"),
    )
    extended_paths = (
        paths.filter(~F.col("arrived"))
        .join(ancestor_paths, "ancestor")
        .select(
            "node",
            "onward.ancestor",
            (F.col("depth") + F.col("onward.depth")).alias("depth"),
            "onward.arrived",
        )
    )
    return paths.filter("arrived").unionByName(extended_paths)


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between ``a`` and ``b``.

    A component's ID is its minimum node, which is omitted from the output rows. Follows Kiveris et
    al., "Connected Components in MapReduce and Beyond": edges are rewired to the minimum neighbour
    until only stars remain. The edge count never grows, and path lengths shrink geometrically.
    """
    edges = undirected_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    checkpointer = IterationCheckpointer()
    while True:
        edges, n_rewired = checkpointer.store(
            _small_star(_large_star(edges)), F.col("moved")
        )
        if not n_rewired:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_rewired = F.col("low") != F.col("least")
    return (
        lookup_join(edges, min_neighbours, "high")
        .groupBy(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.max(F.col("moved") | is_rewired).alias("moved"))
    )


def find_nearest_sources(
    sources: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nearest ``source`` and the ``hops`` from it for each ``node`` within ``max_hops``.

    ``sources`` has ``node`` and ``source`` columns; ties go to the smallest ``source``. ``edges``
    run from ``node`` to ``next_node``. The breadth-first search propagates only each node's best
    source, so the cost scales with the number of edges rather than the number of paths.
    """
    nodes = edges.select(F.col("next_node").alias("node")).union(sources.select("node"))
    self_loops = nodes.select("node", F.col("node").alias("next_node"))
    all_edges = materialize(
        edges.select("node", "next_node").union(self_loops).distinct()
    )
    is_hop = F.col("node") != F.col("next_node")
    visited = sources.select("node", F.lit(0).alias("hops"), "source")
    for hop in range(max_hops):
        hops = F.col("hops") + is_hop.cast("int")
        visited = (
            lookup_join(all_edges, visited, "node")
            .filter(~is_hop | (F.col("hops") == hop))
            .groupBy(F.col("next_node").alias("node"))
            .agg(F.min(F.struct(hops.alias("hops"), "source")).alias("best"))
            .select("node", "best.*")
        )
    return visited
