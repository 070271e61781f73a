"""Near-duplicate clustering: reduce edges per task, then find connected components in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplag.operators.graph import connected_components
from stoplag.operators.joins import lookup_join
from stoplag.sources.tables import materialize


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the root of each node, which is the smallest node in its connected component.

    Nodes are numbered from 0, and ``src`` and ``dst`` hold the edge endpoints. Emitting each node's
    root instead of its edges preserves connectivity with fewer rows than the task has nodes.
    """
    roots = np.arange(n_nodes)
    while src.size:
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_id`` to each ``node``, given edges from ``a`` to ``b``.

    A node represents all rows with the same content, and ``least_id`` is their minimum id.
    ``component_id`` is the minimum id in the component, and is null only if all its ids are null.
    """
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, "component")
