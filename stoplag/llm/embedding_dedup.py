"""Embedding near-duplicate detection using an IVF-PQ index and exact cosine reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten,
    get_parent_indices,
)
from stoplag.llm.components import find_local_roots, with_components
from stoplag.llm.corpus import row_key
from stoplag.llm.quantizer import (
    SUBSPACE_WIDTH,
    Quantizer,
    fit_quantizer,
    rescale_vectors,
    normalize_vectors,
)
from stoplag.llm.texts import to_utf8
from stoplag.sources.tables import materialize

MIN_COSINE = 0.98
# Maximum size of the quantizer's training sample, in values (rows times dimensions).
MAX_SAMPLE_VALUES = 2**22
# Approximate limit on both the list members and the queries compared in one task.
TILE_ROWS = 1024

_SAMPLE_ROWS_PER_LIST = 16
_INDEXED_ROWS = 1024
_INVERTED_LIST_KEYS = ["label", "width", "list"]
_INDEX_ENTRY_SCHEMA = "home int, probes array<int>, codes binary, error float"


def cluster_by_embedding(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    reach: float = 1.0,
    sample_values: int = MAX_SAMPLE_VALUES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate rows and return their ``vec_id``, ``n_links`` and ``component_id``.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``min_cosine`` in double precision. ``component_id`` is the smallest id in the connected
    component. Every row is indexed and queried. A ``reach`` of 1 probes every inverted list that
    could contain a match, giving full recall; lower values probe fewer lists and may miss matches.

    Rows with a null label, or a vector that is null, empty, zero or contains a null or non-finite
    value, are never linked. Neither are vectors of different dimensions. Duplicate rows are linked
    to each other and queried once. Rows with a null id are linked as usual, and ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    content_key = F.when(_is_comparable(), row_key("label", "embedding")).alias(
        "content"
    )
    keyed_df = vectors.select("vec_id", "label", "embedding", content_key)
    distinct_df = (
        keyed_df.filter(_is_comparable())
        .groupBy("content", "label", "embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    )
    nodes = materialize(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    quantizer = _train_quantizer(nodes, sample_values)
    radius = math.sqrt(2 - 2 * min_cosine)
    tiled_probes = _split_into_tiles(
        _index(nodes, quantizer, reach * radius / 2), tile_rows
    )
    matches = materialize(
        tiled_probes.groupBy(
            *_INVERTED_LIST_KEYS, "member_tile", "query_tile"
        ).applyInArrow(
            lambda tile: _search_tile(tile, quantizer, min_cosine),
            "node long, root long, links long",
        )
    )

    edges = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_degrees = nodes.drop("label", "embedding").join(degrees, "node", "left")
    clustered_df = keyed_df.filter(_is_comparable()).join(
        with_components(nodes_with_degrees, edges), "content"
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    incomparable_df = keyed_df.filter(~_is_comparable()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return clustered_df.select(
        "vec_id", n_links.alias("n_links"), "component_id"
    ).union(incomparable_df)


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (F.col("label").isNotNull() & is_finite & is_nonzero).eqNullSafe(True)


def _train_quantizer(nodes: DataFrame, sample_values: int) -> Quantizer:
    """Fit on vectors of the most common dimension, with up to sqrt(largest label size) lists."""
    width_counts = nodes.groupBy(F.size("embedding").alias("width")).count()
    width, count = width_counts.orderBy(F.desc("count"), "width").first() or (1, 1)
    max_label_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    n_rows = max(1, sample_values // width)
    is_sampled = F.pmod(F.xxhash64("content"), F.lit(count)) < 2 * n_rows
    sample_df = (
        nodes.filter(is_sampled & (F.size("embedding") == width))
        .orderBy("content")
        .limit(n_rows)
    )
    padded_width = width + -width % SUBSPACE_WIDTH
    unit_vectors = normalize_vectors(
        sample_df.select("embedding").toArrow()["embedding"].combine_chunks(),
        padded_width,
    )
    n_lists = min(
        math.isqrt(max_label_size), len(unit_vectors) // _SAMPLE_ROWS_PER_LIST + 1
    )
    return fit_quantizer(
        unit_vectors if len(unit_vectors) else np.zeros((1, padded_width), np.float32),
        n_lists,
    )


def _index(nodes: DataFrame, quantizer: Quantizer, margin: float) -> DataFrame:
    """Return one row per node and probed ``list``, including the node's own ``home`` list."""

    def build_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _INDEXED_ROWS):
                unit_vectors = normalize_vectors(
                    batch.slice(start, _INDEXED_ROWS), quantizer.centres.shape[1]
                )
                assigned_lists, probe_mask = quantizer.probes(unit_vectors, margin)
                codes, errors = quantizer.encode(unit_vectors, assigned_lists)
                probed_lists = np.nonzero(probe_mask)[1].astype(np.int32)
                columns = {
                    "home": assigned_lists.astype(np.int32),
                    "probes": to_list_array(
                        probed_lists, lengths_to_offsets(probe_mask.sum(axis=1))
                    ),
                    "codes": pa.array(map(bytes, codes), pa.binary()),
                    "error": errors,
                }
                yield pa.record_batch(columns).to_struct_array()

    entry = F.arrow_udf(build_entries, _INDEX_ENTRY_SCHEMA)("embedding").alias("entry")
    indexed_df = materialize(
        nodes.select("node", "copies", "label", "embedding", entry)
    )
    list_columns = {"width": F.size("embedding"), "list": F.explode("probes")}
    return indexed_df.select("*", "entry.*").drop("entry").withColumns(list_columns)


def _split_into_tiles(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed lists into tiles so that each member-query pair lands in exactly one tile."""
    is_assigned_list = F.col("home") == F.col("list")
    tile_counts = probes.groupBy(*_INVERTED_LIST_KEYS).agg(
        F.ceil(F.count_if(is_assigned_list) / tile_rows).alias("member_tiles"),
        F.ceil(F.count("*") / tile_rows).alias("query_tiles"),
    )
    skewed_lists = materialize(
        tile_counts.filter("query_tiles > 1 AND member_tiles > 0")
    )
    n_member_tiles, n_query_tiles = (
        F.coalesce(name, F.lit(1)) for name in ("member_tiles", "query_tiles")
    )
    member_salt, query_salt = (
        F.pmod(F.xxhash64("node"), count) for count in (n_member_tiles, n_query_tiles)
    )

    def make_tile_key(member_tile: Column, query_tile: Column) -> Column:
        return F.struct(
            member_tile.alias("member_tile"), query_tile.alias("query_tile")
        )

    tiles_as_query = F.transform(
        F.sequence(F.lit(0), n_member_tiles - 1), lambda i: make_tile_key(i, query_salt)
    )
    tiles_as_member = F.transform(
        F.sequence(F.lit(0), n_query_tiles - 1), lambda i: make_tile_key(member_salt, i)
    )
    tiles = F.when(
        is_assigned_list, F.array_union(tiles_as_query, tiles_as_member)
    ).otherwise(tiles_as_query)
    role_columns = {
        "is_member": is_assigned_list & (F.col("member_tile") == member_salt),
        "is_query": F.col("query_tile") == query_salt,
    }
    tiled_df = probes.join(skewed_lists, _INVERTED_LIST_KEYS, "left").select(
        "*", F.inline(tiles)
    )
    return tiled_df.withColumns(role_columns).drop("member_tiles", "query_tiles")


def _search_tile(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    """Return each matched ``node`` in a tile with its tile-local ``root`` and ``links`` count."""
    batch = tile.combine_chunks().to_batches()[0]
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    member_idx, query_idx = _find_similar_pairs(batch, quantizer, min_cosine)

    # Nodes that probe each other's lists match twice. Keep the pair with the smaller query node.
    probed_lists, offsets = flatten(batch["probes"])
    n_lists = len(quantizer.centres)
    probe_keys = get_parent_indices(offsets) * n_lists + probed_lists.to_numpy()
    is_mutual = np.isin(
        member_idx * n_lists + batch["home"].to_numpy()[query_idx], probe_keys
    )
    keep_mask = ~is_mutual | (nodes[query_idx] < nodes[member_idx])
    member_idx = member_idx[keep_mask]
    query_idx = query_idx[keep_mask]

    link_counts = np.bincount(
        np.append(member_idx, query_idx),
        copies[np.append(query_idx, member_idx)],
        len(nodes),
    )
    roots = nodes[find_local_roots(len(nodes), member_idx, query_idx)]
    result = pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    )
    return result.filter(link_counts > 0)


def _find_similar_pairs(
    batch: pa.RecordBatch, quantizer: Quantizer, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidates by PQ code, allowing for quantization error, then filter by exact cosine."""
    members, queries = (
        np.flatnonzero(batch[role]) for role in ("is_member", "is_query")
    )
    unit_vectors = normalize_vectors(batch["embedding"], quantizer.centres.shape[1])
    codes = to_utf8(batch["codes"])[0].reshape(len(batch), -1)
    radii = math.sqrt(2 - 2 * min_cosine) + batch["error"].to_numpy()
    is_candidate = quantizer.within(
        unit_vectors[queries], batch["list"][0].as_py(), codes[members], radii[members]
    )

    member_mask = is_candidate.any(axis=1)
    query_mask = is_candidate.any(axis=0)
    members = members[member_mask]
    queries = queries[query_mask]
    is_candidate = is_candidate[member_mask][:, query_mask]
    exact_vectors = rescale_vectors(batch["embedding"])[0].reshape(len(batch), -1)
    norms = np.linalg.norm(exact_vectors, axis=1)
    cosines = (
        exact_vectors[members]
        @ exact_vectors[queries].T
        / np.outer(norms[members], norms[queries])
    )
    member_idx, query_idx = np.nonzero(is_candidate & (cosines >= min_cosine))
    return members[member_idx], queries[query_idx]
