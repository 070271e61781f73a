"""Tests for embedding deduplication against a brute-force all-pairs reference."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from stoplag.llm.embedding_dedup import cluster_by_embedding
from stoplag.llm.quantizer import fit_quantizer
from stoplag.llm.queries import embedding_duplicates
from tests.llm.corpora import (
    to_multiset,
    expected_component_ids,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def clustered(tmp_path_factory) -> str:
    """Write clusters near the cosine similarity threshold, one of them large, plus invalid vectors."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(200, 20))
    cluster_ids = np.append(rng.integers(0, 200, 800), np.zeros(400, int))
    points = (
        centroids[cluster_ids] + 0.14 * rng.normal(size=(1200, 20))
    ) * rng.uniform(0.1, 9, (1200, 1))
    rows = [
        (i, points[i].tolist(), int(cluster_ids[i] % 3 + (i % 10 == 0)))
        for i in range(1200)
    ]
    base_vector = rows[1][1]
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        [None, *base_vector[1:]],
        [math.nan] * 20,
        [math.inf, *base_vector[1:]],
    ]
    edge_cases += [
        [1.0],
        [3.0],
        [*base_vector, 0.0],
        base_vector * 3,
        [3e38] * 20,
        [1e-44] * 20,
        [-0.0, *base_vector[1:]],
    ]
    rows += [(2000 + i, vector, rows[1][2]) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        rows[1],
        rows[1],
        (None, *rows[2][1:]),
        (3000, base_vector, None),
        (3001, base_vector, None),
    ]
    rows.append((None, base_vector, 77))
    return write_corpus(tmp_path_factory.mktemp("clustered"), embeddings=rows)


def brute_force_dedup(data_dir: str) -> list[tuple]:
    rows = read_rows(data_dir, "embeddings")
    blocks = defaultdict(list)
    edges = []
    for index, row in enumerate(rows):
        vector = np.array(row["embedding"] or [], float)
        if row["label"] is not None and np.isfinite(vector).all() and vector.any():
            blocks[row["label"], len(vector)].append(
                (index, vector / np.linalg.norm(vector))
            )
    for block in blocks.values():
        indices, unit_vectors = map(np.array, zip(*block))
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
        ].tolist()
    ids = [row["vec_id"] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return list(zip(ids, degrees, expected_component_ids(ids, edges)))


@pytest.mark.parametrize(
    "tables", ["recorded", "clustered", "empty_corpus", "null_corpus"]
)
def test_duplicates_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (*row, row[0] is not None and row[0] == row[2])
        for row in brute_force_dedup(data_dir)
    ]
    assert to_multiset(embedding_duplicates(spark, data_dir)) == to_multiset(expected)


def test_small_tiles_and_training_sample_do_not_affect_results(spark, clustered):
    embeddings_df = with_conflicting_columns(
        spark.read.parquet(f"{clustered}/embeddings.parquet")
    )
    result_df = cluster_by_embedding(embeddings_df, sample_values=2000, tile_rows=40)
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(clustered))


def test_half_search_radius_retains_high_recall(spark, clustered):
    result_df = cluster_by_embedding(
        spark.read.parquet(f"{clustered}/embeddings.parquet"), reach=0.5
    )
    expected_degree_sum = sum(degree for _, degree, _ in brute_force_dedup(clustered))
    assert (
        0.99
        <= sum(row.n_links for row in result_df.collect()) / expected_degree_sum
        <= 1
    )


def test_inverted_lists_and_quantized_codes_prune_most_pairs():
    points = np.random.default_rng(0).normal(size=(4000, 64)).astype(np.float32)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    quantizer = fit_quantizer(unit_vectors[:3000], 60)
    list_ids, probe_mask = quantizer.probes(unit_vectors, 0.1)
    codes, errors = quantizer.encode(
        unit_vectors[list_ids == 0], list_ids[list_ids == 0]
    )
    assert probe_mask.mean() < 0.2
    assert (
        quantizer.within(unit_vectors[probe_mask[:, 0]], 0, codes, errors + 0.2).mean()
        < 0.01
    )
