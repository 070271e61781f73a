"""Tests for SimHash fingerprints, Golay key recall, and clustering against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stoplag.llm import golay
from stoplag.llm.queries import simhash_duplicates
from stoplag.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    to_multiset,
    make_document,
    expected_component_ids,
    lower,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_clusters_match_brute_force_reference(spark, corpus):
    rows = read_rows(corpus)
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        expected_component_ids(ids, brute_force_near_pairs(fingerprints, 4)),
    )
    assert to_multiset(simhash_duplicates(spark, corpus)) == to_multiset(expected)


def test_golay_code_is_perfect_and_candidates_include_neighbours_nearest_codewords():
    words = np.arange(2**23, dtype=np.int32)
    codewords = words[golay.compute_syndromes(words) == 0]
    assert len(codewords) == 4096 and np.bitwise_count(codewords[1:]).min() == 7
    coset_representatives = np.arange(2**11)
    candidates = golay.find_nearby_codeword_indices(coset_representatives)
    for bit in range(23):
        nearest_indices = golay.find_nearby_codeword_indices(
            coset_representatives ^ 1 << bit
        )[:, :1]
        assert (candidates == nearest_indices).any(axis=1).all()


@pytest.mark.parametrize("distance", range(1, golay.MAX_SUPPORTED_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    originals = rng.integers(-(2**63), 2**63 - 1, 10_000)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (distance, len(originals)))
    )

    def collect_keys(fingerprints: np.ndarray) -> list[set]:
        keys_by_fingerprint = {
            fingerprint: set() for fingerprint in fingerprints.tolist()
        }
        for batch_fingerprints, batch_keys in golay.generate_fuzzy_keys(
            fingerprints, distance
        ):
            for fp, key in zip(batch_fingerprints.tolist(), batch_keys.tolist()):
                keys_by_fingerprint[fp].add(key)
        return list(keys_by_fingerprint.values())

    assert all(
        a & b
        for a, b in zip(
            collect_keys(originals), collect_keys(originals ^ flip_masks), strict=True
        )
    )


@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 512), (4, 8), (2, 8), (5, 30)])
def test_skewed_buckets_preserve_connected_components(
    spark, configure, distance, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "257"})
    rng, fingerprints = random.Random(5), [-(2**63) + 12345]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 7)))
        fingerprints.append(
            rng.choice(fingerprints[:3] + fingerprints[-1:]) ^ flip_mask
        )
    fingerprints = sorted(set(fingerprints))
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node long"
    )
    edges = [
        map(fingerprints.index, row)
        for row in find_near_duplicate_edges(nodes_df, distance, tile_rows).collect()
    ]
    assert expected_component_ids(fingerprints, edges) == expected_component_ids(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_cluster(documents):
    long_text = generate_text(1, 3000)
    unique_docs = [
        make_document(2, long_text + " end"),
        make_document(2, "other"),
        make_document(None, "anonymous"),
    ]
    unique_docs.append(make_document(6, None))
    duplicate_docs = [
        make_document(3, long_text),
        make_document(None, long_text),
        make_document(7, " "),
        *unique_docs,
    ]
    docs_df = with_conflicting_columns(documents(unique_docs + duplicate_docs))
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        with_conflicting_columns(documents(unique_docs))
    )
    assert to_multiset(cluster_by_simhash(docs_df), "component_id") == {
        (2,): 6,
        (6,): 3,
        (None,): 2,
    }


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(
            spark.range(1).toDF("node"), golay.MAX_SUPPORTED_DISTANCE + 1
        )
