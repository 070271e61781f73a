"""SimHash near-duplicate detection: bucket fingerprints by Golay key and link similar pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplag.llm.arrays import lengths_to_offsets, get_parent_indices, sums
from stoplag.llm.components import find_local_roots, with_components
from stoplag.llm.corpus import row_key, replicate_rows
from stoplag.llm.golay import MAX_SUPPORTED_DISTANCE, generate_fuzzy_keys
from stoplag.llm.texts import hash_spans, to_utf8, with_text_columns, split_words
from stoplag.operators.picking import get_first_per_key
from stoplag.sources.tables import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Larger buckets are split into tiles of about this many fingerprints, which are compared pairwise.
TILE_ROWS = 512


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Replace each row's ``text`` with its ``fingerprint`` and near-duplicate cluster.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component`` is the minimum fingerprint in the connected component and ``component_id`` is the
    minimum ``doc_id``. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0. Duplicate rows are preserved and share a cluster. Rows
    with a null id are clustered normally, and ``component_id`` is null only if every id in the
    cluster is null. Existing output columns are overwritten. Empty input returns no rows.
    """
    fingerprinted = with_text_columns(
        docs,
        lambda texts: [compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )
    fingerprinted = materialize(fingerprinted.drop("text", "component", "component_id"))
    by_fingerprint = fingerprinted.groupBy(F.col("fingerprint").alias("node"))
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("least_id")))
    clusters = with_components(
        nodes, find_near_duplicate_edges(nodes, max_distance, tile_rows)
    )
    cluster_lookup = clusters.select(
        F.col("node").alias("fingerprint"), "component", "component_id"
    )
    return fingerprinted.join(cluster_lookup, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster, preserving all columns.

    Selects the row with the minimum ``doc_id`` (nulls last), breaking ties by row hash.
    """
    keyed = docs.select("doc_id", "text", row_key(*docs.columns).alias("row_key"))
    clusters = cluster_by_simhash(keyed, shingle_words, max_distance)
    members = clusters.select("component", "doc_id", "row_key")
    representatives = get_first_per_key(
        members, ["component"], F.col("doc_id").isNull(), "doc_id", "row_key"
    )
    return replicate_rows(docs, representatives.withColumn("copies", F.lit(1)))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash from the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_utf8(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    text_indices = get_parent_indices(shingle_offsets)
    starts = (
        np.arange(shingle_offsets[-1]) + (word_offsets - shingle_offsets)[text_indices]
    )
    ends = np.minimum(starts + shingle_words, word_offsets[text_indices + 1])
    hashes = hash_spans(data, byte_offsets[starts], byte_offsets[ends] - 1).view(
        np.int64
    )

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(32):
        # Count two bit positions per sum, one in each 32-bit half of the integer.
        high, low = np.divmod(
            sums(hashes >> bit & (1 << 32 | 1), shingle_offsets), 2**32
        )
        fingerprints |= (
            (2 * high > n_shingles) * 2**32 + (2 * low > n_shingles)
        ) << bit
    return fingerprints


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting near duplicates among distinct ``node`` fingerprints.

    Performs a sort-merge join on the fuzzy keys, verifying candidates during the merge. Emits a
    spanning forest rather than every matching pair.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")

    def add_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in generate_fuzzy_keys(batch["node"].to_numpy(), max_distance):
                yield pa.record_batch(list(columns), ["node", "key"])

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints, bucket_ids in _iter_complete_buckets(batches):
            yield pa.record_batch(
                _build_spanning_forest(fingerprints, bucket_ids, max_distance),
                ["a", "b"],
            )

    keyed = nodes.select("node").mapInArrow(add_fuzzy_keys, "node long, key long")
    partitioned = _split_into_tiles(keyed, tile_rows).repartition("key", "tiles")
    sorted_candidates = partitioned.sortWithinPartitions("key", "tiles")
    return materialize(
        sorted_candidates.mapInArrow(verify_candidates, "a long, b long").distinct()
    )


def _split_into_tiles(keyed: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets so that any two rows in a bucket still share a ``tiles`` pair."""
    skewed_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > tile_rows)
    )
    n_tiles = F.coalesce(F.ceil(F.col("count") / tile_rows), F.lit(1))
    salted = keyed.join(skewed_keys, "key", "left").select(
        "key",
        "node",
        F.pmod(F.xxhash64("node"), n_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    tile_pair = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
    return salted.select("key", tile_pair.alias("tiles"), "node")


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket ids from sorted batches, buffering any incomplete bucket."""
    buffered = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [buffered, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        bucket_ids = lengths_to_offsets((rows[1:, :2] != rows[:-1, :2]).any(axis=1))
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield rows[:last_bucket_start, 2], bucket_ids[:last_bucket_start]
        buffered = rows[last_bucket_start:]
    yield buffered[:, 2], np.zeros(len(buffered), np.int64)


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Build a spanning forest by comparing all pairs in each bucket, one row offset at a time."""
    indices = np.arange(len(fingerprints))
    bucket_ends = np.cumsum(np.bincount(bucket_ids))[bucket_ids]
    roots, left, offset = indices, indices, 1
    while (left := left[left + offset < bucket_ends[left]]).size:
        differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
            np.uint64
        )
        matches = left[np.bitwise_count(differing_bits) <= max_distance]
        to_merge = matches[roots[matches] != roots[matches + offset]]
        if to_merge.size:
            roots = find_local_roots(
                len(indices), roots[to_merge], roots[to_merge + offset]
            )[roots]
        offset += 1
    is_non_root = roots != indices
    return [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]
