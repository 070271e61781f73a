"""Vectorized Viterbi segmentation of words into pieces."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from stoplag.llm.arrays import to_list_array, lengths_to_offsets
from stoplag.llm.piece_model import HASH_BASE, PieceModel
from stoplag.llm.texts import to_code_points, to_utf8

# A vectorized step costs about the same for one word as for a thousand, so the few words longer
# than this are processed individually.
_MAX_BATCHED_WORD_LENGTH = 128


def segment_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    """Return the piece IDs of each word, with byte fallback for out-of-vocabulary characters."""
    code_points, offsets = to_code_points(words)
    lengths = np.diff(offsets)
    # For each character, the last piece of the best path ending at that character.
    backpointers = np.empty(len(code_points), np.int32)
    is_batched = lengths <= _MAX_BATCHED_WORD_LENGTH
    _forward_batch(
        code_points, offsets[:-1][is_batched], lengths[is_batched], model, backpointers
    )
    for i in np.flatnonzero(~is_batched):
        backpointers[offsets[i] : offsets[i + 1]] = _forward_single(
            words[i].as_py(), model
        )
    on_path = _backtrack(model.lengths[backpointers], offsets)

    data, byte_offsets = to_utf8(words)
    is_char_start = data & 0xC0 != 0x80
    char_idx = np.cumsum(is_char_start) - 1
    is_byte_fallback = backpointers[char_idx] == model.unknown
    output_mask = on_path[char_idx] & (is_char_start | is_byte_fallback)
    ids = np.where(is_byte_fallback, model.byte_ids[data], backpointers[char_idx])
    return to_list_array(
        ids[output_mask], lengths_to_offsets(output_mask)[byte_offsets]
    )


def _forward_batch(
    code_points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    model: PieceModel,
    backpointers: np.ndarray,
) -> None:
    """Run the forward pass, filling ``backpointers`` in place one character position at a time.

    Columns are words, sorted longest first so equal-length words advance and finish as one block.
    Rows are candidate start positions for a piece ending at the current character, earliest first.
    """
    starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    hashes = np.zeros((1, len(starts)), np.uint64)
    best_scores = np.zeros((1, len(starts)))
    prev_pieces = np.full((1, len(starts)), model.unknown, np.int32)
    for position, n_active in enumerate(active_counts[:-1]):
        hashes, best_scores, prev_pieces = (
            state[-model.longest :, :n_active]
            for state in (hashes, best_scores, prev_pieces)
        )
        char_idx = starts[:n_active] + position
        hashes = hashes * np.uint64(HASH_BASE) + (code_points[char_idx] + np.uint64(1))
        pieces = model.find(hashes)
        pieces[-1, pieces[-1] < 0] = model.unknown
        is_valid = pieces >= 0
        scores = np.full(pieces.shape, -np.inf)
        scores[is_valid] = best_scores[is_valid] + model.gains(
            prev_pieces[is_valid], pieces[is_valid]
        )
        best_idx = scores.argmax(axis=0), np.arange(n_active)
        backpointers[char_idx] = pieces[best_idx]
        hashes = np.vstack([hashes, np.zeros(n_active, np.uint64)])
        best_scores, prev_pieces = np.vstack(
            [best_scores, scores[best_idx]]
        ), np.vstack([prev_pieces, backpointers[char_idx]])


def _forward_single(word: str, model: PieceModel) -> list[int]:
    @functools.cache
    def score_transition(prev_piece: int, piece: int) -> float:
        return float(model.gains(np.array([prev_piece]), np.array([piece]))[0])

    best_scores, backpointers = [0.0], [model.unknown]
    for end in range(1, len(word) + 1):
        candidates = []
        for start in range(max(end - model.longest, 0), end):
            piece = model.ids.get(
                word[start:end], model.unknown if start == end - 1 else None
            )
            if piece is not None:
                candidates.append(
                    (
                        best_scores[start]
                        + score_transition(backpointers[start], piece),
                        -start,
                        piece,
                    )
                )
        score, _, piece = max(candidates)
        best_scores.append(score)
        backpointers.append(piece)
    return backpointers[1:]


def _backtrack(piece_lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Backtrack from the end of each word and return a mask of the characters that end a piece."""
    on_path = np.zeros(len(piece_lengths), bool)
    starts, positions = offsets[:-1], offsets[1:] - 1
    while (is_active := positions >= starts).any():
        starts = starts[is_active]
        positions = positions[is_active]
        on_path[positions] = True
        positions = positions - piece_lengths[positions]
    return on_path
