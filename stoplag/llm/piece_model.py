"""Parse a SentencePiece model file into the arrays used by the Viterbi search."""

from __future__ import annotations

import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa

from stoplag.llm.arrays import SortedKeyIndex, factorize

# The base of the polynomial hash of code points, modulo 2**64.
HASH_BASE = 0xD6E8FEB86659FD93
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_NO_CHARACTER = 0x110001


class PieceModel:
    """Vocabulary of a lossless unigram or BPE model: one with byte fallback and no normalization.

    A unigram model scores each piece and encodes text as the highest-scoring path. BPE scores only
    define the merge order. The BPE encoding is the unique path on which every adjacent pair is also
    the encoding of its own concatenation (Berglund and van der Merwe, "Formalizing BPE
    Tokenization"), so a BPE transition scores 0 if that holds and negative infinity otherwise.
    """

    def __init__(self, content: bytes) -> None:
        model = _parse_protobuf_fields(content)
        trainer, normalizer = (
            _parse_protobuf_fields(_get_last_value(model, field, b""))
            for field in (_TRAINER, _NORMALIZER)
        )
        entries = [_parse_protobuf_fields(entry) for entry in model[_PIECES]]
        texts = [
            _get_last_value(entry, _TEXT, b"").decode().replace(SPACE_MARK, " ")
            for entry in entries
        ]
        kinds = [_get_last_value(entry, _KIND, _NORMAL) for entry in entries]
        _require_lossless(trainer, normalizer, kinds)

        self.adds_prefix = bool(_get_last_value(normalizer, _ADD_PREFIX, 1))
        self.unknown = kinds.index(_UNKNOWN)
        self.surfaces = pa.array(
            map(_get_surface_bytes, texts, kinds), pa.large_binary()
        )
        self.opens_word = np.array([text.startswith(" ") for text in texts])
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
        self.lengths = np.array(
            [len(text) if text in self.ids else 1 for text in texts]
        )
        self.longest = int(self.lengths.max())

        scores = (
            struct.unpack("<f", _get_last_value(entry, _SCORE, bytes(4)))[0]
            for entry in entries
        )
        self._scores = np.fromiter(scores, float)
        self._scores[self.unknown] = self._scores.min() - _UNKNOWN_PENALTY
        self._merges = _get_last_value(trainer, _MODEL_TYPE, _UNIGRAM) == _BPE
        if self._merges:
            self._derive_merges()
        self._index_pieces()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash, returning -1 where there is no match."""
        return self._key_ids[self._keys.find(hashes)]

    def gains(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Score transitions from ``prev_ids`` to ``piece_ids``. Paths start from the unknown id."""
        if not self._merges:
            return self._scores[piece_ids]
        pair_indices, unique_pairs = factorize(
            prev_ids.astype(np.int64) * len(self.lengths) + piece_ids
        )
        is_valid_pair = self._stay_apart(
            *np.divmod(unique_pairs.to_numpy(), len(self.lengths))
        )
        return np.where(is_valid_pair, 0.0, -np.inf)[pair_indices]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that BPE would leave unmerged.

        Undo the merges at each boundary in reverse order, checking whether a merge across the
        boundary would have been applied first.
        """
        is_valid_pair = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), len(self.lengths))
        while pair_indices.size:
            shifted_hashes = self._hashes[left] * self._powers[self.lengths[right]]
            merged_ids = self.find(shifted_hashes + self._hashes[right])
            would_merge = (merged_ids >= 0) & (self._ranks[merged_ids] < rank_limit)
            is_valid_pair[pair_indices[would_merge]] = False
            is_active = ~would_merge & (self.lengths[left] + self.lengths[right] > 2)
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            # Merges of equal rank are applied left to right.
            left_is_later = self._ranks[left] > self._ranks[right]
            rank_limit = np.where(
                left_is_later, self._ranks[left], self._ranks[right] + 1
            )
            left = np.where(left_is_later, self._halves[left, 1], left)
            right = np.where(left_is_later, right, self._halves[right, 0])
        return is_valid_pair

    def _derive_merges(self) -> None:
        """Derive the merge pair for each piece and drop unreachable pieces."""
        score_ranks = np.unique(-self._scores, return_inverse=True)[1]
        self._ranks = np.where(self.lengths > 1, score_ranks, -1)
        self._halves = np.zeros((len(self.lengths), 2), np.int64)
        ranks = {
            text: int(self._ranks[i]) for text, i in self.ids.items() if len(text) > 1
        }
        for text in ranks:
            if merge_pair := _find_last_merge(text, ranks):
                self._halves[self.ids[text]] = [self.ids[piece] for piece in merge_pair]
            else:
                del self.ids[text]

    def _index_pieces(self) -> None:
        ids = np.fromiter(self.ids.values(), np.int32)
        self._hashes = np.full(len(self.lengths), _NO_CHARACTER, np.uint64)
        self._hashes[ids] = np.fromiter(map(_hash_text, self.ids), np.uint64)
        powers = (pow(HASH_BASE, length, 2**64) for length in range(self.longest + 1))
        self._powers = np.fromiter(powers, np.uint64)
        self._keys, self._key_ids = SortedKeyIndex(self._hashes[ids]), np.append(
            ids, np.int32(-1)
        )
        # Byte pairs that can occur within a piece or character. Texts are split at all other pairs.
        self.adjacent = np.zeros((256, 256), bool)
        self.adjacent[:, 0x80:0xC0] = True
        vocab_bytes = np.frombuffer(
            b"\xff".join(text.encode() for text in self.ids), np.uint8
        )
        self.adjacent[vocab_bytes[:-1], vocab_bytes[1:]] = True


def _find_last_merge(text: str, ranks: dict[str, int]) -> list[str] | None:
    parts, prev_rank = list(text), -1
    while True:
        merged_pieces = (left + right for left, right in zip(parts, parts[1:]))
        candidates = [
            (ranks[piece], pos)
            for pos, piece in enumerate(merged_pieces)
            if piece in ranks
        ]
        if not candidates:
            return None
        rank, pos = min(candidates)
        if rank < prev_rank:
            raise ValueError(f"the model merges {text!r} before its parts")
        if len(parts) == 2:
            return parts
        parts[pos : pos + 2], prev_rank = [parts[pos] + parts[pos + 1]], rank


def _hash_text(text: str) -> int:
    value = 0
    for character in text:
        value = (value * HASH_BASE + ord(character) + 1) % 2**64
    return value


def _get_surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_CONTROL: "", _UNKNOWN: _UNKNOWN_SURFACE}.get(kind, text).encode()


def _require_lossless(trainer: dict, normalizer: dict, kinds: list[int]) -> None:
    if _get_last_value(trainer, _MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    if kinds.count(_BYTE) != 256 or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise ValueError(
            "the model must have byte fallback and no user-defined or unused pieces"
        )
    if (
        _get_last_value(normalizer, _CHARACTER_MAP, b"")
        or _get_last_value(normalizer, _SQUEEZE_SPACES, 1)
        or _get_last_value(trainer, _SPACE_AS_SUFFIX, 0)
    ):
        raise ValueError("the model must leave characters and spaces as they are")


def _get_last_value(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
