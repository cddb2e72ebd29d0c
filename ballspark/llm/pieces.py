"""Parse a SentencePiece model file into arrays: sorted piece hashes, scores and, for BPE, merge sequences."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np

from ballspark.llm.hashing import P1

# Constants from the model's protobuf schema: top-level field numbers, nested field numbers and two enums.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# SentencePiece's whitespace marker and the surface form of the unknown piece.
SPACE_MARK, UNKNOWN_SURFACE = "▁".encode(), " ⁇ ".encode()

NO_PIECE = -1
DIRECTORY_BITS = 18


@dataclass(frozen=True)
class PieceVocabulary:
    """The surface form, type and score of each piece in a model, indexed by piece id."""

    surfaces: list[bytes]
    kinds: np.ndarray
    scores: np.ndarray
    merges_pairs: bool
    dummy_prefix: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceVocabulary:
        """Parse a unigram or BPE model. It must be lossless: byte fallback enabled and no normalization."""
        fields = list(_fields(model_proto))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b""))) for spec in (TRAINER, NORMALIZER)
        )
        kinds = np.array([entry.get(PIECE_TYPE, NORMAL) for entry in entries])
        if (
            normalizer.get(CHARACTER_MAP)
            or normalizer.get(SQUEEZE_SPACES, 1)
            or (kinds == BYTE).sum() != 256
        ):
            raise ValueError(
                "only models with byte fallback and without normalization can be decoded exactly"
            )
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        if (
            model_type > BPE
            or trainer.get(SPACE_AS_SUFFIX)
            or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no user-defined pieces are supported"
            )
        surfaces = [
            _surface_form(entry[PIECE_TEXT], kind)
            for entry, kind in zip(entries, kinds.tolist(), strict=True)
        ]
        scores = np.array(
            [
                struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ]
        )
        return cls(
            surfaces,
            kinds,
            scores,
            model_type == BPE,
            bool(normalizer.get(DUMMY_PREFIX, 1)),
        )

    def ids_of(self, kind: int) -> dict[bytes, int]:
        """Return a mapping from surface form to id for pieces of the given type."""
        return {
            self.surfaces[piece_id]: piece_id
            for piece_id in np.flatnonzero(self.kinds == kind).tolist()
        }


class PieceHashIndex:
    """Sorted hash index of the normal pieces. Each byte updates the rolling hash as ``(hash + byte + 1) * P1``."""

    def __init__(self, vocab: PieceVocabulary):
        def hash_surface(surface: bytes) -> int:
            return reduce(lambda acc, byte: (acc + byte + 1) * P1 % 2**64, surface, 0)

        self.hashes = np.array(
            [hash_surface(surface) for surface in vocab.surfaces], np.uint64
        )
        self.powers = np.array(
            [pow(P1, len(surface), 2**64) for surface in vocab.surfaces], np.uint64
        )
        normal_ids = np.flatnonzero(vocab.kinds == NORMAL)
        self.ids = np.append(
            normal_ids[np.argsort(self.hashes[normal_ids])], NO_PIECE
        ).astype(np.int32)
        self.keys = np.append(self.hashes[self.ids[:-1]], np.uint64(2**64 - 1))
        self.longest_stretch = int(np.bincount(self._stretch(self.keys)).max())
        self.directory = np.searchsorted(
            self._stretch(self.keys), np.arange(1 << DIRECTORY_BITS)
        ).astype(np.int32)

    @staticmethod
    def _stretch(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - DIRECTORY_BITS)).view(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning ``NO_PIECE`` where there is no match."""
        positions = self.directory.take(self._stretch(hashes)).astype(np.int64)
        for _ in range(self.longest_stretch - 1):
            positions += self.keys.take(positions) < hashes
        return np.where(
            self.keys.take(positions) == hashes, self.ids.take(positions), NO_PIECE
        )

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair of pieces, or ``NO_PIECE``."""
        return self.find(
            self.hashes.take(left) * self.powers.take(right) + self.hashes.take(right)
        )


class PieceAdjacency:
    """Checks which pieces can be adjacent in the output of a BPE model.

    A pair is valid if running BPE on its concatenated text (highest score first, leftmost on ties) yields that
    same pair. Exactly one segmentation of a word has only valid adjacent pairs, and it is the one the model emits.
    """

    REMEMBERED = 1 << 20

    def __init__(self, vocab: PieceVocabulary, hash_index: PieceHashIndex):
        self.keys = hash_index
        self.scores = np.append(vocab.scores, -np.inf)
        ids = vocab.ids_of(NORMAL)
        scores = self.scores.tolist()
        stages = []
        self.first_stage = np.full(len(self.scores), NO_PIECE)
        self.reachable = np.ones(len(self.scores), bool)
        for surface, piece_id in ids.items():
            self.first_stage[piece_id] = len(stages)
            symbols = [character.encode() for character in surface.decode()]
            while True:
                merge_scores = [
                    scores[ids.get(left + right, NO_PIECE)]
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                stages.append(
                    (ids.get(symbols[0], 0), ids.get(symbols[-1], 0), best_score)
                )
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[piece_id] = len(symbols) == 1
        # For each merge stage of a piece: its first symbol, its last symbol and the score of the next merge.
        self.heads, self.tails, self.next_merge = map(
            np.array, zip(*stages, strict=True)
        )
        # Allocate the cache lazily so that it is not serialized with the tasks.
        self._memory: np.ndarray | None = None

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each normal piece ``right`` can follow ``left``, which may be a byte or ``NO_PIECE``."""
        if self._memory is None:
            self._memory = np.full(self.REMEMBERED, -1)
        pair_keys = (left + np.int64(1)) * len(self.scores) + right
        slots = (((pair_keys.view(np.uint64) * P1) >> 32) & (self.REMEMBERED - 1)).view(
            np.int64
        )
        entries = self._memory.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            self._memory[slots[misses]] = entries[misses] = 2 * pair_keys[
                misses
            ] + self._replayed(left[misses], right[misses])
        return entries & 1 == 1

    def _replayed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces, rejecting pairs where a merge across the boundary takes priority."""
        allowed = self.reachable[right]
        rows = np.flatnonzero(allowed & (self.first_stage[left] != NO_PIECE))
        left = self.first_stage[left[rows]]
        right = self.first_stage[right[rows]]
        while len(rows):
            boundary_score = self.scores[
                self.keys.joined(self.tails[left], self.heads[right])
            ]
            left_score = self.next_merge[left]
            right_score = self.next_merge[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[rows[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            rows = rows[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return allowed


def _surface_form(text: bytes, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {UNKNOWN: UNKNOWN_SURFACE, CONTROL: b""}.get(
        kind, text.replace(SPACE_MARK, b" ")
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field_number, value)`` pairs of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 127) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 128:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
