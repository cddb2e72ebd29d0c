"""SentencePiece encoding and decoding using a batched Viterbi search.

A block of texts is split into words between any two bytes that no piece can span, and each distinct word is
searched once. Words of equal length are processed together, one byte per step: the hashes of all substrings
ending at that byte are looked up in the sorted piece keys, and the best match is stored as the backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, which are not
additive, so a transition costs nothing if the model allows its piece to follow the previous one and is
forbidden otherwise. Both produce the same ids as the SentencePiece library, with one exception: a literal
U+2581 is encoded with byte fallback instead of being treated as a space, so that every text round-trips exactly.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.llm.documents import with_struct_fields
from ballspark.llm.hashing import P1
from ballspark.llm.packets import rows_by_shard
from ballspark.llm.pieces import (
    BYTE,
    NO_PIECE,
    NORMAL,
    UNKNOWN_SURFACE,
    PieceAdjacency,
    PieceHashIndex,
    PieceVocabulary,
)
from ballspark.llm.storage import read_file
from ballspark.llm.texts import SPACE, TextBlock, sizes_to_offsets, map_texts

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Large blocks amortize each word's search over many occurrences. A block uses about 30 times its size in memory.
BLOCK_BYTES = 3 << 20
WORD_BATCH_SIZE = 4096
CHUNK_BYTES = 240
# Words of up to this many chunks are faster to search in a single pass.
FEW_CHUNKS_THRESHOLD = 4


class _SearchState(NamedTuple):
    """Viterbi search state, with one column per word. Row r describes the suffix of the last r bytes processed.

    Attributes:
        hashes: the hash of the suffix.
        best: the score of the best path that ends just before the suffix.
        last_piece: the last piece of that path.
    """

    hashes: np.ndarray
    best: np.ndarray
    last_piece: np.ndarray

    def of(self, word_index: int) -> _SearchState:
        return _SearchState(*(array[:, word_index, None] for array in self))


def _search_cache_key(chunk: np.ndarray, state: _SearchState) -> tuple[bytes, ...]:
    """Build a cache key from all inputs that determine the search result for a chunk."""
    return tuple(array.tobytes() for array in (chunk, *state))


class Tokenizer:
    """Encodes and decodes text blocks using the vocabulary of a SentencePiece model."""

    def __init__(self, pieces: PieceVocabulary):
        self.keys = PieceHashIndex(pieces)
        self.dummy_prefix = pieces.dummy_prefix
        self.neighbors = (
            PieceAdjacency(pieces, self.keys) if pieces.merges_pairs else None
        )
        self.surfaces = pa.array([*pieces.surfaces, UNKNOWN_SURFACE], pa.large_binary())
        self.lengths = np.array([len(surface) for surface in pieces.surfaces])
        self.longest = int(self.lengths[pieces.kinds == NORMAL].max())
        self.gains = np.append(
            np.zeros(len(pieces.scores)) if pieces.merges_pairs else pieces.scores,
            -np.inf,
        )
        self.byte_gain = self.gains[:-1].min() - 10
        self.byte_ids = np.array(
            [piece_id for _, piece_id in sorted(pieces.ids_of(BYTE).items())], np.int32
        )
        self.spanned = np.zeros(1 << 16, bool)
        self.spanned[
            [
                a << 8 | b
                for piece in pieces.ids_of(NORMAL)
                for a, b in zip(piece, piece[1:], strict=False)
            ]
        ] = True

    def encode(self, texts: TextBlock) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.dummy_prefix:
            non_empty = np.diff(texts.offsets) > 0
            texts = TextBlock(
                np.insert(texts.data, texts.offsets[:-1][non_empty], SPACE),
                texts.offsets + sizes_to_offsets(non_empty),
            )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self.spanned[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = TextBlock(texts.data, word_offsets).to_arrow().dictionary_encode()
        encoded = self._spell(TextBlock.of(words.dictionary)).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, texts.offsets)),
            encoded.values,
        )

    def decode(self, ids: pa.ListArray) -> TextBlock:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self.surfaces) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        decoded = TextBlock.of(
            self.surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        offsets = decoded.offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = (np.diff(offsets) > 0) & self.dummy_prefix
        has_prefix[has_prefix] = decoded.data[offsets[:-1][has_prefix]] == SPACE
        return TextBlock(
            np.delete(decoded.data, offsets[:-1][has_prefix]),
            offsets - sizes_to_offsets(has_prefix),
        )

    def _spell(self, words: TextBlock) -> pa.ListArray:
        """Return the token ids of each word."""
        order, by_length = rows_by_shard(np.diff(words.offsets))
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for length, rows in by_length:
            starts = words.offsets[order[rows]]
            for offset in range(0, len(starts), WORD_BATCH_SIZE):
                encoded.append(
                    self._search(
                        words.data[
                            starts[offset : offset + WORD_BATCH_SIZE] + np.c_[:length]
                        ]
                    )
                )
        return pa.concat_arrays(encoded).take(np.argsort(order, kind="stable"))

    def _search(self, word_bytes: np.ndarray) -> pa.ListArray:
        """Find the best path for each word in a batch of equal-length words, given as columns of ``word_bytes``.

        Very long words are processed in chunks, each of which must start from the actual end state of the previous
        chunk. ``_searched_ahead`` has already cached the result for that state for most chunks.
        """
        length, n_words = word_bytes.shape
        if length <= FEW_CHUNKS_THRESHOLD * CHUNK_BYTES:
            return self._traced(self._advance(word_bytes, self._start(n_words))[0])
        encoded = []
        for word in word_bytes.T:
            cache = self._searched_ahead(word)
            state = self._start(1)
            backpointers = []
            for offset in range(0, length, CHUNK_BYTES):
                chunk = word[offset : offset + CHUNK_BYTES, None]
                if (key := _search_cache_key(chunk, state)) not in cache:
                    cache[key] = self._advance(chunk, state)
                chunk_backpointers, state = cache[key]
                backpointers.append(chunk_backpointers)
            encoded.append(self._traced_alone(np.concatenate(backpointers).ravel()))
        return pa.array(encoded, pa.list_(pa.int32()))

    def _start(self, n_words: int) -> _SearchState:
        initial_hashes = np.zeros((self.longest + 1, n_words), np.uint64)
        return _SearchState(
            initial_hashes,
            np.zeros((1, n_words)),
            np.full((1, n_words), NO_PIECE, np.int32),
        )

    def _searched_ahead(
        self, word: np.ndarray
    ) -> dict[tuple, tuple[np.ndarray, _SearchState]]:
        """Speculatively run ``_advance`` on each chunk of a long word, from the chunk's most likely start state.

        The state quickly becomes independent of where the search began, so the chunks are searched in two batched
        passes: first as if each began a word, then from the end state of the previous chunk. Only runs of a
        repeating pattern never converge, and those keep hitting the same cache keys.
        """
        chunks = (
            word[: len(word) // CHUNK_BYTES * CHUNK_BYTES].reshape(-1, CHUNK_BYTES).T
        )
        cache = {}
        for offset in range(0, chunks.shape[1] - 1, WORD_BATCH_SIZE):
            batch = chunks[:, offset : offset + WORD_BATCH_SIZE + 1]
            _, start_states = self._advance(
                batch[:, :-1], self._start(batch.shape[1] - 1)
            )
            backpointers, end_states = self._advance(batch[:, 1:], start_states)
            for i in range(batch.shape[1] - 1):
                cache[_search_cache_key(batch[:, i + 1], start_states.of(i))] = (
                    backpointers[:, i, None],
                    end_states.of(i),
                )
        return cache

    def _advance(
        self, word_bytes: np.ndarray, state: _SearchState
    ) -> tuple[np.ndarray, _SearchState]:
        """Run the forward pass, returning the last piece of the best path to each byte and the updated state."""
        length, n_words = word_bytes.shape
        word_indices = np.arange(n_words)
        hashes = state.hashes.copy()
        # Rows are filled from the bottom up, so the rows below each one hold successively shorter prefixes.
        best = np.vstack([np.empty((length, n_words)), state.best])
        last_piece = np.vstack(
            [np.empty((length, n_words), np.int32), state.last_piece]
        )
        for row, current_bytes in zip(
            range(length - 1, -1, -1), word_bytes, strict=True
        ):
            span = min(len(best) - row - 1, self.longest)
            prefix_rows = slice(row + 1, row + 1 + span)
            hashes[1 : span + 1] = (hashes[:span] + (current_bytes + np.uint64(1))) * P1
            pieces = self.keys.find(hashes[1 : span + 1])
            scores = best[prefix_rows] + self.gains.take(pieces)
            if self.neighbors:
                matches = np.flatnonzero(pieces != NO_PIECE)
                scores.put(
                    matches[
                        ~self.neighbors.allowed(
                            last_piece[prefix_rows].take(matches), pieces.take(matches)
                        )
                    ],
                    -np.inf,
                )
            best_index = scores.argmax(axis=0) * n_words + word_indices
            fallback_score = best[row + 1] + self.byte_gain
            best[row] = np.maximum(scores.take(best_index), fallback_score)
            last_piece[row] = np.where(
                best[row] > fallback_score,
                pieces.take(best_index),
                self.byte_ids.take(current_bytes),
            )
        lookback = slice(self.longest)
        return last_piece[length - 1 :: -1], _SearchState(
            hashes, best[lookback] - best[0], last_piece[lookback]
        )

    def _traced(self, backpointers: np.ndarray) -> pa.ListArray:
        """Backtrack from the end of each word to recover its token ids."""
        length, n_words = backpointers.shape
        on_path = np.zeros((length, n_words), bool)
        active_words = np.arange(n_words)
        rows = np.full(n_words, length - 1)
        while len(active_words):
            on_path[rows, active_words] = True
            rows -= self.lengths.take(backpointers[rows, active_words])
            active_words = active_words[rows >= 0]
            rows = rows[rows >= 0]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(on_path.sum(axis=0)), backpointers.T[on_path.T]
        )

    def _traced_alone(self, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack a single word in plain Python, avoiding the per-piece NumPy overhead of ``_traced``."""
        piece_lengths = memoryview(self.lengths.take(backpointers))
        on_path = bytearray(len(backpointers))
        end = len(backpointers) - 1
        while end >= 0:
            on_path[end] = True
            end -= piece_lengths[end]
        return backpointers[np.frombuffer(on_path, bool)]


@lru_cache(maxsize=2)
def _parse_tokenizer(model: bytes) -> Tokenizer:
    return Tokenizer(PieceVocabulary.parse(model))


def load_tokenizer(model_path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a model file, defaulting to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a model path, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}"
        )
    return _parse_tokenizer(
        read_file(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Null and empty texts have no tokens, and control strings are treated as ordinary text. Texts and words are
    never truncated. Duplicate rows are preserved, empty input returns no rows, and existing columns with the
    same names are overwritten.
    """

    def encode(texts: TextBlock) -> pa.Array:
        ids = tokenizer.encode(texts)
        round_trip = pc.equal(tokenizer.decode(ids).to_arrow(), texts.to_arrow())
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths(), round_trip],
            ["token_ids", "n_tokens", "round_trip"],
        )

    schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    return with_struct_fields(docs, map_texts(encode, schema, block_bytes=BLOCK_BYTES))


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    A null list is treated as empty, and control ids produce no output. Unknown, null and out-of-range ids decode
    to a double question mark, and invalid UTF-8 bytes to replacement characters.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids).to_arrow()

    return encoded_df.withColumn(
        "text", F.make_valid_utf8(decode("token_ids").cast("string"))
    )
