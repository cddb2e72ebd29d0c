"""Count the n-grams of a corpus and write them to the hash arrays of a Kneser-Ney model.

Tokens are the words of a text, with A-Z lowercased, followed by one end-of-text token. Words are assigned
ids first. The highest-order n-grams are then shuffled and counted, and each order emits the inputs for the
next lower one: a continuation count increment for every suffix, and for every context the counts of the
words that follow it. These statistics are additive, so they are pre-aggregated before every shuffle, and
the n-grams of a frequent word can be spread over any number of shards. Nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.llm.hash_arrays import ShardedHashTable, write_shard
from ballspark.llm.hashing import SEED, sequence_hashes
from ballspark.llm.packets import PACKET_FIELDS, ShardRouter, unpack_packets
from ballspark.llm.storage import materialize
from ballspark.llm.texts import (
    TextBlock,
    sizes_to_offsets,
    run_start_mask,
    segment_sums,
    iter_text_blocks,
)

# Words are never empty, so the empty string's hash represents the end token. In a context, its id means start of text.
END_TOKEN_HASH = xxhash.xxh64_intdigest(b"", SEED)
UNKNOWN, BOUNDARY = 0, 1

# Per-n-gram statistics: its count, then, over the n-grams that have it as their context, the sum of their counts
# and the number with count 1, 2 and 3+.
NUM_STATISTICS = 5
# Per-order tallies: the total count, then the counts of counts (number of n-grams with count 1, 2, 3, 4 and 5+).
NUM_TALLIES = 6

NUM_SLOTS = 1 << 14
BLOCK_TOKENS = 1 << 20
# Conservative estimate of the bytes of text per distinct word in a block. Only used to size shards.
BYTES_PER_NEW_WORD = 16


@dataclass(frozen=True)
class Tokens:
    """The token hashes of consecutive texts, and the number of tokens in each."""

    hashes: np.ndarray
    sizes: np.ndarray

    def entries(
        self, vocabulary: ShardedHashTable, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id and training count of each distinct word, and each token's index into those arrays."""
        encoded = pa.array(self.hashes).dictionary_encode()
        word_hashes = encoded.dictionary.to_numpy()
        word_ids, counts = vocabulary.lookup(
            word_hashes % n_shards, word_hashes
        ).T.copy()
        return word_ids, counts, encoded.indices.to_numpy().astype(np.int64)

    def preceding(
        self, values: np.ndarray, fill_value: np.ndarray | float
    ) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1, axis=0)
        shifted[sizes_to_offsets(self.sizes)[:-1]] = fill_value
        return shifted

    def stretches(self, size: int, context_size: int) -> Iterator[tuple[Tokens, slice]]:
        """Yield evenly sized chunks of fewer than ``2 * size`` tokens, to bound memory use on long texts.

        Each chunk is prefixed with the preceding ``context_size`` tokens and paired with a slice that excludes them.
        """
        offsets = sizes_to_offsets(self.sizes)
        n_chunks = max(1, len(self.hashes) // size)
        for start, end in pairwise(
            len(self.hashes) * i // n_chunks for i in range(n_chunks + 1)
        ):
            context_start = max(0, start - context_size)
            sizes = np.diff(offsets.clip(context_start, end))
            yield Tokens(self.hashes[context_start:end], sizes[sizes > 0]), slice(
                start - context_start, None
            )


def iter_token_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int = BLOCK_TOKENS
) -> Iterator[Tokens]:
    """Tokenize the ``text`` column and yield the tokens in blocks of whole texts."""
    hashes, sizes = [], []
    for _, texts in iter_text_blocks(batches):
        word_hashes, n_words = texts.word_hashes(TextBlock.lower)
        hashes.append(np.insert(word_hashes, np.cumsum(n_words), END_TOKEN_HASH))
        sizes.append(n_words + 1)
        if sum(map(len, hashes)) >= block_tokens:
            yield Tokens(np.concatenate(hashes), np.concatenate(sizes))
            hashes, sizes = [], []
    if hashes:
        yield Tokens(np.concatenate(hashes), np.concatenate(sizes))


@dataclass(frozen=True)
class NgramPartitioner:
    """Assigns n-grams to shards.

    The second-to-last word selects a slot, and each slot covers a range of shards proportional to its share
    of all tokens; the n-gram's hash selects the position within that range. This avoids skew from frequent
    words while keeping the n-grams of a rarer word co-located, so they are aggregated together.
    """

    shards: int
    bounds: np.ndarray

    @classmethod
    def of(cls, n_shards: int, slot_tokens: Sequence[int]) -> NgramPartitioner:
        return cls(
            n_shards,
            sizes_to_offsets(slot_tokens) * (n_shards / max(1, sum(slot_tokens))),
        )

    def shard(self, ngrams: Sequence[np.ndarray], hashes: np.ndarray) -> np.ndarray:
        slot = _partition_word(ngrams) & (NUM_SLOTS - 1)
        offset = (hashes.astype(np.uint32).byteswap() / 2**32) * np.diff(
            self.bounds
        ).take(slot)
        return np.minimum(
            (self.bounds.take(slot) + offset).astype(np.int32), self.shards - 1
        )


def count_words(texts: DataFrame, folder: str) -> tuple[int, int, list[int]]:
    """Write each distinct token's id and count. Return the shard count, vocabulary size and token count per slot."""
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    router = ShardRouter.of(texts, n_bytes / BYTES_PER_NEW_WORD, columns=2)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in iter_token_blocks(batches):
            word_hashes, counts = np.unique(tokens.hashes, return_counts=True)
            yield router.pack([word_hashes, counts], word_hashes % router.count)

    def reduce_shard(shard: int, packets: list[bytes]) -> Iterator[pa.RecordBatch]:
        word_hashes, counts = unpack_packets(packets, 2)
        sort_order = np.argsort(word_hashes)
        run_starts = np.flatnonzero(run_start_mask(word_hashes[sort_order]))
        word_hashes = word_hashes[sort_order[run_starts]].view(np.uint64)
        counts = segment_sums(
            counts[sort_order], np.append(run_starts, len(sort_order))
        )
        # Give frequent words small ids, which compress better.
        word_ids = (
            np.argsort(np.argsort(-counts, kind="stable")) * router.count
            + shard
            + BOUNDARY
            + 1
        )
        word_ids[word_hashes == END_TOKEN_HASH] = BOUNDARY
        write_shard(f"{folder}/{shard}", word_hashes, [word_ids, counts], np.uint64)
        by_slot = pa.table({"slot": word_ids % NUM_SLOTS, "count": counts}).group_by(
            "slot", use_threads=False
        )
        yield from by_slot.aggregate([("count", "sum"), ([], "count_all")]).to_batches()

    packets = texts.mapInArrow(count_partition, PACKET_FIELDS)
    slot_stats = materialize(
        router.reduce(
            packets, reduce_shard, "slot long, count_sum long, count_all long"
        )
    )
    slots, token_counts, distinct_counts = (
        column.to_numpy()
        for column in slot_stats.groupBy("slot").sum(*slot_stats.columns[1:]).toArrow()
    )
    slot_tokens = np.zeros(NUM_SLOTS, np.int64)
    slot_tokens[slots] = token_counts
    return router.count, int(distinct_counts.sum()), slot_tokens.tolist()


def count_ngrams(
    texts: DataFrame,
    folders: Sequence[str],
    vocabulary_folder: str,
    word_shards: int,
    slot_tokens: Sequence[int],
) -> tuple[int, list[list[int]]]:
    """Write the n-grams of order 1, 2, ... to ``folders``. Return the shard count and each order's tallies."""
    max_order = len(folders)
    router = ShardRouter.of(texts, sum(slot_tokens), columns=max_order + 1)
    partitioner = NgramPartitioner.of(router.count, slot_tokens)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ShardedHashTable(vocabulary_folder, 2)
        for block in iter_token_blocks(batches):
            for tokens, target_slice in block.stretches(BLOCK_TOKENS, max_order - 1):
                word_ids, _, word_indices = tokens.entries(vocabulary, word_shards)
                ngrams = [word_ids.take(word_indices)]
                while len(ngrams) < max_order:
                    ngrams.insert(0, tokens.preceding(ngrams[0], BOUNDARY))
                ngrams = [word[target_slice] for word in ngrams]
                yield _pack_partial_sums(
                    ngrams, [np.ones(len(ngrams[0]), np.uint8)], router, partitioner
                )

    packets = texts.mapInArrow(count_partition, PACKET_FIELDS)
    tallies = []
    for order in range(max_order, 0, -1):
        reduced = _write_ngram_order(
            packets, order, max_order, folders[order - 1], router, partitioner
        )
        tallies.insert(
            0,
            list(
                reduced.agg(
                    *(F.sum(F.col("tally")[i]) for i in range(NUM_TALLIES))
                ).first()
            ),
        )
        packets = reduced.drop("tally")
    return router.count, tallies


def _write_ngram_order(
    packets: DataFrame,
    order: int,
    max_order: int,
    folder: str,
    router: ShardRouter,
    partitioner: NgramPartitioner,
) -> DataFrame:
    """Write the shards for one order. Return the packets for the next lower order and one ``tally`` per shard."""

    def reduce_shard(
        shard: int, shard_packets: list[bytes]
    ) -> Iterator[pa.RecordBatch]:
        columns = unpack_packets(
            shard_packets, order + (1 if order == max_order else NUM_STATISTICS)
        )
        ngrams, statistics = _sum_by_ngram(
            columns[:order], columns[order:], sequence_hashes(columns[:order])
        )
        del columns
        count = statistics[0]
        # An n-gram padded with two start tokens only propagates the shorter n-gram's raw count down to that order.
        is_valid = ngrams[1] != BOUNDARY if order > 2 else np.ones(len(count), bool)
        write_shard(
            f"{folder}/{shard}",
            sequence_hashes(ngrams)[is_valid],
            [column[is_valid] for column in statistics],
        )
        counts_of_counts = np.bincount(
            np.minimum(count[is_valid], NUM_TALLIES - 1), minlength=NUM_TALLIES
        )
        yield _with_tally(
            _shard_row(shard),
            [int(count[is_valid].sum()), *counts_of_counts[1:].tolist()],
        )
        if order > 1:
            yield _with_tally(
                _pack_partial_sums(
                    ngrams[1:], [np.where(is_valid, 1, count)], router, partitioner
                ),
                None,
            )
            count = count[is_valid]
            context_stats = [
                np.zeros(len(count), bool),
                count,
                count == 1,
                count == 2,
                count > 2,
            ]
            yield _with_tally(
                _pack_partial_sums(
                    [word[is_valid] for word in ngrams[:-1]],
                    context_stats,
                    router,
                    partitioner,
                ),
                None,
            )

    return materialize(
        router.reduce(packets, reduce_shard, f"{PACKET_FIELDS}, tally array<long>")
    )


def _shard_row(shard: int) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "packet": pa.nulls(1, pa.binary())}
    )


def _with_tally(packets: pa.RecordBatch, tally: list[int] | None) -> pa.RecordBatch:
    return packets.append_column(
        "tally", pa.array([tally] * packets.num_rows, pa.list_(pa.int64()))
    )


def _partition_word(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    return ngrams[max(0, len(ngrams) - 2)]


def _sum_by_ngram(
    ngrams: Sequence[np.ndarray], values: Sequence[np.ndarray], sort_key: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the distinct n-grams and their summed values, ordered by ``sort_key``, which must be unique per n-gram."""
    sort_order = np.argsort(sort_key)
    ngrams = [word.take(sort_order) for word in ngrams]
    run_starts = np.flatnonzero(run_start_mask(*ngrams))
    bounds = np.append(run_starts, len(sort_order))
    return [word.take(run_starts) for word in ngrams], [
        np.diff(sizes_to_offsets(column.take(sort_order)).take(bounds))
        for column in values
    ]


def _pack_partial_sums(
    ngrams: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    router: ShardRouter,
    partitioner: NgramPartitioner,
) -> pa.RecordBatch:
    """Pre-aggregate n-grams into packets, sorted by partition word so that this column compresses to almost nothing."""
    partition_key = _partition_word(ngrams).view(np.uint64)
    key_bits = int(partition_key.max(initial=1)).bit_length()
    ngrams, values = _sum_by_ngram(
        ngrams,
        values,
        (partition_key << (64 - key_bits)) | (sequence_hashes(ngrams) >> key_bits),
    )
    return router.pack(
        [*ngrams, *values], partitioner.shard(ngrams, sequence_hashes(ngrams))
    )
