"""Tests for executor-side helpers: hashing, word splitting, packet routing and sharded hash tables."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from ballspark.llm.hash_arrays import ShardedHashTable, write_shard
from ballspark.llm.hashing import range_hashes
from ballspark.llm.packets import PACKET_FIELDS, ShardRouter, unpack_packets
from ballspark.llm.texts import TextBlock, iter_text_blocks
from tests.llm.corpora import hypothesis_settings, measure_peak_memory, make_random_text


def test_range_hashes_match_xxh64_at_every_length():
    data = np.random.default_rng(0).integers(0, 256, 1000, np.uint8)
    starts = np.arange(400)
    expected = [xxhash.xxh64_intdigest(data[start : 2 * start], 42) for start in starts]
    assert range_hashes(data, starts, 2 * starts).tolist() == expected


@hypothesis_settings
@given(st.lists(st.text("aZ@[ \t\n\x0b\x0c\r\x08\x0e\x1cÉ ", max_size=6), max_size=6))
def test_words_do_not_cross_text_boundaries(strings):
    texts = TextBlock.of(pa.array(["skipped", *strings])[1:]).lower()
    starts, ends, counts = texts.words()
    expected = [string.encode().lower().split() for string in strings]
    assert [texts.data[start:end].tobytes() for start, end in zip(starts, ends)] == sum(
        expected, []
    )
    assert counts.tolist() == list(map(len, expected))


def test_long_text_words_are_hashed_in_chunks():
    content = (make_random_text(1, 20_000).title() * 60).encode()
    text = TextBlock.of(pa.array([content]))
    hashes, counts = text.word_hashes(TextBlock.lower)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(word, 42) for word in content.lower().split()
    ]
    assert counts.tolist() == [len(hashes)]
    assert (
        measure_peak_memory(lambda: text.word_hashes(TextBlock.lower))
        < 3 * hashes.nbytes
    )


def test_blocks_respect_size_limit_without_splitting_texts():
    batch = pa.record_batch({"text": [b"aaa", b"", b"bb", b"c" * 9, b"", b"d"]})
    assert [list(texts) for _, texts in iter_text_blocks([batch], 5)] == [
        [b"aaa", b"", b"bb"],
        [b"c" * 9],
        [b"", b"d"],
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 300),
            st.just(0),
        )
    )
)
def test_packets_route_each_row_to_its_shard(rows):
    shard_ids, *columns = np.array(rows, np.int64).reshape(-1, 4).T
    packets = ShardRouter(4, 100, 8).pack(columns, shard_ids).to_pylist()
    received = [
        (packet["shard"], *row)
        for packet in packets
        for row in zip(*unpack_packets([packet["packet"]], 3))
    ]
    assert received == sorted(rows, key=lambda row: row[0])


def test_multi_hop_routing_reaches_all_shards_with_bounded_fan_out(spark):
    router = ShardRouter(count=50, task_rows=900, ways=4)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            packets = router.pack([ids, -ids.astype(np.int32)], ids % 49)
            assert packets.num_rows == 4
            yield packets

    def reduce_shard(shard, packets):
        ids, negated = unpack_packets(packets, 2)
        yield pa.record_batch(
            {"shard": [shard], "ids": [np.sort(ids[ids == -negated])]}
        )

    result = router.reduce(
        spark.range(9000).mapInArrow(pack_batches, PACKET_FIELDS),
        reduce_shard,
        "shard long, ids array<long>",
    )
    assert dict(result.collect()) == {
        shard: list(range(shard, 9000, 49)) for shard in range(49)
    } | {49: []}


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
@pytest.mark.parametrize("check_type", [np.uint32, np.uint64])
def test_hash_table_lookup_finds_only_stored_keys(tmp_path, size, check_type):
    rng = np.random.default_rng(size)
    hashes = np.append(rng.integers(1, 2**64, 2 * size + 5, np.uint64), np.uint64(0))
    rows = (
        rng.choice([1, 2, 2**40], (len(hashes), 2))
        * (np.arange(len(hashes)) < size)[:, None]
    )
    for shard in range(3):
        indices = np.flatnonzero(hashes[:size] % 3 == shard)
        write_shard(
            f"file://{tmp_path}/{shard}",
            hashes[indices],
            list(rows[indices].T),
            check_type,
        )
    assert (ShardedHashTable(str(tmp_path), 2).lookup(hashes % 3, hashes) == rows).all()
