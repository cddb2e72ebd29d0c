"""Similarity edges between shingle sets: LSH banding, filtering by sketch estimate, then exact verification.

Sets that share a band form a bucket. A bucket's *hub* is the member whose buckets have the largest total size.
Buckets with the same hub are merged into a *candidate group* (the ``circle`` column). Every candidate pair thus
falls within a group, while a cluster of near duplicates yields one or a few groups instead of one bucket per
band. Pairs are never materialized as rows: a task takes a group and returns a spanning forest.

A group too large for one task is split into blocks, each linked independently together with the hub. This
resolves a large cluster of near duplicates in linear time. Members still outside their group's largest component
are *unconnected* (counted in blocks by the ``strays`` column). Members with too many unique shingles to match any
other are pruned by a count, which handles texts that only share a passage. A group that still has many
unconnected members, such as pages from one template, is split into *subgroups* (the ``part`` column) by prefix
filtering: similar sets must share one of their rarest shingles. The unconnected members of a subgroup are
compared against all of its blocks, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint_with_count
from ballspark.functions.columns import explode_range
from ballspark.kernels.arrays import (
    iter_blocks,
    group_row_indices,
    iter_key_aligned_blocks,
)
from ballspark.kernels.distances import chunk_slices
from ballspark.kernels.linking import union_components
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.llm.hyperminhash import (
    BUCKETS,
    REGISTER_BYTES,
    ShingleSets,
    SimilarityConfig,
    Sketches,
)
from ballspark.llm.storage import materialize
from ballspark.operators.components import connected_components
from ballspark.operators.partitioning import group_sizes, lookup_join, skewed_join

# Approximate maximum number of sets per block. A block is also limited to about ``task_rows / 2`` shingles.
SETS_PER_BLOCK = 1024
# A group is shuffled once per block of unconnected members. Up to this many blocks, that is cheaper than splitting it.
SMALL_GROUP_BLOCKS = 3

MEMBER = ["circle", "node"]
PART = ["circle", "part"]

# Takes a DataFrame with one row per ``node`` and adds the ``shingles`` of that set.
FetchFn = Callable[[DataFrame], DataFrame]


def build_similarity_edges(
    sets: DataFrame, fetch_shingles: FetchFn, similarity: SimilarityConfig
) -> DataFrame:
    """Return a sparse set of edges ``(a, b)`` with the same connected components as the graph of all similar pairs.

    ``sets`` must be materialized, with one row per distinct set: a unique ``node``, ``n_shingles`` and ``sketch``.
    ``fetch_shingles`` receives only the rows that need verification, with all their columns.
    """
    # Distinct sets differ by at least one shingle, so the smallest sets can never reach the threshold.
    sets = sets.filter(similarity.reached(F.col("n_shingles"), F.col("n_shingles") + 1))
    members = materialize(
        _build_candidate_groups(_band_buckets(sets, similarity.band_registers)).join(
            sets.hint("merge"), "node"
        )
    )
    large_groups = (
        members.groupBy("circle")
        .agg(_block_count(sets).alias("blocks"))
        .filter("blocks > 1")
    )
    members = lookup_join(members, large_groups, ["circle"], "left").fillna(
        {"blocks": 1}
    )
    candidates = _filter_by_sketch_similarity(
        members.filter("blocks = 1"), similarity
    ).unionByName(members.filter("blocks > 1"))
    memberships = F.collect_list(F.struct("circle", "blocks")).alias("circles")
    fetched = materialize(
        fetch_shingles(candidates.groupBy(*sets.columns).agg(memberships))
    )
    members = fetched.select(
        "node", "n_shingles", "sketch", "shingles", F.inline("circles")
    )

    is_hub = F.col("node") == F.col("circle")
    last_block = F.col("blocks") - 1
    block_ids = F.when(is_hub, F.sequence(F.lit(0), last_block)).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    block_members = members.withColumn("block", F.explode(block_ids)).withColumns(
        {"root": F.col("node"), "side": F.lit(0)}
    )
    forest = materialize(
        _merge_components(block_members, ["circle", "block"], similarity)
    )
    edges = forest.select("node", "root").toDF("a", "b")
    if forest.filter("blocks > 1 AND root != circle").isEmpty():
        return edges
    members = materialize(
        members.join(_find_unresolved_members(forest, edges).hint("merge"), MEMBER)
    )
    return edges.union(
        _link_unconnected_members(members, similarity).select("node", "root")
    )


def _band_buckets(sets: DataFrame, band_registers: int) -> DataFrame:
    """Return one ``(node, bucket)`` row for each LSH band of each set."""
    band_bytes = REGISTER_BYTES * band_registers
    bucket = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    return sets.withColumn("band", explode_range(BUCKETS // band_registers)).select(
        "node", bucket
    )


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Map each ``node`` that shares a ``bucket`` to its candidate groups, identified by their hub in ``circle``."""
    shared_buckets = materialize(group_sizes(entries, ["bucket"]).filter("_rows > 1"))
    by_node = skewed_join(entries, shared_buckets, shared_buckets).groupBy("node")
    nodes = materialize(
        by_node.agg(
            F.sum("_rows").alias("company"), F.collect_list("bucket").alias("buckets")
        )
    )
    entries = nodes.select("node", "company", F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("circle")
    )
    return (
        skewed_join(entries, hubs, shared_buckets).select("circle", "node").distinct()
    )


def _block_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks a group needs, counting only sets that match ``condition``, if any."""
    capacity = Limits.of(df).task_rows / 2
    load = F.when(
        F.lit(True) if condition is None else condition,
        F.greatest("n_shingles", F.lit(capacity / SETS_PER_BLOCK)),
    )
    return F.least(F.ceil(F.sum(load) / capacity), F.ceil(F.count(load) / 2))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _apply_per_group(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply ``func`` to each group. Groups are sent to Python in batches to keep the overhead of small ones low."""

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_key_aligned_blocks(batches, "run"):
            results = [
                func(block.drop_columns("run").take(indices))
                for indices in group_row_indices(block, keys)
            ]
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    partitioned = df.withColumn("run", F.xxhash64(*keys)).repartition(
        get_shuffle_partitions(df), "run"
    )
    return partitioned.sortWithinPartitions("run").mapInArrow(process_groups, schema)


def _read_sketches(members: pa.Table) -> Sketches:
    return Sketches.from_arrow(members["sketch"], members["n_shingles"].to_numpy())


def _filter_by_sketch_similarity(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members of small groups whose sketches indicate a possible match with another member."""

    def filter_group(group: pa.Table) -> pa.Table:
        sketches = _read_sketches(group)
        pairs = similarity.plausible_pairs(
            sketches, sketches, np.tri(group.num_rows, k=-1, dtype=bool)
        )
        return group.take(np.union1d(*pairs))

    return _apply_per_group(members, ["circle"], filter_group, members.schema)


def _merge_components(
    members: DataFrame, keys: Sequence[str], similarity: SimilarityConfig
) -> DataFrame:
    """Merge the components, identified by ``root``, that similar pairs connect within each group.

    A hub remains the root of its component. If a group has both values of ``side``, only cross-side pairs are compared.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        hub = group["circle"][0].as_py()
        side = group["side"].to_numpy()
        component_keys, labels = np.unique(
            (group["root"].to_numpy() ^ hub).view(np.uint64), return_inverse=True
        )
        left = np.flatnonzero(side == side.min())
        right = np.flatnonzero(side == side.max())
        sketches = _read_sketches(group)
        unlinked = (np.less if side.min() == side.max() else np.not_equal).outer(
            labels[left], labels[right]
        )
        a, b = similarity.plausible_pairs(
            sketches.take(left), sketches.take(right), unlinked
        )
        roots = np.arange(len(component_keys))
        if len(a):
            _union_verified_pairs(
                roots,
                labels,
                left[a],
                right[b],
                ShingleSets.from_arrow(group["shingles"]),
                similarity,
            )
        root_nodes = component_keys.view(np.int64)[roots[labels]] ^ hub
        return group.select(["circle", "blocks", "node"]).append_column(
            "root", pa.array(root_nodes)
        )

    return _apply_per_group(
        members, keys, merge_group, "circle long, blocks long, node long, root long"
    )


def _union_verified_pairs(
    roots: np.ndarray,
    labels: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    sets: ShingleSets,
    similarity: SimilarityConfig,
) -> None:
    """Union the components of pairs whose full sets are similar, skipping pairs that are already connected.

    Each shingle that occurs in two or more sets gets a bit, so an intersection is an AND and a popcount.
    """
    _, shingle_ids, counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero((counts > 1)[shingle_ids])
    sizes = sets.sizes
    word, bit = np.divmod((np.cumsum(counts > 1) - 1)[shingle_ids[shared]], 64)
    bitsets = np.zeros((len(sizes), word.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        sets.owners[shared] * bitsets.shape[1] + word,
        np.uint64(1) << bit.view(np.uint64),
    )
    for chunk in chunk_slices(len(a), bitsets.shape[1]):
        unlinked = roots[labels[a[chunk]]] != roots[labels[b[chunk]]]
        left = a[chunk][unlinked]
        right = b[chunk][unlinked]
        intersection = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = similarity.reached(
            intersection, sizes[left] + sizes[right] - intersection
        )
        union_components(roots, labels[left[is_similar]], labels[right[is_similar]])


def _has_multiple_components() -> Column:
    """Return an aggregate that is true if a group's members span more than one component."""
    return (F.min("root") != F.max("root")).alias("several_trees")


def _find_unresolved_members(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members, each with its ``root``, of large groups that ``edges`` does not fully connect."""
    members = forest.filter("blocks > 1").select(*MEMBER).distinct()
    labelled = members.join(connected_components(edges).hint("merge"), "node", "left")
    with_roots = materialize(
        labelled.select(*MEMBER, F.coalesce("label", "node").alias("root"))
    )
    unresolved_groups = (
        with_roots.groupBy("circle")
        .agg(_has_multiple_components())
        .filter("several_trees")
    )
    return lookup_join(with_roots, unresolved_groups, ["circle"], "semi")


def _plan_blocks(members: DataFrame) -> DataFrame:
    """Return a block plan for each subgroup with unconnected members.

    ``largest`` is the root of the largest component. ``settled`` and ``strays`` are the numbers of blocks needed
    for the members inside and outside that component.
    """
    largest = (
        group_sizes(members, [*PART, "root"])
        .groupBy(*PART)
        .agg(F.max_by("root", "_rows").alias("largest"))
    )
    by_subgroup = lookup_join(
        members.select(*PART, "root", "n_shingles"), largest, PART
    ).groupBy(*PART, "largest")
    is_unconnected = F.col("root") != F.col("largest")
    block_counts = _block_count(members, is_unconnected).alias("strays"), _block_count(
        members, ~is_unconnected
    ).alias("settled")
    return by_subgroup.agg(*block_counts).filter("strays > 0")


def _assign_parts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per member and unresolved subgroup (``part``), with that subgroup's ``_plan_blocks`` columns."""
    unsplit = members.withColumn("part", F.col("circle"))
    is_oversized = F.col("strays") > SMALL_GROUP_BLOCKS
    plans, n_oversized = checkpoint_with_count(_plan_blocks(unsplit), is_oversized)
    small_groups = lookup_join(unsplit, plans.filter(~is_oversized), PART)
    if not n_oversized:
        return small_groups
    oversized = lookup_join(
        members, plans.filter(is_oversized).select("circle"), ["circle"], "semi"
    )
    subgroups = _build_candidate_groups(
        _prefix_filter_buckets(oversized, similarity)
    ).select("node.*", F.col("circle.node").alias("part"))
    split_groups = materialize(oversized.join(subgroups.hint("merge"), MEMBER))
    return small_groups.unionByName(
        lookup_join(split_groups, _plan_blocks(split_groups), PART)
    )


def _link_unconnected_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run ``_merge_components`` on each block of unconnected members against itself and its subgroup's other blocks."""
    members = materialize(
        members.join(
            _find_isolated_members(members, similarity).hint("merge"), MEMBER, "anti"
        )
    )
    members = _assign_parts(members, similarity)
    is_unconnected = F.col("root") != F.col("largest")
    n_unconnected_blocks, n_connected_blocks, block, other = map(
        F.col, ["strays", "settled", "block", "other"]
    )
    block_id = F.when(is_unconnected, _assign_block(n_unconnected_blocks)).otherwise(
        n_unconnected_blocks + _assign_block(n_connected_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0),
        n_unconnected_blocks
        + F.when(is_unconnected, n_connected_blocks).otherwise(0)
        - 1,
    )
    replicated = members.withColumn("block", block_id).withColumn(
        "other", F.explode(other_blocks)
    )
    tile_columns = {
        "low": F.least(block, other),
        "high": F.greatest(block, other),
        "side": (block > other).cast("int"),
    }
    return _merge_components(
        replicated.withColumns(tile_columns), [*PART, "low", "high"], similarity
    )


def _build_shingle_index(
    members: DataFrame, aggregations: Sequence[str], agg_schema: str
) -> DataFrame:
    """Apply the Arrow ``aggregations`` to ``node``, grouped by ``circle`` and ``shingle`` within each block of rows."""

    def aggregate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            sets = ShingleSets.from_arrow(block["shingles"])
            rows = (
                block.drop_columns("shingles")
                .take(sets.owners)
                .append_column("shingle", [sets.hashes.view("i8")])
            )
            by_shingle = rows.group_by(["circle", "shingle"], use_threads=False)
            yield from by_shingle.aggregate(
                [("node", aggregation) for aggregation in aggregations]
            ).to_batches()

    return members.select(*MEMBER, "shingles").mapInArrow(
        aggregate_blocks, f"circle long, shingle long, {agg_schema}"
    )


def _find_isolated_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``circle`` and ``node`` of members that share too few shingles with the rest of their group to match."""
    by_shingle = _build_shingle_index(
        members, ["min", "max"], "node_min long, node_max long"
    ).groupBy("circle", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node_min").alias("node"), F.max("node_max").alias("last")
    ).filter("node = last")
    unique_counts = group_sizes(unique_shingles, MEMBER).join(
        members.hint("merge"), MEMBER
    )
    size = F.col("n_shingles")
    return unique_counts.filter(
        ~similarity.reached(size - F.col("_rows"), size)
    ).select(*MEMBER)


def _prefix_filter_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket members, as the struct ``node``, so that any two that are similar but unconnected share a ``bucket``.

    Each set is ordered from the rarest shingle in its group to the most common. The overlap of two sets is limited
    to the suffix (of length ``rest``) starting at their first common shingle, so a set enters a shingle's bucket only
    if that suffix is long enough (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    postings = materialize(
        _build_shingle_index(members, ["list"], "node_list array<long>")
    )
    frequencies = (
        postings.groupBy("circle", "shingle")
        .agg(F.sum(F.size("node_list")).alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles = lookup_join(
        postings, frequencies, ["circle", "shingle"]
    ).withColumn("node", F.explode("node_list"))
    reverse_rank = F.row_number().over(
        Window.partitionBy(*MEMBER).orderBy(F.desc("holders"), "shingle")
    )
    ranked = shared_shingles.select(
        *MEMBER, "shingle", reverse_rank.cast("long").alias("rest")
    )
    suffix_length = F.col("rest")
    size = F.col("n_shingles")
    prefixes = ranked.join(members.hint("merge"), MEMBER).filter(
        similarity.reached(suffix_length, size)
    )
    # The intersection is at most the mean of the two suffix lengths, so a similar pair's surpluses sum to at least 0.
    surplus = similarity.surplus(suffix_length, 2 * size - suffix_length).alias(
        "surplus"
    )
    bucket = F.xxhash64("circle", "shingle").alias("bucket")
    entries = materialize(
        prefixes.select(F.struct(*MEMBER).alias("node"), bucket, "root", surplus)
    )
    buckets = entries.groupBy("bucket").agg(
        F.max("surplus").alias("best"), _has_multiple_components()
    )
    candidates = lookup_join(
        entries, buckets.filter("several_trees AND best >= 0"), ["bucket"]
    )
    return materialize(
        candidates.filter("surplus + best >= 0").select("node", "bucket")
    )
