"""Repair conversations with missing, empty, duplicate, truncated or misattributed turns.

A valid conversation is either empty or has an optional system turn followed by user/assistant turn pairs. Roles
are matched on their first character. Each row has at most one fault, the first of these that applies:

- *blank*: the text contains only ASCII whitespace;
- *duplicate*: an earlier row in the conversation has the same role and text;
- *truncated*: the last non-whitespace character is not ``.``, ``!`` or ``?``.

Blank and duplicate rows are always deleted. Other rows can be kept, assigned a new role or deleted, and empty turns
can be inserted anywhere. ``repair_search`` defines the edit costs and finds the minimum-cost edit sequence.

Long conversations are split into parts that are searched in separate tasks. Each part needs little context from the
others: the cost vector at its end, the state at its start and which of its rows are duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.functions.columns import evaluate_once
from ballspark.kernels.arrays import to_axes, to_vectors
from ballspark.llm import repair_search as search
from ballspark.llm.texts import sizes_to_offsets, concat_ranges, segment_sums
from ballspark.operators.partitioning import group_sizes, lookup_join
from ballspark.operators.ranking import with_row_number

PART_KEYS = ["key", "part"]
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_PAIRS = ("su", "ua", "au")

SUMMARIES_PER_BATCH = 4096
# Staying in the same state costs zero; every other transition has infinite cost.
MIN_PLUS_IDENTITY = np.where(np.eye(len(search.STATES)), 0.0, np.inf)


def repair_conversations(df: DataFrame, rows_per_part: int = 256) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows and return one row per conversation and ``part``.

    Each part covers at most ``rows_per_part`` rows; this limit does not affect the repair. ``is_whole`` is true for
    single-part conversations. ``turns`` holds the repaired ``(role, text)`` structs that ``format_turns`` expects,
    and ``audit`` holds one letter per edit: Keep, Rerole, Delete or Insert. Cost ties are broken by the smallest
    audit string in ASCII order. These metrics can be summed across a conversation's parts: ``cost``, the count of
    each fault type, ``gaps`` in the turn numbers and ``illegal`` pairs of adjacent roles.

    Null turn numbers sort first, and ties are ordered by role and text. A null role or text is treated as empty,
    repeated rows count as duplicates, and null is a valid id. Texts are never truncated, extra columns are dropped,
    and empty input returns no rows.
    """
    require_integer("rows_per_part", rows_per_part, 2)
    message_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    # Wrap ids in a struct to make joins null-safe.
    keyed = df.select(
        F.struct("conv_id").alias("key"), F.col("turn").cast("long"), *message_cols
    )
    long_sizes, n_long = checkpoint_with_count(
        group_sizes(keyed, ["key"]).where(F.col("_rows") > rows_per_part)
    )
    if not n_long:
        return _repair_parts(_build_single_parts(keyed))
    short_df, long_df = (
        lookup_join(keyed, long_sizes, ["key"], how) for how in ("anti", "inner")
    )
    max_parts = -(-long_sizes.agg(F.max("_rows")).first()[0] // rows_per_part)
    return _repair_parts(
        _build_single_parts(short_df).unionByName(
            _split_long_conversations(long_df, rows_per_part, max_parts)
        )
    )


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """Aggregate repaired parts per ``conv_id`` into summed counts, the full ``audit`` and ``repaired_sha256``.

    The digest covers ``role:text`` for every turn, joined by newlines. Single-part conversations are hashed before
    the shuffle. SHA-256 is sequential, so the parts of a multi-part conversation are streamed through one task.
    """
    lines = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
        ),
        "\n",
    )
    digest = F.when(F.col("is_whole"), F.sha2(lines, 256)).alias("repaired_sha256")
    unhashed_lines = F.when(~F.col("is_whole"), lines.cast("binary")).alias("lines")
    parts = parts.select(
        "conv_id", *COUNT_COLUMNS, "audit", digest, "part", unhashed_lines
    )
    schema = parts.drop("part", "lines").schema.toNullable()

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_rows = (part for batch in batches for part in batch.to_pylist())
        summaries = (
            _summarize_parts(group)
            for _, group in groupby(part_rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(summarize, schema)
    )


def _summarize_parts(parts: Iterable[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    return (
        part
        | totals
        | {
            "audit": "".join(audits),
            "repaired_sha256": part["repaired_sha256"] or digest.hexdigest(),
        }
    )


def _collect_sorted_rows() -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")


def _build_single_parts(keyed: DataFrame) -> DataFrame:
    """Collect each short conversation into a single part with default boundary values."""
    parts = keyed.groupBy("key").agg(_collect_sorted_rows())
    parts = parts.withColumn(
        "said", evaluate_once(F.arrays_zip("rows.role", "rows.text"))
    )
    is_first_occurrence = F.transform(
        "said", lambda message, i: F.array_position("said", message) == i + 1
    )
    boundary_cols = {
        "part": F.lit(0).cast("long"),
        "is_last": F.lit(True),
        "previous": F.lit(None).cast("struct<turn: long, role: string>"),
        "last_costs": F.lit([0.0] * len(search.STATES)),
        "first_state": F.lit(search.START),
    }
    return _with_codes(parts.withColumns(boundary_cols), is_first_occurrence).drop(
        "said"
    )


def _split_long_conversations(
    keyed: DataFrame, rows_per_part: int, max_parts: int
) -> DataFrame:
    """Split long conversations into parts with boundary values. ``_rows`` must hold the conversation's row count."""
    numbered = with_row_number(keyed, ["key"]).withColumn(
        "part", F.expr(f"(position - 1) div {rows_per_part}")
    )
    is_last = (F.max("position") == F.max("_rows")).alias("is_last")
    parts = checkpoint(
        numbered.groupBy(*PART_KEYS).agg(_collect_sorted_rows(), is_last)
    )

    # Join only first occurrences back to their parts, so a frequently repeated text does not become a hot key.
    exploded = parts.select(*PART_KEYS, F.posexplode("rows").alias("at", "row"))
    by_message = exploded.groupBy("key", "row.role", F.unhex(F.sha2("row.text", 256)))
    first_occurrences = by_message.agg(
        F.min(F.struct("part", "at")).alias("first")
    ).select("key", "first.*")
    first_indices = first_occurrences.groupBy(*PART_KEYS).agg(
        F.collect_list("at").alias("firsts")
    )
    previous = F.element_at("rows", -1).dropFields("text").alias("previous")
    previous_rows = parts.select("key", (F.col("part") + 1).alias("part"), previous)
    is_first_occurrence = F.transform(
        "rows", lambda _, i: F.coalesce(F.array_contains("firsts", i), F.lit(False))
    )
    parts = checkpoint(
        _with_codes(
            parts.join(previous_rows, PART_KEYS, "left").join(
                first_indices, PART_KEYS, "left"
            ),
            is_first_occurrence,
        ).drop("firsts")
    )
    return parts.join(
        _compute_part_boundaries(
            parts.select(*PART_KEYS, "codes"), rows_per_part, max_parts
        ),
        PART_KEYS,
    )


def _with_codes(parts: DataFrame, is_first_occurrence: Column) -> DataFrame:
    """Add per-row ``faults`` and ``codes`` arrays, appending the end code in each conversation's last part."""

    def detect_fault(row: Column, is_first: Column) -> Column:
        last_char = F.right(F.rtrim(row["text"], F.lit(WHITE_SPACE)), F.lit(1))
        return (
            F.when(last_char == "", "blank")
            .when(~is_first, "duplicate")
            .when(~last_char.isin(*SENTENCE_ENDS), "truncated")
        )

    def encode_row(row: Column, fault: Column) -> Column:
        role_code = F.array_position(
            F.lit(list(search.ROLE_INITIALS)), F.left(row["role"], F.lit(1))
        ).cast("int")
        usable_code = F.when(fault.isNull(), role_code).when(
            fault == "truncated", role_code + search.TRUNCATED
        )
        return usable_code.otherwise(search.UNUSABLE)

    with_faults = parts.withColumn(
        "faults", evaluate_once(F.zip_with("rows", is_first_occurrence, detect_fault))
    )
    codes = F.zip_with("rows", "faults", encode_row)
    return with_faults.withColumn(
        "codes",
        F.when(F.col("is_last"), F.array_append(codes, search.END)).otherwise(codes),
    )


def _flatten_codes(codes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return codes.flatten().to_numpy(), sizes_to_offsets(
        codes.value_lengths().to_numpy()
    )


def _compute_part_boundaries(
    parts: DataFrame, block_size: int, max_parts: int
) -> DataFrame:
    """Compute each part's ``last_costs`` (the cost of all later parts) and ``first_state`` in the optimal repair."""

    @F.arrow_udf("array<double>")
    def compute_backward_matrices(codes: pa.Array) -> pa.Array:
        return _matrices_to_lists(
            search.transfer_costs(*_flatten_codes(codes)).transpose(0, 2, 1)
        )

    @F.arrow_udf("array<double>")
    def compute_forward_matrices(codes: pa.Array, last_costs: pa.Array) -> pa.Array:
        sequences = _flatten_codes(codes)
        suffix_costs = search.backward_costs(*sequences, to_axes(last_costs).T).after
        return _matrices_to_lists(
            MIN_PLUS_IDENTITY[search.exit_states(*sequences, suffix_costs)]
        )

    reversed_part = (max_parts - 1 - F.col("part")).alias("part")
    backward_matrices = parts.select(
        "key", reversed_part, compute_backward_matrices("codes").alias("matrix")
    )
    last_costs = _min_plus_prefix_scan(
        backward_matrices, [0.0] * len(search.STATES), block_size, max_parts
    )
    last_costs = checkpoint(
        last_costs.select("key", reversed_part, F.col("vector").alias("last_costs"))
    )
    forward_matrices = parts.join(last_costs, PART_KEYS).select(
        *PART_KEYS, compute_forward_matrices("codes", "last_costs").alias("matrix")
    )
    state_vectors = _min_plus_prefix_scan(
        forward_matrices,
        MIN_PLUS_IDENTITY[search.START].tolist(),
        block_size,
        max_parts,
    )
    first_state = (F.array_position("vector", 0.0) - 1).cast("int").alias("first_state")
    return last_costs.join(state_vectors.select(*PART_KEYS, first_state), PART_KEYS)


def _matrices_to_lists(matrices: np.ndarray) -> pa.ListArray:
    return to_vectors(matrices.reshape(len(matrices), -1).T)


def _min_plus_prefix_scan(
    transitions: DataFrame, initial_vector: list[float], block_size: int, max_parts: int
) -> DataFrame:
    """Compute each part's ``vector`` by multiplying ``initial_vector`` by every earlier part's ``matrix`` in order.

    Min-plus multiplication is associative, so blocks of ``block_size`` parts are multiplied first and the block
    products are scanned recursively. This limits each task to ``block_size`` matrices per conversation.
    """
    n_states = len(initial_vector)

    @F.arrow_udf("array<array<double>>")
    def compute_prefix_products(blocks: pa.Array) -> pa.Array:
        products = []
        for block in blocks:
            products.append(MIN_PLUS_IDENTITY)
            for matrix in (
                block.values.flatten().to_numpy().reshape(-1, n_states, n_states)
            ):
                products.append((products[-1][:, :, None] + matrix).min(axis=1))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(blocks.value_lengths().to_numpy() + 1),
            _matrices_to_lists(np.array(products)),
        )

    matrices = F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"].alias(
        "matrices"
    )
    blocks = transitions.groupBy(
        "key", F.expr(f"part div {block_size}").alias("run")
    ).agg(F.min("part").alias("first"), matrices)
    blocks = blocks.select(
        "key",
        F.col("run").alias("part"),
        "first",
        compute_prefix_products("matrices").alias("products"),
    )
    if max_parts <= block_size:
        blocks = blocks.withColumn("vector", F.lit(initial_vector))
    else:
        blocks = checkpoint(blocks)
        block_products = blocks.select(
            *PART_KEYS, F.element_at("products", -1).alias("matrix")
        )
        blocks = blocks.join(
            _min_plus_prefix_scan(
                block_products, initial_vector, block_size, -(-max_parts // block_size)
            ),
            PART_KEYS,
        )
    exclusive_prefixes = F.posexplode(
        F.slice("products", 1, F.size("products") - 1)
    ).alias("at", "product")
    sum_exprs = (
        ", ".join(
            f"vector[{src}] + product[{src * n_states + dst}]"
            for src in range(n_states)
        )
        for dst in range(n_states)
    )
    vector = F.array(*(F.expr(f"least({terms})") for terms in sum_exprs)).alias(
        "vector"
    )
    return blocks.select("key", "first", "vector", exclusive_prefixes).select(
        "key", F.expr("first + at AS part"), vector
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    """Find and apply the minimum-cost edits for each part, given its boundary values."""

    def build_turn(source_index: Column, role: Column) -> Column:
        row = F.get("rows", source_index)
        return F.struct(
            F.coalesce(role, row["role"]).alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
        )

    def sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
        def evaluate_pair(row: Column, i: Column) -> Column:
            previous = F.when(i == 0, F.col("previous")).otherwise(
                F.get("rows", i - 1).dropFields("text")
            )
            return F.coalesce(metric(previous, row).cast("long"), F.lit(0))

        return F.aggregate(
            F.transform("rows", evaluate_pair), F.lit(0).cast("long"), F.try_add
        )

    def count_missing_turns(previous: Column, row: Column) -> Column:
        return F.greatest(F.try_subtract(row["turn"], previous["turn"]) - 1, F.lit(0))

    def is_illegal_role_pair(previous: Column, row: Column) -> Column:
        return ~F.concat(
            *(F.left(turn["role"], F.lit(1)) for turn in (previous, row))
        ).isin(*VALID_ROLE_PAIRS)

    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    edits_schema = "cost long, audit string, sources array<int>, roles array<string>"
    with_edits = parts.withColumn(
        "edits",
        F.arrow_udf(_compute_edits, edits_schema)("codes", "last_costs", "first_state"),
    )
    return with_edits.select(
        "key.conv_id",
        "part",
        (F.col("is_last") & (F.col("part") == 0)).alias("is_whole"),
        F.zip_with("edits.sources", "edits.roles", build_turn).alias("turns"),
        sum_over_adjacent_rows(count_missing_turns).alias("gaps"),
        *map(count_faults, ("blank", "duplicate", "truncated")),
        sum_over_adjacent_rows(is_illegal_role_pair).alias("illegal"),
        "edits.cost",
        "edits.audit",
    )


def _compute_edits(
    code_lists: pa.Array, last_costs: pa.Array, first_states: pa.Array
) -> pa.Array:
    """Return each part's cost and audit string, plus the nullable source row and new role of each repaired turn."""
    codes, offsets = _flatten_codes(code_lists)
    suffix_costs = search.backward_costs(codes, offsets, to_axes(last_costs).T).after
    path = search.min_cost_path(codes, offsets, suffix_costs, first_states.to_numpy())
    audits = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.array(search.EDITS).take(path.edits)), ""
    )

    n_turns = np.array([len(edit.rstrip("D")) for edit in search.EDITS])[path.edits]
    row_idx = np.repeat(np.arange(len(codes)), n_turns)
    step_idx = concat_ranges(0, n_turns)
    edit_ops = np.array([[*edit.ljust(3)] for edit in search.EDITS])[
        path.edits[row_idx], step_idx
    ]
    is_assistant = (path.states[row_idx] == search.AFTER_USER) ^ (step_idx % 2 == 1)
    sources = pa.array(
        concat_ranges(0, np.diff(offsets))[row_idx], pa.int32(), mask=edit_ops == "I"
    )
    roles = pa.array(["user", "assistant"]).take(
        pa.array(is_assistant.astype(np.int8), mask=edit_ops == "K")
    )
    list_arrays = (
        pa.ListArray.from_arrays(sizes_to_offsets(n_turns)[offsets], values)
        for values in (sources, roles)
    )
    cost = segment_sums(path.costs.astype(np.int64), offsets)
    return pa.StructArray.from_arrays(
        [cost, audits, *list_arrays], ["cost", "audit", "sources", "roles"]
    )
