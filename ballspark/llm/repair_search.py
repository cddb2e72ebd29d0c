"""Find the minimum-cost edits that make conversation roles match ``(s?(ua)+)?``, using rank-convergence Viterbi.

This follows Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence"
(2014). The search runs backwards: a row's *cost vector* holds the minimum remaining cost for each state of the
role automaton. Each sequence is split into chunks, and all chunks are processed in parallel from a speculative
vector. A fix-up pass recomputes a chunk from its successor's actual output vector, and stops at the first row
where the new and old vectors differ only by a constant, since no decision can change beyond that point. The
constants are summed at the end to recover the true costs.

Vectors are normalized by subtracting their minimum, so vectors that differ by a constant compare equal.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

from ballspark.llm.texts import sizes_to_offsets, concat_ranges, segment_sums

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# The next state for each allowed role initial. Insert and Rerole write the last role listed for a state.
TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
COMPLETE = (START, AFTER_ASSISTANT)

# The costs of Keep, Rerole, Delete and Insert, and the penalty for retaining a truncated row.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# A row's code is the 1-based index of its role initial in ROLE_INITIALS (0 for other roles), plus its flags.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE, END = 4, 8, 9

# All edits at a row or at the end of a sequence, in ASCII order. A third insertion would only complete a cycle.
# Row edits are prefix-free, so picking the smallest at each row gives the lexicographically smallest audit string.
EDITS = sorted(
    inserts + row_op
    for inserts, row_op in product(["", "I", "II"], ["", "D", "K", "R"])
)


def _evaluate_edit(code: int, state: int, edit: str) -> tuple[float, int]:
    """Return the cost of applying an edit to a row in ``state`` (infinity if not allowed) and the next state."""
    initial = f"?{ROLE_INITIALS}"[code % TRUNCATED]
    row_op = edit.lstrip("I")
    for op in edit.rstrip("D"):
        state = TRANSITIONS[state].get(
            initial if op == "K" else [*TRANSITIONS[state]][-1]
        )
    allowed = (
        not row_op and state in COMPLETE
        if code == END
        else row_op == "D" or (row_op and code != UNUSABLE)
    )
    if state is None or not allowed:
        return np.inf, START
    return (
        sum(map(EDIT_COSTS.get, edit))
        + TRUNCATION_COST * (TRUNCATED <= code < UNUSABLE and row_op != "D"),
        state,
    )


_EDIT_OUTCOMES = np.array(
    [
        [[_evaluate_edit(c, state, edit) for edit in EDITS] for state in STATES]
        for c in range(END + 1)
    ]
)
# Both are indexed by code, state and edit.
COSTS = _EDIT_OUTCOMES[..., 0]
NEXT_STATES = _EDIT_OUTCOMES[..., 1].astype(np.int64)
# The minimum transition cost at a row, indexed by code, source state and target state.
STEP_COSTS = np.stack(
    [np.where(NEXT_STATES == state, COSTS, np.inf).min(axis=2) for state in STATES],
    axis=2,
)
# The state after END is irrelevant, so treat all states as reachable. This ensures every vector has a finite entry.
STEP_COSTS[END] = COSTS[END].min(axis=1, keepdims=True)


class CostVectors(NamedTuple):
    """The normalized cost vector ``after`` each row and the true cost vector ``before`` each sequence."""

    after: np.ndarray
    before: np.ndarray
    passes: int


class Path(NamedTuple):
    """For each row: the incoming state, the index of its edit in ``EDITS`` and the cost of that edit."""

    states: np.ndarray
    edits: np.ndarray
    costs: np.ndarray


def backward_costs(
    codes: np.ndarray, offsets: np.ndarray, terminal_costs: np.ndarray
) -> CostVectors:
    """Compute the cost vectors of non-empty code sequences, given the ``terminal_costs`` after each one's last row.

    A sequence of n rows is split into chunks of about sqrt(n) rows, so each pass takes about sqrt(n) steps.
    """
    lengths = np.diff(offsets)
    chunk_sizes = np.ceil(np.sqrt(lengths)).astype(np.int64)
    chunk_counts = -(-lengths // chunk_sizes)
    seq_idx = np.repeat(np.arange(len(lengths)), chunk_counts)
    starts = offsets[seq_idx] + concat_ranges(0, chunk_counts) * chunk_sizes[seq_idx]
    ends = np.minimum(starts + chunk_sizes[seq_idx], offsets[seq_idx + 1])
    is_first = starts == offsets[seq_idx]

    input_costs = np.zeros((len(seq_idx), len(STATES)))
    input_costs[sizes_to_offsets(chunk_counts)[1:] - 1] = (
        terminal_costs - terminal_costs.min(axis=1, keepdims=True)
    )
    output_costs = np.empty_like(input_costs)
    costs_after = np.full((len(codes), len(STATES)), np.nan)
    constants = np.zeros(len(codes))
    chunks = np.arange(len(seq_idx))
    passes = 0
    while len(chunks):
        vectors = input_costs[chunks]
        rows = ends[chunks] - 1
        changed = []
        while len(chunks):
            differs = (vectors != costs_after[rows]).any(axis=1)
            chunks = chunks[differs]
            rows = rows[differs]
            vectors = vectors[differs]
            costs_after[rows] = vectors
            vectors = (STEP_COSTS[codes[rows]] + vectors[:, None, :]).min(axis=2)
            constants[rows] = vectors.min(axis=1)
            vectors -= constants[rows, None]
            finished = rows == starts[chunks]
            output_costs[chunks[finished]] = vectors[finished]
            changed.append(chunks[finished])
            chunks = chunks[~finished]
            rows = rows[~finished] - 1
            vectors = vectors[~finished]
        changed = np.concatenate(changed)
        chunks = changed[~is_first[changed]] - 1
        passes = passes + 1
        input_costs[chunks] = output_costs[chunks + 1]
    constant_sums = segment_sums(constants, offsets, np.float64) + terminal_costs.min(
        axis=1
    )
    return CostVectors(
        costs_after, output_costs[is_first] + constant_sums[:, None], passes
    )


def transfer_costs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each sequence's matrix of minimum costs from every entry state to every exit state."""
    terminal_costs = (
        np.tile(np.where(np.equal(STATES, state), 0.0, np.inf), (len(offsets) - 1, 1))
        for state in STATES
    )
    return np.stack(
        [backward_costs(codes, offsets, costs).before for costs in terminal_costs],
        axis=2,
    )


def min_cost_path(
    codes: np.ndarray,
    offsets: np.ndarray,
    costs_after: np.ndarray,
    initial_states: np.ndarray,
) -> Path:
    """Trace each sequence's minimum-cost path from its initial state, breaking ties by order in ``EDITS``."""
    rows = np.arange(len(codes))
    totals = (
        COSTS[codes, state] + costs_after[rows[:, None], NEXT_STATES[codes, state]]
        for state in STATES
    )
    best_edits = np.column_stack([total.argmin(axis=1) for total in totals])
    # Prefix scan: each row maps the state one stride earlier to its own. The stride doubles to span the sequence.
    state_maps = np.roll(NEXT_STATES[codes[:, None], STATES, best_edits], 1, axis=0)
    state_maps[offsets[:-1]] = initial_states[:, None]
    for stride in (
        1 << power for power in range(int(np.diff(offsets).max() - 1).bit_length())
    ):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
    states = state_maps[:, START]
    edits = best_edits[rows, states]
    return Path(states, edits, COSTS[codes, states, edits])


def exit_states(
    codes: np.ndarray, offsets: np.ndarray, costs_after: np.ndarray
) -> np.ndarray:
    """Return the exit state of ``min_cost_path`` for each sequence and initial state."""
    rows = offsets[1:] - 1
    paths = (
        min_cost_path(codes, offsets, costs_after, np.full(len(rows), state))
        for state in STATES
    )
    return np.column_stack(
        [
            NEXT_STATES[codes[rows], path.states[rows], path.edits[rows]]
            for path in paths
        ]
    )
