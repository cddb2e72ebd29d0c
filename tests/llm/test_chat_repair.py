"""Tests for conversation repair against a brute-force search over all edits. All conversations are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballspark.llm import repair_search as search
from ballspark.llm.chat_repair import repair_conversations, build_repair_reports
from ballspark.llm.chat_template import format_turns
from ballspark.llm.tables import SCHEMAS
from ballspark.llm.texts import sizes_to_offsets
from ballspark.operators.partitioning import create_local_table
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import find_min_cost_repair, build_repair_report
from tests.llm.corpora import hypothesis_settings

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Same.",
    "Same.",
    "cut",
    "Done!\n ",
    "\xa0",
    "Really?\x85",
    "日本語。",
]
CONFLICTING_COLUMNS = [
    "key",
    "part",
    "rows",
    "codes",
    "cost",
    "position",
    "_rows",
    "turns",
]


def make_conversations_df(spark, rows):
    rows = random.Random(0).sample(rows, len(rows))
    return create_local_table(spark, rows, SCHEMAS["conversations"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )


def make_random_conversation(conv_id, length):
    rng = random.Random(conv_id or 0)
    turns = (rng.choice([i, i, i, 2 * i, i // 3, None]) for i in range(length))
    texts = (
        rng.choice(
            [f"Line {i}.", f"Line {i}.", f"line {i}", rng.choice(EDGE_CASE_TEXTS)]
        )
        for i in range(length)
    )
    rows = [
        (conv_id, turn, rng.choice(ROLES), text) for turn, text in zip(turns, texts)
    ]
    return rows + rows[: length // 5]


def expected_reports(rows):
    rows_by_conv_id = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv_id[conv_id].append(row)
    return [
        (conv_id, *build_repair_report(conv_rows))
        for conv_id, conv_rows in rows_by_conv_id.items()
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from("suax"), st.sampled_from(["", "a.", "b.", "c.", "d"])
        ),
        max_size=4,
    )
)
def test_pruned_search_matches_exhaustive_search(turns):
    assert find_min_cost_repair(turns) == find_min_cost_repair(turns, exhaustive=True)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, search.UNUSABLE), max_size=60), min_size=1, max_size=4
    )
)
def test_chunked_backward_costs_match_sequential_pass(sequences):
    sequences = [[*codes, search.END] for codes in sequences]
    offsets = sizes_to_offsets([len(codes) for codes in sequences])
    costs = search.backward_costs(
        np.concatenate(sequences), offsets, np.zeros((len(sequences), 4))
    )
    for codes, start, start_costs in zip(sequences, offsets, costs.before):
        expected_costs = np.zeros(4)
        for i in reversed(range(len(codes))):
            assert (
                costs.after[start + i] == expected_costs - expected_costs.min()
            ).all()
            expected_costs = (search.STEP_COSTS[codes[i]] + expected_costs).min(axis=1)
        assert (start_costs == expected_costs).all()


def test_100_chunks_converge_in_one_fix_up_pass():
    codes = np.append(
        np.random.default_rng(0).integers(0, search.END, 9999), search.END
    )
    assert (
        search.backward_costs(codes, np.array([0, 10_000]), np.zeros((1, 4))).passes
        == 2
    )


def test_repairs_worked_example(spark):
    """The edit scripts KKDIKDR and KKDRDKI also cost 11, but lose the tie-break on ASCII order."""
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "Hi"),
        ("user", "Hello!"),
        ("assistant", " "),
    ]
    rows = [
        (7, turn, *message)
        for turn, message in zip([0, 1, 1, 2, 5, 6], [*messages, ("user", "Bye.")])
    ]
    parts_df = repair_conversations(make_conversations_df(spark, rows))
    expected_turns = [
        ("system", "Be brief."),
        ("user", "Hello!"),
        ("assistant", "Bye."),
    ]
    assert_rows_equal(
        parts_df, [(7, 0, True, expected_turns, 2, 1, 1, 1, 2, 11, "KDDKDR")]
    )
    assert (
        format_turns(parts_df)
        .first()
        .formatted.endswith("<|user|>\nHello!</s>\n<|assistant|>\nBye.</s>\n")
    )


@pytest.mark.parametrize("rows_per_part", [256, 4])
def test_edge_case_rows_match_brute_force_for_any_part_size(spark, rows_per_part):
    rows = [
        row
        for conv_id in range(-5, 250)
        for row in make_random_conversation(conv_id, 1 + conv_id % 13)
    ]
    rows += make_random_conversation(None, 30) + [
        (900, 0, "user", "long " * 400_000),
        (901, 0, "user", ""),
        (902, None, None, None),
    ]
    parts_df = repair_conversations(make_conversations_df(spark, rows), rows_per_part)
    assert_rows_equal(build_repair_reports(parts_df), expected_reports(rows))


def test_long_conversations_with_non_converging_costs(spark):
    """A user-only conversation's first edit depends on its length parity, and repeated turns propagate any cost vector."""
    rows = [
        (length, i, "user", f"Line {i}.")
        for length in (150, 151)
        for i in range(length)
    ]
    rows += [
        (1, 0, "system", "Rules."),
        *[(1, 1, "user", "Again?")] * 140,
        (1, 2, "assistant", "Yes."),
    ]
    parts_df = repair_conversations(
        make_conversations_df(spark, rows), rows_per_part=5
    ).checkpoint()
    assert_rows_equal(build_repair_reports(parts_df), expected_reports(rows))
    assert parts_df.agg(F.max(F.length(F.translate("audit", "I", "")))).first()[0] == 5


def test_empty_table(spark):
    assert_rows_equal(
        build_repair_reports(repair_conversations(make_conversations_df(spark, []))), []
    )
