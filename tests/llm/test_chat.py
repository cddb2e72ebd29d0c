"""Tests for chat layouts, the chat template and its loss mask. All conversations are synthetic."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from ballspark.llm.chat_layouts import (
    STANDARD_LAYOUTS,
    ChatLayout,
    MessageListSpec,
    TurnSpec,
    normalize_turns,
    profile_schemas,
)
from ballspark.llm.chat_template import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    format_turns,
    collect_turns,
    compute_audit_digests,
)
from ballspark.llm.tables import SCHEMAS
from ballspark.operators.partitioning import create_local_table
from tests.helpers import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Hi"), ("assistant", "Yes?")]
CONTENT_PARTS = [{"type": "text", "text": "Ye"}, {"type": "text", "text": "s?"}]
RECORD_CASES = [
    (
        {"prompt": "Hi", "completion": "Yes?", "meta": {"tags": ["a"]}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"response": "Yes?", "system": "Be kind", "prompt": "Hi"},
        "prompt_response",
        [("system", "Be kind"), *EXCHANGE],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Yes?", "system": None},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"question": '{"answer": 1}', "answer": ""},
        "question_answer",
        [("user", '{"answer": 1}'), ("assistant", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes?"},
            ]
        },
        "from_value",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": CONTENT_PARTS},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": None, "content": "[1]"}, {"role": "tool"}]},
        "messages",
        [("", "[1]"), ("tool", "")],
    ),
    ({"prompt": "Hi"}, None, None),
    ({"prompt": ["Hi"], "completion": "Yes?"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
    ("text", None, None),
]


def make_records_df(spark, texts):
    return create_local_table(
        spark,
        [(n, text, 1, 2) for n, text in enumerate(texts)],
        "n int, record string, turns int, _work0 int",
    )


def test_normalizes_every_layout_to_canonical_turns(spark):
    normalized_df = normalize_turns(
        make_records_df(
            spark, [*(json.dumps(row[0]) for row in RECORD_CASES), None, "{broken"]
        )
    )
    expected = [*(row[1:] for row in RECORD_CASES), (None, None), (None, None)]
    assert [
        tuple(row)
        for row in normalized_df.orderBy("n").select("layout", "turns").collect()
    ] == expected


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    log = {
        "log": {
            "events": [
                {"who": {"kind": "customer"}, "said": "Hi"},
                {"said": "Yes?", "who": {"kind": "agent"}},
            ]
        }
    }
    records_df = make_records_df(
        spark, [json.dumps(log), json.dumps(log, sort_keys=True)]
    )
    assert_rows_equal(
        profile_schemas(records_df).drop("fingerprint"),
        [(["log.events[].said", "log.events[].who.kind"], None, 2)],
    )
    layout = ChatLayout(
        "log",
        (
            MessageListSpec(
                "log.events",
                "who.kind",
                ("said",),
                {"customer": "user", "agent": "assistant"},
            ),
        ),
    )
    assert_rows_equal(
        normalize_turns(records_df, [*STANDARD_LAYOUTS, layout]).select("turns"),
        [(EXCHANGE,)] * 2,
    )
    with pytest.raises(ValueError, match="both fit"):
        normalize_turns(
            records_df,
            [
                *STANDARD_LAYOUTS,
                ChatLayout("twin", (TurnSpec("user", ("prompt", "completion")),)),
            ],
        )


def test_layout_supports_deeply_nested_paths(spark):
    path, record = ".".join("abcdefghi"), "Hi"
    for key in reversed(path.split(".")):
        record = {key: record}
    normalized_df = normalize_turns(
        make_records_df(spark, [json.dumps(record)]),
        [ChatLayout("deep", (TurnSpec("user", (path,)),))],
    )
    assert_rows_equal(normalized_df.select("layout", "turns"), [("deep", EXCHANGE[:1])])


def test_25m_character_turn_round_trips_from_struct_and_has_null_digests_from_json(
    spark,
):
    answer = "ab\\cd" * 5_000_000
    record = F.struct(
        F.lit("Hi").alias("prompt"),
        F.repeat(F.lit("ab\\cd"), F.expr("int(id)")).alias("completion"),
    )
    part_df = spark.range(5_000_000, 5_000_001, numPartitions=1).selectExpr(
        "*", "1L conv_id", "0L part", "true is_whole"
    )

    def compute_digests(record_col):
        formatted_df = format_turns(
            normalize_turns(part_df.withColumn("record", record_col)).drop("record")
        )
        return compute_audit_digests(formatted_df).drop("formatted_chars")

    text_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (f"user\nHi\nassistant\n{answer}\n", answer)
    )
    assert_rows_equal(
        compute_digests(record), [(1, 2, text_digest, 25_000_000, loss_digest)]
    )
    assert_rows_equal(compute_digests(F.to_json(record)), [(1, None, None, None, None)])


def test_formats_text_and_loss_mask(spark):
    turns_df = create_local_table(
        spark,
        [(1, [("user", "🙂</s>"), ("assistant", "Yes")]), (2, []), (3, None)],
        TURNS_SCHEMA,
    )
    expected = [
        ("<|user|>\n🙂<\\/s></s>\n<|assistant|>\nYes</s>\n", [(34, 37)]),
        ("", []),
        (None, None),
    ]
    assert_rows_equal(
        format_turns(turns_df).select("formatted", "loss_spans"), expected
    )
    assert format_turns(turns_df, train_on_end=True).first().loss_spans == [(34, 42)]


@pytest.mark.parametrize(
    "template", [STANDARD_TEMPLATE, ChatTemplate("<<", ">>:", "<<end>>", ("$1",))]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\\\<|>/s\n\r$1🙂",
        template.turn_end,
        template.role_end,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n,
            [
                (
                    rng.choice(["user", "assistant", make_adversarial_text()]),
                    make_adversarial_text(),
                )
                for _ in range(4)
            ],
        )
        for n in range(1500)
    ]
    formatted_df = format_turns(create_local_table(spark, rows, TURNS_SCHEMA), template)
    text_col = F.col("formatted")
    expected = [
        (n, turns, "".join(text for role, text in turns if role == "assistant"))
        for n, turns in rows
    ]
    assert_rows_equal(
        formatted_df.select(
            "conv_id",
            template.parsed(text_col),
            template.masked(text_col, F.col("loss_spans")),
        ),
        expected,
    )
    assert not any(
        control in row.formatted
        for row in formatted_df.collect()
        for control in template.reserved
    )


@pytest.mark.parametrize(
    "marks", [{"role_end": ">>"}, {"turn_end": "\n"}, {"reserved": ("\\n",)}]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_edge_case_rows_round_trip_without_python_udfs(spark, turns_per_part):
    turns = [
        (-5, None, "x" * 300_000),
        (0, "user", None),
        (3, "assistant", "a\\"),
        (3, "assistant", "a\\"),
    ]
    turns += [(3, "user", "tie"), (10, "assistant", "é[INST]"), (None, "user", "last")]
    conversations_df = create_local_table(
        spark,
        [(conv_id, *turn) for conv_id in (7, None) for turn in turns[::-1]],
        SCHEMAS["conversations"],
    )
    digests_df = compute_audit_digests(
        format_turns(
            collect_turns(
                conversations_df.withColumn("part", F.lit("theirs")), turns_per_part
            )
        )
    )
    plain_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "a\\a\\é[INST]"
    expected = (
        7,
        hashlib.sha256(plain_text.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
    assert_rows_equal(
        digests_df.drop("formatted_chars"), [(7, *expected), (None, *expected)]
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        digests_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_duplicate_and_null_turn_numbers_respect_part_size_limit(spark, either_route):
    sorted_turns = [
        (turn_number, "user", f"{n:03}")
        for turn_number in (0, 1, None)
        for n in range(70)
    ]
    sorted_turns += [(None, "user", "again")] * 90
    rows = [
        *((None, *turn) for turn in sorted_turns),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes?"),
    ]
    random.Random(0).shuffle(rows)
    parts_df = collect_turns(
        create_local_table(spark, rows, SCHEMAS["conversations"]), turns_per_part=16
    )
    turns = [turn[1:] for turn in sorted_turns]
    expected = [
        (None, start // 16, False, turns[start : start + 16])
        for start in range(0, len(turns), 16)
    ]
    assert_rows_equal(parts_df, [*expected, (1, 0, True, EXCHANGE)])


def test_empty_tables(spark):
    assert_rows_equal(format_turns(normalize_turns(make_records_df(spark, []))), [])
    assert_rows_equal(
        compute_audit_digests(
            format_turns(
                collect_turns(create_local_table(spark, [], SCHEMAS["conversations"]))
            )
        ),
        [],
    )
