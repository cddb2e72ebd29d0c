"""Format canonical turns as training text with a loss mask, and parse them back, using only DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.functions.columns import evaluate_once
from ballspark.llm.documents import unique_column_name
from ballspark.llm.storage import materialize
from ballspark.operators.partitioning import lookup_join
from ballspark.operators.ranking import with_row_number


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``role_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped so they cannot inject a delimiter or ``reserved`` string: a backslash is inserted
    after the first character of each occurrence, and existing backslashes are doubled.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters besides white space, and no backslash"
            )
        if any(
            delimiter.endswith(delimiter[:size])
            for delimiter in (self.role_end, self.turn_end)
            for size in range(1, len(delimiter))
        ):
            raise ValueError(
                "a closing mark must not end the way it begins, or a text could run into it"
            )

    @property
    def controls(self) -> list[str]:
        return [
            control.strip()
            for control in (
                self.role_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escaped``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""
        pattern = F.lit(
            "(?s)"
            + "(.*?)".join(
                map(re.escape, (self.role_start, self.role_end, self.turn_end))
            )
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            ),
        )

    def masked(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
        texts = F.transform(
            spans,
            lambda span: F.substring(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescaped(F.array_join(texts, ""))


STANDARD_TEMPLATE = ChatTemplate()


def collect_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Collect ``(conv_id, turn, role, text)`` rows into one ``turns`` array per conversation and ``part``.

    Each part has at most ``turns_per_part`` turns, so no task has to hold an oversized conversation in memory.
    Concatenating the formatted parts in order gives the full formatted conversation. ``is_whole`` is true for
    single-part conversations. Null turn numbers sort last, and ties are ordered by role and text. Duplicate rows
    are kept as repeated turns, a null role or text is treated as empty, and null is a valid id.
    """
    require_integer("turns_per_part", turns_per_part, 1)
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turn = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    # Wrap ids in a struct to make joins null-safe.
    numbered = df.select(
        F.struct("conv_id").alias("key"),
        turn_number.alias("number"),
        turn.alias("turn"),
    )
    part = F.expr(f"number div {turns_per_part}")
    numbered = _split_oversized_parts(numbered, part, turns_per_part).withColumn(
        "part", part
    )
    multipart_keys = (
        numbered.groupBy("key")
        .agg((F.min("part") < F.max("part")).alias("split"))
        .filter("split")
    )
    turns = F.sort_array(F.collect_list(F.struct("number", "turn")))["turn"].alias(
        "turns"
    )
    parts = lookup_join(
        numbered.groupBy("key", "part").agg(turns), multipart_keys, ["key"], "left"
    )
    return parts.select(
        "key.conv_id", "part", F.col("split").isNull().alias("is_whole"), "turns"
    )


def _split_oversized_parts(
    numbered: DataFrame, part: Column, turns_per_part: int
) -> DataFrame:
    """Renumber conversations, preserving order, where duplicate or null turn numbers make a part too large."""
    part_sizes = numbered.groupBy("key", part).count()
    oversized_keys = materialize(
        part_sizes.filter(F.col("count") > turns_per_part).select("key").distinct()
    )
    if oversized_keys.isEmpty():
        return numbered
    oversized_df, remaining_df = (
        lookup_join(numbered, oversized_keys, ["key"], how) for how in ("semi", "anti")
    )
    renumbered = with_row_number(oversized_df, ["key"])
    return remaining_df.unionByName(
        renumbered.select("key", (F.col("position") - 1).alias("number"), "turn")
    )


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    trained_roles: tuple[str, ...] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Render each row's ``turns`` into a ``formatted`` text column and a ``loss_spans`` loss mask.

    The mask has one zero-based, end-exclusive ``(start, end)`` span, in code points, for the text of each turn whose
    role is in ``trained_roles``. ``train_on_end`` extends the span to include the end-of-turn delimiter. Both
    columns are null when ``turns`` is null, and a null role or text is treated as empty. Texts are never truncated,
    empty input returns no rows, and existing columns with the same names are overwritten.
    """

    def escape_turn(turn: Column) -> Column:
        role, text = (
            template.escaped(F.coalesce(turn[name], F.lit("")))
            for name in ("role", "text")
        )
        header = F.concat(F.lit(template.role_start), role, F.lit(template.role_end))
        return F.struct(
            header.alias("head"),
            text.alias("text"),
            turn["role"].isin(*trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        next_offset = end + len(template.turn_end)
        span = F.struct(
            start.alias("start"), (next_offset if train_on_end else end).alias("end")
        )
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(next_offset.alias("at"), spans.alias("spans"))

    temp_col = unique_column_name(conversations)
    escaped = conversations.withColumn(
        temp_col, evaluate_once(F.transform("turns", escape_turn))
    )
    rendered_turns = F.transform(
        temp_col,
        lambda turn: F.concat(turn["head"], turn["text"], F.lit(template.turn_end)),
    )
    initial_acc = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    columns = {
        "formatted": F.array_join(rendered_turns, ""),
        "loss_spans": F.aggregate(temp_col, initial_acc, accumulate_spans)["spans"],
    }
    return escaped.withColumns(columns).drop(temp_col)


def compute_audit_digests(
    formatted: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Compute audit counts and SHA-256 digests per ``conv_id`` using only the formatted parts.

    Single-part conversations are hashed before the shuffle. A digest needs the full text, so, unlike in formatting,
    multi-part conversations must be collected into one row. All metrics are null if any part was not formatted.
    """

    def compute_metrics(parts: Column) -> Column:
        plain_turns = F.flatten(parts["plain"])
        loss_text = F.array_join(parts["loss"], "")
        return F.struct(
            F.size(plain_turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(plain_turns, ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
        )

    turns = template.parsed(F.col("formatted"))
    is_whole = F.col("is_whole")
    plain_turns = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = template.masked(F.col("formatted"), F.col("loss_spans"))
    parsed_df = formatted.withColumn(
        "read",
        evaluate_once(
            F.struct("part", plain_turns.alias("plain"), loss_text.alias("loss"))
        ),
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.collect_list(F.when(is_whole, compute_metrics(F.array("read")))).alias(
            "done"
        ),
        F.sort_array(F.collect_list(F.when(~is_whole, F.col("read")))).alias("parts"),
        F.when(
            F.count("formatted") == F.count("*"), F.sum(F.length("formatted"))
        ).alias("formatted_chars"),
    )
    metrics = F.when(
        F.col("formatted_chars").isNotNull(),
        F.coalesce(F.get("done", 0), compute_metrics(F.col("parts"))),
    )
    return conversations.select(
        "conv_id", F.inline(F.array(metrics)), "formatted_chars"
    )
