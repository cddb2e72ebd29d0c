"""Normalize chat records of different layouts into canonical turns, using only built-in DataFrame functions.

A record is an object, given as a JSON string, a variant or a struct. Its field paths, such as
``messages[].role``, are sorted and hashed into a schema fingerprint, which selects the ``ChatLayout`` that
describes where its turns are stored. Supporting a new data source only requires declaring a new layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from ballspark.functions.columns import evaluate_once
from ballspark.llm.documents import unique_column_name


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role. Its text is the non-empty values at ``paths``, joined by blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*(_text_at(record, path) for path in self.paths))
        )
        turn = _turn_struct(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.when(F.size(texts) > 0, F.array(turn))


@dataclass(frozen=True)
class MessageListSpec:
    """An array of messages with one turn per element. The text is read from the first path in ``texts`` present."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            mapped_roles = (
                F.when(role == source_role, canonical_role)
                for source_role, canonical_role in self.role_names.items()
            )
            # An array of content parts could also be read as a JSON string, so try the more nested paths first.
            texts = (
                _text_at(message, path)
                for path in sorted(self.texts, key=lambda path: -path.count("[]"))
            )
            return _turn_struct(F.coalesce(*mapped_roles, role), F.coalesce(*texts))

        return F.transform(_list_at(record, self.path), to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """Describes where a record format stores its turns. All paths are required except those in ``optional``."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]
    optional: tuple[str, ...] = ()

    def schemas(self) -> Iterator[tuple[str, ...]]:
        """Yield every set of paths that a record of this layout can have, as a sorted tuple."""
        required = {path for part in self.parts for path in part.paths} - set(
            self.optional
        )
        for size in range(len(self.optional) + 1):
            yield from (
                tuple(sorted(required.union(optional_paths)))
                for optional_paths in combinations(self.optional, size)
            )


SYSTEM_TURN = TurnSpec("system", ("system",))

STANDARD_LAYOUTS = (
    ChatLayout(
        "messages",
        (
            SYSTEM_TURN,
            MessageListSpec("messages", "role", ("content", "content[].text")),
        ),
        optional=(
            "system",
            "prompt",
            "messages[].content",
            "messages[].content[].text",
        ),
    ),
    ChatLayout(
        "from_value",
        (
            SYSTEM_TURN,
            MessageListSpec(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
        optional=("system",),
    ),
    ChatLayout(
        "instruction",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    ChatLayout(
        "prompt_completion",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "prompt_response",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("response",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "question_answer",
        (TurnSpec("user", ("context", "question")), TurnSpec("assistant", ("answer",))),
        ("context",),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Parse the ``record`` column and add ``layout`` and ``turns``, an array of ``(role, text)`` structs.

    Paths that no layout declares, such as metadata, are excluded from the fingerprint. Records that are null, are
    invalid JSON or match no layout are kept, with both columns null. A null role or text in a message array becomes
    an empty string. Duplicate rows are preserved, empty input produces no rows, and the new columns overwrite
    existing columns with the same names.

    Spark's JSON parser rejects text longer than 20 million characters, so such a record is treated as invalid JSON.
    Pass it as a struct or a variant instead, which can be up to 128 MiB; beyond that Spark raises an error.
    """
    layout_by_schema = {}
    for layout in layouts:
        for schema in layout.schemas():
            if layout_by_schema.setdefault(schema, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {layout_by_schema[schema]} and {layout.name} both fit the paths {schema}"
                )
    layout_by_fingerprint = F.create_map(
        *chain(
            *(
                (_fingerprint(F.lit(list(paths))), F.lit(name))
                for paths, name in layout_by_schema.items()
            )
        )
    )
    known_paths = F.lit(
        sorted({path for schema in layout_by_schema for path in schema})
    )

    variant_col_name = unique_column_name(records)
    record = F.col(variant_col_name)
    parsed_df = records.withColumn(variant_col_name, _as_variant(records))
    fingerprint = _fingerprint(
        F.array_intersect(
            field_paths(record, _required_path_depth(layouts)), known_paths
        )
    )
    with_layout_df = parsed_df.withColumn(
        "layout", evaluate_once(F.try_element_at(layout_by_fingerprint, fingerprint))
    )
    turns_exprs = (
        F.when(
            F.col("layout") == candidate.name,
            F.flatten(
                F.array_compact(F.array(*(p.turns(record) for p in candidate.parts)))
            ),
        )
        for candidate in layouts
    )
    return with_layout_df.withColumn("turns", F.coalesce(*turns_exprs)).drop(
        variant_col_name
    )


def profile_schemas(
    records: DataFrame, layouts: Sequence[ChatLayout] = STANDARD_LAYOUTS, depth: int = 8
) -> DataFrame:
    """Return ``fingerprint``, ``layout`` and ``n_records`` per set of ``paths``, to find schemas that need a layout.

    Paths are expanded to ``depth`` levels, or deeper if the layouts require it.
    """
    paths = field_paths(
        _as_variant(records), max(depth, _required_path_depth(layouts))
    ).alias("paths")
    normalized_df = normalize_turns(records.select("record"), layouts)
    counts_df = normalized_df.groupBy(paths, "layout").agg(
        F.count("*").alias("n_records")
    )
    return counts_df.select(_fingerprint(F.col("paths")).alias("fingerprint"), "*")


def _as_variant(records: DataFrame) -> Column:
    data_type = records.schema["record"].dataType
    if isinstance(data_type, StringType):
        return F.try_parse_json("record")
    return (
        F.col("record")
        if isinstance(data_type, VariantType)
        else F.to_variant_object("record")
    )


def _required_path_depth(layouts: Sequence[ChatLayout]) -> int:
    """Return the depth of the longest declared path plus one, which is needed to tell whether it ends in a scalar."""
    paths = (path for layout in layouts for part in layout.parts for path in part.paths)
    return 2 + max(path.count(".") + path.count("[]") for path in paths)


def field_paths(record: Column, max_depth: int) -> Column:
    """Return the sorted, distinct paths to a variant's scalars, up to ``max_depth`` levels. ``[]`` denotes an array."""

    def collect_paths(value: Column, path: Column, depth: int) -> Column:
        if depth == max_depth:
            return F.array(path)
        fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        separator = F.lit("." if depth else "")
        children = F.coalesce(
            F.transform(
                fields,
                lambda entry: _child_struct(
                    F.concat(path, separator, entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                _list_at(value, ""),
                lambda element: _child_struct(F.concat(path, F.lit("[]")), element),
            ),
        )
        child_paths = F.transform(
            children,
            lambda child: collect_paths(child["value"], child["path"], depth + 1),
        )
        return F.coalesce(F.flatten(child_paths), F.array(path))

    return F.sort_array(
        F.array_distinct(F.array_remove(collect_paths(record, F.lit(""), 0), ""))
    )


def _child_struct(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _list_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}".rstrip("."), "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string. For a path through an array, concatenate the text of its elements."""
    array_path, array_marker, element_path = path.partition("[]")
    if array_marker:
        return F.array_join(
            F.transform(
                _list_at(value, array_path),
                lambda element: _text_at(element, element_path.lstrip(".")),
            ),
            "",
        )
    return F.try_variant_get(value, f"$.{path}".rstrip("."), "string")
