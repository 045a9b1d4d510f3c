"""Normalize chat records with different JSON layouts into a list of (role, text) turns.

A record's fingerprint is the hash of its nested field paths and selects a declared layout. To
support a new layout, declare it; no conversion code is needed. Only column expressions are used.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.llm.documents import (
    INPUT_PREFIX,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
    with_columns_no_inline,
)
from holderscope.operators.joins import aggregate_by_keys

# Matches every element of an array in a field path, as in "messages[].role".
ARRAY_WILDCARD = "[]"


@dataclass(frozen=True)
class FieldTurnSpec:
    """A single turn with a fixed role, whose text is the given fields joined by blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Return a one-turn array, or an empty array if all fields are missing or null."""
        texts = [_extract_text(record, path) for path in self.paths]
        text = F.concat_ws("\n\n", F.array_remove(F.array(*texts), ""))
        turn = F.array(_make_turn(F.lit(self.role), text))
        return F.when(F.coalesce(*texts).isNotNull(), turn).otherwise(F.array())


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per array element, with text from the first non-null path in ``texts``."""

    items: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this spec reads."""
        return tuple(
            f"{self.items}{ARRAY_WILDCARD}.{path}" for path in (self.role, *self.texts)
        )

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _extract_text(message, self.role)
            for alias, canonical in self.role_names.items():
                role = F.when(raw_role == alias, canonical).otherwise(role)
            return _make_turn(
                role, F.coalesce(*(_extract_text(message, path) for path in self.texts))
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.items}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """The ordered specs that produce a record's turns. Paths not in ``optional`` are required."""

    name: str
    parts: tuple[FieldTurnSpec | MessageListSpec, ...]
    optional: tuple[str, ...] = ("system",)

    def path_sets(self) -> Iterator[tuple[str, ...]]:
        """Yield every set of field paths that matches this layout, as a sorted tuple."""
        paths = {path for part in self.parts for path in part.paths}
        for count in range(len(self.optional) + 1):
            for omitted in combinations(self.optional, count):
                yield tuple(sorted(paths.difference(omitted)))


SYSTEM_TURN_SPEC = FieldTurnSpec("system", ("system",))
ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def make_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    """Build a layout for one prompt and response. Prompt fields after the first are optional."""
    parts = (
        SYSTEM_TURN_SPEC,
        FieldTurnSpec("user", prompt_paths),
        FieldTurnSpec("assistant", (response_path,)),
    )
    return ChatLayout(name, parts, ("system", *prompt_paths[1:]))


LAYOUTS = (
    ChatLayout(
        "messages",
        (SYSTEM_TURN_SPEC, MessageListSpec("messages", "role", ("content",))),
    ),
    ChatLayout(
        "message_parts",
        (SYSTEM_TURN_SPEC, MessageListSpec("messages", "role", ("content[].text",))),
    ),
    ChatLayout(
        "mixed_messages",
        (
            SYSTEM_TURN_SPEC,
            MessageListSpec("messages", "role", ("content[].text", "content")),
        ),
    ),
    ChatLayout(
        "speakers",
        (
            SYSTEM_TURN_SPEC,
            MessageListSpec("conversations", "from", ("value",), ROLE_ALIASES),
        ),
    ),
    make_prompt_response_layout("instruction", ("instruction", "input"), "output"),
    make_prompt_response_layout("completion", ("prompt",), "completion"),
    make_prompt_response_layout("response", ("prompt",), "response"),
    make_prompt_response_layout("question", ("question", "context"), "answer"),
)


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse a JSON string column and add ``fingerprint``, ``layout`` and ``turns``.

    Paths that no layout reads, such as metadata, are excluded from the fingerprint. Null, malformed
    and unrecognized records are kept with a null layout and null turns. A message's null role or
    text becomes an empty string. Rows are converted independently, so duplicates are preserved.
    Other columns pass through unless an output column has the same name.
    """
    layout_names: dict[tuple[str, ...], str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if layout_names.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_names[paths]} and {layout.name} both fit the fields {paths}"
                )
    known_paths = sorted({path for paths in layout_names for path in paths})
    depth = max(
        path.count(".") + path.count(ARRAY_WILDCARD) + 1 for path in known_paths
    )
    layout_by_fingerprint = F.map_from_arrays(
        F.array(*(_schema_fingerprint(F.lit(list(paths))) for paths in layout_names)),
        F.lit(list(layout_names.values())),
    )

    df = with_columns_no_inline(
        prefix_input_columns(records), record=F.try_parse_json(INPUT_PREFIX + column)
    )
    paths = F.array_intersect(extract_field_paths(df.record, depth), F.lit(known_paths))
    df = with_columns_no_inline(df, fingerprint=_schema_fingerprint(paths))
    matched_layout = F.try_element_at(layout_by_fingerprint, df.fingerprint)
    turns = (
        F.when(
            matched_layout == layout.name,
            F.concat(*(part.turns(df.record) for part in layout.parts)),
        )
        for layout in layouts
    )
    return restore_input_columns(
        df, fingerprint=df.fingerprint, layout=matched_layout, turns=F.coalesce(*turns)
    )


def extract_field_paths(
    value: Column, depth: int, prefix: Column | None = None
) -> Column:
    """Return a variant's distinct leaf paths, truncated at ``depth`` nested objects and arrays."""
    prefix = F.lit(None).cast("string") if prefix is None else prefix
    if depth == 0:
        return F.array(prefix)
    object_paths = F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")),
        lambda entry: extract_field_paths(
            entry.value, depth - 1, F.concat_ws(".", prefix, entry.key)
        ),
    )
    array_paths = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda item: extract_field_paths(
            item, depth - 1, F.concat(prefix, F.lit(ARRAY_WILDCARD))
        ),
    )
    return F.array_distinct(
        F.coalesce(F.flatten(object_paths), F.flatten(array_paths), F.array(prefix))
    )


def group_turns(df: DataFrame) -> DataFrame:
    """Aggregate one row per ``turn`` into one row per ``conv_id``, including the null id.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as duplicate turns.
    """
    message = _make_turn(F.col("role"), F.col("text")).alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    )
    return aggregate_by_keys(df, ["conv_id"], turns=sorted_turns["said"])


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.concat_ws("\n", F.sort_array(paths)))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a path. Values matched by an array wildcard are joined with newlines."""
    array_path, wildcard, subpath = path.partition(f"{ARRAY_WILDCARD}.")
    if not wildcard:
        return F.try_variant_get(value, f"$.{path}", "string")
    elements = F.try_variant_get(value, f"$.{array_path}", "array<variant>")
    return F.array_join(
        F.transform(elements, lambda element: _extract_text(element, subpath)), "\n"
    )
