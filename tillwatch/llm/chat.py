"""Repair conversation role sequences at minimum cost and render them as training text.

Each task holds a bounded number of a conversation's turns. Longer conversations are split into
parts, whose cost matrices are combined by a tree reduction. A top-down pass then assigns each
part its entry and exit states in the optimal repair of the whole conversation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.sql import comma_separated, aliased_columns
from tillwatch.llm.relational import join_lookup
from tillwatch.llm.role_automaton import (
    FINAL,
    ROLES,
    START,
    STATES,
    RepairCosts,
    RoleAutomaton,
    min_plus_product,
    find_min_cost_path,
)
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import with_running_aggregates
from tillwatch.sources.scratch import materialize

# Common aliases for the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_ROWS_PER_BATCH = 256
_MATRIX_SCHEMA = "n_parts bigint, matrix array<array<double>>"
_COUNT_COLUMNS = (
    "n_turns",
    "n_messages",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "cost",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. ``joiner`` separates merged turns."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    joiner: str = "\n\n"

    def opening(self, role: str) -> str:
        return self.begin + role + self.after_role

    @property
    def closing(self) -> str:
        return self.end + self.after_end

    def defused(self, text: str) -> str:
        """Escape template markers by inserting a space, so text cannot inject another message."""
        for marker in (self.begin, self.end):
            if len(marker) > 1:
                text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role``, ``text`` rows as chats with valid role sequences.

    Turns are merged or relabelled, and empty messages inserted, at minimum total cost; no text is
    dropped. Turns are ordered by ``turn``, nulls first, then by role and text hash; duplicate rows
    count as separate turns. Roles are trimmed and case-insensitive, and null or unknown roles are
    inferred. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with a
    null ``conv_id`` are dropped.

    Returns one row per ``conv_id`` and ``part`` of up to ``turns_per_part`` turns, so usually one
    per conversation. Concatenating ``text`` in part order gives the full conversation. ``roles``
    lists the roles of messages that start in the part, and ``assistant_spans`` the code point
    ranges of ``text`` to train on. ``n_turns``, ``n_messages``, ``n_merged``, ``n_relabelled``,
    ``n_inserted`` and ``cost`` are additive across parts.
    """
    if turns_per_part < 2:
        raise ValueError("a part must hold at least two turns")
    automaton = RoleAutomaton(costs)
    numbered_turns = _number_turns(turns, turns_per_part)

    def compute_cost_matrix(part: dict) -> Iterator[dict]:
        roles = [turn["role"] for turn in part["turns"]]
        matrices = automaton.matrices(roles, closes=part["part"] == part["n_parts"] - 1)
        yield part | {"matrix": min_plus_product(matrices).tolist()}

    split_parts = _group_into_parts(numbered_turns.where("n_parts > 1"), "role")
    boundary_states = _compute_boundary_states(
        _map_parts(split_parts, compute_cost_matrix, _MATRIX_SCHEMA), turns_per_part
    )
    return _map_parts(
        join_lookup(
            _group_into_parts(numbered_turns, "role, text"),
            boundary_states,
            ["conv_id", "part"],
        ),
        lambda part: [_render_part(part, automaton, template)],
        f"{comma_separated(f'{column} bigint' for column in _COUNT_COLUMNS)}, roles array<string>, text string, "
        "assistant_spans array<struct<start: bigint, end: bigint>>",
    )


def _number_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's position (``place``) and ``part``, and its conversation's ``n_parts``."""
    canonical_roles = {role: role for role in ROLES} | ROLE_ALIASES
    role_map_expr = f"map({comma_separated(f'{name!r}, {role!r}' for name, role in canonical_roles.items())})"
    normalized = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        *aliased_columns(
            role=f"try_element_at({role_map_expr}, lower(trim(role)))",
            text="make_valid_utf8(coalesce(text, ''))",
            text_hash="xxhash64(text)",
        ),
    )
    hot_groups = find_hot_groups(normalized, ["conv_id"], ["turn", "role", "text_hash"])
    numbered = with_running_aggregates(
        normalized, hot_groups, sums={"place": "1"}, totals={"n_turns": "1"}
    )
    part_columns = aliased_columns(
        part=f"place DIV {turns_per_part}", n_parts=f"ceil(n_turns / {turns_per_part})"
    )
    return numbered.select("conv_id", "place", "role", "text", *part_columns)


def _group_into_parts(numbered_turns: DataFrame, fields: str) -> DataFrame:
    turns_agg = aliased_columns(
        turns=f"sort_array(collect_list(struct(place, {fields})))"
    )
    return numbered_turns.groupBy("conv_id", "part", "n_parts").agg(*turns_agg)


def _compute_boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """Compute the states ``before`` and ``after`` each part from the per-part cost ``matrix``."""
    children_agg = aliased_columns(
        children="sort_array(collect_list(struct(child, matrix)))"
    )
    parents = materialize(
        parts.withColumnRenamed("part", "child")
        .groupBy(
            "conv_id",
            *aliased_columns(
                part=f"child DIV {fan_in}", n_parts=f"ceil(n_parts / {fan_in})"
            ),
        )
        .agg(*children_agg)
    )

    def get_child_matrices(parent: dict) -> list[np.ndarray]:
        return [np.array(child["matrix"]) for child in parent["children"]]

    def multiply_child_matrices(parent: dict) -> Iterator[dict]:
        yield parent | {"matrix": min_plus_product(get_child_matrices(parent)).tolist()}

    def assign_child_states(parent: dict) -> Iterator[dict]:
        states, _ = find_min_cost_path(
            get_child_matrices(parent), *_get_boundary_states(parent)
        )
        for child, before, after in zip(parent["children"], states, states[1:]):
            yield parent | {"part": child["child"], "before": before, "after": after}

    if not (non_roots := parents.where("n_parts > 1")).isEmpty():
        parent_states = _compute_boundary_states(
            _map_parts(non_roots, multiply_child_matrices, _MATRIX_SCHEMA), fan_in
        )
        parents = parents.join(parent_states, ["conv_id", "part"], "left")
    return _map_parts(parents, assign_child_states, "before int, after int")


def _get_boundary_states(part: dict) -> tuple[int, int]:
    """Return a part's entry and exit states, defaulting to those of a whole conversation."""
    return (
        (START, FINAL)
        if part.get("before") is None
        else (part["before"], part["after"])
    )


def _render_part(part: dict, automaton: RoleAutomaton, template: ChatTemplate) -> dict:
    turns = part["turns"]
    is_last_part = part["part"] == part["n_parts"] - 1
    matrices = automaton.matrices([turn["role"] for turn in turns], is_last_part)
    states, cost = find_min_cost_path(matrices, *_get_boundary_states(part))
    text = ""
    roles = []
    spans = []
    n_merged = 0
    n_relabelled = 0

    def start_messages(*new_roles: str) -> str:
        markers = ""
        for role in new_roles:
            markers += template.closing * bool(
                roles or states[0] != START
            ) + template.opening(role)
            roles.append(role)
        return markers

    for turn, before, after in zip(turns, states, states[1:]):
        edit = automaton.edits[turn["role"]][before][after]
        content = template.defused(turn["text"])
        text += (
            template.joiner
            if edit.merged
            else start_messages(*edit.inserted, STATES[after])
        )
        if STATES[after] == "assistant" and content:
            spans.append({"start": len(text), "end": len(text) + len(content)})
        text += content
        n_merged += edit.merged
        n_relabelled += turn["role"] != STATES[after]
    if is_last_part:
        text += start_messages(*automaton.endings[states[-2]]) + template.closing

    n_inserted = len(roles) + n_merged - len(turns)
    counts = dict(
        zip(
            _COUNT_COLUMNS,
            (len(turns), len(roles), n_merged, n_relabelled, n_inserted, cost),
        )
    )
    return part | counts | {"roles": roles, "text": text, "assistant_spans": spans}


def _map_parts(parts: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Flat-map ``func`` over parts, returning ``conv_id``, ``part`` and the ``output_ddl`` columns."""
    schema = StructType(
        [*parts["conv_id", "part"].schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [result for row in rows for result in func(row)], arrow_schema
                )

    return parts.mapInArrow(map_batches, schema)
