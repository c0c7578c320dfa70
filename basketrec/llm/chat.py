"""Chat formatting: apply a minimum-cost role repair to conversations and render them for training.

Most conversations are repaired whole. Long ones are split into parts, and only each part's small
table of automaton state transition costs is grouped by conversation. These tables determine the
state at every part boundary, so parts render independently while the total cost stays minimal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrec.llm.frames import store
from basketrec.llm.role_repair import START_STATE, RoleGrammar
from basketrec.operators.groups import with_row_number, skewed_join

MESSAGES_PER_PART = 4096
_MESSAGE_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_RENDER_BATCH_SIZE = 256
_RENDERED_SCHEMA = """
    conv_id long, part long, text string, roles array<string>,
    answer_spans array<struct<start: long, end: long>>,
    n_messages long, n_merged long, n_relabelled long, n_inserted long, cost double
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    answer_role: str = "assistant"

    def defuse(self, text: str) -> str:
        """Escape special tokens by inserting a space, so a message cannot inject a turn."""
        for token in self.markers:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_conversations(
    messages: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Repair and render ``(conv_id, turn, role, text)`` into one row per conversation and ``part``.

    Each row contains the rendered ``text``, the ``roles`` of the turns that start in it,
    ``answer_spans`` (code point offsets of assistant content, for loss masking), and the repair
    counts and ``cost``. Each part has at most ``part_messages`` messages. Concatenating the parts
    in order gives the full conversation.

    Identical rows are deduplicated; no other messages are dropped. Messages are sorted by ``turn``
    (nulls last), then by role and text. Null text is treated as empty, and null roles are imputed.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    keyed_df = messages.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    counts_df = keyed_df.groupBy("key").count()
    long_keys_df = store(counts_df.where(col("count") > part_messages).select("key"))
    parts_df = _collect_messages(
        skewed_join(keyed_df, long_keys_df, ["key"], "left_anti").withColumn(
            "part", lit(0)
        )
    )
    parts_df = parts_df.withColumns(
        {"start": lit(START_STATE), "end": lit(None).cast("string")}
    )
    if not long_keys_df.isEmpty():
        split_df = _split_long_conversations(
            skewed_join(keyed_df, long_keys_df, ["key"], "left_semi"),
            grammar,
            part_messages,
        )
        parts_df = parts_df.unionByName(split_df)
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    render = partial(_render_batches, grammar, template, to_arrow_schema(schema))
    return parts_df.mapInArrow(render, schema)


def _collect_messages(df: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_set(struct(*_MESSAGE_SORT_COLUMNS)))
    return df.groupBy("key", "part").agg(sorted_messages.alias("messages"))


def _split_long_conversations(
    df: DataFrame, grammar: RoleGrammar, part_messages: int
) -> DataFrame:
    """Split conversations into parts with ``start`` and ``end`` states (the last end is null)."""

    @arrow_udf("map<string, map<string, double>>")
    def compute_costs(roles: pa.Array) -> pa.Array:
        cost_tables = [grammar.costs(part_roles) for part_roles in roles.to_pylist()]
        return pa.array(
            cost_tables, pa.map_(pa.string(), pa.map_(pa.string(), pa.float64()))
        )

    def resolve_states(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("part")
        starts, ends = zip(
            *grammar.route(part_costs["costs"].to_pylist(maps_as_pydicts="strict"))
        )
        states = {
            "start": pa.array(starts),
            "end": pa.array([*ends[:-1], None], pa.string()),
        }
        return pa.table(
            {"key": part_costs["key"], "part": part_costs["part"], **states}
        )

    numbered_df = with_row_number(
        store(df.distinct()), ["key"], _MESSAGE_SORT_COLUMNS, "place"
    )
    parts_df = store(
        _collect_messages(
            numbered_df.withColumn("part", expr(f"(place - 1) DIV {part_messages}"))
        )
    )
    states_df = (
        parts_df.select("key", "part", compute_costs("messages.role").alias("costs"))
        .groupBy("key")
        .applyInArrow(
            resolve_states,
            "key struct<conv_id: long>, part long, start string, end string",
        )
    )
    return parts_df.join(states_df, ["key", "part"])


def _render_batches(
    grammar: RoleGrammar,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _RENDER_BATCH_SIZE):
            parts = batch.slice(offset, _RENDER_BATCH_SIZE).to_pylist()
            rendered = [_render_part(grammar, template, part) for part in parts]
            yield pa.RecordBatch.from_pylist(rendered, schema)


def _render_part(grammar: RoleGrammar, template: ChatTemplate, part: dict) -> dict:
    messages = part["messages"]
    steps = grammar.repair(
        [message["role"] for message in messages], part["start"], part["end"]
    )
    builder = _TranscriptBuilder(template, is_open=part["start"] != START_STATE)
    for message, step in zip(messages, steps):
        if step.merged:
            builder.write(template.between)
        else:
            builder.open_turns(*step.inserted, step.role)
        builder.write(
            template.defuse(message["text"]),
            is_answer=step.role == template.answer_role,
        )
    closing_roles = ()
    if part["end"] is None:
        closing_roles = grammar.closing(steps[-1].role)
        builder.open_turns(*closing_roles)
        builder.write(template.closing)
    return {
        "conv_id": part["key"]["conv_id"],
        "part": part["part"],
        "text": "".join(builder.pieces),
        "roles": builder.roles,
        "answer_spans": builder.answers,
        "n_messages": len(messages),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(step.relabelled for step in steps),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(closing_roles),
        "cost": sum(step.cost for step in steps)
        + grammar.insert_cost * len(closing_roles),
    }


class _TranscriptBuilder:
    """Accumulates rendered text. A turn stays open until the next, so messages can be merged in."""

    def __init__(self, template: ChatTemplate, is_open: bool) -> None:
        self.pieces, self.roles, self.answers = [], [], []
        self._template = template
        self._is_open = is_open
        self._length = 0

    def open_turns(self, *roles: str) -> None:
        for role in roles:
            self.write(self._template.closing * self._is_open)
            self.write(self._template.opening.format(role=role))
            self.roles.append(role)
            self._is_open = True

    def write(self, text: str, is_answer: bool = False) -> None:
        if is_answer and text:
            self.answers.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self.pieces.append(text)
        self._length += len(text)
