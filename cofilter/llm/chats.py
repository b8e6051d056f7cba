"""Render chat logs for training, dropping snapshots that are a prefix of a longer conversation.

A service that logs the full history with every request stores each conversation once per turn.
To deduplicate these, every prefix gets a rolling 128-bit hash (the XOR of its turn hashes, keyed by
position), and an anti-join drops conversations whose final hash matches a proper prefix of another.

Only built-in DataFrame operations are used. Text is shuffled only for rendering. Conversations are
hashed and rendered in parts with a configurable number of turns, so none has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    lead,
    length,
    lit,
    min_by,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cofilter.operators.ordering import add_group_position
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

TURNS_PER_PART = 1024

_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["hash_1", "hash_2"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which a turn is `opening`, role, newline, text, `closing` and newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    system_role: str = "system"
    prompt_role: str = "user"

    def defused(self, content: Column) -> Column:
        """Escape turn markers in a role or text by inserting a space, to prevent turn injection."""
        for marker in filter(None, (self.opening, self.closing)):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one, up to `part_turns` turns per row.

    Returns `conv_id`, a zero-based `part`, the part's `n_turns`, `text` and `trained_spans` (code
    point ranges of each reply and its closing marker, end exclusive), and the conversation's
    `n_copies` and `n_parts`. Among identical conversations, the one with the smallest id is kept.

    Each part is a self-contained training example. It repeats the most recent system turn and,
    unless it starts with a prompt, the most recent prompt. This context occupies the first
    `context_chars` code points and is excluded from `n_turns` and `trained_spans`.

    Turns are compared by `role` and `text`; `turn` only determines their order. A null `turn` sorts
    last, and ties are broken by content hash. A null role defaults to the template's
    `missing_role`, null text is treated as empty, and duplicate rows count once. Rows with a null
    `conv_id` are dropped, and empty input gives empty output. Other columns
    are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    turns = (
        conversations.filter("conv_id IS NOT NULL")
        .select(
            "conv_id",
            coalesce("turn", lit(2**63 - 1)).alias("turn"),
            coalesce("role", lit(template.missing_role)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )
        .withColumn(
            "digest", expr("struct(xxhash64(1, role, text), xxhash64(2, role, text))")
        )
    )
    turns = _assign_parts(turns, template, part_turns)
    prefixes = _prefix_hashes(turns.filter("NOT is_context"), part_turns)
    turn_struct = struct("turn", "digest", "role", "text", "is_context")
    deduplicated = (
        turns.groupBy(*_PART_KEY)
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
        .join(_deduplicate_prefixes(prefixes).hint("shuffle_hash"), _PART_KEY)
        .selectExpr("* EXCEPT (turns)", "posexplode(turns) AS (position, entry)")
    )
    return _render_parts(deduplicated.select("*", "entry.*"), template)


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Add each turn's `part`, and copy context turns into later parts with `is_context` set.

    Positions are computed on keys only, and only for conversations that may span multiple parts.
    """
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(f"count > {part_turns}")
    )
    roles = {"system": template.system_role, "prompt": template.prompt_role}
    keys = turns.select(
        *_TURN_KEY, *((col("role") == roles[name]).alias(name) for name in roles)
    )
    keys = salted_join(keys, long_convs, ["conv_id"], "count", ["turn", "digest"])
    numbered = add_group_position(
        materialize(keys.distinct()), ["conv_id"], ["turn", "digest"]
    )
    assigned = numbered.withColumn("part", expr(f"int(position DIV {part_turns})"))

    last_by_role = (F.max(when(col(name), struct("turn", "digest"))) for name in roles)
    last_system, last_prompt = (
        F.max(last).over(_preceding_parts_window()) for last in last_by_role
    )
    context = array(last_system, when(~min_by("prompt", "position"), last_prompt))
    context_turns = assigned.groupBy(*_PART_KEY).agg(context.alias("context"))
    parts = assigned.selectExpr(
        *_PART_KEY, "turn", "digest", "false AS is_context"
    ).union(
        context_turns.selectExpr(*_PART_KEY, "inline(array_compact(context))", "true")
    )
    return turns.join(materialize(parts), _TURN_KEY, "left").fillna(
        {"part": 0, "is_context": False}
    )


def _preceding_parts_window() -> WindowSpec:
    return (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_hashes(turns: DataFrame, part_turns: int) -> DataFrame:
    """Hash the prefix ending at each turn, and flag complete conversations with `is_whole`."""
    digests = sort_array(collect_set(struct("turn", "digest")))["digest"]
    running_window = Window.partitionBy(*_PART_KEY).orderBy("position")
    rolling_hashes = (
        bit_xor(xxhash64(lit(name), "part", "position", "digest"))
        .over(running_window)
        .alias(name)
        for name in _HASH_COLUMNS
    )
    part_hashes = materialize(
        turns.groupBy(*_PART_KEY)
        .agg(digests.alias("digests"))
        .selectExpr(
            *_PART_KEY,
            "size(digests) AS n_turns",
            "posexplode(digests) AS (position, digest)",
        )
        .select(
            *_PART_KEY,
            "n_turns",
            expr("position = n_turns - 1 AS ends_part"),
            *rolling_hashes,
        )
    )

    conv_window = Window.partitionBy("conv_id").orderBy("part")
    part_boundaries = materialize(
        part_hashes.filter(
            f"ends_part AND (part > 0 OR n_turns = {part_turns})"
        ).select(
            *_PART_KEY,
            lead("part").over(conv_window).alias("next_part"),
            *(
                bit_xor(name).over(_preceding_parts_window()).alias(f"carried_{name}")
                for name in _HASH_COLUMNS
            ),
        )
    )
    return part_hashes.join(part_boundaries, _PART_KEY, "left").selectExpr(
        *_PART_KEY,
        "ends_part AND next_part IS NULL AS is_whole",
        *(f"{name} ^ coalesce(carried_{name}, 0) AS {name}" for name in _HASH_COLUMNS),
    )


def _deduplicate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the parts of the conversations left after deduplication, with their `n_copies`."""
    proper_prefixes = prefixes.filter("NOT is_whole").select(*_HASH_COLUMNS).distinct()
    return (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("conv_id").alias("conv_id"),
            (F.max("part") + 1).alias("n_parts"),
            count("*").alias("n_copies"),
        )
        .join(proper_prefixes, _HASH_COLUMNS, "anti")
        .selectExpr(
            "conv_id",
            "explode(sequence(0, n_parts - 1)) AS part",
            "n_copies",
            "n_parts",
        )
    )


def _render_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), template.defused(col("role")), lit("\n"))
    body = concat(template.defused(col("text")), lit(template.closing))
    turns = turns.select(
        *_PART_KEY,
        "n_copies",
        "n_parts",
        "position",
        "is_context",
        ((col("role") == template.trained_role) & ~col("is_context")).alias("trained"),
        length(header).alias("header_length"),
        concat(header, body, lit("\n")).alias("text"),
    )
    end = F.sum(length("text")).over(Window.partitionBy(*_PART_KEY).orderBy("position"))
    start = end - length("text") + col("header_length")
    span = when(col("trained"), struct(start.alias("start"), (end - 1).alias("end")))
    sorted_turns = sort_array(collect_list(struct("position", "text")))
    return (
        turns.withColumn("span", span)
        .groupBy(*_PART_KEY)
        .agg(
            expr("count_if(NOT is_context) AS n_turns"),
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(collect_list("span")).alias("trained_spans"),
            F.max("n_copies").alias("n_copies"),
            F.max("n_parts").alias("n_parts"),
            expr("sum(IF(is_context, length(text), 0)) AS context_chars"),
        )
    )
