"""Convert conversations into training examples, one per reply, by prefix-target expansion."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from footfall.scaling.hot_keys import get_shuffle_partitions

BLOCK_BYTES = 32 * 1024**2


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: `turn_start`, the role, `role_end`, the text and `turn_end`.

    Any of the `control_strings` in a role or text has its first character escaped as a numeric
    entity, so `</s>` becomes `&#60;/s>`. Text that already looks like such an entity has its `&`
    escaped too. This prevents marker injection and leaves all other text unchanged.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;0-9][^&#;]*", control)
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string cannot hold &, # or ; nor start with a digit"
            )
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(f"the marker {marker!r} holds no control string")
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(f"the marker {marker!r} can overlap itself")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        entity_pattern = "|".join(
            _to_html_entity(character)[1:] for character in ["&", *self._leaders()]
        )
        text = regexp_replace(text, f"&(?={entity_pattern})", _to_html_entity("&"))
        for first_char in self._leaders():
            suffixes = [
                re.escape(control[1:])
                for control in self.control_strings
                if control[0] == first_char
            ]
            pattern = f"{re.escape(first_char)}(?={'|'.join(suffixes)})"
            text = regexp_replace(text, pattern, _to_html_entity(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        for character in [*self._leaders(), "&"]:
            text = replace(text, lit(_to_html_entity(character)), lit(character))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs of each turn's original `role` and `text`."""

        def parse_turn(rendered: Column) -> Column:
            body = substr(rendered, lit(len(self.turn_start) + 1))
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _leaders(self) -> list[str]:
        return sorted({control[0] for control in self.control_strings})


def _group_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> tuple[DataFrame, DataFrame]:
    """Return `turns` and estimated output `blocks` per conversation, and turns with no `conv_id`."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    sort_keys = [isnull("turn"), "turn", role.alias("role"), text.alias("text")]
    turn = struct(*sort_keys, header.alias("opening"))
    is_standalone = isnull("conv_id")

    marker_length = len(template.turn_start + template.role_end + template.turn_end)
    avg_example_bytes = (
        F.sum(octet_length(role) + octet_length(text) + marker_length) / 2
    )
    num_blocks = ceil(avg_example_bytes * count_if(role == trained_role) / BLOCK_BYTES)
    grouped = turns.filter(~is_standalone).groupBy("conv_id")
    return (
        grouped.agg(collect_list(turn).alias("turns"), num_blocks.alias("blocks")),
        turns.filter(is_standalone).select("conv_id", array(turn).alias("turns")),
    )


def _render_conversations(
    conversations: DataFrame,
    template: ChatTemplate,
    trained_role: str,
    keep_unanswered: bool,
) -> DataFrame:
    """Sort the `turns` and render each once. `ends` holds the turn count of each example."""
    turns = col("turns")

    def render_turn(turn: Column) -> Column:
        rendered = concat(
            turn["opening"], template.escape(turn["text"]), lit(template.turn_end)
        )
        return struct(
            turn["turn"].alias("turn"),
            (turn["role"] == trained_role).alias("trained"),
            F.length(turn["opening"]).alias("opening"),
            rendered.alias("written"),
        )

    def is_example_end(position: Column) -> Column:
        keep_last_turn = lit(keep_unanswered) & (position == size(turns))
        return element_at(turns, position)["trained"] | keep_last_turn

    ends = F.filter(sequence(lit(1), size(turns)), is_example_end).alias("ends")
    ordered = conversations.withColumn(
        "turns", transform(sort_array(turns), render_turn)
    )
    # The inline generator blocks filter pushdown, which would render the turns again.
    return ordered.select(
        *ordered.drop("turns").columns, inline(array(struct(turns, ends)))
    )


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Split each conversation's `ends` into blocks with the turns they need, then repartition."""
    examples_per_block = ceil(size("ends") / col("blocks")).cast("int")
    block_starts = sequence(lit(1), size("ends"), examples_per_block)
    return (
        conversations.withColumn("first", explode(block_starts))
        .withColumn("ends", F.slice("ends", col("first"), examples_per_block))
        # Keep one extra turn to detect whether the block's last example is the whole conversation.
        .withColumn("turns", F.slice("turns", 1, array_max("ends") + 1))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )


def _build_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode rendered conversations into one example per entry in `ends`."""
    turns = col("turns")
    n_turns = col("n_turns")
    last_turn = col("last")
    length = F.length("text").cast("bigint")
    loss_end = length - len(template.turn_end)
    reply_start = length - F.length(last_turn["written"]) + last_turn["opening"]
    return (
        conversations.select("conv_id", turns, explode("ends").alias("n_turns"))
        .withColumn("last", element_at(turns, n_turns))
        .withColumn("text", array_join(F.slice(turns, 1, n_turns)["written"], ""))
        .select(
            "conv_id",
            "last.turn",
            n_turns.cast("bigint"),
            (n_turns == size(turns)).alias("is_whole"),
            "text",
            when(last_turn["trained"], reply_start)
            .otherwise(loss_end)
            .alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def expand_prefixes(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one training example per reply from rows of `conv_id`, `turn`, `role` and `text`.

    An example's `text` holds all turns through its reply. Only the reply's own characters, from
    `loss_start` up to `loss_end` (zero-based code points), are trainable. Rows also have `conv_id`,
    the reply's `turn`, the example's `n_turns` and `is_whole`, true if it includes every turn. With
    `keep_unanswered`, a conversation that does not end in a reply produces an extra example with an
    empty loss span, so that no turn is dropped.

    Output is quadratic in conversation length, so conversations producing more than about
    `BLOCK_BYTES` are expanded across multiple tasks. Pass any downstream step that groups by
    `conv_id`, such as `audit_examples`, as `per_conversation` so only those examples are shuffled.

    Turns are sorted by `turn`, nulls last, then by role and text. Null roles and texts become empty
    strings, duplicate rows are kept as separate turns, and a row with a null `conv_id` is its own
    conversation. Other columns are ignored, and empty input produces no examples. Nothing is
    truncated, so a conversation must fit in one row, as must its last example.
    """
    grouped, standalone = (
        _render_conversations(conversations, template, trained_role, keep_unanswered)
        for conversations in _group_conversations(turns, template, trained_role)
    )
    is_long = col("blocks") > 1
    parts = [
        grouped.filter(~is_long),
        _split_into_blocks(grouped.filter(is_long)),
        standalone,
    ]
    return reduce(
        DataFrame.union,
        (per_conversation(_build_examples(part, template)) for part in parts),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for reconciling examples with their source conversations.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` (of role, newline, text and newline per
    turn) from the example containing every turn; `loss_chars` and `loss_sha256` of all trainable
    text, unescaped and in order; and the total `formatted_chars` of all examples. Examples with a
    null `conv_id` cannot be reconciled and are excluded.
    """
    loss_start = col("loss_start")
    loss_text = substr(
        "text", (loss_start + 1).cast("int"), (col("loss_end") - loss_start).cast("int")
    )
    lines = flatten(transform("turns", lambda turn: array(turn["role"], turn["text"])))
    audit_fields = struct("n_turns", "parsed", "digest", "loss", "chars")
    loss_texts = sort_array(collect_list(struct("n_turns", "loss")))["loss"]
    return (
        examples.filter(isnotnull("conv_id"))
        .withColumn("turns", when(col("is_whole"), template.parse(col("text"))))
        .withColumn("loss", template.unescape(loss_text))
        .withColumn("digest", sha2(concat(array_join(lines, "\n"), lit("\n")), 256))
        .withColumns(
            {"parsed": array_size("turns").cast("bigint"), "chars": F.length("text")}
        )
        # The inline generator reduces each example to its audit fields before aggregation buffers it.
        .select("conv_id", inline(array(audit_fields)))
        .groupBy("conv_id")
        .agg(
            F.max("parsed").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            sha2(array_join(loss_texts, ""), 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
