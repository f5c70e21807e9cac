"""Tests for chat example prefixes and loss masks. All turns here are synthetic."""

import random
from collections import defaultdict
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from footfall.llm import chat, queries
from footfall.llm.chat import ChatTemplate, audit_examples, expand_prefixes
from tests.builders import make_dataframe
from tests.llm.corpus import with_clashing_columns
from tests.tables import assert_same_rows, load, collect_objects, sample_dir

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
TAGGED_TEMPLATE = ChatTemplate("{from ", "}", "{end}", ("{", "}"))


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conversation in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conversation)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conversation) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(conversation), hashes[0], len(loss_text), hashes[1]


def assert_round_trip(spark, turns, template=ChatTemplate()):
    turns_df = with_clashing_columns(make_dataframe(spark, TURNS_SCHEMA, turns))
    expand = partial(expand_prefixes, turns_df, template, keep_unanswered=True)
    audit = partial(audit_examples, template=template)
    for audit_df in (audit(expand()), expand(per_conversation=audit)):
        assert_same_rows(audit_df.drop("formatted_chars"), expected_digests(turns))


def test_each_reply_is_an_example_with_all_earlier_turns(spark):
    messages = [
        ("user", "\U0001f600?"),
        ("assistant", "a</s>"),
        ("assistant", "b"),
        ("user", "bye"),
    ]
    turns_df = make_dataframe(
        spark, TURNS_SCHEMA, [(1, 10 * n, *turn) for n, turn in enumerate(messages)]
    )
    first_text = "<|user|>\n\U0001f600?</s>\n<|assistant|>\na&#60;/s></s>\n"
    second_text = first_text + "<|assistant|>\nb</s>\n"

    assert_same_rows(
        expand_prefixes(turns_df),
        [(1, 10, 2, False, first_text, 30, 39), (1, 20, 3, False, second_text, 58, 59)],
    )


def test_sample_loss_spans_cover_each_reply_once(spark):
    data_dir = sample_dir("sf0.01")
    turns = load(data_dir, "conversations")

    examples = collect_objects(queries.chat_examples(spark, data_dir))

    loss_spans = [
        (e.conv_id, e.turn, e.text[e.loss_start : e.loss_end]) for e in examples
    ]
    replies = [
        (turn.conv_id, turn.turn, turn.text)
        for turn in turns
        if turn.role == "assistant"
    ]
    assert sorted(loss_spans) == sorted(replies)


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_escaping_prevents_control_string_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *"<|>/s&#;{}\n\\$",
        "&#60;",
        "&#38;",
        "38;",
        "</s>",
        "[INST]",
        "|>\n",
        "{end}",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            n // 4,
            n,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(2_000)
    ]

    assert_round_trip(spark, turns, template)
    escaped_df = make_dataframe(spark, TURNS_SCHEMA, turns).select(
        template.escape(col("text")).alias("text")
    )
    assert not [
        r
        for r in collect_objects(escaped_df)
        for marker in template.control_strings
        if marker in r.text
    ]


def test_edge_case_turns_round_trip(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (2, 0, None, None),
        (3, 0, "assistant", None),
        (3, 1, "assistant", "long " * 300_000),
        (4, 0, "user", ""),
        (4, None, None, None),
    ]

    assert_round_trip(spark, turns)
    assert_round_trip(spark, [])


def test_turns_with_null_conv_id_are_not_grouped(spark):
    turns_df = make_dataframe(
        spark,
        TURNS_SCHEMA,
        [(None, 0, "user", "a"), *[(None, 1, "assistant", "b")] * 2],
    )

    assert_same_rows(
        expand_prefixes(turns_df).select("text"), [("<|assistant|>\nb</s>\n",)] * 2
    )


def test_long_conversation_is_expanded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_BYTES", 4_000)
    turns = [(1, n, ("user", "assistant")[n % 2], f"t{n}") for n in range(101)]

    partition_ids_df = (
        expand_prefixes(make_dataframe(spark, TURNS_SCHEMA, turns))
        .select(spark_partition_id())
        .distinct()
    )

    assert partition_ids_df.count() > 2
    assert_round_trip(spark, turns)


@pytest.mark.parametrize("block_bytes", [1, 300, 2_000])
def test_examples_are_independent_of_block_size(spark, monkeypatch, block_bytes):
    roles = ("user", "assistant")
    turns = [
        (length, n, roles[n % 2], f"t{n}")
        for length in range(30)
        for n in range(length)
    ]
    expected = expand_prefixes(
        make_dataframe(spark, TURNS_SCHEMA, turns), keep_unanswered=True
    ).collect()

    monkeypatch.setattr(chat, "BLOCK_BYTES", block_bytes)

    examples_df = expand_prefixes(
        make_dataframe(spark, TURNS_SCHEMA, turns), keep_unanswered=True
    )
    assert_same_rows(examples_df, map(tuple, expected))
    assert_round_trip(spark, turns)


def test_audit_reshuffles_only_long_conversations(spark, configure, capsys):
    configure("spark.sql.adaptive.enabled", "false")
    turns_df = queries.read_table(spark, sample_dir("sf0.001"), "conversations")

    expand_prefixes(turns_df, per_conversation=audit_examples).explain()

    plan = capsys.readouterr().out
    short_conversation_plan = plan[: plan.index("FileScan")]
    assert short_conversation_plan.count("Exchange") == 1
    assert "ReusedExchange" in plan


@pytest.mark.parametrize(
    "fields",
    [{"turn_end": "\n"}, {"turn_end": "</s></s>"}, {"control_strings": ("###",)}],
)
def test_rejects_ambiguous_templates(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
