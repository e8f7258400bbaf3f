"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from pagetally.llm.chat import chat_digests, format_chats
from pagetally.llm.chat_template import Template
from pagetally.llm.tables import SCHEMAS
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, read_stored_rows

SHARED_END_TOKEN_TEMPLATE = Template(
    {role: (f"<|{role}|>\n", "<|end|>") for role in ("user", "assistant")}
)


def make_conversations(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def source_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = len(turns), transcript_hash, len(loss_text), loss_hash
    return digests


def collect_chat_digests(formatted, template=Template()):
    return {row[0]: row[1:5] for row in chat_digests(formatted, template).collect()}


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_stored_rows(sample_dir, "conversations")
    ]
    assert collect_chat_digests(
        format_chats(make_conversations(spark, rows))
    ) == source_digests(rows)


def test_content_uses_minimum_escape_level(spark):
    texts = ["a < b & [c]", "x & </s>[INST]", "&#91; & <s>"]
    rows = [(n, 0, "user", "Hi") for n in range(3)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    actual = format_chats(make_conversations(spark, rows)).orderBy("conv_id").collect()
    assert [(row.formatted, row.loss_spans, row.escape_level) for row in actual] == [
        ("[INST]Hi[/INST]<s>a < b & [c]</s>", [(18, 29)], 0),
        ("[INST]Hi[/INST]<s>x & &#60;/s>&#91;INST]</s>", [(18, 40)], 1),
        ("[INST]Hi[/INST]<s>&#38;#91; &#38; &#60;s></s>", [(18, 41)], 2),
    ]


@pytest.mark.parametrize("template", [Template(), SHARED_END_TOKEN_TEMPLATE])
def test_adversarial_and_edge_case_rows_round_trip_across_parts(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"<[&\n😀",
        "/s>",
        "INST]",
        "&#60;",
        "&#38;",
        "#91;",
        "ok ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "a[SAYS]b",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "[<" * 50_000, random_text(2, 100_000)]
    ids = [None, *range(80)]
    turns = [None, *range(-2, 7)]
    rows = [
        (rng.choice(ids), rng.choice(turns), rng.choice(roles), text) for text in texts
    ]
    rows += rows[:20]
    with_conflicting_columns = make_conversations(spark, rows).withColumns(
        {"part": lit("x"), "turns": lit(0)}
    )
    formatted = format_chats(with_conflicting_columns, template, turns_per_part=3)
    assert collect_chat_digests(formatted, template) == source_digests(rows)


def test_large_conversation_is_split_despite_duplicate_turn_numbers(spark, many_tasks):
    rows = [(7, turn, "assistant", f"say {turn % 9}") for turn in range(2000)]
    rows += [
        (7, turn, "user", f"again {n % 3}") for turn in (5, None) for n in range(1000)
    ]
    rows += [(8, 0, "user", "Hi")]
    formatted = format_chats(make_conversations(spark, rows), turns_per_part=100)
    assert formatted.agg(F.max(size(Template().parse(col("formatted"))))).first() == (
        100,
    )
    assert collect_chat_digests(formatted) == source_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_chat_digests(format_chats(make_conversations(spark, []))) == {}


def test_template_conflicting_with_escape_sequences_raises(spark):
    conversations = make_conversations(spark, [(0, 0, "user", "one; two")])
    with pytest.raises(SparkRuntimeException, match="unambiguously"):
        format_chats(conversations, Template({"user": ("U:", ";")})).collect()
