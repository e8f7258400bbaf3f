"""Format conversations for training, escaping content that could be parsed as a turn marker.

Each rendered conversation is validated by parsing it back and comparing the turns with the input.
If they differ, the escape level is raised until the round trip succeeds, so text without conflicts
is left unchanged. Everything here runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    get,
    length,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from pagetally.functions.numbers import integer_divide
from pagetally.llm.chat_template import ESCAPE_LEVELS, Template
from pagetally.llm.corpus import prepare_join_side
from pagetally.operators.joins import join_null_safe
from pagetally.sources.scratch import new_scratch_path
from pagetally.sources.sorted_files import read_with_row_numbers, write_sorted

TURNS_PER_PART = 1024


def format_chats(
    conversations: DataFrame,
    template: Template = Template(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `formatted` texts with loss masks.

    Each output row has at most `turns_per_part` turns, so long conversations are spread over tasks.
    A `part` covers that many turn numbers, and is split by `piece` only if duplicate turn numbers
    push it over the limit. Concatenating a conversation's rows by part and piece gives its full
    text. `loss_spans` holds the code point ranges of the texts from `loss_role`, and `escape_level`
    records the level of escaping applied.

    Null roles and texts become empty strings, and text is never truncated. Null turn numbers sort
    last, in a null part. Ties are broken by role and text, and duplicate rows are kept as separate
    turns. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty
    input gives empty output. The query fails if no escape level can distinguish the template's
    control strings from content.
    """
    turns = conversations.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    parts = (
        _split_oversized_parts(turns, turns_per_part)
        .groupBy("conv_id", "part", "piece")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
    )
    attempts = (
        _render_and_verify(col("turns"), template, level) for level in ESCAPE_LEVELS
    )
    failure = raise_error("the template cannot express a conversation unambiguously")
    return parts.withColumn("verified", coalesce(*attempts, failure)).select(
        "conv_id",
        "part",
        "piece",
        "verified.formatted",
        _role_spans(col("verified.parsed"), loss_role).alias("loss_spans"),
        "verified.escape_level",
    )


def chat_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted chats and compute per-conversation counts and SHA-256 digests for auditing.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a newline.
    `loss_sha256` hashes the unescaped text in the loss spans. Hashing needs the whole conversation
    in one row, so only conversations that span multiple rows are shuffled to reassemble them.
    """
    text = col("formatted")

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        )

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    part = struct(
        col("part").isNull().alias("last"),
        "part",
        "piece",
        transform(template.parse(text), serialize_turn).alias("turns"),
        transform("loss_spans", extract_loss_text).alias("trained"),
    )
    counts = formatted.groupBy("conv_id").count()
    split_ids = prepare_join_side(
        counts.filter(col("count") > 1).drop("count"), "divided-conversations"
    )
    single_row_chats, multi_row_chats = (
        join_null_safe(formatted, split_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    conversations = (
        multi_row_chats.groupBy("conv_id")
        .agg(sort_array(collect_list(part)), F.sum(length(text)))
        .union(single_row_chats.select("conv_id", array(part), length(text)))
        .toDF("conv_id", "parts", "formatted_chars")
    )
    turns = flatten("parts.turns")
    loss_text = array_join(flatten("parts.trained"), "")
    return conversations.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_oversized_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a `piece` column that splits parts over `max_turns` via a global sort; 0 otherwise."""
    keys = ["conv_id", "part"]
    spark = turns.sparkSession
    oversized = (
        turns.groupBy(keys).count().filter(col("count") > max_turns).drop("count")
    )
    oversized = prepare_join_side(oversized, "crowded-parts")
    if oversized.isEmpty():
        return turns.withColumn("piece", lit(0).cast("bigint"))
    regular, skewed = (
        join_null_safe(turns, oversized, keys, how)
        for how in ("left_anti", "left_semi")
    )
    skewed = skewed.select(struct("*").alias("row"))
    path = new_scratch_path(spark, "tied-turns")
    write_sorted(skewed, path, ["row"])
    piece = integer_divide(col("place"), max_turns).alias("piece")
    numbered = read_with_row_numbers(spark, path, skewed.schema).select("row.*", piece)
    return numbered.unionByName(regular.withColumn("piece", lit(0)))


def _render_and_verify(turns: Column, template: Template, level: int) -> Column:
    """Render turns at an escape level and parse them back. Return null if the round trip fails."""

    def build_attempt(text: Column) -> Column:
        parsed = template.parse(text).alias("parsed")
        return struct(text.alias("formatted"), parsed, lit(level).alias("escape_level"))

    def matches_input(attempt: Column) -> Column:
        parsed = attempt["parsed"]
        return (parsed["role"] == turns["role"]) & (parsed["text"] == turns["text"])

    # Bind the intermediate result through a single-element array so it is evaluated only once.
    attempt = transform(array(template.render(turns, level)), build_attempt)
    return get(F.filter(attempt, matches_input), 0)


def _role_spans(parsed_turns: Column, role: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + turn["head"]
        end = start + turn["body"]
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == role, appended).otherwise(acc["spans"])
        return struct((end + turn["tail"]).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return aggregate(parsed_turns, initial_state, accumulate_spans)["spans"]
