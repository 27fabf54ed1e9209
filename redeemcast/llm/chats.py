"""Deduplicate cumulative snapshots in a chat log and render the conversations as training text.

Chat services log the full history with every request, so one conversation appears as multiple
snapshots, each a prefix of the next. Only the longest is rendered.

The input columns are `conv_id`, `turn`, `role` and `text`; others are ignored. Turn numbers are
used only for ordering. Duplicate rows count as one turn, while distinct rows with the same turn
number are all kept and ordered deterministically by content. Null turn numbers sort last. A null
role becomes "unknown", null text becomes an empty string, and text is never truncated. Rows with a
null `conv_id` are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.columns import digest, or_empty
from redeemcast.operators.running_totals import with_range_buckets, with_running_total
from redeemcast.session import materialize

_HASH_TYPE = "decimal(38,0)"
_TURN_KEYS = ["conv_id", "place"]
_TURN_WINDOW_ARGS = (["conv_id"], "stretch", ["place"])


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening` (with `%s` for the role), the text, `closing`, then `separator`.

    `markers` are the template's control tokens. When they appear in a role or text, they are
    escaped with a space after the first character so that a message cannot inject a turn.
    """

    opening: str
    closing: str
    separator: str = "\n"
    markers: tuple[str, ...] = ()
    trained_role: str = "assistant"


CHATML = ChatTemplate(
    "<|im_start|>%s\n", "<|im_end|>", markers=("<|im_start|>", "<|im_end|>")
)


def find_maximal_conversations(chat_log: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `copies` for conversations that do not prefix a longer one.

    Identical conversations are deduplicated to the lowest ID and counted in `copies`. Branches that
    diverge after a shared prefix are all kept. Text is compared by a 96-bit rolling hash and is
    never shuffled.
    """
    prefix_hashes = _compute_prefix_hashes(_with_turn_order(chat_log))
    proper_prefixes = prefix_hashes.filter("n_turns > 1").select(
        (F.col("n_turns") - 1).alias("n_turns"),
        (F.col("prefix") - F.col("term")).cast(_HASH_TYPE).alias("prefix"),
    )
    return (
        prefix_hashes.groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.sum("term").cast(_HASH_TYPE).alias("prefix"),
        )
        .groupBy("n_turns", "prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(proper_prefixes.distinct(), ["n_turns", "prefix"], "left_anti")
        .select("conv_id", "n_turns", "copies")
    )


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = CHATML,
    part_answers: int | None = None,
) -> DataFrame:
    """Render the maximal conversations with a chat template.

    Returns `conv_id`, `n_turns`, `copies`, `text` and `trained_spans`. Each span is a zero-based
    [`start`, `end`) range of code points covering a trained-role message and its closing string.

    By default, each conversation is one row. If a conversation may be too large for one task, set
    `part_answers` to split it into rows of up to that many trained-role messages, numbered by
    `part`.
    """
    turns = _with_turn_order(chat_log)
    maximal_df = materialize(find_maximal_conversations(chat_log))
    keys = ["conv_id"]
    if part_answers is not None:
        parts = materialize(_assign_parts(turns, template, part_answers))
        keys = ["conv_id", "part"]
        turns = turns.join(parts, _TURN_KEYS)
        maximal_df = parts.select(keys).distinct().join(maximal_df, "conv_id")
    message = F.struct(
        "place",
        (F.col("role") == template.trained_role).alias("trained"),
        F.format_string(
            template.opening, _escape_control_tokens("role", template)
        ).alias("opening"),
        F.concat(
            _escape_control_tokens("text", template), F.lit(template.closing)
        ).alias("body"),
    )
    rendered_messages = F.transform(
        "messages",
        lambda msg: F.concat(msg.opening, msg.body, F.lit(template.separator)),
    )
    return (
        turns.join(maximal_df, keys)
        .groupBy(*keys, "n_turns", "copies")
        .agg(F.sort_array(F.array_distinct(F.collect_list(message))).alias("messages"))
        .withColumn("text", F.array_join(rendered_messages, ""))
        .withColumn(
            "trained_spans",
            _compute_training_spans(F.col("messages"), len(template.separator)),
        )
        .drop("messages")
    )


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_answers: int
) -> DataFrame:
    """Assign each turn to a `part` based on the number of preceding trained-role messages."""
    if part_answers < 1:
        raise ValueError("A part has at least one answer.")
    is_answer = (F.col("role") == template.trained_role).cast("int").alias("answer")
    bucketed_df = with_range_buckets(
        turns.select(*_TURN_KEYS, is_answer).distinct(), _TURN_KEYS
    )
    answer_counts = with_running_total(
        bucketed_df, "answers", F.col("answer"), *_TURN_WINDOW_ARGS
    )
    return answer_counts.selectExpr(
        *_TURN_KEYS, f"(answers - answer) DIV {part_answers} AS part"
    )


def _with_turn_order(chat_log: DataFrame) -> DataFrame:
    """Handle nulls and add `place`, the sort key for turns within a conversation."""
    turn = F.col("turn")
    role = F.coalesce("role", F.lit("unknown"))
    sort_key = F.struct(
        turn.isNull().alias("unnumbered"), turn, digest(role, "text").alias("content")
    )
    return chat_log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        sort_key.alias("place"),
        role.alias("role"),
        or_empty("text").alias("text"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's position (`n_turns`), hash (`term`) and running hash sum (`prefix`).

    Each term hashes the turn's content together with its position. This makes the sum
    order-sensitive while still allowing each range bucket to be summed independently.
    """
    df = with_range_buckets(turns.select(*_TURN_KEYS).distinct(), _TURN_KEYS)
    df = with_running_total(df, "n_turns", F.lit(1), *_TURN_WINDOW_ARGS)
    hash_cols = ("n_turns", "place.content")
    term = F.xxhash64(*hash_cols).cast("decimal(19,0)") * 2**32 + F.hash(*hash_cols)
    df = with_running_total(
        df.withColumn("term", term), "prefix", F.col("term"), *_TURN_WINDOW_ARGS
    )
    return materialize(df.select("conv_id", "n_turns", "term", "prefix"))


def _escape_control_tokens(column: str, template: ChatTemplate) -> Column:
    text = F.col(column)
    for token in template.markers:
        text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return text


def _compute_training_spans(messages: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.at + F.length(message.opening)
        end = start + F.length(message.body)
        extended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.trained, extended).otherwise(acc.spans)
        return F.struct((end + separator_length).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial_state, accumulate_spans).spans
