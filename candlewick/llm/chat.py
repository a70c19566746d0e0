"""Render multi-party dialogues from each participant's perspective, with loss masks.

Uses only built-in column functions. The text of a normal-sized conversation is shuffled once,
before it is replicated for each perspective.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import div
from candlewick.llm.text import text_or_empty
from candlewick.operators.ordering import add_row_numbers_by_key, assign_range_slices
from candlewick.operators.partitioning import partition_count_for_cores
from candlewick.operators.skew import join_lookup, split_by_size, union_all

MESSAGES_PER_PART = 512

_MESSAGE_COLUMNS = ("turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message markup, defaulting to ChatML. `%s` is a placeholder for the speaker's name."""

    system_header: str = "<|im_start|>system\n"
    assistant_header: str = "<|im_start|>assistant\n"
    user_header: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    system_speaker: str = "system"
    unknown_name: str = "unknown"

    def header(self, speaker: Column, perspective: Column) -> Column:
        name = F.regexp_replace(
            F.coalesce(speaker, F.lit(self.unknown_name)), r"[\s<>|]", "_"
        )
        return (
            F.when(speaker == self.system_speaker, self.system_header)
            .when(speaker == perspective, self.assistant_header)
            .otherwise(F.format_string(self.user_header, name))
        )


def render_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render each conversation once per participant as assistant, with the others as named users.

    Reads `conv_id`, `turn`, `text` and the column named by `speaker_column`, and ignores all
    others. Returns `conv_id`, `perspective`, `part`, `n_messages`, the rendered `text`,
    `loss_spans` and `n_loss_chars`. Loss spans are the `[start, stop)` character ranges to train
    on: the assistant's messages, including end markers. `n_loss_chars` is their total length.
    Conversations with more than `messages_per_part` messages are split into multiple parts, so no
    single row or task holds the whole conversation.

    Messages are ordered by turn, speaker and text, with nulls first. Duplicate rows are rendered
    once. Text is never modified or truncated, and null text is treated as empty. System and null
    speakers get no perspective; a conversation with no other speakers is rendered once, with a
    null perspective and no spans. Rows with a null `conv_id` form one conversation. Empty input
    gives an empty result.
    """
    messages = turns.select(
        F.to_json(F.array("conv_id")).alias("dialogue"),
        "conv_id",
        "turn",
        F.col(speaker_column).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )

    def get_participants(df: DataFrame) -> DataFrame:
        non_system_df = df.where(F.col("speaker") != template.system_speaker)
        return non_system_df.select(
            "dialogue", F.col("speaker").alias("perspective")
        ).distinct()

    short_df, long_df, *_ = split_by_size(messages, "dialogue")
    if short_df is not None:
        parts = _group_into_parts(_number_messages_local(short_df), messages_per_part)
        short_df = parts.join(get_participants(short_df), "dialogue", "left")
    if long_df is not None:
        parts = _group_into_parts(
            _number_messages_distributed(long_df), messages_per_part
        )
        long_df = join_lookup(parts, get_participants(long_df), ["dialogue"], "left")
    return _render_parts(union_all(short_df, long_df), template)


def _number_messages_local(messages: DataFrame) -> DataFrame:
    position = (
        F.row_number().over(Window.partitionBy("dialogue").orderBy(*_MESSAGE_COLUMNS))
        - 1
    )
    return messages.repartition("dialogue").distinct().withColumn("position", position)


def _number_messages_distributed(messages: DataFrame) -> DataFrame:
    n_slices = partition_count_for_cores(messages.sparkSession, per_core=2)
    sliced_df = assign_range_slices(
        messages.distinct(), ["dialogue", *_MESSAGE_COLUMNS], n_slices
    )
    return add_row_numbers_by_key(sliced_df, ["dialogue"], "position", "n_positions")


def _group_into_parts(numbered_df: DataFrame, messages_per_part: int) -> DataFrame:
    part = div(F.col("position"), messages_per_part).alias("part")
    sorted_messages = F.sort_array(F.collect_list(F.struct(*_MESSAGE_COLUMNS)))
    return numbered_df.groupBy("dialogue", "conv_id", part).agg(
        sorted_messages.alias("messages")
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    perspective = F.col("perspective")

    def apply_template(message: Column) -> Column:
        return F.struct(
            template.header(message.speaker, perspective).alias("header"),
            F.concat(message.text, F.lit(template.end)).alias("body"),
            (message.speaker == perspective).alias("is_own"),
        )

    def render_message(message: Column) -> Column:
        return F.concat(message.header, message.body, F.lit(template.separator))

    rendered_df = parts.withColumn(
        "messages", F.transform("messages", apply_template)
    ).select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        _loss_spans(F.col("messages"), len(template.separator)).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans", F.expr("0L"), lambda acc, span: acc + span.stop - span.start
    )
    return rendered_df.withColumn("n_loss_chars", n_loss_chars)


def _loss_spans(messages: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.offset + F.length(message.header)
        stop = start + F.length(message.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(message.is_own, extended_spans).otherwise(acc.spans)
        return F.struct((stop + separator_length).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, stop: long>>")
    initial_state = F.struct(F.expr("0L").alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)
