"""Convert multi-party dialogues into training samples, one per participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.llm.rows import text_or_empty
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import LookupTable, lookup

# ChatML special tokens.
START, END = "<|im_start|>", "<|im_end|>"
SPECIAL_TOKEN_START_PATTERN = r"<(?=\|im_(?:start|end)\|>)"
SYSTEM, UNKNOWN = "system", "unknown"
ORDER = ["unnumbered", "turn", "speaker", "text"]


def rotate_perspectives(
    turns: DataFrame, *, speaker: str = "role", part_turns: int = 512
) -> DataFrame:
    """Render each dialogue with each participant in turn as assistant and the rest as named users.

    `turns` needs `conv_id`, `turn`, `text` and the column named by `speaker`; other columns are
    ignored. The 'system' speaker keeps its role and is not a participant. To bound row size,
    dialogues longer than `part_turns` turns are split into consecutive parts, each rendered for
    the participants who speak in it.

    Returns `conv_id`, `part` (zero-based), `assistant`, the ChatML `text`, `turn_mask` (true for
    assistant turns) and `loss_spans`. Loss spans are the zero-based character ranges
    [`start`, `stop`) to train on, covering the content and end token of each assistant turn.

    Turns are ordered by number (nulls last), with ties broken by speaker and text; duplicate rows
    are kept. Null text is treated as empty, a null speaker becomes 'unknown', and turns with a null
    `conv_id` form one dialogue. A part with only system turns is rendered once, with a null
    `assistant`. To prevent turn injection, special tokens in text or names are escaped with a space
    after `<`, and line breaks in names are replaced with spaces. Empty input produces no rows.
    """
    if part_turns < 1:
        raise SettingsError("a part needs at least one turn")
    turns = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN)).alias("speaker"),
        _escape_special_tokens(text_or_empty()).alias("text"),
    )
    parts = (
        _assign_parts(turns, part_turns)
        .groupBy("dialogue", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*ORDER))).alias("turns"))
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    assistant_mask = F.transform(
        "turns.speaker", lambda name: name.eqNullSafe(F.col("assistant"))
    )
    samples = parts.withColumn("assistant", F.explode_outer(participants)).withColumns(
        {"turn_mask": assistant_mask, "messages": F.transform("turns", _format_message)}
    )
    return samples.select(
        "dialogue.conv_id",
        "part",
        "assistant",
        F.array_join("messages", "").alias("text"),
        "turn_mask",
        _compute_loss_spans(F.col("messages"), F.col("turn_mask")).alias("loss_spans"),
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add `part`. Only long dialogues need row numbering, which is distributed across tasks."""
    turn_counts = turns.groupBy("dialogue").count()
    long_dialogues = LookupTable.of(
        turn_counts.where(F.col("count") > part_turns).drop("count")
    )
    if not long_dialogues.num_bytes:
        return turns.withColumn("part", F.lit(0))
    numbered_df = with_running_totals(
        lookup(turns, long_dialogues, "dialogue", "left_semi"),
        ORDER,
        ["dialogue"],
        part=F.lit(1),
    )
    split_df = numbered_df.withColumn(
        "part", F.floor((F.col("part") - 1) / part_turns).cast("int")
    )
    unsplit_df = lookup(turns, long_dialogues, "dialogue", "left_anti").withColumn(
        "part", F.lit(0)
    )
    return unsplit_df.unionByName(split_df)


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL_TOKEN_START_PATTERN, "< ")


def _format_message(turn: Column) -> Column:
    name = _escape_special_tokens(F.translate(turn["speaker"], "\r\n", "  "))
    role = (
        F.when(turn["speaker"] == SYSTEM, SYSTEM)
        .when(turn["speaker"] == F.col("assistant"), "assistant")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.concat(F.lit(START), role, F.lit("\n"), turn["text"], F.lit(f"{END}\n"))


def _compute_loss_spans(messages: Column, mask: Column) -> Column:
    def accumulate_spans(acc: Column, index: Column) -> Column:
        end = acc["length"] + F.length(F.get(messages, index))
        start = acc["length"] + len(f"{START}assistant\n")
        span = F.struct(start.alias("start"), (end - 1).alias("stop"))
        spans = F.when(F.get(mask, index), F.array_append(acc["spans"], span))
        return F.struct(
            end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    indices = F.sequence(F.lit(0), F.size(messages) - 1)
    return F.aggregate(indices, initial_state, accumulate_spans)["spans"]
