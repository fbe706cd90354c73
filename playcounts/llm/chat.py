"""Build chat training examples from multi-party dialogues by rotating the assistant role.

Each participant in turn gets the assistant role, with the others as named users, so the model
trains on every participant's turns. Runs entirely in the JVM; single-part dialogues shuffle once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.llm.rows import save_with_row_id, with_prefix_sum
from playcounts.llm.text import let, text_or_empty
from playcounts.operators.lookup import Lookup

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role message headers, end marker and separator. ``%s`` is the speaker's name."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1_000_000,
    part_turns: int = 1_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``speaker_col`` and ``text`` once per participant.

    Returns ``conv_id``, ``part``, ``perspective`` (the assistant's speaker), the rendered ``text``,
    ``messages``, ``loss_spans`` and ``loss_chars``. Each message has ``turn``, ``speaker``,
    ``role``, and the zero-based ``start`` and ``end`` code point offsets of its content plus end
    marker. The loss mask lists these spans for assistant messages. It is computed from lengths, so
    template markers within a message cannot shift it.

    Dialogues over ``part_turns`` turns or roughly ``part_chars`` characters are split into parts,
    each rendered for its own participants. No turn is truncated or dropped.

    Turns are sorted by number (nulls last), speaker and text; duplicate rows are all rendered. Null
    text is treated as empty, and rows with a null ``conv_id`` form one dialogue. The ``system``
    speaker keeps that role and a null speaker becomes the user ``unknown``. Neither counts as a
    participant, and a part without participants yields one row with a null perspective and no loss
    spans. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < part_turns <= part_chars:
        raise ValueError("expected 0 < part_turns <= part_chars")
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.col(speaker_col).cast("string").alias("speaker"),
            text_or_empty().alias("text"),
        ).alias("said"),
    )
    speakers = F.array_distinct(F.col("dialogue.speaker"))
    participants = F.filter(speakers, lambda name: name != SYSTEM)
    perspectives = (
        _with_parts(turns, part_chars, part_turns)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("dialogue"))
        .withColumn("perspective", F.explode_outer(participants))
        .withColumn(
            "cast", F.transform("dialogue", lambda turn: _assign_roles(turn, template))
        )
    )

    suffix = F.lit(template.end + template.separator)
    rendered = F.transform(
        "cast", lambda turn: F.concat(turn["header"], turn["text"], suffix)
    )
    assistant_msgs = F.filter("messages", lambda msg: msg["role"] == "assistant")
    spans = F.transform(
        assistant_msgs, lambda msg: msg.dropFields("turn", "speaker", "role")
    )
    loss_chars = F.aggregate(
        assistant_msgs, F.lit(0), lambda acc, x: acc + x["end"] - x["start"]
    )
    return perspectives.select(
        "conv_id",
        "part",
        "perspective",
        F.array_join(rendered, "").alias("text"),
        _build_messages(F.col("cast"), template).alias("messages"),
    ).withColumns({"loss_spans": spans, "loss_chars": loss_chars.cast("long")})


def _with_parts(turns: DataFrame, part_chars: int, part_turns: int) -> DataFrame:
    """Add a ``part`` column. Only oversized dialogues are sorted, in slices, to assign parts."""
    weight = F.greatest(F.length("said.text"), F.lit(-(-part_chars // part_turns)))
    keyed = turns.withColumn(
        "dialogue", F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    )
    dialogue_sizes = keyed.groupBy("dialogue").agg(F.sum(weight).alias("load"))
    oversized = Lookup(
        dialogue_sizes.filter(F.col("load") > part_chars), "dialogue", weight="load"
    )
    first_part = F.lit(0).cast("long").alias("part")
    if not oversized.key_count:
        return turns.select("*", first_part)

    joined = oversized.join(keyed, how="left")
    within_limit = F.col("load").isNull()
    multi_part = with_prefix_sum(
        save_with_row_id(joined.filter(~within_limit)),
        weight,
        per="dialogue",
        order=["said", "row_id"],
    )
    part_index = F.floor(F.col("sum_before") / part_chars)
    single_part = joined.filter(within_limit).select(*turns.columns, first_part)
    return single_part.union(multi_part.select(*turns.columns, part_index))


def _assign_roles(turn: Column, template: ChatTemplate) -> Column:
    """Add ``role`` and ``header`` fields to a turn based on the row's ``perspective``."""

    def by_role(system: str, assistant: str, user: Column | str) -> Column:
        is_assistant = turn["speaker"] == F.col("perspective")
        return (
            F.when(turn["speaker"] == SYSTEM, system)
            .when(is_assistant, assistant)
            .otherwise(user)
        )

    # Sanitise the name so it cannot break out of its header line.
    name = F.regexp_replace(
        F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_"
    )
    header = by_role(
        template.system, template.assistant, F.format_string(template.user, name)
    )
    return turn.withField("role", by_role(SYSTEM, "assistant", "user")).withField(
        "header", header
    )


def _build_messages(turns: Column, template: ChatTemplate) -> Column:
    def get_span_end(offset: Column, turn: Column) -> Column:
        return (
            offset
            + F.length(turn["header"])
            + F.length(turn["text"])
            + len(template.end)
        )

    def append_offset(offsets: Column, turn: Column) -> Column:
        next_offset = get_span_end(F.element_at(offsets, -1), turn) + len(
            template.separator
        )
        return F.array_append(offsets, next_offset)

    def build_message(turn: Column, offset: Column) -> Column:
        return F.struct(
            *(turn[name].alias(name) for name in ("turn", "speaker", "role")),
            (offset + F.length(turn["header"])).alias("start"),
            get_span_end(offset, turn).alias("end"),
        )

    return let(
        F.aggregate(turns, F.array(F.lit(0)), append_offset),
        lambda offsets: F.transform(
            turns, lambda turn, i: build_message(turn, offsets[i])
        ),
    )
