"""Build training examples from multi-party dialogues, one per participant's perspective, in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.joins import salted_join
from signalframe.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, role, optional name, newline, content, ``end`` and ``separator``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"
    name_prefix: str = " name="

    def defuse(self, text: Column) -> Column:
        """Escape start and end markers in ``text`` with a backslash so they cannot open or close a message."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]}\\{marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """Render the header that precedes a message's content."""
        name = F.coalesce(F.concat(F.lit(self.name_prefix), message["name"]), F.lit(""))
        return F.concat(F.lit(self.start), message["role"], name, F.lit("\n"))


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each dialogue of ``(conv_id, turn, <speaker_col>, text)`` rows once per participant.

    The participant gets the assistant role and the other speakers become named users, with whitespace in names
    replaced by ``_``. ``system_speaker`` gets the system role, and a null speaker is an unnamed user. Neither counts as
    a participant, so a dialogue with only these produces no rows. Returns ``conv_id``, ``participant``, ``part``,
    ``messages``, the rendered ``text`` and the loss ``mask``: code point spans covering each assistant message's
    content and end marker. ``n_masked`` is the total length of those spans.

    To avoid collecting an arbitrarily long dialogue in one task, the output has one row per block of ``turns_per_part``
    turn numbers. A block that exceeds this size because of tied turns is split into pieces. Concatenating the texts in
    order of ``part``, a struct of ``block`` and ``piece``, gives the full dialogue. Spans are relative to their part.

    Duplicate rows are dropped. Ties on turn are broken by the CRC-32 of speaker and text, and null turns sort first.
    Null text is treated as empty, and rows with a null ``conv_id`` form a single dialogue.
    """
    df = turns.select(
        F.struct("conv_id"),
        "turn",
        F.col(speaker_col).cast("string"),
        F.coalesce("text", F.lit("")),
    )
    df = _with_partition_keys(
        df.toDF("dialogue", "turn", "speaker", "text"), turns_per_part
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "checksum", "speaker", "text"))
    )
    participants = materialize(
        df.filter(F.col("speaker") != system_speaker)
        .select("dialogue", "speaker")
        .distinct()
    )
    parts = materialize(df.select("dialogue", "place").distinct())
    participant_parts = salted_join(
        parts, participants.toDF("dialogue", "participant"), ["dialogue"], ["place"]
    )
    # The aggregation and the join share a single shuffle of the texts only if the key exactly matches its stored type.
    join_key = F.col("place").cast(parts.schema["place"].dataType)
    perspectives = (
        df.withColumn("place", join_key)
        .groupBy("place")
        .agg(sorted_turns.alias("said"))
        .join(participant_parts, "place")
    )

    def to_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == F.col("participant")
        is_system = turn["speaker"] == system_speaker
        role = (
            F.when(is_assistant, "assistant")
            .when(is_system, "system")
            .otherwise("user")
        )
        name = F.when(
            ~is_assistant & ~is_system,
            template.defuse(F.regexp_replace(turn["speaker"], r"\s", "_")),
        )
        return F.struct(
            role.alias("role"),
            name.alias("name"),
            template.defuse(turn["text"]).alias("content"),
        )

    def render_message(message: Column) -> Column:
        return F.concat(
            template.header(message),
            message["content"],
            F.lit(template.end + template.separator),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(template.header(message))
        end = start + F.length(message["content"]) + len(template.end)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
    initial_acc = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    examples = perspectives.withColumn(
        "messages", F.transform("said", to_message)
    ).select(
        "dialogue.conv_id",
        "participant",
        "place.part",
        "messages",
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        F.aggregate("messages", initial_acc, accumulate_spans)["spans"].alias("mask"),
    )
    n_masked = F.aggregate(
        "mask",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return examples.withColumn("n_masked", n_masked)


def _with_partition_keys(df: DataFrame, part_size: int) -> DataFrame:
    """Add ``checksum`` and the partition key ``place``: the dialogue and a part of at most about ``part_size`` rows."""
    checksum = F.crc32(F.concat_ws(" ", "speaker", "text"))
    df = df.withColumns(
        {"block": F.floor(F.col("turn") / part_size), "checksum": checksum}
    )
    df = df.withColumn("range", F.struct("dialogue", "block"))
    tie_counts = df.groupBy("range", "turn").agg(
        F.count_distinct("checksum").alias("ties")
    )
    block_stats = tie_counts.groupBy("range").agg(
        F.max("ties").alias("pieces"), F.sum("ties").alias("total")
    )
    oversized_blocks = materialize(
        block_stats.filter(F.col("total") > part_size).drop("total")
    )
    position = (
        F.coalesce(F.pmod("turn", F.lit(part_size)), F.lit(0))
        + F.col("checksum") / 2**32
    )
    part = F.struct(
        "block",
        F.coalesce(F.floor(position * F.col("pieces") / part_size), F.lit(0)).alias(
            "piece"
        ),
    )
    joined_df = salted_join(
        df, oversized_blocks, ["range"], ["turn", "checksum"], "left"
    )
    return joined_df.withColumn("place", F.struct("dialogue", part.alias("part")))
