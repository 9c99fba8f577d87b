"""Render conversations as training text, with round-trip validation to prevent turn injection.

The grammar is `(turn_start role role_end text turn_end)*`, where neither role nor text contains a
control string. Each turn is rendered unescaped, parsed back and compared with its source. If they
differ, progressively stronger escaping is applied until the turn round-trips. Uses only built-in
DataFrame functions.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import null_to_empty
from newsframe.scale.joins import running_total, skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import get_parallelism


@dataclass(frozen=True)
class ChatTemplate:
    """The three turn delimiters, additional `reserved` control strings, and the escape character.

    Unescaping drops a single escape character and turns a doubled one into a literal. The escape
    character is inserted inside a control string so that a tokenizer cannot match it either.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1:
            raise ValueError("the escape must be one character")
        if any(len(control) < 2 or self.escape in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and none may be the escape"
            )
        if any(inner in outer for inner, outer in permutations(self.controls, 2)):
            raise ValueError("no control string may hold another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. `role` and `text` must already be escaped where necessary."""
        turn_start, role_end, turn_end = map(
            F.lit, (self.turn_start, self.role_end, self.turn_end)
        )
        return F.concat(turn_start, role, role_end, text, turn_end)

    def parse(self, rendered: Column | str) -> Column:
        """Parse rendered text into an array of (`role`, `text`) structs, or null if malformed.

        All quantifiers are possessive, so the regex scans left to right without backtracking.
        """
        turn_start, role_end, turn_end, *_ = control_patterns = [
            re.escape(control) for control in self.controls
        ]
        first_chars = "".join(re.escape(control[0]) for control in self.controls)
        content_pattern = (
            f"((?:[^{first_chars}]++|(?!{'|'.join(control_patterns)}).)*+)"
        )
        turn_pattern = (
            f"{turn_start}{content_pattern}{role_end}{content_pattern}{turn_end}"
        )
        turns = F.zip_with(
            F.regexp_extract_all(rendered, F.lit(rf"(?s)\G{turn_pattern}"), 1),
            F.regexp_extract_all(rendered, F.lit(rf"(?s)\G{turn_pattern}"), 2),
            lambda role, text: _turn_struct(self.unescape(role), self.unescape(text)),
        )
        return F.when(F.rlike(rendered, F.lit(rf"(?s)\A(?:{turn_pattern})*+\z")), turns)

    def break_controls(self, content: Column) -> Column:
        """Double existing escapes, then insert one after each control string's first character."""
        insertion_pattern = "|".join(
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in self.controls
        )
        doubled = F.replace(content, F.lit(self.escape), F.lit(2 * self.escape))
        return F.regexp_replace(doubled, insertion_pattern, f"\\{self.escape}")

    def fence(self, content: Column) -> Column:
        """Escape control strings, including any the content forms with an adjacent delimiter."""
        non_escape_pattern = f"[^{re.escape(self.escape)}]"
        boundary_pattern = rf"\A(?={non_escape_pattern})|(?<={non_escape_pattern})\z"
        return F.regexp_replace(
            self.break_controls(content), boundary_pattern, f"\\{self.escape}"
        )

    def unescape(self, content: Column) -> Column:
        escape_pattern = re.escape(self.escape)
        return F.regexp_replace(content, f"{escape_pattern}({escape_pattern}?)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as `formatted` text with a loss mask.

    Each output row holds one `part` of a conversation, covering `turns_per_part` turn numbers, so
    that very long conversations are distributed across tasks. A part with more rows than that, due
    to duplicate or null turn numbers, is split into chunks numbered by `piece` from 0.
    Concatenating parts and pieces in order gives the full text. `loss_spans` cover the text of
    turns in `loss_roles`, as zero-based, end-exclusive character offsets within the row.
    `escaped_turns` is the number of turns that needed escaping.

    A null role or text is treated as ''. Null ids form one conversation, and null turn numbers form
    a conversation's last part. Ties are ordered by role and text, and duplicate rows are kept as
    repeated turns. Other columns are ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    source_df = turns_df.select(
        "conv_id",
        F.expr(f"turn div {turns_per_part}").alias("part"),
        "turn",
        _turn_struct(null_to_empty("role"), null_to_empty("text")).alias("source"),
    )
    escaped_df = _escape_until_round_trip(
        _assign_chunks(source_df, turns_per_part), template
    )
    # Most turns need no escaping, so null out the identical copy to avoid shuffling it twice.
    escaped_turn = F.nullif("written", "source").alias("escaped")
    parts_df = escaped_df.groupBy("conv_id", "part", "piece").agg(
        F.sort_array(F.collect_list(F.struct("turn", "source", escaped_turn))).alias(
            "turns"
        )
    )

    parts_df = parts_df.withColumn(
        "written", F.transform("turns", lambda t: F.nvl(t.escaped, t.source))
    )
    rendered_turns = F.transform(
        "written", lambda turn: template.render(turn.role, turn.text)
    )
    parts_df = parts_df.withColumn("formatted", F.array_join(rendered_turns, ""))
    round_trips = template.parse("formatted") == F.col("turns.source")
    round_trip_error = F.raise_error(
        F.format_string("conversation %s does not parse back", "conv_id")
    )
    loss_spans = F.filter(
        _text_spans(F.col("written"), template),
        lambda _, index: F.col("turns")[index].source.role.isin(list(loss_roles)),
    )
    return parts_df.select(
        "conv_id",
        "part",
        "piece",
        F.when(round_trips, F.col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        loss_spans.alias("loss_spans"),
        F.array_size(F.array_compact("turns.escaped")).alias("escaped_turns"),
    )


def conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation audit checksums using only the output of `format_conversations`.

    `n_turns` and `turns_sha256` (over role, line feed, text, line feed for each turn) come from
    parsing the text. `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask.
    Parts are parsed independently, but SHA-256 digests are not mergeable, so each conversation's
    hash input is concatenated in a single task.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substr("formatted", span.start + 1, span.end - span.start)
        )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    parsed_part = F.struct(
        F.isnull("part").alias("unnumbered"),
        "part",
        "piece",
        F.array_join(F.transform("parsed", serialize_turn), "").alias("listing"),
        F.array_join(F.transform("loss_spans", extract_span_text), "").alias("loss"),
    )
    conversations_df = (
        parts_df.withColumn("parsed", template.parse("formatted"))
        .groupBy("conv_id")
        .agg(
            F.sum(F.array_size("parsed")).alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sum("escaped_turns").alias("escaped_turns"),
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        )
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.listing", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )


def _assign_chunks(turns_df: DataFrame, chunk_size: int) -> DataFrame:
    """Add a `piece` column that splits each part's ordered rows into chunks of `chunk_size`.

    Only oversized parts are sorted. Duplicate rows are collapsed to a count and exploded again
    after repartitioning, so even a heavily duplicated row cannot skew a task.
    """
    keyed_df = turns_df.withColumn(
        "key", F.xxhash64("conv_id", F.isnull("conv_id"), "part")
    )
    oversized_parts_df = materialize(
        keyed_df.groupBy("key").count().filter(F.col("count") > chunk_size)
    )
    first_chunk = F.lit(0).cast("long").alias("piece")
    if oversized_parts_df.isEmpty():
        return turns_df.select("*", first_chunk)

    offsets_df = running_total(oversized_parts_df, ["key"], F.col("count"))
    offsets_df = materialize(
        offsets_df.selectExpr("key", "total - count AS part_start")
    )
    joined_df = skew_join(keyed_df, offsets_df, ["key"], "source")
    row_counts_df = (
        joined_df.filter(F.isnotnull("part_start")).groupBy(joined_df.columns).count()
    )
    end_offset = F.col("total") - F.col("part_start")
    chunk_ids = F.expr(f"sequence(start div {chunk_size}, (end - 1) div {chunk_size})")
    repeat_count = F.expr(
        f"int(least(end, (piece + 1) * {chunk_size}) - greatest(start, piece * {chunk_size}))"
    )
    chunked_df = (
        running_total(
            materialize(row_counts_df), ["key", "turn", "source"], F.col("count")
        )
        .withColumns({"start": end_offset - F.col("count"), "end": end_offset})
        .withColumn("piece", F.explode(chunk_ids))
        .repartition(get_parallelism(turns_df.sparkSession), "key", "piece")
        .withColumn("source", F.explode(F.array_repeat("source", repeat_count)))
    )
    single_chunk_df = joined_df.filter(F.isnull("part_start")).select(
        *turns_df.columns, first_chunk
    )
    return single_chunk_df.union(chunked_df.select(single_chunk_df.columns))


def _escape_until_round_trip(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add a `written` column with the least-escaped form of each `source` turn that round-trips."""
    source = F.col("source")
    written = F.col("written")
    round_trips = template.parse(
        template.render(written.role, written.text)
    ) == F.array(source)
    escape_fns: list[Callable[[Column], Column]] = [
        template.break_controls,
        template.fence,
    ]
    turns_df = turns_df.withColumn("written", source)
    for escape_fn in escape_fns:
        escaped_turn = _turn_struct(escape_fn(source.role), escape_fn(source.text))
        turns_df = turns_df.withColumn(
            "written", F.when(round_trips, written).otherwise(escaped_turn)
        )
    return turns_df


def _text_spans(escaped_turns: Column, template: ChatTemplate) -> Column:
    """Return the start and end offsets of each turn's text in the concatenated rendered output."""

    def append_span(spans: Column, turn: Column) -> Column:
        previous_end = F.try_element_at(spans, F.lit(-1)).end
        turn_start = F.coalesce(previous_end + len(template.turn_end), F.lit(0))
        start = (
            turn_start
            + len(template.turn_start + template.role_end)
            + F.length(turn.role)
        )
        end = start + F.length(turn.text)
        return F.array_append(spans, F.struct(start.alias("start"), end.alias("end")))

    return F.aggregate(
        escaped_turns,
        F.array().cast("array<struct<start: int, end: int>>"),
        append_span,
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
