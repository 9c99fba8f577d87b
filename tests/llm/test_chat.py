"""Test that conversations round-trip through formatting and parsing. All turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from newsframe.llm.chat import ChatTemplate, conversation_digests, format_conversations
from newsframe.schemas import LONG, TEXT, record
from tests.llm.corpus import with_colliding_columns
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)

TURNS_SCHEMA = record(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)

# The markers overlap themselves and each other, and the escape is a regex metacharacter.
OVERLAPPING_MARKERS_TEMPLATE = ChatTemplate(
    "#>", ">$", "##", reserved=("$$",), escape="\\"
)


def make_turns_df(spark, turns):
    return with_colliding_columns(
        make_df(
            spark, [dict(zip(TURNS_SCHEMA.names, turn)) for turn in turns], TURNS_SCHEMA
        )
    )


def expected_digests(turns) -> list[dict]:
    sorted_turns = sorted(
        (c is None, c or 0, t is None, t or 0, role or "", text or "")
        for c, t, role, text in turns
    )
    digests = []
    for (is_null_id, conv_id), rows in groupby(sorted_turns, lambda row: row[:2]):
        messages = [row[4:] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests.append(
            {
                "conv_id": None if is_null_id else conv_id,
                "n_turns": len(messages),
                "turns_sha256": sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            }
        )
    return digests


def assert_round_trip(parts, turns, template=ChatTemplate()):
    digests = conversation_digests(parts, template).drop(
        "formatted_chars", "escaped_turns"
    )
    assert_same_rows(collect_rows(digests), expected_digests(turns))


def test_escapes_only_conflicting_turns(spark):
    turns = [(1, 1, "assistant", "a</s>"), (1, 0, "user", "<b> [x] \\")]
    parts = format_conversations(make_turns_df(spark, turns))
    (part,) = collect_rows(parts)
    assert (
        part["formatted"]
        == "[INST]user[/INST]<b> [x] \\</s>[INST]assistant[/INST]a<␛/s></s>"
    )
    assert [part["formatted"][s["start"] : s["end"]] for s in part["loss_spans"]] == [
        "a<␛/s>"
    ]
    assert part["escaped_turns"] == 1
    assert "Python" not in physical_plan(parts) and "Arrow" not in physical_plan(parts)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), OVERLAPPING_MARKERS_TEMPLATE],
    ids=["default", "tangled"],
)
def test_content_cannot_inject_markers(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"".join(template.controls),
        *[template.escape] * 4,
        "\n",
        "😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    turns = [
        (n % 300, n, rng.choice(["assistant", fuzz_text()]), fuzz_text())
        for n in range(3000)
    ]
    parts = format_conversations(
        make_turns_df(spark, turns), template, turns_per_part=1000
    )
    assert_round_trip(parts, turns, template)
    rendered = "".join(text for (text,) in collect_sorted_tuples(parts, "formatted"))
    markers = re.findall("|".join(map(re.escape, template.controls)), rendered)
    assert markers == list(template.controls[:3]) * len(turns)


def test_parser_returns_null_for_malformed_text(spark):
    valid = "[INST]user[/INST]hi</s>"
    texts = [
        valid,
        "",
        f"x{valid}",
        f"{valid}\n",
        valid[:-1],
        valid.replace("hi", "<s>"),
    ]
    rendered = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = collect_rows(rendered.select(ChatTemplate().parse("text").alias("turns")))
    assert [row["turns"] for row in parsed] == [
        [{"role": "user", "text": "hi"}],
        [],
        *[None] * 4,
    ]


def test_round_trips_sample_and_edge_case_rows(spark, data_root):
    turns = [
        tuple(row.values()) for row in read_rows(data_root / "sf0.01", "conversations")
    ]
    turns += [(-5, 0, "assistant", "twice")] * 2 + [
        (-5, 0, "assistant", "tie"),
        (-5, -1, "", ""),
    ]
    turns += [
        (-5, None, "user", "last"),
        (-6, 1, None, "who"),
        (-6, 2, "assistant", None),
    ]
    turns += [
        (None, 0, "user", "no id"),
        (None,) * 4,
        (-7, 0, "assistant", "[a <é</s>" * 100_000),
    ]
    assert_round_trip(format_conversations(make_turns_df(spark, turns)), turns)


def test_splits_long_conversation_into_parts(spark):
    turns = [(1, n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(5000)]
    parts = format_conversations(make_turns_df(spark, turns))
    assert parts.count() == 20
    assert_round_trip(parts, turns)


def test_splits_oversized_parts_caused_by_ties_and_duplicates(spark, either_scale):
    turns = [(None, n % 3, "assistant", f"no id {n}") for n in range(700)]
    turns += [(1, None, "user", f"no number</s> {n % 50}") for n in range(600)]
    turns += [(2, 4, "assistant", "again")] * 1000 + [
        (2, 3, "user", "z"),
        (2, 5, None, None),
    ]
    turns += [
        (1, 0, "user", "first"),
        (2, 300, "user", "later"),
        (3, 0, "user", "usual"),
    ]
    parts = format_conversations(make_turns_df(spark, turns))
    assert_round_trip(parts, turns)
    assert "Python" not in physical_plan(parts) and "Arrow" not in physical_plan(parts)

    piece_sizes = {}
    for conv_id, part, piece, text in collect_sorted_tuples(
        parts, "conv_id", "part", "piece", "formatted"
    ):
        assert piece == len(piece_sizes.setdefault((conv_id, part), []))
        piece_sizes[conv_id, part].append(text.count("[INST]"))
    assert piece_sizes == {
        (None, 0): [256, 256, 188],
        (1, 0): [1],
        (1, None): [256, 256, 88],
        (2, 0): [256, 256, 256, 234],
        (2, 1): [1],
        (3, 0): [1],
    }


def test_handles_empty_input(spark):
    assert_round_trip(format_conversations(make_turns_df(spark, [])), [])


@pytest.mark.parametrize(
    "fields", [{"escape": "<"}, {"role_end": "\n"}, {"reserved": ("INST",)}]
)
def test_rejects_unparseable_template(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
