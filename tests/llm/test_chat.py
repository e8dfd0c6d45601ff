"""Test chat event replay and formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lapsewise.llm import queries
from lapsewise.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    audit_formatted_chats,
    events_from_turns,
    replay_events,
    format_chats,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df, measuring

EVENTS_SCHEMA = (
    "conv_id long, message_no long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def test_formats_event_log_with_loss_spans(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "What?"),
        (1, 0, 4, "edit", None, "Hello </s>"),
        (1, 1, 5, "regenerate", None, "Hi"),
        (1, 1, 7, "delta", None, "!"),
        (1, 1, 6, "delta", None, " 🙂"),
        (1, 1, 6, "delta", None, " 🙂"),
        (1, 2, 8, "message", "user", "Oops"),
        (1, 2, 9, "delete", None, None),
    ]
    formatted_df = format_chats(
        make_df(spark, events, EVENTS_SCHEMA).coalesce(1), TEMPLATE
    )
    with measuring(spark) as metrics:
        (part,) = formatted_df.collect()
    assert part.formatted == "<|user|>\nHello <\\/s></s>\n<|assistant|>\nHi 🙂!</s>\n"
    assert [
        part.formatted[start : start + length] for start, length in part.loss_spans
    ] == ["Hi 🙂!"]
    assert metrics["shuffled"] == len(events) and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(formatted_df)
    )
    (turn_end_part,) = format_chats(
        make_df(spark, events, EVENTS_SCHEMA), ChatTemplate(train_on_turn_end=True)
    ).collect()
    assert sum(turn_end_part.loss_spans[0]) == len(part.formatted)


def test_replay_events_matches_sequential_replay(spark, as_if_large):
    rng, events, texts, roles, deleted_keys = (
        random.Random(0),
        [],
        defaultdict(str),
        {},
        set(),
    )
    for seq in range(3_000):
        key, (kind,) = (rng.randrange(60), rng.randrange(-5, 15)), rng.choices(
            EVENT_KINDS, [8, 1, 1, 8, 1]
        )
        role, text = rng.choice([None, None, "user", "assistant"]), rng.choice(
            [None, "a", f" {seq}"]
        )
        events += [(*key, seq, kind, role, text)] * rng.randint(1, 2)
        roles[key], texts[key] = role or roles.get(key, ""), (
            texts[key] if kind == "delta" else ""
        ) + (text or "")
        if kind != "delta":
            deleted_keys = (
                deleted_keys | {key} if kind == "delete" else deleted_keys - {key}
            )
        if kind in ("edit", "regenerate"):
            deleted_keys |= {
                other_key
                for other_key in texts
                if other_key[0] == key[0] and other_key > key
            }
    rng.shuffle(events)
    expected = [
        (key[0], key[1] // 4, key[1], roles[key], text)
        for key, text in texts.items()
        if key not in deleted_keys
    ]
    assert_rows_equal(
        replay_events(make_df(spark, events, EVENTS_SCHEMA), messages_per_part=4),
        expected,
    )
    assert min(len(expected), len(deleted_keys)) > 300


def test_event_log_job_drops_stale_turns_after_edit(spark, tmp_path):
    turns = [
        ("user", "2+2?"),
        ("assistant", "4"),
        ("user", "double it"),
        ("assistant", "8"),
    ]
    events = [(1, i, i, "message", *turn) for i, turn in enumerate(turns)]
    events += [
        (1, 0, 4, "edit", None, "Capital of France?"),
        (1, 1, 5, "regenerate", None, "Paris"),
    ]
    make_df(spark, events, EVENTS_SCHEMA).write.parquet(
        f"{tmp_path}/chat_events.parquet"
    )
    (chat,) = queries.chat_log_training_text(spark, str(tmp_path)).collect()
    assert (
        chat.formatted == "<|user|>\nCapital of France?</s>\n<|assistant|>\nParis</s>\n"
    )


def test_completed_turns_are_shuffled_once(spark):
    turns_df = spark.range(900).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    with measuring(spark) as metrics:
        assert (
            len(
                format_chats(
                    events_from_turns(turns_df), TEMPLATE, messages_per_part=None
                ).collect()
            )
            == 8
        )
    assert 900 <= metrics["shuffled"] < 1_100


def test_escaping_round_trips_and_prevents_control_string_injection(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.control_strings,
        *"<>|\\[]/s\n$",
        "INST]",
        "/s>",
        "assistant",
    ]
    rows = [
        (i, 0, *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in "rt"))
        for i in range(3_000)
    ]
    parts_df = format_chats(
        events_from_turns(make_df(spark, rows, TURNS_SCHEMA)), TEMPLATE
    )
    parsed_rows = parts_df.select(
        "conv_id", "formatted", TEMPLATE.parse(F.col("formatted"))
    ).collect()
    assert len(parsed_rows) == len(rows)
    for conv_id, formatted, turns in parsed_rows:
        assert list(map(tuple, turns)) == [rows[conv_id][2:]]
        role, text = formatted.removeprefix("<|").removesuffix("</s>\n").split("|>\n")
        assert not any(
            control in role or control in text for control in TEMPLATE.control_strings
        )


@pytest.mark.parametrize("reserved", ["#", "a\\b", "<<SYS>>", "x<|y"])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))


def test_handles_edge_case_turns_and_multipart_conversations(spark, as_if_large):
    ordered_turns = {
        None: [(0, "user", "no id")],
        1: [
            (0, None, "who?"),
            (1, "assistant", None),
            (1, "user", "tie"),
            (2, "assistant", ""),
            (None, "user", "z"),
        ],
        2: [
            (0, "assistant", "<"),
            (0, "assistant", "<"),
            (1, "assistant", "\\/s>" + "long é " * 50_000),
        ],
        3: [(i, ("user", "assistant")[i % 2], f"[INST] {i}") for i in range(1_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ][::-1]
    conflicting_columns = dict.fromkeys(
        ["part", "position", "event", "start", "step", "formatted"], F.lit("mine")
    )
    events_df = events_from_turns(
        make_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns)
    ).withColumns(conflicting_columns)
    parts_df = format_chats(events_df, TEMPLATE, messages_per_part=64)
    assert max(row.n_turns for row in parts_df.collect()) == 64

    expected = []
    for conv_id, turns in ordered_turns.items():
        plain_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (plain_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert_rows_equal(
        audit_formatted_chats(parts_df, TEMPLATE).drop("formatted_chars"), expected
    )


def test_handles_edge_case_events_and_empty_input(spark):
    events = [
        (None, None, 1, "delta", None, "c"),
        (None, None, 1, "delta", None, "b"),
        (None, None, None, "message", "user", "a"),
        (None, None, 2, None, "tool", "x"),
        (None, None, 3, "typing", "tool", "x"),
    ]
    assert_rows_equal(
        replay_events(make_df(spark, events, EVENTS_SCHEMA)),
        [(None, None, None, "user", "abc")],
    )
    assert audit_formatted_chats(
        format_chats(events_from_turns(make_df(spark, [], TURNS_SCHEMA)), TEMPLATE),
        TEMPLATE,
    ).isEmpty()


def test_job_formats_conversations_table(spark, tmp_path):
    turns_df = make_df(
        spark, [(7, 1, "assistant", "Hello"), (7, 0, "user", "Hi")], TURNS_SCHEMA
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    (chat,) = queries.chat_training_text(spark, str(tmp_path)).collect()
    assert chat.formatted == "<|user|>\nHi</s>\n<|assistant|>\nHello</s>\n"
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["Hello"]
