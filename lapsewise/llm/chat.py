"""Convert chat logs to training text by replaying events into final messages and rendering them with a loss mask.

Each event has a `conv_id`, a `message_no` (the message's position in the conversation), a `seq` that orders the
events, a `kind`, and an optional `role` and `text`. The event kinds are:

- `message`: resets the message to this text;
- `edit` and `regenerate`: reset the message and branch the conversation at that point. Existing later messages were
  replies to the old text, so they are discarded unless they are also reset;
- `delta`: appends this text to the message;
- `delete`: removes the message unless a later event resets it.

This module uses only native DataFrame operations, so no Python runs on the executors.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

MESSAGES_PER_PART = 256

# Partition key: a struct of `conv_id` and `part`. Unlike its fields it is never null, so joins and windows on it
# share one shuffle.
CHAT_PART = "chat_part"

_BRANCH_SEQ_SQL = "if(kind IN ('edit', 'regenerate'), seq, NULL)"

# Bounds the absolute part index for a turns table, where `message_no` is part * 2 ** 32 plus the offset in the part.
_MAX_TURN_PARTITION = 2**28


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    If a role or text contains one of these markers (without its newline) or a `reserved` string, it is escaped by
    inserting a backslash after the first character. A backslash is also added when some are already there, which
    makes the escaping reversible. All other text is unchanged.

    Attributes:
        trained_roles: the roles whose text is included in the loss mask.
        train_on_turn_end: include `turn_end` in the loss mask, so that the model learns to stop.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        for control in self.control_strings:
            if len(control) < 2 or "\\" in control or control[0] in control[1:]:
                raise ValueError(
                    f"{control!r} needs two characters or more, no backslash, and its first only once"
                )
        for first, second in product(self.control_strings, repeat=2):
            suffixes = (first[start:] for start in range(1, len(first) - 1))
            if any(
                suffix.startswith(second) or second.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"{second!r} can begin inside {first!r}, so escaping one would hide the other"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that must be escaped in roles and message text."""
        return (
            self.turn_start.strip(),
            self.role_end.strip(),
            self.turn_end.strip(),
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, self._first_characters(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by `escape`."""
        return F.regexp_replace(text, self._first_characters() + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into an array of (`role`, `text`) structs."""

        def parse_turn(rendered: Column) -> Column:
            fields = F.split(
                F.substr(rendered, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        span_texts = F.transform(
            loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return F.array_join(F.transform(span_texts, self.unescape), "")

    def _first_characters(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self.control_strings
        )
        return f"({'|'.join(patterns)})"


def _part_index_sql(col_name: str, part_size: int) -> str:
    if part_size < 1:
        raise ValueError("a part must hold at least one message")
    return f"({col_name} - pmod({col_name}, {part_size})) div {part_size}"


def events_from_turns(
    turns_df: DataFrame, turns_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to an event log with one message per row.

    Rows are ordered by turn (nulls last), then by role and text; ties and duplicates are all retained. They are
    numbered within turn ranges, which become the log's `CHAT_PART`, so replaying it needs no additional shuffle.
    """
    part_sql = f"least(greatest({_part_index_sql('turn', turns_per_part)}, -{_MAX_TURN_PARTITION}), {_MAX_TURN_PARTITION})"
    key_sql = f"struct(conv_id, nvl2(turn, {part_sql}, {_MAX_TURN_PARTITION}) AS part) AS {CHAT_PART}"
    row_number_sql = f"row_number() OVER (PARTITION BY {CHAT_PART} ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST)"
    numbered_df = turns_df.selectExpr(key_sql, "turn", "role", "text").selectExpr(
        CHAT_PART,
        f"{CHAT_PART}.conv_id",
        f"{CHAT_PART}.part * {2**32} + {row_number_sql} - 1 AS message_no",
        "role",
        "text",
    )
    return numbered_df.withColumns(
        {"seq": F.col("message_no"), "kind": F.lit("message")}
    )


def replay_events(
    events_df: DataFrame, messages_per_part: int | None = MESSAGES_PER_PART
) -> DataFrame:
    """Return the final messages on each conversation's current branch: `CHAT_PART`, `message_no`, `role` and `text`.

    The log is partitioned by conversation, and long conversations are split into parts of consecutive message numbers
    so that none is too large for a task. If `messages_per_part` is None, the existing `CHAT_PART` column is used.
    Each message's events are sorted, and only the latest reset and subsequent deltas are collected. The role is the
    last non-null one. A message is discarded if an earlier message branches at a higher `seq` than that reset.

    Redelivered events are deduplicated. Ties in `seq` are broken by the order of `EVENT_KINDS`, then by text; a null
    `seq` sorts first. A null role or text is treated as empty, and a null `conv_id` or `message_no` as a regular key
    value. Extra columns and events with a null or unknown kind are ignored. Text is never truncated, and empty input
    produces empty output.
    """
    valid_df = events_df.filter(F.col("kind").isin(*EVENT_KINDS))
    message_keys = [CHAT_PART, "message_no"]
    if messages_per_part is not None:
        valid_df = valid_df.withColumn(
            CHAT_PART,
            F.expr(
                f"struct(conv_id, {_part_index_sql('message_no', messages_per_part)} AS part)"
            ),
        )
    event_sql = f"struct(seq, array_position(array{EVENT_KINDS}, kind) AS rank, kind, coalesce(text, '') AS text, role)"
    event_window = Window.partitionBy(*message_keys).orderBy("event")
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "repeated": F.col("event").eqNullSafe(F.lag("event").over(event_window)),
        "step": F.dense_rank().over(event_window),
        "role": F.last("event.role", ignorenulls=True).over(full_window),
        "branches_at": F.max("branches_at").over(full_window),
    }
    last_reset_step = F.expr("max(if(event.kind != 'delta', step, 1))").over(
        full_window
    )
    annotated_df = valid_df.selectExpr(
        *message_keys, f"{event_sql} AS event", f"{_BRANCH_SEQ_SQL} AS branches_at"
    ).repartition(CHAT_PART)
    annotated_df = annotated_df.withColumns(window_cols).withColumn(
        "start", last_reset_step
    )
    messages_df = (
        annotated_df.filter("NOT repeated AND step >= start")
        .groupBy(*message_keys)
        .agg(
            F.expr("coalesce(first(role), '') AS role"),
            F.expr(
                "sort_array(collect_list(struct(step, event.seq, event.kind, event.text))) AS pieces"
            ),
            F.expr("first(branches_at) AS branches_at"),
        )
    )

    preceding_window = (
        Window.partitionBy(CHAT_PART)
        .orderBy("message_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_branch_seq = F.greatest(
        "branched_before", F.max("branches_at").over(preceding_window)
    )
    joined_df = messages_df.join(
        _get_prior_branch_seqs(valid_df), CHAT_PART, "left"
    ).withColumn("last_branch", last_branch_seq)
    current_df = joined_df.filter(
        "pieces[0].kind != 'delete' AND (last_branch IS NULL OR pieces[0].seq >= last_branch)"
    )
    return current_df.selectExpr(
        *message_keys, "role", "array_join(pieces.text, '') AS text"
    )


def _get_prior_branch_seqs(events_df: DataFrame) -> DataFrame:
    """Return `branched_before`, the latest branch `seq` in a conversation's earlier parts, without reading any text."""
    parts_df = events_df.groupBy(CHAT_PART).agg(
        F.expr(f"max({_BRANCH_SEQ_SQL}) AS branches_at")
    )
    conv_window = Window.partitionBy(f"{CHAT_PART}.conv_id").orderBy(
        f"{CHAT_PART}.part"
    )
    prior_branch_seq = F.max("branches_at").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return parts_df.select(
        CHAT_PART, prior_branch_seq.alias("branched_before")
    ).dropna()


def render_messages(messages_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each part from `replay_events` as a row of `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans`.

    Each span has a zero-based `start` and a `length`, in code points within that part. Concatenating the parts in
    order gives the full conversation.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns_df = messages_df.withColumns(
        {"header": header, "body": template.escape(F.col("text"))}
    )
    turns_df = turns_df.withColumn(
        "rendered", F.concat("header", "body", F.lit(template.turn_end))
    )

    preceding_window = (
        Window.partitionBy(CHAT_PART)
        .orderBy("message_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(
        F.sum(F.length("rendered")).over(preceding_window), F.lit(0)
    ) + F.length("header")
    length = F.length("body") + (
        len(template.turn_end) if template.train_on_turn_end else 0
    )
    span = F.struct(start.cast("int").alias("start"), length.alias("length"))
    turns_df = turns_df.withColumn(
        "span", F.when(F.col("role").isin(*template.trained_roles), span)
    )

    sorted_turns = F.expr(
        "sort_array(collect_list(struct(message_no, rendered, span))) AS turns"
    )
    return (
        turns_df.groupBy(CHAT_PART)
        .agg(sorted_turns)
        .selectExpr(
            f"{CHAT_PART}.*",
            "size(turns) AS n_turns",
            "array_join(turns.rendered, '') AS formatted",
            "array_compact(turns.span) AS loss_spans",
        )
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate,
    messages_per_part: int | None = MESSAGES_PER_PART,
) -> DataFrame:
    """Apply `replay_events` and then `render_messages`, shuffling the text only once."""
    return render_messages(replay_events(events_df, messages_per_part), template)


def audit_formatted_chats(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse rendered parts and return per-conversation sizes and checksums for validation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline, and `loss_sha256` hashes the
    `masked_text`. Parts are parsed independently, but partial SHA-256 digests cannot be combined, so unlike
    formatting, this audit needs each conversation's full text in a single value.
    """
    formatted = F.col("formatted")
    parsed_df = parts_df.withColumns(
        {
            "turns": template.parse(formatted),
            "masked": template.masked_text(formatted, F.col("loss_spans")),
        }
    )
    plain_text_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    part_stats_df = parsed_df.selectExpr(
        "conv_id",
        "size(turns) n_turns",
        "length(formatted) n_chars",
        f"struct(part, {plain_text_sql} AS plain, masked) piece",
    )
    conversations_df = part_stats_df.groupBy("conv_id").agg(
        F.expr("sum(n_turns) AS n_turns"),
        F.expr("sum(n_chars) AS formatted_chars"),
        F.expr("sort_array(collect_list(piece)) AS pieces"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(pieces.plain, ''), 256) AS turns_sha256",
        "bigint(length(array_join(pieces.masked, ''))) AS loss_chars",
        "sha2(array_join(pieces.masked, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
