"""Chat template formatting for training data, using only built-in Spark functions.

A template defines the delimiters, the roles included in the loss, and a finite-state machine whose
state is the previous role. Each turn becomes three segments: header, text and closing delimiter.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.tasks import sanitise_text

_ESCAPE = "\\"
_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Render each turn as `role_open`, the role, `role_close`, the text and `turn_close`.

    Backslashes and delimiters in roles and text are escaped as a backslash and a digit. This
    prevents delimiter injection, and `unescape` restores the original content exactly.
    """

    role_open: str = "### "
    role_close: str = ":<turn>"
    turn_close: str = "</turn>"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: Sequence[str] = ("assistant",)
    trained_roles: Sequence[str] = ("assistant",)
    train_on_close: bool = False

    def __post_init__(self) -> None:
        markers = self._reserved[1:]
        suffixes = tuple(
            marker[n:] for marker in markers for n in range(1, len(marker))
        )
        for marker in markers:
            overlaps = (
                marker.startswith(suffixes)
                or sum(marker in other for other in markers) > 1
            )
            if overlaps or not re.fullmatch(r"[^\\0-3][^\\]*", marker):
                raise ValueError(
                    f"The marker {marker!r} could be confused with escaped content."
                )

    @property
    def _reserved(self) -> list[str]:
        return [_ESCAPE, self.role_open, self.role_close, self.turn_close]

    def escape(self, content: Column) -> Column:
        for digit, reserved in enumerate(self._reserved):
            content = F.replace(content, F.lit(reserved), F.lit(f"{_ESCAPE}{digit}"))
        return content

    def unescape(self, content: Column) -> Column:
        for digit, reserved in reversed(list(enumerate(self._reserved))):
            content = F.replace(content, F.lit(f"{_ESCAPE}{digit}"), F.lit(reserved))
        return content

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Check whether `role` may follow `previous_role`, which is null for the first turn."""
        is_allowed = F.when(previous_role.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            is_allowed = is_allowed.when(
                previous_role == from_role, role.isin(*to_roles)
            )
        return is_allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of `(text, loss)` structs."""
        is_trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.role_open), self.escape(role), F.lit(self.role_close)
        )
        parts = [
            (header, F.lit(False)),
            (self.escape(text), is_trained),
            (F.lit(self.turn_close), is_trained & F.lit(self.train_on_close)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of `(role, text)` structs."""

        def parse_turn(turn: Column) -> Column:
            role_end = F.instr(turn, self.role_close)
            role = F.substring(
                turn, len(self.role_open) + 1, role_end - len(self.role_open) - 1
            )
            text = F.substr(turn, role_end + len(self.role_close))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, rf"\Q{self.turn_close}\E")
        return F.transform(F.array_remove(turns, ""), parse_turn)


def format_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, position, role, allowed, segments)`.

    `position` is zero-based and ordered by `turn` (nulls last), with ties broken by role, then text.
    `allowed` indicates whether the role transition is valid. Invalid turns and duplicate rows are
    still formatted. A null role or text is treated as empty, rows with a null `conv_id` form one
    conversation, and extra columns are ignored.

    Conversations are partitioned into blocks by turn number so that very long ones are distributed
    across tasks. Only the running turn count and last role carry over between blocks.
    """
    block_index = F.coalesce(
        F.floor(F.col("turn") / _TURNS_PER_BLOCK), F.lit(2**63 - 1)
    )
    keyed_turns = turns.select(
        F.struct("conv_id", block_index.alias("number")).alias("block"),
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    block_states = (
        keyed_turns.groupBy("block")
        .agg(F.count("*").alias("turns"), F.max(F.struct("turn", "role")).alias("last"))
        .select(
            "block",
            (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
                "earlier"
            ),
            F.lag("last.role").over(conversation_window).alias("state"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    previous_role = F.coalesce(F.lag("role").over(block_window), "state")
    return keyed_turns.join(block_states.where("earlier > 0"), "block", "left").select(
        "block.conv_id",
        (F.coalesce("earlier", F.lit(0)) + F.row_number().over(block_window) - 1).alias(
            "position"
        ),
        "role",
        template.allows(previous_role, F.col("role")).alias("allowed"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return `(conv_id, formatted, segments, first_violation, complete)` for each conversation.

    `formatted` is the concatenated text of `segments`. `first_violation` is the position of the
    first invalid role transition, or null. `complete` is true if the last role may end a conversation.
    Each conversation is collected into a single row; use `format_turns` if that would be too large.
    """
    sorted_turns = F.array_sort(F.collect_list(F.struct("position", "segments")))
    conversations = (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            F.flatten(sorted_turns["segments"]).alias("segments"),
            F.min(F.when(~F.col("allowed"), F.col("position"))).alias(
                "first_violation"
            ),
            F.max_by("role", "position").isin(*template.last_roles).alias("complete"),
        )
    )
    formatted = F.array_join("segments.text", "").alias("formatted")
    return conversations.select(
        "conv_id", formatted, "segments", "first_violation", "complete"
    )


def audit_conversations(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted `conversations` and return counts and checksums for round-trip validation.

    `turns_sha256` covers each turn's role and text, both followed by a newline. `loss_sha256`
    and `loss_chars` cover the unescaped text included in the loss.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = conversations.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": template.unescape(F.array_join(loss_texts, "")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_violation",
        "complete",
    )
