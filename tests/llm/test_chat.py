"""Tests for chat formatting and validation. All conversations are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from ordermill.llm import jobs
from ordermill.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    format_turns,
)
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql
from tests.llm.made_up import EDGE_CASE_TEXTS, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def formatted(spark, rows, template=TEMPLATE):
    conversations_df = format_conversations(table(spark, rows, TURNS_SCHEMA), template)
    parsed_df = conversations_df.withColumn(
        "turns", template.parse(conversations_df.formatted)
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_loss_mask_covers_only_assistant_content(spark):
    result = formatted(
        spark, [(1, 7, "assistant", "a\\b</turn>"), (1, 2, "user", "### hi")]
    )[1]
    assert (
        result.formatted
        == r"### user:<turn>\1hi</turn>### assistant:<turn>a\0b\3</turn>"
    )
    assert [segment.text for segment in result.segments if segment.loss] == [r"a\0b\3"]


def test_custom_template_sets_delimiters_role_order_and_loss_mask(spark):
    template = ChatTemplate(
        *("<|start|>", "\n", "<|end|>"),
        first_roles=["q"],
        next_roles={"q": ["a"]},
        last_roles=["a"],
        trained_roles=["a"],
        train_on_close=True,
    )
    result = formatted(spark, [(1, 0, "q", "x"), (1, 1, "a", "y")], template)[1]
    assert result.formatted == "<|start|>q\nx<|end|><|start|>a\ny<|end|>"
    assert [segment.text for segment in result.segments if segment.loss] == [
        "y",
        "<|end|>",
    ]
    assert (result.first_violation, result.complete) == (None, True)


@pytest.mark.parametrize("marker", ["", "##", "a\\b", "0>", " end", "turn"])
def test_rejects_ambiguous_delimiters(marker):
    with pytest.raises(ValueError, match="could be confused"):
        ChatTemplate(turn_close=marker)


def test_reports_first_invalid_role_transition(spark):
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "User",
        "-": None,
    }
    cases = {"suatau": None, "ua": None, "a": 0, "uua": 1, "uas": 2, "xa": 0, "u-a": 1}
    rows = [
        (n, k, roles[c], "") for n, case in enumerate(cases) for k, c in enumerate(case)
    ]
    result = formatted(spark, rows)
    assert [result[n].first_violation for n in range(len(cases))] == list(
        cases.values()
    )
    assert [result[n].complete for n in range(len(cases))] == [
        case[-1] == "a" for case in cases
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = ["\\", "0", "1", "3", "#", "### ", ":<turn>", "</turn>", "</tu", "\n"]
    contents = ["".join(rng.choices(fragments, k=n % 7)) for n in range(600)]
    contents += [*EDGE_CASE_TEXTS, "long </turn>" * 300_000]
    turns = list(zip(contents, reversed(contents)))
    result = formatted(spark, [(n % 50, n, *turn) for n, turn in enumerate(turns)])
    for conv_id, row in result.items():
        assert row.turns == [
            (role or "", text or "") for role, text in turns[conv_id::50]
        ]


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    turns = [
        (-1, "user", "z"),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    turns.append((None, "assistant", "a"))
    result = formatted(spark, [(None, *turn) for turn in reversed(turns)])
    assert result[None].turns == [turn[1:] for turn in turns]
    assert formatted(spark, []) == {}


def test_role_state_propagates_through_long_conversation(spark, many_tasks):
    turn_ids = [*range(-5, 3000), 10**6, 10**9, 10**12]
    rows = [
        (1, turn, ("user", "assistant")[n % 2], "") for n, turn in enumerate(turn_ids)
    ]
    rows.append((1, 10**15, rows[-1][2], ""))
    result_df = format_turns(table(spark, rows, TURNS_SCHEMA), TEMPLATE).select(
        "position", "allowed"
    )
    assert sorted(result_df.collect()) == [
        (n, n < len(turn_ids)) for n in range(len(rows))
    ]


def test_sample_conversations_match_reference_sql_without_python_udfs(spark, medium):
    audit_df = audit_conversations(jobs.chat_transcripts(spark, medium), TEMPLATE)
    assert not re.search(
        "Python|Arrow|Pandas", audit_df._jdf.queryExecution().simpleString()
    )
    assert_matches_sql(audit_df, medium, definition("conversation_digests"))
