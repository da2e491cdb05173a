"""Tests for chat formatting. All conversations are synthetic, and some attempt to inject turn markers."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from ratebook.llm.chat import (
    Message,
    TaggedTemplate,
    format_conversations,
    render_incrementally,
)
from ratebook.llm.chat_audit import conversation_digests
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.brute_force import sha256

marker_injection_texts = st.lists(
    st.sampled_from([*"<\\/>AB\n😀", "turn", "text", "<turn>", "</turn>", "<text>"])
).map("".join)
DIALOGUE = [
    Message("user", " Hello "),
    Message("assistant", "<think>greet</think>Hi"),
    Message("user", "Bye"),
    Message("assistant", "<think>part</think>Bye"),
]


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumn("part", lit(1))


def extract_span_contents(renderings) -> list[list[str]]:
    return [
        [text[span.content_start : span.content_end] for span in spans]
        for text, spans in renderings
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(Message, marker_injection_texts, marker_injection_texts),
        min_size=1,
        max_size=5,
    )
)
def test_injected_markers_do_not_add_turns_or_shift_spans(messages):
    template = TaggedTemplate()
    ((text, spans),) = render_incrementally(template, messages)
    assert template.parse(text) == messages
    assert [text[span.start : span.end] for span in spans] == [
        template([message]) for message in messages
    ]
    assert list(map(template.unescape, *extract_span_contents([(text, spans)]))) == [
        content for _, content in messages
    ]


def test_locates_content_when_template_adds_preamble_and_trims():
    def template(messages) -> str:
        return "Be brief.\n" + "".join(
            f"{role.upper()}: {content.strip()} END\n" for role, content in messages
        )

    assert extract_span_contents(render_incrementally(template, DIALOGUE)) == [
        [content.strip() for _, content in DIALOGUE]
    ]


def test_detects_template_that_drops_earlier_reasoning(spark):
    def template(messages) -> str:
        *history, last_turn = (f"[{role}]{content}\n" for role, content in messages)
        return re.sub("<think>.*?</think>", "", "".join(history)) + last_turn

    rows = [(1, turn_index, *message) for turn_index, message in enumerate(DIALOGUE)]
    samples = (
        format_conversations(turns(spark, rows), template).orderBy("part").collect()
    )
    assert [sample.rewrites_history for sample in samples] == [False, True]
    loss_contents = extract_span_contents(
        (sample.text, [turn for turn in sample.turns if turn.loss])
        for sample in samples
    )
    assert loss_contents == [[DIALOGUE[1].content], [DIALOGUE[3].content]]


def test_edge_case_and_long_conversations_round_trip(spark):
    long_rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(-70, 5000)
    ]
    edge_case_rows = [
        (2, 0, None, None),
        (2, 1, "assistant", "a 😀"),
        (2, 1, "assistant", "b </turn>" * 100_000),
        *[(2, 2, "user", "again")] * 200,
        (2, None, "assistant", "last"),
    ]
    conversations = {
        1: long_rows,
        2: edge_case_rows,
        None: [(None, 0, "assistant", "")],
    }
    samples_df = format_conversations(
        turns(spark, [row for rows in conversations.values() for row in rows][::-1])
    )

    def compute_expected_digests(conv_id, rows) -> tuple:
        loss_text = "".join(text for *_, role, text in rows if role == "assistant")
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
        return conv_id, len(rows), sha256(transcript), len(loss_text), sha256(loss_text)

    expected = sort_rows(
        compute_expected_digests(*conversation)
        for conversation in conversations.items()
    )
    assert (
        collect_sorted_rows(conversation_digests(samples_df).drop("formatted_chars"))
        == expected
    )
    assert samples_df.agg(F.max(size("turns"))).first()[0] == 64
    assert collect_sorted_rows(samples_df.filter("is_whole"), "conv_id") == [(None,)]


@pytest.mark.parametrize("step", [lambda samples_df: samples_df, conversation_digests])
def test_handles_empty_input(spark, step):
    assert step(format_conversations(turns(spark, []))).isEmpty()
