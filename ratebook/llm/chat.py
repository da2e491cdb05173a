"""Convert conversations into training samples with a loss mask, treating the chat template as a black box.

A template is any function from a list of messages to a string. Spans are inferred from its output: a turn's span
is the text appended when the turn is added, and its content span is the part of that text that depends on
the message content.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, make_valid_utf8

from ratebook.frames import union_by_name
from ratebook.llm.tasks import SLICE_BYTES, map_partitions, iter_tuples

MAX_TURNS = 64

_SAMPLE_SCHEMA = """conv_id long, section long, part int, is_whole boolean, text string, rewrites_history boolean,
    turns array<struct<role: string, start: long, end: long, content_start: long, content_end: long, loss: boolean>>"""


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    content: str


class TurnSpan(NamedTuple):
    """Offsets of a turn and its content in the rendered text, in code points."""

    role: str
    start: int
    end: int
    content_start: int
    content_end: int


Template = Callable[[Sequence[Message]], str]


class TaggedTemplate:
    """Renders each turn as `<turn>role<text>content</turn>` followed by a line feed.

    Inside a role or content, anything that looks like one of the three tags is escaped with an extra backslash after
    its `<`. This prevents text from injecting a turn and makes `parse` the exact inverse of rendering.
    """

    _LOOKS_LIKE_TAG = re.compile(r"<(?=\\*+(?:/?turn|text)>)")
    _ESCAPED_TAG = re.compile(r"<\\(?=\\*+(?:/?turn|text)>)")
    _TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(
            f"<turn>{self.escape(role)}<text>{self.escape(content)}</turn>\n"
            for role, content in messages
        )

    def parse(self, rendered: str) -> list[Message]:
        """Parse rendered text back into messages."""
        return [
            Message(*map(self.unescape, fields))
            for fields in self._TURN.findall(rendered)
        ]

    def escape(self, text: str) -> str:
        """Escape any template tags in the text."""
        return self._LOOKS_LIKE_TAG.sub(r"<\\", text) if "<" in text else text

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._ESCAPED_TAG.sub("<", text)


def format_conversations(
    turns: DataFrame,
    template: Template = TaggedTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render `turns` (conv_id, turn, role, text) into training samples.

    A sample has conv_id, section, part, is_whole, text, rewrites_history and `turns`, an array of turn spans.
    The loss mask covers the content of the spans marked `loss`. Every input row appears exactly once, ordered
    by section and part. A sample is a whole conversation, except in two cases:

    - The conversation is long. Each section of `max_turns` turn numbers is rendered as a separate conversation
      and can run in its own task. A section with more than `max_turns` rows is split again every `max_turns` rows.
    - The template rewrites history, that is, changes earlier output when a turn is added. The output so far
      becomes a sample, so that each turn is trained on as it was first rendered, and the next sample is flagged.

    A null role or text is treated as empty. Rows with a null turn number come last, ties are broken by role and
    text, and duplicate rows become repeated turns. Rows with a null conv_id form one conversation.
    """
    turn = col("turn").cast("long")
    rows = turns.select(
        col("conv_id").cast("long"),
        call_function("div", turn, lit(max_turns)).alias("section"),
        turn,
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # A marker row with a null role sorts first in section 0 and signals that the conversation has other sections.
    split_markers = (
        rows.filter(~col("section").eqNullSafe(0))
        .select("conv_id", lit(0).alias("section"))
        .distinct()
    )
    sorted_rows = (
        union_by_name(rows, split_markers)
        .repartition("conv_id", "section")
        .sortWithinPartitions(rows.columns)
        .drop("turn")
    )
    return map_partitions(
        sorted_rows,
        partial(_format_sections, template, frozenset(loss_roles), max_turns),
        _SAMPLE_SCHEMA,
    )


def render_incrementally(
    template: Template, messages: Sequence[Message]
) -> Iterator[tuple[str, list[TurnSpan]]]:
    """Yield each rendered text with the spans of the turns that first appear in it.

    More than one text is yielded only if the template rewrites history.
    """
    previous, spans = "", []
    for index, message in enumerate(messages):
        rendered = template(messages[: index + 1])
        start = len(previous)
        if not rendered.startswith(previous):
            yield previous, spans
            spans = []
            start = _common_prefix_length(previous, rendered)
        content_start, content_end = _find_content_span(
            template, messages[:index], message.role, rendered
        )
        spans.append(
            TurnSpan(
                message.role,
                min(start, content_start),
                len(rendered),
                content_start,
                content_end,
            )
        )
        previous = rendered
    yield previous, spans


def _find_content_span(
    template: Template, history: Sequence[Message], role: str, rendered: str
) -> tuple[int, int]:
    """Return the start and end offsets of the last turn's content.

    The turn is rendered with two different placeholders. The unchanged prefix and suffix belong to the template.
    """
    probe_a, probe_b = (
        template([*history, Message(role, placeholder)]) for placeholder in "AB"
    )
    prefix = probe_a[: _common_prefix_length(probe_a, probe_b)]
    start = (
        len(prefix)
        if rendered.startswith(prefix)
        else _common_prefix_length(prefix, rendered)
    )
    reversed_suffix = commonprefix(
        [text[start:][::-1] for text in (probe_a, probe_b, rendered)]
    )
    return start, len(rendered) - len(reversed_suffix)


def _common_prefix_length(left: str, right: str) -> int:
    """Find the common prefix length by binary search, since comparing slices is far faster than a character loop."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _format_sections(
    template: Template,
    loss_roles: frozenset[str],
    max_turns: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    samples, buffered_chars = [], 0
    for key, rows in groupby(iter_tuples(batches, "text"), itemgetter(0, 1)):
        for *part_fields, text, is_rewrite, spans in _format_section(
            template, max_turns, rows
        ):
            samples.append(
                (
                    *key,
                    *part_fields,
                    text,
                    is_rewrite,
                    [(*span, span.role in loss_roles) for span in spans],
                )
            )
            buffered_chars += len(text)
            if buffered_chars >= SLICE_BYTES:
                yield list(zip(*samples))
                samples, buffered_chars = [], 0
    yield list(zip(*samples))


def _format_section(
    template: Template, max_turns: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    first_row = _, section, role, _ = next(rows)
    is_only_section = section == 0 and role is not None
    messages = (
        Message(role, text)
        for *_, role, text in chain([first_row], rows)
        if role is not None
    )
    rendered_chunks = (
        render_incrementally(template, list(chunk))
        for chunk in batched(messages, max_turns)
    )
    renderings = chain(chain.from_iterable(map(enumerate, rendered_chunks)), [None])
    for part, ((rewrite_count, (text, spans)), next_rendering) in enumerate(
        pairwise(renderings)
    ):
        yield part, is_only_section and part == 0 and next_rendering is None, text, rewrite_count > 0, spans
