"""Parse formatted conversations to verify that no turn was lost and that the loss mask is correctly aligned."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from ratebook.llm.chat import TaggedTemplate
from ratebook.llm.tasks import map_partitions, iter_tuples

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(samples: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation, using only the rendered texts and loss masks.

    `samples` is the output of `format_conversations` with `TaggedTemplate`.
    turns_sha256 covers the role and content of every parsed turn, each followed by a line feed. loss_chars and
    loss_sha256 cover the unescaped text under the loss mask. Hashing is sequential, so the samples of a
    split conversation stream through a single task in order. Unsplit conversations are not shuffled.
    """

    def compute_digests(sorted_samples: DataFrame) -> DataFrame:
        loss_turns = F.filter("turns", lambda turn: turn["loss"])
        offsets = (
            loss_turns[field].alias(field) for field in ("content_start", "content_end")
        )
        return map_partitions(
            sorted_samples.select("conv_id", "text", *offsets),
            _digest_conversations,
            _DIGEST_SCHEMA,
        )

    split_samples = samples.filter(~col("is_whole")).repartition("conv_id")
    split_samples = split_samples.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    return compute_digests(samples.filter("is_whole")).union(
        compute_digests(split_samples)
    )


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    conversations = groupby(iter_tuples(batches, "text"), itemgetter(0))
    digests = (
        (conv_id, *_digest_samples(samples)) for conv_id, samples in conversations
    )
    return (list(zip(*rows)) for rows in batched(digests, 10_000))


def _digest_samples(samples: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    template = TaggedTemplate()
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, starts, ends in samples:
        messages = template.parse(text)
        loss_text = "".join(
            template.unescape(text[start:end]) for start, end in zip(starts, ends)
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(messages)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
