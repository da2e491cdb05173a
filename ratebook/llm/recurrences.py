"""Find repeated word windows (n-grams) in a corpus by comparing 64-bit fingerprints.

A corpus has as many windows as words, too many to shuffle one row per window. Each slice of documents is
first deduplicated locally, which also limits skew from very common passages. Its distinct windows are then
packed into one row per hash bucket, and duplicates across slices are resolved within each bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, octet_length, pmod

from ratebook.concurrency import default_task_count
from ratebook.frames import total
from ratebook.llm.steps import checkpoint_to_parquet, settled
from ratebook.llm.tasks import (
    map_partitions,
    map_slices,
    ragged_indices,
    run_starts,
    iter_tuples,
)
from ratebook.llm.words import CASE_SENSITIVE_TABLE, Words

SLICE_BYTES = 4 << 20
# Bytes of input text per hash bucket, about a million windows.
BUCKET_BYTES = 6 << 20
# Very long source documents are processed in pages of this many windows.
PAGE_WINDOWS = 4096
# Maximum number of slices that reference one source window. Further slices reference earlier duplicates of it.
FAN_OUT = 1024

_RUNS = "doc_id long, start long, source_id long, source_start long, windows long"


@settled
def find_recurrences(texts: DataFrame, width: int) -> DataFrame:
    """Return runs that together cover every window whose fingerprint also occurs earlier in the corpus.

    Each row means that `windows` consecutive windows starting at word `start` of `doc_id` have the same
    fingerprints as those starting at word `source_start` of `source_id`. The source windows all lie on page
    `source_page` of that document.
    """
    spark = texts.sparkSession
    text_bytes = texts.select(total(octet_length("text"))).first()[0]
    num_tasks = default_task_count(spark)
    buckets = num_tasks * (text_bytes // (BUCKET_BYTES * num_tasks) + 1)
    pack = partial(_pack_slice, width, buckets)
    schema = "bucket long, is_settled boolean, table binary"
    packed = map_slices(
        texts.select("doc_id", "text"), pack, schema, max_bytes=SLICE_BYTES
    )
    bucketed = packed.repartitionById(
        num_tasks, pmod("bucket", num_tasks).cast("int")
    ).sortWithinPartitions("bucket")
    unmerged_runs = checkpoint_to_parquet(
        map_partitions(bucketed, partial(_resolve_buckets, FAN_OUT), _RUNS)
    )
    sorted_runs = unmerged_runs.repartition("doc_id").sortWithinPartitions(
        "doc_id", "start"
    )
    runs = map_partitions(
        sorted_runs, lambda batches: map(_merge_batch_runs, batches), _RUNS
    )
    return runs.withColumn("source_page", floor(col("source_start") / PAGE_WINDOWS))


def _pack_slice(width: int, buckets: int, docs: pa.RecordBatch) -> list:
    words = Words(docs["text"], CASE_SENSITIVE_TABLE)
    window_starts = words.windows(width)
    doc_indices = words.owners[window_starts]
    fingerprints = words.fingerprints(window_starts, width).view(np.int64)
    doc_ids = docs["doc_id"].to_numpy()[doc_indices]
    starts = window_starts - words.first[doc_indices]

    dupes, sources = _find_repeated_windows(
        fingerprints, doc_ids, starts, fan_out=len(window_starts) + 1
    )
    runs = _merge_adjacent_runs(
        doc_ids[dupes],
        starts[dupes],
        doc_ids[sources],
        starts[sources],
        np.ones(len(dupes), np.int64),
    )
    rows = (
        [(int(fingerprints.sum() % buckets), True, _serialise_table(np.array(runs)))]
        if len(dupes)
        else []
    )

    distinct = np.delete(np.array([fingerprints, doc_ids, starts]), dupes, axis=1)
    bucket_ids = (distinct[0] % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_starts(bucket_ids[order])
    tables = np.split(distinct.take(order, axis=1), offsets[1:], axis=1)
    rows += [
        (bucket, False, _serialise_table(table))
        for bucket, table in zip(bucket_ids[order[offsets]].tolist(), tables)
    ]
    return list(zip(*rows))


def _resolve_buckets(fan_out: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for _, bucket_rows in groupby(iter_tuples(batches, "table"), itemgetter(0)):
        tables = [np.empty((3, 0), np.int64)]
        for _, is_resolved, table in bucket_rows:
            if is_resolved:
                yield _deserialise_table(table, columns=5)
            else:
                tables.append(_deserialise_table(table, columns=3))
        fingerprints, doc_ids, starts = np.hstack(tables)
        dupes, sources = _find_repeated_windows(fingerprints, doc_ids, starts, fan_out)
        yield [
            doc_ids[dupes],
            starts[dupes],
            doc_ids[sources],
            starts[sources],
            np.ones(len(dupes), np.int64),
        ]


def _find_repeated_windows(
    fingerprints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, fan_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of duplicate windows and, for each, the index of an earlier occurrence.

    Every window except the earliest one with its fingerprint counts as a duplicate.
    """
    order = np.argsort(fingerprints)
    equals_next = np.diff(fingerprints[order]) == 0
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    indices = np.flatnonzero(is_repeated)
    indices = indices[
        np.lexsort((starts[indices], doc_ids[indices], fingerprints[indices]))
    ]
    group_starts = run_starts(fingerprints[indices])
    groups, ranks = ragged_indices(np.diff(group_starts, append=len(indices)))
    dupes = np.flatnonzero(ranks)
    dupes = dupes[np.argsort(indices[dupes])]
    return (
        indices[dupes],
        indices[group_starts[groups[dupes]] + (ranks[dupes] - 1) // fan_out],
    )


def _merge_batch_runs(runs: pa.RecordBatch) -> list:
    return _merge_adjacent_runs(*(column.to_numpy() for column in runs.columns))


def _merge_adjacent_runs(
    doc_ids, starts, source_ids, source_starts, lengths
) -> list[np.ndarray]:
    """Merge runs that are contiguous both in their document and within a single page of their source."""
    skipped = starts - (np.cumsum(lengths) - lengths)
    heads = run_starts(
        doc_ids,
        skipped,
        source_ids,
        starts - source_starts,
        source_starts // PAGE_WINDOWS,
    )
    return [
        doc_ids[heads],
        starts[heads],
        source_ids[heads],
        source_starts[heads],
        np.add.reduceat(lengths, heads),
    ]


def _serialise_table(table: np.ndarray) -> bytes:
    """Serialise 64-bit integer columns with bytes grouped by significance, so that they compress well in a shuffle."""
    return np.ascontiguousarray(table).view(np.uint8).reshape(-1, 8).T.tobytes()


def _deserialise_table(data: bytes, columns: int) -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(columns, -1)
    )
