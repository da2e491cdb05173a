"""Find and remove benchmark passages in training documents.

The benchmark's word n-grams (windows) are broadcast as a set of hashes. Tasks look up every window of every
document in that set. Only the hits are shuffled, then verified against the benchmark text.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    substr,
    when,
    zip_with,
)

from ratebook.frames import join_null_safe
from ratebook.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    unpack_with_text,
)
from ratebook.llm.steps import checkpoint_to_parquet, settled
from ratebook.llm.tasks import to_list_array, map_slices, broadcast_by_value
from ratebook.llm.words import ALPHANUMERIC_TABLE, Words

WINDOW_WORDS = 10
# Each window takes 8 bytes for its hash and at most 8 for the prefilter, capping a broadcast at about 64 MB.
WINDOWS_PER_BROADCAST = 4_000_000

_HIT_FIELDS = ["first_word", "end_word", "start_byte", "end_byte", "phrase"]
_SCANNED = """doc_id long, text_key long, n_words long,
    hits array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long, phrase: binary>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    windows_per_broadcast: int = WINDOWS_PER_BROADCAST,
) -> DataFrame:
    """Report the n-gram overlap between each row of `docs` and `benchmark` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is `width`
    consecutive words of an item; a shorter item is a single window. Returns doc_id, text_key, n_words, n_hit
    (the number of words covered by a matching window), item_ids (as sorted strings) and spans (sorted,
    disjoint UTF-8 byte ranges of the matched words). A benchmark with more than `windows_per_broadcast`
    distinct windows is broadcast in shards, and the documents are scanned once per shard.

    Null or empty text has no words. Duplicate rows each get a result, and duplicate items count once. An item
    with a null id still matches but is omitted from item_ids. An empty benchmark produces no matches.
    """
    items = benchmark.select(col("item_id").cast("string"), "text")
    window_schema = "item_id string, width long, fingerprint long, phrase binary"
    windows = checkpoint_to_parquet(
        map_slices(
            items, partial(_extract_item_windows, width), window_schema
        ).distinct()
    )
    scans = [
        checkpoint_to_parquet(
            map_slices(
                select_keyed_texts(docs),
                partial(_scan, broadcast_by_value(docs.sparkSession, hashes)),
                _SCANNED,
            )
        )
        for hashes in _hash_sets(windows, windows_per_broadcast)
    ]
    hits = reduce(DataFrame.union, scans).select(*ROW_KEY, inline("hits"))
    verified_hits = hits.join(windows.select("phrase", "item_id"), "phrase").drop(
        "phrase"
    )
    return join_null_safe(
        scans[0].drop("hits"), _merge_hits_per_document(verified_hits), ROW_KEY, "left"
    ).select(
        *ROW_KEY,
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window and return the rest unchanged."""
    return join_by_row_key(
        docs, _find_contaminated_spans(docs, benchmark, width), "left_anti"
    ).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with each contaminated span removed, from its first word through its last."""
    text_bytes = col("row.text").cast("binary")
    spans = col("spans")
    starts = array_prepend(spans["end_byte"], 0)
    ends = array_append(spans["start_byte"], octet_length("row.text").cast("long"))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substr(text_bytes, start + 1, end - start).cast("string"),
    )
    text = when(spans.isNull(), col("row.text")).otherwise(
        array_join(clean_segments, "")
    )
    return unpack_with_text(
        join_by_row_key(docs, _find_contaminated_spans(docs, benchmark, width)), text
    )


class _FingerprintSet:
    """Sorted fingerprints with a Bloom-style prefilter that rejects most non-members in a single lookup."""

    def __init__(self, fingerprints: np.ndarray, widths: list[int]):
        self.widths = widths
        self._sorted = np.sort(fingerprints)
        self._flags = np.zeros(max(4 << len(fingerprints).bit_length(), 1 << 18), bool)
        self._flags[fingerprints & (len(self._flags) - 1)] = True

    def find(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the given fingerprints that are in the set."""
        candidates = np.flatnonzero(self._flags[fingerprints & (len(self._flags) - 1)])
        positions = np.searchsorted(self._sorted, fingerprints[candidates], "right") - 1
        return candidates[self._sorted[positions] == fingerprints[candidates]]


def _hash_sets(windows: DataFrame, windows_per_set: int):
    n_shards = max(-(-windows.count() // windows_per_set), 1)
    for shard_id in range(n_shards):
        shard = (
            windows.filter(pmod("fingerprint", n_shards) == shard_id)
            .select("fingerprint", "width")
            .distinct()
            .toArrow()
        )
        yield _FingerprintSet(
            shard["fingerprint"].to_numpy(), shard["width"].unique().to_pylist()
        )


def _extract_item_windows(width: int, items: pa.RecordBatch) -> list:
    words = Words(items["text"], ALPHANUMERIC_TABLE)
    starts, widths = words.shingles(width)
    fingerprints = words.fingerprints(starts, widths).view(np.int64)
    return [
        items["item_id"].take(words.owners[starts]),
        widths,
        fingerprints,
        list(map(words.phrase, starts, widths)),
    ]


def _scan(hashes: Broadcast, docs: pa.RecordBatch) -> list:
    words = Words(docs["text"], ALPHANUMERIC_TABLE)
    hit_ranges = np.empty((2, 0), np.int64)
    for width in hashes.value.widths:
        starts = words.windows(width)
        starts = starts[
            hashes.value.find(words.fingerprints(starts, width).view(np.int64))
        ]
        hit_ranges = np.hstack([hit_ranges, [starts, starts + width]])
    starts, ends = hit_ranges[:, np.argsort(hit_ranges[0])]
    doc_indices = words.owners[starts]
    fields = [
        starts - words.first[doc_indices],
        ends - words.first[doc_indices],
        words.starts[starts] - words.text_starts[doc_indices],
        words.ends[ends - 1] - words.text_starts[doc_indices],
        pa.array(map(words.phrase, starts, ends - starts), pa.binary()),
    ]
    hits = to_list_array(
        pa.StructArray.from_arrays(fields, _HIT_FIELDS),
        np.bincount(doc_indices, minlength=docs.num_rows),
    )
    return [docs["doc_id"], docs["text_key"], words.counts, hits]


def _merge_hits_per_document(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping hits into spans. A hit starts a new span if no earlier hit overlaps it."""
    preceding_rows = (
        Window.partitionBy(ROW_KEY)
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = hits.withColumns(
        {
            "reach": coalesce(F.max("end_word").over(preceding_rows), lit(0)),
            "reach_byte": F.max("end_byte").over(preceding_rows),
        }
    )
    is_span_start = col("first_word") >= col("reach")
    starts = sort_array(collect_list(when(is_span_start, col("start_byte"))))
    ends = array_append(
        sort_array(collect_list(when(is_span_start, col("reach_byte")))),
        F.max("end_byte"),
    )
    return with_previous_end.groupBy(ROW_KEY).agg(
        F.sum(
            greatest(col("end_word") - greatest("first_word", "reach"), lit(0))
        ).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        arrays_zip(starts.alias("start_byte"), ends.alias("end_byte")).alias("spans"),
    )


@settled
def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    contaminated = find_contamination(docs, benchmark, width).filter(col("n_hit") > 0)
    return contaminated.select(*ROW_KEY, "spans").distinct()
