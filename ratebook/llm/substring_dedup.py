"""Remove duplicate substrings from a corpus using sharded Aho-Corasick automata.

1. Fingerprint every word window to find candidate duplicate passages and their source locations.
2. Extract the source passages and compile them into one automaton per shard.
3. Stream the documents through the automata to find every exact match.

The number of shards grows with the corpus, so documents are not sent to every shard. Each excerpt is routed
to the one shard whose passages its fingerprints can match. Nothing is removed on a fingerprint match alone.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    udf,
    xxhash64,
)

from ratebook.concurrency import default_task_count
from ratebook.frames import total
from ratebook.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    unpack_with_text,
)
from ratebook.llm.recurrences import find_recurrences
from ratebook.llm.steps import checkpoint_to_parquet, settled
from ratebook.llm.tasks import map_partitions, map_slices, iter_tuples

WINDOW_WORDS = 20
# An automaton uses about 80 bytes per character, so a shard of this many words stays near 50 MB.
SHARD_WORDS = 100_000

_MAX_WORD_BYTES = 80
_EXCERPT_SCHEMA = "shard long, is_passage boolean, doc_id long, text_key long, start long, words binary"
_SPAN_SCHEMA = "doc_id long, text_key long, start long, end long"


def dedup_substrings(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from each text, keeping all columns. See `substring_report` for the rules.

    Whitespace between the remaining words is preserved, and texts without duplicates are unchanged.
    """
    remove_spans_udf = udf(_remove_spans, "string", useArrow=True)
    return unpack_with_text(
        join_by_row_key(docs, repeated_spans(docs, width)),
        remove_spans_udf("row.text", "spans"),
    )


def substring_report(
    docs: DataFrame, width: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return doc_id, n_words, n_removed and kept_text (the remaining words, space-joined) for each row of `docs`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a window of
    `width` words that also occurs earlier: in a smaller doc_id, or at a lower offset in the same document.

    Null and empty texts have no words. Duplicate rows are treated as one document and each gets the same
    result. Rows with a null doc_id are excluded from matching and keep all their words. Different texts
    should not share an id: if they do, only true duplicates are removed, but some may be missed.
    """
    docs_with_spans = join_by_row_key(
        docs.select("doc_id", "text"), repeated_spans(docs, width, shard_words)
    )
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return map_slices(
        docs_with_spans.select("doc_id", "row.text", "spans"),
        _build_report_columns,
        schema,
    )


@settled
def repeated_spans(
    docs: DataFrame, width: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return doc_id, text_key and sorted word ranges `spans` (start, end) for documents that repeat earlier text."""
    texts = select_keyed_texts(docs).filter(isnotnull("doc_id"))
    requests = _build_shard_requests(find_recurrences(texts, width), width, shard_words)
    excerpts = map_slices(
        texts.join(requests, "doc_id"),
        partial(_extract_excerpts, width),
        _EXCERPT_SCHEMA,
    )
    shards = excerpts.repartition(default_task_count(docs.sparkSession), "shard")
    spans = map_partitions(
        shards.sortWithinPartitions("shard", desc("is_passage")),
        _search_shards,
        _SPAN_SCHEMA,
    )
    return spans.groupBy(ROW_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _build_shard_requests(
    recurrences: DataFrame, width: int, shard_words: int
) -> DataFrame:
    """List the window ranges each document sends to each shard, either as source passages or as text to search."""
    sources = recurrences.select(
        "source_id", "source_page", "source_start", "windows"
    ).distinct()
    shard_count = (
        sources.select(total(col("windows") + width)).first()[0] // shard_words + 1
    )
    shard = pmod(
        xxhash64("source_id", "source_page"),
        max(shard_count, 16 * default_task_count(sources.sparkSession)),
    )

    def select_requests(
        df: DataFrame, id_col: str, start_col: str, is_passage: bool
    ) -> DataFrame:
        fields = {
            "is_passage": lit(is_passage),
            "shard": shard,
            "start": col(start_col),
        }
        fields["end"] = col(start_col) + col("windows")
        request = struct(*(value.alias(name) for name, value in fields.items()))
        return df.select(col(id_col).alias("doc_id"), request.alias("request"))

    requests = select_requests(sources, "source_id", "source_start", True).union(
        select_requests(recurrences, "doc_id", "start", False)
    )
    return checkpoint_to_parquet(
        requests.groupBy("doc_id").agg(
            sort_array(collect_set("request")).alias("requests")
        )
    )


def _extract_excerpts(width: int, docs: pa.RecordBatch) -> list:
    excerpts = []
    keys = zip(docs["doc_id"].to_pylist(), docs["text_key"].to_pylist())
    for key, words, requests in zip(
        keys, _split_words(docs["text"]), docs["requests"].to_pylist()
    ):
        for (is_passage, shard), group in groupby(
            requests, itemgetter("is_passage", "shard")
        ):
            ranges = [(request["start"], request["end"]) for request in group]
            for start, end in (
                _split_into_disjoint_ranges(ranges)
                if is_passage
                else _merge_ranges(ranges)
            ):
                if len(excerpt_words := words[start : end + width - 1]) >= width:
                    excerpts.append(
                        (shard, is_passage, *key, start, _encode_words(excerpt_words))
                    )
    return list(zip(*excerpts))


def _encode_words(words: list[bytes]) -> bytes:
    """Surround words with spaces so only whole words match. Words too long for the trie are replaced by a digest."""
    if max(map(len, words)) > _MAX_WORD_BYTES:
        words = [
            word if len(word) <= _MAX_WORD_BYTES else _digest_word(word)
            for word in words
        ]
    return b" ".join([b"", *words, b""])


def _digest_word(word: bytes) -> bytes:
    return b"\t" + hashlib.sha256(word).hexdigest().encode()


def _split_into_disjoint_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Split ranges at every endpoint, so each input range is covered by consecutive, non-overlapping intervals."""
    starts, ends = np.sort(np.array(ranges), axis=0).T
    bounds = np.union1d(starts, ends)
    open_ranges = np.searchsorted(starts, bounds, "right") - np.searchsorted(
        ends, bounds, "right"
    )
    return [
        interval
        for interval, depth in zip(pairwise(bounds.tolist()), open_ranges)
        if depth
    ]


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    shards = groupby(iter_tuples(batches, "words"), itemgetter(0))
    spans = (span for _, excerpts in shards for span in _search_shard(excerpts))
    return (list(zip(*rows)) for rows in batched(spans, 10_000))


def _search_shard(excerpts: Iterator[tuple]) -> Iterator[tuple]:
    """Build an automaton from a shard's source passages, which must come first, then search the other excerpts."""
    automaton = ahocorasick.Automaton()
    for _, is_passage, doc_id, text_key, start, words in excerpts:
        text = words.decode("latin-1")
        if is_passage:
            source = (doc_id, start, text.count(" ") - 1)
            automaton.add_word(text, min(source, automaton.get(text, source)))
        elif len(automaton):
            if automaton.kind != ahocorasick.AHOCORASICK:
                automaton.make_automaton()
            for span in _merge_ranges(
                _find_later_occurrences(automaton, text, doc_id, start)
            ):
                yield doc_id, text_key, *span


def _find_later_occurrences(
    automaton, text: str, doc_id: int, start: int
) -> Iterator[tuple[int, int]]:
    end, char_offset = start, 1
    for match_end, (source_id, source_start, length) in automaton.iter(text):
        end += text.count(" ", char_offset, match_end + 1)
        char_offset = match_end + 1
        if (source_id, source_start) < (doc_id, end - length):
            yield end - length, end


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.split()
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )


def _items_outside_spans(items: list, spans: list[dict] | None) -> list:
    retained, offset = [], 0
    for span in spans or ():
        retained += items[offset : span["start"]]
        offset = max(offset, span["end"])
    return retained + items[offset:]


def _build_report_columns(docs: pa.RecordBatch) -> list:
    rows = []
    for words, spans in zip(_split_words(docs["text"]), docs["spans"].to_pylist()):
        retained_words = _items_outside_spans(words, spans)
        rows.append(
            (len(words), len(words) - len(retained_words), b" ".join(retained_words))
        )
    return [docs["doc_id"], *zip(*rows)]


def _remove_spans(text: str | None, spans: list | None) -> str | None:
    if spans is None:
        return text
    return "".join(
        _items_outside_spans(re.findall(r"\s*+\S+|\s+", text, re.ASCII), spans)
    )
