"""Brute-force reference implementations of the corpus operators. Documents are (doc_id, text) pairs."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return (
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        if words
        else []
    )


def find_contamination(docs, benchmark_items, width=10) -> list[tuple]:
    """Return (doc_id, word count, contaminated word count, matched item IDs) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = _WORD_PATTERN.findall((text or "").translate(_LOWER))
        for ngram in windows(words, min(width, len(words))):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in docs:
        words, matched_positions, matched_ids = (
            _WORD_PATTERN.findall((text or "").translate(_LOWER)),
            set(),
            set(),
        )
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return rows


def line_dedup(docs, min_chars=20, min_docs=3) -> list[tuple]:
    """Return (doc_id, line count, dropped line count, deduplicated text) for each document."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n") if doc_id is not None else ():
            ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return rows


def find_near_duplicates(docs, width=5, min_jaccard_percent=75) -> list[tuple]:
    """Return (doc_id, shingle count, component ID, whether it is retained) for each document."""
    shingles = {}
    for doc_id, text in docs:
        words = _WHITESPACE_TOKEN_PATTERN.findall((text or "").translate(_LOWER))
        shingles[doc_id] = set(map(hash, windows(words, min(width, len(words)))))
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(
        [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]], 2
    ):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            component[left] != component[right]
            and 100 * min_size >= min_jaccard_percent * max_size
        ):
            intersection_size = len(shingles[left] & shingles[right])
            if 100 * intersection_size >= min_jaccard_percent * (
                min_size + max_size - intersection_size
            ):
                min_label, max_label = sorted((component[left], component[right]))
                component = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id, _ in docs
    ]


def substring_dedup(docs, width=20) -> list[tuple]:
    """Return (doc_id, word count, removed word count, deduplicated text) for each document."""
    tokenized_docs = [
        (doc_id, _WHITESPACE_TOKEN_PATTERN.findall(text or "")) for doc_id, text in docs
    ]
    first_occurrence = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start, ngram in enumerate(windows(words, width)):
            first_occurrence.setdefault(ngram, (doc_id, start))
    rows = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start, ngram in enumerate(
            windows(words, width) if doc_id is not None else ()
        ):
            if first_occurrence[ngram] < (doc_id, start):
                removed_positions.update(range(start, start + width))
        retained_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), retained_text))
    return rows


def find_nearest_neighbours(vectors, every: int, k=5) -> list[tuple]:
    """Return the top-k (query_id, rank, vec_id, cosine) for each (vec_id, vector) whose ID is a multiple of `every`."""
    ids, embeddings = (np.array(column) for column in zip(*vectors))
    norms = np.sqrt((embeddings * embeddings).sum(axis=1))
    rows = []
    for query in np.flatnonzero(ids % every == 0):
        cosines = (embeddings * embeddings[query]).sum(axis=1) / (norms * norms[query])
        top_k = [
            index for index in np.lexsort((ids, -cosines))[: k + 1] if index != query
        ][:k]
        rows += [
            (ids[query], rank, ids[index], cosines[index])
            for rank, index in enumerate(top_k, 1)
        ]
    return rows
