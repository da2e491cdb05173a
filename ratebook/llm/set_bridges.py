"""Exact set-similarity join across connected components, without materialising candidate pairs.

Similar sets in different components can share only shingles that occur in several components, and must share
one of their rarest (the prefix filter of Xiao, Wang, Lin and Yu, 2008). Most sets have too few cross-component
shingles and are pruned. Each remaining set probes the blocks of sets that contain one of its prefix shingles,
and is compared with a whole block at once.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratebook.concurrency import default_task_count
from ratebook.frames import row_count
from ratebook.llm.steps import checkpoint_to_parquet, settled
from ratebook.llm.tasks import map_partitions, counts_to_offsets

# Target number of shingles per block. A task holds one block of a neighbourhood in memory at a time.
BLOCK_SHINGLES = 200_000


@settled
def find_bridges(
    sets: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return edges (source, target) that connect components exactly as an all-pairs similarity join would.

    `sets` has doc_id, component, the distinct `shingles` and a `neighbourhood`. The neighbourhood determines
    which sets share blocks. It does not affect the result, but the join is cheapest when it groups similar sets.
    """
    prefixes = _compute_prefixes(sets, percent)
    weights = checkpoint_to_parquet(
        prefixes.groupBy("neighbourhood").agg(F.sum("size").alias("weight"))
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("weight") / block_shingles)).alias(
        "number"
    )
    block_key = struct("weight", "neighbourhood", salt)
    members = checkpoint_to_parquet(
        prefixes.join(weights, "neighbourhood").withColumn("block", block_key)
    )

    prefix_shingles = checkpoint_to_parquet(_explode_prefix_shingles(members, percent))
    only_component = when(F.min("component") == F.max("component"), F.min("component"))
    bounds = (
        F.min("size").alias("least"),
        F.max("left").alias("most"),
        only_component.alias("only_component"),
    )
    inverted_index = checkpoint_to_parquet(
        prefix_shingles.groupBy("shingle", "as_smaller", "block").agg(*bounds)
    )
    probes = prefix_shingles.withColumnRenamed("block", "home").withColumn(
        "as_smaller", ~col("as_smaller")
    )
    can_meet_threshold = (100 + percent) * least("left", "most") >= percent * (
        col("size") + col("least")
    )
    # For each pair, the set from the neighbourhood with fewer shingles is shuffled to the other set's block.
    should_probe = (col("home") <= col("block")) & ~col("component").eqNullSafe(
        col("only_component")
    )
    candidates = probes.join(inverted_index, ["shingle", "as_smaller"]).filter(
        should_probe & can_meet_threshold
    )

    block_probes = candidates.select(
        "doc_id", "block", lit(True).alias("is_guest")
    ).distinct()
    rows = (
        members.select("doc_id", "block", lit(False).alias("is_guest"))
        .union(block_probes)
        .join(sets, "doc_id")
    )
    by_block = rows.repartition(
        default_task_count(sets.sparkSession), "block"
    ).sortWithinPartitions("block", "is_guest")
    by_block = by_block.select("block", "is_guest", "component", "shingles")
    return map_partitions(
        by_block, partial(_compare_blocks, percent), "source long, target long"
    )


@settled
def _compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Count each set's cross-component shingles and take the rarest as its prefix, which any match must overlap."""
    key_columns = ("doc_id", "component", "neighbourhood")
    size = F.size("shingles").cast("long").alias("size")
    exploded = sets.select(*key_columns, size, explode("shingles").alias("shingle"))
    is_shared = (F.min("component") != F.max("component")).alias("crosses")
    shared = checkpoint_to_parquet(
        exploded.groupBy("shingle")
        .agg(row_count().alias("uses"), is_shared)
        .filter("crosses")
        .drop("crosses")
    )
    rarest_first = sort_array(collect_list(struct("uses", "shingle")))["shingle"]
    ranked = (
        exploded.join(shared, "shingle")
        .groupBy(*key_columns, "size")
        .agg(rarest_first.alias("crossing"))
    )
    prefix_length = (F.size("crossing") - ceil(col("size") * percent / 100) + 1).cast(
        "int"
    )
    prefix = F.slice("crossing", 1, prefix_length)
    return ranked.filter(prefix_length > 0).withColumns(
        {"prefix": prefix, "crossing": F.size("crossing")}
    )


def _explode_prefix_shingles(prefixes: DataFrame, percent: int) -> DataFrame:
    """Explode prefixes to one row per shingle and pair role (smaller or larger set), then apply a positional filter.

    `left` is the maximum overlap if this shingle is the rarest shared one. It must meet the threshold against
    the smallest set with the shingle in its prefix or, in the smaller role, against a set of equal size.
    """
    exploded = prefixes.select("*", posexplode("prefix").alias("place", "shingle"))
    min_sizes = checkpoint_to_parquet(
        exploded.groupBy("shingle").agg(F.min("size").alias("smallest"))
    )
    roles = exploded.join(min_sizes, "shingle").withColumn(
        "as_smaller", explode(array(lit(False), lit(True)))
    )
    max_overlap = col("crossing").cast("long") - col("place")
    min_other_size = when(col("as_smaller"), col("size")).otherwise(col("smallest"))
    candidates = roles.filter(
        (100 + percent) * max_overlap >= percent * (col("size") + min_other_size)
    )
    return candidates.select(
        "doc_id",
        "component",
        "block",
        "size",
        "shingle",
        "as_smaller",
        max_overlap.alias("left"),
    )


def _compare_blocks(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows = (
        (*keys, shingles.values.to_numpy())
        for batch in batches
        for *keys, shingles in zip(
            *(column.to_pylist() for column in batch.columns[:3]), batch["shingles"]
        )
    )
    edges = (
        edge
        for _, block_rows in groupby(rows, itemgetter(0))
        for edge in _compare_block(percent, block_rows)
    )
    return (list(zip(*edge_batch)) for edge_batch in batched(edges, 10_000))


def _compare_block(percent: int, rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    """Index a block's member sets, which must come first in `rows`, and compare each probe with all of them at once."""
    members, index = [], None
    for _, is_probe, component, shingles in rows:
        if is_probe:
            index = index or _BlockIndex(*zip(*members))
            yield from index.link(component, shingles, percent)
        else:
            members.append((component, shingles))


class _BlockIndex:
    """Index of the sets in a block. Tracks which are already connected to avoid emitting redundant edges."""

    def __init__(self, components: Sequence[int], sets: Sequence[np.ndarray]):
        self._components = np.array(components)
        self._merged_into = np.array(components)
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = counts_to_offsets(self._sizes)[:-1]
        self._known, self._codes = np.unique(np.concatenate(sets), return_inverse=True)

    def link(
        self, component: int, shingles: np.ndarray, percent: int
    ) -> list[tuple[int, int]]:
        """Merge a probe's component with those of the sets that meet the Jaccard threshold and return the new edges."""
        positions = np.searchsorted(self._known, shingles, "right") - 1
        is_shared = np.zeros(len(self._known), np.int64)
        is_shared[positions[self._known[positions] == shingles]] = 1
        overlaps = np.add.reduceat(is_shared.take(self._codes), self._starts)
        matched = np.unique(
            self._merged_into[
                (100 + percent) * overlaps >= percent * (self._sizes + len(shingles))
            ]
        )
        source = next(
            iter(self._merged_into[self._components == component].tolist()), component
        )
        self._merged_into[np.isin(self._merged_into, matched)] = source
        return [(source, target) for target in matched.tolist() if target != source]
