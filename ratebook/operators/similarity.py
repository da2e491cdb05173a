"""An exact set-similarity self-join that avoids comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ratebook.concurrency import default_task_count
from ratebook.frames import row_count
from ratebook.operators.ranking import add_weighted_ranks
from ratebook.scratch import materialize

# Number of hash buckets per member frequency, so that very large sets are ranked across tasks.
_NUM_SLICES = 64
_COPIES_PER_SALT = 100


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all set pairs with Jaccard similarity of at least `threshold`: set_a < set_b, shared and jaccard.

    `members` holds distinct (set_id, member) rows. Identical sets are deduplicated before the search,
    so duplicates only add the cost of their output rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(members)
    canonical_ids = materialize(_assign_canonical_ids(members))
    canonical_sets = canonical_ids.filter(col("set_id") == col("original"))
    similar_pairs = _find_similar_distinct_sets(
        members.join(canonical_sets, "set_id", "left_semi"), Fraction(str(threshold))
    )
    self_pairs = canonical_sets.select("original", "original", "size", lit(1.0)).toDF(
        *similar_pairs.columns
    )
    pairs = _expand_duplicate_pairs(similar_pairs.union(self_pairs), canonical_ids)
    return pairs.filter(
        (col("small") != col("large")) | (col("small_copy") < col("large_copy"))
    ).select(
        least("small_copy", "large_copy").alias("set_a"),
        greatest("small_copy", "large_copy").alias("set_b"),
        "shared",
        "jaccard",
    )


def _expand_duplicate_pairs(pairs: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets to all their duplicates, as `small_copy` and `large_copy`.

    The second expansion join is salted in proportion to the duplicate count, so the pairs of a heavily
    duplicated set are spread across tasks.
    """
    num_salts = ceil(col("copies") / _COPIES_PER_SALT)
    small = canonical_ids.select(
        col("original").alias("small"), col("set_id").alias("small_copy")
    )
    large = canonical_ids.select(
        col("original").alias("large"),
        col("set_id").alias("large_copy"),
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
    )
    with_counts = pairs.join(
        canonical_ids.select(col("set_id").alias("large"), "copies"), "large"
    )
    salted = with_counts.join(small, "small").withColumn(
        "salt", pmod(xxhash64("small_copy"), num_salts)
    )
    return salted.repartition(
        default_task_count(pairs.sparkSession), "large", "salt"
    ).join(large, ["large", "salt"])


def _assign_canonical_ids(members: DataFrame) -> DataFrame:
    """Map each set to the lowest ID (`original`) and count (`copies`) of sets with its size and 128-bit fingerprint."""
    fingerprint_cols = ["size", "first_hash", "second_hash"]
    fingerprints = members.groupBy("set_id").agg(
        row_count().alias("size"),
        bit_xor(xxhash64(lit(1), "member")).alias("first_hash"),
        bit_xor(xxhash64(lit(2), "member")).alias("second_hash"),
    )
    canonical_sets = fingerprints.groupBy(*fingerprint_cols).agg(
        row_count().alias("copies"), F.min("set_id").alias("original")
    )
    return fingerprints.join(materialize(canonical_sets), fingerprint_cols).select(
        "set_id", "size", "copies", "original"
    )


def _find_similar_distinct_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs of distinct sets using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    With members sorted by ascending frequency, similar sets must have overlapping prefixes.
    Very frequent members sort last and so generate few candidate pairs.
    """
    frequencies = materialize(
        members.groupBy("member").agg(row_count().alias("frequency"))
    )
    frequency_bucket = col("frequency") * _NUM_SLICES + pmod(
        xxhash64("member"), lit(_NUM_SLICES)
    )
    ranks = add_weighted_ranks(
        members.join(frequencies, "member"),
        ["set_id"],
        frequency_bucket,
        "member",
        lit(1),
    )
    size = col("group_weight")
    suffix_size = col("group_weight") - col("before")
    ranked = materialize(
        ranks.filter(col("frequency") > 1).select(
            "set_id", "member", "group_weight", "before"
        )
    )

    def select_prefix(side: str, min_ratio: Fraction) -> DataFrame:
        """Select the members whose suffix, including themselves, covers at least `min_ratio` of the set."""
        return ranked.filter(_meets_threshold(suffix_size, size, min_ratio)).select(
            "member",
            col("set_id").alias(side),
            size.alias(f"{side}_size"),
            suffix_size.alias(f"{side}_rest"),
        )

    def meets_jaccard_threshold(overlap: Column) -> Column:
        return _meets_threshold(
            overlap, col("small_size") + col("large_size") - overlap, threshold
        )

    pair_cols = ["small", "large", "small_size", "large_size"]
    candidates = (
        select_prefix("small", 2 * threshold / (1 + threshold))
        .join(select_prefix("large", threshold), "member")
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(meets_jaccard_threshold(least("small_rest", "large_rest")))
        .select(*pair_cols)
        .distinct()
    )
    overlaps = (
        candidates.join(ranked.select(col("set_id").alias("small"), "member"), "small")
        .join(
            ranked.select(col("set_id").alias("large"), "member"), ["large", "member"]
        )
        .groupBy(*pair_cols)
        .agg(row_count().alias("shared"))
    )
    jaccard = col("shared") / (col("small_size") + col("large_size") - col("shared"))
    return overlaps.filter(meets_jaccard_threshold(col("shared"))).select(
        "small", "large", "shared", jaccard.alias("jaccard")
    )


def _meets_threshold(count: Column, total_count: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total_count * threshold.numerator
