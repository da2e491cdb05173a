"""Aggregate rates per provider, counting a rate once even if several of its groups list that provider.

Shuffling one row per rate and provider is too expensive. Instead, each provider is assigned to a bucket (`HOME`)
with a few other members of its largest group. A rate is shuffled once to each bucket containing members of its
groups, and is exploded to those members only in the task that aggregates them.

For a skewed group, exploding would still multiply many rates by many members. Rates are therefore pre-aggregated
by the most skewed group in their reference list before being exploded to that group's members.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    pmod,
    shiftleft,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ratebook.concurrency import task_count_for_rows
from ratebook.frames import union_by_name, total
from ratebook.operators.offers import explode_provider_references
from ratebook.scratch import materialize

HOME = "home"
# Aggregates are partitioned by these columns, so a later groupBy that includes them needs no shuffle.
# Both are determined by the member and the first grouping key.
PLACE = (HOME, "lane")

HOME_MEMBERS = 64
# A group is skewed if its rate count times its member count exceeds this threshold.
HEAVY_PAIRS = 50_000
# A key with more pairs than this is salted across multiple tasks.
LANE_PAIRS = 500_000
# Cap the number of groups and buckets that get skew handling, largest first, to bound driver memory.
# The rest use the regular path, which gives the same result.
MOST_SINGLED_OUT = 2_000

_GROUP = "provider_group_id"
_GROUPS = "provider_references"


class GroupMembership:
    """Bucketed provider group membership, built from distinct (provider_group_id, `member_col`) rows."""

    def __init__(self, members: DataFrame, member_col: str):
        self._member = member_col
        members = materialize(members.select(_GROUP, member_col))
        sizes = materialize(members.groupBy(_GROUP).count())
        # Pack the size into the high 32 bits and a hash into the low 32 bits to order groups by size with one value.
        rank = shiftleft("count", 32) + pmod(xxhash64(_GROUP), lit(1 << 32))
        largest_groups = (
            members.join(sizes, _GROUP)
            .groupBy(member_col)
            .agg(F.max(rank).alias("rank"))
        )
        bucket_index = pmod(
            F.hash(member_col), ceil(shiftright("rank", 32) / HOME_MEMBERS)
        )
        member_buckets = materialize(
            largest_groups.select(member_col, F.hash("rank", bucket_index).alias(HOME))
        )
        by_bucket = members.join(member_buckets, member_col).groupBy(_GROUP, HOME)
        self._parts = materialize(
            by_bucket.agg(collect_set(member_col).alias("members"))
        )

    def aggregate(
        self, rates: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Aggregate rows that have `provider_references` by member and `keys`.

        Aggregation runs in stages, so each expression must be a sum, min or max aliased to its input column.
        """
        return self.aggregate_in_place(rates, keys, agg_exprs).drop(*PLACE)

    def aggregate_in_place(
        self, rates: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Like `aggregate`, but keep the `PLACE` partitioning columns."""

        def aggregate_by(df: DataFrame, *group_cols: str) -> DataFrame:
            return df.groupBy(*group_cols, *keys).agg(*agg_exprs)

        group_buckets = self._named_parts(rates)
        members = group_buckets.drop("pairs")
        skew_weights = _collect_skewed_keys(group_buckets, _GROUP, HEAVY_PAIRS)
        by_references = _add_fingerprint(aggregate_by(rates, _GROUPS), _GROUPS)
        most_skewed_group = _max_by_weight(_GROUPS, skew_weights)
        joined = explode_provider_references(
            by_references.filter(most_skewed_group.isNull())
        ).join(members, _GROUP)
        if skew_weights:
            skewed = materialize(
                by_references.withColumn("heaviest", most_skewed_group).dropna(
                    subset="heaviest"
                )
            )
            pre_aggregated = _add_fingerprint(
                aggregate_by(skewed, "heaviest"), "heaviest"
            ).withColumnRenamed("heaviest", _GROUP)
            joined = union_by_name(
                joined,
                pre_aggregated.join(members, _GROUP),
                _join_members_outside_largest_group(skewed, members),
            )
        deduplicated = self._fan_out(
            joined.drop(_GROUP), group_buckets, keys
        ).distinct()
        return aggregate_by(deduplicated, *PLACE, self._member)

    def aggregate_groups(
        self,
        groups: DataFrame,
        rates: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate `groups` by member and `keys`. Its rows derive from `rates` and have one provider_group_id each."""
        group_buckets = self._named_parts(rates)
        exploded = self._fan_out(
            groups.join(group_buckets.drop("pairs"), _GROUP), group_buckets, keys
        )
        return (
            exploded.groupBy(*PLACE, *keys, self._member).agg(*agg_exprs).drop(*PLACE)
        )

    def _named_parts(self, rates: DataFrame) -> DataFrame:
        """Return the members and count of rate-member `pairs` per bucket for each group referenced by `rates`."""
        referenced = (
            explode_provider_references(rates)
            .groupBy(_GROUP)
            .count()
            .join(self._parts, _GROUP)
        )
        return materialize(
            referenced.withColumn("pairs", col("count") * array_size("members")).drop(
                "count"
            )
        )

    def _fan_out(
        self, df: DataFrame, group_buckets: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Repartition by bucket, then explode `members`. Skewed buckets are salted by the first key."""
        return (
            repartition_with_salt(df, HOME, keys[:1], group_buckets)
            .withColumn(self._member, explode("members"))
            .drop("members")
        )


def repartition_with_salt(
    df: DataFrame, key: str, salt_cols: Sequence[str], sizes: DataFrame
) -> DataFrame:
    """Repartition by `key` and a new salt column, `lane`, scaling the partition count to the workload.

    `sizes` holds the `pairs` counts for each `key`. Only skewed keys get multiple salts, hashed from `salt_cols`.
    """
    skewed_key_size = _lookup_literal_map(
        col(key), _collect_skewed_keys(sizes, key, LANE_PAIRS)
    )
    salt = pmod(
        F.hash(key, *salt_cols), coalesce(ceil(skewed_key_size / LANE_PAIRS), lit(1))
    )
    num_partitions = task_count_for_rows(
        df.sparkSession, sizes.agg(total("pairs")).first()[0]
    )
    return df.withColumn("lane", salt).repartition(num_partitions, key, "lane")


def _join_members_outside_largest_group(df: DataFrame, members: DataFrame) -> DataFrame:
    """Join each row to the `members` of its other groups, excluding those already in its `heaviest` group."""
    other_groups = (
        explode_provider_references(df)
        .filter(col(_GROUP) != col("heaviest"))
        .join(members, _GROUP)
    )
    covered = members.withColumnsRenamed({_GROUP: "heaviest", "members": "served"})
    remaining = coalesce(array_except("members", "served"), "members")
    return (
        other_groups.join(covered, ["heaviest", HOME], "left")
        .withColumn("members", remaining)
        .drop("heaviest", "served")
    )


def _collect_skewed_keys(sizes: DataFrame, key: str, threshold: int) -> dict:
    skewed = (
        sizes.dropna(subset=key)
        .groupBy(key)
        .agg(F.sum("pairs").alias("pairs"))
        .filter(col("pairs") > threshold)
    )
    return dict(skewed.orderBy(desc("pairs"), key).limit(MOST_SINGLED_OUT).collect())


def _lookup_literal_map(key: Column, mapping: Mapping) -> Column:
    """Return the value for `key`, or null. Literal map lookups are linear, so check set membership first."""
    if not mapping:
        return lit(None).cast("long")
    literal_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return when(key.isin(list(mapping)), element_at(literal_map, key))


def _max_by_weight(groups: str, weights: Mapping[str, int]) -> Column:
    """Return the array element with the highest weight, or null if no element has a weight."""
    if not weights:
        return lit(None).cast("string")
    candidates = F.filter(groups, lambda group: group.isin(list(weights)))
    return array_max(
        transform(
            candidates,
            lambda group: struct(
                _lookup_literal_map(group, weights), group.alias("id")
            ),
        )
    )["id"]


def _add_fingerprint(df: DataFrame, column: str) -> DataFrame:
    """Add a hash of `column` so a member's rows with equal keys and aggregates survive deduplication.

    Serializing to JSON first preserves null array elements in the hash.
    """
    return df.withColumn("source", xxhash64(to_json(struct(column))))
