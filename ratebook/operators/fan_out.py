"""Salted joins for keys with high fan-out, such as a price joined to the providers of a very large group.

Adaptive query execution splits a join by input bytes and cannot detect skew in its output. A skewed key's
members are therefore hashed into salt buckets, and its rows are replicated to every bucket. This bounds the
output per shuffled row and spreads the key across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

MEMBERS_PER_SALT = 256
# Salt only the largest keys to bound the broadcast size. The remaining keys are joined unsalted.
MAX_SALTED_KEYS = 200_000

_MEMBERS_PER_SLICE = MEMBERS_PER_SALT // 4


def join_members(
    df: DataFrame, members: DataFrame, join_key: str, weight: Column | None = None
) -> DataFrame:
    """Inner join on `join_key`, salting skewed keys. Each `members` row counts as `weight` members (default 1)."""
    key_sizes = members.groupBy(join_key).agg(
        F.sum(lit(1) if weight is None else weight).alias("size")
    )
    skewed_keys = (
        key_sizes.filter(col("size") > MEMBERS_PER_SALT)
        .orderBy(desc("size"), join_key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        skewed_keys.select(
            join_key, ceil(col("size") / MEMBERS_PER_SALT).cast("int").alias("lanes")
        )
    )
    num_salts = coalesce("lanes", lit(1))
    salted_members = members.join(salt_counts, join_key, "left").withColumn(
        "lane", pmod(F.hash(*members.columns), num_salts)
    )
    replicated_rows = df.join(salt_counts, join_key, "left").withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        replicated_rows.drop("lanes")
        .join(salted_members.drop("lanes"), [join_key, "lane"])
        .drop("lane")
    )


def join_member_lists(
    df: DataFrame, member_lists: DataFrame, join_key: str, array_column: str
) -> DataFrame:
    """Apply `join_members` to the members in `array_column`, shuffling array slices and exploding after the join."""
    slice_starts = when(
        array_size(array_column) > 0,
        sequence(lit(1), array_size(array_column), lit(_MEMBERS_PER_SLICE)),
    )
    slices = member_lists.select(
        join_key, array_column, explode(slice_starts).alias("first_member")
    )
    slices = slices.withColumn(
        array_column, F.slice(array_column, "first_member", _MEMBERS_PER_SLICE)
    )
    joined = join_members(df, slices, join_key, array_size(array_column))
    return joined.drop("first_member").withColumn(array_column, explode(array_column))
