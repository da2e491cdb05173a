"""Running totals within groups that may be too large for the single task a plain window would use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ratebook.frames import join_null_safe


def preceding_weight(keys: Sequence[str], order_col: str) -> Column:
    """Sum `weight` over the preceding rows in each group. Use only for groups known to be small."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("weight").over(window), lit(0))


def add_weighted_ranks(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_col: str, weight: Column
) -> DataFrame:
    """Add `group_weight` and `before`, the total weight preceding a row in its group by (bucket, order_col).

    Rows are ranked within their bucket, so the group-level window only sees one total per bucket.
    `df` is read twice and must be deterministic.
    """
    df = df.withColumns({"band": bucket, "weight": weight})
    bucket_keys = [*keys, "band"]
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("weight").alias("weight"))
        .select(
            *bucket_keys,
            preceding_weight(keys, "band").alias("before"),
            F.sum("weight").over(Window.partitionBy(*keys)).alias("group_weight"),
        )
    )
    with_offsets = join_null_safe(df, bucket_offsets, bucket_keys)
    return with_offsets.withColumn(
        "before", col("before") + preceding_weight(bucket_keys, order_col)
    ).drop("band")
