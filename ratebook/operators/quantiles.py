"""Exact quantiles per group, without shuffling a whole group into one task as `percentile` does.

The first pass builds a histogram per group to find the few bins that contain the target ranks.
The second pass sorts only the values in those bins.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, signum, sqrt, when

from ratebook.frames import join_null_safe, union_by_name
from ratebook.operators.ranking import preceding_weight, add_weighted_ranks
from ratebook.scratch import materialize

# A target bin above this weight is sorted in equal-width sub-bins instead of in a single task.
LARGEST_SORTED_BIN = 2_000_000
_SLICES = 1 << 16


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: Column | None = None,
    scale: Column | None = None,
) -> DataFrame:
    """Compute each named quantile per group, plus value_count, value_min, value_max and value_sum.

    Quantile q is the value at position (n-1) * q, interpolated linearly, and is exact for decimals.
    Values must not be null; keys may be. Each row counts `weight` times. `scale` must be non-decreasing
    in the value, and its floor determines the bin; the default suits monetary amounts.
    `df` is read twice and must be deterministic.
    """
    scale = signum(value) * sqrt(F.abs(value)) if scale is None else scale
    binned = df.withColumns(
        {"bin": floor(scale), "weight": lit(1) if weight is None else weight}
    )
    bin_keys = [*keys, "bin"]
    histogram = binned.groupBy(*bin_keys).agg(
        F.sum("weight").alias("weight"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
        F.sum(col(value) * col("weight")).alias("value_sum"),
    )
    group_window = Window.partitionBy(*keys)
    summary = {
        "value_count": F.sum("weight").over(group_window),
        "value_min": F.min("value_min").over(group_window),
        "value_max": F.max("value_max").over(group_window),
        "value_sum": F.sum("value_sum").over(group_window),
    }
    is_target_bin = reduce(
        or_,
        (
            _contains_position(position)
            for q in quantiles.values()
            for position in _quantile_positions(q)
        ),
    )
    target_bins = materialize(
        histogram.withColumns(
            {"before": preceding_weight(keys, "bin"), **summary}
        ).filter(is_target_bin)
    )

    bin_offsets = target_bins.select(
        *bin_keys, col("before").alias("before_bin"), "value_count"
    )
    values = (
        join_null_safe(binned, bin_offsets, bin_keys)
        .groupBy(*bin_offsets.columns, value)
        .agg(F.sum("weight").alias("weight"))
    )
    if target_bins.filter(col("weight") > LARGEST_SORTED_BIN).isEmpty():
        values = values.withColumn("before", preceding_weight(bin_keys, value))
    else:
        values = add_weighted_ranks(
            values, bin_keys, floor(scale * _SLICES), value, col("weight")
        )
    ranked = values.withColumn("before", col("before_bin") + col("before"))
    return (
        union_by_name(ranked, target_bins.select(*keys, *summary))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_quantile(value, q).alias(name)
                for name, q in quantiles.items()
            ),
            *(F.max(name).alias(name) for name in summary),
        )
    )


def _quantile_positions(q: float) -> tuple[Column, Column]:
    """Return the floor and ceiling of (n-1) * q."""
    numerator, denominator = Decimal(str(q)).as_integer_ratio()
    scaled = f"(value_count - 1) * {numerator}"
    return expr(f"({scaled}) div {denominator}"), expr(
        f"({scaled} + {denominator - 1}) div {denominator}"
    )


def _contains_position(position: Column) -> Column:
    return position.between(col("before"), col("before") + col("weight") - 1)


def _interpolate_quantile(value: str, q: float) -> Column:
    lower, upper = (
        F.max(when(_contains_position(position), col(value)))
        for position in _quantile_positions(q)
    )
    return lower + (upper - lower) * (
        (F.max("value_count") - 1) * lit(Decimal(str(q))) % 1
    )
