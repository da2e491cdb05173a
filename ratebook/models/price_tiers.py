"""Cluster provider groups into price tiers by their rates relative to the market."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, floor, lit

from ratebook.frames import row_count
from ratebook.models.price_levels import GROUP, log_rate_observations
from ratebook.operators.quantiles import exact_quantiles
from ratebook.scratch import materialize

_HISTOGRAM_BINS = 4096


def group_price_tiers(raw_rates: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Return each provider group's `relative_price` (1 is the market level) and `tier` (1 is the cheapest).

    A group's `standing` is the exact median of its log-rate residuals from the item means. Spark
    aggregates these medians into a fixed-size histogram, on which k-means is solved exactly. This
    avoids the poor local optima that randomly initialized k-means reaches on data with outliers.
    """
    observations = log_rate_observations(raw_rates)
    item_means = materialize(
        observations.groupBy("item").agg(avg("log_rate").alias("market"))
    )
    residuals = observations.join(item_means, "item").withColumn(
        "gap", col("log_rate") - col("market")
    )
    group_medians = materialize(
        exact_quantiles(
            residuals, [GROUP], "gap", {"standing": 0.5}, scale=col("gap") * 4
        )
    )

    min_median, max_median = (
        group_medians.agg(F.min("standing"), F.max("standing")).fillna(0.0).first()
    )
    scaled = (col("standing") - min_median) / ((max_median - min_median) or 1.0)
    binned = group_medians.withColumn("bin", floor(scaled * _HISTOGRAM_BINS))
    histogram = sorted(binned.groupBy("bin").agg(row_count(), F.sum(scaled)).collect())
    bins, counts, sums = np.array(histogram, dtype=float).reshape(-1, 3).T
    tier = lit(1).cast("long")
    for start in find_optimal_cluster_starts(counts, sums, num_tiers):
        tier += (col("bin") >= int(bins[start])).cast("long")
    return binned.select(
        GROUP, exp("standing").alias("relative_price"), tier.alias("tier")
    )


def find_optimal_cluster_starts(
    counts: np.ndarray, sums: np.ndarray, num_clusters: int
) -> list[int]:
    """Solve 1-D k-means over ordered bins and return the start index of each cluster after the first.

    Minimizing the squared error is equivalent to maximizing the total of sum^2 / count across
    clusters, which is solved by dynamic programming over the last split point.
    """
    num_bins = len(counts)
    prefix_counts = np.r_[0.0, np.cumsum(counts)]
    prefix_sums = np.r_[0.0, np.cumsum(sums)]
    best_scores = np.r_[0.0, np.full(num_bins, -np.inf)]
    backpointers = []
    for _ in range(min(num_clusters, num_bins)):
        next_scores = np.full(num_bins + 1, -np.inf)
        splits = np.zeros(num_bins + 1, dtype=int)
        for end in range(1, num_bins + 1):
            scores = best_scores[:end] + (prefix_sums[end] - prefix_sums[:end]) ** 2 / (
                prefix_counts[end] - prefix_counts[:end]
            )
            splits[end] = scores.argmax()
            next_scores[end] = scores[splits[end]]
        best_scores = next_scores
        backpointers.append(splits)
    starts, end = [], num_bins
    for splits in reversed(backpointers[1:]):
        end = int(splits[end])
        starts.append(end)
    return starts[::-1]
