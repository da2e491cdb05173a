"""Provider-level price aggregations, per NPI and per tax entity.

A rate counts once per provider, even if several of its groups list that provider (see `reach`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    exp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    ln,
    struct,
)

from ratebook.concurrency import run_concurrently
from ratebook.frames import join_null_safe, row_count
from ratebook.operators.offers import (
    MARKET_KEY,
    filter_comparable_rates,
    get_group_members,
    explode_provider_references,
    explode_valid_npis,
)
from ratebook.operators.quantiles import exact_quantiles
from ratebook.operators.reach import PLACE, GroupMembership, repartition_with_salt
from ratebook.scratch import materialize


def build_npi_membership(raw_providers: DataFrame) -> GroupMembership:
    """Build the mapping from provider groups to their well-formed NPIs across all deliveries."""
    return GroupMembership(get_group_members(raw_providers), "npi")


def payer_gaps_by_npi(raw_rates: DataFrame, raw_providers: DataFrame) -> DataFrame:
    """Return the payers with the lowest and highest mean rate per provider, code and class with multiple payers."""
    payer_rates = raw_rates.withColumnRenamed("reporting_entity_name", "payer").filter(
        col("payer") != ""
    )
    prices = filter_comparable_rates(payer_rates).withColumns(
        {"cents": (col("rate") * 100).cast("long"), "prices": lit(1)}
    )
    totals = build_npi_membership(raw_providers).aggregate_in_place(
        prices, [*MARKET_KEY, "payer"], _sum_aggregates("cents", "prices")
    )
    means = totals.withColumn("mean", col("cents") / (col("prices") * 100))
    extremes = means.groupBy(*PLACE, "npi", *MARKET_KEY).agg(
        row_count().alias("payer_count"),
        F.min(struct("mean", "payer")).alias("low"),
        F.min(struct((-col("mean")).alias("negated_mean"), "payer")).alias("high"),
    )
    low_rate = col("low.mean")
    high_rate = -col("high.negated_mean")
    return extremes.filter(col("payer_count") > 1).select(
        "npi",
        *MARKET_KEY,
        "payer_count",
        col("low.payer").alias("low_payer"),
        low_rate.alias("low_rate"),
        col("high.payer").alias("high_payer"),
        high_rate.alias("high_rate"),
        (high_rate / low_rate).alias("gap_ratio"),
    )


def tin_price_index(raw_rates: DataFrame, raw_providers: DataFrame) -> DataFrame:
    """Compute each tax entity's geometric mean ratio of rate to market median, where 1 is the market level."""
    prices = filter_comparable_rates(raw_rates).withColumns(
        {"log_rates": ln("rate"), "prices": lit(1)}
    )
    tins = (
        raw_providers.filter(col("tin_value") != "")
        .select("provider_group_id", "tin_value")
        .distinct()
    )
    medians, totals = run_concurrently(
        raw_rates.sparkSession,
        lambda: exact_quantiles(prices, MARKET_KEY, "rate", {"median": 0.5}),
        lambda: GroupMembership(tins, "tin_value").aggregate(
            prices, MARKET_KEY, _sum_aggregates("log_rates", "prices")
        ),
    )
    log_ratios = col("log_rates") - col("prices") * ln("median")
    return (
        join_null_safe(totals, medians, MARKET_KEY)
        .groupBy("tin_value")
        .agg(
            F.sum("prices").alias("price_count"),
            count_distinct("billing_code").alias("code_count"),
            exp(F.sum(log_ratios) / F.sum("prices")).alias("price_index"),
        )
    )


def npi_price_ranges(raw_rates: DataFrame, providers: GroupMembership) -> DataFrame:
    """Compute price count, range and latest delivery per NPI and code, given a `build_npi_membership` result."""
    initial_ranges = filter_comparable_rates(raw_rates).withColumns(
        {
            "price_count": lit(1),
            "min_rate": col("rate"),
            "max_rate": col("rate"),
            "last_delivered_at": col("delivered_at"),
        }
    )
    return providers.aggregate(
        initial_ranges, ["billing_code"], _rate_range_aggregates()
    )


def combine_price_ranges(ranges: DataFrame) -> DataFrame:
    """Merge partial `npi_price_ranges` results computed from disjoint sets of rates.

    Partitioning by code colocates the near-identical rows of a group's members, which improves compression.
    """
    sizes = materialize(ranges.groupBy("billing_code").agg(row_count().alias("pairs")))
    by_code = repartition_with_salt(ranges, "billing_code", ["npi"], sizes)
    return (
        by_code.groupBy("npi", "billing_code", "lane")
        .agg(*_rate_range_aggregates())
        .drop("lane")
    )


def approx_npi_reach(
    raw_rates: DataFrame, raw_providers: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate the number of distinct providers with a price, per payer and code.

    Each group's members become one HyperLogLog sketch of at most 2 ** `precision` registers, so
    rates never fan out to providers. The standard error at the default precision is about 1.2%.
    """
    keys = ("reporting_entity_name", "billing_code")
    groups = explode_valid_npis(raw_providers).groupBy("provider_group_id")
    sketches = groups.agg(hll_sketch_agg("npi", precision).alias("members"))
    referenced_groups = (
        explode_provider_references(raw_rates)
        .select(*keys, "provider_group_id")
        .distinct()
    )
    estimate = hll_sketch_estimate(hll_union_agg("members"))
    return (
        referenced_groups.join(sketches, "provider_group_id")
        .groupBy(*keys)
        .agg(estimate.alias("approx_npis"))
    )


def _sum_aggregates(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _rate_range_aggregates() -> list[Column]:
    return [
        F.sum("price_count").alias("price_count"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    ]
