"""Track rate and roster history across repeated payer deliveries, which may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from ratebook.concurrency import task_count_for_rows
from ratebook.frames import row_count, total
from ratebook.functions.dates import iso_date
from ratebook.functions.names import feed_folder
from ratebook.operators.offers import (
    ITEM_KEY,
    explode_provider_references,
    filter_valid_rates,
)
from ratebook.operators.quality import percent
from ratebook.operators.reach import GroupMembership

# Successive deliveries with the same key are versions of the same rate.
SERIES_KEY = ("feed_folder", *ITEM_KEY, "service_code", "provider_group_id")

# Sort comparisons are fastest on the first column, so put the highest-cardinality column first.
_SORT_ORDER = SERIES_KEY[::-1]


def to_rate_offers(raw_rates: DataFrame) -> DataFrame:
    """Convert each valid rate to the current-rate table schema, treating it as the only delivery in its series."""
    return explode_provider_references(
        filter_valid_rates(raw_rates).withColumn("feed_folder", feed_folder())
    ).select(
        *SERIES_KEY,
        col("rate").alias("negotiated_rate"),
        "delivered_at",
        col("delivered_at").alias("first_delivered_at"),
    )


def get_latest_offers(offers: DataFrame) -> DataFrame:
    """Return the lowest rate in each series' latest delivery, along with the series' first delivery time.

    The operation is idempotent and unaffected by row order or duplicates, so it can also merge
    new offers into stored ones.
    """
    latest_offer = F.max(
        struct("delivered_at", (-col("negotiated_rate")).alias("saving"))
    )
    series = offers.groupBy(*_SORT_ORDER).agg(
        latest_offer.alias("best"), F.min("first_delivered_at").alias("first")
    )
    return series.select(
        *SERIES_KEY,
        (-col("best.saving")).alias("negotiated_rate"),
        "best.delivered_at",
        col("first").alias("first_delivered_at"),
    )


def detect_rate_changes(raw_rates: DataFrame) -> DataFrame:
    """Return the deliveries in which a series' lowest rate differs from the previous delivery.

    Offers are aggregated first, so each window partition holds only one row per delivery.
    Both steps share one shuffle, whose partition count scales with the number of offers.
    """
    offers = to_rate_offers(raw_rates).repartition(
        _estimate_offer_partitions(raw_rates), *_SORT_ORDER
    )
    deliveries = offers.groupBy(*SERIES_KEY, "delivered_at").agg(
        F.min("negotiated_rate").alias("new_rate")
    )
    series_window = Window.partitionBy(*_SORT_ORDER).orderBy("delivered_at")
    with_previous = deliveries.select(
        *SERIES_KEY,
        "delivered_at",
        lag("delivered_at").over(series_window).alias("previous_delivered_at"),
        lag("new_rate").over(series_window).alias("old_rate"),
        "new_rate",
    )
    old_rate = col("old_rate")
    new_rate = col("new_rate")
    return with_previous.filter(new_rate != old_rate).withColumn(
        "change_percent", percent(new_rate - old_rate, old_rate)
    )


def provider_roster_history(raw_providers: DataFrame) -> DataFrame:
    """Return the membership periods (SCD Type 2) per group and NPI; valid_to is null for current members.

    Each delivery is a full snapshot of the group's roster, so a period ends at the first one without the NPI.
    An NPI that leaves and rejoins has multiple periods.
    """
    with_group_id = raw_providers.filter(col("provider_group_id").isNotNull())
    roster_key = ["provider_group_id", "delivered_at"]
    next_delivered_at = lead("delivered_at").over(
        Window.partitionBy("provider_group_id").orderBy("delivered_at")
    )
    rosters = (
        with_group_id.select(*roster_key)
        .distinct()
        .withColumn("replaced_at", next_delivered_at)
    )
    members = (
        with_group_id.select(*roster_key, explode("npi").alias("npi"))
        .filter(col("npi").isNotNull())
        .distinct()
    )

    member_window = Window.partitionBy("provider_group_id", "npi").orderBy(
        "delivered_at"
    )
    is_period_start = (
        ~lag("replaced_at").over(member_window).eqNullSafe(col("delivered_at"))
    )
    is_in_next_roster = lead("delivered_at").over(member_window) == col("replaced_at")
    return (
        members.join(rosters, roster_key)
        .withColumns(
            {
                "joined_at": when(is_period_start, col("delivered_at")),
                "stays": is_in_next_roster,
            }
        )
        .withColumn("valid_from", F.max("joined_at").over(member_window))
        .filter(~col("stays").eqNullSafe(True))
        .select(
            "provider_group_id",
            "npi",
            "valid_from",
            col("replaced_at").alias("valid_to"),
        )
    )


def npi_prices_in_force(
    raw_rates: DataFrame, raw_providers: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each provider's rate range and contributing group count per payer folder and item on `as_of_date`.

    Only deliveries before that date are considered. Each series uses the unexpired rates of its latest
    delivery and never falls back to an earlier one. Group membership comes from the latest roster.
    """
    is_before_cutoff = col("delivered_at") < lit(as_of_date).cast("timestamp_ntz")
    unexpired_rate = when(
        coalesce(iso_date("expiration_date") >= as_of_date, lit(True)), col("rate")
    )
    offers = filter_valid_rates(raw_rates.filter(is_before_cutoff)).withColumns(
        {"feed_folder": feed_folder(), "rate": unexpired_rate}
    )
    # Nulls sort first, so an expired (null) rate is selected only if every rate in its delivery has expired.
    negated_min_rate, max_rate = (
        F.max(struct("delivered_at", signed_rate.alias("rate")))["rate"]
        for signed_rate in (-col("rate"), col("rate"))
    )
    partitioned_offers = explode_provider_references(offers).repartition(
        _estimate_offer_partitions(raw_rates), "provider_group_id", *ITEM_KEY
    )
    series = partitioned_offers.groupBy(*_SORT_ORDER).agg(
        (-negated_min_rate).alias("min_rate"), max_rate.alias("max_rate")
    )

    payer_item_key = ("feed_folder", *ITEM_KEY)
    range_aggs = (
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )
    group_rates = (
        series.filter(isnotnull("max_rate"))
        .groupBy("provider_group_id", *payer_item_key)
        .agg(*range_aggs)
    )
    membership = GroupMembership(
        _get_latest_members(raw_providers.filter(is_before_cutoff)), "npi"
    )
    return membership.aggregate_groups(
        group_rates,
        raw_rates,
        payer_item_key,
        [row_count().alias("group_count"), *range_aggs],
    )


def _estimate_offer_partitions(raw_rates: DataFrame) -> int:
    """Estimate the shuffle partition count from the number of offers.

    Between two shuffles, a task holds three copies of each offer in hash tables or sort buffers.
    """
    (offer_count,) = raw_rates.agg(total(array_size("provider_references"))).first()
    return task_count_for_rows(raw_rates.sparkSession, 3 * offer_count)


def _get_latest_members(raw_providers: DataFrame) -> DataFrame:
    latest_deliveries = raw_providers.groupBy("provider_group_id").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    rosters = raw_providers.join(
        latest_deliveries, latest_deliveries.columns, "left_semi"
    )
    return (
        rosters.select("provider_group_id", explode("npi").alias("npi"))
        .dropna()
        .distinct()
    )
