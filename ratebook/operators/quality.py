"""Data quality checks: null metrics, column profiles, and invalid or conflicting values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_date,
    try_divide,
    when,
)

from ratebook.frames import row_count, union_by_name, total
from ratebook.functions.amounts import is_number, to_rate
from ratebook.functions.dates import iso_date
from ratebook.functions.json_text import classify_service_code
from ratebook.functions.names import feed_folder
from ratebook.operators.offers import (
    ITEM_KEY,
    compute_group_fan_out,
    explode_provider_references,
    filter_valid_rates,
)
from ratebook.schemas import RATE_TEXT_COLUMNS
from ratebook.sources import feeds

CONVERTED_COLUMNS = ("negotiated_rate", "expiration_date", "service_code")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage from 0 to 100, or null if the denominator is 0."""
    return try_divide(100.0 * numerator, denominator)


def count_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with `row_count` and the number of rows matching each named condition."""
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return df.agg(row_count().alias("row_count"), *counts)


def null_metrics(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute row_count, null_count and null_percent per column in one pass. Each row counts `weight` times."""
    weight = lit(1) if weight is None else weight
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            total(when(isnull(name), weight)).alias("null_count"),
        )
        for name in columns
    ]
    counts = df.agg(
        total(weight).alias("row_count"), array(*null_counts).alias("measures")
    )
    return counts.select("row_count", inline("measures")).select(
        "column_name",
        "row_count",
        "null_count",
        percent(col("null_count"), col("row_count")).alias("null_percent"),
    )


def flat_null_metrics(
    raw_rates: DataFrame, raw_providers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute `null_metrics` for the flat table's rate columns, weighting by fan-out instead of flattening."""
    not_null_flags = [when(isnotnull(name), True).alias(name) for name in columns]
    references = (
        explode_provider_references(raw_rates)
        .groupBy("provider_group_id", *not_null_flags)
        .count()
    )
    weighted = references.join(
        compute_group_fan_out(raw_providers), "provider_group_id"
    )
    return null_metrics(weighted, columns, col("count") * col("fan_out"))


def daily_null_counts(raw_rates: DataFrame) -> DataFrame:
    """Count null code types and service codes per payer folder and delivery day. Supports streaming input."""
    null_service_count = count_if(isnull("service_code"))
    by_day = raw_rates.groupBy(
        feed_folder().alias("feed_folder"),
        to_date("delivered_at").alias("delivery_day"),
    )
    return by_day.agg(
        row_count().alias("row_count"),
        count_if(isnull("billing_code_type")).alias("null_code_types"),
        null_service_count.alias("null_service_codes"),
        percent(null_service_count, row_count()).alias("null_service_percent"),
    )


def feed_column_profile(raw_rates: DataFrame) -> DataFrame:
    """Count nulls, empty strings and exact distinct values in each string column, per payer folder.

    Pre-aggregating by value avoids skew by spreading a large payer's distinct values over all tasks.
    """
    unpivoted = raw_rates.select(
        feed_folder().alias("feed_folder"),
        posexplode(array(*RATE_TEXT_COLUMNS)).alias("column_no", "value"),
    )
    value_counts = unpivoted.groupBy("feed_folder", "column_no", "value").count()
    null_count = total(when(isnull("value"), col("count")))
    column_name = get(lit(RATE_TEXT_COLUMNS), "column_no").alias("column_name")
    return value_counts.groupBy("feed_folder", column_name).agg(
        F.sum("count").alias("row_count"),
        null_count.alias("null_count"),
        total(when(col("value") == "", col("count"))).alias("empty_count"),
        percent(null_count, F.sum("count")).alias("null_percent"),
        count("value").alias("distinct_count"),
    )


def find_invalid_values(
    rates: DataFrame, columns: Sequence[str] = CONVERTED_COLUMNS, per: str = "feed_file"
) -> DataFrame:
    """Return the strings in `columns` that fail type conversion, with reason and row_count.

    Counts are grouped by the `per` column. The reasons are 'not_a_number', 'too_large',
    'not_a_date' and 'bad_json'. Nulls and blank service codes are always valid.
    """
    amount = col("negotiated_rate")
    reasons = {
        "negotiated_rate": when(
            to_rate(amount).isNull(),
            when(is_number(amount), "too_large").otherwise("not_a_number"),
        ),
        "expiration_date": when(iso_date("expiration_date").isNull(), "not_a_date"),
        "service_code": when(
            classify_service_code("service_code") == "invalid", "bad_json"
        ),
    }
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            reasons[name].alias("reason"),
        )
        for name in columns
    ]
    failures = rates.select(per, inline(array(*checks))).dropna(
        subset=["bad_value", "reason"]
    )
    return failures.groupBy(failures.columns).agg(row_count().alias("row_count"))


def rejected_feed_records(feed_records: DataFrame) -> DataFrame:
    """Return the feed records that a load would reject, with reason and field count."""
    rejects = (
        feeds.rejected(feeds.parse_records(feed.own(feed_records), feed), feed)
        for feed in feeds.FEEDS
    )
    return union_by_name(*rejects).select(
        "feed_file", "record_no", *feeds.VALIDATION_COLUMNS
    )


def conflicting_rates(raw_rates: DataFrame) -> DataFrame:
    """Find provider groups with different rates for the same item and service code within one feed file.

    Rates are compared numerically, so '10.5' and '10.50' are duplicates rather than a conflict.
    """
    keys = ("feed_file", *ITEM_KEY, "service_code", "provider_group_id")
    rate_counts = (
        explode_provider_references(filter_valid_rates(raw_rates))
        .groupBy(*keys, "rate")
        .count()
    )
    rate_ranges = rate_counts.groupBy(*keys).agg(
        row_count().alias("distinct_rates"),
        F.sum("count").alias("row_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return rate_ranges.filter(col("distinct_rates") > 1)
