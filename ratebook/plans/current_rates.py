"""Maintain the current rates table, which keeps the latest delivery of each series regardless of load order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from ratebook.operators.history import get_latest_offers, to_rate_offers
from ratebook.plans.table_changes import merge_into
from ratebook.scratch import materialize
from ratebook.sources.warehouse import Warehouse

CURRENT_RATES = "current_rates"

# Enough for nearly every payer to have a bucket of its own.
_NUM_PAYER_BUCKETS = 4096


def merge_offers(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Atomically upsert offers from `to_rate_offers` by series and return the table.

    The merge is idempotent, and an older delivery never overwrites a newer rate.
    Existing rates of payers with no incoming offers are neither read nor rewritten.
    """

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return get_latest_offers(existing.unionByName(updates))

    return merge_into(
        warehouse, CURRENT_RATES, offers, merge, "feed_folder", _NUM_PAYER_BUCKETS
    )


def merge_by_month(warehouse: Warehouse, raw_rates: DataFrame) -> DataFrame:
    """Merge a backlog one calendar month of deliveries at a time. The backlog is scanned only once."""
    month = (year("delivered_at") * 100 + F.month("delivered_at")).alias("month")
    offers = materialize(
        to_rate_offers(raw_rates).select("*", month), partition_by=("month",)
    )
    months = sorted(row.month for row in offers.select("month").distinct().collect())
    for year_month in months or [None]:
        merge_offers(warehouse, offers.filter(col("month") == year_month).drop("month"))
    return warehouse.read(CURRENT_RATES)
