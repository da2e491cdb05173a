"""Current rates, price changes and roster history, derived from successive deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import history
from ratebook.plans.current_rates import merge_by_month
from ratebook.queries.sql_terms import statement
from ratebook.sources.tables import read_table
from ratebook.sources.warehouse import Warehouse

_SERIES_KEY_SQL = "feed_folder, billing_code, billing_class, negotiated_type, service_code, provider_group_id"
_MIN_RATE_PER_DELIVERY_SQL = f"""
    SELECT {_SERIES_KEY_SQL}, delivered_at, min(rate) AS lowest FROM by_group
    WHERE provider_group_id IS NOT NULL AND rate IS NOT NULL GROUP BY ALL"""


def upsert_current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all deliveries into the current rates table in monthly batches, and return the table."""
    return merge_by_month(
        Warehouse.temporary(spark), read_table(spark, folder, "raw_rates")
    )


UPSERT_CURRENT_RATES_SQL = statement(
    f"""
    SELECT {_SERIES_KEY_SQL}, arg_max(lowest, delivered_at) AS negotiated_rate, max(delivered_at) AS delivered_at,
           min(delivered_at) AS first_delivered_at
    FROM delivered GROUP BY ALL""",
    delivered=_MIN_RATE_PER_DELIVERY_SQL,
)


def rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect price changes between successive deliveries of the same rate."""
    return history.detect_rate_changes(read_table(spark, folder, "raw_rates"))


RATE_CHANGES_SQL = statement(
    f"""
    SELECT {_SERIES_KEY_SQL}, delivered_at, lag(delivered_at) OVER series AS previous_delivered_at,
           lag(lowest) OVER series AS old_rate, lowest AS new_rate,
           100 * (new_rate - old_rate)::DOUBLE / nullif(old_rate, 0)::DOUBLE AS change_percent
    FROM delivered WINDOW series AS (PARTITION BY {_SERIES_KEY_SQL} ORDER BY delivered_at) QUALIFY old_rate <> new_rate""",
    delivered=_MIN_RATE_PER_DELIVERY_SQL,
)


def provider_roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the validity periods of each NPI's provider group memberships (SCD Type 2)."""
    periods = history.provider_roster_history(
        read_table(spark, folder, "raw_providers")
    )
    return Warehouse.temporary(spark).replace("provider_roster_history", periods)


PROVIDER_ROSTER_HISTORY_SQL = statement(
    """
    SELECT runs.provider_group_id, npi, valid_from, rosters.delivered_at AS valid_to
    FROM runs LEFT JOIN rosters ON rosters.provider_group_id = runs.provider_group_id AND roster_no = last_no + 1""",
    rosters="""
    SELECT DISTINCT provider_group_id, delivered_at,
           dense_rank() OVER (PARTITION BY provider_group_id ORDER BY delivered_at) AS roster_no
    FROM raw_providers""",
    listings="""
    SELECT *, roster_no - dense_rank() OVER (PARTITION BY provider_group_id, npi ORDER BY roster_no) AS run
    FROM by_npi JOIN rosters USING (provider_group_id, delivered_at) WHERE npi IS NOT NULL""",
    runs="""
    SELECT provider_group_id, npi, run, min(delivered_at) AS valid_from, max(roster_no) AS last_no
    FROM listings GROUP BY ALL""",
)


def npi_prices_in_force(
    spark: SparkSession, folder: str, day: date = date(2025, 7, 1)
) -> DataFrame:
    """Write and return each provider's prices as of `day`: the latest unexpired rates of its groups at that time."""
    raw_tables = (
        read_table(spark, folder, table) for table in ("raw_rates", "raw_providers")
    )
    return Warehouse.temporary(spark).replace(
        "npi_prices_in_force", history.npi_prices_in_force(*raw_tables, day)
    )


NPI_PRICES_IN_FORCE_SQL = statement(
    """
    SELECT feed_folder, billing_code, billing_class, negotiated_type, npi,
           count(DISTINCT provider_group_id) AS group_count, min(rate) AS min_rate, max(rate) AS max_rate
    FROM offers JOIN members USING (provider_group_id)
    WHERE npi IS NOT NULL AND (expires IS NULL OR expires >= DATE '2025-07-01') GROUP BY ALL""",
    offers=f"""
    SELECT * FROM by_group WHERE rate IS NOT NULL AND delivered_at < TIMESTAMP '2025-07-01'
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY {_SERIES_KEY_SQL})""",
    members="""
    SELECT provider_group_id, unnest(npi) AS npi
    FROM (SELECT * FROM raw_providers WHERE delivered_at < TIMESTAMP '2025-07-01'
          QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY provider_group_id))""",
)
