"""Queries that fit a model to the raw rates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.models import local_codes, price_levels, price_tiers
from ratebook.plans import model_runs
from ratebook.queries.sql_terms import statement
from ratebook.sources.tables import read_table
from ratebook.sources.warehouse import Warehouse


def adjusted_group_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each provider group's price level, adjusted for its mix of billed items."""
    return price_levels.adjusted_group_price_levels(
        read_table(spark, folder, "raw_rates")
    )


ADJUSTED_GROUP_PRICE_LEVELS_SQL = statement(
    """
    SELECT provider_group_id, count(*) AS observations, exp(any_value(effect)) AS price_level
    FROM sweep_10 GROUP BY ALL""",
    sweep_0="SELECT item, provider_group_id, log_rate, 0::DOUBLE AS effect FROM observed",
    **{
        f"sweep_{iteration + 1}": f"""
        SELECT item, provider_group_id, log_rate, avg(log_rate - market) OVER (PARTITION BY provider_group_id) AS effect
        FROM (SELECT *, avg(log_rate - effect) OVER (PARTITION BY item) AS market FROM sweep_{iteration})"""
        for iteration in range(10)
    },
)


def group_price_tiers(
    spark: SparkSession, folder: str, num_tiers: int = 4
) -> DataFrame:
    """Cluster provider groups into price tiers by their rates relative to the market."""
    return price_tiers.group_price_tiers(
        read_table(spark, folder, "raw_rates"), num_tiers
    )


RELATIVE_GROUP_PRICES_SQL = statement(
    """
    SELECT provider_group_id, exp(median(gap)) AS relative_price
    FROM (SELECT *, log_rate - avg(log_rate) OVER (PARTITION BY item) AS gap FROM observed) GROUP BY ALL"""
)


def predict_next_month_rates(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return actual and predicted rates from `cutoff` onward, using a model trained on earlier deliveries."""
    rates = read_table(spark, folder, "raw_rates")
    return model_runs.run_forecast(Warehouse.temporary(spark), rates, cutoff).drop(
        "baseline_rate"
    )


LATER_RATES_AND_BASELINE_SQL = statement(
    """
    SELECT *, exp(coalesce((SELECT avg(log_rate) FROM earlier WHERE earlier.billing_code = later.billing_code),
                           (SELECT avg(log_rate) FROM earlier))) AS baseline_rate
    FROM later WHERE EXISTS (FROM earlier)""",
    earlier="SELECT * FROM observed WHERE delivered_at < TIMESTAMP '2025-06-01'",
    later="""
    SELECT feed_folder, billing_code, billing_class, negotiated_type, provider_group_id,
           exp(avg(log_rate)) AS actual_rate
    FROM observed WHERE delivered_at >= TIMESTAMP '2025-06-01' GROUP BY ALL""",
)


def impute_billing_code_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billing code with its declared type and the type predicted from its characters."""
    return model_runs.run_code_type_imputation(
        Warehouse.temporary(spark), read_table(spark, folder, "raw_rates")
    )


KNOWN_CODE_TYPES_SQL = """
    SELECT billing_code, first(stated ORDER BY n DESC, stated) FILTER (stated <> '') AS known_type,
           coalesce(sum(n) FILTER (stated = ''), 0)::BIGINT AS untyped_rows, billing_code[3] IN ('3', '7') AS held_out
    FROM (SELECT billing_code, coalesce(billing_code_type, '') AS stated, count(*) AS n FROM raw_rates GROUP BY ALL)
    WHERE billing_code <> '' GROUP BY billing_code"""


def match_local_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each payer's LOCAL billing codes to the closest standard code by text and price similarity."""
    return local_codes.match_local_codes(read_table(spark, folder, "raw_rates"))
