"""Helpers for testing the shuffle volume of queries."""

from pyspark.sql import DataFrame, SparkSession

from tests.samples import make_input_df, npi, provider_row, rate


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. `df` must already have been collected."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def make_shared_npi_feeds(
    spark: SparkSession, codes: int, npis: int
) -> tuple[DataFrame, DataFrame]:
    """Build raw rates and providers where two payers each price every code for one group with the same NPIs."""
    payer_by_group = {"1.1": "NORTH", "2.1": "SOUTH"}
    rates = [
        rate("10", [group_id], str(code), reporting_entity_name=payer)
        for group_id, payer in payer_by_group.items()
        for code in range(codes)
    ]
    providers = [
        provider_row(group_id, [npi(i) for i in range(npis)])
        for group_id in payer_by_group
    ]
    return make_input_df(spark, "raw_rates", rates), make_input_df(
        spark, "raw_providers", providers
    )
