"""Price and expand bundles, which are billing codes composed of other codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, explode, when

from ratebook.operators.graphs import shortest_paths
from ratebook.operators.price_views import extract_chunk_rates


def get_direct_components(chunks: DataFrame) -> DataFrame:
    """Return a (bundle_code, component_code) row for each non-null code in a chunk's `bundled_codes`."""
    components = chunks.select(
        col("p_billing_code").alias("bundle_code"),
        explode("bundled_codes.billing_code").alias("component_code"),
    )
    return components.filter(col("component_code").isNotNull())


def bundle_vs_components(chunks: DataFrame) -> DataFrame:
    """Compare each bundle's mean price with the sum of its direct components' mean prices."""
    chunk_rates = extract_chunk_rates(chunks, "p_billing_code")
    prices = chunk_rates.groupBy(col("p_billing_code").alias("code")).agg(
        avg("negotiated_rate").alias("price")
    )
    components = get_direct_components(chunks).filter(
        col("component_code") != col("bundle_code")
    )
    # Include the bundle code with its components so that a single join looks up prices for both.
    codes = components.select(
        "bundle_code", explode(array("bundle_code", "component_code")).alias("code")
    ).distinct()
    is_component = col("code") != col("bundle_code")
    component_price = when(is_component, col("price"))
    return (
        codes.join(prices, "code", "left")
        .groupBy("bundle_code")
        .agg(
            F.max(when(~is_component, col("price"))).alias("bundle_price"),
            count_if(is_component).alias("components"),
            count(component_price).alias("priced_components"),
            F.sum(component_price).alias("component_price"),
        )
    )


def expand_nested_bundles(chunks: DataFrame) -> DataFrame:
    """Return each bundle's transitive components with their minimum depth. Handles cycles."""
    paths = shortest_paths(get_direct_components(chunks).toDF("source", "target"))
    bundles = (
        paths.filter(col("depth") == 1).select(col("source").alias("bundle")).distinct()
    )
    return paths.join(bundles, col("target") == col("bundle"), "left").select(
        col("source").alias("bundle_code"),
        col("target").alias("component_code"),
        col("depth").cast("long"),
        col("bundle").isNull().alias("is_leaf"),
    )
