"""Analyze relationships among payers and provider groups, and between bundles and their components."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import bundles, networks
from ratebook.queries.sql_terms import statement
from ratebook.sources.tables import read_chunks, read_table


def payer_network_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shared NPI count and Jaccard similarity for each pair of payers."""
    providers = read_table(spark, folder, "raw_providers")
    payers = read_table(spark, folder, "payers")
    return networks.payer_network_overlap(providers, payers)


PAYER_NETWORK_OVERLAP_SQL = statement(
    """
    SELECT a.feed_folder AS folder_a, b.feed_folder AS folder_b, len(a.npis) AS npis_a, len(b.npis) AS npis_b,
           npis_a + npis_b - len(list_distinct(a.npis || b.npis)) AS shared_npis,
           shared_npis / nullif(npis_a + npis_b - shared_npis, 0) AS jaccard
    FROM network a JOIN network b ON a.feed_folder < b.feed_folder""",
    network="""
    SELECT feed_folder, list_distinct(list(npi)) AS npis FROM payers
    LEFT JOIN by_npi ON feed_folder = split_part(feed_file, '/', 1) AND regexp_full_match(npi, '[0-9]{10}')
    GROUP BY ALL""",
)


def provider_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Find provider systems across payers: connected components of provider groups linked by shared NPIs."""
    return networks.provider_systems(read_table(spark, folder, "raw_providers"))


PROVIDER_SYSTEMS_SQL = statement(
    "SELECT provider_group_id, system_id, system_groups, system_npis FROM assigned JOIN sizes USING (system_id)",
    links="""
    SELECT DISTINCT a.provider_group_id AS here, b.provider_group_id AS there
    FROM membership a JOIN membership b USING (npi)""",
    assigned="""
    WITH RECURSIVE walk AS (
        SELECT provider_group_id, provider_group_id AS here FROM raw_providers WHERE provider_group_id IS NOT NULL
        UNION SELECT provider_group_id, there FROM walk JOIN links USING (here))
    SELECT provider_group_id, min(here) AS system_id FROM walk GROUP BY ALL""",
    sizes="""
    SELECT system_id, count(DISTINCT provider_group_id) AS system_groups, count(DISTINCT npi) AS system_npis
    FROM assigned LEFT JOIN membership USING (provider_group_id) GROUP BY ALL""",
)


def similar_provider_groups(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Find provider group pairs whose NPI sets have a Jaccard similarity of at least `threshold`.

    These near-duplicates indicate one practice listed under different payers' group IDs.
    """
    return networks.similar_provider_groups(
        read_table(spark, folder, "raw_providers"), threshold
    )


SIMILAR_PROVIDER_GROUPS_SQL = statement(
    """
    SELECT a.provider_group_id AS group_a, b.provider_group_id AS group_b, count(*) AS shared_npis,
           shared_npis / (a.size + b.size - shared_npis) AS jaccard
    FROM sized a JOIN sized b ON a.npi = b.npi AND a.provider_group_id < b.provider_group_id
    GROUP BY group_a, group_b, a.size, b.size HAVING 5 * shared_npis >= 4 * (a.size + b.size - shared_npis)""",
    sized="SELECT *, count(*) OVER (PARTITION BY provider_group_id) AS size FROM membership",
)

_DIRECT_COMPONENTS_SQL = """
    SELECT DISTINCT billing_code AS bundle_code, listed.billing_code AS component_code
    FROM (SELECT billing_code, unnest(bundled_codes) AS listed FROM keyed_chunks) WHERE component_code IS NOT NULL"""


def bundle_vs_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bundle's average price with the sum of its components' average prices."""
    return bundles.bundle_vs_components(read_chunks(spark, folder))


BUNDLE_VS_COMPONENTS_SQL = statement(
    """
    SELECT bundle_code, whole.price AS bundle_price, count(*) AS components, count(part.price) AS priced_components,
           sum(part.price) AS component_price
    FROM contained LEFT JOIN prices whole ON whole.billing_code = bundle_code
                   LEFT JOIN prices part ON part.billing_code = component_code
    WHERE bundle_code <> component_code GROUP BY ALL""",
    contained=_DIRECT_COMPONENTS_SQL,
    prices="""
    SELECT billing_code, avg(listed.negotiated_rate) AS price
    FROM (SELECT billing_code, unnest(record.negotiated_prices) AS listed
          FROM (SELECT billing_code, unnest(negotiated_rates) AS record FROM keyed_chunks)) GROUP BY ALL""",
)


def expand_nested_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and transitive component billing codes of each bundle."""
    return bundles.expand_nested_bundles(read_chunks(spark, folder))


EXPAND_NESTED_BUNDLES_SQL = statement(
    "SELECT *, component_code NOT IN (SELECT bundle_code FROM contained) AS is_leaf FROM nested",
    contained=_DIRECT_COMPONENTS_SQL,
    nested="""
    WITH RECURSIVE walk AS (
        SELECT bundle_code, component_code, 1::BIGINT AS steps FROM contained
        UNION SELECT walk.bundle_code, contained.component_code, steps + 1
              FROM walk JOIN contained ON contained.bundle_code = walk.component_code
              WHERE steps < (SELECT count(DISTINCT bundle_code) FROM contained))
    SELECT bundle_code, component_code, min(steps) AS depth FROM walk GROUP BY ALL""",
)
