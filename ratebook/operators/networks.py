"""Overlap and connectivity of provider groups and payer networks, based on shared providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from ratebook.frames import row_count, union_by_name
from ratebook.functions.names import feed_folder
from ratebook.operators.graphs import connected_components
from ratebook.operators.offers import get_group_members, explode_valid_npis
from ratebook.operators.similarity import find_similar_sets
from ratebook.scratch import materialize


def payer_network_overlap(raw_providers: DataFrame, payers: DataFrame) -> DataFrame:
    """Compute network sizes, shared provider count and Jaccard similarity for each pair of payers.

    Providers are counted per combination of payers that list them, so only those few combinations
    are exploded into pairs. An extra combination of all payers with a count of zero ensures that
    pairs with no overlap are included.
    """
    folder_npis = explode_valid_npis(raw_providers).select(
        feed_folder().alias("feed_folder"), "npi"
    )
    folders = sort_array(collect_set("feed_folder")).alias("folders")
    folders_by_npi = (
        folder_npis.join(payers, "feed_folder", "left_semi").groupBy("npi").agg(folders)
    )
    combinations = union_by_name(
        folders_by_npi.groupBy("folders").count(),
        payers.agg(folders, lit(0).alias("count")),
    )
    remaining_folders = F.slice("folders", col("place") + 1, size("folders"))
    pairs = (
        combinations.select("*", posexplode("folders").alias("place", "folder_a"))
        .withColumn("folder_b", explode(remaining_folders))
        .groupBy("folder_a", "folder_b")
        .agg(F.sum("count").alias("shared_npis"))
    )
    # A payer's overlap with itself equals its network size.
    network_size = F.max(when(col("folder_a") == col("folder_b"), col("shared_npis")))
    pairs_with_sizes = pairs.select(
        "folder_a",
        "folder_b",
        network_size.over(Window.partitionBy("folder_a")).alias("npis_a"),
        network_size.over(Window.partitionBy("folder_b")).alias("npis_b"),
        "shared_npis",
    )
    jaccard = try_divide(
        "shared_npis", col("npis_a") + col("npis_b") - col("shared_npis")
    )
    return pairs_with_sizes.filter(col("folder_a") != col("folder_b")).withColumn(
        "jaccard", jaccard
    )


def provider_systems(raw_providers: DataFrame) -> DataFrame:
    """Assign each provider group to a system: a connected component of groups linked by shared providers.

    A provider's groups are linked to the one with the lowest id (its anchor group) rather than
    pairwise, so the edge count is linear instead of quadratic in the number of groups per provider.
    """
    members = materialize(get_group_members(raw_providers))
    anchor_groups = materialize(
        members.groupBy("npi").agg(F.min("provider_group_id").alias("home"))
    )
    edges = (
        members.join(anchor_groups, "npi")
        .select("provider_group_id", "home")
        .toDF("source", "target")
    )

    # Count each provider only in its anchor group to avoid double counting within a system.
    groups = raw_providers.select(col("provider_group_id").alias("node")).dropna()
    nodes = (
        union_by_name(groups, anchor_groups.withColumnRenamed("home", "node"))
        .groupBy("node")
        .agg(count("npi").alias("npis"))
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    labelled_nodes = materialize(
        labelled_nodes.withColumn("component", coalesce("component", "node"))
    )
    systems = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("system_id"),
        row_count().alias("system_groups"),
        F.sum("npis").alias("system_npis"),
    )
    return labelled_nodes.join(materialize(systems), "component").select(
        col("node").alias("provider_group_id"),
        "system_id",
        "system_groups",
        "system_npis",
    )


def similar_provider_groups(
    raw_providers: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of provider groups whose member sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        get_group_members(raw_providers).toDF("set_id", "member"), threshold
    )
    return pairs.toDF("group_a", "group_b", "shared_npis", "jaccard")
