"""Document prices per provider, with provider group references resolved by ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    explode,
    inline,
    lit,
    when,
)

from ratebook.frames import union_by_name, with_column_evaluated_once
from ratebook.functions.json_text import parse_json
from ratebook.functions.names import content_hash
from ratebook.operators.fan_out import join_members
from ratebook.operators.price_views import join_headers, rate_chunks
from ratebook.schemas import PROVIDER_GROUPS_SCHEMA, struct
from ratebook.scratch import materialize

_PROVIDER_COLUMNS = ("npi", "tin_type", "tin_value")


def resolve_referenced_prices(
    chunks: DataFrame, file_headers: DataFrame, provider_refs: DataFrame
) -> DataFrame:
    """Return one row per price and distinct provider of its record, whether listed inline or by reference.

    Most records share a few provider sets. Each distinct set is resolved once, and its
    content hash (the `audience` column) is the join key back to the prices.
    """
    records = join_headers(rate_chunks(chunks), file_headers).select(
        "data_file",
        col("seq_no").alias("segment_idx"),
        col("p_billing_code").alias("billing_code"),
        inline("negotiated_rates"),
    )
    provider_set_cols = ("data_file", "provider_groups", "provider_references")
    provider_sets = materialize(
        records.select(*provider_set_cols)
        .distinct()
        .withColumn("audience", content_hash(*provider_set_cols))
    )
    prices = records.withColumn("audience", content_hash(*provider_set_cols)).drop(
        "provider_groups", "provider_references"
    )
    return (
        join_members(
            prices,
            materialize(_resolve_providers(provider_sets, provider_refs)),
            "audience",
        )
        .withColumn("price", explode("negotiated_prices"))
        .select(
            "data_file",
            "segment_idx",
            "billing_code",
            "price.billing_class",
            "price.negotiated_type",
            "price.negotiated_rate",
            *_PROVIDER_COLUMNS,
            "provider_source",
        )
    )


def _resolve_providers(provider_sets: DataFrame, provider_refs: DataFrame) -> DataFrame:
    schema = struct(provider_groups=PROVIDER_GROUPS_SCHEMA)
    distinct_refs = provider_refs.select(
        "data_file", "segment_id", "provider_reference"
    ).distinct()
    parsed_refs = with_column_evaluated_once(
        distinct_refs,
        "provider_groups",
        parse_json("provider_reference", schema)["provider_groups"],
    )
    referenced_ids = provider_sets.select(
        "audience",
        "data_file",
        explode(array_distinct("provider_references")).alias("segment_id"),
    )
    groups = union_by_name(
        provider_sets.select("audience", "provider_groups", lit(True).alias("inline")),
        referenced_ids.join(parsed_refs, ["data_file", "segment_id"]).select(
            "audience", "provider_groups"
        ),
    ).select("audience", "inline", inline("provider_groups"))
    providers = groups.select(
        "audience",
        "inline",
        explode("npi").alias("npi"),
        col("tin.type").alias("tin_type"),
        col("tin.value").alias("tin_value"),
    )
    source = (
        when(bool_or("inline"), "inline")
        .otherwise("reference")
        .alias("provider_source")
    )
    return (
        providers.filter(col("npi").isNotNull())
        .groupBy("audience", *_PROVIDER_COLUMNS)
        .agg(source)
    )
