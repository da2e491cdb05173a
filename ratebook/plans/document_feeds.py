"""Convert JSON rate documents into the CSV feeds loaded by the feed pipeline.

Provider group IDs are scoped to their document, and inline groups have no ID. The feeds therefore use a hash
as the ID: of the document name and original ID for referenced groups, or of the content for inline group lists.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    substring,
    to_json,
    transform,
    when,
)

from ratebook.concurrency import run_concurrently
from ratebook.functions.amounts import is_number, to_double
from ratebook.functions.json_text import parse_valid_json
from ratebook.functions.names import content_hash
from ratebook.operators.fan_out import join_member_lists
from ratebook.operators.price_views import RATES_SEGMENT_TYPE
from ratebook.schemas import (
    PROVIDER_REFERENCE,
    RATE_TEXT_COLUMNS,
    SEGMENT_ATTRIBUTES,
    STRING,
    rate_records,
    struct,
)
from ratebook.scratch import materialize
from ratebook.sources import feeds
from ratebook.sources.documents import Documents

_PAYER_SCHEMA = struct(reporting_entity_type=STRING, reporting_entity_name=STRING)


def write_document_feeds(documents: Documents, payer_folder: str) -> DataFrame:
    """Write new `rates` and `providers` feeds under `payer_folder`. Returns data_file and error for unreadable documents.

    Each price produces one rate record, even if it has no providers. Non-numeric rates become null.
    """
    records = materialize(_extract_rate_records(documents))
    run_concurrently(
        records.sparkSession,
        partial(
            feeds.write_feed_files,
            _build_rate_feed(records, documents),
            feeds.RATES,
            payer_folder,
        ),
        partial(
            feeds.write_feed_files,
            _build_provider_feed(records, documents),
            feeds.PROVIDERS,
            payer_folder,
        ),
    )
    return documents.files.select("data_file", "error").dropna()


def feed_prices(spark: SparkSession, stage: str) -> DataFrame:
    """Return a stage's valid rate feed records with distinct NPI and TIN counts across their provider groups."""
    files = materialize(feeds.list_feed_files(spark, stage))

    def read_valid_records(feed: feeds.Feed) -> DataFrame:
        return materialize(
            feeds.filter_valid_records(feeds.read_feed_files(feed.own(files), feed))
        )

    rates, providers = run_concurrently(
        spark, *(partial(read_valid_records, feed) for feed in feeds.FEEDS)
    )
    rates = rates.withColumn("audience", content_hash("provider_references"))
    group_refs = rates.select(
        "audience", explode("provider_references").alias("provider_group_id")
    ).distinct()
    # Append a null NPI so that a group with no NPIs still contributes its TIN.
    members = array_append(coalesce("npi", array()), lit(None).cast("string"))
    members = transform(
        members, lambda npi: F.struct(npi.alias("npi"), "tin_value")
    ).alias("member")
    group_members = join_member_lists(
        group_refs, providers.select("*", members), "provider_group_id", "member"
    )
    counts = group_members.groupBy("audience").agg(
        count_distinct("member.npi").alias("npi_count"),
        count_distinct("member.tin_value").alias("tin_count"),
    )
    prices = rates.withColumn(
        "negotiated_rate", to_double(col("negotiated_rate"))
    ).join(counts, "audience", "left")
    return prices.select(*RATE_TEXT_COLUMNS, "npi_count", "tin_count").fillna(
        0, ["npi_count", "tin_count"]
    )


def _extract_rate_records(documents: Documents) -> DataFrame:
    chunks = documents.chunks.filter(col("segment_type") == RATES_SEGMENT_TYPE)
    attributes = parse_valid_json("scalars", SEGMENT_ATTRIBUTES)
    segments = chunks.select("data_file", "elements", inline(array(attributes)))
    records = segments.select(
        "*", inline(parse_valid_json("elements", rate_records(STRING)))
    ).drop("elements")
    return records.withColumn(
        "inline_id",
        when(array_size("provider_groups") > 0, _hash_columns("provider_groups")),
    )


def _build_rate_feed(records: DataFrame, documents: Documents) -> DataFrame:
    payers = documents.readable.select(
        "data_file", inline(array(parse_valid_json("header", _PAYER_SCHEMA)))
    )
    referenced_ids = transform(
        coalesce("provider_references", array()), _hash_referenced_group_id
    )
    group_ids = array_distinct(
        array_compact(array_append(referenced_ids, col("inline_id")))
    )
    prices = (
        records.withColumn("provider_references", group_ids)
        .drop("provider_groups")
        .join(payers, "data_file")
    )
    rate = col("negotiated_rate")
    return prices.select("*", inline("negotiated_prices")).withColumns(
        {
            "negotiated_rate": when(is_number(rate), rate),
            "service_code": to_json("service_code"),
        }
    )


def _build_provider_feed(records: DataFrame, documents: Documents) -> DataFrame:
    reference = parse_valid_json("provider_reference", PROVIDER_REFERENCE)
    references = documents.references.select("data_file", inline(array(reference)))
    referenced_groups = references.select(
        _hash_referenced_group_id(col("provider_group_id")).alias("provider_group_id"),
        "provider_groups",
    )
    group_lists = referenced_groups.union(
        records.select("inline_id", "provider_groups").distinct()
    ).dropna()
    groups = group_lists.select("provider_group_id", inline("provider_groups"))
    return groups.withColumns(
        {"tin_type": col("tin.type"), "tin_value": col("tin.value")}
    )


def _hash_referenced_group_id(group_id: Column) -> Column:
    return when(group_id.isNotNull(), _hash_columns("data_file", group_id.alias("id")))


def _hash_columns(*columns: Column | str) -> Column:
    return F.hex(substring(content_hash(*columns), 1, 16))
