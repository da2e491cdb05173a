"""Explicit schemas for the input tables and their nested types. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PROVIDER_GROUPS_SCHEMA = ArrayType(
    struct(npi=STRING_ARRAY, tin=struct(type=STRING, value=STRING))
)
PROVIDER_REFERENCE = struct(
    provider_group_id=STRING, provider_groups=PROVIDER_GROUPS_SCHEMA, location=STRING
)
CONTAINED_CODES = ArrayType(struct(billing_code_type=STRING, billing_code=STRING))
SEGMENT_ATTRIBUTES = struct(
    negotiation_arrangement=STRING,
    name=STRING,
    description=STRING,
    billing_code=STRING,
    billing_code_type=STRING,
    billing_code_type_version=STRING,
)


def rate_records(rate_type: DataType) -> ArrayType:
    """Build the schema for an array of rate records, using `rate_type` for `negotiated_rate`."""
    price_schema = struct(
        negotiated_type=STRING,
        negotiated_rate=rate_type,
        expiration_date=STRING,
        billing_class=STRING,
        service_code=STRING_ARRAY,
    )
    return ArrayType(
        struct(
            provider_groups=PROVIDER_GROUPS_SCHEMA,
            provider_references=STRING_ARRAY,
            negotiated_prices=ArrayType(price_schema),
        )
    )


# Schemas for the two CSV feeds. Field order matches the column order in the files.
RATE_FEED_SCHEMA = struct(
    reporting_entity_type=STRING,
    reporting_entity_name=STRING,
    name=STRING,
    description=STRING,
    negotiated_type=STRING,
    negotiated_rate=STRING,
    negotiation_arrangement=STRING,
    billing_code=STRING,
    billing_code_type=STRING,
    billing_class=STRING,
    service_code=STRING,
    expiration_date=STRING,
    provider_references=STRING_ARRAY,
)
PROVIDER_FEED_SCHEMA = struct(
    provider_group_id=STRING, tin_type=STRING, npi=STRING_ARRAY, tin_value=STRING
)
RATE_TEXT_COLUMNS = [
    field.name for field in RATE_FEED_SCHEMA if field.dataType == STRING
]
DELIVERY_METADATA = struct(feed_file=STRING, delivered_at=TIMESTAMP_NTZ)

# A chunk file's schema and the partition keys encoded in its path, outermost directory first.
CHUNK_SCHEMA = struct(
    seq_no=LONG,
    name=STRING,
    description=STRING,
    chunk_no=LONG,
    negotiated_rates=rate_records(DoubleType()),
    bundled_codes=CONTAINED_CODES,
    covered_services=CONTAINED_CODES,
)
CHUNK_KEYS = struct(
    p_data_fl=STRING,
    p_billing_code=STRING,
    p_billing_code_type_and_version=STRING,
    p_negotiation_arrangement=STRING,
    p_segment_type=STRING,
)
KEYED_CHUNK_SCHEMA = StructType([*CHUNK_KEYS, *CHUNK_SCHEMA])

INPUT_TABLES = {
    "payers": struct(feed_folder=STRING, reporting_entity_name=STRING),
    "raw_rates": StructType([*RATE_FEED_SCHEMA, *DELIVERY_METADATA]),
    "raw_providers": StructType([*PROVIDER_FEED_SCHEMA, *DELIVERY_METADATA]),
    "feed_records": struct(
        feed_file=STRING, record_no=LONG, delivered_at=TIMESTAMP_NTZ, record_text=STRING
    ),
    "rate_files": struct(data_file=STRING, uploaded_at=TIMESTAMP_NTZ, body=STRING),
    "staged_chunks": StructType([StructField("file_path", STRING), *CHUNK_SCHEMA]),
    "file_headers": struct(
        data_file=STRING,
        data_file_basename=STRING,
        cleansed_data_file_basename=STRING,
        header=STRING,
        inserted_at=TIMESTAMP_NTZ,
    ),
    "segment_headers": struct(
        data_file=STRING,
        segment_id=STRING,
        negotiated_rates_info=STRING,
        negotiated_rates_count=LONG,
        bundled_codes_count=LONG,
        covered_services_count=LONG,
        inserted_at=TIMESTAMP_NTZ,
    ),
    "provider_refs": struct(
        seq_no=LONG,
        data_file=STRING,
        segment_id=STRING,
        provider_reference=STRING,
        inserted_at=TIMESTAMP_NTZ,
    ),
    "task_ranges": struct(
        bucket=STRING,
        data_file=STRING,
        assigned_task_name=STRING,
        from_idx=LONG,
        to_idx=LONG,
        segments_record_count=LONG,
        inserted_at=TIMESTAMP_NTZ,
    ),
    "task_log": struct(
        data_file=STRING,
        task_name=STRING,
        start_time=TIMESTAMP_NTZ,
        end_time=TIMESTAMP_NTZ,
        task_ret_status=STRING,
        inserted_at=TIMESTAMP_NTZ,
    ),
}
