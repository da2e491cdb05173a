"""Rate and provider CSV feeds, parsed by column position against a declared schema.

Every reader returns the feed's columns plus `reason`, `field_count` and `record_text`.
`reason` is null for a valid record, otherwise 'too_few_fields', 'too_many_fields' or 'bad_list'.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    length,
    lit,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ratebook.frames import with_column_evaluated_once
from ratebook.functions.json_text import json_list
from ratebook.functions.names import path_segment
from ratebook.schemas import (
    DELIVERY_METADATA,
    PROVIDER_FEED_SCHEMA,
    RATE_FEED_SCHEMA,
    STRING,
    struct,
)
from ratebook.sources.csv_records import LF, OPEN_FIELD, PART_BYTES, read_records
from ratebook.sources.stage import list_files

VALIDATION_COLUMNS = ("reason", "field_count", "record_text")

_CORRUPT_RECORD_COLUMN = "malformed_record"
# charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters adjacent to a quote.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\ufffe"}
_CSV_OPTIONS = _QUOTE_OPTIONS | {
    # Use a null sentinel that appears in no feed, so an unquoted empty field is null and a quoted one is ''.
    "nullValue": "\ufffenull",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_FIELD_CONTENT_PATTERN = rf'{OPEN_FIELD}"?|[^,]++'


@dataclass(frozen=True)
class Feed:
    """A feed type whose files are stored in `<payer folder>/<kind>/`."""

    kind: str
    landing_table: str
    schema: StructType
    list_field: str

    def own(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose feed_file belongs to this feed type."""
        return rows.filter(path_segment("feed_file", 2) == self.kind)

    @property
    def text_schema(self) -> StructType:
        """The feed schema with all fields as strings, plus a corrupt record column for field count mismatches."""
        return struct(
            **dict.fromkeys([*self.schema.names, _CORRUPT_RECORD_COLUMN], STRING)
        )


RATES = Feed("rates", "raw_rates", RATE_FEED_SCHEMA, "provider_references")
PROVIDERS = Feed("providers", "raw_providers", PROVIDER_FEED_SCHEMA, "npi")
FEEDS = (RATES, PROVIDERS)


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse the complete CSV record in each row's `record_text`, preserving the other columns."""
    fields = from_csv("record_text", feed.text_schema.simpleString(), _CSV_OPTIONS)
    return _with_validation_columns(records.select("*", inline(array(fields))), feed)


def list_feed_files(spark: SparkSession, stage: str) -> DataFrame:
    """List staged files as input for `read_feed_files`, using the modification time as delivered_at."""
    return list_files(spark, stage).withColumnsRenamed(
        {"relative_path": "feed_file", "modified_at": "delivered_at"}
    )


def read_feed_files(
    files: DataFrame, feed: Feed, line_end: str = LF, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Parse `files` (feed_file, path, size_bytes, delivered_at), tagging records with feed_file and delivered_at.

    See `csv_records.read_records` for `line_end` and `part_bytes`; the latter does not affect the result.
    """
    file_metadata = files.select(*DELIVERY_METADATA.names, "path", "size_bytes")
    parsed = parse_records(read_records(file_metadata, line_end, part_bytes), feed)
    return parsed.select(
        *feed.schema.names, *DELIVERY_METADATA.names, *VALIDATION_COLUMNS
    )


def write_feed_files(rows: DataFrame, feed: Feed, payer_folder: str) -> None:
    """Write the feed columns of `rows` as CSV files to a new folder under `payer_folder`."""
    output_df = rows.select(feed.schema.names).withColumn(
        feed.list_field, to_json(feed.list_field)
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    output_df.write.options(lineSep=LF, **whitespace_options, **_QUOTE_OPTIONS).csv(
        f"{payer_folder}/{feed.kind}"
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records without the validation columns."""
    return parsed.filter(col("reason").isNull()).drop(*VALIDATION_COLUMNS)


def rejected(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid records with their source metadata and rejection reason, dropping the feed columns."""
    return parsed.filter(col("reason").isNotNull()).drop(*feed.schema.names)


def _with_validation_columns(df: DataFrame, feed: Feed) -> DataFrame:
    expected_count = len(feed.schema)
    actual_count = (
        length(regexp_replace(_CORRUPT_RECORD_COLUMN, _FIELD_CONTENT_PATTERN, "")) + 1
    )
    reason = (
        when(col("field_count") < expected_count, "too_few_fields")
        .when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "too_many_fields")
        .when(
            col(feed.list_field).isNotNull() & col("parsed_list").isNull(), "bad_list"
        )
    )
    return (
        with_column_evaluated_once(df, "parsed_list", json_list(feed.list_field))
        .withColumn(
            "field_count", coalesce(actual_count, lit(expected_count)).cast("long")
        )
        .withColumns({"reason": reason, feed.list_field: col("parsed_list")})
        .withColumn("record_text", when(col("reason").isNotNull(), col("record_text")))
        .drop(_CORRUPT_RECORD_COLUMN, "parsed_list")
    )
