"""Derive payer labels from the delivery folder, since feeds rarely identify their payer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ratebook.frames import row_count
from ratebook.functions.names import feed_folder

# The entity type assigned to every payer.
PAYER_TYPE = "HEALTH_INSURANCE_PAYER"

ENTITY_TYPE_COLUMN = "reporting_entity_type"
ENTITY_NAME_COLUMN = "reporting_entity_name"


def has_blank_label() -> Column:
    """Check whether the entity type or name is an empty string. Null is not considered blank."""
    return (col(ENTITY_TYPE_COLUMN) == "") | (col(ENTITY_NAME_COLUMN) == "")


def fill_blank_labels(rates: DataFrame, payers: DataFrame) -> DataFrame:
    """Fill blank entity types and names. A name stays blank if the folder has no matching payer."""
    filled_labels = {
        ENTITY_TYPE_COLUMN: when(col(ENTITY_TYPE_COLUMN) == "", PAYER_TYPE).otherwise(
            col(ENTITY_TYPE_COLUMN)
        ),
        ENTITY_NAME_COLUMN: when(
            col(ENTITY_NAME_COLUMN) == "", coalesce("payer_name", ENTITY_NAME_COLUMN)
        ).otherwise(col(ENTITY_NAME_COLUMN)),
    }
    return (
        _join_payer_name(rates, payers).withColumns(filled_labels).select(rates.columns)
    )


def overwrite_labels(rates: DataFrame, payers: DataFrame) -> DataFrame:
    """Overwrite every row's labels based on its folder. The name is null if no payer matches."""
    labels = {
        ENTITY_TYPE_COLUMN: lit(PAYER_TYPE),
        ENTITY_NAME_COLUMN: col("payer_name"),
    }
    return _join_payer_name(rates, payers).withColumns(labels).select(rates.columns)


def count_labels(rates: DataFrame) -> DataFrame:
    """Count rows per feed file, entity type and entity name."""
    return rates.groupBy("feed_file", ENTITY_TYPE_COLUMN, ENTITY_NAME_COLUMN).agg(
        row_count().alias("row_count")
    )


def _join_payer_name(rates: DataFrame, payers: DataFrame) -> DataFrame:
    payer_names = payers.select(
        col("feed_folder").alias("payer_folder"),
        col(ENTITY_NAME_COLUMN).alias("payer_name"),
    )
    return rates.join(payer_names, feed_folder() == col("payer_folder"), "left")
