"""Estimate the in-memory size of decoded rows, which compressed file sizes do not reflect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_WORD_BYTES = 8
_SAMPLE_ROWS = 20_000


def estimate_memory_bytes(df: DataFrame, num_rows: int) -> float:
    """Estimate the in-memory size of all `num_rows` rows from the average row size of a random sample."""
    sample = df.sample(_SAMPLE_ROWS / max(num_rows, _SAMPLE_ROWS), seed=0)
    return num_rows * (
        sample.agg(avg(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in bytes.

    Each value takes one word. String, binary and nested values add their contents and a word for padding or a header.
    """
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _estimate_value_bytes(
            map_keys(value), keys_type
        ) + _estimate_value_bytes(map_values(value), values_type)
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value).cast("long")
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    else:
        return lit(_WORD_BYTES)
    return coalesce(content_bytes + 2 * _WORD_BYTES, lit(_WORD_BYTES))
