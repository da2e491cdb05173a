"""DataFrame helpers shared across operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a projected expression into every filter that uses it, but does not inline generator output.
    """
    return df.withColumn(name, explode(array(value)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The join keys appear once in the result."""
    right_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union can replace a full outer join: it takes one shuffle and matches null keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def total(column: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def row_count() -> Column:
    """Count the rows in each group."""
    return count(lit(1))
