"""Register stored tables and views in the catalog so they can be queried by name from SQL."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# The partition column of a backing table, which has one partition per load.
LOAD_COLUMN = "load_id"

_DEFAULT_KEY = "default_sql"


def with_defaults(schema: StructType, defaults: dict[str, str]) -> StructType:
    """Attach SQL default expressions to columns. They are stored with the table and apply to SQL inserts."""
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={_DEFAULT_KEY: defaults[field.name]},
                )
                if field.name in defaults
                else field
            )
            for field in schema
        ]
    )


def quoted(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {quoted(location)}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. It is resolved on every read, so it reflects changes to the underlying tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def apply_view_query(build_query: Callable[..., str], *inputs: DataFrame) -> DataFrame:
    """Run a view's query against DataFrames. `build_query` takes their temporary view names and returns SQL."""
    spark = inputs[0].sparkSession
    view_names = [f"input_{uuid.uuid4().hex}" for _ in inputs]
    try:
        for name, df in zip(view_names, inputs):
            df.select("*").createTempView(name)
        return spark.sql(build_query(*view_names))
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create or replace an external Parquet table without writing or deleting any files."""
    if _is_defined(spark, name):
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(map(_column_definition, schema))
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION {quoted(location)}"
    )


def register_table_loads(
    spark: SparkSession,
    name: str,
    backing_table: str,
    schema: StructType,
    loads: dict[str, str],
) -> None:
    """Register `name` as a view over exactly the folders in `loads`, keyed by load ID with the oldest first.

    Each load becomes a partition of the external `backing_table`. The view exposes only the declared columns,
    so its schema does not depend on the number of loads. It is recreated only if those columns change.
    """
    (oldest_load_id, oldest_path), *_ = loads.items()
    backing_schema = _with_load_column(schema, oldest_load_id)
    is_view_current = _get_table_type(spark, name) == "VIEW" and _matches_schema(
        spark, backing_table, backing_schema
    )
    if (
        is_view_current
        and len(loads) == 1
        and _list_partitions(spark, backing_table)
        == [f"{LOAD_COLUMN}={oldest_load_id}"]
    ):
        _set_partition_locations(spark, backing_table, loads)
        return
    if _get_table_type(spark, name) != "VIEW" and _is_defined(spark, name):
        spark.sql(f"DROP TABLE {name}")
    define_table(
        spark,
        backing_table,
        backing_schema,
        oldest_path.rpartition("/")[0],
        (LOAD_COLUMN,),
    )
    _add_partitions(spark, backing_table, loads)
    if not is_view_current:
        create_view(
            spark, name, f"SELECT * EXCEPT ({LOAD_COLUMN}) FROM {backing_table}"
        )


def update_load_partitions(
    spark: SparkSession,
    backing_table: str,
    new_loads: dict[str, str],
    rewritten_loads: dict[str, str],
) -> None:
    """Add partitions for new loads and repoint rewritten ones. All other loads must already be registered."""
    if new_loads:
        _add_partitions(spark, backing_table, new_loads)
    _set_partition_locations(spark, backing_table, rewritten_loads)


def _set_partition_locations(
    spark: SparkSession, name: str, loads: dict[str, str]
) -> None:
    for load_id, path in loads.items():
        spark.sql(
            f"ALTER TABLE {name} PARTITION ({LOAD_COLUMN} = {quoted(load_id)}) SET LOCATION {quoted(path)}"
        )


def _list_partitions(spark: SparkSession, name: str) -> list[str]:
    return [row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def _add_partitions(spark: SparkSession, name: str, loads: dict[str, str]) -> None:
    partition_specs = " ".join(
        f"PARTITION ({LOAD_COLUMN} = {quoted(load_id)}) LOCATION {quoted(path)}"
        for load_id, path in loads.items()
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def _with_load_column(schema: StructType, default_load_id: str) -> StructType:
    return StructType(list(schema)).add(
        LOAD_COLUMN, "string", metadata={_DEFAULT_KEY: quoted(default_load_id)}
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _is_defined(spark: SparkSession, name: str) -> bool:
    if (table_type := _get_table_type(spark, name)) not in (None, "EXTERNAL"):
        raise ValueError(
            f"{name} is not an external table, and replacing it could delete data"
        )
    return table_type is not None


def _matches_schema(spark: SparkSession, name: str, schema: StructType) -> bool:
    return (
        _is_defined(spark, name)
        and spark.table(name).schema.simpleString() == schema.simpleString()
    )


def _column_definition(field: StructField) -> str:
    default = field.metadata.get(_DEFAULT_KEY)
    return f"`{field.name}` {field.dataType.simpleString()}" + (
        f" DEFAULT {default}" if default else ""
    )
