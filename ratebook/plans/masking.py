"""Role-based column masking.

A masking policy is bound to a table column and applied whenever the table is read through this module,
before any downstream transformations. Cloned tables inherit their policies. This is not access
control: Spark does not know the reader's identity, so the caller supplies the role, and anyone with
access to the files or the backing table can read the unmasked data.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ratebook.sources.catalog import create_view, quoted
from ratebook.sources.warehouse import MASKS_SUFFIX, Warehouse

# Session variable that supplies the reader's role to masked SQL views.
ROLE_VARIABLE = "reader_role"


@dataclass(frozen=True)
class Mask:
    """Policy that shows values only to `allowed_roles`. Everyone else sees `replacement`, even for nulls.

    The defaults are the standard policy for item descriptions.
    """

    allowed_roles: tuple[str, ...] = ("ANALYST_ROLE",)
    replacement: str = "**MASKED**"

    def sql(self, column: str, role: str) -> str:
        """Return the SQL expression that masks `column`. `role` is itself a SQL expression."""
        allowed_roles_sql = ", ".join(map(quoted, self.allowed_roles)) or "NULL"
        return f"if({role} IN ({allowed_roles_sql}), string(`{column}`), {quoted(self.replacement)})"


def apply_masks(
    df: DataFrame, masks: Mapping[str, Mask], role: str | None
) -> DataFrame:
    """Apply masking policies to `df` for `role`. Columns masked for that role are not read from storage."""
    role_sql = "NULL" if role is None else quoted(role)
    return df.withColumns(
        {column: expr(mask.sql(column, role_sql)) for column, mask in masks.items()}
    )


def bind_mask(warehouse: Warehouse, table: str, column: str, mask: Mask) -> None:
    """Upsert the masking policy for a column."""
    if column not in warehouse.read(table).columns:
        raise ValueError(f"{table} has no column {column!r}")
    binding = warehouse.spark.range(1, numPartitions=1).select(
        lit(column).alias("column_name"),
        lit(list(mask.allowed_roles)).cast("array<string>").alias("allowed_roles"),
        lit(mask.replacement).alias("replacement"),
    )
    if warehouse.exists(table + MASKS_SUFFIX):
        binding = binding.union(
            warehouse.read(table + MASKS_SUFFIX).filter(col("column_name") != column)
        )
    warehouse.replace(table + MASKS_SUFFIX, binding)


def get_table_masks(warehouse: Warehouse, table: str) -> dict[str, Mask]:
    """Return a table's masking policies, keyed by column name."""
    bindings = (
        warehouse.read(table + MASKS_SUFFIX).collect()
        if warehouse.exists(table + MASKS_SUFFIX)
        else []
    )
    return {
        row.column_name: Mask(tuple(row.allowed_roles), row.replacement)
        for row in bindings
    }


def read_as_role(warehouse: Warehouse, table: str, role: str | None) -> DataFrame:
    """Read a table with its masking policies applied for `role`. Pass None for a reader with no role."""
    return apply_masks(warehouse.read(table), get_table_masks(warehouse, table), role)


def create_masked_views(warehouse: Warehouse) -> None:
    """Create views that apply the masking policies to SQL queries.

    A masked table's unqualified name becomes a temporary view controlled by `SET VAR reader_role`. Its qualified
    name is shared across sessions and cannot use a session variable, so it is masked as for a reader with no role.
    """
    spark = warehouse.spark
    tables = warehouse.tables()
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING")
    for table in (table for table in tables if table + MASKS_SUFFIX in tables):
        build_query = partial(
            _build_masked_query, warehouse, table, get_table_masks(warehouse, table)
        )
        create_view(spark, warehouse.sql_name(table), build_query("NULL"))
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW `{table}` AS {build_query(f'system.session.{ROLE_VARIABLE}')}"
        )


def _build_masked_query(
    warehouse: Warehouse, table: str, masks: Mapping[str, Mask], role: str
) -> str:
    mask_exprs = {column: mask.sql(column, role) for column, mask in masks.items()}
    select_list = ", ".join(
        f"{mask_exprs.get(name, f'`{name}`')} AS `{name}`"
        for name in warehouse.read(table).columns
    )
    return f"SELECT {select_list} FROM {warehouse.backing_name(table)}"
