"""Tests for warehouse tables, table modifications, column masking and scratch storage."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ratebook import scratch
from ratebook.plans import masking
from ratebook.plans.table_changes import (
    cluster_table,
    delete_matching,
    delete_where,
    update_rows,
)
from ratebook.queries import table_builds, table_upkeep
from ratebook.schemas import STRING_ARRAY
from ratebook.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows

ROWS = [("a", "1"), ("b", None), ("o'c", "3"), (None, "4")]


@pytest.fixture
def stored(spark, tmp_path) -> Warehouse:
    """Return a warehouse with special characters in its path and ROWS in table `t`."""
    warehouse = Warehouse(spark, str(tmp_path / "o'dd (1) é%20"), "awkward")
    warehouse.replace("t", spark.createDataFrame(ROWS, "key string, value string"))
    return warehouse


def assert_table_rows(warehouse: Warehouse, table: str, expected: list[tuple]) -> None:
    df = warehouse.read(table)
    catalog_df = warehouse.spark.table(warehouse.sql_name(table))
    assert catalog_df.columns == df.columns
    assert (
        collect_sorted_rows(df)
        == collect_sorted_rows(catalog_df)
        == sort_rows(expected)
    )


def test_append_with_same_label_overwrites_previous_load(spark, stored):
    for value in ("first try", "second try"):
        stored.append(
            "t",
            spark.createDataFrame([(value, "new")], "value string, key string"),
            "batch_1",
        )
        assert_table_rows(stored, "t", [*ROWS, ("new", value)])
    stored.replace("t", stored.read("t", "batch_1"))
    assert_table_rows(stored, "t", [("new", "second try")])


def test_append_loads_writes_and_replaces_multiple_loads(spark, stored):
    def write_loads(rows, **kwargs) -> None:
        stored.append_loads(
            "t",
            spark.createDataFrame(rows, "key string, value string, load_id string"),
            **kwargs,
        )

    write_loads([("x", "1", "left"), ("y", "1", "right")])
    old_left_folder = stored.loads("t")["left"]
    write_loads([("x", "2", "left")])
    assert_table_rows(stored, "t", [*ROWS, ("x", "2"), ("y", "1")])
    assert stored.superseded("t") == [old_left_folder]
    delete_where(stored, "t", col("key") == "y")
    assert_table_rows(stored, "t", [*ROWS, ("x", "2")])
    write_loads([("x", "3", "left"), ("y", "3", "right")], replace=True)
    assert collect_sorted_rows(stored.clone("t", "copy")) == [("x", "3"), ("y", "3")]
    write_loads([], replace=True)
    assert_table_rows(Warehouse(spark, stored.root, stored.namespace), "t", [])


def test_failed_rewrite_leaves_table_unchanged(stored):
    with pytest.raises(Exception, match="on purpose"):
        update_rows(
            stored, "t", {"value": raise_error("on purpose")}, where=col("key") == "b"
        )
    assert_table_rows(stored, "t", ROWS)


def test_superseded_folders_stay_readable_and_are_listed(stored):
    snapshot, (old_folder,) = stored.read("t"), stored.loads("t").values()
    stored.create("t", snapshot.schema)
    assert collect_sorted_rows(snapshot) == sort_rows(ROWS)
    assert stored.superseded("t") == [old_folder]


def test_reopened_warehouse_discovers_existing_tables(spark, stored):
    stored.add_column("t", "list", STRING_ARRAY)
    reopened = Warehouse(spark, stored.root, "found_again")
    reopened.publish()
    assert reopened.tables() == ["t"]
    assert_table_rows(reopened, "t", [(*row, None) for row in ROWS])


def test_rejects_invalid_arguments(spark, stored):
    with pytest.raises(ValueError, match="has the columns"):
        stored.append("t", spark.range(1))
    with pytest.raises(ValueError, match="may hold only"):
        stored.replace("../outside", spark.range(1))
    with pytest.raises(ValueError, match="glob pattern"):
        Warehouse(spark, f"{stored.root}[1]")
    with pytest.raises(LookupError):
        stored.read("missing")


def test_managed_table_with_same_name_is_never_dropped(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.sql_name("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(
            spark, scratch.create_scratch_folder(spark, "other"), warehouse.namespace
        ).replace("theirs", spark.range(1))
    assert spark.table(warehouse.sql_name("theirs")).count() == 3


def test_updates_use_original_values_and_skip_null_conditions(stored):
    update_rows(
        stored, "t", {"key": col("value"), "value": col("key")}, where=col("key") != "b"
    )
    assert_table_rows(stored, "t", [("1", "a"), ("b", None), ("3", "o'c"), (None, "4")])


def test_updating_clone_leaves_source_unchanged(stored):
    stored.clone("t", "copy")
    update_rows(stored, "copy", {"value": lit(0)})
    assert_table_rows(stored, "copy", [(key, "0") for key, _ in ROWS])
    assert_table_rows(stored, "t", ROWS)


def test_clone_copies_all_loads_and_columns_and_survives_source_corruption(
    spark, stored
):
    stored.append("t", stored.read("t"))
    stored.clone("t", "plain")
    stored.add_column("t", "list", STRING_ARRAY)
    stored.clone("t", "widened")
    for path in Path(stored.root.removeprefix("file:"), "t").rglob("part-*"):
        path.write_bytes(b"spoilt on purpose")
    reopened = Warehouse(spark, stored.root, stored.namespace)
    assert_table_rows(reopened, "plain", ROWS * 2)
    assert_table_rows(reopened, "widened", [(*row, None) for row in ROWS * 2])


def test_deletes_skip_null_conditions_and_rewrite_only_matching_loads(spark, stored):
    stored.append(
        "t", spark.createDataFrame([("z", "0")], "key string, value string"), "later"
    )
    unmatched_load_folder = stored.loads("t")["later"]
    delete_where(stored, "t", col("value") > "3")
    delete_matching(
        stored, "t", spark.createDataFrame([("o'c",), ("A",)], "key string")
    )
    assert_table_rows(stored, "t", [("a", "1"), ("b", None), ("z", "0")])
    assert stored.loads("t")["later"] == unmatched_load_folder


def test_clustering_splits_hot_key_duplicates_across_range_ordered_files(
    spark, warehouse
):
    skewed_key = when(col("id") % 2 == 0, "5").otherwise(
        (col("id") % 997).cast("string")
    )
    df = spark.range(40_000).select(skewed_key.alias("key"))
    warehouse.replace("t", df)
    assert Counter(cluster_table(warehouse, "t", "key").collect()) == Counter(
        df.collect()
    )

    (folder,) = warehouse.loads("t").values()
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    ]
    key_stats = [row_group.column(0).statistics for row_group in row_groups]
    assert all(lower.max <= upper.min for lower, upper in pairwise(key_stats))
    assert max(row_group.num_rows for row_group in row_groups) < 10_000


@pytest.mark.parametrize(
    ("query", "table_sql"),
    [
        (table_upkeep.cluster_rates_by_code, table_builds.BUILD_RATES_SQL),
        (table_upkeep.cluster_expanded_rates, table_builds.BUILD_RATES_EXPANDED_SQL),
    ],
    ids=["rates", "expanded"],
)
def test_clustering_rates_preserves_rows_and_orders_by_code(
    spark, tables, query, table_sql
):
    report = query(spark, tables)
    totals_sql = f"SELECT billing_code, count(*) row_count, sum(negotiated_rate) rate_sum FROM ({table_sql}) GROUP BY ALL"
    assert_matches_sql(report.drop("first_file", "last_file"), tables, totals_sql)
    file_ranges = report.dropna(subset="billing_code").orderBy("billing_code").collect()
    assert all(
        lower.first_file <= lower.last_file <= upper.first_file
        for lower, upper in pairwise(file_ranges)
    )


def test_clustering_providers_preserves_rows_and_orders_by_npi(spark, tables):
    providers = table_upkeep.cluster_providers_by_npi(spark, tables)
    assert_matches_sql(
        providers.drop("file_no"), tables, table_builds.BUILD_PROVIDERS_SQL
    )
    file_numbers = [
        file_no
        for _, file_no in sorted(
            collect_sorted_rows(providers.dropna(subset="npi"), "npi", "file_no")
        )
    ]
    assert file_numbers == sorted(file_numbers) and len(set(file_numbers)) != 1


@pytest.mark.parametrize(
    "role", ["PUBLIC", "analyst_role", "ANALYST_ROLE ", "' OR ''='", None]
)
def test_mask_hides_values_and_nulls_even_from_filters(stored, role):
    masking.bind_mask(stored, "t", "value", masking.Mask())
    masked_df = masking.read_as_role(stored, "t", role)
    assert collect_sorted_rows(masked_df) == sort_rows(
        (key, "**MASKED**") for key, _ in ROWS
    )
    assert masked_df.filter("value = '1' OR value IS NULL").isEmpty()


def test_masked_view_respects_session_role(spark, stored):
    stored.clone("t", "copy")
    masking.bind_mask(stored, "copy", "value", masking.Mask())
    masking.bind_mask(stored, "copy", "value", masking.Mask(("AUDITOR",), "?"))
    masking.create_masked_views(stored)
    assert collect_sorted_rows(spark.table("copy"), "value") == [("?",)] * 4
    spark.sql("SET VAR reader_role = 'AUDITOR'")
    assert (
        collect_sorted_rows(spark.table("copy"))
        == collect_sorted_rows(masking.read_as_role(stored, "t", None))
        == sort_rows(ROWS)
    )


def test_mask_is_inherited_by_clone_and_applies_to_qualified_name(spark, warehouse):
    warehouse.replace("secret", spark.createDataFrame(ROWS, "key string, value string"))
    masking.bind_mask(warehouse, "secret", "value", masking.Mask())
    warehouse.clone("secret", "secret_copy")
    masking.create_masked_views(warehouse)
    warehouse.append("secret_copy", warehouse.read("secret"))
    for masked_df in (
        masking.read_as_role(warehouse, "secret_copy", "PUBLIC"),
        spark.table(warehouse.sql_name("secret_copy")),
    ):
        assert collect_sorted_rows(masked_df, "value") == [("**MASKED**",)] * 8


def test_checkpoint_root_requires_configured_directory_on_cluster(tmp_path):
    def make_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        scratch.get_checkpoint_root(make_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_root(make_session(master, None))


def test_local_checkpoint_root_defaults_to_single_temp_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert {scratch.get_checkpoint_root(session) for _ in range(2)} == {
        str(path) for path in tmp_path.iterdir()
    }
    assert len(checkpoint_dirs) == 2


def test_short_lived_scratch_removes_only_folders_created_in_context(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "theirs").mkdir()
    retained_df = scratch.materialize(session.range(3))
    with scratch.short_lived_scratch():
        scratch.materialize(retained_df)
        assert len(list(tmp_path.iterdir())) == 3
    assert (
        len(list(tmp_path.iterdir())) == 2
        and (tmp_path / "theirs").exists()
        and retained_df.count() == 3
    )
