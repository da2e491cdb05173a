"""Tests for document ingestion, crash recovery and the ingest store. All documents are synthetic."""

import posixpath
from datetime import UTC, datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import col, isnull

from ratebook.operators import monitoring
from ratebook.operators.reconciliation import reconcile_segment_counts
from ratebook.plans.ingest import reports, store
from ratebook.plans.ingest.resume import resume_ingest
from ratebook.plans.ingest.run import (
    run_document_pipeline,
    ingest_documents,
    reingest_documents,
)
from ratebook.plans.ingest.settings import IngestSettings
from ratebook.sources.documents import list_documents
from ratebook.sources.warehouse import NO_ROWS, Warehouse
from tests.compare import collect_sorted_rows
from tests.faults import SimulatedCrash, CrashingWarehouse, check_after_every_crash
from tests.samples import (
    EDGE_CASE_TABLES,
    document,
    make_input_df,
    segment,
    write_files,
)

SMALL_BATCH_SETTINGS = IngestSettings(
    segments_per_range=2, chunk_size=2, load_bytes=2600
)
FILES = {
    "o'a.json": document(
        *(segment(f"A/{n}", records=n) for n in range(1, 6)),
        provider_references=[{}, {}],
    ),
    "b.json.gz": document(segment(records=3)),
    "b.v2.json": document(segment()),
    "broken.json": document(segment())[:-5],
}
EXPECTED_RANGES = [
    ("b.json.gz", 0, 0, 3, 3, 1),
    ("o'a.json", 0, 1, 3, 3, 1),
    ("o'a.json", 2, 3, 7, 7, 1),
    ("o'a.json", 4, 4, 5, 5, 1),
]


@pytest.fixture
def files(spark, tmp_path):
    return list_documents(spark, write_files(tmp_path / "stage", FILES))


def stored_ranges(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        collect_sorted_rows(
            reports.summarize_ranges(warehouse, SMALL_BATCH_SETTINGS.segments_per_range)
        )
    )


def loads_by_write(warehouse: Warehouse) -> list[set[str]]:
    """Return the non-empty load directories of `staged_chunks`, grouped by the write that created them."""
    load_dirs = [
        path
        for label, path in warehouse.loads("staged_chunks").items()
        if label != NO_ROWS
    ]
    return [set(paths) for _, paths in groupby(load_dirs, posixpath.dirname)]


def make_interrupted_ingest(spark, files) -> Warehouse:
    """Simulate a crashed ingest whose first write is complete and whose second is stored but not logged as complete."""
    warehouse = CrashingWarehouse.temporary(spark)
    warehouse.writes_left = 11
    with pytest.raises(SimulatedCrash):
        ingest_documents(warehouse, files, SMALL_BATCH_SETTINGS)
    assert len(loads_by_write(warehouse)) == 2
    return warehouse.reopened()


def test_ingest_is_idempotent(warehouse, files):
    for _ in range(2):
        report = reports.summarize_ingest(
            warehouse, ingest_documents(warehouse, files, SMALL_BATCH_SETTINGS)
        )
        assert sorted(collect_sorted_rows(report.drop("message"))) == [
            ("b.json.gz", "success", 1, 1, 0, 3, 2),
            ("b.v2.json", "error", 0, 0, 0, 0, 0),
            ("broken.json", "error", 0, 0, 0, 0, 0),
            ("o'a.json", "success", 5, 3, 2, 15, 9),
        ]
        assert stored_ranges(warehouse) == EXPECTED_RANGES
        assert warehouse.read("task_log").count() == len(FILES) + len(EXPECTED_RANGES)
        assert warehouse.read("file_headers").count() == 2


def test_monitoring_queries_report_ingest_results(warehouse, files):
    ingest_documents(warehouse, files, SMALL_BATCH_SETTINGS)
    log = warehouse.read("task_log")
    eof_rows = collect_sorted_rows(
        monitoring.segment_counts(log),
        "data_file",
        "start_rec_num",
        "total_no_of_segments",
    )
    assert sorted(eof_rows) == [("b.json.gz", 0, 1), ("o'a.json", 4, 5)]
    failed_df = monitoring.ingest_progress(monitoring.step_runs(log)).filter(
        "steps_failed > 0"
    )
    assert collect_sorted_rows(failed_df, "data_file") == [
        ("b.v2.json",),
        ("broken.json",),
    ]
    reconciled_df = reconcile_segment_counts(
        warehouse.read("segment_headers"), warehouse.read("staged_chunks")
    )
    assert collect_sorted_rows(reconciled_df, "status") == [("ok",)] * 6


def test_reingest_replaces_only_the_matching_file(spark, warehouse, files, tmp_path):
    ingest_documents(warehouse, files, SMALL_BATCH_SETTINGS)
    previous_headers = warehouse.read("file_headers")
    stage = write_files(
        tmp_path / "new",
        {"o'a.json": document(segment()), "unknown.json": document(segment())},
    )
    statuses = reingest_documents(warehouse, list_documents(spark, stage))
    assert sorted(
        collect_sorted_rows(
            reports.summarize_reingest(warehouse, previous_headers, statuses)
        )
    ) == [
        ("b.json.gz", "untouched", 1, 1, 0, 3),
        ("o'a.json", "replaced", 1, 1, 0, 1),
    ]
    assert stored_ranges(warehouse) == [EXPECTED_RANGES[0], ("o'a.json", 0, 0, 1, 1, 1)]


def test_replacing_one_document_preserves_most_data_files(spark, warehouse, tmp_path):
    stage = write_files(
        tmp_path / "all", {f"{i}.json": document(segment()) for i in range(60)}
    )
    ingest_documents(warehouse, list_documents(spark, stage))
    original_files = set(warehouse.read("staged_chunks").inputFiles())
    stage = write_files(tmp_path / "new", {"7.json": document(segment("new"))})
    ingest_documents(warehouse, list_documents(spark, stage))
    chunks = warehouse.read("staged_chunks")
    assert len(original_files.intersection(chunks.inputFiles())) > 0.8 * len(
        original_files
    )
    assert chunks.count() == 60 and collect_sorted_rows(
        chunks.filter("p_data_fl = '7'"), "p_billing_code"
    ) == [("new",)]


def test_basename_collision_is_rejected_and_preserves_existing_chunks(
    spark, warehouse, files, tmp_path
):
    ingest_documents(warehouse, files, SMALL_BATCH_SETTINGS)
    conflicting_files = list_documents(
        spark, write_files(tmp_path / "new", {"b.a.json": document(segment())})
    )
    assert collect_sorted_rows(ingest_documents(warehouse, conflicting_files)) == [
        ("b.a.json", "error", "its base name belongs to b.json.gz")
    ]
    assert stored_ranges(warehouse) == EXPECTED_RANGES


def test_prices_are_independent_of_batch_settings(spark, files):
    default_prices, small_batch_prices = (
        collect_sorted_rows(
            run_document_pipeline(Warehouse.temporary(spark), files, settings)
        )
        for settings in (IngestSettings(), SMALL_BATCH_SETTINGS)
    )
    assert default_prices == small_batch_prices and len(default_prices) == 18


def test_resume_completes_ingest_from_any_crash_point(spark, files):
    def ingest(warehouse: Warehouse) -> None:
        ingest_documents(warehouse, files, SMALL_BATCH_SETTINGS)

    def resume_and_verify(warehouse: Warehouse) -> None:
        assert resume_ingest(warehouse).isEmpty()
        assert stored_ranges(warehouse) == EXPECTED_RANGES
        assert [
            warehouse.read(table).count()
            for table in ("file_headers", "segment_headers")
        ] == [2, 6]
        assert warehouse.read("task_log").filter(isnull("end_time")).isEmpty()

    check_after_every_crash(spark, ingest, resume_and_verify, fewest_writes=1)


def test_resume_preserves_completed_loads(spark, files):
    warehouse = make_interrupted_ingest(spark, files)
    completed_dirs, incomplete_dirs = loads_by_write(warehouse)
    resume_ingest(warehouse)
    load_dirs = warehouse.loads("staged_chunks").values()
    assert completed_dirs.issubset(load_dirs) and incomplete_dirs.isdisjoint(load_dirs)
    resume_ingest(warehouse)
    assert list(warehouse.loads("staged_chunks").values()) == list(load_dirs)


def test_resume_does_not_mix_file_versions(spark, files, tmp_path):
    warehouse = make_interrupted_ingest(spark, files)
    write_files(tmp_path / "stage", {"o'a.json": document(*[segment("changed")] * 5)})
    assert {row.data_file for row in resume_ingest(warehouse).collect()} == {"o'a.json"}
    assert (
        warehouse.read("staged_chunks").filter("p_billing_code = 'changed'").isEmpty()
    )


def test_views_reflect_table_changes_and_inserts_get_default_timestamps(
    spark, warehouse
):
    def count_rows(name: str) -> int:
        return spark.table(warehouse.sql_name(name)).count()

    def insert_step_and_check_defaults(data_file: str) -> None:
        before_insert = datetime.now(UTC)
        spark.sql(
            f"INSERT INTO {warehouse.backing_name('task_log')} (data_file) VALUES ('{data_file}')"
        )
        row = warehouse.read("task_log").filter(col("data_file") == data_file).first()
        for timestamp in (row.start_time, row.inserted_at):
            assert before_insert <= timestamp.replace(tzinfo=UTC) <= datetime.now(UTC)

    store.create_store(warehouse)
    store.create_views(warehouse)
    insert_step_and_check_defaults("first.json")
    warehouse.append(
        "task_log", make_input_df(spark, "task_log", EDGE_CASE_TABLES["task_log"][:1])
    )
    insert_step_and_check_defaults("second.json")
    assert count_rows("ingest_elapsed") == 3

    source_tables = {
        name: make_input_df(spark, name, EDGE_CASE_TABLES[name])
        for name in store.STORE_TABLES
    }
    store.import_tables(warehouse, source_tables)
    assert count_rows("negotiated_prices") > 0
    assert {"provider_groups", "segment_chunk_raw"} < set(
        spark.table(warehouse.sql_name("negotiated_prices")).columns
    )

    store.create_store(warehouse)
    assert {count_rows(view) for view in store.create_views(warehouse)} == {0}


def test_list_stage_files_flags_ingested_files(spark, tmp_path):
    stage = write_files(
        tmp_path, {"data/twice.json": "é", "data/new.json": "", "elsewhere/a.json": ""}
    )
    inventory = reports.list_stage_files(
        spark,
        stage,
        make_input_df(spark, "file_headers", EDGE_CASE_TABLES["file_headers"]),
    )
    expected = [
        ("data/new.json", 0, False),
        ("data/twice.json", 2, True),
        ("elsewhere/a.json", 0, False),
    ]
    assert collect_sorted_rows(inventory.drop("modified_at")) == expected
