"""Streaming jobs match the batch results, even when a micro-batch is replayed after writing its output."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ratebook.operators import monitoring
from ratebook.operators.averages import payer_code_averages
from ratebook.operators.flatten import explode_rates_by_group
from ratebook.operators.provider_prices import npi_price_ranges, build_npi_membership
from ratebook.operators.quality import daily_null_counts
from ratebook.sources import feeds
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import loads, sink, summaries
from tests.compare import collect_sorted_rows
from tests.faults import SimulatedCrash
from tests.samples import EDGE_CASE_TABLES, as_arrow, make_input_df


class FailAfterWriteWarehouse(Warehouse):
    """Warehouse that raises after each write, so Spark never commits the micro-batch."""

    def append(self, *args, **kwargs):
        super().append(*args, **kwargs)
        raise SimulatedCrash

    def replace(self, *args):
        super().replace(*args)
        raise SimulatedCrash


@pytest.fixture
def run_with_failures(spark, warehouse, tmp_path, monkeypatch):
    """Stream a table's edge-case rows in reverse order as three batches, each failing once before a retry."""
    monkeypatch.setattr(sink, "MOST_LOADS", 2)

    def run(table: str, start_query):
        rows = EDGE_CASE_TABLES[table][::-1]
        for batch_id in range(3):
            pq.write_table(
                as_arrow(table, rows[batch_id::3]), tmp_path / f"{batch_id}.parquet"
            )
            failing_warehouse = FailAfterWriteWarehouse(
                spark, warehouse.root, warehouse.namespace
            )
            with pytest.raises(StreamingQueryException):
                start_query(
                    failing_warehouse,
                    sink.read_input_stream(spark, str(tmp_path), table),
                ).awaitTermination()
            start_query(
                warehouse, sink.read_input_stream(spark, str(tmp_path), table)
            ).awaitTermination()
        return make_input_df(spark, table, rows)

    return run


def test_feed_records(warehouse, run_with_failures):
    records = feeds.RATES.own(run_with_failures("feed_records", loads.start_feed_load))
    parsed = feeds.parse_records(records, feeds.RATES)
    assert collect_sorted_rows(
        warehouse.read(loads.STREAMED_RATES)
    ) == collect_sorted_rows(
        explode_rates_by_group(feeds.filter_valid_records(parsed), "feed_file")
    )
    assert collect_sorted_rows(
        warehouse.read(loads.STREAMED_REJECTS)
    ) == collect_sorted_rows(feeds.rejected(parsed, feeds.RATES))
    assert (
        loads.feed_load_summary(warehouse).agg(F.sum("records")).first()[0]
        == records.count()
    )


def test_documents(warehouse, run_with_failures):
    run_with_failures("rate_files", loads.start_document_load)
    price_counts = (
        loads.document_load_summary(warehouse)
        .groupBy("data_file")
        .agg(F.sum("price_count"))
    )
    assert dict(price_counts.collect()) == {
        "a.json": 4,
        "a.v2.json.gz": 1,
        "b c-é+'(1).json.gz": 3,
        "many.json": 1001,
    }
    assert warehouse.read(loads.UNREADABLE_DOCUMENTS).count() == 6


def test_compaction_limits_load_count_without_rewriting_large_load(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sink, "MOST_LOADS", 5)
    large_load_files = warehouse.replace("t", spark.range(-200_000, 0)).inputFiles()
    for batch_id in (i for i in range(12) for _ in range(1 + i % 2)):
        sink.append_batch(
            warehouse,
            "t",
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"batch_{batch_id}",
        )
        assert len(warehouse.loads("t")) <= 5
    assert set(large_load_files) < set(warehouse.read("t").inputFiles())
    for df in (warehouse.read("t"), spark.table(warehouse.sql_name("t"))):
        assert sorted(df.filter("id >= 0").collect()) == [*zip(range(12))]


def test_payer_code_averages(warehouse, run_with_failures):
    rates = explode_rates_by_group(
        run_with_failures("raw_rates", summaries.start_payer_code_averages)
    )
    assert collect_sorted_rows(
        warehouse.read(summaries.PAYER_CODE_AVERAGES)
    ) == collect_sorted_rows(payer_code_averages(rates))


def test_null_monitor(warehouse, run_with_failures):
    rates = run_with_failures("raw_rates", summaries.start_null_monitor)
    assert collect_sorted_rows(
        warehouse.read(summaries.NULL_MONITOR)
    ) == collect_sorted_rows(daily_null_counts(rates))


def test_npi_price_ranges(spark, warehouse, run_with_failures):
    providers = make_input_df(spark, "raw_providers", EDGE_CASE_TABLES["raw_providers"])
    rates = run_with_failures(
        "raw_rates", partial(summaries.start_npi_price_ranges, raw_providers=providers)
    )
    expected = npi_price_ranges(rates, build_npi_membership(providers))
    assert collect_sorted_rows(
        summaries.read_npi_price_ranges(warehouse)
    ) == collect_sorted_rows(expected)
    assert len(warehouse.loads(summaries.NPI_PRICE_RANGES)) == 2


def test_ingest_progress(warehouse, run_with_failures):
    log = run_with_failures("task_log", summaries.start_ingest_progress)
    expected = monitoring.ingest_progress(monitoring.step_runs(log))
    assert collect_sorted_rows(
        warehouse.read(summaries.INGEST_PROGRESS)
    ) == collect_sorted_rows(expected)
