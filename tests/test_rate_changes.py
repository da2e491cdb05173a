"""Tests for detecting rate changes between deliveries."""

from ratebook import concurrency
from ratebook.operators.history import detect_rate_changes
from tests.samples import JANUARY, JUNE, make_input_df, rate
from tests.shuffles import get_shuffle_row_counts


def test_offers_are_shuffled_once_and_partition_count_scales_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(concurrency, "ROWS_PER_TASK", 30)
    group_ids = [str(number) for number in range(200)]
    rates = [
        rate("1", group_ids, delivered_at=JANUARY),
        rate("2", group_ids, delivered_at=JUNE),
    ]
    changes_df = detect_rate_changes(make_input_df(spark, "raw_rates", rates))
    assert [row.change_percent for row in changes_df.collect()] == [100] * 200
    assert get_shuffle_row_counts(changes_df) == [400]
    assert changes_df.rdd.getNumPartitions() >= 40
