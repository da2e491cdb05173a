"""Tests for per-provider price gaps between payers."""

from ratebook.operators.provider_prices import payer_gaps_by_npi
from tests.shuffles import make_shared_npi_feeds, get_shuffle_row_counts


def test_payers_are_compared_without_shuffling_rows_per_provider(spark):
    gaps_df = payer_gaps_by_npi(*make_shared_npi_feeds(spark, codes=50, npis=40))
    assert [row[3:] for row in gaps_df.collect()] == [
        (2, "NORTH", 10.0, "NORTH", 10.0, 1.0)
    ] * 50 * 40
    assert sum(get_shuffle_row_counts(gaps_df)) < 50 * 40 / 4
