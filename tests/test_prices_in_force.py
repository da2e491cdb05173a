"""Tests for each provider's effective prices as of a given date."""

from datetime import date

from ratebook.operators.history import npi_prices_in_force
from tests.shuffles import make_shared_npi_feeds, get_shuffle_row_counts


def test_prices_fan_out_to_providers_after_final_shuffle(spark):
    prices_df = npi_prices_in_force(
        *make_shared_npi_feeds(spark, codes=50, npis=40), date(2025, 7, 1)
    )
    assert [row[5:] for row in prices_df.collect()] == [(2, 10, 10)] * 50 * 40
    assert sum(get_shuffle_row_counts(prices_df)) < 50 * 40 / 4
