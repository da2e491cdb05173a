"""Per-provider rate aggregation is exact on every code path and avoids shuffling a row per rate-provider pair."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratebook.operators import reach
from ratebook.operators.provider_prices import npi_price_ranges, build_npi_membership
from tests.compare import sort_rows, collect_sorted_rows
from tests.shuffles import make_shared_npi_feeds, get_shuffle_row_counts


@pytest.mark.parametrize("most_singled_out", [2, 100])
def test_skewed_groups_count_each_rate_once_per_member(
    spark, monkeypatch, most_singled_out
):
    limits = {
        "HEAVY_PAIRS": 100,
        "LANE_PAIRS": 200,
        "HOME_MEMBERS": 4,
        "MOST_SINGLED_OUT": most_singled_out,
    }
    for name, value in limits.items():
        monkeypatch.setattr(reach, name, value)
    rng = random.Random(3)
    groups = {str(i): set(rng.sample(range(30), rng.randrange(8))) for i in range(20)}
    groups |= {"hot": set(range(0, 30, 2)), "rare": {1}}
    group_ids = [*groups, *["hot"] * 10, "unknown", None]
    reference_lists = [rng.choices(group_ids, k=rng.randrange(5)) for _ in range(500)]
    rates = [(refs, rng.choice(["a", "b", None]), 1) for refs in reference_lists]
    rates += [
        (refs, "c", 1)
        for refs in (["rare"], ["rare", None], [None, "rare"], ["rare", "rare"])
    ]
    expected = Counter(
        (member, key)
        for refs, key, _ in rates
        for member in set().union(*(groups.get(ref, ()) for ref in refs))
    )

    membership_rows = [
        (group, member) for group, members in groups.items() for member in members
    ]
    membership = reach.GroupMembership(
        spark.createDataFrame(membership_rows, "provider_group_id string, member int"),
        "member",
    )
    rates_df = spark.createDataFrame(
        [*rates, (None, "a", 1)],
        "provider_references array<string>, key string, amount int",
    )
    result_df = membership.aggregate(
        rates_df, ["key"], [F.sum("amount").alias("amount")]
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*group_key, amount) for group_key, amount in expected.items()
    )


def test_price_ranges_fan_out_to_providers_after_the_last_shuffle(spark):
    rates, providers = make_shared_npi_feeds(spark, codes=50, npis=40)
    ranges = npi_price_ranges(rates, build_npi_membership(providers))
    assert len(ranges.collect()) == 50 * 40
    assert sum(get_shuffle_row_counts(ranges)) < 50 * 40 / 4
