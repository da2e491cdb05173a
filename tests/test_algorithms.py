"""Test distributed algorithms against brute-force results, on inputs with skewed keys and long chains."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratebook.operators import flatten, graphs, quantiles
from ratebook.operators.price_views import negotiated_prices
from ratebook.operators.reach import GroupMembership
from ratebook.operators.similarity import find_similar_sets
from ratebook.queries import benchmarks, lookups, table_builds
from ratebook.queries.sql_terms import statement
from ratebook.sources.tables import read_chunks, read_table
from tests.compare import sort_rows, collect_sorted_rows, run_sql


@pytest.mark.parametrize("largest_sorted_bin", [quantiles.LARGEST_SORTED_BIN, 1])
def test_quantiles_are_exact(spark, monkeypatch, largest_sorted_bin):
    monkeypatch.setattr(quantiles, "LARGEST_SORTED_BIN", largest_sorted_bin)
    rng = random.Random(1)
    keys = ["hot"] * 2000 + [None] * 30 + [""] * 2 + ["single"]
    rows = [
        (key, Decimal(rng.randint(-3000, 90_000)) / 100, rng.randint(1, 3))
        for key in keys
    ]
    rows += [("alike", Decimal(5), 1)] * 10 + [
        ("far", Decimal("-99999999.99"), 1),
        ("far", Decimal("99999999.99"), 1),
    ]
    levels = {"lowest": 0, "p10": 0.1, "median": 0.5, "p75": 0.75, "highest": 1}
    values_df = spark.createDataFrame(
        rows, "key string, value decimal(10,2), copies int"
    )
    actual = quantiles.exact_quantiles(
        values_df, ["key"], "value", levels, weight=col("copies")
    ).collect()
    assert len(actual) == 6
    for row in actual:
        key_values = [
            float(value)
            for key, value, weight in rows
            if key == row.key
            for _ in range(weight)
        ]
        assert [float(row[name]) for name in levels] == pytest.approx(
            np.quantile(key_values, list(levels.values()))
        )
        summary = [
            float(row[f"value_{name}"]) for name in ("count", "min", "max", "sum")
        ]
        assert summary == pytest.approx(
            [len(key_values), min(key_values), max(key_values), sum(key_values)]
        )


def test_rate_is_counted_once_per_distinct_group_member(spark):
    rng = random.Random(6)
    groups = {str(i): set(rng.sample(range(30), rng.randrange(6))) for i in range(20)}
    groups["hot"] = set(range(0, 30, 2))
    group_ids = [*groups, *["hot"] * 10, "unknown", None]
    rates = [
        (rng.choices(group_ids, k=rng.randrange(5)), rng.choice(["a", None]), i)
        for i in range(500)
    ]
    expected = Counter()
    for references, key, amount in rates:
        for member in set().union(
            *(groups.get(group_id, ()) for group_id in references)
        ):
            expected[member, key] += amount

    member_rows = [
        (group_id, member) for group_id, members in groups.items() for member in members
    ]
    membership = GroupMembership(
        spark.createDataFrame(member_rows, "provider_group_id string, member int"),
        "member",
    )
    df = spark.createDataFrame(
        [*rates, (None, "a", 1)],
        "provider_references array<string>, key string, amount int",
    )
    actual_df = membership.aggregate(df, ["key"], [F.sum("amount").alias("amount")])
    assert collect_sorted_rows(actual_df) == sort_rows(
        (*group_key, amount) for group_key, amount in expected.items()
    )


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(1000, node) for node in range(1001, 1400)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)
    ]
    components = {}
    for source, target in edges:
        merged = components.get(source, frozenset([source])) | components.get(
            target, frozenset([target])
        )
        components.update(dict.fromkeys(merged, merged))
    actual = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "source int, target int")
    for node, component in graphs.connected_components(edges_df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(c) for c in set(components.values()) if len(c) > 1
    )


def test_shortest_paths_on_long_cycle_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, (node + 1) % 40) for node in range(40)] + [(100, 100), (100, 100)]
    edges += [(rng.randrange(200, 240), rng.randrange(200, 240)) for _ in range(60)]
    expected = []
    for start in {source for source, _ in edges}:
        frontier, visited, depth = {start}, set(), 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            expected += [(start, target, depth) for target in frontier]
    assert collect_sorted_rows(
        graphs.shortest_paths(spark.createDataFrame(edges, "source int, target int"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    base_sets = [rng.sample(range(1, 60), rng.randint(1, 14)) for _ in range(25)]
    sets = [
        {member for member in rng.choice(base_sets) if rng.random() < 0.92}
        | {0, rng.choice([0, 0, i])}
        for i in range(200)
    ]
    sets += [set(range(1000, 1005))] * 230 + [set(range(1000, 1004))] * 3
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(str(threshold))
    ]
    member_rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    actual_df = find_similar_sets(
        spark.createDataFrame(member_rows, "set_id int, member int"), threshold
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_approx_percentile_rank_error_is_within_one_percent(spark, tables):
    exact = run_sql(
        tables,
        statement(
            """
            SELECT billing_code, grouping(reporting_entity_name) = 1, reporting_entity_name, list(rate) FROM by_group
            WHERE rate IS NOT NULL GROUP BY billing_code, ROLLUP (reporting_entity_name)"""
        ),
    )
    rates_by_key = {
        tuple(key): rates for *key, rates in zip(*exact.to_pydict().values())
    }
    actual = benchmarks.approx_rate_percentiles(spark, tables).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(rates_by_key)
    for row in actual:
        rates = rates_by_key[row[:3]]
        assert row.rate_count == len(rates) and row.p10 <= row.p50 <= row.p90
        for level, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in rates
            assert (
                sum(rate < value for rate in rates) <= (level + 0.01) * len(rates) + 1
            )
            assert (
                sum(rate <= value for rate in rates) >= (level - 0.01) * len(rates) - 1
            )


def test_approx_npi_reach_is_within_five_percent_of_distinct_count(spark, tables):
    sql = statement(
        "SELECT reporting_entity_name, billing_code, count(DISTINCT npi) FROM reached GROUP BY ALL"
    )
    exact = {
        (payer, code): npi_count
        for payer, code, npi_count in zip(*run_sql(tables, sql).to_pydict().values())
    }
    actual = benchmarks.approx_npi_reach(spark, tables).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(exact)
    assert all(
        abs(row.approx_npis - exact[row[:2]]) <= 0.05 * exact[row[:2]] for row in actual
    )


@pytest.mark.parametrize("rows", [1, 100, 5000])
def test_preview_returns_subset_of_requested_size(spark, tables, rows):
    all_rows = Counter(
        zip(
            *run_sql(tables, table_builds.BUILD_FLATTENED_RATES_SQL)
            .to_pydict()
            .values()
        )
    )
    preview_rows = Counter(
        collect_sorted_rows(lookups.preview_flattened_rates(spark, tables, rows))
    )
    assert (
        preview_rows.total() == min(rows, all_rows.total())
        and not preview_rows - all_rows
    )


def test_explode_prices_by_npi_can_keep_provider_groups(spark, odd_tables):
    prices = negotiated_prices(
        read_chunks(spark, odd_tables), read_table(spark, odd_tables, "file_headers")
    )
    with_groups = flatten.explode_prices_by_npi(prices, keep_groups=True)
    assert (
        with_groups.schema["provider_groups"].dataType
        == prices.schema["provider_groups"].dataType
    )
    assert collect_sorted_rows(
        with_groups.drop("provider_groups")
    ) == collect_sorted_rows(flatten.explode_prices_by_npi(prices))
