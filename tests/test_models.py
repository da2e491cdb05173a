"""Tests that evaluate models on held-out data or against brute force. The billing code items are synthetic."""

import logging
import math
import random
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, regexp_replace, substring, when

from ratebook.models import code_types, forecast
from ratebook.models.local_codes import match_local_codes
from ratebook.models.price_tiers import find_optimal_cluster_starts
from ratebook.queries import estimates
from ratebook.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.samples import JUNE, make_input_df, rate


def squared_error(clusters) -> float:
    return sum(len(values) * np.var(values) for values in clusters if len(values))


def least_squared_error(values: np.ndarray, num_clusters: int) -> float:
    starts = find_optimal_cluster_starts(np.ones(len(values)), values, num_clusters)
    return squared_error(np.split(values, starts))


def test_cluster_boundaries_achieve_brute_force_optimum():
    rng = random.Random(5)
    for size in range(4, 12):
        values = np.sort([rng.lognormvariate(0, 2) for _ in range(size)])
        brute_force_error = min(
            squared_error(np.split(values, starts))
            for starts in combinations(range(1, size), 3)
        )
        assert least_squared_error(values, 4) == pytest.approx(brute_force_error)


def test_tiers_are_monotonic_in_relative_price_and_near_optimal(spark, tables):
    tiers_df = estimates.group_price_tiers(spark, tables)
    assert_matches_sql(
        tiers_df.drop("tier"), tables, estimates.RELATIVE_GROUP_PRICES_SQL
    )
    groups = sorted(collect_sorted_rows(tiers_df, "relative_price", "tier"))
    log_prices = np.log([price for price, _ in groups])
    tiers = np.array([tier for _, tier in groups])
    assert list(tiers) == sorted(tiers) and set(tiers) <= {1, 2, 3, 4}
    assert (
        squared_error(log_prices[tiers == tier] for tier in range(1, 5))
        <= 1.01 * least_squared_error(log_prices, 4) + 1e-12
    )


@pytest.mark.parametrize("folder", ["small_tables", "medium_tables"])
def test_forecast_outperforms_baseline_on_held_out_month(spark, request, folder):
    folder = request.getfixturevalue(folder)
    predictions_df = forecast.forecast_rates(
        read_table(spark, folder, "raw_rates"), JUNE
    )
    assert_matches_sql(
        predictions_df.drop("predicted_rate"),
        folder,
        estimates.LATER_RATES_AND_BASELINE_SQL,
    )
    errors = forecast.forecast_errors(predictions_df).first()
    assert errors.model_error <= 0.7 * errors.baseline_error


def test_forecast_has_no_target_leakage_and_handles_unseen_values(spark, odd_tables):
    rates_df = read_table(spark, odd_tables, "raw_rates")
    is_held_out = month("delivered_at") >= 6
    altered_df = rates_df.withColumn(
        "negotiated_rate", when(is_held_out, "77777").otherwise(col("negotiated_rate"))
    )
    original_preds, altered_preds = (
        [
            row[-1]
            for row in collect_sorted_rows(
                forecast.forecast_rates(df, JUNE), *forecast.RATE_KEY, "predicted_rate"
            )
        ]
        for df in (rates_df, altered_df)
    )
    assert (
        original_preds == pytest.approx(altered_preds)
        and len(original_preds) == 3
        and all(0 < value < math.inf for value in original_preds)
    )
    assert forecast.forecast_rates(rates_df, datetime(2000, 1, 1)).isEmpty()


def test_model_runs_log_evaluation_metrics(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "ratebook"):
        estimates.predict_next_month_rates(spark, tables)
        imputed_df = estimates.impute_billing_code_type(spark, tables)
    assert all(
        metric in caplog.text
        for metric in ("model_error", "baseline_error", "accuracy")
    )
    assert_matches_sql(
        imputed_df.drop("predicted_type"), tables, estimates.KNOWN_CODE_TYPES_SQL
    )


def test_imputation_is_accurate_on_held_out_codes_without_leakage(spark, medium_tables):
    rates_df = read_table(spark, medium_tables, "raw_rates")
    imputed_df = code_types.impute_billing_code_type(rates_df)
    metrics = code_types.held_out_accuracy(imputed_df).first()
    assert metrics.held_out_codes >= 50 and metrics.accuracy >= 0.97
    corrupted_type = when(code_types.default_hold_out(), "SPOILT").otherwise(
        col("billing_code_type")
    )
    reimputed_df = code_types.impute_billing_code_type(
        rates_df.withColumn("billing_code_type", corrupted_type)
    )
    assert collect_sorted_rows(
        reimputed_df, "billing_code", "predicted_type"
    ) == collect_sorted_rows(imputed_df, "billing_code", "predicted_type")


def test_unseen_code_falls_back_to_most_frequent_type_or_null(spark):
    base_rows = [rate(code="?!", billing_code_type=None), rate(code="00300")]
    for training_rows, expected in (
        ([], None),
        ([rate(code="1", billing_code_type="RC")], "RC"),
    ):
        imputed_df = code_types.impute_billing_code_type(
            make_input_df(spark, "raw_rates", base_rows + training_rows)
        )
        assert {row.predicted_type for row in imputed_df.collect()} == {expected}


def test_price_breaks_text_similarity_ties_and_dissimilar_codes_stay_unmatched(spark):
    knee_fields = {
        "name": "Knee scan",
        "description": "Knee scan of the left joint, without contrast",
    }
    local_type = {"billing_code_type": "LOCAL"}
    filler_text = " ".join(f"clause{number}" for number in range(200))
    rates = [
        rate("900", code="11111", **knee_fields),
        rate("100", code="22222", **knee_fields),
        rate(
            "100",
            code="33333",
            name="Hand splint",
            description=f"Hand splint of the left side; {filler_text}",
        ),
        rate(
            "110",
            code="x-1 ",
            name="KNEE SCAN",
            description="knee scan left joint - w/o contrast",
            **local_type,
        ),
        rate(
            "800",
            code="X-1",
            feed_file="south/rates/a.csv",
            **knee_fields,
            **local_type,
        ),
        rate(
            "N/A", code="X-2", name="Hand splint", description="left side", **local_type
        ),
        rate("100", code="X-3", name="Parking", description="of the car", **local_type),
        rate("100", code="X-4", name=None, description=None, **local_type),
    ]
    matches_df = match_local_codes(make_input_df(spark, "raw_rates", rates))
    assert collect_sorted_rows(
        matches_df, "feed_folder", "local_code", "standard_code", "price_ratio"
    ) == [
        ("north", "X-2", "33333", None),
        ("north", "X-3", None, None),
        ("north", "X-4", None, None),
        ("north", "x-1 ", "22222", pytest.approx(1.1)),
        ("south", "X-1", "11111", pytest.approx(8 / 9)),
    ]


def test_matching_recovers_standard_codes_relabelled_as_local(spark, medium_tables):
    rates_df = read_table(spark, medium_tables, "raw_rates").filter(
        "billing_code_type IN ('CPT', 'HCPCS')"
    )
    is_relabelled = col("feed_file").startswith(
        rates_df.agg(F.min(substring("feed_file", 1, 4))).first()[0]
    )
    overrides = {
        "billing_code_type": lit("LOCAL"),
        "description": regexp_replace("description", "(?i) of the|,", ""),
    }
    matches_df = match_local_codes(
        rates_df.filter(~is_relabelled).union(
            rates_df.filter(is_relabelled).withColumns(overrides)
        )
    )
    is_correct = [
        row.standard_code == row.local_code.strip().upper()
        for row in matches_df.collect()
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.95
