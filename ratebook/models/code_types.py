"""Impute missing billing code types from the format of the code.

Each code is mapped to increasingly general patterns: 'J1113' becomes 'J9999', 'A9999', 'A9' and a
catch-all. Labeled codes vote for their type under each of their patterns. The predicted type is
the one with the highest weighted vote share, with more specific patterns weighted higher.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    substring,
    trim,
    upper,
    when,
)

from ratebook.frames import row_count, total
from ratebook.scratch import materialize

# Weight of a pattern relative to the next coarser one, given enough codes to outweigh the smoothing.
_DETAIL_FACTOR = 2.0
_SMOOTHING_VOTES = 2.0


def default_hold_out() -> Column:
    """Return the default holdout predicate: codes whose third character is 3 or 7 (about 20%)."""
    return substring("billing_code", 3, 1).isin("3", "7")


def known_code_types(raw_rates: DataFrame) -> DataFrame:
    """Return each non-empty code's most frequent declared type (`known_type`) and its `untyped_rows` count."""
    declared_type = nullif("billing_code_type", lit("")).alias("type")
    counts = (
        raw_rates.filter(col("billing_code") != "")
        .groupBy("billing_code", declared_type)
        .count()
    )
    return counts.groupBy("billing_code").agg(
        _argmax_type("count").alias("known_type"),
        total(when(col("type").isNull(), col("count"))).alias("untyped_rows"),
    )


def impute_billing_code_type(
    raw_rates: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return `known_code_types` with `held_out` and `predicted_type`. Held-out codes are excluded from training."""
    held_out = default_hold_out() if held_out is None else held_out
    codes = materialize(known_code_types(raw_rates)).withColumn("held_out", held_out)
    patterns = codes.select(
        "*", posexplode(_code_patterns()).alias("coarseness", "pattern")
    )
    pattern_keys = ["coarseness", "pattern"]

    training_patterns = patterns.filter(
        ~col("held_out") & col("known_type").isNotNull()
    )
    votes = training_patterns.groupBy(
        *pattern_keys, col("known_type").alias("type")
    ).count()
    vote_share = col("count") / (
        F.sum("count").over(Window.partitionBy(*pattern_keys)) + _SMOOTHING_VOTES
    )
    model = votes.withColumn(
        "support", vote_share / F.pow(_DETAIL_FACTOR, "coarseness")
    )

    scores = (
        patterns.join(model, pattern_keys, "left")
        .groupBy(*codes.columns, "type")
        .agg(F.sum("support").alias("score"))
    )
    return scores.groupBy(codes.columns).agg(
        _argmax_type("score").alias("predicted_type")
    )


def held_out_accuracy(imputed: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of held-out codes that have a known type."""
    labeled_holdout = imputed.filter(col("held_out") & col("known_type").isNotNull())
    is_correct = col("predicted_type").eqNullSafe(col("known_type")).cast("double")
    return labeled_holdout.agg(
        row_count().alias("held_out_codes"), avg(is_correct).alias("accuracy")
    )


def _code_patterns() -> Column:
    digits_masked = regexp_replace(upper(trim("billing_code")), "[0-9]", "9")
    shape = regexp_replace(digits_masked, r"\p{L}", "A")
    return array(digits_masked, shape, regexp_replace(shape, r"(.)\1++", "$1"), lit(""))


def _argmax_type(score_col: str) -> Column:
    """Aggregate to the non-null `type` with the highest `score_col`, breaking ties in code point order."""
    return F.min(when(col("type").isNotNull(), struct(-col(score_col), "type")))["type"]
