"""Match payer-specific LOCAL billing codes to standard codes for use in price comparisons.

Each code is represented as a TF-IDF vector of the words in its names and descriptions. An exact
similarity join finds all standard codes that meet the threshold for a local code, and price
similarity helps rank them. Local codes are scoped to their payer, so they are matched per payer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lead,
    least,
    lit,
    ln,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    sqrt,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from ratebook.frames import join_null_safe, row_count, with_column_evaluated_once
from ratebook.functions.amounts import to_rate
from ratebook.functions.names import feed_folder
from ratebook.operators.offers import PERCENTAGE_TYPE
from ratebook.operators.ranking import add_weighted_ranks
from ratebook.scratch import materialize

LOCAL_TYPE = "LOCAL"

# Maximum fraction of a match's score deducted for a price difference from the standard code.
_PRICE_WEIGHT = 0.2
# Exclude single letters, which are artifacts of abbreviations such as w/o.
_WORD_PATTERN = r"[\p{L}\p{N}]{2,}|\p{N}"
_NUM_SLICES = 64
_PRICE_CELL_KEYS = ("billing_class", "is_percentage")


def match_local_codes(raw_rates: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Return the best standard code for each payer folder and local code, or nulls if none matches.

    `wording_similarity` is the cosine similarity, `price_ratio` is the local-to-standard price ratio
    within the same billing classes, and `score` combines them on a 0 to 1 scale. `runner_up_score`
    indicates how ambiguous the match is. Codes are trimmed and compared case-insensitively.
    """
    wordings = materialize(_aggregate_wordings(raw_rates))
    pairs = materialize(
        _find_similar_codes(
            materialize(_build_tf_idf_vectors(wordings)), min_similarity
        )
    )
    price_ratio = exp("log_ratio")
    price_similarity = coalesce(least(price_ratio, 1 / price_ratio), lit(0.5))
    scored_pairs = pairs.join(
        _mean_log_ratios(pairs, wordings), ["code", "standard"], "left"
    ).withColumn(
        "score", col("similarity") * (1 - _PRICE_WEIGHT * (1 - price_similarity))
    )
    score_window = Window.partitionBy("code").orderBy(
        desc(F.round("score", 9)), "standard"
    )
    best_matches = (
        scored_pairs.withColumn("place", row_number().over(score_window))
        .filter(col("place") <= 2)
        .withColumn(
            "runner_up_score",
            lead("score").over(Window.partitionBy("code").orderBy("place")),
        )
        .filter(col("place") == 1)
    )
    code_variants = (
        wordings.filter(_is_local())
        .groupBy("code", "billing_code")
        .agg(F.sum("rows").alias("local_rows"))
    )
    return code_variants.join(best_matches, "code", "left").select(
        col("code.payer").alias("feed_folder"),
        col("billing_code").alias("local_code"),
        "local_rows",
        col("standard.text").alias("standard_code"),
        col("standard.type").alias("standard_code_type"),
        col("similarity").alias("wording_similarity"),
        price_ratio.alias("price_ratio"),
        "score",
        "runner_up_score",
    )


def _is_local() -> Column:
    return col("code.type") == LOCAL_TYPE


def _aggregate_wordings(raw_rates: DataFrame) -> DataFrame:
    """Aggregate row counts and log rates by code variant, wording and price cell. This is the only scan of the rates."""
    code_type = upper(trim("billing_code_type"))
    code_text = upper(trim("billing_code"))
    code = struct(
        code_text.alias("text"),
        code_type.alias("type"),
        when(code_type == LOCAL_TYPE, feed_folder()).alias("payer"),
    )
    typed_rates = raw_rates.filter((code_type != "") & (code_text != ""))
    return (
        with_column_evaluated_once(
            typed_rates, "log_rate", ln(to_rate(col("negotiated_rate")))
        )
        .withColumns(
            {
                "code": code,
                "is_percentage": col("negotiated_type").eqNullSafe(PERCENTAGE_TYPE),
            }
        )
        .groupBy("code", "billing_code", "name", "description", *_PRICE_CELL_KEYS)
        .agg(
            row_count().alias("rows"),
            F.sum("log_rate").alias("logs"),
            count("log_rate").alias("rates"),
        )
    )


def _build_tf_idf_vectors(wordings: DataFrame) -> DataFrame:
    """Build L2-normalized TF-IDF vectors as (code, word, tf_idf, frequency) rows.

    Each row's name and description are weighted equally, regardless of length.
    """
    texts = wordings.groupBy("code", "name", "description").agg(
        F.sum("rows").alias("rows")
    )
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    occurrences = with_column_evaluated_once(
        texts.withColumn("text", explode(array("name", "description"))), "words", words
    ).select(
        "code",
        (col("rows") / sqrt(size("words"))).alias("use"),
        explode("words").alias("word"),
    )
    term_frequencies = materialize(
        occurrences.groupBy("code", "word").agg(F.sum("use").alias("use"))
    )
    num_standard_codes = wordings.filter(~_is_local()).select("code").distinct().count()
    doc_frequencies = materialize(
        term_frequencies.groupBy("word").agg(count_if(~_is_local()).alias("frequency"))
    )
    idf = ln(1 + lit(num_standard_codes + 1) / (col("frequency") + 1))
    weighted_terms = term_frequencies.join(doc_frequencies, "word").withColumn(
        "tf_idf", col("use") * idf
    )
    norms = weighted_terms.groupBy("code").agg(
        sqrt(F.sum(col("tf_idf") ** 2)).alias("length")
    )
    normalized_tf_idf = (col("tf_idf") / col("length")).alias("tf_idf")
    return weighted_terms.join(norms, "code").select(
        "code", "word", normalized_tf_idf, "frequency"
    )


def _find_similar_codes(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Return (code, standard, similarity) for all pairs with cosine similarity of at least `min_similarity`.

    Uses prefix filtering. With words ordered rarest first, the cosine of two vectors is bounded by the
    product of their suffix norms from the first shared word. Joining on each code's rarer words
    therefore prunes most candidates that share only common words, with no false negatives.
    """
    matchable_terms = vectors.filter(col("frequency") > 0)
    frequency_desc = -(
        col("frequency") * _NUM_SLICES + pmod(xxhash64("word"), lit(_NUM_SLICES))
    )
    ranked_terms = add_weighted_ranks(
        matchable_terms, ["code"], frequency_desc, "word", col("tf_idf") ** 2
    )
    prefix_terms = materialize(
        ranked_terms.filter(col("before") + col("weight") >= min_similarity**2 - 1e-9)
    )
    standard_prefix_terms = prefix_terms.filter(~_is_local()).select(
        col("code").alias("standard"), "word"
    )
    candidates = (
        prefix_terms.filter(_is_local())
        .join(standard_prefix_terms, "word")
        .select("code", "standard")
        .distinct()
    )

    local_terms = matchable_terms.filter(_is_local())
    standard_terms = (
        matchable_terms.filter(~_is_local())
        .select("code", "word", "tf_idf")
        .toDF("standard", "word", "other")
    )
    shared_terms = candidates.join(local_terms, "code").join(
        standard_terms, ["standard", "word"]
    )
    cosine = least(F.sum(col("tf_idf") * col("other")), lit(1.0))
    pairs = shared_terms.groupBy("code", "standard").agg(cosine.alias("similarity"))
    return pairs.filter(col("similarity") >= min_similarity)


def _mean_log_ratios(pairs: DataFrame, wordings: DataFrame) -> DataFrame:
    """Return each pair's weighted mean `log_ratio` over the price cells where both codes have rates."""
    cells = wordings.filter(col("rates") > 0).groupBy("code", *_PRICE_CELL_KEYS)
    levels = cells.agg(
        (F.sum("logs") / F.sum("rates")).alias("level"), F.sum("rates").alias("rates")
    )
    standard_levels = levels.toDF(
        "standard", *_PRICE_CELL_KEYS, "standard_level", "standard_rates"
    )
    paired_levels = join_null_safe(
        pairs.join(levels, "code"), standard_levels, ["standard", *_PRICE_CELL_KEYS]
    )
    weight = least("rates", "standard_rates")
    mean_log_ratio = F.sum((col("level") - col("standard_level")) * weight) / F.sum(
        weight
    )
    return paired_levels.groupBy("code", "standard").agg(
        mean_log_ratio.alias("log_ratio")
    )
