"""Score documents for toxicity using gradient-boosted trees over dense features, with isotonic calibration.

Training first mines a lexicon of the words and stems that are significantly overrepresented in toxic examples.
Each example's features use an out-of-fold lexicon, and the calibration is fitted on out-of-fold predictions.
Otherwise both would overfit to terms that appear in the training texts by chance.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count_if,
    isnotnull,
    log,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from ratebook.llm.corpus import bounded_sample
from ratebook.llm.learning import BoostedTrees, Isotonic
from ratebook.llm.steps import checkpoint_to_parquet
from ratebook.llm.tasks import (
    to_list_array,
    map_slices,
    run_starts,
    broadcast_by_value,
    slice_batches,
)
from ratebook.llm.toxicity_features import FEATURES, Lexicon, TokenisedTexts
from ratebook.llm.words import LOWER_CASE_TABLE, Words
from ratebook.scratch import short_lived_scratch

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
MAX_TERMS = 50_000

_NUM_FOLDS = 5
_MIN_EVIDENCE = 4.0
_FAMILY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Model trained by `fit_toxicity`. Its size is bounded by `MAX_TERMS` and the number of examples."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration(
            self.trees.margins(TokenisedTexts(texts).features(self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on a sample of at most `max_examples` documents labelled by `labels` (doc_id, toxic).

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
    Exact duplicates and most near-duplicates count once. With only one class, the model scores every text
    as that class; with no examples, it scores every text 0.
    """
    with short_lived_scratch():
        examples = _sample_examples(docs, labels, max_examples)
        *fold_lexicons, lexicon = _mine_lexicons(examples)
        extract_features = partial(
            _extract_features, broadcast_by_value(docs.sparkSession, fold_lexicons)
        )
        table = map_slices(
            examples,
            extract_features,
            "family long, fold int, toxic int, features array<double>",
        ).toArrow()

    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    folds = table["fold"].to_numpy()
    targets = table["toxic"].to_numpy()
    margins = np.zeros(len(targets))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        margins[is_holdout] = BoostedTrees.fit(
            features[~is_holdout], targets[~is_holdout]
        ).margins(features[is_holdout])
    calibration = (
        Isotonic.fit(margins, targets)
        if len(targets)
        else Isotonic(np.zeros(1), np.zeros(1))
    )
    return ToxicityModel(lexicon, BoostedTrees.fit(features, targets), calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a score from 0 to 1 per row, based only on its full text. Null text is treated as empty."""
    return docs.select("doc_id", _toxicity_score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, unchanged."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batch_scores = [
            broadcast_model.value.scores(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})], "text")
        ]
        return pa.array(np.concatenate([np.empty(0), *batch_scores]))

    return toxicity(make_valid_utf8("text"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples (family, fold, toxic, text), deduplicated by label and family (the text's shingle MinHash)."""
    valid_labels = labels.filter(isnotnull("toxic")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sample = broadcast(
        bounded_sample(
            checkpoint_to_parquet(valid_labels), max_examples, xxhash64("doc_id")
        )
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        sample, "doc_id"
    )
    texts_with_family = map_slices(
        texts, _with_family, "family long, toxic int, text string"
    )
    deduplicated = texts_with_family.groupBy("family", "toxic").agg(
        F.max("text").alias("text")
    )
    return checkpoint_to_parquet(
        deduplicated.withColumn("fold", pmod("family", _NUM_FOLDS).cast("int"))
    )


def _with_family(examples: pa.RecordBatch) -> list:
    words = Words(examples["text"], LOWER_CASE_TABLE)
    starts, widths = words.shingles(_FAMILY_SHINGLE_WORDS)
    min_hashes = np.full(examples.num_rows, np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        words.owners[starts],
        words.fingerprints(starts, widths).view(np.int64),
    )
    return [min_hashes, examples["toxic"], examples["text"]]


def _mine_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon mined from all examples."""
    count_cols = [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]
    schema = ", ".join(["term long", *(f"{name} int" for name in count_cols)])
    counts = map_slices(examples, _count_terms, schema, max_bytes=4 << 20)
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    base_rate = examples.select(
        (count_if(col("toxic") == 1) + 0.5) / (F.count("toxic") + 1)
    ).first()[0]
    evidence = [
        _evidence([fold for fold in range(_NUM_FOLDS) if fold != holdout], base_rate)
        for holdout in range(_NUM_FOLDS + 1)
    ]
    candidates = counts.filter(
        sum(col(f"toxic_{fold}") for fold in range(_NUM_FOLDS)) > 1
    )
    terms = candidates.select("term", array(*evidence).alias("evidence")).filter(
        array_max("evidence") > 0
    )
    top_terms = (
        terms.orderBy(array_max("evidence").desc(), "term").limit(MAX_TERMS).toArrow()
    )

    hashes = top_terms["term"].to_numpy()
    evidence_by_lexicon = (
        top_terms["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
        .T
    )
    return [
        Lexicon(hashes[values >= _MIN_EVIDENCE], values[values >= _MIN_EVIDENCE])
        for values in evidence_by_lexicon
    ]


def _count_terms(examples: pa.RecordBatch) -> list:
    """Compute each term's document frequency by fold and label."""
    texts = TokenisedTexts(examples["text"])
    row_indices = np.concatenate(
        [texts.words.owners, texts.words.owners[texts.stems[0]]]
    )
    terms = pa.array(
        np.concatenate([texts.word_terms, texts.stems[1]])
    ).dictionary_encode()
    term_row_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) * examples.num_rows + row_indices
    )
    term_indices, row_indices = np.divmod(
        term_row_keys[run_starts(term_row_keys)], examples.num_rows
    )
    col_indices = (2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy())[
        row_indices
    ]
    counts = (
        np.bincount(
            term_indices[col_indices == col_index], minlength=len(terms.dictionary)
        )
        for col_index in range(2 * _NUM_FOLDS)
    )
    return [terms.dictionary, *(count.astype(np.int32) for count in counts)]


def _evidence(folds: list[int], base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against `base_rate` if well above it, otherwise 0."""
    n_toxic, n_clean = (
        sum(col(f"{label}_{fold}") for fold in folds) for label in ("toxic", "clean")
    )

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (expected_rate * (n_toxic + n_clean)))
        ).otherwise(0.0)

    is_predictive = n_toxic > (1 + base_rate) / 2 * (n_toxic + n_clean)
    return when(
        is_predictive,
        weighted_log_ratio(n_toxic, base_rate)
        + weighted_log_ratio(n_clean, 1 - base_rate),
    ).otherwise(0.0)


def _extract_features(fold_lexicons: Broadcast, examples: pa.RecordBatch) -> list:
    folds = examples["fold"].to_numpy()
    features = np.zeros((examples.num_rows, len(FEATURES)))
    for fold in np.unique(folds):
        features[folds == fold] = TokenisedTexts(
            examples["text"].filter(folds == fold)
        ).features(fold_lexicons.value[fold])
    feature_vectors = to_list_array(
        features.ravel(), [len(FEATURES)] * examples.num_rows
    )
    return [examples["family"], examples["fold"], examples["toxic"], feature_vectors]
