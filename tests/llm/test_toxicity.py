"""Tests for toxicity scoring and its underlying models. The insults and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm.learning import BoostedTrees, Isotonic
from ratebook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ratebook.llm.toxicity_features import FEATURES, Lexicon, TokenisedTexts
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def make_labelled_text(seed: int) -> str:
    """Generate a text, including three inflected forms of a made-up insult when `seed` is a multiple of 5."""
    tokens = words(seed, 60, vocabulary=500)
    rng = random.Random(-seed)
    for position in rng.sample(range(60), 3) if seed % 5 == 0 else ():
        tokens[position] = "zorblat" + "".join(rng.choices("aeinrs", k=3))
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, make_labelled_text(doc_id)) for doc_id in range(400)),
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, "no id"),
    ]
    label_rows = [(doc_id, int("zorblat" in (text or ""))) for doc_id, text in rows] + [
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(documents(spark, rows + rows[:9])),
        labels(spark, label_rows),
    )


def test_classifies_unseen_texts_accurately(model):
    seeds = np.arange(1000, 1500)
    scores = model.scores(pa.array([make_labelled_text(int(seed)) for seed in seeds]))
    assert np.mean((scores >= 0.3) == (seeds % 5 == 0)) > 0.98


def test_scores_each_row_from_its_text_only(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 300_000), make_labelled_text(5)]),
        (None, "one"),
        (4, "one"),
    ]
    expected = [
        (doc_id, model.scores(pa.array([text], pa.string()))[0].item())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        score_toxicity(with_clashing_columns(documents(spark, rows)), model)
    ) == sorted(expected, key=repr)
    assert (
        all(0 <= score <= 1 for _, score in expected)
        and score_toxicity(documents(spark, []), model).isEmpty()
    )


def test_drops_only_toxic_documents(spark, model):
    rows = [(1, make_labelled_text(2001)), (2, None), (3, make_labelled_text(2000))]
    non_toxic_df = drop_toxic(with_clashing_columns(documents(spark, rows)), model)
    assert collect_sorted_rows(non_toxic_df) == [
        (*row, *CLASHING_NAMES) for row in rows[:2]
    ]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    model = fit_toxicity(
        documents(spark, [(1, "some text"), (2, None)]), labels(spark, known)
    )
    assert model.scores(pa.array(["other text", ""])).tolist() == [score, score]


def test_features_capture_obfuscated_insults_and_second_person_proximity():
    texts = pa.array(
        ["YOU are an 1d10t!!!", f"you {prose(1, 500)} idiot moron", "you", "idiot sooo"]
    )
    near, far, pronoun_only, insult_only = (
        dict(zip(FEATURES, row))
        for row in TokenisedTexts(texts).features(Lexicon.of(""))
    )
    assert (near["insults_density"], near["second_person_proximity"]) == (1 / 4, 1 / 3)
    assert min(near[name] for name in ("shouting_rate", "exclamation_rate")) > 0
    assert (far["insults_peak"], far["second_person_proximity"]) == (2, 1 / 501)
    assert (
        pronoun_only["second_person_proximity"]
        == insult_only["second_person_proximity"]
        == 0
    )
    assert insult_only["stretched_letter_rate"] > 0


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (samples[:, 0] > 0.5) ^ (samples[:, 1] > 0)
    trees = BoostedTrees.fit(samples[:2000], targets[:2000].astype(int))
    assert np.mean((trees.margins(samples[2000:]) > 0) == targets[2000:]) > 0.95


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibrator = Isotonic.fit(
        np.array([1, 2, 3, 4, 4, 4, 6]), np.array([0, 1, 0, 1, 0, 1, 1])
    )
    assert calibrator(np.array([0, 2, 3, 4, 5, 9])) == pytest.approx(
        [0, 1 / 2, 1 / 2, 2 / 3, 5 / 6, 1]
    )
