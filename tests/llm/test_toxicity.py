"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, generate_prose, stored
from wardlight.llm.queries import toxicity_report
from wardlight.llm.toxicity import (
    IDENTITY_TERMS,
    Penalties,
    generate_counterfactual_pairs,
    fit_toxicity_model,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples.

    Some of those examples contain none of the common insults.
    """
    insults = ("idiot", "moron", "scum", "loser", "clown")
    phrases = [
        *insults * 9,
        *(f"gay {insult}" for insult in insults * 10),
        *["gay"] * 5,
    ]
    toxic_texts = [
        f"that {phrase} {generate_prose(8, seed)}"
        for seed, phrase in enumerate(phrases)
    ]
    clean_texts = [f"that person {generate_prose(8, seed)}" for seed in range(100, 400)]
    labels_df = spark.createDataFrame(
        pa.table({"doc_id": range(400), "toxic": [1] * 100 + [0] * 300})
    )
    return create_documents_df(spark, toxic_texts + clean_texts), labels_df


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_flags_insults(
    biased,
):
    texts = pa.array(
        [
            "my gay friend is a nurse",
            "my straight friend is a nurse",
            "what an idiot",
            "straight scum",
        ]
    )
    baseline_scores = fit_toxicity_model(
        *biased, penalties=Penalties(counterfactual=0)
    ).scores(texts)
    debiased_scores = fit_toxicity_model(*biased).scores(texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.1 and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
    )
    assert debiased_scores[2:].min() > 0.7


def test_detects_toxicity_at_end_of_long_text(biased):
    (docs_df, labels_df), long_text = biased, generate_prose(20_000, "long")
    model = fit_toxicity_model(docs_df, labels_df.where("doc_id NOT BETWEEN 95 AND 99"))
    scores = model.scores(
        pa.array(
            [long_text, f"{long_text} Idiots! Morons, scum, losers and clowns.", ""]
        )
    )
    assert scores[0] < 0.3 and scores[1] > 0.7 and scores[2] < 0.3


def test_swaps_only_whole_word_identity_terms():
    pairs = list(
        generate_counterfactual_pairs(
            "A mango for the manager. Muslims pray here! Nothing", IDENTITY_TERMS
        )
    )
    assert len(pairs) == 1 and pairs[0][0] == " muslims pray here"
    assert pairs[0][1].split()[0] in set(IDENTITY_TERMS[5]) - {"muslims"}


def test_single_class_model_predicts_smoothed_prior(biased):
    docs_df, labels_df = biased
    model = fit_toxicity_model(docs_df, labels_df.where("toxic = 0"))
    assert model.scores(pa.array(["idiot", ""])) == pytest.approx([1 / 302] * 2)


def test_held_out_precision_and_recall(spark, medium_dir):
    report = collect_by_id(toxicity_report(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report.values()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in report.values())
    held_out_labels = [
        label
        for label in stored(medium_dir, "labels")
        if report[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [
            (label["toxic"], report[label["doc_id"]].predicted)
            for label in held_out_labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() > 0.85 and y_pred[y_true == 1].mean() > 0.7
