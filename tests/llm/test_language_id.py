import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import collect_by_id, create_documents_df, stored, generate_words
from wardlight.llm.examples import sample_balanced
from wardlight.llm.language_id import (
    Ftrl,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from wardlight.llm.queries import language_report

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu"),
    "bb": ("sch", "ü", "ter", "ka"),
    "cc": ("да", "не", "то", "ми"),
}


def generate_text(language: str, n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def training(spark):
    languages = [*SYLLABLES] * 30
    return create_documents_df(
        spark,
        [generate_text(language, 40, seed) for seed, language in enumerate(languages)],
        lang=languages,
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(
    spark, training
):
    texts = [
        generate_text("bb", 5, 100),
        generate_text("aa", 3, 101) + " " + generate_text("cc", 3000, 102),
        None,
        "",
        "12 + 3?",
    ]
    predictions = collect_by_id(
        identify_languages(
            create_documents_df(spark, texts), fit_language_model(training)
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(5)] == [
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert 0.5 < predictions[0].score <= 1 and predictions[2].score == 0


def test_l1_penalty_increases_sparsity(training):
    baseline_weights, l1_weights = (
        fit_language_model(training, ftrl=Ftrl(l1=l1, rounds=1)).weights
        for l1 in (0.0, 0.1)
    )
    assert 0 < np.count_nonzero(l1_weights) < np.count_nonzero(baseline_weights) / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    labels = docs.selectExpr(
        "doc_id",
        "CASE WHEN doc_id < 10 THEN 'rare' WHEN doc_id > 20 THEN 'usual' END AS label",
    )
    sample = sample_balanced(docs, labels, 100)
    assert dict(sample.groupBy("label").count().collect()) == {"rare": 10, "usual": 50}
    assert set(sample.collect()) == set(
        sample_balanced(docs.repartition(3), labels.repartition(5), 100).collect()
    )


def test_held_out_accuracy(spark, medium_dir):
    report = collect_by_id(language_report(spark, medium_dir))
    held_out = [
        doc
        for doc in stored(medium_dir)
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        row.doc_id for row in report.values() if row.held_out
    }
    assert (
        np.mean([report[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.97
    )
