from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_documents_df
from wardlight.llm import lookups
from wardlight.llm.lookups import join_to_documents


# Cover a large filter, one with a high false positive rate, and one too small to be used.
@pytest.mark.parametrize("filter_words", [lookups.FILTER_WORDS, 2, 1])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_every_join_strategy_matches_plain_join(
    spark, as_if_large, monkeypatch, how, filter_words
):
    monkeypatch.setattr(lookups, "FILTER_WORDS", filter_words)
    docs = create_documents_df(
        spark, {doc_id: str(doc_id) for doc_id in range(-100, 100)}
    )
    docs = docs.union(
        create_documents_df(spark, {5: "5", 6: "6", 100: None, None: "no id"})
    )
    docs = docs.select(
        lit(1).alias("odd name."),
        "text",
        col("doc_id").cast("int"),
        lit("clash").alias("bits"),
    )
    findings = create_documents_df(
        spark, dict.fromkeys([None, *range(-50, 150, 5)], "found")
    ).toDF("doc_id", "finding")
    result = join_to_documents(docs, findings, how)
    expected = docs.join(findings, "doc_id", how)
    assert result.dtypes == expected.dtypes
    assert Counter(result.collect()) == Counter(expected.collect())


def test_prefilter_has_low_false_positive_rate_at_ten_ids_per_word(spark, monkeypatch):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 128)
    docs = spark.range(20_000).toDF("doc_id")
    candidates, excluded = lookups._prefilter_documents(
        docs, docs.where("doc_id < 1280")
    )
    assert candidates.where("doc_id < 1280").count() == 1280
    assert excluded.count() > 0.9 * (20_000 - 1280)
