"""Test each operator and stage on null, empty and very long text, duplicates, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpus import create_documents_df, create_edge_case_documents_df
from wardlight.llm.decontamination import decontaminate
from wardlight.llm.jaccard_join import near_duplicate_groups
from wardlight.llm.language_id import fit_language_model, identify_languages
from wardlight.llm.passage_dedup import remove_repeated_passages
from wardlight.llm.quality import judge_quality
from wardlight.llm.secret_scan import find_secrets
from wardlight.llm.sharding import assign_shards
from wardlight.llm.tokenization import encode_and_decode, load_piece_model
from wardlight.llm.toxicity import fit_toxicity_model, score_toxicity
from wardlight.llm.warc import extract_page_id, read_archives, write_archives
from wardlight.workspace import checkpoint_as_table, resolve_output_dir

CONFLICTING_COLUMNS = """
    secrets score label lang_pred n_shingles component_id n_words ids size shard slot key digest payload row
""".split()


def toxicity(docs):
    labels = docs.select(
        "doc_id", when(col("doc_id") > 0, col("doc_id") % 3).alias("toxic")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, labels))


def leaks(docs):
    return decontaminate(
        docs,
        create_documents_df(docs.sparkSession, ["One!", None]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    )


def archived(docs):
    output_dir = resolve_output_dir(docs.sparkSession, None)
    write_archives(
        docs.withColumnsRenamed({"doc_id": "page_id", "text": "html", "lang": "url"}),
        output_dir,
    )
    return read_archives(docs.sparkSession, output_dir).withColumn(
        "doc_id", extract_page_id("record_id")
    )


# Each case is (operator, output column, expected values for selected doc ids).
CASES = {
    "secrets": (find_secrets, "secrets", {0: [], 1: [], 8: []}),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred",
        {0: "und", 3: "clash"},
    ),
    "groups": (
        near_duplicate_groups,
        "component_id",
        {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, None: None},
    ),
    "leaks": (leaks, "n_hit", {0: 0, 3: 1, 4: 1, None: 0}),
    "tokens": (
        lambda docs: encode_and_decode(docs, load_piece_model()),
        "decoded",
        {0: "", None: "no id"},
    ),
    "quality": (judge_quality, "n_repeat_words", {0: 0, 7: 3000}),
    "passages": (
        remove_repeated_passages,
        "n_words",
        {0: 0, 7: 3000, 9: 200_000, None: 2},
    ),
    "shards": (
        lambda docs: assign_shards(docs, 24),
        "size",
        {0: 8, 1: 8, 3: 11, None: 13},
    ),
    "toxicity": (toxicity, "is_toxic", {0: False, 1: False}),
    "archives": (archived, "payload_bytes", {0: 0, 8: 1_200_000, None: 5}),
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = create_edge_case_documents_df(
        spark, "source", *CONFLICTING_COLUMNS
    ).withColumn("n_chars", lit(None).cast("bigint"))
    return checkpoint_as_table(docs.drop("odd name.")).withColumn("odd name.", lit(1))


@pytest.mark.parametrize("name", CASES)
def test_operator_returns_one_result_per_input_row(odd, name):
    operator, column, expected = CASES[name]
    rows = operator(odd).select("doc_id", column).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd.select("doc_id").collect()
    )
    assert {doc_id: value for doc_id, value in rows if doc_id in expected} == expected


@pytest.mark.parametrize("name", CASES)
def test_operator_returns_no_rows_for_empty_input(odd, name):
    assert CASES[name][0](odd.limit(0)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_pipeline_stages(spark, odd, medium_dir, name, stage):
    result = stage(spark, odd, medium_dir)
    assert result.columns[:5] == list(corpus_pipeline.DOCUMENT_COLUMNS)
    expected = (
        odd.where(~col("doc_id").eqNullSafe(4)) if name == "near_duplicates" else odd
    )
    assert Counter(result.select("doc_id", "text").collect()) == Counter(
        expected.select("doc_id", "text").collect()
    )
    assert stage(spark, odd.limit(0), medium_dir).collect() == []
