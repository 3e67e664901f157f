import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    stored,
    generate_words,
)
from tests.support import get_physical_plan
from wardlight.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    judge_quality,
)
from wardlight.llm.queries import quality_report


def compute_base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "b\r\n", "\n", " \n", "<🙂> "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, [9, 9, 2, 1, 1, 1, 1], k=count))
        for count in range(150)
    ]
    result = collect_by_id(
        judge_quality(create_documents_df(spark, texts, lang=["xx"] * len(texts)))
    )
    assert [result[doc_id][1:7] for doc_id in range(len(texts))] == [
        compute_base_counts(text) for text in texts
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *[jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs]
    )
    assert tuple(distances_df.first()) == pytest.approx((0, 1, 0.557923), abs=1e-6)


def test_rejects_per_language_outliers_unless_data_is_insufficient(spark, as_if_large):
    uppercase_text = generate_prose(200, "loud").upper()
    word_list_text = " ".join(generate_words(200, "list"))
    cases = [
        (uppercase_text, "xx", False),
        (generate_prose(200, "symbols").replace(" ", "### "), "xx", False),
        (word_list_text, "xx", False),
        (" ".join(generate_words(30, "short list")), "xx", True),
        (uppercase_text, None, True),
        (word_list_text, "rare", True),
        (generate_prose(19, "tiny"), "xx", False),
        *[(generate_prose(20 + 5 * seed, seed), "xx", True) for seed in range(80)],
    ]
    texts, languages, expected = zip(*cases)
    quality_df = judge_quality(create_documents_df(spark, texts, lang=languages))
    assert [row.kept for row in sorted(quality_df.collect())] == list(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(quality_df))


def test_drop_low_quality_preserves_passing_rows_without_shuffle(spark):
    texts = [
        None,
        "",
        generate_prose(200, "loud").upper(),
        *(generate_prose(200, seed) for seed in range(30)),
    ]
    docs_df = create_documents_df(
        spark,
        texts,
        **dict.fromkeys(["lang", "kept", "row", "odd name."], ["xx"] * len(texts))
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and sorted(filtered_df.collect()) == sorted(docs_df.collect())[3:]
    )
    assert not re.search(
        r"\bExchange|Python|Arrow|Pandas", get_physical_plan(filtered_df)
    )


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    report = collect_by_id(quality_report(spark, medium_dir))
    labeled_rows = [
        (label["quality"], report[label["doc_id"]])
        for label in stored(medium_dir, "labels")
    ]
    high_quality_passed = [
        row.kept
        for quality, row in labeled_rows
        if quality == 1 and not row.base_failed
    ]
    low_quality_passed = [row.kept for quality, row in labeled_rows if quality == 0]
    assert sum(high_quality_passed) > 0.99 * len(high_quality_passed) and sum(
        low_quality_passed
    ) < 0.1 * len(low_quality_passed)
