import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import collect_by_id, create_documents_df, stored, generate_words
from tests.support import get_physical_plan
from wardlight.llm.decontamination import LeakThresholds, decontaminate, remove_leaks
from wardlight.llm.queries import contamination_report
from wardlight.llm.suffix_automaton import SuffixAutomaton


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    items: dict[int, str], texts: dict[int, str]
) -> dict[int, tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split(text)) for item_id, text in items.items() if split(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    results, lengths = {}, set(map(len, ngram_index))
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in texts.items()):
        hit_positions, matched_ids = set(), set()
        for start, end in (
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if tuple(words[start:end]) in ngram_index:
                hit_positions.update(range(start, end))
                matched_ids |= ngram_index[tuple(words[start:end])]
        results[doc_id] = (len(words), len(hit_positions), sorted(matched_ids))
    return results


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_matching_lengths_finds_longest_substring_match_at_each_position(items, text):
    automaton = SuffixAutomaton(
        [(item_id, item.encode(), 3) for item_id, item in enumerate(items)]
    )
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in item for item in items)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_lengths(text.encode())
    ] == expected


@pytest.mark.parametrize("automaton_bytes", [2**21, 800])
def test_decontaminate_matches_brute_force_regardless_of_benchmark_chunking(
    spark, automaton_bytes
):
    rng = random.Random(5)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = {
        item_id: generate_text(rng.choice([0, 6, 9, 10, 11, 25]))
        for item_id in range(40)
    }
    texts = {doc_id: generate_text(rng.randint(0, 60)) for doc_id in range(200)}
    result = decontaminate(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        automaton_bytes=automaton_bytes,
    )
    assert {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in result.collect()
    } == brute_force_contamination(items, texts)


def test_removes_leaked_passages_and_drops_mostly_contaminated_documents(spark):
    item = " ".join(generate_words(12, "item"))
    filler = " ".join(generate_words(20, "rest"))
    docs = create_documents_df(
        spark,
        [f"Über {item.upper()}! {filler}", f"{item} too", filler, None],
        row=["kept"] * 4,
    )
    cleaned = remove_leaks(docs, create_benchmark_df(spark, {None: item, 1: None}))
    assert sorted(cleaned.collect()) == [
        (0, f"Über \n! {filler}", "kept"),
        (2, filler, "kept"),
        (3, None, "kept"),
    ]
    assert "Exchange" not in get_physical_plan(cleaned)


def test_drops_document_when_removing_a_leak_creates_a_new_match(spark):
    outer = generate_words(16, "outer")
    inner = generate_words(12, "inner")
    filler = generate_words(40, "rest")
    docs = create_documents_df(
        spark,
        [
            " ".join([*outer[:8], *inner, *outer[8:], *filler]),
            " ".join([*outer[:8], *inner, *filler]),
        ],
    )
    benchmark = create_benchmark_df(spark, [" ".join(outer), " ".join(inner)])
    first_pass = decontaminate(docs, benchmark).select(
        "doc_id", col("clean_text").alias("text")
    )
    assert sorted(
        decontaminate(first_pass, benchmark).select("doc_id", "n_hit").collect()
    ) == [(0, 16), (1, 0)]
    assert remove_leaks(docs, benchmark).collect() == [
        (1, " ".join([*outer[:8], "\n", *filler]))
    ]


def test_short_match_is_a_leak_if_it_meets_coverage_threshold(spark):
    docs = create_documents_df(spark, ["x b c d e x", "x b c d x"])
    benchmark = create_benchmark_df(spark, ["a b c d e"])
    assert [
        row.n_hit
        for row in decontaminate(
            docs, benchmark, LeakThresholds(coverage=0.8)
        ).collect()
    ] == [4, 0]
    assert [row.n_hit for row in decontaminate(docs, benchmark.limit(0)).collect()] == [
        0,
        0,
    ]


def test_report_matches_brute_force(spark, medium_dir):
    items = {item["item_id"]: item["text"] for item in stored(medium_dir, "benchmark")}
    expected = brute_force_contamination(
        items, {doc["doc_id"]: doc["text"] for doc in stored(medium_dir)}
    )
    report = collect_by_id(contamination_report(spark, medium_dir))
    for doc_id, (n_words, n_hit, matched_ids) in expected.items():
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert report[doc_id][:6] == (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in report.values())
