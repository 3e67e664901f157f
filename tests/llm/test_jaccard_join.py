import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, generate_words
from tests.support import assert_same_rows
from wardlight.llm import jaccard_join
from wardlight.llm.components import connected_components
from wardlight.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    near_duplicate_groups,
)
from wardlight.llm.queries import near_duplicate_report
from wardlight.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from wardlight.llm.segments import SimilarityConfig


def brute_force_duplicate_groups(
    texts: dict[int, str], width: int, threshold: Fraction
) -> list[tuple]:
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for doc_id, words in words_by_doc.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and overlap >= threshold * len(shingles[left] | shingles[right])
            and right not in groups[left]
        ):
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    return [(doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts]


def generate_near_duplicates() -> dict[int, str]:
    """Generate texts of varying length by editing earlier ones, so that many pairs are near a similarity threshold."""
    rng, texts = random.Random(3), []
    for length in (1, 2, 4, 7, 12, 20, 29, 43, 64, 95, 140, 300):
        variants = [generate_words(length, length)]
        for _ in range(45):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 50)):
                pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
                inserted = generate_words(
                    rng.randint(0, 1 + length // 20), rng.random()
                )
                edited[pos : pos + rng.randint(0, 2)] = inserted
            variants.append(edited)
        texts += [" ".join(words) for words in variants]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))]
)
def test_groups_match_brute_force(spark, width, threshold):
    groups = near_duplicate_groups(
        create_documents_df(spark, generate_near_duplicates()),
        SimilarityConfig(width, threshold),
    )
    assert_same_rows(
        groups.collect(),
        brute_force_duplicate_groups(generate_near_duplicates(), width, threshold),
    )


def test_threshold_is_inclusive_across_bands_without_broadcast_joins(
    spark, as_if_large
):
    texts = {}
    for size in range(10, 200, 10):
        words = generate_words(size + 2, size)
        texts |= {
            size: words,
            size + 1: words[: size * 9 // 10 + 2],
            size + 2: words[size // 10 + 1 :],
        }
    texts = {doc_id: " ".join(text) for doc_id, text in texts.items()}
    groups = collect_by_id(
        near_duplicate_groups(
            create_documents_df(spark, texts), SimilarityConfig(3, 0.9)
        )
    )
    assert all(
        row.component_id == doc_id - (doc_id % 10 == 1)
        for doc_id, row in groups.items()
    )


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    base_words = generate_words(200, "base")
    texts = [
        " ".join([*base_words[: i % 200], f"own{i}", *base_words[i % 200 + 1 :]])
        for i in range(1500)
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            create_documents_df(spark, texts + texts)
        ).collect()
    ] == [0]
    assert sum(pair_counts) < 20 * len(texts)


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates()
    texts |= dict(enumerate([*texts.values()][::9] * 2 + ["", " ", None], start=2000))
    config = SimilarityConfig(3, Fraction(9, 10))
    expected = dict.fromkeys(texts, 0)
    words_by_doc = {
        doc_id: text.split() for doc_id, text in texts.items() if text and text.split()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        for doc_id, words in words_by_doc.items()
    }
    for left, right in combinations(shingles, 2):
        if 10 * len(shingles[left] & shingles[right]) >= 9 * len(
            shingles[left] | shingles[right]
        ):
            expected[left] += 1
            expected[right] += 1
    assert_same_rows(
        count_links(create_documents_df(spark, texts), config).collect(),
        [*expected.items()],
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    edges_df = spark.createDataFrame(pa.table([*zip(*edges)], ["doc_id", "other_id"]))
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert dict(connected_components(edges_df).collect()) == expected


def test_report_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(near_duplicate_report(spark, medium_dir).collect(), expected)
