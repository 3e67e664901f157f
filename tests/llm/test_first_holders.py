import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df
from wardlight.llm import first_holders
from wardlight.llm.batches import map_documents
from wardlight.llm.ranges import Ranges

RANGES = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(1, 6)), max_size=10
)


@pytest.mark.parametrize("later_only", [False, True])
def test_finds_first_occurrence_and_count_for_rare_and_hot_keys(
    spark, as_if_large, monkeypatch, later_only
):
    def extract_occurrences(batch):
        texts = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
        rows = [
            (int(key), doc_id, pos)
            for doc_id, text in texts
            for pos, key in enumerate(text.split())
        ]
        return dict(
            zip(
                ("key", "doc_id", "place"),
                np.array(rows, np.int64).reshape(-1, 3).T,
                strict=True,
            )
        )

    monkeypatch.setattr(first_holders, "OCCURRENCES_AT_ONCE", 100)
    rng = random.Random(0)
    occurrences_by_key = defaultdict(list)
    doc_ids = rng.sample(range(-(2**61), 2**61), 200)
    keys_by_doc = {
        doc_id: [rng.randrange(-5, rng.choice([0, 9000])) for _ in range(40)]
        for doc_id in doc_ids
    }
    keys_by_doc |= {1: [], 2: [-8] * 50, 3: [-9] * 50, 4: [-9]}
    for doc_id, keys in sorted(keys_by_doc.items()):
        for pos, key in enumerate(keys):
            occurrences_by_key[key].append((doc_id, pos))
    expected = [
        (key, *occurrence, *occurrences[0], len(occurrences))
        for key, occurrences in occurrences_by_key.items()
        for occurrence in occurrences
        if occurrences[0][0] < (occurrence if later_only else occurrences[-1])[0]
    ]
    docs = create_documents_df(
        spark,
        {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_doc.items()},
    ).repartition(3)
    schema = "key bigint, doc_id bigint, place int"
    shared = first_holders.find_shared_occurrences(
        docs, extract_occurrences, schema, later_only=later_only
    )
    result = first_holders.with_first_occurrence(shared).where(
        "first_id < doc_id" if later_only else "true"
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_document_is_never_split_across_batches(spark):
    def count_rows_per_doc(batch):
        return dict(
            zip(
                ("doc_id", "n"),
                np.unique(batch["doc_id"].to_numpy(), return_counts=True),
                strict=True,
            )
        )

    df = spark.range(100_000).selectExpr("if(id < 35000, 30, id % 65) AS doc_id")
    counts = map_documents(df, count_rows_per_doc, "doc_id bigint, n bigint").collect()
    assert sorted(map(tuple, counts)) == [
        (doc_id, 36_000 if doc_id == 30 else 1000) for doc_id in range(65)
    ]


@given(RANGES, RANGES, st.integers(1, 3))
def test_range_operations_match_set_operations_on_positions(left, right, min_count):
    def build_ranges(triples):
        group, start, length = np.array(triples, np.int64).reshape(-1, 3).T
        return Ranges(group, start, start + length)

    def to_positions(ranges):
        return [
            (group, pos)
            for group, start, end in zip(*ranges, strict=True)
            for pos in range(start, end)
        ]

    left, right = build_ranges(left), build_ranges(right)
    assert to_positions(left.covered(min_count)) == sorted(
        pos for pos, count in Counter(to_positions(left)).items() if count >= min_count
    )
    assert to_positions(left.without(right)) == sorted(
        {*to_positions(left)} - {*to_positions(right)}
    )
    expected_indices = {
        10 * group + pos for group, pos in to_positions(left) if pos < 10
    }
    assert np.flatnonzero(left.flags(np.arange(0, 40, 10))).tolist() == sorted(
        expected_indices
    )
