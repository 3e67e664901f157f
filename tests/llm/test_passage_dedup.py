import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, create_documents_df, stored, generate_words
from wardlight.llm import hidden_sources, passage_dedup
from wardlight.llm.compact_windows import (
    Passages,
    find_cartesian_nodes,
    find_remaining_passages,
    find_similar_passages,
)
from wardlight.llm.passage_dedup import remove_repeated_passages, find_repeated_passages
from wardlight.llm.queries import passage_report
from wardlight.llm.repeat_bounds import RepeatBounds
from wardlight.llm.words import Words, split_by_counts


def exactly_repeated(texts: dict[int, list[str]]) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-word window that also occurs in an earlier document."""
    first_doc_ids = {}
    positions = {doc_id: set() for doc_id in texts}
    for doc_id, words in sorted(texts.items()):
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                < doc_id
            ):
                positions[doc_id].update(range(start, start + 50))
    return positions


def nearly_repeated(texts: dict[int, list[str]]) -> dict[int, set[int]]:
    """Return each document's word positions covered by a near-duplicate 50-word window.

    A window matches one from an earlier document if their Jaccard similarity is at least 0.8
    and the earlier window contains its first and last shingle.
    """
    windows_by_shingle = defaultdict(set)
    positions = {doc_id: set() for doc_id in texts}
    for doc_id, words in sorted(texts.items()):
        shingles = [hash(tuple(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        windows = [
            frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        for start, current in enumerate(windows):
            candidates = (
                windows_by_shingle[shingles[start]]
                & windows_by_shingle[shingles[start + 45]]
            )
            if any(
                len(current & candidate) / len(current | candidate) >= 0.8
                for candidate in candidates
            ):
                positions[doc_id].update(range(start, start + 50))
        for window in windows:
            for shingle in window:
                windows_by_shingle[shingle].add(window)
    return positions


def replace_words(words: list[str], positions, tag: object = "") -> list[str]:
    """Return a copy of `words` with synthetic words at the given positions."""
    return [
        f"changed{tag}at{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def generate_templated_texts(seed: int) -> dict[int, list[str]]:
    """Generate standalone phrases, followed by variants of templates built from those phrases.

    The first variant of each template is more heavily edited than the rest.
    """
    rng = random.Random(seed)
    phrases = [generate_words(rng.randint(8, 24), (seed, i)) for i in range(25)]
    templates = [sum(rng.sample(phrases, 5), []) for _ in range(40)]
    texts = [
        *phrases,
        *(replace_words(template, range(7, 120, 15)) for template in templates),
    ]
    for i in range(200):
        variant = list(rng.choice(templates))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = generate_words(
                rng.randint(0, 1), (i, pos)
            )
        texts.append([*generate_words(rng.randint(0, 30), i), *variant])
    return dict(enumerate(texts))


def assert_sound_and_complete(
    spark, texts: dict[int, list[str]], reference_fn=exactly_repeated
) -> None:
    """Assert that each match reports the correct similarity and that matches cover all `reference_fn` positions."""
    actual = {doc_id: set() for doc_id in texts}
    for match in find_repeated_passages(
        create_documents_df(
            spark, {key: " ".join(words) for key, words in texts.items()}
        )
    ).collect():
        doc_shingles, source_shingles = (
            {tuple(texts[doc_id][pos : pos + 5]) for pos in range(start, end - 4)}
            for doc_id, start, end in (match[:3], match[3:6])
        )
        assert (
            match.similarity
            == len(doc_shingles & source_shingles) / len(doc_shingles | source_shingles)
            >= 0.8
        )
        assert match.source_id < match.doc_id and match.end - match.start >= 50
        actual[match.doc_id].update(range(match.start, match.end))
    expected = reference_fn(texts)
    assert sum(map(len, expected.values())) > 5000
    assert all(expected[doc_id] <= actual[doc_id] for doc_id in texts)


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_eligible_range_maps_to_one_cartesian_node_at_its_minimum(
    texts, min_length
):
    hashes = np.array([value << 32 for text in texts for value in text], np.uint64)
    nodes = find_cartesian_nodes(
        hashes, np.array([len(text) for text in texts]), min_length
    ).tolist()
    for i, text in enumerate(texts):
        for start, end in (
            (start, end)
            for start in range(len(text))
            for end in range(start + min_length, len(text) + 1)
        ):
            covering_nodes = [
                node
                for doc_index, node, low, high in nodes
                if doc_index == i and low <= start <= node < end <= high
            ]
            assert [text[node] for node in covering_nodes] == [min(text[start:end])]


def test_finds_all_exact_duplicates_when_their_phrases_occur_earlier(
    spark, as_if_large
):
    rng = random.Random(4)
    phrases = [generate_words(rng.randint(6, 30), seed) for seed in range(7)] + [
        ["la"] * 40,
        ["tick", "tock"] * 20,
    ]
    texts = {
        doc_id: sum(rng.choices(phrases, k=rng.randint(1, 8)), [])
        for doc_id in range(300)
    }
    assert_sound_and_complete(spark, texts)


def test_near_duplicates_with_frequent_phrases_match_brute_force(spark, as_if_large):
    assert_sound_and_complete(spark, generate_templated_texts(0), nearly_repeated)


def test_finds_near_duplicate_despite_earlier_partial_matches(spark):
    passage = generate_words(70, "passage")
    texts = [
        *(passage[start : start + 5] + ["la"] * 45 for start in range(66)),
        passage,
        replace_words(passage, [35]),
    ]
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert {
        doc_id: (row.n_removed, row.source_ids)
        for doc_id, row in deduplicated.items()
        if row.n_removed
    } == {67: (70, [66])}


def test_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_compare = hidden_sources._compared
    pair_counts = []

    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(hidden_sources, "_compared", compare_spy)
    passage = generate_words(70, "passage")
    phrases = [passage[start : start + 5] + ["la"] * 45 for start in range(66)]
    texts = [*phrases, passage, *(replace_words(passage, [35], i) for i in range(300))]
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    # In one copy, only three passages match another document. In the rest, every MinHash value
    # comes from a shingle containing the replaced word.
    assert [deduplicated[doc_id].n_removed for doc_id in range(len(texts))] == [
        0
    ] * 67 + [70] * 231 + [52] + [70] * 68
    assert sum(pair_counts) < 30 * len(texts)


def test_finds_source_when_many_earlier_documents_share_its_shingles(spark):
    passage = generate_words(70, "passage")
    phrases = [
        passage[start : start + 25] + generate_words(45, (start, i))
        for i in range(20)
        for start in range(0, 46, 15)
    ]
    texts = [*phrases, passage, replace_words(passage, [35])]
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert {
        doc_id: (row.n_removed, row.source_ids)
        for doc_id, row in deduplicated.items()
        if row.n_removed
    } == {81: (70, [80])}


def test_group_below_similarity_threshold_is_not_materialized_as_pairs(
    spark, monkeypatch
):
    original_checkpoint = hidden_sources.checkpoint_as_table
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(hidden_sources, "checkpoint_as_table", checkpoint_spy)
    texts = [
        replace_words(generate_words(50, "passage"), [24, 26], i) for i in range(300)
    ]
    texts.append(replace_words(texts[250], [10]))
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert {
        doc_id: (row.n_removed, row.source_ids)
        for doc_id, row in deduplicated.items()
        if row.n_removed
    } == {300: (50, [250])}
    assert max(df.count() for df in checkpoints) < 30 * len(texts)


def test_finds_duplicates_across_blocks_of_a_group(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(hidden_sources, "FIRST_HOLDERS", 1)
    monkeypatch.setattr(hidden_sources, "BLOCK_BYTES", 1000)
    assert_sound_and_complete(spark, generate_templated_texts(0), nearly_repeated)


@pytest.mark.parametrize(
    "passages", [Passages(), Passages(min_words=12, width=2, threshold=0.7)]
)
def test_bounds_keep_all_duplicate_pairs_and_prune_most_others(passages):
    rng, texts = random.Random(1), []
    templates = [
        generate_words(130, 0),
        generate_words(40, 1) + ["la"] * 20 + generate_words(50, 2),
        generate_words(30, 3) * 2 + generate_words(40, 4),
    ]
    for i in range(90):
        text = list(templates[i % 3])
        for _ in range(rng.randint(1, 300 // passages.min_words)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randint(0, 3)] = generate_words(
                rng.randint(0, 3), (i, pos)
            )
        texts.append(text)
    shingles = Words.split(pa.array(map(" ".join, texts))).shingles(passages.width)
    removed_masks = [
        np.arange(len(text)) < rng.choice([0, 40, len(text) - 3]) for text in texts
    ]
    remaining_masks = [
        np.convolve(mask, np.ones(passages.width), "valid") < passages.width
        for mask in removed_masks
    ]
    pairs = [
        (doc_id, source_id)
        for doc_id in range(90)
        for source_id in range(doc_id % 3, doc_id, 3)
    ]
    bounds = RepeatBounds(shingles, np.concatenate(remaining_masks), shingles, passages)
    doc_shingles = split_by_counts(*shingles)
    candidate_pairs = {pairs[index] for index in bounds.may_repeat(*np.array(pairs).T)}
    duplicate_pairs = {
        (a, b)
        for a, b in pairs
        if any(
            find_remaining_passages(
                doc_shingles[a], doc_shingles[b], [0], removed_masks[a], passages
            )
        )
    }
    assert len(duplicate_pairs) > 50 and duplicate_pairs <= candidate_pairs
    assert (
        len(candidate_pairs - duplicate_pairs) < (len(pairs) - len(duplicate_pairs)) / 2
    )


def test_builds_windows_once_and_reshingles_only_documents_containing_probes(
    spark, monkeypatch
):
    original_compact_windows = passage_dedup.compact_windows
    original_holders = hidden_sources._holders
    windowed_count = spark.sparkContext.accumulator(0)
    shingled_counts = []

    def compact_windows_spy(batch, passages):
        windowed_count.add(len(batch))
        return original_compact_windows(batch, passages)

    def holders_spy(probes, chunks_df, *args):
        shingled_counts.append(chunks_df.count())
        return original_holders(probes, chunks_df, *args)

    monkeypatch.setattr(passage_dedup, "compact_windows", compact_windows_spy)
    monkeypatch.setattr(hidden_sources, "_holders", holders_spy)
    passage = generate_words(70, "passage")
    texts = [
        *(passage[start : start + 5] + ["la"] * 45 for start in range(66)),
        passage,
        replace_words(passage, [35]),
    ]
    texts += [generate_words(30, "phrase") + generate_words(40, i) for i in range(300)]
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert {
        doc_id: (row.n_removed, row.source_ids)
        for doc_id, row in deduplicated.items()
        if row.n_removed
    } == {67: (70, [66])}
    assert windowed_count.value == len(texts)
    assert 0 < max(shingled_counts) <= 68


def test_finds_duplicate_passages_in_sample_documents(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode().lower().decode().split()
        for doc in stored(medium_dir)
    }
    assert_sound_and_complete(spark, texts)


def test_removes_exact_and_near_duplicates_and_preserves_other_text(spark):
    passage = generate_words(200, "passage")
    unique_passage = generate_words(60, "private")
    edited = [*passage[:70], "changed", *passage[71:140], "inserted", *passage[140:]]
    texts = [
        [*generate_words(30, 0), *passage, *generate_words(30, 1)],
        ["Größer", *(word.upper() for word in passage[20:70]), "end"],
        ["start", *passage[20:69], "end"],
        ["before", *edited, "after"],
        unique_passage + unique_passage,
    ]
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert (
        deduplicated[1].text,
        deduplicated[1].n_removed,
        deduplicated[1].source_ids,
    ) == ("Größer \n end", 50, [0])
    assert (deduplicated[3].text, deduplicated[3].n_words) == ("before \n after", 203)
    assert all(
        deduplicated[doc_id].text == " ".join(texts[doc_id]) for doc_id in (0, 2, 4)
    )


@pytest.mark.parametrize("step", [20, 26, 33, 40, 44])
def test_duplicates_in_evenly_edited_copy_match_brute_force(step):
    texts = {
        0: generate_words(400, "long"),
        1: replace_words(generate_words(400, "long"), range(20, 400, step)),
    }
    source_shingles, doc_shingles = split_by_counts(
        *Words.split(pa.array(map(" ".join, texts.values()))).shingles(5)
    )
    matches = [*find_similar_passages(doc_shingles, source_shingles, [0], Passages())]
    assert {
        pos for match in matches for pos in range(match.start, match.end)
    } == nearly_repeated(texts)[1]
    assert bool(matches) == (step > 20)


def test_removes_similar_passages_when_document_similarity_is_below_threshold(spark):
    texts = [
        generate_words(400, "long"),
        replace_words(generate_words(400, "long"), range(20, 400, 40)),
    ]
    deduplicated = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert (deduplicated[0].n_removed, deduplicated[1].n_removed) == (0, 400)


def test_report_counts_match_remaining_text(spark, small_dir):
    report = collect_by_id(passage_report(spark, small_dir))
    for doc in stored(small_dir):
        row = report[doc["doc_id"]]
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(doc["text"].split()),
            len(row.text.split()),
        )
        assert row.has_repeats == (row.text != doc["text"]) == bool(row.source_ids)
    assert any(row.has_repeats for row in report.values())
