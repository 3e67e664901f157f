"""Detect and remove benchmark contamination by streaming the corpus through a suffix automaton of test items."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wardlight.llm.batches import sanitize_text, with_arrow_udf_columns
from wardlight.llm.suffix_automaton import SuffixAutomaton
from wardlight.llm.words import (
    PUNCTUATION_TABLE,
    Span,
    Words,
    merge_spans,
    split_by_counts,
    find_true_runs,
)
from wardlight.operators.ordering import with_running_totals
from wardlight.workspace import checkpoint_as_table

_MATCHES_SCHEMA = "hit_spans array<struct<start: bigint, end: bigint>>, item_ids array<string>, longest_match bigint"


@dataclass(frozen=True)
class LeakThresholds:
    """Minimum match size for a leak: `length` consecutive words or a `coverage` fraction of the item's words."""

    length: int = 10
    coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        return max(min(self.length, math.ceil(self.coverage * n_item_words)), 1)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    automaton_bytes: int = 2**21,
) -> DataFrame:
    """Find text leaked from `benchmark` (`item_id`, `text`) in each document, without shuffling the corpus.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. Adds these columns:

    - `n_words`: number of words in the document.
    - `hit_spans`: word ranges covered by leaks.
    - `n_hit`: number of words in those ranges.
    - `item_ids`: distinct IDs of the leaked items, as sorted strings.
    - `longest_match`: length of the longest match among the leaks.
    - `clean_text`: the text with each span replaced by a line break.

    Null text has no words and stays null. Items without words match nothing, and items without an ID are matched
    but not listed.

    Each automaton covers at most roughly `automaton_bytes` of items, which bounds the data sent to tasks. A larger
    benchmark is split into chunks and takes one pass per chunk; every pass but the last is checkpointed.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    prev_matches: Sequence[Column] = ()
    for chunk in _split_benchmark(items, automaton_bytes):
        docs = checkpoint_as_table(docs) if prev_matches else docs
        schema = f"n_words bigint, n_hit bigint, {_MATCHES_SCHEMA}, clean_text string"
        docs = with_arrow_udf_columns(
            docs, _Matcher(chunk.collect(), thresholds).scan, schema, *prev_matches
        )
        prev_matches = [struct("hit_spans", "item_ids", "longest_match")]
    return docs.withColumn("clean_text", coalesce("clean_text", "text"))


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove leaks from `text` and drop documents whose fraction of leaked words exceeds `max_hit_ratio`.

    Removing a span can join the surrounding text into a new leak. Modified documents are therefore rescanned and
    dropped if they still match, so the result contains no leaks.
    """
    scanned = decontaminate(
        docs.select("text", struct("*").alias("row")), benchmark, thresholds
    )
    cleaned = scanned.where(col("n_hit") <= max_hit_ratio * col("n_words")).select(
        when(col("n_hit") > 0, col("clean_text")).alias("text"),
        col("row").withField("text", col("clean_text")).alias("row"),
    )
    return (
        decontaminate(cleaned, benchmark, thresholds)
        .where(col("n_hit") == 0)
        .select("row.*")
    )


def _split_benchmark(items: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Split the items into chunks of about `chunk_bytes`, exceeding it by less than one item."""
    item_bytes = octet_length("text") + 16
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        return [items]
    keyed = checkpoint_as_table(
        items.distinct().withColumns(
            {"key": shiftright(xxhash64("*"), 12), "size": item_bytes}
        )
    )
    sizes = checkpoint_as_table(
        keyed.groupBy(lit(0).alias("all"), "key").agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_totals(sizes, ["all"], "key", ["size"])
    chunked = keyed.join(
        running_totals.select(
            "key", floor(col("running_size") / chunk_bytes).alias("part")
        ),
        "key",
    )
    chunked = checkpoint_as_table(chunked)
    chunk_ids = sorted(row.part for row in chunked.select("part").distinct().collect())
    return [
        chunked.where(col("part") == chunk_id).select(*items.columns)
        for chunk_id in chunk_ids
    ]


class _Matcher:
    """Suffix automaton and vocabulary for one chunk of benchmark items."""

    def __init__(self, items: list[Row], thresholds: LeakThresholds) -> None:
        words = Words.split(
            pa.array([item.text for item in items], pa.string()), PUNCTUATION_TABLE
        )
        encoded = pc.dictionary_encode(words.as_array())
        sequences = split_by_counts(encoded.indices.to_numpy(), np.diff(words.offsets))
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(
            [
                (item.item_id, ids.tolist(), thresholds.window(len(ids)))
                for item, ids in zip(items, sequences, strict=True)
            ]
        )
        self.shortest = min(
            (window.length for window in self.automaton.windows), default=1
        )

    def scan(self, texts: pa.Array, prev_matches: pa.Array | None = None) -> list[dict]:
        """Return one result per text, merged with the matches from previous passes."""
        words = Words.split(texts, PUNCTUATION_TABLE)
        text_matches = (
            [_Matches(**row) for row in prev_matches.to_pylist()]
            if prev_matches
            else [_Matches() for _ in range(len(texts))]
        )
        word_ids = (
            pc.index_in(words.as_array(), self.vocabulary).fill_null(-1).to_numpy()
        )
        for start, end in self._stretches(word_ids >= 0, words.offsets):
            text_idx = np.searchsorted(words.offsets, start, "right") - 1
            text_matches[text_idx].add(
                self.automaton,
                word_ids[start:end].tolist(),
                int(start - words.offsets[text_idx]),
            )

        results = []
        for text_idx, matches in enumerate(text_matches):
            spans = merge_spans(matches.spans)
            results.append(
                {
                    "n_words": words.offsets[text_idx + 1] - words.offsets[text_idx],
                    "n_hit": sum(end - start for start, end in spans),
                    "hit_spans": spans,
                    "item_ids": sorted(matches.item_ids - {None}),
                    "longest_match": matches.longest,
                    "clean_text": (
                        words.without(texts, text_idx, spans) if spans else None
                    ),
                }
            )
        return results

    def _stretches(
        self, in_vocabulary: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the runs of in-vocabulary words that are long enough to contain a window.

        Out-of-vocabulary words can be skipped because they would reset the automaton anyway.
        """
        runs = np.column_stack(find_true_runs(in_vocabulary, text_offsets))
        return runs[runs[:, 1] - runs[:, 0] >= self.shortest]


class _Matches:
    """Accumulated benchmark matches for a single text."""

    def __init__(
        self,
        hit_spans: Sequence[dict] = (),
        item_ids: Sequence[str] = (),
        longest_match: int = 0,
    ) -> None:
        self.spans: list[Span] = [(span["start"], span["end"]) for span in hit_spans]
        self.item_ids = set(item_ids)
        self.longest = longest_match
        self.seen: set[int] = set()

    def add(
        self, automaton: SuffixAutomaton, word_ids: list[int], word_offset: int
    ) -> None:
        for end, window_idx, match_length in automaton.occurrences(word_ids):
            window = automaton.windows[window_idx]
            self.spans.append((word_offset + end - window.length, word_offset + end))
            self.longest = max(self.longest, match_length)
            if window_idx not in self.seen:
                self.seen.add(window_idx)
                self.item_ids.update(window.items)
