"""Detect and remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute the compact windows of each text and match each one to the corpus's first window with the same min-hash.
   A passage with a million copies therefore produces a million matches rather than one per pair of copies.
2. Run an interval join per document to find the ranges where enough min-hashes match the same source.
3. Extract the source passages, join them to the documents that list them as candidates, and verify them there.
4. A min-hash can first occur in a text that shares only a phrase, which masks the true source. To handle this,
   group the unconfirmed passages that might be exact duplicates by a hash of all their words.
5. For the same reason, compare the passages that are not fully removed with every earlier text that could be
   their source (`hidden_sources.py`).

This finds every exact duplicate of the minimum length, and every near duplicate that shares a min-hash with its
source, regardless of the rest of the corpus. "Earlier" means a smaller `doc_id`; repetition within a single
document is ignored.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    inline,
    lit,
    pmod,
    struct,
)

from wardlight.llm.batches import (
    arrow_schema,
    to_record_batch,
    select_texts_with_id,
    map_chunks,
    map_documents,
    struct_lists_to_pylist,
    with_arrow_udf_columns,
)
from wardlight.llm.compact_windows import (
    Matches,
    Passages,
    Repeat,
    compact_windows,
    find_exact_match_starts,
    join_intervals,
    find_similar_passages,
)
from wardlight.llm.first_holders import find_shared_occurrences, with_first_occurrence
from wardlight.llm.hidden_sources import REPEATS_SCHEMA, find_hidden_repeats
from wardlight.llm.lookups import join_to_documents
from wardlight.llm.words import (
    Words,
    expand_group_indices,
    merge_spans,
    split_by_counts,
    ngram_hashes,
)
from wardlight.workspace import checkpoint_as_table

_SOURCE_COLUMNS = ["source_id", "source_start", "source_end"]
_WINDOWS_SCHEMA = (
    "key bigint, doc_id bigint, place int, back int, starts int, is_single boolean"
)
_FINDINGS_SCHEMA = f"{REPEATS_SCHEMA}, digest bigint, after int"
_PLANS_SCHEMA = """
    doc_id bigint,
    candidates array<struct<
        source_id: bigint, source_start: int, source_end: int, start: int, end: int, shifts: array<int>>>,
    suspect array<struct<first: int, after: int>>,
    shared array<struct<first: int, after: int>>,
    earlier array<struct<first: int, after: int>>"""


def find_repeated_passages(
    docs: DataFrame, passages: Passages = Passages()
) -> DataFrame:
    """Return one row per duplicate passage: `doc_id`, the earlier `source_id`, and the fields of `Repeat`.

    The result is checkpointed, and passages may overlap. Words are split on ASCII whitespace, with A-Z lowercased.
    Null, empty and short texts produce no rows.
    """
    texts = select_texts_with_id(docs)
    plans = _build_verification_plans(_find_minhash_matches(texts, passages), passages)
    to_verify = plans.where("size(candidates) + size(suspect) > 0")
    findings = checkpoint_as_table(
        _verify_candidates(
            texts, to_verify, _with_source_passages(texts, to_verify), passages
        )
    )
    exact_matches = checkpoint_as_table(
        _match_exact_suspects(findings.where("digest IS NOT NULL"), passages)
    )
    confirmed = (
        findings.where("source_id IS NOT NULL")
        .drop("digest", "after")
        .unionByName(exact_matches)
    )
    range_dfs = [
        *(
            plans.select("doc_id", inline(kind), lit(kind).alias("kind"))
            for kind in ("shared", "earlier")
        ),
        findings.where("after IS NOT NULL").select(
            "doc_id", "start", "after", lit("exact")
        ),
        exact_matches.select(
            "doc_id", "start", col("end") - passages.min_words + 1, lit("exact")
        ),
        confirmed.select("doc_id", "start", "end", lit("removed")),
    ]
    labeled_ranges = reduce(lambda acc, df: acc.union(df), range_dfs)
    return checkpoint_as_table(
        confirmed.unionByName(find_hidden_repeats(texts, labeled_ranges, passages))
    )


def remove_repeated_passages(
    docs: DataFrame, passages: Passages = Passages()
) -> DataFrame:
    """Replace each duplicate passage in `text` with a line break, keeping only its first occurrence.

    Adds `n_words` (before removal), `n_removed`, and the sorted `source_ids`. Texts without duplicates, including
    nulls, are unchanged.
    """
    repeats_agg = collect_set(struct("start", "end", "source_id")).alias("_repeats")
    repeats_by_doc = checkpoint_as_table(
        find_repeated_passages(docs, passages).groupBy("doc_id").agg(repeats_agg)
    )

    def remove_spans(texts: pa.Array, repeat_lists: pa.Array) -> list[dict]:
        words, results = Words.split(texts), []
        for text_idx, (repeats, n_words) in enumerate(
            zip(
                struct_lists_to_pylist(repeat_lists),
                np.diff(words.offsets).tolist(),
                strict=True,
            )
        ):
            spans = merge_spans(
                (repeat["start"], repeat["end"])
                for repeat in repeats
                if repeat["end"] <= n_words
            )
            results.append(
                {
                    "n_words": n_words,
                    "n_removed": sum(end - start for start, end in spans),
                    "source_ids": sorted({repeat["source_id"] for repeat in repeats}),
                    "_cut_text": (
                        words.without(texts, text_idx, spans) if spans else None
                    ),
                }
            )
        return results

    schema = (
        "n_words bigint, n_removed bigint, source_ids array<bigint>, _cut_text string"
    )
    joined = join_to_documents(docs.drop("_repeats"), repeats_by_doc)
    cleaned = with_arrow_udf_columns(joined, remove_spans, schema, col("_repeats"))
    return cleaned.withColumn("text", coalesce("_cut_text", "text")).drop(
        "_cut_text", "_repeats"
    )


def _find_minhash_matches(texts: DataFrame, passages: Passages) -> DataFrame:
    """Return the windows whose min-hash occurs in multiple documents, as `doc_id` and the fields of `Matches`."""
    windows_per_word = 2 * passages.hashes / passages.min_shingles
    windows = find_shared_occurrences(
        texts,
        lambda batch: compact_windows(batch, passages),
        _WINDOWS_SCHEMA,
        windows_per_word,
    )
    first_start = col("place") - col("back")
    return with_first_occurrence(windows).select(
        "doc_id",
        col("first_id").alias("source_id"),
        (col("first_place") - col("place")).alias("shift"),
        first_start.alias("first"),
        (first_start + col("starts") - 1).alias("last"),
        pmod("key", passages.hashes).alias("function"),
        "is_single",
    )


def _build_verification_plans(matches: DataFrame, passages: Passages) -> DataFrame:
    """Run the interval join for each document with matches. Array sizes scale with the length of the text."""

    def build_plans(batch: pa.RecordBatch) -> dict:
        ids, text_idx = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        batch_matches = Matches(
            *(batch[name].cast(pa.int64()).to_numpy() for name in Matches._fields)
        )
        return join_intervals(ids, text_idx, batch_matches, passages)

    return checkpoint_as_table(map_documents(matches, build_plans, _PLANS_SCHEMA))


def _with_source_passages(texts: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the `candidates` per `doc_id`, each with its source `passage`. Each source text is read only once."""

    def extract_passages(batch: pa.RecordBatch) -> Iterator[dict]:
        words = Words.split(batch["text"])
        for text_idx, spans in enumerate(batch["wanted"].to_pylist()):
            for span in spans:
                start, end = (
                    words.offsets[text_idx] + span[bound]
                    for bound in ("source_start", "source_end")
                )
                end = min(end, words.offsets[text_idx + 1])
                if start < end:
                    yield span | {
                        "passage": words.folded[
                            words.starts[start] : words.ends[end - 1]
                        ]
                    }

    candidates = plans.select("doc_id", inline("candidates"))
    source_spans = (
        candidates.select(*_SOURCE_COLUMNS)
        .distinct()
        .groupBy(col("source_id").alias("doc_id"))
    )
    source_spans = checkpoint_as_table(
        source_spans.agg(collect_list(struct(*_SOURCE_COLUMNS)).alias("wanted"))
    )
    source_passages = map_chunks(
        join_to_documents(texts, source_spans, "inner"),
        lambda batch: [*extract_passages(batch)],
        "source_id bigint, source_start int, source_end int, passage string",
    )
    candidates_agg = collect_set(
        struct("source_id", "source_start", "start", "end", "shifts", "passage")
    )
    return (
        candidates.join(source_passages.hint("merge"), _SOURCE_COLUMNS)
        .groupBy("doc_id")
        .agg(candidates_agg.alias("candidates"))
    )


def _verify_candidates(
    texts: DataFrame, plans: DataFrame, candidates: DataFrame, passages: Passages
) -> DataFrame:
    """Return the confirmed duplicates, plus the remaining suspect passages with a `digest` of their words.

    Rows with a non-null `after` are ranges of start positions whose passages match a source exactly.
    """
    schema = arrow_schema(_FINDINGS_SCHEMA)

    def verify_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        columns = (
            batch["doc_id"].to_pylist(),
            struct_lists_to_pylist(batch["suspect"]),
            struct_lists_to_pylist(batch["candidates"]),
        )
        rows = [
            {"doc_id": doc_id, "suspect": spans, "candidates": doc_candidates}
            for doc_id, spans, doc_candidates in zip(*columns)
        ]
        batch_candidates = [
            candidate for row in rows for candidate in row["candidates"]
        ]
        source_words = Words.split(
            pa.array(
                [candidate["passage"] for candidate in batch_candidates], pa.string()
            )
        )
        for candidate, shingles in zip(
            batch_candidates,
            split_by_counts(*source_words.shingles(passages.width)),
            strict=True,
        ):
            candidate["shingles"] = shingles
        shingles, counts = Words.split(batch["text"]).shingles(passages.width)
        suspect = np.zeros(len(shingles), bool)
        findings = []
        for row, doc_shingles, doc_mask in zip(
            rows,
            split_by_counts(shingles, counts),
            split_by_counts(suspect, counts),
            strict=True,
        ):
            findings += (
                finding | {"doc_id": row["doc_id"]}
                for finding in _verify_document(row, doc_shingles, doc_mask, passages)
            )
        unconfirmed = _compute_digests(
            batch["doc_id"].to_numpy(),
            shingles,
            counts,
            np.flatnonzero(suspect),
            passages,
        )
        nulls = {
            field.name: pa.nulls(len(unconfirmed["start"]), field.type)
            for field in schema
        }
        combined = pa.concat_batches(
            [
                to_record_batch(findings, schema),
                to_record_batch(nulls | unconfirmed, schema),
            ]
        )
        return dict(zip(schema.names, combined.columns, strict=True))

    texts_to_verify = join_to_documents(
        texts, plans.select("doc_id", "suspect"), "inner"
    )
    return map_chunks(
        texts_to_verify.join(candidates, "doc_id", "left"),
        verify_batch,
        _FINDINGS_SCHEMA,
    )


def _verify_document(
    plan: dict, shingles: np.ndarray, suspect: np.ndarray, passages: Passages
) -> Iterator[dict]:
    """Yield one document's confirmed matches, and flag the start positions that remain `suspect` in place."""
    suspect = suspect[: max(len(shingles) - passages.min_shingles + 1, 0)]
    for span in plan["suspect"]:
        suspect[span["first"] : span["after"]] = True

    for candidate in plan["candidates"]:
        offset, source_offset = candidate["start"], candidate["source_start"]
        target = shingles[offset : candidate["end"] - passages.width + 1]
        source = candidate["shingles"]
        shifts = [
            offset + shift - source_offset for shift in candidate["shifts"].tolist()
        ]
        repeats = [*find_similar_passages(target, source, shifts, passages)]
        for shift in shifts:
            for run_start, run_end in find_exact_match_starts(
                target, source, shift, passages
            ):
                suspect[offset + run_start : offset + run_end] = False
                yield {"start": offset + run_start, "after": offset + run_end}
                end = run_end + passages.min_words - 1
                if not any(
                    repeat.start <= run_start and end <= repeat.end
                    for repeat in repeats
                ):
                    repeats.append(
                        Repeat(run_start, end, run_start + shift, end + shift, 1.0)
                    )
        for start, end, source_start, source_end, similarity in repeats:
            bounds = (
                offset + start,
                offset + end,
                source_offset + source_start,
                source_offset + source_end,
            )
            yield Repeat(*bounds, similarity)._asdict() | {
                "source_id": candidate["source_id"]
            }


def _compute_digests(
    ids: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    passages: Passages,
) -> dict[str, np.ndarray]:
    """Return `doc_id`, `start` and `digest` for the passages at `starts`.

    `starts` must be ascending indices into the concatenated shingles of all the texts.
    """
    min_shingles = passages.min_shingles
    ends = np.cumsum(counts)
    text_idx = np.searchsorted(ends, starts, "right")
    # Each start contributes its shingles up to the next start, so only shingles within the passages are hashed.
    lengths = np.minimum(np.diff(starts, append=len(shingles)), min_shingles)
    passage_idx, offsets = expand_group_indices(lengths)
    digests = ngram_hashes(shingles[starts[passage_idx] + offsets], min_shingles)[
        np.cumsum(lengths) - lengths
    ]
    return {
        "doc_id": ids[text_idx],
        "start": starts - (ends - counts)[text_idx],
        "digest": digests.view(np.int64),
    }


def _match_exact_suspects(suspects: DataFrame, passages: Passages) -> DataFrame:
    """Match suspect passages to identical ones in earlier documents, merging consecutive matches into one row."""
    aggs = F.min(struct("doc_id", "start")).alias("source"), F.max("doc_id").alias(
        "last"
    )
    first_occurrences = checkpoint_as_table(
        suspects.groupBy("digest").agg(*aggs).where("source.doc_id < last").drop("last")
    )
    duplicates = suspects.join(first_occurrences.hint("shuffle_hash"), "digest").where(
        "source.doc_id < doc_id"
    )
    aligned = duplicates.selectExpr(
        "doc_id", "start", "source.doc_id AS source_id", "source.start - start AS shift"
    )
    alignment_keys = ["doc_id", "source_id", "shift"]
    run_id = col("start") - dense_rank().over(
        Window.partitionBy(*alignment_keys).orderBy("start")
    )
    return (
        aligned.withColumn("run", run_id)
        .groupBy(*alignment_keys, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + passages.min_words).alias("end"),
        )
        .withColumns(
            {f"source_{bound}": col(bound) + col("shift") for bound in ("start", "end")}
        )
        .withColumn("similarity", lit(1.0))
        .drop("shift", "run")
    )
