"""Find near-duplicate passages whose source is not the first document containing their MinHash values.

1. Passages that share a MinHash value with another document are extracted as pieces. Known exact repeats are
   excluded, since their sources already represent them.
2. All shingles in the pieces are counted. A passage remains a candidate only if enough of its shingles occur in
   earlier documents.
3. Each candidate probes a few shingles, at least one of which must occur in any source, and is compared with their
   first few earlier holders (pieces containing the shingle). Holders with the same context around the shingle are
   deduplicated, keeping the first.
4. If a shingle has more holders, the passage probes again for its remaining words and is compared with all earlier
   holders. Members of a large near-duplicate cluster thus stop once they have a source, and none is missed.
   These pairs are never materialized as rows: pieces that probe the same cluster are cogrouped with its holders in
   blocks. Each pair is pruned by a similarity upper bound (`repeat_bounds.py`), and only pairs that may reach the
   threshold are compared in full.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from wardlight.llm.batches import (
    arrow_schema,
    to_record_batch,
    map_chunks,
    map_documents,
)
from wardlight.llm.compact_windows import (
    Passages,
    Repeat,
    find_remaining_passages,
    select_probe_positions,
)
from wardlight.llm.first_holders import find_shared_occurrences, with_first_occurrence
from wardlight.llm.lookups import join_to_documents
from wardlight.llm.ranges import Ranges
from wardlight.llm.repeat_bounds import RepeatBounds
from wardlight.llm.words import Words, distinct, expand_group_indices, split_by_counts
from wardlight.operators.ordering import top_n_per_group
from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint_as_table, get_shuffle_partitions

REPEATS_SCHEMA = "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int, similarity double"

FIRST_HOLDERS = 16
BLOCK_BYTES = 2**18

_MARK_KINDS = ("shared", "earlier", "exact", "removed")
_PIECES_SCHEMA = "doc_id bigint, origin int, text string, removed binary"
_SHINGLES_SCHEMA = "key bigint, doc_id bigint, origin int, place int"
_SEEN_SCHEMA = "doc_id bigint, origin int, seen binary"
_PIECE_KEYS = ["doc_id", "origin"]
_SOURCE_PIECE_KEYS = ["source_id", "source_origin"]
_PIECE_REPEATS_SCHEMA = f"{REPEATS_SCHEMA}, origin int"


def find_hidden_repeats(
    texts: DataFrame, marks: DataFrame, passages: Passages
) -> DataFrame:
    """Return repeats, as `REPEATS_SCHEMA` rows, for passages that are not yet fully removed.

    `marks` has a `doc_id`, a half-open range [`first`, `after`) and its `kind`: start positions whose MinHash is
    'shared' with any document or with an 'earlier' one, starts of 'exact' repeats, or words already 'removed'.
    """
    pieces = _extract_pieces(texts, marks, passages)
    repeated = _find_repeated_shingles(pieces, passages)
    probing = pieces.where("is_probing").drop("is_probing")
    seen = _aggregate_seen_shingles(repeated, passages)
    probes = _select_probes(probing, seen, passages)
    holders = _holders(probes, _find_source_pieces(probes, pieces, repeated), passages)
    top_holders = top_n_per_group(
        holders, ["key"], [*_SOURCE_PIECE_KEYS, "source_place"], FIRST_HOLDERS
    )
    probes = probes.drop("holders", "first_id")
    pairs = _build_candidate_pairs(
        probes,
        top_holders.withColumn("has_more", col("place") == FIRST_HOLDERS).drop("place"),
    )
    matches = checkpoint_as_table(_compared(pairs, probing, pieces, passages))
    unresolved = _get_unresolved_pieces(probing, pairs.where("has_more"), matches)
    if (
        not unresolved.isEmpty()
        and not (probes := _select_probes(unresolved, seen, passages)).isEmpty()
    ):
        probe_blocks, source_blocks = _assign_blocks(
            probes, unresolved, _find_source_pieces(probes, pieces, repeated), passages
        )
        matches = matches.unionByName(
            _compare_in_blocks(probe_blocks, source_blocks, passages)
        )
    earliest = F.min(
        struct("source_id", "source_start", "source_end", "similarity")
    ).alias("source")
    return (
        matches.groupBy("doc_id", "start", "end")
        .agg(earliest)
        .select("doc_id", "start", "end", "source.*")
    )


def _extract_pieces(
    texts: DataFrame, marks: DataFrame, passages: Passages
) -> DataFrame:
    """Extract marked pieces. `text` starts at word `origin` of the document; `removed` is a per-word bitmask."""

    def merge_marks(batch: pa.RecordBatch) -> dict:
        ids, doc_idx = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        kinds, *bounds = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("kind", "first", "after")
        )
        group, *bounds = Ranges(doc_idx * len(_MARK_KINDS) + kinds, *bounds).covered()
        triples = np.column_stack([group % len(_MARK_KINDS), *bounds]).ravel()
        offsets = 3 * group.searchsorted(np.arange(len(ids) + 1) * len(_MARK_KINDS))
        return {"doc_id": ids, "marks": pa.ListArray.from_arrays(offsets, triples)}

    def slice_pieces(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"])
        mark_lists = batch["marks"]
        kinds, *bounds = (
            mark_lists.flatten().to_numpy().astype(np.int64).reshape(-1, 3).T
        )
        ranges = Ranges(
            expand_group_indices(np.diff(mark_lists.offsets) // 3)[0], *bounds
        )
        shared, earlier, exact, removed = (
            ranges.where(kinds == kind) for kind in range(len(_MARK_KINDS))
        )
        starts = shared.without(exact).clipped(
            np.diff(words.offsets) - passages.min_words + 1
        )
        doc_idx, origins, ends = starts.lengthened(passages.min_words - 1)
        spans = np.column_stack(
            [words.offsets[doc_idx] + origins, words.offsets[doc_idx] + ends]
        ).tolist()
        is_earlier = earlier.flags(words.offsets)
        is_removed = removed.flags(words.offsets)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "origin": origins,
            "text": [
                words.folded[words.starts[start] : words.ends[end - 1]]
                for start, end in spans
            ],
            "removed": [
                np.packbits(is_removed[start:end]).tobytes() for start, end in spans
            ],
            "is_probing": [
                is_earlier[start:end].any() and not is_removed[start:end].all()
                for start, end in spans
            ],
        }

    kind = (array_position(lit([*_MARK_KINDS]), col("kind")) - 1).cast("int")
    marks_by_doc = map_documents(
        marks.withColumn("kind", kind), merge_marks, "doc_id bigint, marks array<int>"
    )
    marked_texts = join_to_documents(texts, checkpoint_as_table(marks_by_doc), "inner")
    return checkpoint_as_table(
        map_chunks(marked_texts, slice_pieces, f"{_PIECES_SCHEMA}, is_probing boolean")
    )


def _shingles(
    pieces: pa.RecordBatch, passages: Passages, with_context: bool = False
) -> dict[str, np.ndarray]:
    """Return each shingle's `key`, `place` and piece columns. `context` hashes two passage lengths on each side."""
    shingles, counts = Words.split(pieces["text"]).shingles(passages.width)
    piece_idx, positions = expand_group_indices(counts)
    columns = {
        name: np.repeat(np.asarray(pieces[name]), counts)
        for name in pieces.column_names
        if name != "text"
    }
    if with_context:
        columns["context"] = _compute_context_hashes(
            shingles,
            positions,
            counts[piece_idx] - positions - 1,
            2 * passages.min_shingles,
        )
    return columns | {"key": shingles.view(np.int64), "place": positions}


def _compute_context_hashes(
    shingles: np.ndarray, before: np.ndarray, after: np.ndarray, radius: int
) -> np.ndarray:
    """Compute a polynomial rolling hash of the shingles within `radius` of each position in the same piece."""
    base = 0x9E3779B97F4A7C15
    idx = np.arange(len(shingles))
    powers, inverses = (
        np.cumprod(np.full(len(idx), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), shingles * powers))
    window_sums = (
        prefix_sums[idx + np.minimum(after, radius) + 1]
        - prefix_sums[idx - np.minimum(before, radius)]
    )
    return (window_sums * inverses).view(np.int64)


def _find_repeated_shingles(pieces: DataFrame, passages: Passages) -> DataFrame:
    """Return all occurrences of shingles that appear in an earlier document, as `find_shared_occurrences` rows."""
    texts = pieces.drop("removed")
    schema = f"{_SHINGLES_SCHEMA}, is_probing boolean"
    return find_shared_occurrences(
        texts, lambda batch: _shingles(batch, passages), schema, later_only=True
    )


def _aggregate_seen_shingles(repeated: DataFrame, passages: Passages) -> DataFrame:
    """Collect each probing piece's shingles `seen` in earlier documents, unless they span less than a passage.

    `seen` packs three rows of int64 values: sorted keys, their holder counts, and their first holder's id.
    """

    def pack_seen_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, origins, positions = (
            batch[name].to_numpy() for name in (*_PIECE_KEYS, "place")
        )
        seen = np.array([batch[name] for name in ("key", "holders", "first_id")])
        order = np.lexsort((origins, ids))
        starts = np.append(
            0, np.flatnonzero(np.diff(ids[order]) | np.diff(origins[order])) + 1
        )
        spans = (
            np.maximum.reduceat(positions[order], starts)
            - np.minimum.reduceat(positions[order], starts)
            + 1
        )
        for start, end in np.column_stack([starts, np.append(starts[1:], len(ids))])[
            spans >= passages.min_shingles
        ]:
            row_idx = order[start:end]
            sorted_seen = seen.take(row_idx[seen[0, row_idx].argsort()], axis=1)
            yield {
                "doc_id": ids[row_idx[0]],
                "origin": origins[row_idx[0]],
                "seen": sorted_seen.tobytes(),
            }

    probing = (
        with_first_occurrence(repeated)
        .where("is_probing AND first_id < doc_id")
        .drop("is_probing", "first_place")
    )
    return checkpoint_as_table(
        map_documents(probing, lambda batch: [*pack_seen_shingles(batch)], _SEEN_SCHEMA)
    )


def _select_probes(pieces: DataFrame, seen: DataFrame, passages: Passages) -> DataFrame:
    """Select the `seen` shingles that each piece must probe, with their first `place` in the piece."""

    def iter_probes(batch: pa.RecordBatch) -> Iterator[dict]:
        shingles = split_by_counts(*Words.split(batch["text"]).shingles(passages.width))
        for row, hashes in zip(
            batch.drop_columns("text").to_pylist(), shingles, strict=True
        ):
            keys, holder_counts, first_ids = np.frombuffer(
                row["seen"], np.int64
            ).reshape(3, -1)
            shingle_keys = hashes.view(np.int64)
            seen_idx = np.minimum(keys.searchsorted(shingle_keys), len(keys) - 1)
            removed = _unpack_removed_mask(row["removed"], shingle_keys, passages)
            positions = select_probe_positions(
                shingle_keys,
                holder_counts[seen_idx] * (keys[seen_idx] == shingle_keys),
                removed,
                passages,
            )
            for key, pos in {
                int(shingle_keys[pos]): pos for pos in positions[::-1].tolist()
            }.items():
                idx = seen_idx[pos]
                yield row | {
                    "key": key,
                    "place": pos,
                    "holders": holder_counts[idx],
                    "first_id": first_ids[idx],
                }

    with_texts = pieces.join(seen.hint("merge"), _PIECE_KEYS)
    schema = f"{_SHINGLES_SCHEMA}, holders bigint, first_id bigint"
    return checkpoint_as_table(
        map_chunks(with_texts, lambda batch: [*iter_probes(batch)], schema)
    )


def _find_source_pieces(
    probes: DataFrame, pieces: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Return pieces of documents that contain a shingle probed by a later one. Only these need re-shingling."""
    keys = checkpoint_as_table(
        probes.groupBy("key").agg(F.max("doc_id").alias("last_id"))
    )
    occurrences = lookup_join(
        repeated.select("key", "doc_id"), keys, ["key"], ["doc_id"], "inner"
    ).where("doc_id < last_id")
    source_ids = checkpoint_as_table(
        occurrences.select("doc_id").union(probes.select("first_id")).distinct()
    )
    return lookup_join(pieces, source_ids, ["doc_id"], ["origin"], "left_semi")


def _holders(
    probes: DataFrame, pieces: DataFrame, passages: Passages, *group: str
) -> DataFrame:
    """For each `key` probed by a `group`, return its first occurrence per distinct context in earlier pieces."""
    keys = checkpoint_as_table(
        probes.groupBy(*group, "key").agg(F.max("doc_id").alias("last_id"))
    )
    texts = pieces.select(*_PIECE_KEYS, "text")
    schema = f"{_SHINGLES_SCHEMA}, context bigint"
    shingles = map_chunks(
        texts, lambda batch: _shingles(batch, passages, with_context=True), schema
    )
    return (
        lookup_join(shingles, keys, ["key"], _PIECE_KEYS, "inner")
        .where("doc_id < last_id")
        .groupBy(*group, "key", "context")
        .agg(F.min(struct(*_PIECE_KEYS, "place")).alias("first"))
        .select(*group, "key", "first.*")
        .toDF(*group, "key", *_SOURCE_PIECE_KEYS, "source_place")
    )


def _build_candidate_pairs(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Pair each probing piece with the earlier `holders` of its probes, aggregating `shifts` and `has_more`."""
    joined = lookup_join(
        _repartition_fixed(checkpoint_as_table(holders), _SOURCE_PIECE_KEYS),
        probes,
        ["key"],
        _SOURCE_PIECE_KEYS,
        "inner",
    )
    shifts = sort_array(collect_set(col("source_place") - col("place"))).alias("shifts")
    by_pair = joined.where("source_id < doc_id").groupBy(
        *_PIECE_KEYS, *_SOURCE_PIECE_KEYS
    )
    return checkpoint_as_table(
        by_pair.agg(shifts, bool_or("has_more").alias("has_more"))
    )


def _get_unresolved_pieces(
    pieces: DataFrame, pairs: DataFrame, matches: DataFrame
) -> DataFrame:
    """Mark `matches` as `removed` and return the probing pieces in `pairs` that still have words remaining."""

    def update_removed_masks(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, n_words in zip(
            batch.to_pylist(), np.diff(Words.split(batch["text"]).offsets), strict=True
        ):
            removed = np.unpackbits(
                np.frombuffer(row["removed"], np.uint8), count=n_words
            )
            for start, end in row["spans"] or ():
                removed[start - row["origin"] : end - row["origin"]] = 1
            if not removed.all():
                yield row | {"removed": np.packbits(removed).tobytes()}

    spans = matches.groupBy(*_PIECE_KEYS).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    candidates = checkpoint_as_table(
        pairs.select(*_PIECE_KEYS).distinct().join(spans, _PIECE_KEYS, "left")
    )
    with_spans = lookup_join(pieces, candidates, _PIECE_KEYS, _PIECE_KEYS, "inner")
    return checkpoint_as_table(
        map_chunks(
            with_spans, lambda batch: [*update_removed_masks(batch)], _PIECES_SCHEMA
        )
    )


def _compared(
    pairs: DataFrame, probing: DataFrame, pieces: DataFrame, passages: Passages
) -> DataFrame:
    def compare_pairs(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = batch.select([*_PIECE_KEYS, *_SOURCE_PIECE_KEYS, "shifts"]).to_pylist()
        probe_pieces, probe_idx = _deduplicate_pieces(batch, ["text", "removed"])
        source_pieces, source_idx = _deduplicate_pieces(batch, ["source_text"])
        comparator = _PieceComparator(
            probe_pieces["text"],
            probe_pieces["removed"],
            source_pieces["source_text"],
            passages,
        )
        for pair_idx in comparator.bounds.may_repeat(probe_idx, source_idx).tolist():
            yield from comparator.repeats(
                probe_idx[pair_idx], source_idx[pair_idx], rows[pair_idx]
            )

    source_texts = pieces.select(*_PIECE_KEYS, "text").toDF(
        *_SOURCE_PIECE_KEYS, "source_text"
    )
    with_texts = _repartition_fixed(pairs, _PIECE_KEYS).sortWithinPartitions(
        *_PIECE_KEYS
    )
    for texts, join_keys, other_keys in (
        (probing, _PIECE_KEYS, _SOURCE_PIECE_KEYS),
        (source_texts, _SOURCE_PIECE_KEYS, _PIECE_KEYS),
    ):
        paired_texts = checkpoint_as_table(
            lookup_join(
                texts,
                pairs.select(*join_keys).distinct(),
                join_keys,
                join_keys,
                "left_semi",
            )
        )
        with_texts = lookup_join(
            with_texts, paired_texts, join_keys, other_keys, "inner", probe=pairs
        )
    return map_chunks(
        with_texts, lambda batch: [*compare_pairs(batch)], _PIECE_REPEATS_SCHEMA
    )


def _assign_blocks(
    probes: DataFrame, probing: DataFrame, pieces: DataFrame, passages: Passages
) -> list[DataFrame]:
    """Assign probing and source pieces, with their `keys`, to a grid so that each pair shares exactly one cell.

    A piece's `family` is the first holder of its most frequent probe, so a near-duplicate cluster has few families
    regardless of its size. Within a family, probing pieces are hash-partitioned by `row` and source pieces by
    `column`, with about `BLOCK_BYTES` of text in each.
    """
    keys = collect_list(struct("key", "place")).alias("keys")
    family = F.max(struct("holders", "first_id"))["first_id"].alias("family")
    probe_keys = probes.groupBy(*_PIECE_KEYS).agg(family, keys)
    probe_pieces = checkpoint_as_table(probing.join(probe_keys, _PIECE_KEYS))

    holders = _holders(
        probe_pieces.select("family", "doc_id", inline("keys")),
        pieces,
        passages,
        "family",
    )
    source_keys = checkpoint_as_table(
        holders.toDF("family", "key", *_PIECE_KEYS, "place")
        .groupBy("family", *_PIECE_KEYS)
        .agg(keys)
    )
    source_pieces = checkpoint_as_table(
        lookup_join(
            pieces.select(*_PIECE_KEYS, "text"),
            source_keys,
            _PIECE_KEYS,
            _PIECE_KEYS,
            "inner",
        )
    )

    n_blocks = ceil(F.sum(octet_length("text")) / BLOCK_BYTES)
    grids = probe_pieces.groupBy("family").agg(n_blocks.alias("rows"))
    grids = checkpoint_as_table(
        grids.join(
            source_pieces.groupBy("family").agg(n_blocks.alias("columns")), "family"
        )
    )
    return [
        lookup_join(side, grids, ["family"], _PIECE_KEYS, "inner")
        .withColumn(hashed_axis, pmod(xxhash64(*_PIECE_KEYS), f"{hashed_axis}s"))
        .withColumn(
            replicated_axis, explode(sequence(lit(0), col(f"{replicated_axis}s") - 1))
        )
        .drop("rows", "columns")
        for side, hashed_axis, replicated_axis in (
            (probe_pieces, "row", "column"),
            (source_pieces, "column", "row"),
        )
    ]


def _compare_in_blocks(
    probe_blocks: DataFrame, source_blocks: DataFrame, passages: Passages
) -> DataFrame:
    """In each `_assign_blocks` cell, find repeats between probing pieces and earlier holders of their `keys`."""
    output_schema = arrow_schema(_PIECE_REPEATS_SCHEMA)

    def iter_repeats(probe_pieces: pa.Table, source_pieces: pa.Table) -> Iterator[dict]:
        arrays = (
            column.combine_chunks()
            for column in (
                probe_pieces["text"],
                probe_pieces["removed"],
                source_pieces["text"],
            )
        )
        comparator = _PieceComparator(*arrays, passages)
        key_lists = source_pieces["keys"].combine_chunks()
        ids, origins = (source_pieces[name].to_numpy() for name in _PIECE_KEYS)
        keys, positions = (field.to_numpy() for field in key_lists.flatten().flatten())
        order = np.argsort(keys)
        keys = keys[order]
        positions = positions[order]
        holder_idx = expand_group_indices(np.diff(key_lists.offsets))[0][order]
        for probe_idx, row in enumerate(
            probe_pieces.select([*_PIECE_KEYS, "keys"]).to_pylist()
        ):
            probe_keys, probe_positions = (
                np.array([probe[name] for probe in row["keys"]])
                for name in ("key", "place")
            )
            starts = np.searchsorted(keys, probe_keys)
            key_idx, offsets = expand_group_indices(
                np.searchsorted(keys, probe_keys, "right") - starts
            )
            hits = holder_idx[starts[key_idx] + offsets]
            shifts = positions[starts[key_idx] + offsets] - probe_positions[key_idx]
            candidates = distinct(hits[ids[hits] < row["doc_id"]])
            for source_idx in candidates[
                comparator.bounds.may_repeat(
                    np.full_like(candidates, probe_idx), candidates
                )
            ]:
                pair = row | {
                    "source_id": int(ids[source_idx]),
                    "source_origin": int(origins[source_idx]),
                }
                yield from comparator.repeats(
                    probe_idx,
                    source_idx,
                    pair | {"shifts": distinct(shifts[hits == source_idx]).tolist()},
                )

    def compare_cell(probe_pieces: pa.Table, source_pieces: pa.Table) -> pa.Table:
        matches = (
            [*iter_repeats(probe_pieces, source_pieces)]
            if len(probe_pieces) and len(source_pieces)
            else []
        )
        return pa.Table.from_batches([to_record_batch(matches, output_schema)])

    cell_keys = ["family", "row", "column"]
    probe_groups, source_groups = (
        _repartition_fixed(side, cell_keys).groupBy(*cell_keys)
        for side in (probe_blocks, source_blocks)
    )
    return probe_groups.cogroup(source_groups).applyInArrow(
        compare_cell, _PIECE_REPEATS_SCHEMA
    )


class _PieceComparator:
    """Compares probing pieces with candidate sources. Each piece is shingled once and referenced by index."""

    def __init__(
        self,
        texts: pa.Array,
        removed: pa.Array,
        source_texts: pa.Array,
        passages: Passages,
    ) -> None:
        probe_shingles, source_shingles = (
            Words.split(side).shingles(passages.width) for side in (texts, source_texts)
        )
        self.own = split_by_counts(*probe_shingles)
        self.sources = split_by_counts(*source_shingles)
        self.passages = passages
        packed = zip(removed.to_pylist(), self.own, strict=True)
        self.removed = [
            _unpack_removed_mask(bits, shingles, passages) for bits, shingles in packed
        ]
        kernel = np.ones(passages.width)
        is_remaining = np.concatenate(
            [
                np.convolve(mask, kernel, "valid") < passages.width
                for mask in self.removed
            ]
        )
        self.bounds = RepeatBounds(
            probe_shingles, is_remaining, source_shingles, passages
        )

    def repeats(self, text: int, source: int, pair: dict) -> Iterator[dict]:
        """Yield a pair's repeats with document-relative positions. `pair` has both pieces' origins and `shifts`."""
        origin = pair["origin"]
        source_origin = pair["source_origin"]
        probe_shingles = self.own[text]
        source_shingles = self.sources[source]
        removed = self.removed[text]
        matches = find_remaining_passages(
            probe_shingles, source_shingles, pair["shifts"], removed, self.passages
        )
        for start, end, source_start, source_end, similarity in matches:
            spans = (
                origin + start,
                origin + end,
                source_origin + source_start,
                source_origin + source_end,
            )
            yield pair | Repeat(*spans, similarity)._asdict()


def _deduplicate_pieces(
    batch: pa.RecordBatch, names: list[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct rows over the columns `names`, and each input row's index into them."""
    codes = np.column_stack([batch[name].dictionary_encode().indices for name in names])
    _, first_idx, inverse_idx = np.unique(
        codes, axis=0, return_index=True, return_inverse=True
    )
    return batch.select(names).take(first_idx), inverse_idx.ravel()


def _unpack_removed_mask(
    bits: bytes, shingles: np.ndarray, passages: Passages
) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(bits, np.uint8), count=len(shingles) + passages.width - 1
    )


def _repartition_fixed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing, since a few rows can be expensive to process."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)
