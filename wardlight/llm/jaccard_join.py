"""Exact clustering of near-duplicate documents, using a pigeonhole similarity join on shingle set segments.

See `segments.py` for the signature scheme and why it has no false negatives. The join runs in five steps:

1. Count segment subsets across the corpus. A set that can allocate all its units to subsets unique to it has no
   matches. This prunes most documents before any deletion neighbourhood is built.
2. Deduplicate identical texts, then index their subsets and the subsets' one-deletion neighbourhoods.
3. Allocate each set's units to the segments with the shortest posting lists, and probe only those.
4. Verify each probing set against the most central one on the same list, connecting a large cluster in linear time.
5. Pair only the candidates still in different components, prefilter them with a sketch, and verify them.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from wardlight.frames import explode_rows, ensure_min_parallelism
from wardlight.llm.batches import (
    select_texts_with_id,
    map_chunks,
    sanitize_text,
    with_arrow_udf_columns,
)
from wardlight.llm.components import connected_components
from wardlight.llm.lookups import join_to_documents
from wardlight.llm.segments import (
    SKETCH_WORDS,
    SimilarityConfig,
    parity_sketch,
    iter_partitions,
)
from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint_as_table

_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width yields one
    shingle. A null or blank text yields none and, like a row without an id, forms a singleton component.
    """
    with_counts = with_arrow_udf_columns(
        docs.select("doc_id", sanitize_text().alias("text")),
        lambda texts: {
            "n_shingles": [len(shingles) for shingles in similarity.hashed_sets(texts)]
        },
        "n_shingles bigint",
    )
    return _with_components(
        with_counts.drop("text"), find_near_duplicates(docs, similarity), probe=docs
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each cluster, preserving all columns."""
    duplicate_ids = find_near_duplicates(docs, similarity).select("doc_id")
    return join_to_documents(docs, duplicate_ids, "left_anti").select(
        *[docs[name] for name in docs.columns]
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return a checkpointed table of `doc_id` and `component_id` for all but the first document in each cluster."""
    texts = select_texts_with_id(docs)
    candidates = checkpoint_as_table(
        _filter_by_ids(texts, _find_candidate_ids(texts, similarity))
    )
    canonical_ids = _map_to_canonical_ids(candidates)
    canonical_texts = _filter_by_ids(
        candidates, canonical_ids.where("doc_id = first_id").select("doc_id")
    )
    sets = checkpoint_as_table(canonical_texts.dropDuplicates(["doc_id"]))

    postings = _build_inverted_index(sets, similarity)
    probes = _allocate_probes(postings)
    components = connected_components(
        _verified(_pair_with_leaders(probes), sets, similarity)
    )
    cross_pairs = _find_cross_component_pairs(
        probes, postings, components, sets, similarity
    )
    cross_edges = checkpoint_as_table(_verified(cross_pairs, sets, similarity))
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))

    labelled = lookup_join(
        canonical_ids,
        components.toDF("first_id", "component_id"),
        ["first_id"],
        ["doc_id"],
    )
    members = labelled.select(
        "doc_id", coalesce("component_id", "first_id").alias("component_id")
    )
    return checkpoint_as_table(members.where("doc_id != component_id"))


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other documents it matches directly.

    Links are verified between distinct texts and weighted by exact-duplicate count. Unlike clustering, this checks
    every pair in a near-duplicate cluster. Null or blank texts and rows without an id have no links.
    """
    texts = select_texts_with_id(docs)
    canonical_ids = checkpoint_as_table(
        _map_to_canonical_ids(
            _filter_by_ids(texts, _find_candidate_ids(texts, similarity))
        )
    )
    weights = checkpoint_as_table(
        canonical_ids.groupBy(col("first_id").alias("doc_id")).count()
    )
    sets = checkpoint_as_table(
        _filter_by_ids(texts, weights.select("doc_id")).dropDuplicates(["doc_id"])
    )

    postings = _build_inverted_index(sets, similarity)
    empty_components = sets.select("doc_id", col("doc_id").alias("component_id")).limit(
        0
    )
    pairs = _find_cross_component_pairs(
        _allocate_probes(postings), postings, empty_components, sets, similarity
    )
    edges = checkpoint_as_table(_verified(pairs, sets, similarity))

    symmetric_edges = edges.union(edges.select("other_id", "doc_id")).toDF(
        "first_id", "doc_id"
    )
    near_counts = lookup_join(
        symmetric_edges, weights, ["doc_id"], ["first_id"]
    ).select("first_id", "count")
    exact_counts = weights.select("doc_id", col("count") - 1)
    totals = checkpoint_as_table(
        near_counts.union(exact_counts)
        .groupBy("first_id")
        .agg(F.sum("count").alias("n_links"))
    )
    link_counts = checkpoint_as_table(
        lookup_join(canonical_ids, totals, ["first_id"], ["doc_id"]).drop("first_id")
    )
    return lookup_join(
        docs.select("doc_id"), link_counts, ["doc_id"], ["doc_id"]
    ).fillna({"n_links": 0})


def _find_candidate_ids(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of sets that have fewer unshared subsets than units to allocate in at least one band."""

    def extract_subsets(batch: pa.RecordBatch) -> list[dict]:
        return [
            {
                "doc_id": part.doc_id,
                "is_home": part.is_home,
                "units": part.units,
                "keys": part.subset_keys(),
            }
            for part in iter_partitions(batch, similarity)
        ]

    parts = map_chunks(
        texts,
        extract_subsets,
        "doc_id bigint, is_home boolean, units int, keys array<bigint>",
    )
    # `flags` is 2 + is_home if the subset occurs in a single set, and at least 4 if it occurs in several.
    subset_stats = (
        parts.select("doc_id", "is_home", explode("keys").alias("key"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum(col("is_home").cast("int") + 2).alias("flags"),
        )
    )
    unshared = subset_stats.where("flags < 4").select(
        "doc_id", (col("flags") == 3).alias("is_home"), lit(-1).alias("units")
    )
    unallocated = (
        parts.drop("keys")
        .unionByName(unshared)
        .groupBy("doc_id", "is_home")
        .agg(F.sum("units").alias("units"))
    )
    return checkpoint_as_table(unallocated.where("units > 0").select("doc_id"))


def _map_to_canonical_ids(texts: DataFrame) -> DataFrame:
    """Map each distinct `doc_id` to `first_id`, the smallest id with identical text."""
    digests = checkpoint_as_table(
        texts.groupBy("doc_id").agg(F.min(sha2("text", 256)).alias("digest"))
    )
    first_ids = checkpoint_as_table(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    return lookup_join(digests, first_ids, ["digest"], ["doc_id"]).drop("digest")


def _build_inverted_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the postings that another set can match, with the lengths of their key's two posting lists.

    `spare` is the number of a set's available units (two per segment) that it may leave unused. It is null outside
    the set's home band, where the set is indexed but does not probe.
    """

    def iter_postings(batch: pa.RecordBatch) -> Iterable[dict]:
        for part in iter_partitions(batch, similarity):
            row = {
                "doc_id": part.doc_id,
                "spare": 2 * len(part.sums) - part.units if part.is_home else None,
            }
            segment_ids = np.arange(len(part.sums), dtype=np.int32)
            yield row | {
                "whole": True,
                "key": part.subset_keys(),
                "segment": segment_ids,
            }
            yield row | {
                "whole": False,
                "key": part.deletion_keys(),
                "segment": part.segment_of,
            }

    schema = (
        "doc_id bigint, spare int, whole boolean, key array<bigint>, segment array<int>"
    )
    packed = map_chunks(
        ensure_min_parallelism(sets), lambda batch: [*iter_postings(batch)], schema
    )
    postings = packed.select(
        "doc_id", "spare", "whole", inline(arrays_zip("key", "segment"))
    )
    list_lengths = postings.groupBy("key").agg(
        count_if("whole").alias("wholes"), count_if(~col("whole")).alias("deletions")
    )
    # Checkpointing the lengths leaves a plain join, so AQE can split partitions skewed by long posting lists.
    shared_keys = checkpoint_as_table(
        list_lengths.where("wholes > 0 AND wholes + deletions > 1")
    )
    return checkpoint_as_table(postings.join(shared_keys.hint("shuffle_hash"), "key"))


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists (`key`, `whole`) that each set probes after dropping its most expensive units.

    A segment's first unit probes identical subsets. Its second adds subsets that are one shingle larger or
    smaller. The second unit's cost includes that of the first, so it is always dropped first.
    """
    is_subset = col("whole")
    equal_or_smaller = {
        "unit": when(is_subset, 1).otherwise(2),
        "whole": True,
        "cost": col("wholes") - is_subset.cast("int"),
    }
    larger = {"unit": when(is_subset, 2), "whole": False, "cost": col("deletions")}
    lookups = (
        postings.where(col("spare").isNotNull())
        .repartition("doc_id")
        .select(
            "doc_id",
            "spare",
            "segment",
            "key",
            explode_rows([equal_or_smaller, larger]),
        )
        .where(col("unit").isNotNull())
    )
    doc_window = Window.partitionBy("doc_id")
    with_costs = lookups.withColumn(
        "price",
        F.sum("cost").over(Window.partitionBy("doc_id", "segment").orderBy("unit")),
    )
    ranked = with_costs.withColumns(
        {
            "dearest": dense_rank().over(
                doc_window.orderBy(desc("price"), desc("segment"), desc("unit"))
            ),
            "centrality": F.sum(when(col("unit") == 1, col("cost")).otherwise(0)).over(
                doc_window
            ),
        }
    )
    probes = ranked.where("dearest > spare AND cost > 0")
    return checkpoint_as_table(probes.select("key", "whole", "doc_id", "centrality"))


def _pair_with_leaders(probes: DataFrame) -> DataFrame:
    """Pair each set with the leader of each key it probes: the probing set whose subsets are most widely shared."""
    leader = F.max(struct("centrality", "doc_id"))["doc_id"]
    leaders = checkpoint_as_table(probes.groupBy("key").agg(leader.alias("other_id")))
    return (
        probes.join(leaders, "key")
        .where("doc_id != other_id")
        .select("doc_id", "other_id")
    )


def _find_cross_component_pairs(
    probes: DataFrame,
    postings: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return cross-component pairs that pass the size and sketch filters. The smaller set is the probe side."""
    list_keys = ["key", "whole"]
    entries = probes.select(
        *list_keys, "doc_id", lit(True).alias("probing")
    ).unionByName(postings.select(*list_keys, "doc_id", lit(False).alias("probing")))
    multi_component_lists = checkpoint_as_table(
        _with_components(entries, components)
        .groupBy(*list_keys, "component_id")
        .agg(count("*").alias("members"), bool_or("probing").alias("probing"))
        .groupBy(*list_keys)
        .agg(
            F.max(struct("members", "component_id"))["component_id"].alias("main"),
            (bool_or("probing") & (count("*") > 1)).alias("is_contested"),
        )
        .where("is_contested")
    )
    sketches = checkpoint_as_table(
        _with_components(_compute_sketches(sets, similarity), components, probe=sets)
    )
    candidates = checkpoint_as_table(entries.join(multi_component_lists, list_keys))
    candidates = lookup_join(candidates, sketches, ["doc_id"], ["key"], "inner")

    # Probes from a list's largest component join only to sets outside it, avoiding a self-join of that component.
    in_main = col("component_id") == col("main")
    prober_flags = explode(
        when(in_main, array(lit(False))).otherwise(array(lit(False), lit(True)))
    )
    probe_side = (
        candidates.where("probing").withColumn("prober_in_main", in_main).alias("one")
    )
    index_side = (
        candidates.where(~col("probing"))
        .withColumn("prober_in_main", prober_flags)
        .alias("other")
    )

    hamming_distance = sum(
        bit_count(col(f"one.{name}").bitwiseXOR(col(f"other.{name}")))
        for name in _SKETCH_COLUMNS
    )
    numer, denom = similarity.threshold.as_integer_ratio()
    is_candidate = (
        (col("one.component_id") != col("other.component_id"))
        & (
            col("one.size") + (col("one.doc_id") > col("other.doc_id")).cast("int")
            <= col("other.size")
        )
        & (
            hamming_distance.cast("bigint") * (denom + numer)
            <= (col("one.size") + col("other.size")) * (denom - numer)
        )
    )
    pairs = probe_side.join(index_side, [*list_keys, "prober_in_main"]).where(
        is_candidate
    )
    return pairs.select("one.doc_id", col("other.doc_id").alias("other_id"))


def _compute_sketches(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list[dict]:
        return [
            {
                "doc_id": doc_id,
                "size": len(shingles),
                **dict(zip(_SKETCH_COLUMNS, parity_sketch(shingles), strict=True)),
            }
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(),
                similarity.hashed_sets(batch["text"]),
                strict=True,
            )
        ]

    return map_chunks(
        sets,
        sketch_batch,
        ", ".join(f"{name} bigint" for name in ["doc_id", "size", *_SKETCH_COLUMNS]),
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> list[dict]:
        return [
            pair
            for pair in batch.to_pylist()
            if similarity.links(pair["text"], pair["other_text"])
        ]

    other_texts = sets.select(
        col("doc_id").alias("other_id"), col("text").alias("other_text")
    )
    with_texts = pairs.distinct().join(sets, "doc_id").join(other_texts, "other_id")
    return map_chunks(with_texts, verify_batch, "doc_id bigint, other_id bigint")


def _with_components(
    rows: DataFrame, components: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    labelled = lookup_join(rows, components, ["doc_id"], rows.columns, probe=probe)
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _filter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return join_to_documents(texts, ids, "left_semi")
