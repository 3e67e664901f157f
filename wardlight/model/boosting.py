"""Gradient-boosted shallow trees on binned features, using the loss and split criterion of MLlib's `GBTClassifier`.

Training patterns (distinct, weighted rows) are cached on the executors as blocks of arrays. Each tree level runs one
Spark job, which sums weights and residuals by node, feature and bin. Only these histograms are collected to the
driver, which selects the splits.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp

from wardlight.frames import create_literal_df
from wardlight.model.encoding import CODE_COLUMNS, CODES_PER_INPUT
from wardlight.schema import LABEL
from wardlight.sources.files import glob_paths
from wardlight.sources.tables import write_table

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One (feature index, threshold) split per node, from left to right. Codes <= threshold go to the left child.
Level = list[tuple[int, int]]
# The levels from the root down, and each leaf's contribution to the margin.
Tree = tuple[list[Level], list[float]]

_NO_SPLIT = (0, CODES_PER_INPUT - 1)
_SPLIT_SAMPLE_SIZE = 10_000
_BATCHES_PER_BLOCK = 5
# Applying a few trees to the cached margins in every job is cheaper than re-caching the margins after each tree.
_CACHE_INTERVAL_TREES = 10


class _PatternBlock(NamedTuple):
    """A block of training patterns. `codes` has one row per feature, and `signs` holds the labels as -1 or 1."""

    codes: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose leaf values sum to the margin, which is half the log-odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        patterns_df: DataFrame,
        num_trees: int,
        max_depth: int,
        learning_rate: float,
        seed: int,
    ) -> "Ensemble":
        """Fit `num_trees` trees on materialized rows with `CODE_COLUMNS`, a 0/1 label and a 'count' weight column.

        The first tree is fitted to the labels, and each subsequent tree to the gradient of the log loss.
        """
        if not (num_trees > 0 and max_depth >= 0 and 0 < learning_rate <= 1):
            raise ValueError(
                "Need at least one tree, a depth from 0 and 0 < learning_rate <= 1."
            )
        candidate_mask = _find_candidate_splits(patterns_df, seed)
        trees: list[Tree] = []
        cached_rdds = [_build_blocks(patterns_df).persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            for tree_indices in batched(range(num_trees), _CACHE_INTERVAL_TREES):
                pending_trees: list[Tree] = []
                for tree_idx in tree_indices:
                    levels, leaf_means = _grow_tree(
                        cached_rdds[-1],
                        pending_trees,
                        candidate_mask,
                        max_depth,
                        is_first=tree_idx == 0,
                    )
                    pending_trees.append(
                        (
                            levels,
                            (
                                leaf_means * (learning_rate if tree_idx else 1.0)
                            ).tolist(),
                        )
                    )
                    if len(cached_rdds) > 1:
                        cached_rdds.pop(0).unpersist()
                trees += pending_trees
                cached_rdds.append(
                    _update_block_margins(cached_rdds[-1], pending_trees).persist(
                        StorageLevel.MEMORY_AND_DISK
                    )
                )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return cls(trees)

    def probability(self) -> Column:
        """Return the positive-class probability for rows that have `CODE_COLUMNS`."""
        trees = self.trees

        @arrow_udf("double")
        def predict_margin(*columns: pa.Array) -> pa.Array:
            codes = np.stack([column.to_numpy() for column in columns])
            return pa.array(_update_margins(np.zeros(codes.shape[1]), trees, codes))

        return 1 / (1 + exp(-2 * predict_margin(*_cast_codes_to_bytes())))

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(create_literal_df(spark, [{"json": json.dumps(self.trees)}]), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load an ensemble written by `save`, or a saved `GBTClassificationModel` trained on the same bin codes."""
        if glob_paths(spark, f"{path}/treesMetadata"):
            return cls([*_load_mllib_trees(spark, path)])
        return cls(json.loads(spark.read.parquet(path).first().json))


def _cast_codes_to_bytes() -> list[Column]:
    return [col(name).cast("tinyint") for name in CODE_COLUMNS]


def _find_candidate_splits(patterns_df: DataFrame, seed: int) -> np.ndarray:
    """Return a (feature, bin) mask of candidate thresholds: the midpoints between the bin codes seen in a sample.

    The sampling matches MLlib's, so a given seed produces the same trees as `GBTClassifier`.
    """
    spark = patterns_df.sparkSession
    num_rows, total_weight = patterns_df.agg(count("*"), F.sum("count")).first()
    fraction = min(_SPLIT_SAMPLE_SIZE / num_rows, 1.0)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    jdf = patterns_df.select(*CODE_COLUMNS, "count")._jdf
    sample_jdf = spark._jsparkSession.createDataFrame(
        jdf.javaRDD().sample(False, fraction, sample_seed), jdf.schema()
    )
    *columns, weights = np.array(DataFrame(sample_jdf, spark).collect(), np.int64).T

    candidate_mask = np.zeros((len(CODE_COLUMNS), CODES_PER_INPUT), bool)
    for feature_mask, codes in zip(candidate_mask, columns, strict=True):
        bin_weights = np.bincount(codes, weights)
        bin_weights[0] = fraction * total_weight - bin_weights[1:].sum()
        seen_codes = np.flatnonzero(bin_weights > 0)
        feature_mask[(seen_codes[:-1] + seen_codes[1:]) // 2] = True
    return candidate_mask


def _build_blocks(patterns_df: DataFrame) -> RDD:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batches in batched(batches, _BATCHES_PER_BLOCK):
            *int8_columns, weights = (
                column.to_numpy()
                for column in pa.Table.from_batches(block_batches).columns
            )
            yield pa.record_batch(
                {
                    "small": [np.stack(int8_columns).tobytes()],
                    "weights": [weights.tobytes()],
                }
            )

    def deserialize_block(row: tuple[bytes, bytes]) -> _PatternBlock:
        int8_columns = np.frombuffer(row[0], np.int8).reshape(len(CODE_COLUMNS) + 1, -1)
        weights = np.frombuffer(row[1])
        return _PatternBlock(
            int8_columns[:-1], int8_columns[-1], weights, np.zeros(len(weights))
        )

    compact_df = patterns_df.select(
        *_cast_codes_to_bytes(),
        (2 * col(LABEL) - 1).cast("tinyint"),
        col("count").cast("double"),
    )
    return compact_df.mapInArrow(
        serialize_blocks, "small binary, weights binary"
    ).rdd.map(deserialize_block)


def _update_block_margins(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    return blocks.map(
        lambda block: block._replace(
            margins=_update_margins(block.margins, trees, block.codes)
        )
    )


def _grow_tree(
    blocks: RDD,
    pending_trees: Sequence[Tree],
    candidate_mask: np.ndarray,
    max_depth: int,
    is_first: bool,
) -> tuple[list[Level], np.ndarray]:
    """Return the next tree's levels and mean residual per leaf. The cached margins exclude `pending_trees`."""
    levels: list[Level] = []

    def aggregate_histograms() -> np.ndarray:
        return blocks.mapPartitions(
            lambda partition: [
                _compute_histograms(partition, pending_trees, levels, is_first)
            ]
        ).reduce(np.add)

    leaf_sums = None if max_depth else aggregate_histograms()[:, :, 0].sum(axis=-1)
    for _ in range(max_depth):
        level, leaf_sums = _find_best_splits(aggregate_histograms(), candidate_mask)
        levels.append(level)
    return levels, _compute_mean_residuals(leaf_sums)


def _compute_histograms(
    blocks: Iterable[_PatternBlock],
    pending_trees: Sequence[Tree],
    levels: list[Level],
    is_first: bool,
) -> np.ndarray:
    """Sum the weights and weighted residuals by feature and bin for each node directly below `levels`."""
    num_nodes = 2 ** len(levels)
    histograms = np.zeros((2, num_nodes, len(CODE_COLUMNS), CODES_PER_INPUT))
    for codes, signs, weights, margins in blocks:
        residuals = (
            signs
            if is_first
            else 4
            * signs
            / (1 + np.exp(2 * signs * _update_margins(margins, pending_trees, codes)))
        )
        stats = weights, weights * residuals
        node_offsets = (
            _find_node_indices(levels, codes).astype(np.intp) * CODES_PER_INPUT
        )
        for feature_idx, feature_codes in enumerate(codes):
            flat_indices = node_offsets + feature_codes
            for histogram, stat in zip(histograms, stats, strict=True):
                histogram[:, feature_idx] += np.bincount(
                    flat_indices, stat, num_nodes * CODES_PER_INPUT
                ).reshape(num_nodes, -1)
    return histograms


def _find_best_splits(
    histograms: np.ndarray, candidate_mask: np.ndarray
) -> tuple[Level, np.ndarray]:
    """Return each node's best candidate split by variance reduction, and its children's weight and residual sums."""
    left = np.cumsum(histograms, axis=-1)
    right = left[..., -1:] - left
    gains = (
        candidate_mask
        * left[0]
        * right[0]
        * (_compute_mean_residuals(left) - _compute_mean_residuals(right)) ** 2
    )
    level = [
        (
            divmod(int(node_gains.argmax()), CODES_PER_INPUT)
            if node_gains.any()
            else _NO_SPLIT
        )
        for node_gains in gains
    ]
    return level, np.column_stack(
        [
            side[:, node_idx, *split]
            for node_idx, split in enumerate(level)
            for side in (left, right)
        ]
    )


def _compute_mean_residuals(sums: np.ndarray) -> np.ndarray:
    weights, residuals = sums
    return np.divide(
        residuals, weights, out=np.zeros_like(residuals), where=weights > 0
    )


def _update_margins(
    margins: np.ndarray, trees: Sequence[Tree], codes: np.ndarray
) -> np.ndarray:
    for levels, leaf_values in trees:
        margins = margins + np.take(leaf_values, _find_node_indices(levels, codes))
    return margins


def _find_node_indices(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Return the left-to-right index of the node that each pattern reaches after traversing `levels`."""
    node_indices = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(levels)))
    for level in levels:
        child_indices = node_indices + node_indices
        for node_idx, (feature_idx, threshold) in enumerate(level):
            child_indices += (
                (node_indices == node_idx) & (codes[feature_idx] > threshold)
            ).view(np.uint8)
        node_indices = child_indices
    return node_indices


def _load_mllib_trees(spark: SparkSession, path: str) -> Iterator[Tree]:
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{path}/data").collect()
    }
    for tree_id, _, weight in sorted(
        spark.read.parquet(f"{path}/treesMetadata").collect()
    ):
        levels, level_nodes = [], [nodes[tree_id, 0]]
        while any(node.leftChild >= 0 for node in level_nodes):
            splits = (node.split[:2] for node in level_nodes)
            levels.append(
                [
                    (feature_idx, int(threshold[0])) if threshold else _NO_SPLIT
                    for feature_idx, threshold in splits
                ]
            )
            # Pad shallow branches by repeating a leaf as both of its children.
            level_nodes = [
                nodes.get((tree_id, child_id), parent)
                for parent in level_nodes
                for child_id in (parent.leftChild, parent.rightChild)
            ]
        yield levels, [weight * node.prediction for node in level_nodes]
