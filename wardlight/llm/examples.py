"""Select training examples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardlight.llm.batches import select_texts_with_id
from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint, checkpoint_as_table


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. Documents with a null ID belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def sample_balanced(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample and checkpoint up to `max_examples` distinct (`text`, `label`) pairs, with an equal quota per label.

    `labels` has `doc_id` and `label` columns; rows where either is null are dropped. Rows are sampled by a hash of
    the ID, so the result does not depend on how the tables are partitioned.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = checkpoint(labels.groupBy("label").count())
    quota = max(max_examples // max(label_counts.count(), 1), 1)
    hashed = labels.withColumn("draw", pmod(xxhash64("doc_id"), 2**53) / 2**53)
    # Downsample first to limit each label's collected array to about twice the quota, regardless of its row count.
    downsampled = lookup_join(
        hashed, label_counts, ["label"], ["doc_id"], "inner"
    ).where(f"draw * count <= {2 * quota + 20}")
    bottom_k = F.slice(sort_array(collect_set(struct("draw", "doc_id"))), 1, quota)
    sampled_ids = downsampled.groupBy("label").agg(
        explode(bottom_k["doc_id"]).alias("doc_id")
    )
    examples = select_texts_with_id(docs).join(broadcast(sampled_ids), "doc_id")
    return checkpoint_as_table(examples.select("text", "label").distinct())
