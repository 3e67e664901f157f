"""Global feature importance and per-patient feature contributions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
)

from wardlight.frames import explode_rows, create_literal_df
from wardlight.model.features import INPUTS
from wardlight.model.training import ReadmissionModel
from wardlight.operators.evaluation import count_outcomes, roc_auc
from wardlight.operators.sampling import SEED, random_draw
from wardlight.schema import LABEL, PROBABILITY
from wardlight.workspace import get_shuffle_partitions

_UNCHANGED = "unchanged"
_RECORDS_PER_CIRCLE = 5_000
_SHUFFLE_GROUPS_PER_TASK = 20


def permutation_importance(
    model: ReadmissionModel, records: DataFrame, seed: int = SEED
) -> DataFrame:
    """Rank features by the drop in ROC-AUC when each one is permuted on its own.

    Records are randomly assigned to groups of bounded size and randomly ordered within them. Each takes the next
    record's value, wrapping around at the end. This cyclic shift is a true permutation and needs neither a global
    sort nor a join.
    """
    num_groups = max(math.ceil(records.count() / _RECORDS_PER_CIRCLE), 1)
    num_partitions = max(
        get_shuffle_partitions(records.sparkSession),
        math.ceil(num_groups / _SHUFFLE_GROUPS_PER_TASK),
    )
    window = Window.partitionBy("circle").orderBy(random_draw("seat", seed))
    features = struct(*INPUTS)
    # The rows are narrow but each is scored eight times, so the partitions must not be coalesced by size.
    shifted_df = (
        records.withColumn("circle", pmod(random_draw("circle", seed), lit(num_groups)))
        .repartition(num_partitions, "circle")
        .withColumn(
            "neighbour",
            coalesce(lead(features).over(window), first(features).over(window)),
        )
    )
    permuted_variants = _build_perturbed_variants(
        {name: col("neighbour")[name] for name in INPUTS}
    )
    variants_df = shifted_df.select(
        LABEL, explode_rows([_build_variant(_UNCHANGED), *permuted_variants])
    )

    outcome_counts_df = count_outcomes(
        model.score(variants_df, decimals=None), ["varied"]
    )
    auc_by_variant = dict(
        roc_auc(outcome_counts_df, ["varied"]).select("varied", "roc_auc").collect()
    )
    baseline_auc = auc_by_variant.get(_UNCHANGED)
    importances = {
        name: None if baseline_auc is None else baseline_auc - auc_by_variant[name]
        for name in INPUTS
    }
    ranked_features = sorted(
        importances, key=lambda name: (-(importances[name] or 0.0), name)
    )
    return create_literal_df(
        records.sparkSession,
        [
            {
                "feature_name": name,
                "importance": lit(importances[name]).cast("double"),
                "place": rank,
            }
            for rank, name in enumerate(ranked_features, 1)
        ],
    )


def get_top_risk_factors(model: ReadmissionModel, scored_df: DataFrame) -> DataFrame:
    """Return the two features that increase each scored record's probability the most.

    A feature's contribution is the drop in probability when only that feature is replaced by its median or mode.
    """
    reference_values = {
        name: lit(value) for name, value in model.typical_inputs().items()
    }
    group_keys = ["record_id", "patient_id", "actual"]
    variants_df = scored_df.withColumnRenamed(PROBABILITY, "actual").select(
        *group_keys, explode_rows(_build_perturbed_variants(reference_values))
    )
    sorted_variants = sort_array(collect_list(struct(PROBABILITY, "varied")))
    ranked_df = (
        model.score(variants_df)
        .groupBy(*group_keys)
        .agg(sorted_variants.alias("ranked"))
    )
    factor_columns = []
    for rank in (1, 2):
        variant = col("ranked")[rank - 1]
        factor_columns.append(variant["varied"].alias(f"factor_{rank}"))
        factor_columns.append(
            F.round(col("actual") - variant[PROBABILITY], 4).alias(
                f"contribution_{rank}"
            )
        )
    return ranked_df.select(
        "record_id", "patient_id", col("actual").alias(PROBABILITY), *factor_columns
    )


def _build_perturbed_variants(replacements: dict[str, Column]) -> list[dict]:
    return [_build_variant(name) | {name: replacements[name]} for name in INPUTS]


def _build_variant(varied: str) -> dict:
    return {"varied": varied} | {name: col(name) for name in INPUTS}
