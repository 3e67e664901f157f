"""Compare the gradient-boosted trees with MLlib's, trained on the same weighted feature patterns."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array

from wardlight.model.boosting import Ensemble
from wardlight.model.encoding import CODE_COLUMNS
from wardlight.schema import LABEL


@pytest.mark.parametrize("count", [5_000, 30_000])
def test_fitted_and_reloaded_ensembles_match_mllib_probabilities(
    spark, tmp_path, count
):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, [32, 20, 6, 12, 9, 4, 1], (count, 7))
    codes[:, 2] = rng.geometric(0.5, count) - 1
    probabilities = 1 / (
        1 + np.exp(2 - codes[:, 0] / 16 - codes[:, 2] * codes[:, 5] / 6)
    )
    train_pdf = pd.DataFrame(codes.astype(float), columns=CODE_COLUMNS)
    train_pdf[LABEL], train_pdf["count"] = (rng.random(count) < probabilities).astype(
        int
    ), rng.integers(1, 50, count)
    train_df = (
        spark.createDataFrame(train_pdf)
        .coalesce(2)
        .withColumn("features", array_to_vector(array(*CODE_COLUMNS)))
    )

    classifier = GBTClassifier(
        labelCol=LABEL, weightCol="count", maxIter=12, maxDepth=3, stepSize=0.1, seed=42
    )
    mllib_model = classifier.fit(train_df)
    mllib_model.save(f"{tmp_path}/mllib")
    fitted_ensemble = Ensemble.fit(train_df, 12, 3, 0.1, 42)
    fitted_ensemble.save(spark, f"{tmp_path}/own")

    for ensemble in (
        fitted_ensemble,
        Ensemble.load(spark, f"{tmp_path}/own"),
        Ensemble.load(spark, f"{tmp_path}/mllib"),
    ):
        scored_df = mllib_model.transform(train_df).select(
            ensemble.probability(), vector_to_array("probability")[1]
        )
        actual, expected = np.array(scored_df.collect()).T
        assert actual == pytest.approx(expected, abs=1e-12)
