"""The model's seven input columns and their one-hot encoding: four numeric features and one indicator per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
)

from wardlight.frames import explode_rows
from wardlight.operators.ordering import with_row_index
from wardlight.operators.skew import lookup_join

NUMERIC_INPUTS = ("age", "length_of_stay", "prev_admissions_12m", "num_medications")
CATEGORICAL_INPUTS = ("department", "discharge_disposition", "insurance_type")
INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS


def vocabulary(df: DataFrame) -> DataFrame:
    """Return the `feature_index`, `feature_name` and `records` count of each feature built by `with_features`."""
    numeric_df = df.agg(*[count(name).alias(name) for name in NUMERIC_INPUTS]).select(
        explode_rows(
            [
                {"feature_index": index, "feature_name": name, "records": col(name)}
                for index, name in enumerate(NUMERIC_INPUTS)
            ]
        )
    )
    indicators_df = _index_categories(df).select(
        (col("slot") + len(NUMERIC_INPUTS)).alias("feature_index"),
        concat_ws("_", lit(list(CATEGORICAL_INPUTS))[col("input_no")], "value").alias(
            "feature_name"
        ),
        "records",
    )
    return numeric_df.unionByName(indicators_df)


def with_features(df: DataFrame) -> DataFrame:
    """Add a `features` array: the numeric inputs with nulls preserved, then an indicator for each category in `df`."""
    categories_df = _index_categories(df)
    encoded_df = df
    feature_arrays = [array(*[col(name).cast("double") for name in NUMERIC_INPUTS])]
    offset = 0
    for input_idx, num_categories in sorted(
        categories_df.groupBy("input_no").count().collect()
    ):
        name = CATEGORICAL_INPUTS[input_idx]
        lookup_df = categories_df.where(col("input_no") == input_idx).select(
            col("value").alias(name), (col("slot") - offset).alias(f"{name}_slot")
        )
        encoded_df = lookup_join(encoded_df, lookup_df, [name], ["record_id"], probe=df)
        feature_arrays.append(_one_hot_encode(col(f"{name}_slot"), num_categories))
        offset += num_categories
    return encoded_df.select(*df.columns, concat(*feature_arrays).alias("features"))


def _one_hot_encode(index: Column, size: int) -> Column:
    zero = lit(0.0)
    one_hot = concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - index - 1)
    )
    return coalesce(one_hot, array_repeat(zero, size))


def _index_categories(df: DataFrame) -> DataFrame:
    """Index the categories without collecting them to the driver, since free text has unbounded cardinality."""
    unpivoted = explode_rows(
        [
            {"input_no": input_idx, "value": col(name)}
            for input_idx, name in enumerate(CATEGORICAL_INPUTS)
        ]
    )
    counts_df = (
        df.select(unpivoted)
        .dropna()
        .groupBy("input_no", "value")
        .agg(count("*").alias("records"))
    )
    return with_row_index(counts_df, ["input_no", "value"], "slot").withColumn(
        "slot", col("slot").cast("int")
    )
