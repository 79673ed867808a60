"""Shared helpers for supervised models: time-based splitting and fitting on the train split."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from boxledger.functions.numbers import coalesce_zero

# Train on rows before this date and evaluate on the rest, to mirror production use.
TEST_START_DATE = date(2024, 7, 1)

_RIDGE_PENALTY = 0.01
_IRLS_ITERATIONS = 4
_MIN_RESIDUAL = 0.05


def split_by_time(
    label_col: str, date_col: str, unlabelled: str, test_start: date = TEST_START_DATE
) -> Column:
    """Assign *train* or *test* by ``date_col``, or ``unlabelled`` where the label is null."""
    labelled_split = when(col(date_col) < test_start, "train").otherwise("test")
    return (
        when(col(label_col).isNull(), unlabelled)
        .otherwise(labelled_split)
        .alias("split")
    )


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` vector, filling nulls with 0."""
    values = (coalesce_zero(feature.cast("double")) for feature in features)
    return array_to_vector(array(*values)).alias("features")


def add_probability(df: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Fit a logistic regression and add the predicted probability of ``label_col``.

    Falls back to 0.5 if the train split has fewer than two classes. Probabilities are rounded so
    that the output does not depend on the order in which tasks sum gradients.
    """
    train = df.where(col("split") == "train").withColumn(
        "label", col(label_col).cast("double")
    )
    if train.select("label").distinct().count() < 2:
        return df.withColumn(output_col, lit(0.5))
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(train)
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def add_median_estimate(df: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Add a linear estimate of the median of ``label_col``, or null if the train split is empty.

    Uses iteratively reweighted least squares (IRLS): inverse-residual weights approximate least
    absolute deviations, which is robust to outliers. Each fit takes one pass over the data.
    """
    train = df.where(col("split") == "train").select(
        "features", col(label_col).alias("label")
    )
    if train.isEmpty():
        return df.withColumn(output_col, lit(None).cast("double"))
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="normal", weightCol="weight"
    )
    residual = greatest(F.abs(col("label") - col("prediction")), lit(_MIN_RESIDUAL))
    predictions = train.withColumn("prediction", lit(0.0))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(
            predictions.select("features", "label", (1 / residual).alias("weight"))
        )
        predictions = model.transform(train)
    return model.transform(df).withColumnRenamed("prediction", output_col)
