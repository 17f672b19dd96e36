"""Apply fitted models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def linear_score(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel, features_col: str
) -> Column:
    """Return the model's intercept plus the dot product of its coefficients and an array column.

    Avoids `model.transform`, which ships the model to the executors along with its training summary. The summary
    references the session, which Spark 4.1 cannot serialize once any metric has been observed in it.
    """
    terms = (
        col(features_col)[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))
