"""Forecast a time series one bucket ahead from its recent history."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, var_pop

from earshot.operators.trends import SUBJECT_KEY
from earshot.operators.windows import trailing_sums
from earshot.workspace import eager_checkpoint

# Each feature is the mean count over this many preceding buckets.
_LOOKBACKS = {"last_1": 1, "last_3": 3, "last_10": 10, "last_30": 30}
_RIDGE = 1e-3


def with_forecast(series: DataFrame, first_forecast_bucket: int) -> DataFrame:
    """Return the trend series from `first_forecast_bucket` onwards, with a `forecast` column.

    The forecast is a linear combination of trailing means. All subjects share one set of weights,
    fitted on earlier buckets only. If those have zero variance, the means are weighted equally.
    """
    history_length = greatest(col("bucket_no") - 1, lit(1))
    means = {
        name: col(name) / least(history_length, lit(window_size))
        for name, window_size in _LOOKBACKS.items()
    }
    sums = trailing_sums(
        series, "mentions", _LOOKBACKS, keys=SUBJECT_KEY, step="bucket"
    )
    features = eager_checkpoint(sums.withColumns(means))

    is_history = col("bucket") < first_forecast_bucket
    weights = _fit_blend_weights(features.filter(is_history & (col("last_30") > 0)))
    prediction = sum(
        col(name) * weight for name, weight in zip(_LOOKBACKS, weights, strict=True)
    )
    return features.filter(~is_history).withColumn(
        "forecast", greatest(prediction, lit(0.0))
    )


def _fit_blend_weights(history: DataFrame) -> list[float]:
    """Fit by weighted least squares, since the variance of counts grows with their mean."""
    if not history.agg(var_pop("mentions")).first()[0]:
        return [1 / len(_LOOKBACKS)] * len(_LOOKBACKS)
    examples = VectorAssembler(
        inputCols=list(_LOOKBACKS), outputCol="features"
    ).transform(history.withColumn("weight", 1 / (col("last_30") + 1)))
    estimator = LinearRegression(
        labelCol="mentions",
        weightCol="weight",
        fitIntercept=False,
        regParam=_RIDGE,
        solver="normal",
    )
    # Round for reproducibility: the last digits depend on task completion order.
    return estimator.fit(examples).coefficients.toArray().round(6).tolist()
