"""Forecasting models for daily bars, backtested with a chronological train/test split.

Both models are MLlib regressions on a few features that are independent of price level, so one
model covers all tickers. Features use only the current and earlier bars to avoid look-ahead bias.
"""

import datetime as dt
import logging
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    nanvl,
    struct,
    tanh,
    when,
)

from candlewick.operators import daily
from candlewick.operators.frames import (
    SHORT_AVERAGE_ROWS,
    TREND_BAND,
    TREND_LABELS,
    VOLATILITY_ROWS,
    trailing_frame,
)
from candlewick.workspace import materialize

logger = logging.getLogger(__name__)

# Daily moves of at least this percentage are treated as bad prints with no predictive value.
BAD_PRINT_PCT = 40.0
# Window sizes for the rolling mean absolute return.
MOVE_WINDOW_ROWS = (VOLATILITY_ROWS, 20, 60)
# Added to moves to avoid log(0) and division by zero for tickers with constant prices.
_MIN_MOVE_PCT = 0.01
# Huber threshold: the loss grows linearly for log-volatility residuals above this value.
_HUBER_RESIDUAL = 0.5
_REWEIGHT_ITERATIONS = 2


@dataclass(frozen=True)
class BacktestResult:
    """Test set predictions and evaluation ``scores`` for a model and its baselines."""

    predictions: DataFrame
    scores: dict[str, float | None]


def next_trend(bars: DataFrame, test_from: dt.date) -> BacktestResult:
    """Predict the trend label of each ticker's next bar, scored by accuracy.

    The next close is the only unknown in the next moving average, so the returns required for an UP
    or DOWN label can be derived. These are the features, scaled by the mean absolute return.
    """

    def with_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        overlap_frame = trailing_frame(window, SHORT_AVERAGE_ROWS - 1)
        df = df.withColumns(
            {
                "_sum": F.sum("close").over(overlap_frame),
                "_count": count("close").over(overlap_frame),
                "_usual": _rolling_mean_abs_return(window, MOVE_WINDOW_ROWS[1]),
            }
        )

        def distance_to_threshold(factor: float) -> Column:
            required_close = F.expr(f"{factor}D * _sum / (_count + 1 - {factor}D)")
            scaled_return = daily.percent_change(col("close"), required_close) / col(
                "_usual"
            )
            return coalesce(nanvl(tanh(scaled_return / 4), lit(None)), lit(0.0))

        band = float(TREND_BAND)
        return df.withColumn(
            "features",
            array(distance_to_threshold(1 + band), distance_to_threshold(1 - band)),
        )

    train, test = _build_train_test_sets(
        bars, with_features, "trend_label", "next_label", 1, test_from
    )
    label_counts = dict(train.groupBy("next_label").count().collect())
    majority_label = max(TREND_LABELS, key=lambda label: label_counts.get(label, 0))
    if len(label_counts) > 1:
        labels = lit(sorted(label_counts))
        indexed = train.withColumn(
            "label", array_position(labels, col("next_label")) - 1.0
        )
        model = LogisticRegression(maxIter=15, regParam=1e-4, tol=1e-4).fit(indexed)
        predicted_label = get(labels, col("prediction").cast("int"))
        test = model.transform(test).withColumn("predicted_label", predicted_label)
    else:
        test = test.withColumn("predicted_label", col("trend_label"))

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("next_label")).cast("double"))

    return _evaluate_predictions(
        test.select(
            "bar_id", "ticker", "date", "trend_label", "next_label", "predicted_label"
        ),
        "accuracy of the next trend",
        model=accuracy(col("predicted_label")),
        commonest_label=accuracy(lit(majority_label)),
        same_label=accuracy(col("trend_label")),
    )


def future_volatility(bars: DataFrame, test_from: dt.date) -> BacktestResult:
    """Forecast each ticker's volatility seven bars ahead, scored by median absolute error.

    Log volatility is regressed on the log of the mean absolute return over short, medium and long
    windows. All training rows are used, with Huber loss limiting the influence of weeks that
    contain a bad print.
    """

    def with_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        features = [
            log(_rolling_mean_abs_return(window, size)) for size in MOVE_WINDOW_ROWS
        ]
        return df.withColumn("features", array(*features))

    train, test = _build_train_test_sets(
        bars,
        with_features,
        "volatility_7d",
        "future_volatility",
        VOLATILITY_ROWS,
        test_from,
    )
    if train.isEmpty():
        test = test.withColumn("predicted_volatility", col("volatility_7d"))
    else:
        finite_target = least("future_volatility", lit(sys.float_info.max))
        model = _fit_huber_regression(
            train.withColumn("label", log(finite_target + _MIN_MOVE_PCT))
        )
        forecast = greatest(exp("prediction") - _MIN_MOVE_PCT, lit(0.0))
        test = model.transform(test).withColumn("predicted_volatility", forecast)

    def median_absolute_error(prediction_col: str) -> Column:
        return F.expr(
            f"percentile_approx(abs({prediction_col} - future_volatility), 0.5)"
        )

    return _evaluate_predictions(
        test.select(
            "bar_id",
            "ticker",
            "date",
            "volatility_7d",
            "future_volatility",
            "predicted_volatility",
        ),
        "median absolute error of the volatility",
        model=median_absolute_error("predicted_volatility"),
        same_volatility=median_absolute_error("volatility_7d"),
    )


def _fit_huber_regression(train: DataFrame) -> LinearRegressionModel:
    """Fit a Huber regression using iteratively reweighted least squares."""
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    model = regression.fit(train.withColumn("weight", lit(1.0)))
    residual = greatest(F.expr("abs(label - prediction)"), lit(_HUBER_RESIDUAL))
    for _ in range(_REWEIGHT_ITERATIONS):
        weighted = model.transform(train).withColumn(
            "weight", _HUBER_RESIDUAL / residual
        )
        model = regression.fit(weighted.drop("prediction"))
    return model


def _rolling_mean_abs_return(window: WindowSpec, num_rows: int) -> Column:
    """Compute the rolling mean absolute return in percent, excluding bad prints. It is never 0."""
    abs_return = F.abs("daily_return_pct")
    mean = avg(when(abs_return < BAD_PRINT_PCT, abs_return)).over(
        trailing_frame(window, num_rows)
    )
    return coalesce(mean, lit(0.0)) + _MIN_MOVE_PCT


def _build_train_test_sets(
    bars: DataFrame,
    with_features: Callable[[DataFrame, WindowSpec], DataFrame],
    indicator_col: str,
    target_col: str,
    horizon: int,
    test_from: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Build train and test sets whose target is the indicator value ``horizon`` bars ahead.

    To avoid leakage, bars before ``test_from`` whose target falls on or after it are excluded.
    """

    def with_lagged_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        featurized = with_features(daily.with_indicators(df, window), window)
        observation = struct("bar_id", "date", indicator_col, "features")
        return featurized.withColumn("then", lag(observation, horizon).over(window))

    lookback = max(MOVE_WINDOW_ROWS) + horizon
    lagged = daily.daily_series(bars).rolling(
        daily.filter_valid_bars(bars), with_lagged_features, lookback
    )
    examples = lagged.selectExpr(
        "ticker", "then.*", f"{indicator_col} AS {target_col}", "date AS target_date"
    )
    examples = materialize(
        examples.dropna(subset=[indicator_col, target_col]), "examples"
    )
    examples = examples.withColumn("features", array_to_vector(col("features")))
    train = examples.filter(col("target_date") < test_from)
    return train, examples.filter(col("date") >= test_from)


def _evaluate_predictions(
    predictions: DataFrame, metric_name: str, **score_exprs: Column
) -> BacktestResult:
    scores = (
        predictions.agg(*[expr.alias(name) for name, expr in score_exprs.items()])
        .first()
        .asDict()
    )
    logger.info("%s on the test days: %s", metric_name, scores)
    return BacktestResult(predictions, scores)
