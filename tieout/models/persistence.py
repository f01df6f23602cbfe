"""Predict which breaks will still be open at the next close, so staff can prioritize them."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    row_number,
    when,
)

from tieout.fields import RECONCILED_FIELDS
from tieout.functions.amounts import fill_missing
from tieout.operators.filters import for_keys
from tieout.plans.breaks import BREAK_KEY, SERIES_KEY, break_series
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

REGULARIZATION = 0.01
MAX_ITERATIONS = 30
TOLERANCE = 1e-3

# Thresholds for treating a break as rounding noise and its relative size as unchanged.
SMALL_BREAK_THRESHOLD = 0.05
STABLE_CHANGE_THRESHOLD = 0.02


def break_persistence_forecast(books: Books, test_closes: int = 3) -> DataFrame:
    """Return each break at each close with the ``probability`` that it is open at the next close.

    The latest close has no label yet and forms the ``open`` split. The preceding ``test_closes``
    closes are held out, and a logistic regression is trained on the earlier ones.
    """
    examples = materialize(_build_examples(break_series(books), test_closes))
    return _predict(examples).select(
        *BREAK_KEY, "break_size", "persisted", "data_split", "probability"
    )


def _build_examples(series: DataFrame, test_closes: int) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("close_no")
    close_no = col("close_no")
    later_closes = col("later_closes")
    was_open = lag(close_no).over(series_window).eqNullSafe(close_no - 1)
    stays_open = lead(close_no).over(series_window).eqNullSafe(close_no + 1)
    max_magnitude = greatest(F.abs("ledger_total"), F.abs("position_total"), "size")
    log_share = log(col("size").cast("double") / max_magnitude.cast("double"))
    split = (
        when(later_closes == 0, "open")
        .when(later_closes <= test_closes, "test")
        .otherwise("train")
    )
    with_history = series.withColumns(
        {
            "was_open": was_open,
            "times_open": row_number().over(series_window),
            "log_share": log_share,
            "last_size": when(was_open, lag("size").over(series_window)),
            "last_log_share": when(was_open, lag(log_share).over(series_window)),
            "persisted": when(later_closes > 0, stays_open),
        }
    ).withColumn(
        "opened_at", F.max(when(~col("was_open"), close_no)).over(series_window)
    )
    portfolio_window = Window.partitionBy("portfolio_number").orderBy("close_no")
    current_close_window = portfolio_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    with_portfolio_stats = with_history.withColumns(
        {
            "portfolio_breaks": count("*").over(portfolio_window),
            "portfolio_carried": count_if("was_open").over(portfolio_window),
            "fields_in_break": count("*").over(current_close_window),
        }
    )
    return with_portfolio_stats.select(
        *BREAK_KEY,
        col("size").alias("break_size"),
        "persisted",
        split.alias("data_split"),
        array(
            [fill_missing(feature.cast("double")) for feature in _feature_columns()]
        ).alias("signals"),
    )


def _feature_columns() -> list[Column]:
    """Return point-in-time break features. None use later periods, which avoids data leakage."""
    close_no = col("close_no")
    return [
        col("was_open"),
        log1p(close_no - col("opened_at")),
        col("opened_at") == 0,
        close_no == 0,
        col("times_open") / (close_no + 2),
        col("portfolio_breaks") / (close_no + 2),
        (col("portfolio_carried") + 1) / (col("portfolio_breaks") + 2),
        log("fields_in_break"),
        log1p(F.abs("position_total")),
        col("size") == col("last_size"),
        F.abs(col("log_share") - col("last_log_share")) < STABLE_CHANGE_THRESHOLD,
        col("log_share"),
        col("size") <= SMALL_BREAK_THRESHOLD,
        col("ledger_total") == 0,
        col("position_total") == 0,
        F.abs("ledger_total") > F.abs("position_total"),
        *[col("financial_field") == field.lower() for field in RECONCILED_FIELDS],
    ]


def _predict(examples: DataFrame) -> DataFrame:
    features_df = examples.withColumns(
        {
            "features": array_to_vector("signals"),
            "label": col("persisted").cast("double"),
        }
    )
    train_df = for_keys(features_df, data_split="train")
    n_train, n_persisted = train_df.agg(count("*"), count_if("persisted")).first()
    if n_persisted in (0, n_train):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        return examples.withColumn(
            "probability", lit((n_persisted + 1) / (n_train + 2))
        )
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    predictions = model.fit(train_df).transform(features_df)
    return predictions.withColumn("probability", vector_to_array("probability")[1])
