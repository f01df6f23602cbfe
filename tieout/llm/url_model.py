"""Classify URLs as accepted or rejected using two character-level language models in native Spark.

Each class has a variable-order Markov model with Witten-Bell smoothing, which interpolates each
context with the next shorter one based on its observed counts. A URL's score is its mean
log-likelihood ratio per character, which Platt scaling converts to a probability.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    inline,
    length,
    lit,
    log,
    md5,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tieout.llm.expressions import indices, let
from tieout.operators.scaling import join_on_hot_key
from tieout.sources.workspace import materialize

CLASSES = ("accepted", "rejected")
BEGIN, END = "\x02", "\x03"

# The empty context backs off to a uniform distribution over ASCII.
FLOOR_PROBABILITY = 1 / 128

# One of these folds is held out from training and used for calibration.
CALIBRATION_FOLDS = 5

# Rounding for the calibration histogram. Scores are logs of counts, so the bin count is bounded.
SCORE_DECIMALS = 3


@dataclass(frozen=True)
class UrlModel:
    """N-gram count tables for both classes and the coefficients that map a score to log-odds.

    Attributes:
        order: Maximum context length, in characters.
        events: Per-class count of each ``event`` (a context plus the next character).
        contexts: Per-class total count and number of distinct next characters for each ``context``.
    """

    order: int
    events: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, addresses: DataFrame) -> DataFrame:
        """Return ``(address_key, log_ratio, accept_probability)`` for each distinct ``address``."""
        keyed = addresses.select("address", address_key())
        ngrams = keyed.select(
            "address_key", explode(_char_ngrams(self.order)).alias("gram")
        )
        ratios = materialize(self._log_ratios(ngrams.select("gram").distinct()))
        log_odds = self.slope * col("log_ratio") + self.intercept
        return (
            ngrams.join(ratios, "gram")
            .groupBy("address_key")
            .agg(avg("log_ratio").cast("double").alias("log_ratio"))
            .withColumn("accept_probability", 1 / (1 + exp(-log_odds)))
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute each n-gram's last-character log-likelihood ratio, as a decimal for exact sums."""
        with_contexts = join_on_hot_key(
            _explode_contexts(ngrams, self.order), self.contexts, "context", how="left"
        )
        count_cols = [
            f"{name}{suffix}"
            for name in CLASSES
            for suffix in ("", "_total", "_followers")
        ]
        level = struct(length("context").alias("depth"), *count_cols)
        levels = (
            join_on_hot_key(with_contexts, self.events, "event", how="left")
            .fillna(0, count_cols)
            .groupBy("gram")
            .agg(sort_array(collect_list(level)).alias("levels"))
        )
        accepted, rejected = (
            log(_smoothed_probability(col("levels"), name)) for name in CLASSES
        )
        return levels.select(
            "gram", (accepted - rejected).cast("decimal(12,8)").alias("log_ratio")
        )


def address_key() -> Column:
    """Hash ``address`` to a compact key, so long URLs aren't copied onto every n-gram row."""
    return unhex(md5("address")).alias("address_key")


def fit_url_model(examples: DataFrame, order: int = 5) -> UrlModel:
    """Fit and calibrate the model on the distinct ``(address, accepted)`` rows.

    Rows containing nulls are dropped. A class with no examples uses a uniform character
    distribution, so an empty training set gives every URL a probability of 0.5.
    """
    examples = materialize(examples.select("address", "accepted").dropna().distinct())
    is_held_out = pmod(xxhash64("address"), lit(CALIBRATION_FOLDS)) == 0
    ngram_counts = (
        examples.filter(~is_held_out)
        .select(
            explode(_char_ngrams(order)).alias("gram"), col("accepted").alias("label")
        )
        .groupBy("gram")
        .agg(
            count_if("label").alias("accepted"),
            count_if(~col("label")).alias("rejected"),
        )
    )
    events = materialize(
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "event")
        .agg(*[F.sum(name).alias(name) for name in CLASSES])
    )
    contexts = events.groupBy("context").agg(
        *[F.sum(name).alias(f"{name}_total") for name in CLASSES],
        *[count_if(col(name) > 0).alias(f"{name}_followers") for name in CLASSES],
    )
    model = UrlModel(order, events.drop("context"), contexts)

    calibration_df = examples.filter(is_held_out).select("*", address_key())
    histogram = (
        model.score(calibration_df)
        .join(calibration_df, "address_key")
        .groupBy(F.round("log_ratio", SCORE_DECIMALS), col("accepted").cast("int"))
        .count()
    )
    slope, intercept = platt_scaling(
        *np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its slope and intercept.

    Platt's label smoothing keeps the slope finite when the classes are perfectly separable. Weak
    L2 regularization towards the identity keeps the fit well defined with too few examples.
    """
    n_accepted = counts @ labels
    n_rejected = counts @ (1 - labels)
    targets = np.where(
        labels, (n_accepted + 1) / (n_accepted + 2), 1 / (n_rejected + 2)
    )
    inputs = np.stack([scores, np.ones_like(scores)])
    coefs = np.zeros(2)
    identity = np.array([1.0, 0.0])
    reg_param = 1e-3
    for _ in range(50):
        fitted = (1 + np.tanh(coefs @ inputs / 2)) / 2
        gradient = inputs @ (counts * (fitted - targets)) + reg_param * (
            coefs - identity
        )
        hessian = (
            inputs * counts * fitted * (1 - fitted)
        ) @ inputs.T + reg_param * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])


def _char_ngrams(order: int) -> Column:
    """Return the ``order + 1`` character n-grams of ``address``, padded with BEGIN and END."""

    def sliding_windows(chars: Column) -> Column:
        starts = indices(size(chars) - order)
        return transform(
            starts, lambda i: array_join(F.slice(chars, i + 1, order + 1), "")
        )

    return let(
        split(concat(lit(BEGIN * order), "address", lit(END)), ""), sliding_windows
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context length."""
    suffixes = [
        struct(
            substring("gram", offset + 1, order - offset).alias("context"),
            substring("gram", offset + 1, order + 1).alias("event"),
        )
        for offset in range(order + 1)
    ]
    return ngrams.select("*", inline(array(*suffixes)))


def _smoothed_probability(levels: Column, class_name: str) -> Column:
    def interpolate(backoff_prob: Column, level: Column) -> Column:
        total = level[f"{class_name}_total"]
        followers = level[f"{class_name}_followers"]
        smoothed_prob = (level[class_name] + followers * backoff_prob) / (
            total + followers
        )
        return when(total > 0, smoothed_prob).otherwise(backoff_prob)

    return aggregate(levels, lit(FLOOR_PROBABILITY), interpolate)
