"""Suggest a financial field from an account's description.

Reconciliations drop ledger lines whose account has no field, so ``line_count`` shows which missing
mappings matter most. Accounts whose number ends in 0 or 5 are held out for model evaluation.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    regexp_extract_all,
    size,
    substring,
    when,
    zip_with,
)

from tieout.functions.amounts import fill_missing
from tieout.functions.keys import fold_case
from tieout.operators.filters import for_keys, filter_not_null
from tieout.operators.totals import with_line_counts
from tieout.schemas import RATIO, TEXT
from tieout.sources.workspace import materialize

HELD_OUT_SUFFIXES = ("0", "5")
WORD_PATTERN = r"[\p{L}\p{N}]+"
NUM_HASH_FEATURES = 2**13
SMOOTHING = 0.1


def suggest_account_fields(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per account with its known field, if any, and the naive Bayes prediction."""
    predictions = _classify(materialize(_build_examples(accounts)))
    return with_line_counts(predictions, ledger).select(
        "account_number",
        "known_field",
        "data_split",
        "line_count",
        "suggested_field",
        "confidence",
    )


def _build_examples(accounts: DataFrame) -> DataFrame:
    field = fill_missing("financial_field", "")
    is_known = (F.min(field) == F.max(field)) & (F.min(field) != "")
    split = (
        when(col("known_field").isNull(), "unlabelled")
        .when(substring("account_number", -1, 1).isin(*HELD_OUT_SUFFIXES), "test")
        .otherwise("train")
    )
    # collect_set deduplicates terms, so duplicate account rows don't grow the aggregation buffer.
    return (
        filter_not_null(accounts, "account_number")
        .withColumn("term", explode_outer(_extract_terms(col("account_description"))))
        .groupBy("account_number")
        .agg(
            when(is_known, F.min(field)).alias("known_field"),
            collect_set("term").alias("terms"),
        )
        .withColumn("data_split", split)
    )


def _extract_terms(description: Column) -> Column:
    """Extract word unigrams and bigrams from the description."""
    words = regexp_extract_all(fold_case(description), lit(WORD_PATTERN), 0)
    next_words = F.slice(words, 2, size(words))
    return concat(
        words, zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
    )


def _classify(examples: DataFrame) -> DataFrame:
    train_df = for_keys(examples, data_split="train")
    if train_df.isEmpty():
        null = lit(None)
        return examples.withColumns(
            {"suggested_field": null.cast(TEXT), "confidence": null.cast(RATIO)}
        )
    stages = [
        StringIndexer(inputCol="known_field", outputCol="label"),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    label_indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="suggested_field",
        labels=label_indexer.labelsArray[0],
    )
    predictions = label_converter.transform(
        classifier.transform(hashing_tf.transform(examples))
    )
    return predictions.withColumn(
        "confidence", array_max(vector_to_array("probability"))
    )
