"""Cluster portfolios by per-field break frequency, so shared causes can be investigated together."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, try_divide

from tieout.functions.keys import fold_case
from tieout.operators.runs import latest_runs
from tieout.plans.breaks import field_breaks
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

# Maps each share column to its reconciled field.
SHARE_COLUMNS = {
    "book_share": "Book Value",
    "accrued_income_share": "Accrued Interest - Income",
    "accrued_asset_share": "Accrued Interest - Asset",
    "unrealized_income_share": "Unrealized Gain/Loss - Income",
    "unrealized_asset_share": "Unrealized Gain/Loss - Asset",
}

# K-means converges once no centroid moves by more than this, measured as a fraction of periods.
TOLERANCE = 2e-3
MAX_ITERATIONS = 100


def break_shares(books: Books) -> DataFrame:
    """Return the fraction of periods each reconciled field broke, per portfolio with such breaks."""
    label = fold_case("financial_field").alias("label")
    labels = {name: field.lower() for name, field in SHARE_COLUMNS.items()}
    n_periods = latest_runs(books.ledger).agg(count("*")).scalar()
    return (
        field_breaks(books)
        .select("portfolio_number", "period", label)
        .filter(col("label").isin(*labels.values()))
        .repartition("portfolio_number")
        .distinct()
        .groupBy("portfolio_number")
        .agg(
            *[
                count_if(col("label") == field).alias(name)
                for name, field in labels.items()
            ]
        )
        .withColumn("periods", n_periods)
        .select(
            "portfolio_number",
            *[try_divide(name, "periods").alias(name) for name in labels]
        )
    )


def break_pattern_clusters(
    books: Books, n_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each portfolio's break shares with its k-means ``cluster_id``.

    The model is fitted on distinct patterns weighted by portfolio count, so iterations stay cheap
    regardless of the number of portfolios.
    """
    shares = materialize(break_shares(books))
    features = array_to_vector(array(*SHARE_COLUMNS))
    patterns = shares.groupBy(*SHARE_COLUMNS).count().withColumn("features", features)
    n_clusters = min(n_clusters, patterns.count())
    if n_clusters < 2:
        return shares.withColumn("cluster_id", lit(0))
    # The default k-means|| initialization can return fewer than k centroids, which fails the fit.
    kmeans = KMeans(
        k=n_clusters,
        initMode="random",
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        weightCol="count",
        predictionCol="cluster_id",
    )
    return (
        kmeans.fit(patterns)
        .transform(shares.withColumn("features", features))
        .drop("features")
    )
