"""Break analysis jobs: measure, track and diagnose reconciliation breaks."""

from pyspark.sql import DataFrame, SparkSession

from tieout.diagnosis import combinations, explanations, root_causes
from tieout.models import patterns, persistence
from tieout.plans import breaks
from tieout.sources.books import Books


def break_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the match rate and break sizes per period and field."""
    return breaks.break_scorecard(Books.open(spark, data).preload())


def top_breaks(spark: SparkSession, data: str, count: int = 25) -> DataFrame:
    """List each period's largest breaks to prioritize during the close."""
    return breaks.top_breaks(Books.open(spark, data).preload(), count)


def break_aging(spark: SparkSession, data: str) -> DataFrame:
    """Report the number of periods each break has been open."""
    return breaks.break_aging(Books.open(spark, data).preload())


def break_rollforward(spark: SparkSession, data: str) -> DataFrame:
    """Build a period-over-period rollforward of new, cleared and carried-over breaks."""
    return breaks.break_rollforward(Books.open(spark, data).preload())


def break_size_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute break size quantiles per period and field for setting materiality thresholds."""
    return breaks.break_size_quantiles(Books.open(spark, data).preload())


def masked_sign_mismatches(spark: SparkSession, data: str) -> DataFrame:
    """Find totals that match only because the comparison uses absolute values."""
    return breaks.masked_sign_mismatches(Books.open(spark, data).preload())


def break_ledger_lines(spark: SparkSession, data: str) -> DataFrame:
    """List the underlying ledger lines for each break."""
    return explanations.break_ledger_lines(Books.open(spark, data).preload())


def break_single_causes(spark: SparkSession, data: str) -> DataFrame:
    """Find breaks that a single ledger line or lot could explain."""
    return explanations.break_single_causes(Books.open(spark, data).preload())


def break_item_combinations(spark: SparkSession, data: str) -> DataFrame:
    """Find small combinations of lines and lots that explain breaks with no single cause."""
    return combinations.break_item_combinations(Books.open(spark, data).preload())


def break_root_causes(spark: SparkSession, data: str) -> DataFrame:
    """Assign each break a likely root cause and a responsible team."""
    return root_causes.break_root_causes(Books.open(spark, data).preload())


def offsetting_breaks(spark: SparkSession, data: str) -> DataFrame:
    """Pair equal and opposite breaks across portfolios."""
    return explanations.offsetting_breaks(Books.open(spark, data).preload())


def break_persistence_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Predict which breaks will still be open at the next close."""
    return persistence.break_persistence_forecast(Books.open(spark, data).preload())


def break_pattern_clusters(
    spark: SparkSession, data: str, clusters: int = 8
) -> DataFrame:
    """Cluster portfolios by their break frequency per field."""
    return patterns.break_pattern_clusters(Books.open(spark, data).preload(), clusters)
