"""Data quality jobs: detect missing, duplicate and unmapped input data."""

from pyspark.sql import DataFrame, SparkSession

from tieout.models import account_fields
from tieout.plans import missing_links, quality
from tieout.sources.books import LEDGER_TABLES, Books


def read_sources(spark: SparkSession, data: str) -> DataFrame:
    """Read the four sources with their declared schemas and profile column completeness."""
    books = Books.open(spark, data).preload()
    return quality.profile_columns(
        ledger=books.ledger,
        positions=books.positions,
        accounts=books.accounts,
        portfolios=books.portfolios,
    )


def ledger_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report which ledger lines the reconciliation covers and why the rest are excluded."""
    books = Books.open(spark, data).preload(*LEDGER_TABLES)
    return quality.ledger_coverage(books)


def unmapped_keys(spark: SparkSession, data: str) -> DataFrame:
    """List unmapped account, product and portfolio keys with their most likely matches."""
    return quality.find_unmapped_keys(Books.open(spark, data))


def repeated_ledger_lines(spark: SparkSession, data: str) -> DataFrame:
    """Find duplicate ledger lines within a run and the excess amount they contribute."""
    return quality.find_duplicate_ledger_lines(Books.open(spark, data).ledger)


def reversed_postings(spark: SparkSession, data: str) -> DataFrame:
    """Find postings reversed within the same run, which inflate gross totals."""
    return quality.find_reversed_postings(Books.open(spark, data).ledger)


def reference_key_audit(spark: SparkSession, data: str) -> DataFrame:
    """Find account and portfolio rows that cause join fan-out or misclassify ledger lines."""
    books = Books.open(spark, data).preload(*LEDGER_TABLES)
    return quality.reference_key_audit(books)


def suggest_account_fields(spark: SparkSession, data: str) -> DataFrame:
    """Suggest a financial field for every account from its description."""
    books = Books.open(spark, data)
    return account_fields.suggest_account_fields(books.accounts, books.ledger)


def suggest_portfolio_links(spark: SparkSession, data: str) -> DataFrame:
    """Suggest mappings between unmapped products and portfolios whose totals match."""
    return missing_links.suggest_portfolio_links(Books.open(spark, data).preload())
