"""Joins between ledger lines, holdings and their dimension tables.

Null join keys never match, and duplicate account or portfolio rows fan out the matching rows.

The chart of accounts doesn't grow with data volume and is broadcast after a size check. The
portfolio map does grow, so Spark chooses the strategy: a broadcast join below
``spark.sql.autoBroadcastJoinThreshold``, otherwise a shuffle join with skewed partitions split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tieout.functions.keys import fold_case, trim_key
from tieout.operators.filters import filter_not_null
from tieout.operators.scaling import broadcast_if_small, join_on_hot_key


def with_accounts(
    lines: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the account's description and field. Unmatched lines are dropped by default."""
    return lines.join(broadcast_if_small(accounts), "account_number", how)


def with_portfolios(lines: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add the portfolio of each product. A shared product counts in full for every portfolio."""
    return lines.join(portfolios, "major_product")


def enrich_ledger(
    lines: DataFrame, accounts: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Join lines to portfolios, then accounts, to avoid shuffling long account descriptions."""
    enriched = with_accounts(with_portfolios(lines, portfolios), accounts)
    columns = ["major_product", "account_number", *lines.columns, *accounts.columns]
    return enriched.select(*dict.fromkeys([*columns, *portfolios.columns]))


def distinct_portfolios(portfolios: DataFrame) -> DataFrame:
    """Return the distinct non-null portfolio numbers in the portfolio map."""
    return (
        filter_not_null(portfolios, "portfolio_number")
        .select("portfolio_number")
        .distinct()
    )


def filter_known_portfolios(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Keep holdings with an exact match in the portfolio map. The semi join avoids fan-out."""
    known_portfolios = distinct_portfolios(portfolios)
    return join_on_hot_key(
        holdings, known_portfolios, "portfolio_number", how="left_semi"
    )


def match_fields(
    ledger: DataFrame, holdings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Full outer join ledger and holdings totals on ``keys`` and the case-insensitive field.

    Holdings fields must be lowercase. The result uses the ledger's casing where available.
    Inputs that are both partitioned by ``keys`` are not shuffled again.
    """
    # Keys are ordered coarse to fine; the join sorts faster with the most granular key first.
    keys = list(reversed(keys))
    renames = {name: f"_held_{name}" for name in (*keys, "financial_field")}
    keyed_ledger = ledger.withColumn("_label", fold_case("financial_field"))
    label = col("_label")
    holdings_label = col(renames["financial_field"])
    # Each key has few fields. Unlike ==, between() keeps the field out of the shuffle key.
    same_field = (
        label.between(holdings_label, holdings_label)
        if keys
        else label == holdings_label
    )
    same_keys = [col(name) == col(renames[name]) for name in keys]
    joined = (
        keyed_ledger.join(
            holdings.withColumnsRenamed(renames), [*same_keys, same_field], "full"
        )
        .withColumns({name: coalesce(name, alias) for name, alias in renames.items()})
        .drop("_label", *renames.values())
    )
    return joined.select(*dict.fromkeys([*keys, *joined.columns]))


def match_portfolios(
    ledger: DataFrame, holdings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ledger totals to holdings totals on ``keys`` and the trimmed portfolio number."""
    join_key = trim_key("portfolio_number")
    keyed_holdings = holdings.withColumn("_trimmed", join_key).drop("portfolio_number")
    joined = ledger.withColumn("_trimmed", join_key).join(
        keyed_holdings, ["_trimmed", *keys], "left"
    )
    return joined.drop("_trimmed")
