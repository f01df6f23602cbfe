"""Batch processing of request logs in one pass, evaluating each distinct query once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tieout.operators.filters import for_keys, filter_not_null
from tieout.operators.joins import (
    filter_known_portfolios,
    with_accounts,
    with_portfolios,
)
from tieout.operators.layout import select_report_columns, union_by_name
from tieout.operators.running import with_running_total
from tieout.operators.runs import has_run_key, latest_run_per_period, with_latest_run_id
from tieout.operators.scaling import broadcast_if_small
from tieout.operators.totals import net_totals
from tieout.plans.comparisons import (
    FIELD_SCHEMA,
    PORTFOLIO_PERIOD,
    compare_fields,
    holdings_by_portfolio,
)
from tieout.plans.history import latest_ledger_by_field
from tieout.plans.reports import DETAIL_SCHEMA
from tieout.plans.requests import (
    FIELD_LEVEL,
    get_accepted_requests,
    route_requests,
    validate_dates,
)
from tieout.schemas import TOTAL
from tieout.sources.books import Books
from tieout.sources.workspace import materialize


def with_products(totals: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Join the portfolio map on ``portfolio_number``, repeating each row per mapped product."""
    return totals.join(portfolios.drop("portfolio_description"), "portfolio_number")


def join_latest_ledger_lines(books: Books, lookup_keys: DataFrame) -> DataFrame:
    """Join each row to the latest-run lines on period, ``major_product`` and financial field."""
    account_keys = ["account_number", "financial_field"]
    account_fields = books.accounts.select(account_keys).distinct()
    lines = with_accounts(latest_run_per_period(books.ledger), account_fields)
    matched = lines.join(lookup_keys, ["major_product", "period", "financial_field"])
    # Descriptions can be long, so join them after the shuffle.
    enriched = matched.join(broadcast_if_small(books.accounts), account_keys)
    return enriched.withColumnRenamed("balance", "value")


def get_requested_lines(books: Books, requests: DataFrame) -> DataFrame:
    """Return the ledger lines for each ``(period, portfolio_number, financial_field)`` request.

    Requests are mapped to products first, so lines never fan out to unrequested portfolios.
    Small request sets are broadcast, which avoids shuffling the ledger.
    """
    lookup_keys = materialize(with_products(requests, books.portfolios))
    return join_latest_ledger_lines(books, broadcast_if_small(lookup_keys))


def get_requested_field_comparisons(books: Books, requests: DataFrame) -> DataFrame:
    """Return the field comparison for each distinct ``(period, portfolio_number)`` requested."""
    keys = list(PORTFOLIO_PERIOD)
    requested_keys = requests.select(keys).distinct()
    holdings = filter_known_portfolios(
        holdings_by_portfolio(books.positions), books.portfolios
    )
    return compare_fields(
        latest_ledger_by_field(books).join(requested_keys, keys, "left_semi"),
        requested_keys.join(holdings, keys, "left"),
    )


def answer_detail_requests(
    books: Books, requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the ledger lines for each distinct period, portfolio and field requested."""
    keys = [*PORTFOLIO_PERIOD, "financial_field"]
    queries = _count_requests(
        get_accepted_requests(requests, books.ledger, today), keys
    )
    return get_requested_lines(books, queries).select(
        *queries.columns, *DETAIL_SCHEMA.names
    )


def answer_field_requests(
    books: Books, requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the field comparison for every request that specifies a portfolio but no field."""
    routed = for_keys(route_requests(requests), drill_level=FIELD_LEVEL)
    accepted = get_accepted_requests(routed, books.ledger, today).select(
        "request_id", *PORTFOLIO_PERIOD
    )
    results = accepted.join(
        get_requested_field_comparisons(books, accepted), list(PORTFOLIO_PERIOD)
    )
    return results.select(*accepted.columns, *FIELD_SCHEMA.names)


def answer_balance_requests(
    books: Books, requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the signed latest-run balance for every request that specifies a portfolio."""
    product_totals = net_totals(
        latest_run_per_period(books.ledger), ["period", "major_product"]
    )
    keys = [*PORTFOLIO_PERIOD, "portfolio_description"]
    balances = net_totals(with_portfolios(product_totals, books.portfolios), keys)
    return (
        get_accepted_requests(requests, books.ledger, today)
        .join(balances, list(PORTFOLIO_PERIOD))
        .select("request_id", *keys, col("balance").cast(TOTAL).alias("total_balance"))
    )


def answer_account_lookups(books: Books, account_requests: DataFrame) -> DataFrame:
    """Return the ledger lines from all runs for each distinct account and date requested."""
    keys = ["account_number", "period"]
    queries = _count_requests(validate_dates(account_requests), keys)
    enriched_queries = broadcast_if_small(
        materialize(with_accounts(queries, books.accounts))
    )
    lines = books.ledger.join(enriched_queries, keys)
    return select_report_columns(
        lines, "period", "request_count", *DETAIL_SCHEMA.names, value="balance"
    )


def stale_answers(
    ledger: DataFrame, requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the requests made before their period's latest run was fully loaded.

    Load and request events are unioned into one timeline per period. A running total gives the
    lines loaded as of each request, which avoids joining every request to every load.
    """
    load_events = (
        with_latest_run_id(ledger.filter(has_run_key()), ledger)
        .groupBy("period", col("loaded_at").alias("moment"))
        .agg(
            F.max("run_id").alias("loaded_run_id"),
            count_if(col("run_id") == col("latest_run_id")).alias("latest_lines"),
        )
    )
    request_events = get_accepted_requests(requests, ledger, today).select(
        "period",
        "request_id",
        col("requested_at").alias("moment"),
        col("run_id").alias("latest_run_id"),
        lit(0).alias("latest_lines"),
    )
    # Load events have a null request_id, so they sort before requests with the same timestamp.
    timeline = with_running_total(
        union_by_name([load_events, request_events]),
        keys=["period"],
        order=["moment", "request_id"],
        amount="latest_lines",
        peak="loaded_run_id",
    )
    seen_run_id = col("running_peak")
    staleness = (
        when(seen_run_id.isNull(), "no_run_yet")
        .when(seen_run_id < col("latest_run_id"), "superseded")
        .otherwise("incomplete_run")
    )
    return (
        filter_not_null(timeline, "request_id")
        .select(
            "request_id",
            "period",
            seen_run_id.alias("seen_run_id"),
            "latest_run_id",
            staleness.alias("staleness"),
            (col("group_total") - col("running_total")).alias("unseen_lines"),
        )
        .filter(col("unseen_lines") > 0)
    )


def _count_requests(requests: DataFrame, keys: list[str]) -> DataFrame:
    return requests.groupBy(keys).agg(count("*").alias("request_count"))
