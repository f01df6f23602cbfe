"""Ledger reload reports: control totals, restatements and dropped products across runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    max_by,
    when,
)

from tieout.functions.amounts import exact_total, fill_missing
from tieout.operators.filters import filter_not_null
from tieout.operators.joins import with_portfolios
from tieout.operators.periods import opening_and_closing
from tieout.operators.runs import RUN_KEY, all_runs, has_run_key, with_latest_run_id
from tieout.operators.scaling import broadcast_if_small
from tieout.operators.totals import net_totals
from tieout.schemas import TOTAL
from tieout.sources.workspace import materialize


def run_inventory(ledger: DataFrame) -> DataFrame:
    """Return control totals for every run; ``is_latest`` marks the one that reports use."""
    balance = col("balance")
    is_max_run_id = col("run_id") == F.max("run_id").over(Window.partitionBy("period"))
    return (
        ledger.groupBy(*RUN_KEY)
        .agg(
            count("*").alias("line_count"),
            count_distinct("account_number").alias("account_count"),
            count_distinct("major_product").alias("product_count"),
            exact_total(balance, where=balance > 0).alias("debit_total"),
            exact_total(balance, where=balance < 0).alias("credit_total"),
            count_if(balance.isNull()).alias("null_balance_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("is_latest", has_run_key() & is_max_run_id)
    )


def run_restatements(ledger: DataFrame) -> DataFrame:
    """Return the account and product totals that each reload added, removed or changed."""
    run_window = Window.partitionBy("period").orderBy("run_id")
    runs = all_runs(ledger).withColumns(
        {
            "previous_run_id": lag("run_id").over(run_window),
            "next_run_id": lead("run_id").over(run_window),
        }
    )
    lines = ledger.join(broadcast_if_small(materialize(runs)), list(RUN_KEY))
    keys = ["account_number", "major_product"]
    balances = opening_and_closing(lines, "run_id", ["period", *keys], "balance")
    old = col("opening").cast(TOTAL)
    new = col("closing").cast(TOTAL)
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        filter_not_null(balances, "previous_run_id")
        .filter(~old.eqNullSafe(new))
        .select(
            *RUN_KEY,
            "previous_run_id",
            *keys,
            change_type.alias("change_type"),
            old.alias("old_balance"),
            new.alias("new_balance"),
            (fill_missing(new) - fill_missing(old)).alias("balance_change"),
        )
    )


def dropped_products(ledger: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Find products present in an earlier run but not the latest, which reports silently omit."""
    per_run = (
        filter_not_null(ledger, *RUN_KEY, "major_product")
        .groupBy(*RUN_KEY, "major_product")
        .agg(count("*").alias("line_count"), exact_total("balance").alias("balance"))
    )
    last_seen = per_run.groupBy("period", "major_product").agg(
        F.max("run_id").alias("last_run_id"),
        max_by("line_count", "run_id").alias("line_count"),
        max_by("balance", "run_id").alias("last_balance"),
    )
    portfolio_counts = portfolios.groupBy("major_product").agg(
        count_distinct("portfolio_number").alias("portfolio_count")
    )
    return (
        with_latest_run_id(last_seen, ledger)
        .filter(col("last_run_id") < col("latest_run_id"))
        .join(portfolio_counts, "major_product", "left")
        .select(
            "period",
            "major_product",
            "latest_run_id",
            "last_run_id",
            "line_count",
            "last_balance",
            fill_missing("portfolio_count").alias("portfolio_count"),
        )
    )


def reload_overstatement(ledger: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute each portfolio's total over all runs minus its latest-run balance."""
    per_run = net_totals(filter_not_null(ledger, "period"), [*RUN_KEY, "major_product"])
    in_latest_run = col("run_id") == col("latest_run_id")
    return (
        with_portfolios(with_latest_run_id(per_run, ledger), portfolios)
        .groupBy("period", "portfolio_number", "portfolio_description")
        .agg(
            count_distinct("run_id").alias("run_count"),
            exact_total("balance").alias("all_runs_total"),
            exact_total("balance", where=in_latest_run).alias("latest_total"),
        )
        .withColumn("overstatement", col("all_runs_total") - col("latest_total"))
    )
