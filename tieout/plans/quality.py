"""Data quality checks for missing values, duplicates and unmapped keys that reports do not flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from tieout.fields import EXCLUDED_FIELDS, RECONCILED_FIELDS
from tieout.functions.amounts import exact_total, fill_missing
from tieout.functions.keys import fold_case, normalize_key, trim_key
from tieout.operators.filters import filter_not_null
from tieout.operators.layout import union_by_name
from tieout.operators.runs import (
    RUN_KEY,
    has_run_key,
    latest_run_per_period,
    with_latest_run_id,
)
from tieout.operators.scaling import broadcast_if_small, join_on_hot_key
from tieout.schemas import LEDGER_LINE_SCHEMA, TOTAL
from tieout.sources.books import Books


def profile_columns(**tables: DataFrame) -> DataFrame:
    """Count the null, empty and space-padded values of every column, in one scan per table."""
    return union_by_name(
        df.agg(
            array([_column_profile(field) for field in df.schema]).alias("columns")
        ).select(lit(name).alias("table_name"), inline("columns"))
        for name, df in tables.items()
    )


def ledger_coverage(books: Books) -> DataFrame:
    """Summarize all ledger lines by period and disposition: reconciled or first exclusion reason."""
    field = col("financial_field")
    accounts = books.accounts.groupBy("account_number").agg(
        when(bool_or(field.isin(*RECONCILED_FIELDS)), "reconciled")
        .when(bool_or(~field.isin(*EXCLUDED_FIELDS)), "other_field")
        .when(count(field) > 0, "excluded_field")
        .otherwise("no_field")
        .alias("by_field")
    )
    exclusion_reason = (
        when(~has_run_key(), "no_period_or_run")
        .when(col("run_id") < col("latest_run_id"), "superseded")
        .when(col("by_field").isNull(), "unknown_account")
    )
    lines = with_latest_run_id(books.ledger, books.ledger)
    # The product only matters for lines not already excluded, and is looked up after aggregation.
    per_product = (
        join_on_hot_key(
            lines, broadcast_if_small(accounts), "account_number", how="left"
        )
        .withColumn("early_exit", exclusion_reason)
        .withColumn(
            "major_product", when(col("early_exit").isNull(), col("major_product"))
        )
        .groupBy("period", "early_exit", "major_product", "by_field")
        .agg(
            count("*").alias("line_count"),
            F.sum("balance").alias("net_balance"),
            F.sum(F.abs("balance")).alias("gross_balance"),
        )
    )
    products = (
        books.portfolios.select("major_product")
        .distinct()
        .withColumn("known", lit(True))
    )
    disposition = coalesce(
        "early_exit", when(col("known").isNull(), "unknown_product"), "by_field"
    )
    return (
        per_product.join(products, "major_product", "left")
        .groupBy("period", disposition.alias("disposition"))
        .agg(
            F.sum("line_count").alias("line_count"),
            exact_total("net_balance").alias("net_balance"),
            exact_total("gross_balance").alias("gross_balance"),
        )
    )


def find_unmapped_keys(books: Books) -> DataFrame:
    """Find account, product and portfolio keys missing from reference data and suggest matches."""
    ledger = books.ledger.withColumnRenamed("period", "day")
    positions = books.positions.withColumnRenamed("position_date", "day")
    observed_keys = union_by_name(
        [
            _unpivot_keys(
                ledger, "day", account="account_number", product="major_product"
            ),
            _unpivot_keys(positions, "day", portfolio="portfolio_number"),
        ]
    )
    reference_keys = union_by_name(
        [
            _unpivot_keys(books.accounts, account="account_number"),
            _unpivot_keys(
                books.portfolios, product="major_product", portfolio="portfolio_number"
            ),
        ]
    ).distinct()
    candidates = reference_keys.groupBy(
        "key_type", normalize_key("key").alias("plain")
    ).agg(count("*").alias("candidate_count"), F.min("key").alias("candidate"))
    return (
        observed_keys.groupBy("key_type", "key")
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .join(reference_keys, ["key_type", "key"], "left_anti")
        .withColumn("plain", normalize_key("key"))
        .join(candidates, ["key_type", "plain"], "left")
        .select(
            "key_type",
            col("key").alias("raw_key"),
            "row_count",
            "first_date",
            "last_date",
            fill_missing("candidate_count").alias("candidate_count"),
            when(col("candidate_count") == 1, col("candidate")).alias("suggested_key"),
        )
    )


def find_duplicate_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Find duplicate lines within a run. Multiple load timestamps suggest a resend."""
    excess = col("balance") * (col("copies") - 1)
    return (
        ledger.groupBy(LEDGER_LINE_SCHEMA.names)
        .agg(
            count("*").alias("copies"), count_distinct("loaded_at").alias("load_count")
        )
        .filter(col("copies") > 1)
        .select(
            *LEDGER_LINE_SCHEMA.names,
            "copies",
            excess.cast(TOTAL).alias("excess_balance"),
            "load_count"
        )
    )


def find_reversed_postings(ledger: DataFrame) -> DataFrame:
    """Find postings with an exact reversal in the same run, account and product.

    They net to zero in every reconciliation, but inflate gross totals and bias the audit sample.
    """
    balance = col("balance")
    pair_count = col("pair_count")
    return (
        ledger.filter(balance != 0)
        .groupBy(
            *RUN_KEY, "account_number", "major_product", F.abs(balance).alias("amount")
        )
        .agg(least(count_if(balance > 0), count_if(balance < 0)).alias("pair_count"))
        .filter(pair_count > 0)
        .withColumn("gross_added", (col("amount") * (2 * pair_count)).cast(TOTAL))
    )


def is_field_variant() -> Column:
    """Check whether the financial field differs from a known field only in case or padding."""
    known_fields = [*RECONCILED_FIELDS, *EXCLUDED_FIELDS]
    matches_normalized = fold_case(trim_key("financial_field")).isin(
        [field.lower() for field in known_fields]
    )
    return matches_normalized & ~col("financial_field").isin(known_fields)


def reference_key_audit(books: Books) -> DataFrame:
    """Find account and portfolio rows that fan out or misclassify lines, and count those lines."""
    row_count = count("*")
    has_portfolio = col("portfolio_number").isNotNull()
    account_issues = books.accounts.groupBy(col("account_number").alias("key")).agg(
        when(row_count > 1, row_count).alias("repeated_account"),
        count_if(is_field_variant()).alias("field_variant"),
    )
    product_issues = (
        books.portfolios.groupBy(col("major_product").alias("key"), "portfolio_number")
        .agg(row_count.alias("listings"))
        .groupBy("key")
        .agg(
            when(count_if(has_portfolio) > 1, count_if(has_portfolio)).alias(
                "shared_product"
            ),
            count_if(has_portfolio & (col("listings") > 1)).alias("repeated_mapping"),
            F.sum(when(~has_portfolio, col("listings"))).alias("unnumbered_portfolio"),
        )
    )
    issues = union_by_name(
        counts.unpivot("key", None, "issue", "reference_count").withColumn(
            "key_type", lit(key_type)
        )
        for key_type, counts in {
            "account": account_issues,
            "product": product_issues,
        }.items()
    )
    lines = latest_run_per_period(books.ledger)
    line_counts = (
        _unpivot_keys(lines, account="account_number", product="major_product")
        .groupBy("key_type", "key")
        .agg(row_count.alias("line_count"))
    )
    return (
        filter_not_null(issues, "key")
        .filter(col("reference_count") > 0)
        .join(line_counts, ["key_type", "key"], "left")
        .select(
            "issue",
            col("key").alias("key_value"),
            "reference_count",
            fill_missing("line_count").alias("line_count"),
        )
    )


def _column_profile(field: StructField) -> Column:
    value = col(field.name)
    empty_count = padded_count = lit(0).cast("bigint")
    if isinstance(field.dataType, StringType):
        empty_count = count_if(value == "")
        padded_count = count_if(value.startswith(" ") | value.endswith(" "))
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(value)).alias("null_count"),
        empty_count.alias("empty_count"),
        padded_count.alias("padded_count"),
    )


def _unpivot_keys(df: DataFrame, *id_cols: str, **columns_by_type: str) -> DataFrame:
    """Unpivot key columns in a single scan into one ``(key_type, key)`` row per non-null key."""
    key_cols = [
        col(column).alias(key_type) for key_type, column in columns_by_type.items()
    ]
    return filter_not_null(
        df.unpivot(list(id_cols), key_cols, "key_type", "key"), "key"
    )
