"""Collect the totals, ledger lines and lots that each break includes or may have omitted.

Lines stay at product grain and lots at portfolio grain. Neither fans out per break, so a product
shared by thousands of portfolios costs no more to process than any other.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    floor,
    format_string,
    inline,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    stack,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tieout.diagnosis.causes import SIGNIFICANCE
from tieout.diagnosis.explanations import with_measure
from tieout.fields import COMPARED_MEASURES, RECONCILED_FIELDS
from tieout.functions.amounts import CENT, fill_missing
from tieout.functions.keys import fold_case, normalize_key, trim_key
from tieout.operators.field_columns import unpivot_fields
from tieout.operators.filters import exclude_fields, is_live, filter_not_null
from tieout.operators.joins import filter_known_portfolios, with_accounts
from tieout.operators.periods import filter_month_ends
from tieout.operators.runs import (
    RUN_KEY,
    in_periods_with_run,
    has_run_key,
    latest_runs,
    with_latest_run_id,
)
from tieout.operators.scaling import (
    broadcast_if_small,
    repartition_by_keys,
    join_on_hot_key,
    task_count,
)
from tieout.plans.comparisons import (
    compare_fields,
    holdings_by_portfolio,
    portfolio_field_totals,
    product_subtotals,
)
from tieout.plans.quality import is_field_variant
from tieout.sources.books import Books
from tieout.sources.workspace import materialize, run_concurrently

# The join key between lines and breaks (a line's "location"). A line is either counted under the
# exact field name, or omitted from the field with that normalized label.
LINE_LOCATION_KEY = ["major_product", "period", "is_counted", "field"]

# Target position rows per slice. Larger portfolios are salted by lot ID, which keeps lots intact.
ROWS_PER_SLICE = 2**15


@dataclass(frozen=True)
class BookTotals:
    """Aggregates of the books, computed once and shared by all detectors.

    Attributes:
        runs: The latest run of each period.
        subtotals: The compared fields pivoted per run and product, with the ``latest_run_id``.
        holdings: The measures of each mapped portfolio in each period with a run.
        portfolios: The portfolio mappings with a non-null portfolio number.
        tasks: The number of tasks to use for the comparison, if the books are large.
    """

    runs: DataFrame
    subtotals: DataFrame
    holdings: DataFrame
    portfolios: DataFrame
    tasks: int | None

    @classmethod
    def of(cls, books: Books) -> Self:
        """Aggregate the books in two scans of the ledger and one of the positions."""
        runs = materialize(latest_runs(books.ledger))
        lines = books.ledger.filter(has_run_key())
        accounts = exclude_fields(books.accounts)
        ledger_totals = with_latest_run_id(
            product_subtotals(lines, accounts, RUN_KEY), runs
        )
        position_totals = in_periods_with_run(
            holdings_by_portfolio(books.positions), runs
        )
        subtotals, holdings, tasks = run_concurrently(
            books.spark,
            lambda: materialize(ledger_totals),
            lambda: materialize(
                filter_known_portfolios(position_totals, books.portfolios)
            ),
            lambda: task_count(books.ledger, books.positions),
        )
        mappings = filter_not_null(books.portfolios, "portfolio_number")
        return cls(runs, subtotals, holdings, mappings, tasks)

    def latest_subtotals(self) -> DataFrame:
        """Return the latest-run subtotals, which the reports use."""
        return self.subtotals.filter(col("run_id") == col("latest_run_id"))

    def superseded_subtotals(self) -> DataFrame:
        """Return the subtotals of all earlier runs."""
        return self.subtotals.filter(col("run_id") < col("latest_run_id"))

    def latest_products(self) -> DataFrame:
        """Return the latest-run ``balance`` for each period, product and field."""
        return unpivot_fields(self.latest_subtotals())

    def numbered_breaks(self) -> DataFrame:
        """Return the breaks with their ``measure`` and a compact surrogate key, ``break_id``.

        The result is materialized so that a task retry cannot assign different IDs.
        """
        latest = self.latest_subtotals()
        ledger_totals = portfolio_field_totals(
            latest, self.portfolios, ["period"], self.tasks
        )
        comparison = compare_fields(ledger_totals, self.holdings, tasks=self.tasks)
        breaks = with_measure(comparison.filter(col("difference") != 0))
        return materialize(breaks.withColumn("break_id", monotonically_increasing_id()))

    def stakes(self, breaks: DataFrame) -> DataFrame:
        """Return one row per break and mapped product, with the mapping count in ``listing_rows``."""
        grouped_mappings = self.portfolios.groupBy("portfolio_number", "major_product")
        return breaks.join(
            grouped_mappings.agg(count("*").alias("listing_rows")), "portfolio_number"
        )


def normalized_field_label() -> Column:
    """Return the financial field, trimmed and lowercased."""
    return fold_case(trim_key("financial_field"))


def with_balances(
    break_products: DataFrame, subtotals: DataFrame, label: Column
) -> DataFrame:
    """Join each row to every ``balance`` of its product and period whose ``label`` matches its field.

    In the result, ``financial_field`` is spelled as in the ledger.
    """
    targets = break_products.withColumnRenamed("financial_field", "wanted_field")
    balances = unpivot_fields(targets.join(subtotals, ["major_product", "period"]))
    return balances.filter(label == col("wanted_field")).drop("wanted_field")


def duplicate_mapping_balances(
    totals: BookTotals, break_products: DataFrame
) -> DataFrame:
    """Return the break-product rows with duplicate mappings, each with its latest ``balance``."""
    duplicates = break_products.filter(col("listing_rows") > 1)
    products = broadcast_if_small(duplicates.select("major_product").distinct())
    subtotals = totals.latest_subtotals().join(products, "major_product", "left_semi")
    return with_balances(duplicates, subtotals, col("financial_field"))


def with_line_locations(break_products: DataFrame) -> DataFrame:
    """Explode each row into one per location whose lines the break includes or may have omitted."""
    field = col("financial_field")
    counted = struct(lit(True).alias("is_counted"), field.alias("field"))
    omitted = [
        struct(lit(False).alias("is_counted"), label.alias("field"))
        for label in (fold_case(field), lit(""))
    ]
    is_unbooked = col("measure").isNotNull() & (col("ledger_total") == 0)
    locations = when(
        field.isin(*RECONCILED_FIELDS) | is_unbooked, array(counted, *omitted)
    )
    return break_products.select("*", inline(locations.otherwise(array(counted))))


def find_related_lines(
    books: Books, totals: BookTotals, break_products: DataFrame
) -> DataFrame:
    """Return the distinct lines that resolve to the breaks' products and periods, by location.

    Each row has the location key, ``account_number``, the raw product (``written``), ``amount`` and:

    - ``copies``: the number of times the line occurs in the ledger;
    - ``account_rows``: the fan-out of each copy from duplicate rows in the chart of accounts;
    - ``left_out``: the reason the line is omitted from its intended field, if any.
    """
    run_id, row_count = col("run_id"), count("*")
    current_lines = with_latest_run_id(books.ledger, totals.runs).filter(
        run_id.isNull() | (run_id == col("latest_run_id"))
    )
    accounts = books.accounts.groupBy("account_number", "financial_field").agg(
        row_count.alias("account_rows"), first(normalized_field_label()).alias("label")
    )
    normalized_lines = _with_normalized_key(current_lines, "major_product")
    matched_lines = _filter_by_resolved_key(
        normalized_lines, break_products, books.portfolios, "major_product"
    )
    lines = (
        with_accounts(matched_lines, accounts, how="left")
        .fillna({"label": "", "account_rows": 1})
        .filter((col("label") == "") | array_contains("labels", col("label")))
        .groupBy(*RUN_KEY, "major_product", "written", "balance", *accounts.columns)
        .agg(row_count.alias("copies"))
    )
    has_invalid_key = run_id.isNull() | (col("written") != col("major_product"))
    omission_reason = (
        when(run_id.isNull(), "line_without_run")
        .when(has_invalid_key, "mistyped_product")
        .when(col("label") == "", "unclassified_account")
        .when(is_field_variant(), "misspelled_field")
    )
    counted_field = when(~has_invalid_key, col("financial_field"))
    intended_field = when(col("left_out").isNotNull(), col("label"))
    locations = stack(lit(2), lit(True), counted_field, lit(False), intended_field)
    annotated_lines = lines.withColumns(
        {"left_out": omission_reason, "amount": col("balance")}
    )
    line_locations = annotated_lines.select("*", locations.alias("is_counted", "field"))
    return filter_not_null(line_locations, "field").select(
        *LINE_LOCATION_KEY,
        "account_number",
        "written",
        "amount",
        "copies",
        "account_rows",
        "left_out"
    )


def find_related_lots(books: Books, totals: BookTotals, breaks: DataFrame) -> DataFrame:
    """Return the lots that resolve to the breaks' portfolios and periods.

    Each row has ``period``, ``portfolio_number``, ``lot_id`` and:

    - ``is_stray``: whether its portfolio number is mistyped, so that the break omits it;
    - ``row_count`` and ``live_count``: its total and live row counts on that date, possibly zero;
    - ``live_total``, ``newest_live``, ``newest_other``: the measures summed over its live rows, and
      those of its latest row with and without the live flag;
    - ``before``: the measures of its latest row at the previous month end;
    - ``was_held`` and ``is_held_next``: whether it has a row at the previous and next month ends.

    Each row also contributes to both adjacent month ends, so one aggregation computes all of this.
    A lot's rows are co-located first, and exploded into the three periods only after the shuffle.
    """
    month_ends = filter_month_ends(totals.runs, totals.runs).withColumnRenamed(
        "period", "position_date"
    )
    # A hash of the amounts is a deterministic tiebreaker for versions with the same load time.
    recency = shiftleft(unix_micros("loaded_at"), 10) + pmod(
        F.hash(*COMPARED_MEASURES), 1024
    )
    positions = books.positions.withColumns(
        {"recency": recency, "is_live": fill_missing(is_live(), False)}
    )
    related_positions = (
        _partition_positions(positions, breaks, books.portfolios, totals.tasks)
        # Safe to broadcast: there is only one row per month end.
        .join(broadcast(month_ends), "position_date", "left")
    )
    periods = posexplode(array("position_date", "next_period", "previous_period"))
    exploded_positions = related_positions.select("*", periods.alias("role", "period"))
    is_current, is_previous, is_next = (col("role") == role for role in range(3))
    is_current_live = is_current & col("is_live")

    def get_latest_measures(condition: Column) -> Column:
        sort_key = when(condition, col("recency"))
        return struct(
            [max_by(name, sort_key).alias(name) for name in COMPARED_MEASURES]
        )

    live_totals = [
        F.sum(when(is_current_live, col(name))).alias(name)
        for name in COMPARED_MEASURES
    ]
    return (
        exploded_positions.filter(array_contains("periods", col("period")))
        .groupBy("lot_id", "period", "portfolio_number", "written", "slice")
        .agg(
            count_if(is_current).alias("row_count"),
            count_if(is_current_live).alias("live_count"),
            struct(live_totals).alias("live_total"),
            get_latest_measures(is_current_live).alias("newest_live"),
            get_latest_measures(is_current & ~is_current_live).alias("newest_other"),
            get_latest_measures(is_previous).alias("before"),
            bool_or(is_previous).alias("was_held"),
            bool_or(is_next).alias("is_held_next"),
        )
        .withColumn("is_stray", col("written") != col("portfolio_number"))
        .drop("slice")
    )


def find_offsetting_pairs(breaks: DataFrame) -> DataFrame:
    """Return ``(break_id, names)`` for offsetting break pairs that are unlikely to be coincidental.

    No third break may share their absolute amount, and their log2 bucket must be sparse.
    """
    portfolio_number = col("portfolio_number")
    bucket_keys = ["octave", "period", "financial_field"]
    bucketed_breaks = breaks.withColumn("octave", floor(log2(F.abs("difference"))))
    # Assume half of the other breaks have the opposite sign, uniform over the bucket's cent values.
    match_probability = (count("*") - 2) / 2 * float(CENT) / F.pow(2, "octave")
    sparse_buckets = (
        bucketed_breaks.groupBy(bucket_keys)
        .agg(match_probability.alias("chance"))
        .filter(col("chance") <= SIGNIFICANCE)
    )
    return (
        join_on_hot_key(bucketed_breaks, sparse_buckets, *bucket_keys)
        .groupBy("period", "financial_field", F.abs("difference"))
        .agg(
            ((count("*") == 2) & (F.sum("difference") == 0)).alias("is_pair"),
            array(F.min("break_id"), F.max("break_id")).alias("both"),
            format_string(
                "portfolios %s and %s", F.min(portfolio_number), F.max(portfolio_number)
            ).alias("names"),
        )
        .filter("is_pair")
        .select(explode("both").alias("break_id"), "names")
    )


def _with_normalized_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and add its raw (``written``) and normalized (``plain``) forms."""
    # A non-nullable expression avoids being evaluated again for a join's null check.
    normalized_key = coalesce(normalize_key(key), key, lit(""))
    return filter_not_null(df, key).withColumns(
        {"written": col(key), "plain": normalized_key}
    )


def _build_unique_key_lookup(portfolios: DataFrame, key: str) -> DataFrame:
    """Map each normalized key (``plain``) to its original (``only_match``), or null if ambiguous."""
    unique_match = when(F.min(key) == F.max(key), F.min(key)).alias("only_match")
    return _with_normalized_key(portfolios, key).groupBy("plain").agg(unique_match)


def _partition_positions(
    positions: DataFrame, breaks: DataFrame, portfolios: DataFrame, tasks: int | None
) -> DataFrame:
    """Return the positions of portfolios with breaks, partitioned by ``written`` and ``slice``.

    Portfolio numbers are resolved as in :func:`_filter_by_resolved_key`. ``periods`` lists the
    periods with a matching break.
    """
    key = "portfolio_number"
    slice_count = ceil(count("*") / ROWS_PER_SLICE).alias("slices")
    portfolio_sizes = materialize(
        _with_normalized_key(positions.groupBy(key).agg(slice_count), key)
    )
    break_periods = (
        _with_normalized_key(breaks, key)
        .groupBy("plain")
        .agg(collect_set("period").alias("periods"))
    )
    target_slices = (
        portfolio_sizes.join(break_periods, "plain")
        .join(_build_unique_key_lookup(portfolios, key), "plain")
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .select("written", "slice", "periods", coalesce("only_match", key).alias(key))
    )
    large_portfolios = broadcast_if_small(
        portfolio_sizes.filter("slices > 1").select("written", "slices")
    )
    salted_positions = (
        positions.withColumnRenamed(key, "written")
        .join(large_portfolios, "written", "left")
        .withColumn("slice", pmod(xxhash64("lot_id"), fill_missing("slices", 1)))
    )
    return repartition_by_keys(salted_positions, ["slice", "written"], tasks).join(
        target_slices, ["written", "slice"]
    )


def _filter_by_resolved_key(
    df: DataFrame, targets: DataFrame, portfolios: DataFrame, key: str
) -> DataFrame:
    """Filter rows with normalized keys to the target periods and keys, ahead of any other shuffle.

    A key resolves to the unique mapped key with the same normalized form, or else to itself.
    ``labels`` lists the target fields for that key and period.
    """
    lookup = materialize(
        _with_normalized_key(targets, key)
        .groupBy("plain", "period")
        .agg(collect_set(normalized_field_label()).alias("labels"))
        .join(_build_unique_key_lookup(portfolios, key), "plain")
    )
    matched = df.join(broadcast_if_small(lookup), ["plain", "period"])
    return matched.withColumn(key, coalesce("only_match", key))
